"""Graph jobs against brute force; sketches within their stated error."""

import random

from pyspark.sql import functions as F

from fundlake import jobs
from fundlake.operators import graph as G


def brute_components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_random(spark):
    rnd = random.Random(3)
    nodes = [f"N{i:03d}" for i in range(120)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(90)]
    # a long chain checks that labels travel far
    edges += [(f"C{i:03d}", f"C{i + 1:03d}") for i in range(40)]
    nodes += [f"C{i:03d}" for i in range(41)]
    nd = spark.createDataFrame([(n,) for n in nodes], "node string")
    ed = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in G.connected_components(nd, ed).collect()}
    assert got == brute_components(edges, nodes)


def test_alias_closure_chains_and_cycles(spark):
    aliases = spark.createDataFrame(
        [("A", "B"), ("B", "C"), ("C", "L1"), ("X", "Y"), ("Y", "X"), ("D", "NOPE"), ("L1", "Z"), ("E", "A")],
        "ticker string, sibling string")
    listed = spark.createDataFrame([("L1",)], "ticker string")
    got = {r.ticker: (r.resolved, r.hops) for r in G.alias_closure(aliases, listed).collect()}
    assert got == {"A": ("L1", 3), "B": ("L1", 2), "C": ("L1", 1), "X": (None, None), "Y": (None, None),
                   "D": (None, None), "L1": ("L1", 0), "E": ("L1", 4)}


def test_issuer_components_sizes(spark, sf001):
    comp = jobs.issuer_components(spark, sf001)
    sizes = comp.groupBy("component").agg(F.count("*").alias("n"), F.max("size").alias("size")).collect()
    assert all(r.n == r.size for r in sizes)
    assert comp.where(F.col("component") > F.col("node")).count() == 0


def test_approx_distinct_within_two_percent(spark, sf001):
    est = {(r.capture_date, r.kind): r.tickers_est for r in jobs.approx_distinct_tickers(spark, sf001).collect()}
    exact = {(r.capture_date, r.kind): r.tickers for r in jobs.capture_completeness(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.02 * exact[k] for k in est)


def test_income_quantiles_rank_error(spark, sf001):
    values = {}
    for r in jobs.net_income_by_year(spark, sf001).collect():
        values.setdefault(r.year, []).append(r.value)
    for r in jobs.approx_income_quantiles(spark, sf001).collect():
        vals = sorted(values[r.year])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.1, r.q10), (0.5, r.q50), (0.9, r.q90)):
            assert v in vals
            lo, hi = vals.index(v), n - 1 - vals[::-1].index(v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_top_liquidity_brute_force(spark, sf001):
    stocks = jobs.stock_quotes(spark, sf001).where(F.col("liquidity").isNotNull()).collect()
    want = {}
    for r in stocks:
        want.setdefault(r.capture_date, []).append((-r.liquidity, r.ticker))
    want = {d: [t for _, t in sorted(v)[:10]] for d, v in want.items()}
    got = {}
    for r in jobs.top_liquidity(spark, sf001).orderBy("capture_date", "rank").collect():
        got.setdefault(r.capture_date, []).append(r.ticker)
    assert got == want
