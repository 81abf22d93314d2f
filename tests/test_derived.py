"""Derived annual figures against plain-Python recomputation from their inputs."""

import pytest

from fundlake import jobs
from fundlake.operators.income import duplicate_statement_lines


def test_filing_eps_and_valuation(spark, sf001):
    fund = {r.ticker: r for r in jobs.annual_fundamentals(spark, sf001).collect()}
    eps = {(r.ticker, r.year): r for r in jobs.filing_eps_by_year(spark, sf001).collect()}
    want = {(t, int(y)) for t, r in fund.items() if r.outstanding and r.outstanding > 0
            for y in (r.income_by_year or {})}
    assert set(eps) == want
    for (t, y), r in eps.items():
        assert r.eps == pytest.approx(fund[t].income_by_year[str(y)] / fund[t].outstanding)
    for r in jobs.filing_valuation(spark, sf001).collect():
        f = fund[r.ticker]
        if f.income_by_year:
            year = max(int(y) for y in f.income_by_year)
            assert r.latest_year == year and r.latest_income == f.income_by_year[str(year)]
        assert r.market_cap == pytest.approx(r.price * f.outstanding)


def test_peg_ratios(spark, sf001):
    growth = {r.cnpj: r.cagr for r in jobs.earnings_growth_5y(spark, sf001).collect()}
    mapping = {r.ticker: r.cnpj for r in jobs.ticker_company_map(spark, sf001).collect()}
    for r in jobs.peg_ratios(spark, sf001).collect():
        g = growth.get(mapping.get(r.ticker))
        assert r.growth_filing == g
        if r.pe and r.pe > 0 and g and g > 0:
            assert r.peg_filing == pytest.approx(r.pe / (g * 100))
        else:
            assert r.peg_filing is None


def test_graham_values(spark, sf001):
    import math
    from pyspark.sql import functions as F

    stocks = jobs.stock_quotes(spark, sf001)
    day = stocks.agg(F.max("capture_date")).first()[0]
    want = {r.ticker: r for r in stocks.where(F.col("capture_date") == day).collect()}
    got = {r.ticker: r for r in jobs.graham_values(spark, sf001).collect()}
    assert set(got) == set(want)
    for t, r in got.items():
        w = want[t]
        if w.eps and w.bvps and w.eps > 0 and w.bvps > 0:
            assert r.graham_value == pytest.approx(math.sqrt(22.5 * w.eps * w.bvps))
            assert r.margin == pytest.approx(r.graham_value / w.price - 1)
        else:
            assert r.graham_value is None and r.margin is None


def test_duplicate_statement_lines(spark):
    # Made-up lines: source_file, row_no, cd_conta, ds_conta.
    lines = spark.createDataFrame([
        ("a", 1, "3.01", "Receita"), ("a", 1, "3.01", "Receita"), ("a", 2, "3.01", "Receita"),
        ("a", 3, None, "x"), ("a", 4, "x", None), ("a", 5, None, "x"), ("a", 6, "", "x"),
        ("a", 7, "x", "1:y"), ("a", 8, "x1:", "y"), ("a", 9, None, None), ("a", 10, None, None),
        ("b", 1, "3.01", "Receita"), ("b", None, "3.02", "Custo"), ("b", None, "3.02", "Custo"), (None, 1, "3.01", "Receita"),
    ], "source_file string, row_no long, cd_conta string, ds_conta string")
    found = {r.source_file: tuple(r[1:]) for r in duplicate_statement_lines(lines).collect()}
    assert found == {"a": (11, 10, 1, 3), "b": (3, 2, 1, 0)}
    assert duplicate_statement_lines(lines.limit(0)).collect() == []
