"""Graph jobs over listings and aliases: issuer clusters and alias chains.

Both iterate joins on the driver's loop, one Spark job per round, cutting the
lineage each round with a reliable checkpoint in the cluster's checkpoint
folder so a lost executor recomputes one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.text import clean_ticker, pystrip
from fundlake.operators.listings import MERGED_LISTINGS_SQL
from fundlake.session import checkpoint_root

def _cut(df: DataFrame) -> DataFrame:
    """Materialize and truncate lineage in the shared checkpoint folder."""
    spark = df.sparkSession
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark) + "/rdd")
    return df.checkpoint(eager=True)


def issuer_edges(listing_rows: DataFrame, aliases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes(node, node_type), edges(src, dst)) of the ticker/cnpj graph."""
    t = clean_ticker(F.col("codigo_negociacao"))
    c = pystrip(F.col("cnpj_companhia"))
    listed = listing_rows.select(t.alias("ticker"), c.alias("cnpj"))
    tick_nodes = listed.select(F.col("ticker").alias("node")).where(F.coalesce("node", F.lit("")) != "")
    cnpj_nodes = listed.select(F.col("cnpj").alias("node")).where(F.coalesce("node", F.lit("")) != "")
    a = aliases.select(clean_ticker(F.col("ticker")).alias("src"), clean_ticker(F.col("sibling")).alias("dst"))
    alias_nodes = a.select(F.col("src").alias("node")).unionByName(a.select(F.col("dst").alias("node"))).where(
        F.coalesce("node", F.lit("")) != "")
    nodes = (
        tick_nodes.withColumn("node_type", F.lit("ticker"))
        .unionByName(alias_nodes.withColumn("node_type", F.lit("ticker")))
        .unionByName(cnpj_nodes.withColumn("node_type", F.lit("cnpj")))
        .distinct()
    )
    edges = (
        listed.where((F.coalesce("ticker", F.lit("")) != "") & (F.coalesce("cnpj", F.lit("")) != ""))
        .select(F.col("ticker").alias("src"), F.col("cnpj").alias("dst"))
        .unionByName(a.where((F.coalesce("src", F.lit("")) != "") & (F.coalesce("dst", F.lit("")) != "")))
        .distinct()
    )
    return nodes, edges


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node text of each connected component.

    Min-label propagation with pointer jumping: each round every node takes the
    smallest label among itself and its neighbours, then the label of its
    label, so chains collapse in logarithmic rounds. Labels only decrease, so
    the loop runs until no label changes, however long the chains. The min
    aggregations combine map-side, so a company with very many tickers stays
    cheap.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    labels = _cut(nodes.select("node", F.col("node").alias("label")).distinct())
    while True:
        neighbour = (
            both.join(labels.withColumnRenamed("node", "dst").withColumnRenamed("label", "nl"), "dst")
            .groupBy(F.col("src").alias("node")).agg(F.min("nl").alias("nl"))
        )
        step = labels.join(neighbour, "node", "left").select(
            "node", F.least("label", F.coalesce("nl", "label")).alias("label"))
        jumped = (
            step.join(step.select(F.col("node").alias("label"), F.col("label").alias("ll")), "label", "left")
            .select("node", F.least("label", F.coalesce("ll", "label")).alias("label"))
        )
        jumped = _cut(jumped)
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")).limit(1).count()
        labels = jumped
        if changed == 0:
            break
    return labels.withColumnRenamed("label", "component")


def issuer_components(listing_rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """(node, node_type, component, size) over all listing years and aliases."""
    nodes, edges = issuer_edges(listing_rows, aliases)
    typed = nodes.groupBy("node").agg(F.min("node_type").alias("node_type"))
    comp = connected_components(typed.select("node"), edges)
    sizes = comp.groupBy("component").agg(F.count("*").alias("size"))
    return typed.join(comp, "node").join(sizes, "component").select("node", "node_type", "component", "size")


def alias_closure(aliases: DataFrame, listed: DataFrame) -> DataFrame:
    """(ticker, resolved, hops): follow sibling links from each alias ticker to a listed ticker.

    Aliases form a functional graph (one sibling per ticker). Pointer doubling
    resolves every chain in O(log n) rounds: a listed ticker and a ticker with
    no alias are fixed points; after the rounds a pointer that is still not at
    a fixed point sits on a cycle. Dead ends and cycles give null.
    """
    listed_set = listed.select("ticker").distinct().withColumn("listed", F.lit(True))
    a = aliases.select("ticker", "sibling")
    # next pointer and distance for every node that appears
    nodes = a.select("ticker").unionByName(a.select(F.col("sibling").alias("ticker"))).distinct()
    state = (
        nodes.join(listed_set, "ticker", "left").join(a, "ticker", "left")
        .select(
            "ticker",
            F.when(F.col("listed") | F.col("sibling").isNull(), F.col("ticker")).otherwise(F.col("sibling")).alias("nxt"),
            F.when(F.col("listed") | F.col("sibling").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("dist"),
            F.coalesce("listed", F.lit(False)).alias("listed"),
        )
    )
    state = _cut(state)
    # 2**rounds >= number of nodes: every chain to a fixed point is covered.
    rounds = max(1, state.count()).bit_length() + 1
    for _ in range(rounds):
        hop = state.select(F.col("ticker").alias("nxt"), F.col("nxt").alias("nxt2"), F.col("dist").alias("d2"))
        new = state.join(hop, "nxt", "left").select(
            "ticker", F.coalesce("nxt2", "nxt").alias("nxt"), (F.col("dist") + F.coalesce("d2", F.lit(0))).alias("dist"),
            "listed",
        )
        new = _cut(new)
        changed = new.join(state.select("ticker", F.col("nxt").alias("old")), "ticker").where(
            F.col("nxt") != F.col("old")).limit(1).count()
        state = new
        if changed == 0:
            break
    end = state.select(F.col("ticker").alias("nxt"), F.col("listed").alias("end_listed"))
    resolved = state.join(end, "nxt", "left")
    ok = F.coalesce("end_listed", F.lit(False))
    return a.select("ticker").join(resolved, "ticker").select(
        "ticker", F.when(ok, F.col("nxt")).alias("resolved"), F.when(ok, F.col("dist")).cast("int").alias("hops"),
    )


# Reference SQL (DuckDB) of issuer_components: every node's reachable set by a recursive walk, the
# component its smallest member.
ISSUER_COMPONENTS_SQL = r"""
WITH RECURSIVE lr AS (
  SELECT upper(regexp_replace(codigo_negociacao, '^\s+|\s+$', '', 'g')) AS ticker,
         regexp_replace(cnpj_companhia, '^\s+|\s+$', '', 'g') AS cnpj
  FROM listing_rows
), al AS (
  SELECT upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS src,
         upper(regexp_replace(sibling, '^\s+|\s+$', '', 'g')) AS dst
  FROM ticker_aliases
), nodes AS (
  SELECT ticker AS node, 'ticker' AS node_type FROM lr WHERE coalesce(ticker, '') <> ''
  UNION SELECT cnpj, 'cnpj' FROM lr WHERE coalesce(cnpj, '') <> ''
  UNION SELECT src, 'ticker' FROM al WHERE coalesce(src, '') <> ''
  UNION SELECT dst, 'ticker' FROM al WHERE coalesce(dst, '') <> ''
), e AS (
  SELECT ticker AS a, cnpj AS b FROM lr WHERE coalesce(ticker, '') <> '' AND coalesce(cnpj, '') <> ''
  UNION SELECT src, dst FROM al WHERE coalesce(src, '') <> '' AND coalesce(dst, '') <> ''
), u AS (
  SELECT a, b FROM e UNION SELECT b, a FROM e
), reach(node, other) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT r.node, u.b FROM reach r JOIN u ON u.a = r.other
), comp AS (
  SELECT node, min(other) AS component FROM reach GROUP BY node
)
SELECT n.node, n.node_type, c.component, count(*) OVER (PARTITION BY c.component) AS size
FROM nodes n JOIN comp c USING (node)
"""

# Reference SQL (DuckDB) of alias_closure: walk each alias chain link by link, stopping at a listed
# ticker or before a revisit.
ALIAS_CLOSURE_SQL = f"""
WITH RECURSIVE m AS ({MERGED_LISTINGS_SQL}),
walk(start, cur, hops, seen) AS (
  SELECT ticker, ticker, 0, [ticker] FROM ticker_aliases
  UNION ALL
  SELECT w.start, a.sibling, w.hops + 1, list_append(w.seen, a.sibling)
  FROM walk w JOIN ticker_aliases a ON a.ticker = w.cur
  WHERE w.cur NOT IN (SELECT ticker FROM m) AND NOT list_contains(w.seen, a.sibling)
)
SELECT a.ticker, h.cur AS resolved, CAST(h.hops AS INT) AS hops
FROM ticker_aliases a
LEFT JOIN (SELECT * FROM walk WHERE cur IN (SELECT ticker FROM m)) h ON h.start = a.ticker
"""
