"""The daily job: per landed capture build stock and fund quotes, gate them and publish.

Quote tables are written partitioned by capture_date with dynamic partition
overwrite, so rerunning a capture (late or refetched pages) replaces only its
own partition. Snapshots are published per passing capture in their own
committed folder (see `publish`); the live snapshot is the latest committed
capture, so an older capture reprocessed late never replaces a newer one.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.operators.quotes import FUNDS, STOCKS
from fundlake.plans import publish

STOCK_FLOOR = 300
FUND_FLOOR = 300

# Field names of the published quotes document, from the table columns.
EXPORT_FIELDS = {
    "price": "preco", "pe": "pl", "pb": "pvp", "dividend_yield": "dy", "eps": "lpa", "bvps": "vpa",
    "growth": "g", "roe": "roe", "liquidity": "liq_2m", "name": "nome", "segment": "segmento",
}
STOCK_DOC_FIELDS = ["preco", "pl", "pvp", "dy", "lpa", "vpa", "g", "roe", "liq_2m", "nome"]
FUND_DOC_FIELDS = ["preco", "pvp", "dy", "lpa", "vpa", "g", "segmento", "liq_2m", "nome"]


def run_stamp() -> str:
    """UTC run time to the second, ISO 8601 with offset."""
    return datetime.now(timezone.utc).isoformat(timespec="seconds")


def quote_publish_gate(meta: DataFrame, stocks: DataFrame, funds: DataFrame,
                       stock_floor: int = STOCK_FLOOR, fund_floor: int = FUND_FLOOR) -> DataFrame:
    """(capture_date, dataset, n_rows, minimum, passed) for every capture day in the pages."""
    days = meta.select("capture_date").distinct()
    counts = (
        stocks.select("capture_date", "ticker", F.lit(STOCKS).alias("dataset"))
        .unionByName(funds.select("capture_date", "ticker", F.lit(FUNDS).alias("dataset")))
        .groupBy("capture_date", "dataset").agg(F.count_distinct("ticker").alias("n_rows"))
    )
    floors = F.when(F.col("dataset") == STOCKS, F.lit(stock_floor)).otherwise(F.lit(fund_floor))
    return (
        days.select("capture_date", F.explode(F.array(F.lit(STOCKS), F.lit(FUNDS))).alias("dataset"))
        .join(counts, ["capture_date", "dataset"], "left")
        .select("capture_date", "dataset", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                floors.cast("long").alias("minimum"))
        .withColumn("passed", F.col("n_rows") >= F.col("minimum"))
    )


def refresh_status(meta: DataFrame, stocks: DataFrame, funds: DataFrame,
                   stock_floor: int = STOCK_FLOOR, fund_floor: int = FUND_FLOOR) -> DataFrame:
    """(capture_date, n_stocks, n_funds, passed, live_capture) per capture day in date order.

    live_capture is a running max over the per-day rows; there is one row per
    calendar day, so that ordered window stays small whatever the data size.
    """
    days = meta.select("capture_date").distinct()
    ns = stocks.groupBy("capture_date").agg(F.count("*").alias("n_stocks"))
    nf = funds.groupBy("capture_date").agg(F.count("*").alias("n_funds"))
    status = (
        days.join(ns, "capture_date", "left").join(nf, "capture_date", "left")
        .select("capture_date", F.coalesce("n_stocks", F.lit(0)).cast("long").alias("n_stocks"),
                F.coalesce("n_funds", F.lit(0)).cast("long").alias("n_funds"))
        .withColumn("passed", (F.col("n_stocks") >= stock_floor) & (F.col("n_funds") >= fund_floor))
    )
    w = Window.orderBy("capture_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return status.withColumn("live_capture", F.max(F.when(F.col("passed"), F.col("capture_date"))).over(w))


def export_rows(stocks: DataFrame, funds: DataFrame, passed_days: DataFrame) -> DataFrame:
    """Flattened quotes documents of the passing captures, in the document's field names."""
    def fields(df, kind):
        cols = {c: (F.col(c) if c in df.columns else F.lit(None)) for c in EXPORT_FIELDS}
        return df.join(passed_days, "capture_date", "left_semi").select(
            "capture_date", F.lit(kind).alias("kind"), "ticker",
            *[cols[c].cast("string" if c in ("name", "segment") else "double").alias(EXPORT_FIELDS[c])
              for c in EXPORT_FIELDS],
        )
    order = ["capture_date", "kind", "ticker", "preco", "pl", "pvp", "dy", "lpa", "vpa", "g", "roe", "liq_2m",
             "nome", "segmento"]
    return fields(stocks, STOCKS).unionByName(fields(funds, FUNDS)).select(*order)


def snapshot_documents(rows: DataFrame, stamp: str) -> DataFrame:
    """One JSON document per capture: {atualizado_em, acoes, fiis}, null fields kept.

    Each document holds one capture's listed securities (bounded by the
    exchange's listings, not by data volume).
    """
    stock_rec = F.struct(*STOCK_DOC_FIELDS)
    fund_rec = F.struct(*FUND_DOC_FIELDS)
    entry = F.when(F.col("kind") == STOCKS, F.struct("ticker", stock_rec.alias("r")))
    fentry = F.when(F.col("kind") == FUNDS, F.struct("ticker", fund_rec.alias("r")))
    docs = rows.groupBy("capture_date").agg(
        F.map_from_entries(F.collect_list(entry)).alias("acoes"),
        F.map_from_entries(F.collect_list(fentry)).alias("fiis"),
    )
    doc = F.struct(F.lit(stamp).alias("atualizado_em"), "acoes", "fiis")
    return docs.select("capture_date", F.to_json(doc, {"ignoreNullFields": "false"}).alias("value"))


def publish_captures(spark: SparkSession, rows: DataFrame, target: str, batch: str | None = None) -> None:
    """Write the documents of the captures in `rows` as one new version below `target`, then switch to it.

    The marker names the live capture. Without rows nothing is published, and a version whose latest
    capture is older than the live one stays unmarked, so readers keep what they have. With `batch`, the version
    carries that name, and a batch that was published before is not published again. Names must sort in
    the order of the batches.
    """
    latest = rows.agg(F.max("capture_date")).first()[0]
    if latest is None:
        return
    version = publish.new_version()
    if batch is not None:
        if any(name.startswith(f"{batch}-") for name in publish.committed_versions(spark, target)):
            return
        version = f"{batch}-{version}"
    live = publish.live_version(spark, target)
    folder = f"{target}/{version}"
    snapshot_documents(rows, run_stamp()).repartition("capture_date").write.partitionBy("capture_date").text(folder)
    if live is None or str(latest) >= publish.read_marker(spark, f"{target}/{live}"):
        publish.write_marker(spark, folder, str(latest))


def _replace_days(df: DataFrame, path: str) -> DataFrame:
    """Replace the capture days that `df` holds in the table at `path`; returns the table."""
    (df.repartition("capture_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("capture_date").parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def run_daily(spark: SparkSession, stocks: DataFrame, funds: DataFrame, meta: DataFrame, target: str,
              stock_floor: int = STOCK_FLOOR, fund_floor: int = FUND_FLOOR) -> DataFrame:
    """Write quote tables, gate each capture and publish passing snapshots under `target`.

    Returns the refresh status read back from what was written.
    """
    s, f = _replace_days(stocks, f"{target}/stock_quotes"), _replace_days(funds, f"{target}/fund_quotes")
    status = refresh_status(meta, s, f, stock_floor, fund_floor)
    status.write.mode("overwrite").parquet(f"{target}/refresh_status")
    status = spark.read.schema(status.schema).parquet(f"{target}/refresh_status")
    publish_captures(spark, export_rows(s, f, status.where("passed").select("capture_date")), f"{target}/snapshots")
    return status
