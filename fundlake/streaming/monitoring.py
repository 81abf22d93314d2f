"""Monitoring streams over landed screener pages: missed capture deadlines, and distinct tickers over many captures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.operators.analytics import row_ticker
from fundlake.operators.quotes import FUNDS, STOCKS, TICKER_HEADER
from fundlake.sources.html import parse_pages
from fundlake.streaming.state import KeyedState, landed_stream, run_available

#: Registers of a sketch, as a power of two: its error stays below 2 % by more than four standard deviations.
SKETCH_BITS = 16


# ------------------------------------------------------------------ deadlines

class DeadlineWatch:
    """Captures whose stock or fund pages were not all readable a day after their date.

    The state holds, for each capture and url, when a readable page was first fetched, and the latest fetch of all as the
    stream's clock. A batch judges the captures it touches and those later than all that were judged before.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.urls = KeyedState(spark, f"{root}/urls", ["capture_date", "kind", "url"], "capture_date", combine={"readable_at": F.min})
        self.clock = KeyedState(spark, f"{root}/clock", ["clock"], "clock", combine={"fetched_at": F.max})
        self.reports = KeyedState(spark, f"{root}/reports", ["capture_date", "kind"], "capture_date", order=["batch"])

    def _now(self):
        return self.clock.read().agg(F.max("fetched_at")).first()[0]

    def on_pages(self, pages: DataFrame, batch_id: int) -> None:
        parsed = parse_pages(pages.select("page_id", "kind", "capture_date", "fetched_at", "url", "html"), ())
        known = self.reports.read().agg(F.max("capture_date")).first()[0] if self.reports.exists() else None
        days = self.urls.merge(parsed.select(
            "capture_date", "kind", "url", F.when(F.col("error").isNull(), F.col("fetched_at")).alias("readable_at")), batch_id)
        self.clock.merge(pages.select(F.lit(0).alias("clock"), "fetched_at"), batch_id)
        now = self._now()
        if now is None:
            return
        due = F.col("capture_date").isin(days) if days else F.lit(False)
        if known:
            due = due | (F.col("capture_date") > F.lit(known))
        else:
            due = F.lit(True)
        self.reports.merge(self.judge(self.urls.read().where(due), now).withColumn("batch", F.lit(batch_id)), batch_id)

    @staticmethod
    def judge(urls: DataFrame, now) -> DataFrame:
        """(capture_date, kind, deadline, urls, missing, recovered) for both captures of each day whose deadline has passed by `now`."""
        deadline = F.timestamp_seconds((F.unix_date("capture_date") + 1).cast("long") * 86_400)
        in_time = F.coalesce(F.col("readable_at") < deadline, F.lit(False))
        due = urls.select("capture_date").distinct().where(deadline <= F.lit(now)).select(
            "capture_date", F.explode(F.array(F.lit(STOCKS), F.lit(FUNDS))).alias("kind"), deadline.alias("deadline"))
        counts = urls.groupBy("capture_date", "kind").agg(
            F.count("*").alias("urls"), F.count_if(~in_time).alias("missing"), F.count_if(~in_time & F.col("readable_at").isNotNull()).alias("recovered"))
        return due.join(counts, ["capture_date", "kind"], "left").select(
            "capture_date", "kind", "deadline", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("urls", "missing", "recovered")])

    def read(self) -> DataFrame:
        """The captures that missed their deadline, as far as is known."""
        return self.reports.read().where((F.col("missing") > 0) | (F.col("urls") == 0)).select(
            "capture_date", "kind", "deadline", "urls", "missing", "recovered")


def capture_deadline_stream(spark: SparkSession, folder: str, root: str, max_files: int | None = None) -> DataFrame:
    watch = DeadlineWatch(spark, root)
    run_available(landed_stream(spark, folder, "screener_pages", max_files), watch.on_pages, f"{root}/_checkpoints/deadlines")
    return watch.read()


# ------------------------------------------------------------------ distinct tickers

def rolling_distinct_tickers(spark: SparkSession, folder: str, root: str, captures: int = 30, max_files: int | None = None) -> DataFrame:
    """(capture_date, kind, days, tickers_est): distinct tickers over each capture and the ones before it, `captures` in all.

    The state holds one sketch for each capture, which new pages join wherever they belong. Windows unite sketches,
    so pages that were read once are never read again.
    """
    state = KeyedState(spark, f"{root}/ticker_sketches", ["capture_date", "kind"], "capture_date", combine={"tickers": F.hll_union_agg})

    def on_pages(pages: DataFrame, batch_id: int) -> None:
        rows = parse_pages(pages.select("page_id", "kind", "capture_date", "html"), (TICKER_HEADER,))
        state.merge(rows.groupBy("capture_date", "kind").agg(F.hll_sketch_agg(row_ticker(), F.lit(SKETCH_BITS)).alias("tickers")), batch_id)

    run_available(landed_stream(spark, folder, "screener_pages", max_files), on_pages, f"{root}/_checkpoints/ticker_sketches")
    # One row for each capture of a kind.
    window = Window.partitionBy("kind").orderBy("capture_date").rowsBetween(1 - captures, 0)
    return state.read().select(
        "capture_date", "kind", F.count("*").over(window).alias("days"),
        F.hll_union_agg("tickers").over(window).alias("tickers")).select(
        "capture_date", "kind", "days", F.hll_sketch_estimate("tickers").cast("double").alias("tickers_est"))
