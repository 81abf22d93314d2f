"""Backtests of stock indicators over the quote history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: SQL of each indicator. Stocks where it is null, as with a ratio of 0, form no group.
FACTORS = {
    "earnings_yield": "try_divide(1D, pe)",
    "book_yield": "try_divide(1D, pb)",
    "dividend_yield": "dividend_yield",
    "roe": "roe",
    "growth": "growth",
}


def forward_returns(stocks: DataFrame, held: int) -> DataFrame:
    """`stocks` with end_date, the `held`-th later capture day, and `ret`, the return up to a stock's last price until then.

    Days without such an end, and stocks without a later price, are left out.
    """
    # One row for each capture day: a small window, and safe to broadcast.
    in_order = Window.orderBy("capture_date")
    days = stocks.select("capture_date").distinct().select(
        "capture_date", F.row_number().over(in_order).alias("day_no"), F.lead("capture_date", held).over(in_order).alias("end_date"))
    later = Window.partitionBy("ticker").orderBy("day_no").rangeBetween(1, held)
    return (
        stocks.join(F.broadcast(days), "capture_date").withColumn("ret", F.last("price").over(later) / F.col("price") - 1)
        .where("end_date is not null and ret is not null").drop("day_no")
    )


def factor_backtest(stocks: DataFrame, held: int = 20, buckets: int = 5) -> DataFrame:
    """(capture_date, factor, bucket, end_date, n_stocks, mean_return): what groups of stocks, ordered by an indicator, earned.

    On every capture day, the stocks with a later price are ordered by each indicator, ties by ticker, and cut into
    `buckets` groups as equal as can be; the last holds the highest values. A group holds one exchange's stocks at most.
    """
    factors = F.array(*[F.struct(F.lit(name).alias("factor"), F.expr(value).alias("value")) for name, value in FACTORS.items()])
    valued = forward_returns(stocks, held).select("capture_date", "end_date", "ticker", "ret", F.explode(factors).alias("f")).select(
        "capture_date", "end_date", "ticker", "ret", "f.*").where(F.col("value").isNotNull())
    group = Window.partitionBy("capture_date", "factor")
    ranked = valued.select("*", (F.row_number().over(group.orderBy("value", "ticker")) - 1).alias("place"), F.count("*").over(group).alias("n"))
    return ranked.withColumn("bucket", F.expr(f"cast({buckets} * place div n + 1 as int)")).groupBy("capture_date", "factor", "bucket").agg(
        F.any_value("end_date").alias("end_date"), F.count("*").alias("n_stocks"), F.avg("ret").alias("mean_return")).select(
        "capture_date", "factor", "bucket", "end_date", "n_stocks", "mean_return")
