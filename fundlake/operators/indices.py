"""Value-weighted price indices of the whole market and of each sector."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Name of the index over all stocks, with or without a sector.
WHOLE_MARKET = ""
START_LEVEL = 100.0


def market_indices(valued: DataFrame, companies: DataFrame, sectors: DataFrame) -> DataFrame:
    """The level of each index on every capture day since its first stock was valued.

    `valued` has the price and market value of each stock and day. A level moves by the mean price change since each stock's
    last valuation, weighted by the company's market value then; share classes of one company share its weight. A day on
    which no stock of the index can be compared leaves the level as it was.
    """
    # One entry for each capture day, however many stocks it has.
    days = [r[0] for r in valued.select("capture_date").distinct().orderBy("capture_date").collect()]
    stocks = valued.join(companies.select("ticker", "cnpj"), "ticker")
    last = F.lag(F.struct("price", "market_cap")).over(Window.partitionBy("ticker").orderBy("capture_date"))
    stepped = F.col("last").isNotNull()
    by_company = (
        stocks.withColumn("last", last).groupBy("capture_date", "cnpj")
        .agg(F.count_if(stepped).alias("n"), F.sum("last.market_cap").alias("held"),
             F.sum(F.col("last.market_cap") * F.col("price") / F.col("last.price")).alias("now"))
    )
    indices = F.array_distinct(F.array(F.lit(WHOLE_MARKET), F.coalesce("sector", F.lit(WHOLE_MARKET))))
    moves = (
        by_company.join(sectors, "cnpj", "left").select("capture_date", "n", "held", "now", F.explode(indices).alias("sector"))
        .groupBy("sector", "capture_date")
        .agg(F.sum("n").alias("n_stocks"), F.sum(F.try_divide("held", "n")).alias("held"), F.sum(F.try_divide("now", "n")).alias("now"))
    )
    by_day = F.map_from_entries(F.collect_list(F.struct("capture_date", F.struct("n_stocks", F.try_divide("now", "held").alias("change")))))
    all_days = F.array(*[F.lit(d) for d in days]) if days else F.array().cast("array<date>")
    # An index holds one small entry a day, so its days fit one row; they are laid out again over all capture days.
    spread = (
        moves.groupBy("sector").agg(F.min("capture_date").alias("first"), by_day.alias("moves"))
        .select("sector", "moves", F.explode(F.filter(all_days, lambda d: d >= F.col("first"))).alias("capture_date"))
        .select("sector", "capture_date", F.try_element_at("moves", "capture_date").alias("m"))
    )
    so_far = Window.partitionBy("sector").orderBy("capture_date").rowsBetween(Window.unboundedPreceding, 0)
    level = START_LEVEL * F.product(F.coalesce("m.change", F.lit(1.0))).over(so_far)
    return spread.select("capture_date", "sector", level.alias("level"), F.coalesce("m.n_stocks", F.lit(0)).cast("long").alias("n_stocks"))
