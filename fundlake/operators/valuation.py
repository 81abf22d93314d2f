"""Valuations: over time from the filings known then, beside the medians of a sector, and by price and return on capital."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.text import pystrip
from fundlake.operators.quotes import STOCKS, last_tradable_rows, typed_rows, utc_date
from fundlake.sources.archives import archive_year

# Folded screener header -> column of the two figures that the magic formula ranks.
MAGIC_FORMULA_COLUMNS = {"ev/ebit": "ev_ebit", "roic": "roic"}


def landed_archives(members: DataFrame, before_year: int) -> Column:
    """An array of (year, landed): each statement archive before `before_year`, and the UTC day its last member landed.

    There is one entry for each landed archive, however much it holds, so the list goes through the driver.
    """
    archives = (
        members.where(F.col("archive").startswith("dfp_")).groupBy(archive_year(F.col("archive")).alias("year"))
        .agg(F.max(utc_date("landed_at")).alias("landed")).where(F.col("year") < before_year)
    )
    rows = sorted((r.year, r.landed) for r in archives.collect())
    entry = lambda year, landed: F.struct(F.lit(year).alias("year"), F.lit(landed).alias("landed"))
    return F.array(*[entry(*r) for r in rows]) if rows else F.array().cast("array<struct<year: int, landed: date>>")


def valuation_history(stocks: DataFrame, companies: DataFrame, capital: DataFrame, income: DataFrame, archives: Column,
                      n_years: int = 5) -> DataFrame:
    """Market value and price/earnings of every stock on every capture day, from the filings known on that day.

    `archives` lists the filing years with the day each landed; a year is known from the day after. Shares come from
    the newest known year, and income from the newest known year with a value among the `n_years` up to that one. So
    an archive that lands later changes no earlier day. Companies have one row of `capital` and one of `income` a year.
    """
    years = F.transform(F.filter(archives, lambda a: a["landed"] < F.col("capture_date")), lambda a: a["year"])
    # One entry for each filing year of a company.
    incomes = income.groupBy("cnpj").agg(F.map_from_entries(F.collect_list(F.struct("year", "value"))).alias("incomes"))
    held = F.filter("known", lambda y: (y > F.col("year") - n_years) & F.map_contains_key(F.col("incomes"), y))
    market_cap = F.col("price") * F.col("outstanding")
    return (
        stocks.select("capture_date", "ticker", "price", years.alias("known")).withColumn("year", F.array_max("known"))
        .join(companies.select("ticker", "cnpj"), "ticker")
        .join(capital.select("cnpj", "year", "outstanding"), ["cnpj", "year"])
        .join(incomes, "cnpj", "left")
        .select("capture_date", "ticker", "price", F.col("year").alias("filing_year"), "outstanding", market_cap.alias("market_cap"),
                F.array_max(held).alias("latest_year"), "incomes")
        .withColumn("latest_income", F.try_element_at("incomes", "latest_year")).drop("incomes")
        .withColumn("filing_pe", F.try_divide("market_cap", "latest_income"))
    )


def company_sectors(registry_rows: DataFrame) -> DataFrame:
    """(cnpj, sector): the sector of each company's last registry row that names one."""
    rows = registry_rows.select("row_no", pystrip(F.col("cnpj_cia")).alias("cnpj"), pystrip(F.col("setor_ativ")).alias("sector"))
    return rows.where((F.col("sector") != "") & F.col("cnpj").isNotNull()).groupBy("cnpj").agg(F.max_by("sector", "row_no").alias("sector"))


def sector_peers(latest_stocks: DataFrame, companies: DataFrame, sectors: DataFrame) -> DataFrame:
    """Each stock's price ratios and dividend yield beside the exact medians of its sector.

    Only positive ratios enter a median, since a loss or negative equity has no meaningful one; a stock without a positive
    ratio has no gap. The medians run over the listed stocks of a sector, the stock itself included.
    """
    stocks = (
        latest_stocks.select("ticker", "pe", "pb", "dividend_yield").join(companies.select("ticker", "cnpj"), "ticker")
        .join(sectors, "cnpj")
    )
    positive = lambda c: F.when(F.col(c) > 0, F.col(c))
    medians = stocks.groupBy("sector").agg(
        F.count("*").alias("n_stocks"), F.median(positive("pe")).alias("sector_pe"), F.median(positive("pb")).alias("sector_pb"),
        F.median("dividend_yield").alias("sector_yield"))
    gap = lambda c: (positive(c) / F.col(f"sector_{c}") - 1).alias(f"{c}_gap")
    return stocks.join(medians, "sector").select(
        "ticker", "sector", "n_stocks", "pe", "sector_pe", gap("pe"), "pb", "sector_pb", gap("pb"), "dividend_yield", "sector_yield")


def magic_formula_ranks(rows: DataFrame) -> DataFrame:
    """Stocks ranked on each capture day by cheapness and return on capital together, from the rows of the stock pages.

    A stock takes part with positive enterprise value to operating profit and any return on capital. Equal values share a
    rank and leave the next ones out. A capture day holds one row for each listed stock, so its ranking fits one task.
    """
    quotes = last_tradable_rows(typed_rows(rows, STOCKS, MAGIC_FORMULA_COLUMNS)).where((F.col("ev_ebit") > 0) & F.col("roic").isNotNull())
    rank = lambda *order: F.rank().over(Window.partitionBy("capture_date").orderBy(*order)).cast("long")
    ranked = quotes.select("capture_date", "ticker", "ev_ebit", "roic", rank("ev_ebit").alias("value_rank"), rank(F.desc("roic")).alias("quality_rank"))
    return ranked.withColumn("total_rank", rank(F.col("value_rank") + F.col("quality_rank")))
