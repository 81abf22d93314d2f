"""Monitoring and analysis built on the quote and filing tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.numbers import br_number
from fundlake.functions.text import clean_ticker, pystrip
from fundlake.operators.income import NET_INCOME_BY_YEAR_SQL
from fundlake.operators.quotes import SEGMENT_HEADER, TICKER_HEADER

# Relative standard deviation of the distinct-count sketch: 0.5 % keeps the
# estimate within 2 % of the exact count with a four-sigma margin.
DISTINCT_RSD = 0.005
# Percentile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


# ------------------------------------------------------------------ pages

def page_errors(parsed: DataFrame) -> DataFrame:
    """(page_id, kind, capture_date, http_status, reason) for pages that yield no table."""
    return parsed.where(F.col("error").isNotNull()).select(
        "page_id", "kind", "capture_date", "http_status", F.col("error").alias("reason")).dropDuplicates(["page_id"])


def locale_number_typing(rows: DataFrame) -> DataFrame:
    """Every numeric cell typed with the Brazilian-notation rule."""
    cells = rows.select("page_id", "row_pos", F.explode("cells").alias("header", "raw"))
    return cells.where(~F.col("header").isin(TICKER_HEADER, SEGMENT_HEADER)).select(
        "page_id", "row_pos", "header", "raw", br_number(F.col("raw")).alias("value")
    )


def row_ticker() -> Column:
    """The row's ticker; null when blank."""
    return F.nullif(clean_ticker(F.try_element_at(F.col("cells"), F.lit(TICKER_HEADER))), F.lit(""))


_DAY_MICROS = 86_400_000_000


def is_late(meta_fetched: str = "fetched_at", meta_date: str = "capture_date"):
    """Fetched on a later UTC calendar day than the capture day (independent of the session time zone)."""
    return F.floor(F.unix_micros(F.col(meta_fetched)) / _DAY_MICROS) > F.unix_date(F.col(meta_date))


def late_pages(meta: DataFrame) -> DataFrame:
    """Pages fetched on a later UTC date than their capture day, with the delay in hours."""
    start = F.unix_date(F.col("capture_date")).cast("long") * _DAY_MICROS
    return meta.where(is_late()).select(
        "page_id", "kind", "capture_date", "fetched_at",
        ((F.unix_micros("fetched_at") - start) / F.lit(3.6e9)).alias("delay_hours"),
    )


def page_facts(parsed: DataFrame) -> DataFrame:
    """One row per page: its attributes, the number of its table rows, whether it failed, and its tickers."""
    attributes = ["kind", "capture_date", "fetched_at", "url"]
    return parsed.groupBy("page_id").agg(
        *[F.first(c).alias(c) for c in attributes],
        F.coalesce(F.max("row_pos") + 1, F.lit(0)).alias("rows"),
        F.max(F.col("error").isNotNull()).alias("failed"),
        F.collect_set(row_ticker()).alias("tickers"),
    )


def capture_completeness(facts: DataFrame) -> DataFrame:
    """Per capture day and kind: pages, urls, failed, refetched, rows, tickers and late pages."""
    key = ["capture_date", "kind"]
    base = facts.groupBy(*key).agg(
        F.count("*").alias("pages"), F.count_distinct("url").alias("urls"), F.count_if("failed").alias("failed"),
        F.sum("rows").alias("rows"), F.count_if(is_late()).alias("late"))
    refetched = (
        facts.groupBy(*key, "url").agg(F.count("*").alias("n"))
        .groupBy(*key).agg(F.count_if(F.col("n") > 1).alias("refetched"))
    )
    tickers = (
        facts.select(*key, F.explode("tickers").alias("ticker")).distinct()
        .groupBy(*key).agg(F.count("*").alias("tickers"))
    )
    return base.join(refetched, key, "left").join(tickers, key, "left").select(
        *key, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
                ("pages", "urls", "failed", "refetched", "rows", "tickers", "late")])


def approx_distinct_tickers(parsed: DataFrame) -> DataFrame:
    """Sketch estimate of distinct tickers per capture day and kind (HyperLogLog++)."""
    return parsed.groupBy("capture_date", "kind").agg(
        F.approx_count_distinct(row_ticker(), DISTINCT_RSD).cast("double").alias("tickers_est"))


def row_count_alarms(gate: DataFrame, before: int = 20, least: float = 0.75) -> DataFrame:
    """(capture_date, dataset, n_rows, usual, alarm): captures far smaller than the median of the `before` ones ahead of them.

    The median hardly moves with one bad capture, and follows a slow decline. A dataset has one row for each capture day.
    """
    earlier = Window.partitionBy("dataset").orderBy("capture_date").rowsBetween(-before, -1)
    counts = F.array_sort(F.collect_list("n_rows").over(earlier))  # at most `before` of them
    middle = lambda at: F.try_element_at("counts", F.floor(at).cast("int") + 1)
    usual = (middle((F.size("counts") - 1) / 2) + middle(F.size("counts") / 2)) / 2
    return gate.select("capture_date", "dataset", "n_rows", counts.alias("counts")).select(
        "capture_date", "dataset", "n_rows", F.when(F.size("counts") > 0, usual).alias("usual")).withColumn(
        "alarm", F.coalesce(F.col("n_rows") < least * F.col("usual"), F.lit(False)))


# ------------------------------------------------------------------ quotes

def top_k(df: DataFrame, keys: list[str], value: str, k: int = 10) -> DataFrame:
    """Rows with the k greatest non-null values per key, ranked 1..k, ties by ticker.

    The rank filter runs as a window group limit: each partition keeps its own
    top k before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(value).desc(), F.col("ticker").asc())
    return (
        df.where(F.col(value).isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(*keys, F.col("rank").cast("int"), "ticker", value)
    )


def fund_segment_summary(funds: DataFrame) -> DataFrame:
    seg = F.coalesce(pystrip(F.col("segment")), F.lit(""))
    return funds.groupBy("capture_date", seg.alias("segment")).agg(
        F.count("*").alias("n_funds"), F.avg("dividend_yield").alias("mean_dy"), F.avg("pb").alias("mean_pb")
    )


def price_returns(history: DataFrame) -> DataFrame:
    """Capture-to-capture return per kind and ticker (one row per day per ticker, so groups stay small)."""
    w = Window.partitionBy("kind", "ticker").orderBy("capture_date")
    prev = history.select(
        "kind", "ticker", "capture_date", "price",
        F.lag("capture_date").over(w).alias("prev_date"), F.lag("price").over(w).alias("prev_price"),
    )
    return prev.where(F.col("prev_date").isNotNull()).select(
        "kind", "ticker", "capture_date", "prev_date", "prev_price",
        (F.try_divide(F.col("price"), F.col("prev_price")) - 1).alias("ret"),
    )


def approx_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float], names: list[str]) -> DataFrame:
    """Percentile sketch per key; each returned value is one of the group's values."""
    q = F.percentile_approx(value, probs, QUANTILE_ACCURACY)
    out = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(q.alias("q"), F.count("*").alias("n"))
    return out.select(*keys, "n", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def delisting_candidates(shown: DataFrame, days: int = 20) -> DataFrame:
    """Stocks shown on the screener in the last `days` capture days but never tradable there.

    `shown` is (capture_date, ticker, tradable), one row per stock row of a page.
    """
    # The window is a top-k of days (at most `days` rows), so it is broadcast.
    window_days = shown.select("capture_date").distinct().orderBy(F.col("capture_date").desc()).limit(days)
    return (
        shown.where(F.coalesce("ticker", F.lit("")) != "").join(F.broadcast(window_days), "capture_date")
        .groupBy("ticker").agg(F.count_distinct("capture_date").alias("days_seen"), F.max("tradable").alias("traded"))
        .where(~F.col("traded")).select("ticker", "days_seen")
    )


# ------------------------------------------------------------------ filings

def filing_eps_by_year(fundamentals: DataFrame) -> DataFrame:
    return (
        fundamentals.where(F.col("outstanding") > 0)
        .select("ticker", "outstanding", F.explode("income_by_year").alias("year", "income"))
        .select("ticker", F.col("year").cast("int").alias("year"), "income", "outstanding",
                (F.col("income") / F.col("outstanding")).alias("eps"))
    )


def earnings_growth(income: DataFrame) -> DataFrame:
    """Compound annual growth of net income between each company's first and last year with a value."""
    g = income.groupBy("cnpj").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.min_by("value", "year").alias("first_value"), F.max_by("value", "year").alias("last_value"),
    )
    ok = (F.col("first_value") > 0) & (F.col("last_value") > 0) & (F.col("last_year") != F.col("first_year"))
    cagr = F.pow(F.col("last_value") / F.col("first_value"),
                 F.lit(1.0) / (F.col("last_year") - F.col("first_year"))) - 1
    return g.select("cnpj", F.col("first_year").cast("int"), F.col("last_year").cast("int"), "first_value",
                    "last_value", F.when(ok, cagr).alias("cagr"))


def income_yoy_change(income: DataFrame) -> DataFrame:
    prior = income.select("cnpj", (F.col("year") + 1).alias("year"), F.col("value").alias("prior"))
    change = F.col("value") - F.col("prior")
    return income.select("cnpj", "year", "value").join(prior, ["cnpj", "year"], "left").select(
        "cnpj", F.col("year").cast("int"), "value", "prior", change.alias("change"),
        F.try_divide(change, F.abs("prior")).alias("pct_change"),
    )


def latest_income(fundamentals: DataFrame) -> DataFrame:
    """(ticker, latest_year, latest_income) from each ticker's greatest income year."""
    years = F.array_max(F.transform(F.map_keys("income_by_year"), lambda k: k.cast("int")))
    return fundamentals.select(
        "ticker", years.alias("latest_year"),
        F.try_element_at("income_by_year", years.cast("string")).alias("latest_income"),
    )


def filing_valuation(fundamentals: DataFrame, latest_stocks: DataFrame) -> DataFrame:
    base = fundamentals.where(F.col("outstanding").isNotNull())
    li = latest_income(base)
    market_cap = F.col("price") * F.col("outstanding")
    return (
        base.select("ticker", "outstanding")
        .join(latest_stocks.select("ticker", "price"), "ticker", "left")
        .join(li, "ticker", "left")
        .select("ticker", "price", "outstanding", market_cap.alias("market_cap"),
                F.col("latest_year").cast("int"), "latest_income",
                F.try_divide(market_cap, F.col("latest_income")).alias("filing_pe"))
    )


def screener_vs_filing_eps(latest_stocks: DataFrame, filing_eps: DataFrame) -> DataFrame:
    last = filing_eps.groupBy("ticker").agg(F.max_by(F.struct("year", "eps"), "year").alias("f"))
    diff = F.abs(F.col("screener_eps") - F.col("filing_eps"))
    return (
        latest_stocks.where(F.col("eps").isNotNull()).select("ticker", F.col("eps").alias("screener_eps"))
        .join(last, "ticker")
        .select("ticker", F.col("f.year").cast("int").alias("year"), "screener_eps", F.col("f.eps").alias("filing_eps"))
        .select("ticker", "year", "screener_eps", "filing_eps",
                F.try_divide(diff, F.abs("filing_eps")).alias("rel_diff"))
    )


# Reference SQL (DuckDB) of late_pages.
LATE_PAGES_SQL = """
SELECT DISTINCT page_id, kind, capture_date, fetched_at,
       epoch_us(fetched_at - CAST(capture_date AS TIMESTAMPTZ)) / 3.6e9 AS delay_hours
FROM (SELECT page_id, kind, capture_date, fetched_at AT TIME ZONE 'UTC' AS fetched_utc, fetched_at FROM screener_pages)
WHERE CAST(fetched_utc AS DATE) > capture_date
"""

# Reference SQL (DuckDB) of income_yoy_change.
INCOME_YOY_CHANGE_SQL = f"""
WITH net_income_by_year AS ({NET_INCOME_BY_YEAR_SQL})
SELECT a.cnpj, a.year, a.value, b.value AS prior, a.value - b.value AS change,
       (a.value - b.value) / nullif(abs(b.value), 0) AS pct_change
FROM net_income_by_year a LEFT JOIN net_income_by_year b ON a.cnpj = b.cnpj AND b.year = a.year - 1
"""


def peg_ratios(latest_stocks: DataFrame, mapping: DataFrame, growth: DataFrame) -> DataFrame:
    """Price/earnings over growth (in percent) per active stock, from screener and from filings.

    peg_screener uses the screener's five-year revenue growth; peg_filing uses
    the compound growth of filed net income. Either is null unless the P/L and
    the growth are both positive.
    """
    def peg(g):
        return F.when((F.col("pe") > 0) & (g > 0), F.col("pe") / (g * 100))

    return (
        latest_stocks.select("ticker", "pe", F.col("growth").alias("growth_screener"))
        .join(mapping.select("ticker", "cnpj"), "ticker", "left")
        .join(growth.select("cnpj", F.col("cagr").alias("growth_filing")), "cnpj", "left")
        .select("ticker", "pe", "growth_screener", "growth_filing",
                peg(F.col("growth_screener")).alias("peg_screener"), peg(F.col("growth_filing")).alias("peg_filing"))
    )


# Graham's factor: 15 times earnings by 1.5 times book value.
GRAHAM_FACTOR = 22.5


def graham_values(latest_stocks: DataFrame) -> DataFrame:
    """Graham fair value sqrt(22.5 * eps * bvps) per stock of the latest capture, and the margin to price.

    Null unless both per-share figures are positive.
    """
    ok = (F.col("eps") > 0) & (F.col("bvps") > 0)
    value = F.when(ok, F.sqrt(F.lit(GRAHAM_FACTOR) * F.col("eps") * F.col("bvps")))
    return latest_stocks.select("capture_date", "ticker", "price", "eps", "bvps", value.alias("graham_value")).select(
        "*", (F.col("graham_value") / F.col("price") - 1).alias("margin"))

# Reference SQL (DuckDB) of earnings_growth_5y, over net_income_by_year.
EARNINGS_GROWTH_5Y_SQL = f"""
WITH n AS ({NET_INCOME_BY_YEAR_SQL}),
g AS (
  SELECT cnpj, min(year) AS first_year, max(year) AS last_year,
         arg_min(value, year) AS first_value, arg_max(value, year) AS last_value
  FROM n GROUP BY cnpj
)
SELECT cnpj, CAST(first_year AS INT) AS first_year, CAST(last_year AS INT) AS last_year, first_value, last_value,
       CASE WHEN first_value > 0 AND last_value > 0 AND last_year <> first_year
            THEN pow(last_value / first_value, 1.0 / (last_year - first_year)) - 1 END AS cagr
FROM g
"""
