"""Daily quotes: typed, filtered stock and fund tables per capture day."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions.text import clean_ticker
from fundlake.sources.html import distinct_pages, table_rows, without_copies

STOCKS = "acoes"
FUNDS = "fiis"

# Folded screener header -> column, for each page kind.
STOCK_COLUMNS = {
    "cotacao": "price", "p/l": "pe", "p/vp": "pb", "div.yield": "dividend_yield",
    "cresc. rec.5a": "growth", "roe": "roe", "liq.2meses": "liquidity",
}
FUND_COLUMNS = {
    "cotacao": "price", "p/vp": "pb", "dividend yield": "dividend_yield", "liquidez": "liquidity",
}
TICKER_HEADER = "papel"
SEGMENT_HEADER = "segmento"

NEEDED_HEADERS = {
    STOCKS: [TICKER_HEADER, *STOCK_COLUMNS],
    FUNDS: [TICKER_HEADER, *FUND_COLUMNS, SEGMENT_HEADER],
}

STOCK_OUTPUT = ["capture_date", "ticker", "price", "pe", "pb", "dividend_yield", "eps", "bvps",
                "growth", "roe", "liquidity", "name"]
FUND_OUTPUT = ["capture_date", "ticker", "price", "pb", "dividend_yield", "eps", "bvps", "growth",
               "segment", "liquidity", "name"]
HISTORY_OUTPUT = ["capture_date", "kind", "ticker", "price", "pe", "pb", "dividend_yield", "eps", "bvps",
                  "growth", "roe", "liquidity", "segment", "name"]


def utc_date(column: str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(column) / 86_400_000_000).cast("int"))


def page_meta(pages: DataFrame) -> DataFrame:
    """One row of page attributes per page_id (html dropped before the shuffle)."""
    return distinct_pages(pages.select("page_id", "kind", "capture_date", "fetched_at", "url", "http_status"))


def kind_rows(pages: DataFrame, kind: str, keep: Collection[str] | None = None) -> DataFrame:
    """Table rows of the pages of one kind, with capture day and fetch time; the kind filter runs before the parse.

    With `keep`, only the cells below those headers.
    """
    chosen = pages.where(F.col("kind") == kind).select("page_id", "capture_date", "fetched_at", "html")
    return table_rows(chosen, keep, typed=True)


def typed_rows(rows: DataFrame, kind: str, further: dict[str, str] | None = None) -> DataFrame:
    """`kind_rows` with a ticker, its numbers typed, before any other filter; a missing header gives null.

    `further` names more number columns by their folded headers.
    """
    return typed_cells(rows, kind, further).where(F.coalesce(F.col("ticker"), F.lit("")) != "")


def typed_cells(rows: DataFrame, kind: str, further: dict[str, str] | None = None) -> DataFrame:
    """`kind_rows` as typed columns, rows without a ticker included."""
    columns = (STOCK_COLUMNS if kind == STOCKS else FUND_COLUMNS) | (further or {})
    def cell(header):
        return F.try_element_at(F.col("cells"), F.lit(header))

    selected = [
        "capture_date", "fetched_at", "page_id", "row_pos",
        clean_ticker(cell(TICKER_HEADER)).alias("ticker"),
    ]
    selected += [F.try_element_at(F.col("numbers"), F.lit(h)).alias(c) for h, c in columns.items()]
    if kind == FUNDS:
        selected.append(cell(SEGMENT_HEADER).alias("segment"))
    return rows.select(*selected)


def tradable(df: DataFrame) -> Column:
    """Rows kept: a positive price and a positive or missing liquidity."""
    return (F.col("price") > 0) & (F.col("liquidity").isNull() | (F.col("liquidity") > 0))


def last_tradable_rows(typed: DataFrame) -> DataFrame:
    """Each ticker's last tradable row per capture day.

    Order is page fetched_at, page_id, then row position. A later discarded row
    never removes an earlier good one because filtering happens first. The
    max_by aggregation combines map-side before the shuffle on the key.
    """
    value_cols = [c for c in typed.columns if c not in ("capture_date", "ticker", "fetched_at", "page_id", "row_pos")]
    order = F.struct("fetched_at", "page_id", "row_pos")
    return (
        typed.where(tradable(typed))
        .groupBy("capture_date", "ticker")
        .agg(F.max_by(F.struct(*value_cols), order).alias("v"))
        .select("capture_date", "ticker", "v.*")
    )


def tradable_rows(pages: DataFrame) -> DataFrame:
    """Every tradable row of the stock and fund pages, with its place in the order of fetches.

    Columns that a kind's pages do not have are null.
    """
    parts = []
    for kind in (STOCKS, FUNDS):
        typed = typed_rows(kind_rows(pages, kind, NEEDED_HEADERS[kind]), kind)
        parts.append(typed.where(tradable(typed)).withColumn("kind", F.lit(kind)))
    rows = parts[0].unionByName(parts[1], allowMissingColumns=True)
    return rows.select("capture_date", "kind", "ticker", "fetched_at", "page_id", "row_pos", "price", "pe", "pb",
                       "dividend_yield", "growth", "roe", "liquidity", "segment")


def history_columns(rows: DataFrame) -> DataFrame:
    """The history's columns from stored rows and names: eps for stocks and bvps are derived from the price."""
    eps = F.when(F.col("kind") == STOCKS, F.try_divide("price", "pe"))
    return rows.select("*", eps.alias("eps"), F.try_divide("price", "pb").alias("bvps")).select(*HISTORY_OUTPUT)


def _with_names(df: DataFrame, names: DataFrame) -> DataFrame:
    return df.join(names.select("capture_date", "ticker", "name"), ["capture_date", "ticker"], "left")


def stock_quotes(rows: DataFrame, names: DataFrame) -> DataFrame:
    """Stock table per capture day: eps = price/pe and bvps = price/pb (null for 0 or null ratios)."""
    best = last_tradable_rows(typed_rows(rows, STOCKS))
    out = best.select(
        "capture_date", "ticker", "price", "pe", "pb", "dividend_yield",
        F.try_divide("price", "pe").alias("eps"), F.try_divide("price", "pb").alias("bvps"),
        "growth", "roe", "liquidity",
    )
    return _with_names(out, names).select(*STOCK_OUTPUT)


def fund_quotes(rows: DataFrame, names: DataFrame) -> DataFrame:
    """Fund table per capture day: bvps = price/pb; eps and growth do not apply."""
    best = last_tradable_rows(typed_rows(rows, FUNDS))
    out = best.select(
        "capture_date", "ticker", "price", "pb", "dividend_yield",
        F.lit(None).cast("double").alias("eps"), F.try_divide("price", "pb").alias("bvps"),
        F.lit(None).cast("double").alias("growth"), "segment", "liquidity",
    )
    return _with_names(out, names).select(*FUND_OUTPUT)


def quote_history(stocks: DataFrame, funds: DataFrame) -> DataFrame:
    """Stocks and funds of every capture in one table keyed by (capture_date, kind, ticker)."""
    s = stocks.select(
        "capture_date", F.lit(STOCKS).alias("kind"), "ticker", "price", "pe", "pb", "dividend_yield", "eps",
        "bvps", "growth", "roe", "liquidity", F.lit(None).cast("string").alias("segment"), "name",
    )
    f = funds.select(
        "capture_date", F.lit(FUNDS).alias("kind"), "ticker", "price", F.lit(None).cast("double").alias("pe"),
        "pb", "dividend_yield", "eps", "bvps", "growth", F.lit(None).cast("double").alias("roe"), "liquidity",
        "segment", "name",
    )
    return s.unionByName(f).select(*HISTORY_OUTPUT)


def kept_and_discarded(rows: DataFrame, kind: str) -> DataFrame:
    """(capture_date, kept, discarded): tickers in the quote table, and page rows with a ticker that fail its rules."""
    typed = typed_rows(without_copies(rows), kind)
    passed = F.coalesce(tradable(typed), F.lit(False))
    return typed.groupBy("capture_date").agg(
        F.count_distinct(F.when(passed, F.col("ticker"))).alias("kept"), F.count_if(~passed).alias("discarded"))
