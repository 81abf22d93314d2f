"""The annual job: ticker resolution, five years of net income and share counts per active stock.

`AnnualPlan` builds the job's intermediate tables once per run as lazy
DataFrames; each query of the job reads the parts it needs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.operators import capital as C
from fundlake.operators import income as I
from fundlake.operators import listings as L
from fundlake.operators import quotes as Q
from fundlake.operators import resolution as R
from fundlake.sources import archives as A
from fundlake.sources import feeds as FD
from fundlake.sources import registry as RG
from fundlake.session import run_folder
from fundlake.sources.tables import Landed

AS_OF_YEAR = 2026
INCOME_YEARS = 5
ANNUAL_FLOOR = 200
# Default source label of the annual document (a parameter of the export).
SOURCE_LABEL = "CVM dados abertos: DFP, FCA e CAD"
# Units of the published fields, written into the annual document.
UNITS = {
    "lucroLiquidoAnos": "reais inteiros (escala declarada de cada empresa aplicada)",
    "acoesTotal": "ações (unidades)",
    "acoesTesouraria": "ações (unidades)",
    "acoesExTesouraria": "ações (unidades)",
}


class AnnualPlan:
    def __init__(self, spark: SparkSession, folder: str, as_of_year: int = AS_OF_YEAR, n_years: int = INCOME_YEARS,
                 stage_root: str | None = None, staging: bool = True, whole_words: bool = False):
        self.spark = spark
        self.t = Landed(spark, folder)
        self.as_of_year = as_of_year
        self.years = I.closed_years(as_of_year, n_years)
        self._stage_root = stage_root
        self.staging = staging
        self.whole_words = whole_words

    def staged(self, name: str, df: DataFrame) -> DataFrame:
        """Write an intermediate that several tiers read to the run's shared folder and read it back.

        Cuts the lineage (a lost executor recomputes from the written table) and
        keeps the Python page parse from running once per consumer. A plan
        built for a single consumer (staging=False) skips the write.
        """
        if not self.staging:
            return df
        if self._stage_root is None:
            self._stage_root = run_folder(self.spark, "annual")
        path = f"{self._stage_root}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    # ------------------------------------------------------------ daily inputs
    @cached_property
    def page_meta(self) -> DataFrame:
        return Q.page_meta(self.t.screener_pages)

    @cached_property
    def names(self) -> DataFrame:
        return self.staged("names", FD.feed_names(self.t.name_feeds))

    @cached_property
    def stock_quotes(self) -> DataFrame:
        return self.staged("stock_quotes", Q.stock_quotes(Q.kind_rows(self.t.screener_pages, Q.STOCKS, Q.NEEDED_HEADERS[Q.STOCKS]), self.names))

    @cached_property
    def fund_quotes(self) -> DataFrame:
        return self.staged("fund_quotes", Q.fund_quotes(Q.kind_rows(self.t.screener_pages, Q.FUNDS, Q.NEEDED_HEADERS[Q.FUNDS]), self.names))

    @cached_property
    def quote_history(self) -> DataFrame:
        return Q.quote_history(self.stock_quotes, self.fund_quotes)

    @cached_property
    def latest_stocks(self) -> DataFrame:
        """stock_quotes rows of the latest capture_date that has any.

        Capture days are tried newest first, each reading only that day's pages
        and feeds (the day filter reaches both Parquet scans), so the annual job
        parses one day of pages instead of the whole history. The list of days
        is one row per calendar day.
        """
        stock_days = (
            self.t.screener_pages.where(F.col("kind") == Q.STOCKS).select("capture_date").distinct()
            .orderBy(F.col("capture_date").desc())
        )
        for (day,) in stock_days.toLocalIterator():
            quotes = self.staged("latest_stocks", self.quotes_for_day(day))
            if not quotes.isEmpty():
                return quotes
        return self.quotes_for_day(None)

    def quotes_for_day(self, day) -> DataFrame:
        """stock_quotes of one capture day, from that day's pages and feeds only."""
        pages = self.t.screener_pages.where(F.col("capture_date") == F.lit(day))
        names = FD.feed_names(self.t.name_feeds.where(F.col("capture_date") == F.lit(day)))
        return Q.stock_quotes(Q.kind_rows(pages, Q.STOCKS, Q.NEEDED_HEADERS[Q.STOCKS]), names)

    @cached_property
    def universe(self) -> DataFrame:
        """Active stock tickers and names from the latest daily stock table (already staged, so not written again)."""
        return self.latest_stocks.select("ticker", "name")

    # ------------------------------------------------------------ filings
    @cached_property
    def binding(self) -> DataFrame:
        return self.staged("binding", A.member_column_binding(self.t.archive_members))

    @cached_property
    def listing_entries(self) -> DataFrame:
        years = (self.as_of_year, self.as_of_year - 1)
        return L.listing_entries(self.t.listing_rows, self.t.archive_members, self.binding, years)

    def require_listings(self) -> None:
        """The job cannot resolve tickers when neither listing year is usable."""
        years = (self.as_of_year, self.as_of_year - 1)
        if L.usable_listing_years(self.t.archive_members, self.binding, years).isEmpty():
            raise RuntimeError(f"no usable listing file for {years}")

    @cached_property
    def merged_listings(self) -> DataFrame:
        return self.staged("merged_listings", L.merged_listings(self.listing_entries))

    @cached_property
    def registry(self) -> DataFrame:
        return self.staged("registry_names", RG.registry_names(self.t.registry_rows, self.binding, self.whole_words))

    @cached_property
    def resolution(self):
        alias = L.alias_tier(self.t.ticker_aliases, self.merged_listings)
        mapping, pending, exact, tokens = R.resolve(self.merged_listings, alias, self.universe, self.registry,
                                                    stage=self.staged, whole_words=self.whole_words)
        return self.staged("ticker_company", mapping), pending, exact, tokens

    @property
    def ticker_company_map(self) -> DataFrame:
        return self.resolution[0]

    @cached_property
    def statement_files(self) -> DataFrame:
        return I.statement_files(self.t.archive_members, self.years)

    @cached_property
    def scaled_lines(self) -> DataFrame:
        return I.scaled_lines(self.t.statement_lines, self.statement_files)

    @cached_property
    def net_income(self) -> DataFrame:
        return self.staged("net_income", I.net_income(self.scaled_lines))

    @cached_property
    def capital_year(self) -> DataFrame:
        return C.capital_archive_year(self.t.archive_members, self.as_of_year)

    @cached_property
    def share_capital(self) -> DataFrame:
        t = self.t
        return self.staged("share_capital", C.share_capital_for(
            t.capital_rows, t.statement_lines, t.archive_members, self.binding, self.capital_year))

    @cached_property
    def income_history(self) -> DataFrame:
        """(cnpj, income_by_year): year as text -> value, only years with a value."""
        return self.net_income.groupBy("cnpj").agg(
            F.map_from_entries(F.sort_array(F.collect_list(
                F.struct(F.col("year").cast("string"), F.col("value"))))).alias("income_by_year")
        )

    @cached_property
    def fundamentals(self) -> DataFrame:
        """One row per active ticker whose company has income or capital."""
        mapping = self.ticker_company_map.select("ticker", "cnpj")
        cap = self.share_capital.select(
            "cnpj", "total", "treasury",
            F.greatest(F.col("total") - F.col("treasury"), F.lit(0.0)).alias("outstanding"),
        )
        return (
            self.universe.select("ticker")
            .join(mapping, "ticker")
            .join(self.income_history, "cnpj", "left")
            .join(cap, "cnpj", "left")
            .where(F.col("income_by_year").isNotNull() | F.col("total").isNotNull())
            .select("ticker", "cnpj", "income_by_year", "total", "treasury", "outstanding")
        )

    def gate(self, floor: int = ANNUAL_FLOOR) -> DataFrame:
        n = self.fundamentals.agg(F.count_distinct("ticker").alias("n_rows"))
        return n.select(
            F.lit("anuais").alias("dataset"), F.col("n_rows").cast("long"), F.lit(floor).cast("long").alias("minimum"),
            (F.col("n_rows") >= floor).alias("passed"),
        )

    @cached_property
    def coverage(self) -> DataFrame:
        """(ticker, reason): no_cnpj, else no_income and/or no_capital."""
        mapping = self.ticker_company_map.select("ticker", "cnpj")
        has_income = self.net_income.select("cnpj").distinct().withColumn("has_income", F.lit(True))
        has_capital = self.share_capital.select("cnpj").distinct().withColumn("has_capital", F.lit(True))
        joined = (
            self.universe.select("ticker")
            .join(mapping, "ticker", "left")
            .join(has_income, "cnpj", "left")
            .join(has_capital, "cnpj", "left")
        )
        reasons = F.when(F.col("cnpj").isNull(), F.array(F.lit("no_cnpj"))).otherwise(F.array_compact(F.array(
            F.when(F.col("has_income").isNull(), F.lit("no_income")),
            F.when(F.col("has_capital").isNull(), F.lit("no_capital")),
        )))
        return joined.select("ticker", F.explode(reasons).alias("reason"))


def snapshot_rows(fundamentals: DataFrame) -> DataFrame:
    """Flattened annual document rows, in the document's field names."""
    return fundamentals.select(
        "ticker", F.col("income_by_year").alias("lucroLiquidoAnos"), F.col("total").alias("acoesTotal"),
        F.col("treasury").alias("acoesTesouraria"), F.col("outstanding").alias("acoesExTesouraria"),
    )


def snapshot_document(rows: DataFrame, stamp: str, source: str = SOURCE_LABEL) -> DataFrame:
    """The annual document {atualizado_em, fonte, unidades, dados} as one JSON text row; absent facts omitted.

    The document holds one entry per active stock, bounded by the exchange's
    listings rather than by the size of the filings.
    """
    entry = F.struct("ticker", F.struct("lucroLiquidoAnos", "acoesTotal", "acoesTesouraria",
                                        "acoesExTesouraria").alias("r"))
    units = F.struct(*[F.lit(v).alias(k) for k, v in UNITS.items()])
    by_ticker = F.array_sort(F.collect_list(entry), lambda a, b: F.when(a["ticker"] < b["ticker"], -1)
                             .when(a["ticker"] > b["ticker"], 1).otherwise(0))
    dados = rows.agg(F.map_from_entries(by_ticker).alias("dados"))
    doc = F.struct(F.lit(stamp).alias("atualizado_em"), F.lit(source).alias("fonte"), units.alias("unidades"), "dados")
    return dados.select(F.to_json(doc).alias("value"))


def run_metrics(plan: AnnualPlan, day) -> DataFrame:
    """(stage, metric, n) for one run: quotes kept and discarded on capture `day`, resolution methods,
    income rules per closed year and companies with capital. Metrics with no rows report 0."""
    spark = plan.spark
    pages = plan.t.screener_pages.where(F.col("capture_date") == F.lit(day))
    quotes = None
    for kind, name in ((Q.STOCKS, "stocks"), (Q.FUNDS, "funds")):
        counts = Q.kept_and_discarded(Q.kind_rows(pages, kind, Q.NEEDED_HEADERS[kind]), kind).select(F.lit("quotes").alias("stage"), F.explode(
            F.create_map(F.lit(f"{name}_kept"), "kept", F.lit(f"{name}_discarded"), "discarded")).alias("metric", "n"))
        quotes = counts if quotes is None else quotes.unionByName(counts)
    resolution = plan.ticker_company_map.select(
        F.lit("resolution").alias("stage"),
        F.when(F.col("method").isin("exact_name", "token_name"), "name").otherwise(F.col("method")).alias("metric"))
    income = plan.net_income.select(
        F.lit("income").alias("stage"),
        F.concat_ws("_", F.col("year").cast("string"),
                    F.when(F.col("scope") == "con", F.concat(F.lit("con_"), F.col("rule"))).otherwise("ind"))
        .alias("metric"))
    capital = plan.share_capital.select(F.lit("capital").alias("stage"), F.lit("companies").alias("metric"))
    counts = quotes.unionByName(resolution.unionByName(income).unionByName(capital)
                                .groupBy("stage", "metric").agg(F.count("*").alias("n")))
    grid = [("quotes", m) for m in ("stocks_kept", "funds_kept", "stocks_discarded", "funds_discarded")]
    grid += [("resolution", m) for m in ("listing", "alias", "name")]
    grid += [("income", f"{y}_{m}") for y in plan.years for m in ("con_code", "con_description", "ind")]
    grid += [("capital", "companies")]
    metrics = spark.createDataFrame(grid, "stage string, metric string")
    return metrics.join(counts, ["stage", "metric"], "left").select(
        "stage", "metric", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
