"""Query entry points: each takes (spark, folder of landed tables) and returns a DataFrame.

These wire the landed tables to the operators. Parameters that a run may
change (the as-of year, publish floors) are keyword arguments with the
production defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.text import fold
from fundlake.operators import analytics as AN
from fundlake.operators import backtest as B
from fundlake.operators import capital as C
from fundlake.operators import companies as CO
from fundlake.operators import graph as G
from fundlake.operators import income as I
from fundlake.operators import indices as IX
from fundlake.operators import layouts as LY
from fundlake.operators import listings as L
from fundlake.operators import name_model as NM
from fundlake.operators import quotes as Q
from fundlake.operators import resolution as R
from fundlake.operators import statements as ST
from fundlake.operators import typos as TY
from fundlake.operators import valuation as V
from fundlake.plans import daily as D
from fundlake.plans.annual import ANNUAL_FLOOR, AS_OF_YEAR, SOURCE_LABEL, AnnualPlan, snapshot_document, snapshot_rows
from fundlake.plans.annual import run_metrics as run_metrics_of
from fundlake.plans.history import QuoteHistory, merge_stats
from fundlake.plans.publish import new_version, publish_text
from fundlake.session import run_folder
from fundlake.sources import archives as A
from fundlake.sources import feeds as FD
from fundlake.sources import html as H
from fundlake.sources import registry as RG
from fundlake.sources.tables import Landed
from fundlake.streaming import jobs as S
from fundlake.streaming import monitoring as M


# ---------------------------------------------------------------- daily side

def screener_table_rows(spark: SparkSession, folder: str) -> DataFrame:
    return H.screener_table_rows(Landed(spark, folder).screener_pages)


def feed_names(spark: SparkSession, folder: str) -> DataFrame:
    return FD.feed_names(Landed(spark, folder).name_feeds)


def feed_errors(spark: SparkSession, folder: str) -> DataFrame:
    return FD.feed_errors(Landed(spark, folder).name_feeds)


def stock_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return AnnualPlan(spark, folder, staging=False).stock_quotes


def fund_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return AnnualPlan(spark, folder, staging=False).fund_quotes


def quote_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merges the landed pages and name feeds into the history at `target` (a fresh one by default) and returns it."""
    landed, history = Landed(spark, folder), QuoteHistory(spark, target or run_folder(spark, "quote_history"))
    merge = new_version()
    history.merge_feeds(landed.name_feeds, merge)
    history.merge_pages(landed.screener_pages, merge)
    return history.read()


def quote_history_merge_stats(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """What each day's merge did to the quote history, written to an audit table below `target` by merge date."""
    landed, target = Landed(spark, folder), target or run_folder(spark, "merge_stats")
    stats = merge_stats(landed.screener_pages, landed.name_feeds)
    audit = f"{target}/merge_audit/{new_version()}"
    stats.repartition("merge_date").write.partitionBy("merge_date").parquet(audit)
    return spark.read.schema(stats.schema).parquet(audit).select(stats.columns)


def active_universe(spark: SparkSession, folder: str) -> DataFrame:
    return AnnualPlan(spark, folder).universe


# ---------------------------------------------------------------- filings

def archive_member_choice(spark: SparkSession, folder: str) -> DataFrame:
    return A.archive_member_choice(Landed(spark, folder).archive_members)


def member_column_binding(spark: SparkSession, folder: str) -> DataFrame:
    return A.member_column_binding(Landed(spark, folder).archive_members).select(
        "source_file", "logical", "header", "usable")


def registry_names(spark: SparkSession, folder: str) -> DataFrame:
    return AnnualPlan(spark, folder, staging=False).registry


def registry_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return RG.registry_duplicates(Landed(spark, folder).registry_rows)


def merged_listings(spark: SparkSession, folder: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    plan = AnnualPlan(spark, folder, as_of_year)
    plan.require_listings()
    return plan.merged_listings


def ticker_alias_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    plan = AnnualPlan(spark, folder)
    return L.alias_outcomes(plan.t.ticker_aliases, plan.merged_listings)


def listing_changes(spark: SparkSession, folder: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    plan = AnnualPlan(spark, folder, as_of_year)
    return L.listing_changes(plan.listing_entries, as_of_year - 1, as_of_year)


def ticker_company_map(spark: SparkSession, folder: str, whole_words: bool = False) -> DataFrame:
    """Ticker -> company in four tiers; `whole_words=True` strips name suffixes only at word ends."""
    plan = AnnualPlan(spark, folder, whole_words=whole_words)
    plan.require_listings()
    return plan.ticker_company_map


def name_match_candidates(spark: SparkSession, folder: str) -> DataFrame:
    plan = AnnualPlan(spark, folder)
    return R.name_match_candidates(plan.resolution[1], plan.registry)


def name_typo_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Companies with a word spelled almost like one in the name of a ticker that no name tier matched."""
    plan = AnnualPlan(spark, folder)
    pending = plan.resolution[1]
    return TY.name_typo_candidates(pending, R.name_match_candidates(pending, plan.registry), plan.registry)


def ambiguous_name_matches(spark: SparkSession, folder: str) -> DataFrame:
    plan = AnnualPlan(spark, folder)
    mapping, pending, exact, tokens = plan.resolution
    exact_resolved = mapping.where(F.col("method") == "exact_name").select("ticker")
    token_tier = tokens.join(exact_resolved, "ticker", "left_anti")
    return R.ambiguous_matches(token_tier, plan.universe)


def prefix_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    plan = AnnualPlan(spark, folder)
    unresolved = plan.universe.join(plan.ticker_company_map.select("ticker"), "ticker", "left_anti")
    listed = plan.listing_entries.where(F.coalesce("ticker", F.lit("")) != "").select("ticker").distinct()
    return R.prefix_suggestions(unresolved, listed)


def scaled_statement_lines(spark: SparkSession, folder: str) -> DataFrame:
    plan = AnnualPlan(spark, folder)
    return I.scaled_statement_lines(plan.t.statement_lines, plan.statement_files)


def net_income_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return AnnualPlan(spark, folder, staging=False).net_income


def income_history_backfill(spark: SparkSession, folder: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Net income for every closed archive year on record (not only the last five)."""
    return I.net_income(_filed_lines(spark, folder, as_of_year))


def restated_statements(spark: SparkSession, folder: str) -> DataFrame:
    return I.restated_statements(AnnualPlan(spark, folder, staging=False).scaled_lines)


def _filed_lines(spark: SparkSession, folder: str, as_of_year: int, periods: tuple[str, ...] = (I.CURRENT_PERIOD,)) -> DataFrame:
    """Scaled lines of every closed year on record."""
    t = Landed(spark, folder)
    return I.scaled_lines(t.statement_lines, I.statement_files(t.archive_members).where(F.col("year") < as_of_year), periods)


def revenue_by_year(spark: SparkSession, folder: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Revenue, growth and net margin of every company and closed year."""
    return ST.revenue_by_year(_filed_lines(spark, folder, as_of_year))


def prior_year_restatements(spark: SparkSession, folder: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Net income as the next year's filing repeats it, beside the figure first filed."""
    return ST.prior_year_restatements(_filed_lines(spark, folder, as_of_year, (I.CURRENT_PERIOD, I.PRIOR_PERIOD)))


def statement_rollup_check(spark: SparkSession, folder: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Whether the accounts of every filed income statement add up to the accounts above them."""
    return ST.statement_rollup_check(_filed_lines(spark, folder, as_of_year))


def company_master(spark: SparkSession, folder: str) -> DataFrame:
    """One reference record for each company: names, sector, status, tickers, filing years and the tables that hold it."""
    plan = AnnualPlan(spark, folder)
    t = plan.t
    return CO.company_master(t.registry_rows, t.listing_rows, t.statement_lines, t.capital_rows, t.archive_members, plan.ticker_company_map)


def duplicate_statement_lines(spark: SparkSession, folder: str) -> DataFrame:
    return I.duplicate_statement_lines(Landed(spark, folder).statement_lines)


def text_folding(spark: SparkSession, folder: str) -> DataFrame:
    raw = Landed(spark, folder).statement_lines.select(F.col("ds_conta").alias("raw")).distinct()
    return raw.select("raw", fold(F.col("raw")).alias("folded"))


def company_currency_scale(spark: SparkSession, folder: str) -> DataFrame:
    t = Landed(spark, folder)
    return C.company_currency_scale(t.statement_lines, t.archive_members)


def share_capital(spark: SparkSession, folder: str) -> DataFrame:
    return AnnualPlan(spark, folder, staging=False).share_capital.select("cnpj", "total", "treasury", F.col("year").cast("int"))


def capital_by_year(spark: SparkSession, folder: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Share counts per company for every DFP archive year before as_of_year, each from its own file."""
    plan = AnnualPlan(spark, folder, as_of_year)
    years = C.capital_files(plan.t.archive_members).select("year").where(F.col("year") < as_of_year).distinct()
    cap = C.share_capital_for(plan.t.capital_rows, plan.t.statement_lines, plan.t.archive_members, plan.binding, years)
    return cap.select(
        F.col("year").cast("int"), "cnpj", "total", "treasury",
        F.greatest(F.col("total") - F.col("treasury"), F.lit(0.0)).alias("outstanding"),
    )


def capital_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    plan = AnnualPlan(spark, folder)
    t = plan.t
    # plan.capital_year holds the one archive year the capital job reads: safe to broadcast.
    files = C.capital_files(t.archive_members).join(F.broadcast(plan.capital_year), "year")
    scales = C.company_currency_scale(t.statement_lines, t.archive_members).join(
        F.broadcast(plan.capital_year), "year")
    return C.capital_anomalies(C.parsed_capital(t.capital_rows, plan.binding, files, scales))


def annual_fundamentals(spark: SparkSession, folder: str, floor: int = ANNUAL_FLOOR, source: str = SOURCE_LABEL,
                        target: str | None = None) -> DataFrame:
    """The annual job: builds the facts, writes the coverage report and run metrics below `target` (a fresh
    run folder by default), and publishes the document there if the gate passes. Returns the facts."""
    plan = AnnualPlan(spark, folder)
    plan.require_listings()
    target, run = target or run_folder(spark, "annual"), new_version()
    facts = plan.fundamentals
    facts.write.parquet(f"{target}/fundamentals/{run}")
    plan.fundamentals = spark.read.schema(facts.schema).parquet(f"{target}/fundamentals/{run}")
    plan.coverage.write.parquet(f"{target}/coverage/{run}")
    latest = plan.t.screener_pages.agg(F.max("capture_date")).first()[0]
    run_metrics_of(plan, latest).write.parquet(f"{target}/metrics/{run}")
    if plan.gate(floor).first().passed:
        publish_text(spark, snapshot_document(snapshot_rows(plan.fundamentals), D.run_stamp(), source), f"{target}/snapshots", run)
    return plan.fundamentals


def annual_publish_gate(spark: SparkSession, folder: str, floor: int = ANNUAL_FLOOR) -> DataFrame:
    return AnnualPlan(spark, folder).gate(floor)


def coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    return AnnualPlan(spark, folder).coverage


# ---------------------------------------------------------------- monitoring and analysis

def _parsed(spark: SparkSession, folder: str, keep: tuple[str, ...]) -> DataFrame:
    return H.parse_pages(Landed(spark, folder).screener_pages, keep)


def _written(df: DataFrame, name: str) -> DataFrame:
    """`df` written once to a fresh run folder and read back, for results that are read several times."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def page_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Unreadable pages, written to a quarantine table and returned from there."""
    return _quarantine(spark, folder, run_folder(spark, "page_errors"))


def _quarantine(spark: SparkSession, folder: str, target: str) -> DataFrame:
    errors = AN.page_errors(_parsed(spark, folder, ()))
    errors.write.mode("overwrite").parquet(f"{target}/quarantine")
    return spark.read.schema(errors.schema).parquet(f"{target}/quarantine")


def locale_number_typing(spark: SparkSession, folder: str) -> DataFrame:
    return AN.locale_number_typing(H.screener_table_rows(Landed(spark, folder).screener_pages))


def capture_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return AN.capture_completeness(_written(AN.page_facts(_parsed(spark, folder, (Q.TICKER_HEADER,))), "page_facts"))


def late_pages(spark: SparkSession, folder: str) -> DataFrame:
    return AN.late_pages(Q.page_meta(Landed(spark, folder).screener_pages))


def approx_distinct_tickers(spark: SparkSession, folder: str) -> DataFrame:
    return AN.approx_distinct_tickers(_parsed(spark, folder, (Q.TICKER_HEADER,)))


def quote_publish_gate(spark: SparkSession, folder: str, stock_floor: int = D.STOCK_FLOOR,
                       fund_floor: int = D.FUND_FLOOR) -> DataFrame:
    plan = AnnualPlan(spark, folder)
    return D.quote_publish_gate(plan.page_meta, plan.stock_quotes, plan.fund_quotes, stock_floor, fund_floor)


def daily_quote_refresh(spark: SparkSession, folder: str, stock_floor: int = D.STOCK_FLOOR,
                        fund_floor: int = D.FUND_FLOOR, target: str | None = None) -> DataFrame:
    """Runs the daily job into `target` (a fresh run folder by default) and returns its status table."""
    plan = AnnualPlan(spark, folder)
    target = target or run_folder(spark, "daily")
    _quarantine(spark, folder, target)
    return D.run_daily(spark, plan.stock_quotes, plan.fund_quotes, plan.page_meta, target, stock_floor, fund_floor)


def quotes_snapshot_export(spark: SparkSession, folder: str, stock_floor: int = D.STOCK_FLOOR,
                           fund_floor: int = D.FUND_FLOOR, target: str | None = None) -> DataFrame:
    """Writes one quotes document for each passing capture below `target` and returns their flattened rows."""
    plan = AnnualPlan(spark, folder)
    status = D.refresh_status(plan.page_meta, plan.stock_quotes, plan.fund_quotes, stock_floor, fund_floor)
    rows = D.export_rows(plan.stock_quotes, plan.fund_quotes, status.where("passed").select("capture_date"))
    target = target or run_folder(spark, "quotes_export")
    rows.write.parquet(table := f"{target}/rows/{new_version()}")
    rows = spark.read.schema(rows.schema).parquet(table)
    D.publish_captures(spark, rows, f"{target}/snapshots")
    return rows


def top_liquidity(spark: SparkSession, folder: str) -> DataFrame:
    return AN.top_k(AnnualPlan(spark, folder, staging=False).stock_quotes, ["capture_date"], "liquidity")


def top_dividend_yield(spark: SparkSession, folder: str) -> DataFrame:
    history = AnnualPlan(spark, folder, staging=False).quote_history
    return AN.top_k(history, ["capture_date", "kind"], "dividend_yield")


def fund_segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return AN.fund_segment_summary(AnnualPlan(spark, folder, staging=False).fund_quotes)


def page_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Every table layout the screener pages have shown, and the needed columns that it lacks."""
    return LY.page_layouts(Landed(spark, folder).screener_pages)


def row_count_alarms(spark: SparkSession, folder: str) -> DataFrame:
    """Captures whose stock or fund table is far smaller than usual."""
    return AN.row_count_alarms(quote_publish_gate(spark, folder))


def factor_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """What cheap, profitable and growing stocks earned, in five groups for each indicator and capture day."""
    return B.factor_backtest(AnnualPlan(spark, folder).stock_quotes)


def price_returns(spark: SparkSession, folder: str) -> DataFrame:
    return AN.price_returns(AnnualPlan(spark, folder, staging=False).quote_history)


def approx_yield_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    q = AN.approx_quantiles(AnnualPlan(spark, folder, staging=False).quote_history, ["capture_date", "kind"], "dividend_yield",
                            [0.25, 0.5, 0.75], ["q25", "q50", "q75"])
    return q.drop("n")


def delisting_candidates(spark: SparkSession, folder: str, days: int = 20) -> DataFrame:
    """Reads the latest `days` capture days; more only if some of them hold no readable stock page."""
    pages = Landed(spark, folder).screener_pages
    captures = [r[0] for r in pages.where(F.col("kind") == Q.STOCKS).select("capture_date").distinct()
                .orderBy(F.col("capture_date").desc()).collect()]
    taken = days
    while True:
        rows = Q.typed_cells(Q.kind_rows(pages.where(F.col("capture_date").isin(captures[:taken])), Q.STOCKS, Q.NEEDED_HEADERS[Q.STOCKS]), Q.STOCKS)
        shown = _written(rows.select("capture_date", "ticker", F.coalesce(Q.tradable(rows), F.lit(False)).alias("tradable")),
                         "shown_stocks")
        if taken >= len(captures) or shown.select("capture_date").distinct().count() >= days:
            return AN.delisting_candidates(shown, days)
        taken *= 2


def approx_income_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    q = AN.approx_quantiles(AnnualPlan(spark, folder, staging=False).net_income, ["year"], "value", [0.1, 0.5, 0.9],
                            ["q10", "q50", "q90"])
    return q.select(F.col("year").cast("int"), F.col("n").cast("long"), "q10", "q50", "q90")


def filing_eps_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return AN.filing_eps_by_year(AnnualPlan(spark, folder).fundamentals)


def earnings_growth_5y(spark: SparkSession, folder: str) -> DataFrame:
    return AN.earnings_growth(AnnualPlan(spark, folder, staging=False).net_income)


def income_yoy_change(spark: SparkSession, folder: str) -> DataFrame:
    return AN.income_yoy_change(AnnualPlan(spark, folder, staging=False).net_income)


def filing_valuation(spark: SparkSession, folder: str) -> DataFrame:
    plan = AnnualPlan(spark, folder)
    return AN.filing_valuation(plan.fundamentals, plan.latest_stocks)


def valuation_history(spark: SparkSession, folder: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Every stock on every capture day, valued from the shares and income filed by then."""
    return _valuations(AnnualPlan(spark, folder, as_of_year))


def _valuations(plan: AnnualPlan) -> DataFrame:
    year = plan.as_of_year
    archives = V.landed_archives(plan.t.archive_members, year)
    return V.valuation_history(plan.stock_quotes, plan.ticker_company_map, capital_by_year(plan.spark, plan.t.folder, year),
                               income_history_backfill(plan.spark, plan.t.folder, year), archives)


def market_indices(spark: SparkSession, folder: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Daily value-weighted price index of the whole market and of each registered sector."""
    plan = AnnualPlan(spark, folder, as_of_year)
    valued = plan.staged("valuations", _valuations(plan).select("capture_date", "ticker", "price", "market_cap"))
    return IX.market_indices(valued, plan.ticker_company_map, V.company_sectors(plan.t.registry_rows))


def magic_formula_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Stocks ranked on each capture day by cheapness and return on capital together."""
    return V.magic_formula_ranks(Q.kind_rows(Landed(spark, folder).screener_pages, Q.STOCKS,
                                             [*Q.NEEDED_HEADERS[Q.STOCKS], *V.MAGIC_FORMULA_COLUMNS]))


def sector_peers(spark: SparkSession, folder: str) -> DataFrame:
    """Each active stock beside the medians of its registered sector."""
    plan = AnnualPlan(spark, folder)
    return V.sector_peers(plan.latest_stocks, plan.ticker_company_map, V.company_sectors(plan.t.registry_rows))


def screener_vs_filing_eps(spark: SparkSession, folder: str) -> DataFrame:
    plan = AnnualPlan(spark, folder)
    return AN.screener_vs_filing_eps(plan.latest_stocks, AN.filing_eps_by_year(plan.fundamentals))


def issuer_components(spark: SparkSession, folder: str) -> DataFrame:
    t = Landed(spark, folder)
    return G.issuer_components(t.listing_rows, t.ticker_aliases)


def alias_closure(spark: SparkSession, folder: str) -> DataFrame:
    plan = AnnualPlan(spark, folder)
    return G.alias_closure(plan.t.ticker_aliases, plan.merged_listings)


def run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    plan = AnnualPlan(spark, folder)
    latest = plan.t.screener_pages.agg(F.max("capture_date")).first()[0]
    return run_metrics_of(plan, latest)


def annual_snapshot_export(spark: SparkSession, folder: str, floor: int = ANNUAL_FLOOR, source: str = SOURCE_LABEL,
                           target: str | None = None) -> DataFrame:
    """Publishes the annual document when the gate passes and returns its flattened rows (none otherwise)."""
    plan = AnnualPlan(spark, folder)
    rows = snapshot_rows(plan.fundamentals)
    if not plan.gate(floor).first().passed:
        return rows.limit(0)
    target = target or run_folder(spark, "annual_snapshot")
    publish_text(spark, snapshot_document(rows, D.run_stamp(), source), target, new_version())
    return rows


# ---------------------------------------------------------------- streams (state below the checkpoint root)

def page_errors_stream(spark: SparkSession, folder: str) -> DataFrame:
    return S.page_errors_stream(spark, folder, run_folder(spark, "page_errors_stream"))


def feed_names_stream(spark: SparkSession, folder: str) -> DataFrame:
    return S.feed_names_stream(spark, folder, run_folder(spark, "feed_names_stream"))


def quote_history_stream(spark: SparkSession, folder: str) -> DataFrame:
    return S.quote_history_stream(spark, folder, run_folder(spark, "quote_history_stream"))


def snapshot_refresh_stream(spark: SparkSession, folder: str) -> DataFrame:
    return S.snapshot_refresh_stream(spark, folder, run_folder(spark, "snapshot_refresh_stream"))


def capture_completeness_stream(spark: SparkSession, folder: str) -> DataFrame:
    return S.capture_completeness_stream(spark, folder, run_folder(spark, "capture_completeness_stream"))


def capture_deadline_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Captures whose stock or fund pages were not all readable a day after their date."""
    return M.capture_deadline_stream(spark, folder, run_folder(spark, "capture_deadline_stream"))


def rolling_distinct_tickers(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Distinct tickers over the last 30 captures; with a lasting `target`, a run reads only pages that landed since the last one."""
    return M.rolling_distinct_tickers(spark, folder, target or run_folder(spark, "rolling_distinct_tickers"))


def net_income_stream(spark: SparkSession, folder: str) -> DataFrame:
    return S.net_income_stream(spark, folder, run_folder(spark, "net_income_stream"))


def name_match_model(spark: SparkSession, folder: str) -> DataFrame:
    """Scored registry candidates for active stocks the rule tiers leave without a company.

    The model is fitted on active stocks whose company the listings give. Scores are null if none of them has a name yet.
    """
    plan = AnnualPlan(spark, folder)
    listed = plan.universe.join(plan.merged_listings.select("ticker", "cnpj"), "ticker")
    train = plan.staged("training_pairs", NM.training_pairs(NM.std_names(listed), plan.registry))
    assembler, model = NM.fit(train)
    unresolved = plan.universe.join(plan.ticker_company_map.select("ticker"), "ticker", "left_anti")
    pairs = NM.candidate_pairs(NM.std_names(unresolved).select("ticker", "std_name"), plan.registry)
    return NM.score(assembler, model, pairs)


def peg_ratios(spark: SparkSession, folder: str) -> DataFrame:
    plan = AnnualPlan(spark, folder)
    return AN.peg_ratios(plan.latest_stocks, plan.ticker_company_map, AN.earnings_growth(plan.net_income))


def graham_values(spark: SparkSession, folder: str) -> DataFrame:
    return AN.graham_values(AnnualPlan(spark, folder, staging=False).latest_stocks)
