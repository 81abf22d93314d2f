"""Securities listings: ticker -> company id from the yearly listing files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.text import clean_ticker, pystrip
from fundlake.sources.archives import LISTING_MEMBER, archive_member_choice, archive_year, bound_rows


def listing_entries(listing_rows: DataFrame, members: DataFrame, binding: DataFrame, years) -> DataFrame:
    """(year, source_file, row_no, ticker, cnpj) of the listing files of the given FCA years.

    ticker is stripped and upper-cased, cnpj stripped; either may be empty or null.
    """
    chosen = (
        archive_member_choice(members)
        .where((F.col("pattern") == LISTING_MEMBER) & F.col("archive").startswith("fca_"))
        .select("source_file", archive_year(F.col("archive")).alias("year"))
        .where(F.col("year").isin(*years))
    )
    rows = bound_rows(listing_rows, binding, "listing")
    # One row per chosen archive member, however many rows the files hold: safe to broadcast.
    return rows.join(F.broadcast(chosen), "source_file").select(
        "year", "source_file", "row_no", clean_ticker(F.col("ticker")).alias("ticker"),
        pystrip(F.col("cnpj")).alias("cnpj"),
    )


def usable_listing_years(members: DataFrame, binding: DataFrame, years) -> DataFrame:
    """Years among `years` whose listing file binds its ticker and cnpj columns."""
    usable_files = binding.where((F.col("role") == "listing") & F.col("usable")).select("source_file").distinct()
    return (
        archive_member_choice(members)
        .where((F.col("pattern") == LISTING_MEMBER) & F.col("archive").startswith("fca_"))
        .join(usable_files, "source_file")
        .select(archive_year(F.col("archive")).alias("year"))
        .where(F.col("year").isin(*years))
    )


def merged_listings(entries: DataFrame) -> DataFrame:
    """One (ticker, cnpj, year) per ticker: the newer year wins, then the later row.

    Rows with an empty ticker or cnpj are dropped first. Landed copies of a
    line give the same answer because the pick is a max over (year, row_no).
    """
    return (
        entries.where((F.coalesce("ticker", F.lit("")) != "") & (F.coalesce("cnpj", F.lit("")) != ""))
        .groupBy("ticker")
        .agg(F.max_by(F.struct("cnpj", "year"), F.struct("year", "row_no")).alias("w"))
        .select("ticker", "w.cnpj", "w.year")
    )


def alias_outcomes(aliases: DataFrame, merged: DataFrame) -> DataFrame:
    """What each alias pair does: listed (unneeded), applied (sibling's cnpj) or no_sibling.

    Tickers and siblings compare as given, case-sensitive.
    """
    listed = merged.select(F.col("ticker").alias("a_ticker"), F.lit(True).alias("is_listed"))
    sib = merged.select(F.col("ticker").alias("sibling"), F.col("cnpj").alias("sibling_cnpj"))
    joined = (
        aliases.select("ticker", "sibling")
        .join(listed, F.col("ticker") == F.col("a_ticker"), "left")
        .join(sib, "sibling", "left")
    )
    outcome = (
        F.when(F.col("is_listed"), "listed")
        .when(F.col("sibling_cnpj").isNotNull(), "applied")
        .otherwise("no_sibling")
    )
    return joined.select(
        "ticker", "sibling", outcome.alias("outcome"),
        F.when(outcome == "applied", F.col("sibling_cnpj")).alias("cnpj"),
    )


def alias_tier(aliases: DataFrame, merged: DataFrame) -> DataFrame:
    """(ticker, cnpj, method='alias') for alias tickers that are not listed but whose sibling is."""
    return (
        alias_outcomes(aliases, merged)
        .where(F.col("outcome") == "applied")
        .select("ticker", "cnpj", F.lit("alias").alias("method"))
    )


def listing_changes(entries: DataFrame, prev_year: int, new_year: int) -> DataFrame:
    """Tickers whose company id differs between the two years' listing files."""
    per_year = (
        entries.where((F.coalesce("ticker", F.lit("")) != "") & (F.coalesce("cnpj", F.lit("")) != ""))
        .groupBy("year", "ticker")
        .agg(F.max_by("cnpj", "row_no").alias("cnpj"))
    )
    prev = per_year.where(F.col("year") == prev_year).select("ticker", F.col("cnpj").alias("cnpj_prev"))
    new = per_year.where(F.col("year") == new_year).select("ticker", F.col("cnpj").alias("cnpj_new"))
    return prev.join(new, "ticker").where(F.col("cnpj_prev") != F.col("cnpj_new"))


# Reference SQL (DuckDB): listing entries of 2025 and 2026 (as_of_year 2026), bound by the header names.
LISTING_ENTRIES_SQL = """
WITH files AS (
  SELECT arg_min(source_file, member_no) AS source_file,
         CAST(regexp_extract(archive, '(\\d{4})\\.zip$', 1) AS INT) AS year
  FROM archive_members
  WHERE archive LIKE 'fca_%' AND contains(lower(member), 'valor_mobiliario')
  GROUP BY archive
), e AS (
  SELECT f.year, l.row_no,
         upper(regexp_replace(l.codigo_negociacao, '^\\s+|\\s+$', '', 'g')) AS ticker,
         regexp_replace(l.cnpj_companhia, '^\\s+|\\s+$', '', 'g') AS cnpj
  FROM listing_rows l JOIN files f USING (source_file)
  WHERE f.year IN (2025, 2026)
)
SELECT * FROM e WHERE coalesce(ticker, '') <> '' AND coalesce(cnpj, '') <> ''
"""

# Reference SQL (DuckDB) of merged_listings, over the entries above.
MERGED_LISTINGS_SQL = f"""
WITH e AS ({LISTING_ENTRIES_SQL})
SELECT ticker, arg_max(cnpj, (year, row_no)) AS cnpj, CAST(max(year) AS INT) AS year
FROM e GROUP BY ticker
"""

# Reference SQL (DuckDB) of listing_changes: each year's id is that of the ticker's last row in the year.
LISTING_CHANGES_SQL = f"""
WITH e AS ({LISTING_ENTRIES_SQL}),
y AS (SELECT year, ticker, arg_max(cnpj, row_no) AS cnpj FROM e GROUP BY year, ticker)
SELECT p.ticker, p.cnpj AS cnpj_prev, n.cnpj AS cnpj_new
FROM y p JOIN y n ON p.ticker = n.ticker AND p.year = 2025 AND n.year = 2026
WHERE p.cnpj <> n.cnpj
"""

# Reference SQL (DuckDB) of ticker_alias_outcomes, over merged_listings as above.
TICKER_ALIAS_OUTCOMES_SQL = f"""
WITH m AS ({MERGED_LISTINGS_SQL})
SELECT a.ticker, a.sibling,
       CASE WHEN ml.ticker IS NOT NULL THEN 'listed' WHEN ms.cnpj IS NOT NULL THEN 'applied' ELSE 'no_sibling' END
         AS outcome,
       CASE WHEN ml.ticker IS NULL THEN ms.cnpj END AS cnpj
FROM ticker_aliases a LEFT JOIN m ml ON ml.ticker = a.ticker LEFT JOIN m ms ON ms.ticker = a.sibling
"""
