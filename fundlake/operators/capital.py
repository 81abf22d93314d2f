"""Share capital per company from the capital-composition files.

Share counts are filed in the company's statement scale, so each company's
declared currency scale (from its income statements of the same archive) is
applied to them, defaulting to thousands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions.numbers import dot_decimal
from fundlake.functions.text import pystrip
from fundlake.operators.income import DEFAULT_MULTIPLIER, scale_multiplier, statement_files
from fundlake.sources.archives import CAPITAL_MEMBER, archive_member_choice, archive_year, bound_rows, in_files


def company_currency_scale(lines: DataFrame, members: DataFrame, years: DataFrame | None = None) -> DataFrame:
    """(year, cnpj, multiplier): first recognized scale per company and archive, consolidated first.

    Every line counts whatever its period. min_by combines map-side, so a
    company with many lines costs one partial row per partition. With `years`,
    only those archives' files are read.
    """
    chosen = statement_files(members)
    if years is not None:
        chosen = chosen.join(years.select("year"), "year", "left_semi")
    files = chosen.withColumn("scope_rank", F.when(F.col("scope") == "con", 0).otherwise(1))
    mult = scale_multiplier(F.col("escala_moeda"))
    # The file list has one row per chosen archive member, however many rows the files hold: safe to broadcast.
    return (
        lines.select("source_file", "row_no", "cnpj_cia", "escala_moeda")
        .where(in_files(files))
        .join(F.broadcast(files), "source_file")
        .select("year", pystrip(F.col("cnpj_cia")).alias("cnpj"), mult.alias("multiplier"), "scope_rank", "row_no")
        .where(F.col("multiplier").isNotNull() & F.col("cnpj").isNotNull())
        .groupBy("year", "cnpj")
        .agg(F.min_by("multiplier", F.struct("scope_rank", "row_no")).alias("multiplier"))
        .select(F.col("year").cast("int").alias("year"), "cnpj", "multiplier")
    )


def capital_files(members: DataFrame) -> DataFrame:
    """(source_file, year) of the capital member of each DFP archive."""
    return (
        archive_member_choice(members)
        .where((F.col("pattern") == CAPITAL_MEMBER) & F.col("archive").startswith("dfp_"))
        .select("source_file", archive_year(F.col("archive")).alias("year"))
    )


def capital_archive_year(members: DataFrame, as_of_year: int) -> DataFrame:
    """One row (year): last year's DFP archive, or the year before when last year's is not landed."""
    landed = (
        members.where(F.col("archive").startswith("dfp_"))
        .select(archive_year(F.col("archive")).alias("year"))
        .where(F.col("year").isin(as_of_year - 1, as_of_year - 2))
    )
    return landed.agg(F.max("year").alias("year")).where(F.col("year").isNotNull())


def parsed_capital(capital_rows: DataFrame, binding: DataFrame, files: DataFrame, scales: DataFrame) -> DataFrame:
    """Capital rows of the given files with parsed, scaled counts and parsed versions."""
    # The file list has one row per chosen archive member, however many rows the files hold: safe to broadcast.
    rows = bound_rows(capital_rows, binding, "capital").join(F.broadcast(files), "source_file")
    rows = rows.withColumn("cnpj", pystrip(F.col("cnpj")))
    scaled = rows.join(scales, ["year", "cnpj"], "left")
    mult = F.coalesce(F.col("multiplier"), F.lit(DEFAULT_MULTIPLIER))
    version_num = F.coalesce(dot_decimal(F.col("version")), F.lit(0.0))
    return scaled.select(
        "year", "source_file", "row_no", "cnpj", F.col("version").alias("version_raw"), "has_version",
        version_num.alias("version_num"),
        *[(dot_decimal(F.col(c)) * mult).alias(c) for c in ("total", "treasury", "ordinary", "preferred")],
        "has_total",
    )


def _total() -> Column:
    """A row's total shares: the total column, or ordinary and preferred ones where the file has none."""
    return F.when(F.col("has_total"), F.col("total")).otherwise(F.col("ordinary") + F.col("preferred"))


def latest_versions(parsed: DataFrame) -> DataFrame:
    """Per year and trimmed cnpj, the highest-version row (ties: later row), before any check.

    A file without a version column has no latest version: there, the last row with a positive total counts, and an
    invalid one only if the company has no other. A max_by aggregation, so one company with many
    restatements costs one partial row per partition.
    """
    value_cols = [c for c in parsed.columns if c not in ("year", "cnpj")]
    eligible = F.col("has_version") | F.coalesce(_total() > 0, F.lit(False))
    return (
        parsed.groupBy("year", "cnpj")
        .agg(F.max_by(F.struct(*value_cols), F.struct(eligible.alias("eligible"), "version_num", "row_no")).alias("v"))
        .select("year", "cnpj", "v.*")
    )


def valid_capital(latest: DataFrame) -> DataFrame:
    """(year, cnpj, total, treasury): drop blank ids and null or non-positive totals; missing treasury is 0."""
    return (
        latest.where(F.coalesce("cnpj", F.lit("")) != "")
        .select("year", "cnpj", _total().alias("total"), F.coalesce("treasury", F.lit(0.0)).alias("treasury"))
        .where(F.col("total").isNotNull() & (F.col("total") > 0))
    )


def share_capital_for(capital_rows, lines, members, binding, years: DataFrame) -> DataFrame:
    """(year, cnpj, total, treasury) for the capital files of the archive years in `years`."""
    # One row per archive year: safe to broadcast.
    files = capital_files(members).join(F.broadcast(years), "year")
    scales = company_currency_scale(lines, members, years)
    return valid_capital(latest_versions(parsed_capital(capital_rows, binding, files, scales)))


def capital_anomalies(parsed: DataFrame) -> DataFrame:
    """(cnpj, issue): invalid_latest, treasury_above_total and bad_version."""
    latest = latest_versions(parsed).where(F.coalesce("cnpj", F.lit("")) != "")
    valid = valid_capital(latest)
    invalid = latest.join(valid.select("year", "cnpj"), ["year", "cnpj"], "left_anti").select(
        "cnpj", F.lit("invalid_latest").alias("issue"))
    above = valid.where(F.col("treasury") > F.col("total")).select("cnpj", F.lit("treasury_above_total").alias("issue"))
    bad = (
        parsed.where(F.col("has_version") & (F.coalesce("cnpj", F.lit("")) != "")
                     & dot_decimal(F.col("version_raw")).isNull())
        .select("cnpj", F.lit("bad_version").alias("issue"))
    )
    return invalid.unionByName(above).unionByName(bad).distinct()


# Reference SQL (DuckDB) of company_currency_scale.
COMPANY_CURRENCY_SCALE_SQL = r"""
WITH files AS (
  SELECT arg_min(source_file, member_no) AS source_file,
         CAST(regexp_extract(archive, '(\d{4})\.zip$', 1) AS INT) AS year, 0 AS rank
  FROM archive_members WHERE archive LIKE 'dfp_%' AND contains(lower(member), 'dre_con') GROUP BY archive
  UNION ALL
  SELECT arg_min(source_file, member_no), CAST(regexp_extract(archive, '(\d{4})\.zip$', 1) AS INT), 1
  FROM archive_members WHERE archive LIKE 'dfp_%' AND contains(lower(member), 'dre_ind') GROUP BY archive
), x AS (
  SELECT f.year, regexp_replace(l.cnpj_cia, '^\s+|\s+$', '', 'g') AS cnpj, f.rank, l.row_no,
         CASE upper(regexp_replace(l.escala_moeda, '^\s+|\s+$', '', 'g'))
           WHEN 'MIL' THEN 1000.0 WHEN 'UNIDADE' THEN 1.0 END AS m
  FROM statement_lines l JOIN files f USING (source_file)
)
SELECT year, cnpj, arg_min(m, (rank, row_no)) AS multiplier
FROM x WHERE m IS NOT NULL AND cnpj IS NOT NULL GROUP BY year, cnpj
"""

# Reference SQL (DuckDB) of share_capital for as_of_year 2026.
SHARE_CAPITAL_SQL = f"""
WITH yr AS (
  SELECT max(y) AS year FROM (
    SELECT CAST(regexp_extract(archive, '(\\d{{4}})\\.zip$', 1) AS INT) AS y FROM archive_members
    WHERE archive LIKE 'dfp_%') WHERE y IN (2024, 2025)
), f AS (
  SELECT arg_min(source_file, member_no) AS source_file, arg_min(lower(header), member_no) AS header,
         CAST(regexp_extract(archive, '(\\d{{4}})\\.zip$', 1) AS INT) AS year
  FROM archive_members WHERE archive LIKE 'dfp_%' AND contains(lower(member), 'composicao_capital')
  GROUP BY archive
), cf AS (SELECT f.* FROM f JOIN yr USING (year)),
sc AS ({COMPANY_CURRENCY_SCALE_SQL}),
r AS (
  SELECT c.row_no, regexp_replace(c.cnpj_cia, '^\\s+|\\s+$', '', 'g') AS cnpj, cf.year,
         contains(cf.header, 'qt_acao_total_cap_integr') AS has_total,
         c.versao, c.qt_acao_total_cap_integr AS t, c.qt_acao_ordin_cap_integr AS o,
         c.qt_acao_pref_cap_integr AS p, c.qt_acao_total_tesouro AS tr
  FROM capital_rows c JOIN cf USING (source_file)
), n AS (
  SELECT r.row_no, r.cnpj, r.year, r.has_total,
    coalesce(CASE WHEN regexp_full_match(trim(versao), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
                  THEN CAST(trim(versao) AS DOUBLE) END, 0) AS v,
    coalesce(sc.multiplier, 1000.0) AS m,
    CASE WHEN regexp_full_match(trim(t), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN CAST(trim(t) AS DOUBLE) END AS t,
    CASE WHEN regexp_full_match(trim(o), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN CAST(trim(o) AS DOUBLE) END AS o,
    CASE WHEN regexp_full_match(trim(p), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN CAST(trim(p) AS DOUBLE) END AS p,
    CASE WHEN regexp_full_match(trim(tr), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN CAST(trim(tr) AS DOUBLE) END AS tr
  FROM r LEFT JOIN sc ON sc.year = r.year AND sc.cnpj = r.cnpj
), latest AS (
  SELECT cnpj, arg_max_null(row(has_total, t * m, o * m, p * m, tr * m, year), (v, row_no)) AS x
  FROM n GROUP BY cnpj
), vals AS (
  SELECT cnpj, CASE WHEN x[1] THEN x[2] ELSE x[3] + x[4] END AS total, coalesce(x[5], 0.0) AS treasury, x[6] AS year
  FROM latest
)
SELECT cnpj, total, treasury, year FROM vals WHERE coalesce(cnpj, '') <> '' AND total > 0
"""

# Reference SQL (DuckDB) of capital_by_year for as_of_year 2026: every DFP year's own capital file and scales.
CAPITAL_BY_YEAR_SQL = f"""
WITH f AS (
  SELECT arg_min(source_file, member_no) AS source_file, arg_min(lower(header), member_no) AS header,
         CAST(regexp_extract(archive, '(\\d{{4}})\\.zip$', 1) AS INT) AS year
  FROM archive_members WHERE archive LIKE 'dfp_%' AND contains(lower(member), 'composicao_capital')
  GROUP BY archive
), cf AS (SELECT * FROM f WHERE year < 2026),
sc AS ({COMPANY_CURRENCY_SCALE_SQL}),
r AS (
  SELECT c.row_no, regexp_replace(c.cnpj_cia, '^\\s+|\\s+$', '', 'g') AS cnpj, cf.year,
         contains(cf.header, 'qt_acao_total_cap_integr') AS has_total,
         list_contains(list_transform(string_split(cf.header, ';'), lambda h: trim(h)), 'versao') AS has_version,
         c.versao, c.qt_acao_total_cap_integr AS t, c.qt_acao_ordin_cap_integr AS o,
         c.qt_acao_pref_cap_integr AS p, c.qt_acao_total_tesouro AS tr
  FROM capital_rows c JOIN cf USING (source_file)
), n AS (
  SELECT r.row_no, r.cnpj, r.year, r.has_total, r.has_version,
    coalesce(CASE WHEN regexp_full_match(trim(versao), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
                  THEN CAST(trim(versao) AS DOUBLE) END, 0) AS v,
    coalesce(sc.multiplier, 1000.0) AS m,
    CASE WHEN regexp_full_match(trim(t), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN CAST(trim(t) AS DOUBLE) END AS t,
    CASE WHEN regexp_full_match(trim(o), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN CAST(trim(o) AS DOUBLE) END AS o,
    CASE WHEN regexp_full_match(trim(p), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN CAST(trim(p) AS DOUBLE) END AS p,
    CASE WHEN regexp_full_match(trim(tr), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN CAST(trim(tr) AS DOUBLE) END AS tr
  FROM r LEFT JOIN sc ON sc.year = r.year AND sc.cnpj = r.cnpj
), latest AS (
  SELECT year, cnpj, arg_max_null(row(has_total, t * m, o * m, p * m, tr * m), 
           (has_version OR coalesce(CASE WHEN has_total THEN t ELSE o + p END > 0, false), v, row_no)) AS x
  FROM n GROUP BY year, cnpj
), vals AS (
  SELECT year, cnpj, CASE WHEN x[1] THEN x[2] ELSE x[3] + x[4] END AS total, coalesce(x[5], 0.0) AS treasury
  FROM latest
)
SELECT year, cnpj, total, treasury, greatest(total - treasury, 0.0) AS outstanding
FROM vals WHERE coalesce(cnpj, '') <> '' AND total > 0
"""

# Reference SQL (DuckDB) of capital_anomalies for as_of_year 2026, over the file share_capital reads.
CAPITAL_ANOMALIES_SQL = f"""
WITH yr AS (
  SELECT max(y) AS year FROM (
    SELECT CAST(regexp_extract(archive, '(\\d{{4}})\\.zip$', 1) AS INT) AS y FROM archive_members
    WHERE archive LIKE 'dfp_%') WHERE y IN (2024, 2025)
), f AS (
  SELECT arg_min(source_file, member_no) AS source_file, arg_min(lower(header), member_no) AS header,
         CAST(regexp_extract(archive, '(\\d{{4}})\\.zip$', 1) AS INT) AS year
  FROM archive_members WHERE archive LIKE 'dfp_%' AND contains(lower(member), 'composicao_capital')
  GROUP BY archive
), cf AS (SELECT f.* FROM f JOIN yr USING (year)),
sc AS ({COMPANY_CURRENCY_SCALE_SQL}),
r AS (
  SELECT c.row_no, regexp_replace(c.cnpj_cia, '^\\s+|\\s+$', '', 'g') AS cnpj, cf.year,
         contains(cf.header, 'qt_acao_total_cap_integr') AS has_total,
         list_contains(list_transform(string_split(cf.header, ';'), lambda h: trim(h)), 'versao') AS has_version,
         c.versao, c.qt_acao_total_cap_integr AS t, c.qt_acao_ordin_cap_integr AS o,
         c.qt_acao_pref_cap_integr AS p, c.qt_acao_total_tesouro AS tr
  FROM capital_rows c JOIN cf USING (source_file)
), n AS (
  SELECT r.row_no, r.cnpj, r.has_total, r.has_version,
    CASE WHEN regexp_full_match(trim(versao), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
         THEN CAST(trim(versao) AS DOUBLE) END AS parsed_version,
    coalesce(sc.multiplier, 1000.0) AS m,
    CASE WHEN regexp_full_match(trim(t), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN CAST(trim(t) AS DOUBLE) END AS t,
    CASE WHEN regexp_full_match(trim(o), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN CAST(trim(o) AS DOUBLE) END AS o,
    CASE WHEN regexp_full_match(trim(p), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN CAST(trim(p) AS DOUBLE) END AS p,
    CASE WHEN regexp_full_match(trim(tr), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN CAST(trim(tr) AS DOUBLE) END AS tr
  FROM r LEFT JOIN sc ON sc.year = r.year AND sc.cnpj = r.cnpj
  WHERE coalesce(r.cnpj, '') <> ''
), latest AS (
  SELECT cnpj, arg_max_null(row(has_total, t * m, o * m, p * m, tr * m), (coalesce(parsed_version, 0), row_no)) AS x
  FROM n GROUP BY cnpj
), vals AS (
  SELECT cnpj, CASE WHEN x[1] THEN x[2] ELSE x[3] + x[4] END AS total, coalesce(x[5], 0.0) AS treasury
  FROM latest
)
SELECT cnpj, 'invalid_latest' AS issue FROM vals WHERE NOT coalesce(total > 0, false)
UNION
SELECT cnpj, 'treasury_above_total' FROM vals WHERE total > 0 AND treasury > total
UNION
SELECT cnpj, 'bad_version' FROM n WHERE has_version AND parsed_version IS NULL
"""
