"""Net income per company and closed year from the income-statement files.

Rules, per company, year and scope (consolidated 'con', individual 'ind'):
- code: the last line by row_no whose code is 3.11 or 3.09, whose folded
  description mentions lucro or prejuizo, and whose amount is not null;
- description, only when the code rule found nothing: among codes starting
  '3.' whose description names net income, the deepest code, then the greatest
  code as text ('3.9' beats '3.11'), then the last row; a null amount there
  gives nothing.
Consolidated beats individual, each decided per year.

All picks are max_by aggregations: they combine map-side (a holding company
with a tenth of all lines costs one partial row per partition) and give the
same answer when a line was landed twice, so no de-duplication shuffle runs
over the largest table.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions.numbers import dot_decimal
from fundlake.functions.text import fold, pystrip
from fundlake.sources.archives import (
    CONSOLIDATED_MEMBER, INDIVIDUAL_MEMBER, archive_member_choice, archive_year, in_files,
)

# Account codes of net income in the standard chart (3.09 up to 2019, 3.11 later).
NET_INCOME_CODES = ("3.11", "3.09")
# Words a coded net-income line's folded description must contain (any of them).
CODE_RULE_WORDS = ("lucro", "prejuizo")
# Phrases that identify a net-income line by its folded description (any of them).
DESCRIPTION_RULE_PHRASES = ("lucro liquido", "prejuizo liquido", "lucro/prejuizo", "resultado liquido")
# Reporting scale of amounts: multiplier to whole reais; anything else counts as thousands.
SCALE_MULTIPLIERS = {"MIL": 1000.0, "UNIDADE": 1.0}
DEFAULT_MULTIPLIER = 1000.0
# Period markers of ORDEM_EXERC, compared after strip and upper-casing: the year filed, and the year before repeated beside it.
CURRENT_PERIOD = "ÚLTIMO"
PRIOR_PERIOD = "PENÚLTIMO"


def closed_years(as_of_year: int, n: int = 5) -> list[int]:
    return list(range(as_of_year - n, as_of_year))


def statement_files(members: DataFrame, years=None) -> DataFrame:
    """(source_file, year, scope) of the DRE_con and DRE_ind members of DFP archives."""
    chosen = (
        archive_member_choice(members)
        .where(F.col("pattern").isin(CONSOLIDATED_MEMBER, INDIVIDUAL_MEMBER) & F.col("archive").startswith("dfp_"))
        .select(
            "source_file", archive_year(F.col("archive")).alias("year"),
            F.when(F.col("pattern") == CONSOLIDATED_MEMBER, "con").otherwise("ind").alias("scope"),
        )
    )
    if years is not None:
        chosen = chosen.where(F.col("year").isin(*years))
    return chosen


def scale_multiplier(col) -> F.Column:
    """1 for UNIDADE, 1000 for MIL; null when the scale is not recognized."""
    s = F.upper(pystrip(col))
    out = F.lit(None).cast("double")
    for name, mult in SCALE_MULTIPLIERS.items():
        out = F.when(s == name, F.lit(mult)).otherwise(out)
    return out


def scaled_lines(lines: DataFrame, files: DataFrame, periods: tuple[str, ...] = (CURRENT_PERIOD,)) -> DataFrame:
    """The lines of `periods` with cleaned keys and amounts in whole reais (copies not removed)."""
    period = F.upper(pystrip(F.col("ordem_exerc")))
    mult = F.coalesce(scale_multiplier(F.col("escala_moeda")), F.lit(DEFAULT_MULTIPLIER))
    # The file list has one row per chosen archive member, however many rows the files hold: safe to broadcast.
    return (
        lines.where(in_files(files))
        .join(F.broadcast(files), "source_file")
        .where(period.isin(*periods))
        .select(
            "source_file", "row_no", pystrip(F.col("cnpj_cia")).alias("cnpj"), "year", "scope",
            pystrip(F.col("cd_conta")).alias("code"), fold(F.col("ds_conta")).alias("description"),
            (dot_decimal(F.col("vl_conta")) * mult).alias("amount"), pystrip(F.col("versao")).alias("versao"),
            period.alias("period"),
        )
    )


def scaled_statement_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """One row per distinct (source_file, row_no) of the current-period lines."""
    cols = ["source_file", "row_no", "cnpj", "year", "scope", "code", "description", "amount"]
    return scaled_lines(lines, files).select(*cols).dropDuplicates(["source_file", "row_no"])


def _any_contains(col, words) -> F.Column:
    """Whether the text holds any of the words. One pattern, as each use of a folded text folds it again."""
    return col.rlike("|".join(map(re.escape, words)))


def _income_rules() -> tuple[Column, Column]:
    """Whether a scaled line can give net income by its code, and by its description."""
    code, desc = F.col("code"), F.col("description")
    by_code = code.isin(*NET_INCOME_CODES) & _any_contains(desc, CODE_RULE_WORDS) & F.col("amount").isNotNull()
    return by_code, code.startswith("3.") & _any_contains(desc, DESCRIPTION_RULE_PHRASES)


def may_be_income() -> Column:
    """Whether a scaled line can give net income by any rule."""
    by_code, by_description = _income_rules()
    return by_code | by_description


def income_picks() -> list[Column]:
    """Aggregates of scaled lines that `picked_income` chooses from: the best line for each scope and rule."""
    by_code, by_description = _income_rules()
    code, amount = F.col("code"), F.col("amount")
    depth = F.length(code) - F.length(F.replace(code, F.lit("."), F.lit("")))
    desc_order = F.struct(depth.alias("d"), code.alias("c"), F.col("row_no").alias("r"))
    aggs = []
    for scope in ("con", "ind"):
        in_scope = F.col("scope") == scope
        aggs += [
            F.max_by(F.when(in_scope & by_code, amount), F.when(in_scope & by_code, F.col("row_no"))).alias(f"{scope}_code"),
            F.max_by(F.when(in_scope & by_description, amount), F.when(in_scope & by_description, desc_order)).alias(f"{scope}_desc"),
        ]
    return aggs


def picked_income() -> Column:
    """(value, scope, rule) of the first tier with a value among `income_picks`; null when none has one."""
    tiers = [("con", "code", "con_code"), ("con", "description", "con_desc"),
             ("ind", "code", "ind_code"), ("ind", "description", "ind_desc")]
    return F.coalesce(*[
        F.when(F.col(c).isNotNull(), F.struct(F.col(c).alias("value"), F.lit(s).alias("scope"), F.lit(r).alias("rule")))
        for s, r, c in tiers
    ])


def net_income(scaled: DataFrame, *keys: str) -> DataFrame:
    """(cnpj, year, value, scope, rule): one net income per company and year with a value, and per further `keys`."""
    # Few lines can be net income; only those are grouped.
    per_year = scaled.where(may_be_income()).groupBy("cnpj", "year", *keys).agg(*income_picks())
    return (
        per_year.select("cnpj", "year", *keys, picked_income().alias("p"))
        .where(F.col("p").isNotNull())
        .select("cnpj", F.col("year").cast("int").alias("year"), *keys, "p.value", "p.scope", "p.rule")
    )


def restated_statements(scaled: DataFrame) -> DataFrame:
    """Company-years-scopes whose current-period lines carry more than one distinct version."""
    return (
        scaled.where(F.col("versao").isNotNull())
        .groupBy("cnpj", "year", "scope")
        .agg(F.sort_array(F.collect_set("versao")).alias("versions"))
        .where(F.size("versions") > 1)
        .select("cnpj", F.col("year").cast("int").alias("year"), "scope",
                F.size("versions").cast("int").alias("n_versions"), "versions")
    )


def duplicate_statement_lines(lines: DataFrame) -> DataFrame:
    """Per statement file: rows, distinct lines, rows landed twice and lines repeating an earlier line.

    A repeated line equals an earlier line of the same file in every column but
    row_no; counting them groups on a digest of the content, never pairs rows.
    """
    # Each text stands after its length, so neither nulls nor the border between two columns can be mistaken.
    texts = [F.coalesce(F.concat(F.octet_length(c), F.lit(":"), F.col(c)), F.lit("-"))
             for c in lines.columns if c not in ("source_file", "row_no")]
    return (
        lines.where(F.col("source_file").isNotNull())
        .select("source_file", "row_no", F.unhex(F.md5(F.concat(*texts))).alias("content"))
        .groupBy("source_file", "row_no").agg(F.first("content").alias("content"), F.count("*").alias("landed"))
        .groupBy("source_file", "content").agg(F.count("*").alias("n"), F.sum("landed").alias("landed"))
        .groupBy("source_file")
        .agg(F.sum("landed").alias("rows"), F.sum("n").alias("lines"), F.sum(F.col("n") - 1).alias("repeated_lines"))
        .select("source_file", "rows", "lines", (F.col("rows") - F.col("lines")).alias("landed_twice"), "repeated_lines")
    )


def current_period_lines_sql(years: str, period: str = CURRENT_PERIOD) -> str:
    """Reference SQL (DuckDB): distinct lines of `period` of the statement files whose archive year
    `f.year` meets the predicate `years`; keys trimmed, description folded, amount and scale still text."""
    return r"""
WITH files AS (
  SELECT arg_min(source_file, member_no) AS source_file,
         CAST(regexp_extract(archive, '(\d{4})\.zip$', 1) AS INT) AS year, 'con' AS scope
  FROM archive_members WHERE archive LIKE 'dfp_%' AND contains(lower(member), 'dre_con') GROUP BY archive
  UNION ALL
  SELECT arg_min(source_file, member_no), CAST(regexp_extract(archive, '(\d{4})\.zip$', 1) AS INT), 'ind'
  FROM archive_members WHERE archive LIKE 'dfp_%' AND contains(lower(member), 'dre_ind') GROUP BY archive
), l AS (
  SELECT DISTINCT ON (source_file, row_no) * FROM statement_lines
), t AS (
  SELECT l.source_file, l.row_no, f.year, f.scope,
         regexp_replace(cnpj_cia, '^\s+|\s+$', '', 'g') AS cnpj,
         regexp_replace(cd_conta, '^\s+|\s+$', '', 'g') AS code,
         coalesce(lower(regexp_replace(regexp_replace(strip_accents(replace(replace(ds_conta, 'º', 'o'), 'ª', 'a')),
                  '[^\x00-\x7F]', '', 'g'), '^\s+|\s+$', '', 'g')), '') AS description,
         regexp_replace(vl_conta, '^\s+|\s+$', '', 'g') AS vl,
         upper(regexp_replace(escala_moeda, '^\s+|\s+$', '', 'g')) AS scale,
         upper(regexp_replace(ordem_exerc, '^\s+|\s+$', '', 'g')) AS period,
         regexp_replace(versao, '^\s+|\s+$', '', 'g') AS versao
  FROM l JOIN files f USING (source_file)
  WHERE """ + years + rf"""
)
SELECT * FROM t WHERE period = '{period}'
"""


def scaled_lines_sql(lines_sql: str) -> str:
    """Reference SQL (DuckDB): the current-period lines of `lines_sql` with amounts in whole reais."""
    return rf"""
WITH c AS ({lines_sql})
SELECT source_file, row_no, cnpj, year, scope, code, description,
       CASE WHEN regexp_full_match(vl, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(vl AS DOUBLE) END
         * CASE WHEN scale = 'UNIDADE' THEN 1.0 ELSE 1000.0 END AS amount
FROM c
"""


def net_income_sql(scaled_sql: str) -> str:
    """Reference SQL (DuckDB): one net income per company and year over the scaled lines `scaled_sql`."""
    return f"""
WITH s AS ({scaled_sql}),
r AS (
  SELECT *,
    code IN ('3.11', '3.09') AND (contains(description, 'lucro') OR contains(description, 'prejuizo'))
      AND amount IS NOT NULL AS by_code,
    starts_with(code, '3.') AND (contains(description, 'lucro liquido') OR contains(description, 'prejuizo liquido')
      OR contains(description, 'lucro/prejuizo') OR contains(description, 'resultado liquido')) AS by_desc,
    length(code) - length(replace(code, '.', '')) AS depth
  FROM s
), a AS (
  SELECT cnpj, year,
    arg_max(amount, row_no) FILTER (WHERE scope = 'con' AND by_code) AS con_code,
    arg_max_null(amount, (depth, code, row_no)) FILTER (WHERE scope = 'con' AND by_desc) AS con_desc,
    arg_max(amount, row_no) FILTER (WHERE scope = 'ind' AND by_code) AS ind_code,
    arg_max_null(amount, (depth, code, row_no)) FILTER (WHERE scope = 'ind' AND by_desc) AS ind_desc
  FROM r GROUP BY cnpj, year
)
SELECT cnpj, year,
  coalesce(con_code, con_desc, ind_code, ind_desc) AS value,
  CASE WHEN con_code IS NOT NULL OR con_desc IS NOT NULL THEN 'con' ELSE 'ind' END AS scope,
  CASE WHEN con_code IS NOT NULL THEN 'code' WHEN con_desc IS NOT NULL THEN 'description'
       WHEN ind_code IS NOT NULL THEN 'code' ELSE 'description' END AS rule
FROM a WHERE coalesce(con_code, con_desc, ind_code, ind_desc) IS NOT NULL
"""


# Reference SQL (DuckDB) for as_of_year 2026: the closed years 2021-2025, and every archive year before 2026.
CURRENT_PERIOD_LINES_SQL = current_period_lines_sql("f.year BETWEEN 2021 AND 2025")
SCALED_STATEMENT_LINES_SQL = scaled_lines_sql(CURRENT_PERIOD_LINES_SQL)
NET_INCOME_BY_YEAR_SQL = net_income_sql(SCALED_STATEMENT_LINES_SQL)
INCOME_HISTORY_BACKFILL_SQL = net_income_sql(scaled_lines_sql(current_period_lines_sql("f.year < 2026")))

# Reference SQL (DuckDB) of restated_statements: company-year-scopes filed in several versions.
RESTATED_STATEMENTS_SQL = f"""
WITH c AS ({CURRENT_PERIOD_LINES_SQL})
SELECT cnpj, CAST(year AS INT) AS year, scope, CAST(count(DISTINCT versao) AS INT) AS n_versions,
       list_sort(list(DISTINCT versao)) AS versions
FROM c WHERE versao IS NOT NULL
GROUP BY cnpj, year, scope HAVING count(DISTINCT versao) > 1
"""

# Reference SQL (DuckDB) of duplicate_statement_lines: a repeated line has an earlier row_no with the
# same content, found here by numbering the lines of each content group.
DUPLICATE_STATEMENT_LINES_SQL = """
WITH l AS (
  SELECT DISTINCT ON (source_file, row_no) * FROM statement_lines
), n AS (
  SELECT source_file, row_number() OVER (
           PARTITION BY source_file, cnpj_cia, dt_refer, versao, denom_cia, cd_cvm, grupo_dfp, moeda, escala_moeda,
                        ordem_exerc, dt_ini_exerc, dt_fim_exerc, cd_conta, ds_conta, vl_conta, st_conta_fixa
           ORDER BY row_no) AS k
  FROM l
), r AS (
  SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE k > 1) AS repeated_lines FROM n GROUP BY source_file
)
SELECT source_file, t.rows, r.lines, t.rows - r.lines AS landed_twice, r.repeated_lines
FROM (SELECT source_file, count(*) AS rows FROM statement_lines GROUP BY source_file) t JOIN r USING (source_file)
"""

