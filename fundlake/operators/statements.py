"""What whole income statements tell: revenue and margins, restated prior years, and accounts that do not add up.

All three read the scaled lines of `operators.income` once. Their picks are max_by aggregations, so lines landed twice
change nothing, and a company with very many lines costs one partial row for each account and partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.operators.income import (
    PRIOR_PERIOD, current_period_lines_sql, income_picks, may_be_income, net_income, net_income_sql, picked_income, scaled_lines_sql,
)

# Code of revenue in the standard chart; banks describe the line in other words.
REVENUE_CODE = "3.01"
# Code of the per-share figures, which are no part of any sum.
PER_SHARE_CODE = "3.99"
# Share of the larger absolute value by which an account may differ from the sum of its parts.
ROLLUP_TOLERANCE = 0.01


def revenue_by_year(scaled: DataFrame) -> DataFrame:
    """Revenue of each company and year, with its growth over the calendar year before and the net margin.

    Consolidated revenue counts where there is any, else individual. Growth and margin only compare figures of one scope.
    """
    is_revenue = (F.col("code") == REVENUE_CODE) & F.col("amount").isNotNull()
    last = lambda scope: F.max_by("amount", F.when(is_revenue & (F.col("scope") == scope), F.col("row_no"))).alias(f"{scope}_revenue")
    figure = lambda scope: F.when(
        F.col(f"{scope}_revenue").isNotNull(), F.struct(F.lit(scope).alias("scope"), F.col(f"{scope}_revenue").alias("revenue")))
    yearly = (
        scaled.where((F.col("cnpj") != "") & (is_revenue | may_be_income())).groupBy("cnpj", "year")
        .agg(last("con"), last("ind"), *income_picks())
        .select("cnpj", F.col("year").cast("int").alias("year"), F.coalesce(figure("con"), figure("ind")).alias("r"), picked_income().alias("i"))
        .where(F.col("r").isNotNull()).select("cnpj", "year", "r.*", "i")
    )
    before = F.lag(F.struct("year", "scope", "revenue")).over(Window.partitionBy("cnpj").orderBy("year"))
    comparable = (F.col("b.year") == F.col("year") - 1) & (F.col("b.scope") == F.col("scope")) & (F.col("b.revenue") > 0)
    income = F.when(F.col("i.scope") == F.col("scope"), F.col("i.value"))
    return yearly.withColumn("b", before).select(
        "cnpj", "year", "scope", "revenue", F.when(comparable, F.col("revenue") / F.col("b.revenue") - 1).alias("growth"),
        income.alias("net_income"), F.try_divide(income, "revenue").alias("net_margin"))


def prior_year_restatements(scaled: DataFrame) -> DataFrame:
    """Net income of a year as its next filing repeats it, beside the figure first filed.

    `scaled` holds the lines of both periods. Years that no later filing repeats are left out.
    """
    repeated = F.col("period") == PRIOR_PERIOD
    figures = net_income(scaled.withColumn("year", F.col("year") - repeated.cast("int")), "period")
    figure = F.struct("value", "scope")
    change = F.col("r.value") - F.col("f.value")
    return (
        figures.groupBy("cnpj", "year").agg(F.max(F.when(repeated, figure)).alias("r"), F.max(F.when(~repeated, figure)).alias("f"))
        .where(F.col("r").isNotNull())
        .select("cnpj", "year", F.col("r.value").alias("restated"), F.col("r.scope").alias("restated_scope"),
                F.col("f.value").alias("filed"), F.col("f.scope").alias("filed_scope"), change.alias("change"),
                F.try_divide(change, F.abs("f.value")).alias("rel_change"))
    )


def statement_rollup_check(scaled: DataFrame) -> DataFrame:
    """Each account of a filed statement that has parts, with the sum of its direct parts and whether the two agree.

    An account belongs to the longest other code that it continues, so a missing level does not break the sum. Every account
    looks up the codes it continues by an equi-join, and no task ever holds a whole statement.
    """
    statement = ["cnpj", "year", "scope", "version"]
    code = F.col("code")
    accounts = (
        scaled.where((F.col("cnpj") != "") & (code != "") & (code != PER_SHARE_CODE) & ~code.startswith(f"{PER_SHARE_CODE}.") & F.col("amount").isNotNull())
        .withColumn("version", F.coalesce("versao", F.lit("")))
        .groupBy(*statement, "code").agg(F.max_by("amount", "row_no").alias("amount"))
    )
    steps = F.split(code, r"\.")
    # Of '3.04.05': '3' and '3.04'. A code without a dot continues none.
    continued = F.when(F.size(steps) > 1, F.transform(F.sequence(F.lit(1), F.size(steps) - 1), lambda n: F.array_join(F.slice(steps, 1, n), ".")))
    parts = accounts.select(*statement, code.alias("part"), F.col("amount").alias("part_amount"), F.explode(continued).alias("code"))
    owned = (
        parts.join(accounts, [*statement, "code"]).groupBy(*statement, "part")
        .agg(F.max_by(F.struct(code.alias("parent"), "amount", "part_amount"), F.length(code)).alias("o"))
    )
    difference, larger = F.abs(F.col("amount") - F.col("children_sum")), F.greatest(F.abs("amount"), F.abs("children_sum"))
    return (
        owned.groupBy(*statement, "o.parent")
        .agg(F.first("o.amount").alias("amount"), F.count("*").alias("n_children"), F.sum("o.part_amount").alias("children_sum"))
        .select("cnpj", F.col("year").cast("int").alias("year"), "scope", "version", "parent", "amount", "n_children", "children_sum",
                (difference <= ROLLUP_TOLERANCE * larger).alias("adds_up"))
    )


# Reference SQL (DuckDB) over the archives of 2019-2025.
_FILED_LINES_SQL = current_period_lines_sql("f.year BETWEEN 2019 AND 2025")
_FILED_INCOME_SQL = net_income_sql(scaled_lines_sql(_FILED_LINES_SQL))
_REPEATED_INCOME_SQL = net_income_sql(scaled_lines_sql(current_period_lines_sql("f.year BETWEEN 2019 AND 2025", PRIOR_PERIOD)))

REVENUE_BY_YEAR_SQL = f"""
WITH s AS ({scaled_lines_sql(_FILED_LINES_SQL)}), income AS ({_FILED_INCOME_SQL}),
last AS (
  SELECT cnpj, year, scope, arg_max(amount, row_no) AS revenue
  FROM s WHERE code = '3.01' AND amount IS NOT NULL AND cnpj <> '' GROUP BY ALL
), r AS (
  SELECT * FROM last QUALIFY row_number() OVER (PARTITION BY cnpj, year ORDER BY scope) = 1
)
SELECT r.cnpj, r.year, r.scope, r.revenue, r.revenue / b.revenue - 1 AS growth, i.value AS net_income,
       i.value / nullif(r.revenue, 0) AS net_margin
FROM r
LEFT JOIN r b ON b.cnpj = r.cnpj AND b.year = r.year - 1 AND b.scope = r.scope AND b.revenue > 0
LEFT JOIN income i ON i.cnpj = r.cnpj AND i.year = r.year AND i.scope = r.scope
"""

PRIOR_YEAR_RESTATEMENTS_SQL = f"""
WITH filed AS ({_FILED_INCOME_SQL}), repeated AS ({_REPEATED_INCOME_SQL})
SELECT r.cnpj, r.year - 1 AS year, r.value AS restated, r.scope AS restated_scope, f.value AS filed, f.scope AS filed_scope,
       r.value - f.value AS change, (r.value - f.value) / nullif(abs(f.value), 0) AS rel_change
FROM repeated r LEFT JOIN filed f ON f.cnpj IS NOT DISTINCT FROM r.cnpj AND f.year = r.year - 1
"""

STATEMENT_ROLLUP_CHECK_SQL = f"""
WITH c AS ({_FILED_LINES_SQL}),
s AS (SELECT s.*, coalesce(c.versao, '') AS version FROM ({scaled_lines_sql(_FILED_LINES_SQL)}) s JOIN c USING (source_file, row_no)),
a AS (
  SELECT cnpj, year, scope, version, code, arg_max(amount, row_no) AS amount
  FROM s WHERE cnpj <> '' AND code <> '' AND amount IS NOT NULL AND code <> '3.99' AND NOT starts_with(code, '3.99.') GROUP BY ALL
), p AS (
  SELECT k.cnpj, k.year, k.scope, k.version, k.amount AS part, arg_max(a.code, length(a.code)) AS parent, arg_max(a.amount, length(a.code)) AS amount
  FROM a k JOIN a USING (cnpj, year, scope, version) WHERE starts_with(k.code, a.code || '.')
  GROUP BY k.cnpj, k.year, k.scope, k.version, k.code, k.amount
), t AS (
  SELECT cnpj, year, scope, version, parent, any_value(amount) AS amount, count(*) AS n_children, sum(part) AS children_sum FROM p GROUP BY ALL
)
SELECT *, abs(amount - children_sum) <= 0.01 * greatest(abs(amount), abs(children_sum)) AS adds_up FROM t
"""
