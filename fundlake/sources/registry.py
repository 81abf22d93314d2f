"""Company registry: trimmed ids and standardized names for name matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.text import pystrip, standardize_company_name
from fundlake.sources.archives import bound_rows


def registry_names(registry_rows: DataFrame, binding: DataFrame, whole_words: bool = False) -> DataFrame:
    """(row_no, cnpj, legal_name, trade_name) for every registry row of a usable registry file.

    `whole_words=True` removes corporate suffixes only where they end a word.
    """
    rows = bound_rows(registry_rows, binding, "registry")
    return rows.select(
        "row_no",
        pystrip(F.col("cnpj")).alias("cnpj"),
        standardize_company_name(F.col("legal_name"), whole_words).alias("legal_name"),
        standardize_company_name(F.col("trade_name"), whole_words).alias("trade_name"),
    )


def registry_duplicates(registry_rows: DataFrame) -> DataFrame:
    """Company ids on more than one registry row, with their sorted distinct legal names."""
    cnpj = pystrip(F.col("cnpj_cia"))
    return (
        registry_rows.select(cnpj.alias("cnpj"), pystrip(F.col("denom_social")).alias("legal"))
        .where(F.coalesce("cnpj", F.lit("")) != "")
        .groupBy("cnpj")
        .agg(F.count("*").alias("n_rows"), F.sort_array(F.collect_set("legal")).alias("names"))
        .where(F.col("n_rows") > 1)
    )


# Reference SQL (DuckDB) of registry_duplicates.
REGISTRY_DUPLICATES_SQL = """
SELECT trim(cnpj_cia) AS cnpj, count(*) AS n_rows,
       list_sort(list_distinct(list(trim(denom_social)) FILTER (WHERE denom_social IS NOT NULL))) AS names
FROM registry_rows
WHERE coalesce(trim(cnpj_cia), '') <> ''
GROUP BY 1 HAVING count(*) > 1
"""


# Reference SQL (DuckDB) of registry_names, binding by the registry header names: fold, upper-case, replace the
# name noise in order, blank other punctuation, collapse spaces, expand BCO and CIA.
REGISTRY_NAMES_SQL = r"""
WITH n AS (
  SELECT source_file, row_no, 'legal' AS part, denom_social AS raw FROM registry_rows
  UNION ALL
  SELECT source_file, row_no, 'trade', denom_comerc FROM registry_rows
), f AS (
  SELECT source_file, row_no, part,
         upper(regexp_replace(regexp_replace(strip_accents(raw), '[^\x00-\x7F]', '', 'g'), '^\s+|\s+$', '', 'g'))
           AS s
  FROM n
), c AS (
  SELECT source_file, row_no, part,
         trim(regexp_replace(regexp_replace(
           replace(replace(replace(replace(replace(replace(replace(replace(replace(s,
             ' S.A.', ' '), ' S/A', ' '), ' SA', ' '), ' ON', ' '), ' PN', ' '), ' N1', ' '), ' N2', ' '), ' NM', ' '),
             '.', ' '),
           '[^A-Z0-9 ]', ' ', 'g'), ' +', ' ', 'g')) AS s
  FROM f
), w AS (
  SELECT source_file, row_no, part,
         coalesce(regexp_replace(regexp_replace(s, '\bBCO\b', 'BANCO', 'g'), '\bCIA\b', 'COMPANHIA', 'g'), '') AS s
  FROM c
)
SELECT w.row_no, regexp_replace(r.cnpj_cia, '^\s+|\s+$', '', 'g') AS cnpj,
       max(s) FILTER (WHERE part = 'legal') AS legal_name, max(s) FILTER (WHERE part = 'trade') AS trade_name
FROM w JOIN registry_rows r USING (source_file, row_no)
GROUP BY w.source_file, w.row_no, r.cnpj_cia
"""
