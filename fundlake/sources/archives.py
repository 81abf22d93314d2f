"""Landed filing archives: which member each reader uses and how its columns bind.

`archive_members` lists every landed file with its header line. The row
tables (listing_rows, capital_rows, ...) carry one lower-cased column per
header name; header drift between years is resolved here by binding each
logical column to the first folded header that meets its rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions.text import fold

# Member-name patterns the annual readers look for inside each archive.
LISTING_MEMBER = "valor_mobiliario"
CONSOLIDATED_MEMBER = "DRE_con"
INDIVIDUAL_MEMBER = "DRE_ind"
CAPITAL_MEMBER = "composicao_capital"
MEMBER_PATTERNS = (LISTING_MEMBER, CONSOLIDATED_MEMBER, INDIVIDUAL_MEMBER, CAPITAL_MEMBER)
REGISTRY_FILE = "cad_cia_aberta.csv"

# Binding rules per file role: logical column -> (contains all, contains none, equals), required.
LISTING_RULES = {
    "ticker": (("codigo_negociacao",), (), None),
    "cnpj": (("cnpj",), (), None),
}
REGISTRY_RULES = {
    "cnpj": (("cnpj",), (), None),
    "legal_name": (("denom_social",), (), None),
    "trade_name": (("denom_comerc",), (), None),
}
CAPITAL_RULES = {
    "cnpj": (("cnpj",), (), None),
    "version": ((), (), "versao"),
    "total": (("acao", "total"), ("tesour",), None),
    "treasury": (("acao", "total", "tesour"), (), None),
    "ordinary": (("acao", "ordin"), ("tesour",), None),
    "preferred": (("acao", "pref"), ("tesour",), None),
}


def archive_year(col: Column) -> Column:
    """Year from an archive name such as 'dfp_cia_aberta_2025.zip'."""
    return F.regexp_extract(col, r"(\d{4})\.zip$", 1).try_cast("int")


def in_files(files: DataFrame) -> Column:
    """`source_file IN (...)` for the chosen files, so the row-table scan prunes by file.

    The list holds one entry per chosen archive member, bounded by the number
    of landed files, so it is collected to the driver and pushed into the scan.
    """
    names = sorted({r[0] for r in files.select("source_file").distinct().collect()})
    return F.col("source_file").isin(names) if names else F.lit(False)


def archive_member_choice(members: DataFrame) -> DataFrame:
    """(archive, pattern, member, source_file): first member by member_no whose name contains the pattern."""
    patterns = F.array(*[F.lit(p) for p in MEMBER_PATTERNS])
    return (
        members.where(F.col("archive").isNotNull())
        .select("archive", "member_no", "member", "source_file", F.explode(patterns).alias("pattern"))
        .where(F.lower("member").contains(F.lower("pattern")))
        .groupBy("archive", "pattern")
        .agg(F.min_by(F.struct("member", "source_file"), "member_no").alias("m"))
        .select("archive", "pattern", "m.member", "m.source_file")
    )


def _rule_match(header: Column, contains: tuple, excludes: tuple, equals: str | None) -> Column:
    cond = F.lit(True)
    if equals is not None:
        cond = cond & (header == F.lit(equals))
    for word in contains:
        cond = cond & header.contains(word)
    for word in excludes:
        cond = cond & ~header.contains(word)
    return cond


def _bind(headers: Column, rules: dict) -> list[Column]:
    """First folded header meeting each rule (null when none)."""
    out = []
    for logical, (contains, excludes, equals) in rules.items():
        first = F.filter(headers, lambda h: _rule_match(h, contains, excludes, equals))
        out.append(F.struct(F.lit(logical).alias("logical"), F.try_element_at(first, F.lit(1)).alias("header")))
    return out


def folded_headers(header: Column) -> Column:
    return F.transform(F.split(header, ";"), fold)


def member_column_binding(members: DataFrame) -> DataFrame:
    """(source_file, role, logical, header, usable) for listing, capital and registry files.

    usable is false on every row of a file missing a required column: ticker
    and cnpj for listings; cnpj and legal_name for the registry; cnpj and a
    total (or both ordinary and preferred) for capital.
    """
    chosen = archive_member_choice(members).where(F.col("pattern").isin(LISTING_MEMBER, CAPITAL_MEMBER))
    files = (
        members.join(chosen.select("source_file", "pattern"), "source_file", "left")
        .where(F.col("pattern").isNotNull() | (F.col("source_file") == REGISTRY_FILE))
        .select(
            "source_file",
            F.when(F.col("pattern") == LISTING_MEMBER, "listing")
            .when(F.col("pattern") == CAPITAL_MEMBER, "capital")
            .otherwise("registry").alias("role"),
            folded_headers(F.col("header")).alias("headers"),
        )
    )
    bindings = (
        F.when(F.col("role") == "listing", F.array(*_bind(F.col("headers"), LISTING_RULES)))
        .when(F.col("role") == "capital", F.array(*_bind(F.col("headers"), CAPITAL_RULES)))
        .otherwise(F.array(*_bind(F.col("headers"), REGISTRY_RULES)))
    )
    exploded = files.select("source_file", "role", F.explode(bindings).alias("b")).select(
        "source_file", "role", "b.logical", "b.header"
    )
    bound = F.collect_set(F.when(F.col("header").isNotNull(), F.col("logical")))
    usable = (
        F.when(F.col("role") == "listing", F.array_contains(bound, "ticker") & F.array_contains(bound, "cnpj"))
        .when(F.col("role") == "registry", F.array_contains(bound, "cnpj") & F.array_contains(bound, "legal_name"))
        .otherwise(
            F.array_contains(bound, "cnpj")
            & (F.array_contains(bound, "total")
               | (F.array_contains(bound, "ordinary") & F.array_contains(bound, "preferred")))
        )
    )
    per_file = exploded.groupBy("source_file", "role").agg(usable.alias("usable"))
    return exploded.join(per_file, ["source_file", "role"]).select("source_file", "role", "logical", "header", "usable")


def bound_rows(rows: DataFrame, binding: DataFrame, role: str) -> DataFrame:
    """Rows of usable files with their logical columns resolved per file.

    The binding has one row per file and logical column, so it is bounded by
    the number of landed files; it is pivoted to one row per file and joined
    to the rows on source_file.
    """
    rules = {"listing": LISTING_RULES, "registry": REGISTRY_RULES, "capital": CAPITAL_RULES}[role]
    per_file = (
        binding.where((F.col("role") == role) & F.col("usable"))
        .groupBy("source_file")
        .agg(*[F.max(F.when(F.col("logical") == name, F.col("header"))).alias(f"h_{name}") for name in rules])
    )
    data_cols = [c for c in rows.columns if c not in ("source_file", "row_no")]
    resolved = []
    for name in rules:
        expr = F.lit(None).cast("string")
        for c in data_cols:
            expr = F.when(F.col(f"h_{name}") == F.lit(c), F.col(c)).otherwise(expr)
        resolved.append(expr.alias(name))
        resolved.append(F.col(f"h_{name}").isNotNull().alias(f"has_{name}"))
    # One row per bound file: safe to broadcast.
    return rows.join(F.broadcast(per_file), "source_file").select("source_file", "row_no", *resolved)


# Reference SQL (DuckDB) of archive_member_choice.
ARCHIVE_MEMBER_CHOICE_SQL = """
WITH p(pattern) AS (VALUES ('valor_mobiliario'), ('DRE_con'), ('DRE_ind'), ('composicao_capital'))
SELECT archive, pattern, arg_min(member, member_no) AS member, arg_min(source_file, member_no) AS source_file
FROM archive_members, p
WHERE archive IS NOT NULL AND contains(lower(member), lower(pattern))
GROUP BY archive, pattern
"""
