"""Ticker -> company resolution in four tiers.

1. listing: the merged listing files.
2. alias: curated sibling tickers, one hop, never overriding a listing.
3. exact_name: the ticker's standardized name equals exactly one registry row's
   legal or trade name.
4. token_name: the registry rows whose legal-name word set contains, or is
   contained in, the name's word set carry exactly one company id.

The containment join is an equi-join with a prefix filter: if A is a subset of
B, A's rarest word (by registry frequency) is in B. Each side is joined on its
own rarest word only and verified with array_except, so frequent words such as
COMPANHIA never multiply the candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.text import name_tokens, standardize_company_name


def pending_names(universe: DataFrame, mapped: DataFrame, whole_words: bool = False) -> DataFrame:
    """Universe tickers without a company after listing and alias tiers, with a non-empty standardized name."""
    return (
        universe.join(mapped.select("ticker"), "ticker", "left_anti")
        .select("ticker", standardize_company_name(F.col("name"), whole_words).alias("std_name"))
        .where(F.col("std_name") != "")
        .withColumn("tokens", name_tokens(F.col("std_name")))
    )


def exact_candidates(pending: DataFrame, registry: DataFrame) -> DataFrame:
    """(ticker, row_no, cnpj) where the name equals the row's legal or trade name."""
    names = registry.select(
        "row_no", "cnpj", F.explode(F.array_distinct(F.array("legal_name", "trade_name"))).alias("std_name")
    ).where(F.col("std_name") != "")
    return pending.select("ticker", "std_name").join(names, "std_name").select("ticker", "row_no", "cnpj").distinct()


def token_candidates(pending: DataFrame, registry: DataFrame) -> DataFrame:
    """(ticker, row_no, cnpj, legal_name) where one word set contains the other."""
    reg = registry.select("row_no", "cnpj", "legal_name", name_tokens(F.col("legal_name")).alias("r_tokens")).where(
        F.size("r_tokens") > 0
    )
    reg_words = reg.select("row_no", F.explode("r_tokens").alias("token"))
    freq = reg_words.groupBy("token").agg(F.count("*").alias("freq"))
    # Registry side: each row keyed by its rarest word.
    reg_key = (
        reg_words.join(freq, "token")
        .groupBy("row_no")
        .agg(F.min_by("token", F.struct("freq", "token")).alias("token"))
    )
    name_words = pending.select("ticker", "tokens", F.explode("tokens").alias("token"))
    reg_in_name = (
        name_words.join(reg_key, "token")
        .join(reg, "row_no")
        .where(F.size(F.array_except("r_tokens", "tokens")) == 0)
        .select("ticker", "row_no", "cnpj", "legal_name")
    )
    # Name side: each name keyed by its rarest registry word (absent words cannot be contained).
    name_key = (
        name_words.join(freq, "token", "left")
        .groupBy("ticker", "tokens")
        .agg(F.min_by("token", F.struct(F.coalesce("freq", F.lit(0)).alias("f"), "token")).alias("token"))
    )
    name_in_reg = (
        name_key.join(reg_words, "token")
        .join(reg, "row_no")
        .where(F.size(F.array_except("tokens", "r_tokens")) == 0)
        .select("ticker", "row_no", "cnpj", "legal_name")
    )
    return reg_in_name.unionByName(name_in_reg).distinct()


def resolve(listing: DataFrame, alias: DataFrame, universe: DataFrame, registry: DataFrame, stage=None,
            whole_words: bool = False):
    """Return (mapping, pending, exact, tokens): the map and the name-tier intermediates.

    `stage(name, df)` may materialize the pending names, which every name tier reads.
    """
    mapped = listing.select("ticker", "cnpj", F.lit("listing").alias("method")).unionByName(alias)
    pending = pending_names(universe, mapped, whole_words)
    if stage is not None:
        pending = stage("pending_names", pending)
    exact = exact_candidates(pending, registry)
    # Rows per standardized name are counted on the registry side first, so a
    # name shared by very many rows reaches the join as one row.
    name_counts = (
        registry.select("cnpj", F.explode(F.array_distinct(F.array("legal_name", "trade_name"))).alias("std_name"))
        .where(F.col("std_name") != "")
        .groupBy("std_name").agg(F.count("*").alias("n"), F.max("cnpj").alias("cnpj"))
    )
    exact_hits = (
        pending.select("ticker", "std_name").join(name_counts, "std_name")
        .where(F.col("n") == 1)
        .select("ticker", "cnpj", F.lit("exact_name").alias("method"))
    )
    token_pending = pending.join(exact_hits.select("ticker"), "ticker", "left_anti")
    tokens = token_candidates(token_pending, registry)
    token_hits = (
        tokens.groupBy("ticker")
        .agg(F.count_distinct("cnpj").alias("n"), F.max("cnpj").alias("cnpj"))
        .where(F.col("n") == 1)
        .select("ticker", "cnpj", F.lit("token_name").alias("method"))
    )
    mapping = mapped.unionByName(exact_hits).unionByName(token_hits)
    return mapping, pending, exact, tokens


def name_match_candidates(pending: DataFrame, registry: DataFrame) -> DataFrame:
    """Every registry row the name tiers consider for each pending ticker, by match kind."""
    exact = exact_candidates(pending, registry).select("ticker", "row_no", F.lit("exact").alias("match"), "cnpj")
    tokens = token_candidates(pending, registry).select("ticker", "row_no", F.lit("token").alias("match"), "cnpj")
    return exact.unionByName(tokens)


def ambiguous_matches(tokens: DataFrame, universe: DataFrame, k: int = 5) -> DataFrame:
    """Token-tier tickers with several candidate companies: the first k distinct candidate names.

    Names are ordered by the first registry row carrying them. The rank filter
    runs as a window group limit, so only k rows per ticker reach the final sort.
    """
    ambiguous = tokens.groupBy("ticker").agg(F.count_distinct("cnpj").alias("n")).where(F.col("n") >= 2)
    per_name = (
        tokens.join(ambiguous.select("ticker"), "ticker", "left_semi")
        .groupBy("ticker", "legal_name")
        .agg(F.min("row_no").alias("first_row"))
    )
    w = Window.partitionBy("ticker").orderBy("first_row", "legal_name")
    ranked = per_name.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.join(universe.select("ticker", "name"), "ticker", "left").select(
        "ticker", "name", F.col("rank").cast("int").alias("rank"), F.col("legal_name").alias("candidate_name")
    )


def prefix_suggestions(unresolved: DataFrame, listed_tickers: DataFrame) -> DataFrame:
    """Listed tickers sharing each unresolved ticker's first four characters (sorted, possibly empty)."""
    prefixes = listed_tickers.select(
        "ticker",
        F.explode(F.array_distinct(F.array(*[F.substring("ticker", 1, n) for n in range(1, 5)]))).alias("root"),
    ).select(F.col("ticker").alias("listed"), "root")
    return (
        unresolved.select("ticker", "name", F.substring("ticker", 1, 4).alias("root"))
        .join(prefixes, "root", "left")
        .groupBy("ticker", "name")
        .agg(F.sort_array(F.collect_set("listed")).alias("suggestions"))
    )
