"""Registry companies with a word spelled almost like one in the name of a ticker that no name tier matched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.text import name_tokens

#: One wrong letter for each this many of the shorter word. Shorter words have no room for one and are left out.
LETTERS_PER_ERROR = 4


def similar_words(names: DataFrame, known: DataFrame) -> DataFrame:
    """(word, known_word, distance) of all pairs with one insertion, deletion or replacement for every four letters at most.

    Both tables hold distinct words in a column `word`. A known word is cut into one part more than it may have errors, so
    one part stands unchanged in every similar word, shifted by no more than the errors. Words meet by an equi-join on
    such parts, and only those pairs are compared.
    """
    parts = F.floor(F.col("length") / LETTERS_PER_ERROR).cast("int") + 1
    start = lambda at: F.floor(at * F.col("length") / F.col("parts")).cast("int")
    cut = ["length", "part", "text"]
    long_enough = F.length("word") >= LETTERS_PER_ERROR
    pieces = (
        known.where(long_enough).select(F.col("word").alias("known_word"), F.length("word").alias("length")).withColumn("parts", parts)
        .select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
        .select("known_word", "length", "part", F.substring("known_word", start(F.col("part")) + 1, start(F.col("part") + 1) - start(F.col("part"))).alias("text"))
    )
    errors = F.floor(F.length("word") / LETTERS_PER_ERROR).cast("int")
    places = (
        names.where(long_enough).select("word", F.explode(F.sequence(F.length("word") - errors, F.length("word") + errors)).alias("length"))
        .withColumn("parts", parts).select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
        .select("*", start(F.col("part")).alias("start"), (start(F.col("part") + 1) - start(F.col("part"))).alias("size"))
        .select("*", F.explode(F.sequence(F.greatest(F.lit(0), F.col("start") - F.col("parts") + 1), F.col("start") + F.col("parts") - 1)).alias("at"))
        .select("word", "length", "part", F.substring("word", F.col("at") + 1, F.col("size")).alias("text")).distinct()
    )
    met = places.join(pieces, cut).select("word", "known_word").distinct()
    return met.withColumn("distance", F.levenshtein("word", "known_word")).where(
        LETTERS_PER_ERROR * F.col("distance") <= F.least(F.length("word"), F.length("known_word")))


def name_typo_candidates(pending: DataFrame, matched: DataFrame, registry: DataFrame) -> DataFrame:
    """(ticker, cnpj, word, registry_word, distance, companies) for names of `pending` tickers without a row in `matched`.

    `companies` counts the company ids with the registry word in their legal or trade name, which tells rare words from
    common ones.
    """
    names = pending.join(matched.select("ticker"), "ticker", "left_anti").select("ticker", F.explode("tokens").alias("word")).distinct()
    both = F.explode(name_tokens(F.concat_ws(" ", "legal_name", "trade_name"))).alias("registry_word")
    companies = registry.where(F.coalesce("cnpj", F.lit("")) != "").select("cnpj", both).distinct()
    common = companies.groupBy("registry_word").agg(F.count("*").alias("companies"))
    pairs = similar_words(names.select("word").distinct(), common.select(F.col("registry_word").alias("word")))
    return (
        names.join(pairs.withColumnRenamed("known_word", "registry_word"), "word")
        .join(common, "registry_word").join(companies, "registry_word")
        .select("ticker", "cnpj", "word", "registry_word", F.col("distance").cast("int"), "companies")
    )
