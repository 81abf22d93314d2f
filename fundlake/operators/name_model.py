"""A learned score for ticker-name / registry-company pairs.

Training pairs come from tickers whose company is known from the listing
files: each ticker's name is paired with the registry rows that share its
rarest registry word (blocking, an equi-join), whose trade name equals it or
whose word set contains the other; the pair is positive when the row's company is the listed one. A logistic
regression over word-overlap features (Spark ML, fitted distributedly) then
scores the same kind of candidate pairs for tickers the rule tiers leave
unresolved or ambiguous, so reviewers see the best candidates first.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.text import name_tokens, standardize_company_name
from fundlake.operators.resolution import token_candidates

FEATURES = ["jaccard", "name_in_legal", "legal_in_name", "exact_legal", "exact_trade", "trade_jaccard",
            "shared", "extra_words", "key_rarity"]


def _jaccard(a, b):
    union = F.size(F.array_union(a, b))
    return F.when(union > 0, F.size(F.array_intersect(a, b)) / union).otherwise(F.lit(0.0))


def candidate_pairs(names: DataFrame, registry: DataFrame) -> DataFrame:
    """(ticker, row_no, cnpj, legal_name, features...) for every blocked pair.

    `names` is (ticker, std_name) with non-empty standardized names. Each name
    is joined to the registry rows holding its rarest registry word, to rows
    whose trade name equals it, and to rows whose word set contains it or lies
    within it; frequent words never fan out.
    """
    reg = registry.select(
        "row_no", "cnpj", "legal_name", "trade_name",
        name_tokens(F.col("legal_name")).alias("r_tokens"), name_tokens(F.col("trade_name")).alias("t_tokens"),
    )
    reg_words = reg.select("row_no", F.explode(F.array_union("r_tokens", "t_tokens")).alias("token"))
    freq = reg_words.groupBy("token").agg(F.count("*").alias("freq"))
    named = names.withColumn("tokens", name_tokens(F.col("std_name")))
    key = (
        named.select("ticker", F.explode("tokens").alias("token"))
        .join(freq, "token")
        .groupBy("ticker").agg(F.min_by(F.struct("token", "freq"), F.struct("freq", "token")).alias("k"))
        .select("ticker", F.col("k.token").alias("token"), F.col("k.freq").alias("key_freq"))
    )
    by_word = key.join(reg_words, "token").select("ticker", "row_no", "key_freq")
    by_trade = (
        named.join(reg.select("row_no", F.col("trade_name").alias("std_name")), "std_name")
        .select("ticker", "row_no", F.lit(None).cast("long").alias("key_freq"))
    )
    by_rule = token_candidates(named, registry).select("ticker", "row_no", F.lit(None).cast("long").alias("key_freq"))
    pairs = by_word.unionByName(by_trade).unionByName(by_rule).groupBy("ticker", "row_no").agg(F.max("key_freq").alias("key_freq"))
    joined = pairs.join(named, "ticker").join(reg, "row_no")
    return joined.select(
        "ticker", "row_no", "cnpj", "legal_name",
        _jaccard(F.col("tokens"), F.col("r_tokens")).alias("jaccard"),
        (F.size(F.array_except("tokens", "r_tokens")) == 0).cast("double").alias("name_in_legal"),
        ((F.size(F.array_except("r_tokens", "tokens")) == 0) & (F.size("r_tokens") > 0)).cast("double")
        .alias("legal_in_name"),
        (F.col("std_name") == F.col("legal_name")).cast("double").alias("exact_legal"),
        (F.col("std_name") == F.col("trade_name")).cast("double").alias("exact_trade"),
        _jaccard(F.col("tokens"), F.col("t_tokens")).alias("trade_jaccard"),
        F.size(F.array_intersect("tokens", "r_tokens")).cast("double").alias("shared"),
        F.size(F.array_except("r_tokens", "tokens")).cast("double").alias("extra_words"),
        F.coalesce(F.lit(1.0) / F.col("key_freq"), F.lit(0.0)).alias("key_rarity"),
    )


def training_pairs(named_listed: DataFrame, registry: DataFrame) -> DataFrame:
    """Candidate pairs of listing-resolved tickers, labelled by the listed company; a row without a company id is another one."""
    pairs = candidate_pairs(named_listed.select("ticker", "std_name"), registry)
    truth = named_listed.select("ticker", F.col("cnpj").alias("true_cnpj"))
    return pairs.join(truth, "ticker").withColumn(
        "label", F.coalesce((F.col("cnpj") == F.col("true_cnpj")).cast("double"), F.lit(0.0)))


def split_by_ticker(df: DataFrame, test_share: int = 20):
    """Deterministic held-out split: a ticker's pairs all fall on the same side."""
    bucket = F.pmod(F.xxhash64("ticker"), F.lit(100))
    return df.where(bucket >= test_share), df.where(bucket < test_share)


def fit(train: DataFrame):
    """The feature assembler and the fitted model, which is None if there is no pair to learn from."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50)
    return assembler, None if train.isEmpty() else model.fit(assembler.transform(train))


def score(assembler, model, pairs: DataFrame) -> DataFrame:
    """(ticker, row_no, cnpj, legal_name, score, rank): rank 1 is the best candidate of each ticker.

    Without a model the scores are null and candidates rank by the words they share with the name.
    """
    columns = ["ticker", "row_no", "cnpj", "legal_name"]
    if model is None:
        out, best = pairs.select(*columns, F.lit(None).cast("double").alias("score"), "jaccard"), "jaccard"
    else:
        scored = model.transform(assembler.transform(pairs))
        out, best = scored.select(*columns, vector_to_array(F.col("probability"))[1].alias("score")), "score"
    w = Window.partitionBy("ticker").orderBy(F.col(best).desc(), F.col("row_no"))
    return out.select(*columns, "score", F.row_number().over(w).cast("int").alias("rank"))


def held_out_accuracy(assembler, model, test: DataFrame) -> float:
    """Share of held-out tickers whose top-scored candidate is their listed company."""
    ranked = score(assembler, model, test.drop("label", "true_cnpj")).where(F.col("rank") == 1)
    truth = test.select("ticker", "true_cnpj").distinct()
    hits = ranked.join(truth, "ticker").agg(
        F.avg((F.col("cnpj") == F.col("true_cnpj")).cast("double")).alias("acc")).first()
    return float(hits.acc) if hits.acc is not None else float("nan")


def std_names(df: DataFrame) -> DataFrame:
    return df.select("ticker", standardize_company_name(F.col("name")).alias("std_name"), *[
        c for c in df.columns if c not in ("ticker", "name")]).where(F.col("std_name") != "")
