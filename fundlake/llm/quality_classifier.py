"""Text quality as a probability: logistic regression on hashed word n-grams, trained with
follow-the-regularised-leader updates.

Words are runs of letters and digits or runs of symbols. A text's features are its words and word
pairs as written, the same by shape (`THE` and `BIG` are both `AAA`), and one feature for a pair of
equal words, hashed into a fixed number of weights, so the model's size does not depend on the corpus. Training sees a bounded sample of
labelled texts; scoring is one pass over all texts with a sparse dot product for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.words import fold, hash_sample, quality_features, text_blocks

HELD_OUT_FOLDS = 5
ACCEPT = 0.3


@dataclass(frozen=True)
class Settings:
    bits: int = 20
    #: About this many labelled texts of each class train the model.
    texts_per_class: int = 4000
    #: Passes over the sample; a small sample is repeated until this many updates are made.
    epochs: int = 3
    least_updates: int = 12_000
    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.1


def train(samples: list[tuple[np.ndarray, np.ndarray, int]], s: Settings) -> tuple[np.ndarray, float]:
    """(weights, bias) after FTRL-proximal updates, one text (distinct features, their counts, label) at a time.

    The bias is a weight of its own. With no sample, or with one class only, weights are zero and the
    bias gives that class's (or even) odds.
    """
    size = 1 << s.bits
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def weight(i: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[i]) * s.l1 - z[i]
        return np.where(np.abs(z[i]) <= s.l1, 0.0, shrunk / ((s.beta + np.sqrt(n[i])) / s.alpha + s.l2))

    # Both classes weigh the same in total, whatever their shares.
    share = np.bincount([label for *_, label in samples], minlength=2) / max(1, len(samples))
    balance = 0.5 / np.maximum(share, 0.01)
    order = np.random.default_rng(7)
    for _ in range(max(s.epochs, -(-s.least_updates // len(samples))) if samples else 0):
        for k in order.permutation(len(samples)):
            at, count, label = samples[k]
            at, x = np.append(at, size), np.append(count / max(1.0, np.sqrt(np.square(count, dtype=float).sum())), 1.0)
            w = weight(at)
            p = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30)))
            g = (p - label) * balance[label] * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / s.alpha * w
            n[at] += g * g
    w = weight(np.arange(size + 1))
    return w[:-1].astype(np.float32), float(w[-1])


def predict(block: list[bytes], weights: np.ndarray, bias: float) -> np.ndarray:
    """Probability of good quality for each text of a block."""
    bits = int(len(weights)).bit_length() - 1
    ids, owner = quality_features(block, bits)
    # Repeats of a feature count in the norm as in training, so count each (text, feature) once.
    pairs, count = np.unique((owner << bits) | ids, return_counts=True)
    owner, ids = pairs >> bits, pairs & ((1 << bits) - 1)
    norm = np.sqrt(np.bincount(owner, np.square(count, dtype=float), minlength=len(block)))
    dot = np.bincount(owner, weights[ids] * count, minlength=len(block)) / np.maximum(norm, 1.0)
    return 1 / (1 + np.exp(-np.clip(dot + bias, -30, 30)))


def sample_labels(labels: DataFrame, per_class: int, held_out: Column) -> DataFrame:
    """(doc_id, quality) of about `per_class` texts of each class, picked by hash.

    Rows without an id or a quality of 0 or 1, held-out ids and ids with both labels teach nothing.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1) & ~held_out)
        .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("most"))
        .where(F.col("quality") == F.col("most"))
    )
    pick = lambda q: hash_sample(known.where(F.col("quality") == q), "doc_id", per_class)
    return pick(0).select("doc_id", "quality").unionByName(pick(1).select("doc_id", "quality"))


def fit(docs: DataFrame, labels: DataFrame, s: Settings = Settings()) -> tuple[np.ndarray, float]:
    """Train on the labelled texts outside the held-out fold.

    The sample's ids are few by construction, so they are broadcast and no text is shuffled; of rows
    that share an id, the smallest text stands for all.
    """
    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        """The distinct features of a whole text, 2**bits at most, followed by their counts."""
        whole = (np.unique(quality_features([x.encode("utf-8", "surrogatepass")], s.bits)[0], return_counts=True) for x in texts)
        return pd.Series([np.concatenate(x).astype(np.int32).tobytes() for x in whole], dtype=object)

    ids = sample_labels(labels, s.texts_per_class, fold("doc_id", HELD_OUT_FOLDS) == 0)
    rows = (
        docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(ids), "doc_id")
        .groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
        .select("doc_id", "quality", features("text").alias("ids")).toPandas().sort_values("doc_id")
    )
    samples = [(*np.frombuffer(x, dtype=np.int32).reshape(2, -1), int(q)) for x, q in zip(rows["ids"], rows["quality"], strict=True)]
    return train(samples, s)


def quality_score(docs: DataFrame, model: tuple[np.ndarray, float]) -> Column:
    """A column with the score (0 to 1) of the whole text; a null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights, bias = shared.value
        for texts in batches:
            parts = [predict(block, weights, bias) for block in text_blocks(texts)]
            yield pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return score(F.col("text"))


def score_documents(docs: DataFrame, labels: DataFrame, s: Settings = Settings()) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of `ACCEPT` on) for every row of `docs`."""
    scored = docs.select("doc_id", (fold("doc_id", HELD_OUT_FOLDS) == 0).alias("held_out"),
                         quality_score(docs, fit(docs, labels, s)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))


def accepted(docs: DataFrame, labels: DataFrame, s: Settings = Settings()) -> DataFrame:
    """The rows of `docs`, with all their columns, whose text the classifier accepts."""
    return docs.where(quality_score(docs, fit(docs, labels, s)) >= ACCEPT)
