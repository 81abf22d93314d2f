"""Language of whole texts by a small convolutional network over bytes.

A text is cut into windows of fixed length that cover all of it. Filters of several widths slide over
each window's byte embeddings, keep their strongest response, and a softmax layer turns those into
language probabilities. A text's prediction is the mean of its windows' log-probabilities, weighted by
the bytes they hold. The network learns in numpy from a bounded sample of windows per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.words import fold, text_blocks

HELD_OUT_FOLDS, HELD_OUT = 4, 2
UNDETERMINED = "und"


@dataclass(frozen=True)
class Settings:
    window: int = 256
    embedding: int = 8
    widths: tuple[int, ...] = (2, 3, 4)
    filters: int = 12
    #: About this many windows of each language train the network; one window from a text.
    windows_per_language: int = 3000
    #: At least this many updates, and more where there are many languages: each is drawn about `draws` times.
    updates: int = 500
    draws: int = 320
    batch: int = 128
    rate: float = 0.01


@dataclass
class Network:
    languages: list[str]
    embed: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray


def windows(data: bytes, size: int) -> np.ndarray:
    """All bytes of a text in rows of `size`, the last one padded with zeros."""
    rows = max(1, -(-len(data) // size))
    out = np.zeros(rows * size, dtype=np.uint8)
    out[:len(data)] = np.frombuffer(data, dtype=np.uint8)
    return out.reshape(rows, size)


def _patches(net: Network, x: np.ndarray) -> np.ndarray:
    """(windows, positions, widest filter times embedding): what each filter position sees."""
    seen = net.embed[x]
    width = net.filters.shape[0] // net.embed.shape[1]
    last = x.shape[1] - width + 1
    return np.concatenate([seen[:, k:k + last] for k in range(width)], axis=2)


def log_probabilities(net: Network, x: np.ndarray) -> np.ndarray:
    """Log-probability of every language for each window."""
    out = np.empty((len(x), len(net.languages)), dtype=np.float32)
    for at in range(0, len(x), 32):
        patches = _patches(net, x[at:at + 32])
        strongest = (patches.reshape(-1, patches.shape[2]) @ net.filters).reshape(*patches.shape[:2], -1).max(axis=1)
        logits = np.maximum(strongest + net.bias, 0) @ net.out + net.out_bias
        logits -= logits.max(axis=1, keepdims=True)
        out[at:at + 32] = logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))
    return out


def train(x: np.ndarray, y: np.ndarray, languages: list[str], s: Settings = Settings()) -> Network:
    """Adam on the cross-entropy of shuffled batches, every language drawn equally often."""
    draw = np.random.default_rng(11)
    width, total = max(s.widths), s.filters * len(s.widths)
    init = lambda *shape: draw.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
    net = Network(languages, init(256, s.embedding) * 8, init(width * s.embedding, total), np.zeros(total, np.float32),
                  init(total, len(languages)), np.zeros(len(languages), np.float32))
    # A narrow filter is a wide one whose last rows stay zero.
    used = np.repeat(np.arange(width)[:, None] < np.repeat(s.widths, s.filters)[None, :], s.embedding, axis=0)
    net.filters *= used
    names = ["embed", "filters", "bias", "out", "out_bias"]
    first = {k: np.zeros_like(getattr(net, k)) for k in names}
    second = {k: np.zeros_like(getattr(net, k)) for k in names}
    chance = 1 / np.bincount(y, minlength=len(languages))[y]
    chance /= chance.sum()
    updates = max(s.updates, -(-s.draws * len(languages) // s.batch))
    for step in range(1, updates + 1):
        pick = draw.choice(len(x), s.batch, p=chance)
        batch, rows = x[pick], np.arange(s.batch)
        patches = _patches(net, batch)
        response = patches @ net.filters
        at = response.argmax(axis=1)
        strongest = np.take_along_axis(response, at[:, None, :], axis=1)[:, 0] + net.bias
        hidden = np.maximum(strongest, 0)
        logits = hidden @ net.out + net.out_bias
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        p[rows, y[pick]] -= 1
        p /= s.batch
        back = (p @ net.out.T) * (strongest > 0)
        seen = patches[rows[:, None], at]
        to_patch = (back[:, :, None] * net.filters.T[None]).reshape(s.batch, total, width, s.embedding)
        embed = np.zeros_like(net.embed)
        np.add.at(embed, batch[rows[:, None, None], at[:, :, None] + np.arange(width)], to_patch)
        change = {"embed": embed, "filters": np.einsum("bf,bfk->kf", back, seen) * used, "bias": back.sum(axis=0),
                  "out": hidden.T @ p, "out_bias": p.sum(axis=0)}
        rate = s.rate * (1 - step / (updates + 1))
        for k in names:
            first[k] += 0.1 * (change[k] - first[k])
            second[k] += 0.01 * (change[k] ** 2 - second[k])
            getattr(net, k)[...] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return net


def predict(block: list[bytes], net: Network, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(language number, its probability) of each text of a block."""
    total = np.zeros((len(block), len(net.languages)))
    short, owner, weight = [], [], []
    for k, data in enumerate(block):
        x = windows(data, size)
        short.append(x)
        owner.append(np.full(len(x), k))
        weight.append(np.minimum(size, len(data) - size * np.arange(len(x))) / max(1, len(data)))
    scores = log_probabilities(net, np.concatenate(short)) * np.concatenate(weight)[:, None]
    np.add.at(total, np.concatenate(owner), scores)
    p = np.exp(total - total.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    return p.argmax(axis=1), p.max(axis=1)


def fit(docs: DataFrame, s: Settings = Settings()) -> Network | None:
    """Train on texts with a language outside the held-out fold; None if there are none.

    Rows are picked by the hash of their id and text, at a rate set from each language's row count, so
    the sample stays near its bound at every size of the corpus; repeated rows count once.
    """
    known = docs.select("doc_id", "text", "lang").where(
        F.col("lang").isNotNull() & (fold("doc_id", HELD_OUT_FOLDS) != HELD_OUT) & F.col("text").rlike(r"\p{L}"))
    counts = known.groupBy("lang").agg(F.count("*").alias("n")).toPandas()
    if counts.empty:
        return None
    names = sorted(counts["lang"])
    rates = docs.sparkSession.createDataFrame(
        [(k, min(1.0, s.windows_per_language / n)) for k, n in zip(counts["lang"], counts["n"].tolist(), strict=True)], "lang string, _rate double")
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40))
    last = F.greatest(F.length("text") - s.window, F.lit(0)) + 1
    rows = (
        known.join(F.broadcast(rates), "lang").withColumn("_place", place)
        .where(F.col("_place") < F.col("_rate") * (1 << 40))
        .select("lang", "_place", F.substring("text", F.pmod(F.hash("_place"), last) + 1, F.lit(s.window)).alias("part"))
        .distinct().toPandas().sort_values(["lang", "_place", "part"])
    )
    number = {k: i for i, k in enumerate(names)}
    x = np.concatenate([windows(t.encode("utf-8", "surrogatepass"), s.window)[:1] for t in rows["part"]])
    return train(x, rows["lang"].map(number).to_numpy(), names, s)


def identify(docs: DataFrame, s: Settings = Settings()) -> DataFrame:
    """doc_id, held_out, lang_pred and score for every row of `docs`.

    A text that is null or has no letter is `und` with score 0, and so is every text when no row has a
    language to learn from.
    """
    net = docs.sparkSession.sparkContext.broadcast(fit(docs, s))

    @F.pandas_udf("lang_pred string, score double")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            langs, scores = [], []
            for block in text_blocks(texts):
                if net.value is None:
                    langs += [UNDETERMINED] * len(block)
                    scores += [0.0] * len(block)
                    continue
                best, p = predict(block, net.value, s.window)
                langs += [net.value.languages[k] for k in best]
                scores += p.tolist()
            yield pd.DataFrame({"lang_pred": langs, "score": scores}, index=texts.index[:len(langs)])

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = docs.select("doc_id", (fold("doc_id", HELD_OUT_FOLDS) == HELD_OUT).alias("held_out"),
                        has_letter.alias("_letter"), classify("text").alias("_found"))
    return found.select("doc_id", "held_out",
                        F.when(F.col("_letter"), F.col("_found.lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
                        F.when(F.col("_letter"), F.col("_found.score")).otherwise(0.0).alias("score"))
