"""Quality rules for whole texts, with a log-likelihood ratio between trusted texts and the corpus.

Hashed n-grams are counted over the whole corpus (the raw multinomial) and over all texts labelled good
(the trusted one). A text's verdict is its mean log ratio per n-gram against a
fixed threshold, so the same text always gets the same verdict whatever its length. Base rules on
length and repetition come first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm.membership import maybe_among
from fundlake.llm.words import hash_words, ngrams, quality_features, text_blocks

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30

_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
#: First bytes of characters other than white space.
_VISIBLE = np.array([not (x == 0x20 or 0x09 <= x <= 0x0D or 0x80 <= x < 0xC0) for x in range(256)])


@dataclass(frozen=True)
class Settings:
    bits: int = 16
    #: Trusted counts are smoothed with this many n-grams drawn from the raw multinomial.
    prior: float = 20_000.0
    #: Least mean log ratio per n-gram of a kept text.
    least_ratio: float = -0.25


def _sums(flags: np.ndarray, block: list[bytes]) -> np.ndarray:
    """Number of set flags in each text of a block joined with one byte between texts."""
    total = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=total[1:])
    sizes = np.array([len(x) for x in block], dtype=np.int64)
    start = np.cumsum(sizes + 1) - sizes - 1
    return total[start + sizes] - total[start]


def repeated_words(words: np.ndarray, offsets: np.ndarray, n: int = WINDOW) -> np.ndarray:
    """For each text, how many words lie in n-word windows that the text holds twice or more."""
    grams, bounds = ngrams(words, offsets, n)
    count = np.diff(bounds)
    text = np.repeat(np.arange(len(count)), count)
    start = np.arange(len(grams)) + np.repeat(offsets[:-1] - bounds[:-1], count)
    order = np.lexsort((grams, text))
    same = (grams[order][1:] == grams[order][:-1]) & (text[order][1:] == text[order][:-1])
    twice = np.zeros(len(grams), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    change = np.zeros(len(words) + n + 1, dtype=np.int64)
    np.add.at(change, start[twice], 1)
    np.add.at(change, start[twice] + n, -1)
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    np.cumsum(np.cumsum(change)[:len(words)] > 0, out=covered[1:])
    return covered[offsets[1:]] - covered[offsets[:-1]]


def _repeated_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x.strip(b" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def text_counts(block: list[bytes]) -> dict[str, np.ndarray]:
    """The base counts of each text of a block."""
    data = np.frombuffer(b"\n".join(block), dtype=np.uint8)
    offsets, (words,) = hash_words(block)
    return {
        "n_words": np.diff(offsets),
        "word_chars": _sums(_VISIBLE[data], block),
        "n_symbols": _sums(_SYMBOL[data], block),
        "n_dup_lines": np.array([_repeated_lines(x) for x in block], dtype=np.int64),
        "n_repeat_words": repeated_words(words, offsets),
    }


def count_ngrams(texts: DataFrame, bits: int) -> np.ndarray:
    """How often each hashed n-gram occurs in all of `texts`.

    Tasks add up their own counts and send one row for each n-gram number, so the shuffle does not grow with the
    texts' length.
    """
    size = 1 << bits

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(size, dtype=np.int64)
        for rows in batches:
            for block in text_blocks(rows["text"]):
                found += np.bincount(quality_features(block, bits)[0], minlength=size)
        seen = np.flatnonzero(found)
        yield pd.DataFrame({"ngram": seen, "n": found[seen]})

    sums = texts.select("text").mapInPandas(count, "ngram long, n long").groupBy("ngram").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(size)
    total[sums["ngram"]] = sums["n"]
    return total


def fit(docs: DataFrame, labels: DataFrame, s: Settings = Settings()) -> np.ndarray:
    """Log ratio of the trusted to the raw multinomial for each hashed n-gram.

    Every text counts in the raw one, and every text labelled good and not toxic in the trusted one. Without trusted
    texts all ratios are 0.
    """
    trusted = (
        labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
        .where((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).select("doc_id")
    )
    key = F.col("doc_id").cast("long")
    good = count_ngrams(maybe_among(docs.select("doc_id", "text"), key, trusted, key).join(trusted, "doc_id"), s.bits)
    raw = 1 + count_ngrams(docs, s.bits)
    raw /= raw.sum()
    return np.log((good + s.prior * raw) / (good.sum() + s.prior) / raw).astype(np.float32)


def mean_ratio(block: list[bytes], ratios: np.ndarray) -> np.ndarray:
    """Mean log ratio per n-gram of each text; 0 for a text without words."""
    ids, owner = quality_features(block, len(ratios).bit_length() - 1)
    n = np.bincount(owner, minlength=len(block))
    return np.bincount(owner, ratios[ids], minlength=len(block)) / np.maximum(n, 1)


def verdicts(docs: DataFrame, labels: DataFrame, s: Settings = Settings()) -> Column:
    """A struct column: the base counts, `base_failed`, `ratio` and `kept` of the row's whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(fit(docs, labels, s))

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                  "base_failed boolean, ratio double, kept boolean")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [pd.DataFrame(text_counts([]) | {"ratio": np.zeros(0)})]
            for block in text_blocks(texts):
                parts.append(pd.DataFrame(text_counts(block) | {"ratio": mean_ratio(block, shared.value)}))
            out = pd.concat(parts, ignore_index=True)
            out.insert(5, "base_failed", (out["n_words"] < LEAST_WORDS)
                       | (100 * out["n_repeat_words"] > MOST_REPEATED_PERCENT * out["n_words"]))
            out["kept"] = ~out["base_failed"] & (out["ratio"] >= s.least_ratio)
            yield out

    return judge(F.col("text"))


def judge_documents(docs: DataFrame, labels: DataFrame, s: Settings = Settings()) -> DataFrame:
    """doc_id, the base counts and the verdict for every row of `docs`; a null text has no words."""
    return docs.select("doc_id", verdicts(docs, labels, s).alias("v")).select("doc_id", "v.*")


def accepted(docs: DataFrame, labels: DataFrame, s: Settings = Settings()) -> DataFrame:
    """The rows of `docs`, with all their columns, that the rules keep."""
    return docs.where(verdicts(docs, labels, s)["kept"])
