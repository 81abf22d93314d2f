"""Log-probability of whole texts under a gated recurrent language model.

Word counts and the network's weights come from every training text. The network starts on a small sample;
then, in a few rounds, each task trains a copy on its own texts and the copies are averaged. The commonest words get a number in the network; a rarer
word's chance is that of meeting any rare word, by the network, times its share among rare words, by the
counts. Counts of common words travel to the tasks as one bounded table, those of all other words by a
join, so the vocabulary may grow without limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.recurrent_network import RARE, Network
from fundlake.llm.storage import materialize
from fundlake.llm.words import LOWER_CASE, SPACED, fold, hash_words, text_blocks

HELD_OUT_FOLDS, HELD_OUT = 7, 2
#: Stands for the end of a text among the words' hashes.
END = 0
#: Words are looked up by their first bits, so many at once that the results stay in a processor's cache.
SLOT_BITS, AT_ONCE = 20, 1 << 15


@dataclass(frozen=True)
class Settings:
    #: Words whose counts every task holds in memory.
    common_words: int = 1 << 18
    #: The network starts on the first tokens of about this many texts, so that no long text outweighs others.
    first_texts: int = 4000
    first_tokens: int = 500
    #: All training texts follow, each in one of the rounds.
    rounds: int = 4
    rate: float = 0.003
    #: Tokens that a task joins into parallel streams in one go.
    together: int = 1 << 20


def _tokens(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, offsets by text) of the lower-cased words, each text closed with `END`."""
    found, sizes = [], []
    for block in text_blocks(texts):
        offsets, (words,) = hash_words(block, SPACED, LOWER_CASE)
        found.append(np.insert(words.view(np.int64), offsets[1:], END))
        sizes.append(np.diff(offsets) + 1)
    bounds = np.zeros(len(texts) + 1, dtype=np.int64)
    if found:
        np.cumsum(np.concatenate(sizes), out=bounds[1:])
    return np.concatenate(found) if found else np.zeros(0, dtype=np.int64), bounds


def _slot(hashes: np.ndarray) -> np.ndarray:
    """The first bits of signed hashes, counted from the smallest."""
    return (hashes >> (64 - SLOT_BITS)) + (1 << (SLOT_BITS - 1))


@dataclass
class Vocabulary:
    """The common words' hashes (sorted), counts and network numbers, and the totals over all words."""

    words: np.ndarray
    counts: np.ndarray
    numbers: np.ndarray
    tokens: int
    types: int

    @classmethod
    def read(cls, counts: DataFrame, common: int) -> Vocabulary:
        total = counts.agg(F.sum("n").alias("n"), F.count("*").alias("v")).first()
        # Eight steps for each doubling of the count: few groups, and the last one that fits is the bound.
        step = F.floor(8 * F.log2("n"))
        sizes = counts.groupBy(step.alias("step")).agg(F.count("*").alias("words")).orderBy(F.desc("step")).collect()
        least = min((r["step"] for r, n in zip(sizes, accumulate(r["words"] for r in sizes), strict=True) if n <= common), default=1 << 30)
        top = counts.where(step >= least).toPandas().sort_values(["n", "word"], ascending=[False, True])
        number = np.minimum(np.arange(len(top)), RARE)
        order = np.argsort(top["word"].to_numpy(np.int64))
        return cls(top["word"].to_numpy(np.int64)[order], top["n"].to_numpy(np.int64)[order], number[order],
                   int(total["n"] or 0), total["v"])

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(network number, count) of each word; count -1 if the word is not a common one."""
        if not len(self.words):
            return np.full(len(hashes), RARE), np.full(len(hashes), -1)
        number, count = np.empty(len(hashes), np.int64), np.empty(len(hashes), np.int64)
        for start in range(0, len(hashes), AT_ONCE):
            own = slice(start, start + AT_ONCE)
            at = self._places(hashes[own])
            hit = self.words[at] == hashes[own]
            number[own], count[own] = np.where(hit, self.numbers[at], RARE), np.where(hit, self.counts[at], -1)
        return number, count

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        """Where each hash is among the words, if it is one of them: its first bits lead to the few words that share them."""
        at = self._first[_slot(hashes)]
        behind = np.flatnonzero(self.words[at] < hashes)
        while len(behind):
            at[behind] += 1
            behind = behind[at[behind] < len(self.words) - 1]
            behind = behind[self.words[at[behind]] < hashes[behind]]
        return np.minimum(at, len(self.words) - 1)

    @cached_property
    def _first(self) -> np.ndarray:
        """For each slot, the place of the first word in it or after it."""
        return np.minimum(np.searchsorted(_slot(self.words), np.arange(1 << SLOT_BITS)), len(self.words) - 1)

    @property
    def rare_total(self) -> int:
        """Denominator of a rare word's smoothed share: rare tokens, rare types and one unseen type."""
        named = self.numbers < RARE
        return self.tokens - int(self.counts[named].sum()) + self.types - int(named.sum()) + 1


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all rows of `docs`; tasks add up their own counts batch by batch."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            words, n = np.unique(_tokens(rows["text"])[0], return_counts=True)
            yield pd.DataFrame({"word": words, "n": n})

    return docs.select("text").mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def train_everywhere(docs: DataFrame, vocabulary: Vocabulary, network: Network, s: Settings) -> Network:
    """Each task trains a copy of the network on all its texts; returns the copies' mean, weighted by tokens."""
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, network))
    names = sorted(network.weights)

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, start = shared.value
        own = Network(start.end, {k: start.weights[k].copy() for k in names})  # the worker's next task starts afresh
        learn = lambda ids: own.train(ids, epochs=1, streams=min(256, max(1, len(ids) // 256)), rate=s.rate)
        held, n = np.zeros(0, dtype=np.int64), 0
        for rows in batches:
            ids = vocabulary.find(_tokens(rows["text"])[0])[0]
            held, n = np.append(held, ids), n + len(ids)
            while len(held) >= s.together:
                learn(held[:s.together])
                held = held[s.together:]
        if n:
            learn(held)
            pieces = np.array_split(np.concatenate([own.weights[k].ravel() for k in names]), 64)
            yield pd.DataFrame({"piece": np.arange(64), "tokens": n, "weights": [x.astype(np.float32).tobytes() for x in pieces]})

    def mean(rows: pd.DataFrame) -> pd.DataFrame:
        weights = np.average([np.frombuffer(x, dtype=np.float32) for x in rows["weights"]], axis=0, weights=rows["tokens"])
        return pd.DataFrame({"piece": rows["piece"][:1], "tokens": [rows["tokens"].sum()], "weights": [weights.astype(np.float32).tobytes()]})

    # Averaged in two steps, so no task holds a piece from every task of a large cluster.
    columns = "piece int, tokens long, weights binary"
    copies = docs.select("text").mapInPandas(train, columns).withColumn("part", F.spark_partition_id() % 64)
    found = (
        copies.groupBy("piece", "part").applyInPandas(lambda rows: mean(rows), columns)
        .groupBy("piece").applyInPandas(mean, columns).toPandas().sort_values("piece")
    )
    if found.empty:
        return network
    flat, ends = np.frombuffer(b"".join(found["weights"]), dtype=np.float32), np.cumsum([network.weights[k].size for k in names])
    return Network(network.end, {k: x.reshape(network.weights[k].shape) for k, x in zip(names, np.split(flat, ends[:-1]), strict=True)})


def fit(docs: DataFrame, vocabulary: Vocabulary, n_docs: int, s: Settings) -> Network:
    """Train the network: a start on texts picked by hash, then rounds over all texts."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("binary")
    def numbers(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            words, at = _tokens(texts)
            ids = shared.value.find(words)[0].astype(np.uint16)
            yield pd.Series([ids[a:b][:s.first_tokens].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)], dtype=object)

    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40))
    rows = (
        docs.select("text", place.alias("place")).where(F.col("place") < min(1.0, s.first_texts / max(1, n_docs)) * (1 << 40))
        .select("place", numbers("text").alias("ids")).distinct().toPandas().sort_values("place")
    )
    tokens = np.frombuffer(b"".join(rows["ids"]), dtype=np.uint16).astype(np.int64)
    counts = np.bincount(vocabulary.numbers, vocabulary.counts, minlength=RARE + 1)
    counts[RARE] = vocabulary.rare_total
    network = Network.start(int(vocabulary.find(np.array([END]))[0][0]), counts)
    network.train(tokens)
    for k in range(s.rounds):
        network = train_everywhere(docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(s.rounds)) == k), vocabulary, network, s)
    return network


def score_documents(docs: DataFrame, s: Settings = Settings()) -> DataFrame:
    """Token counts, the unigram base and the model's log10 probability for every row of `docs`.

    Rows whose id falls into the held-out fold teach nothing. A null text is an empty one, whose only
    token is its end.
    """
    held_out = fold("doc_id", HELD_OUT_FOLDS) == HELD_OUT
    training = docs.where(~held_out)
    counts = materialize(count_words(training), "counts")
    vocabulary = Vocabulary.read(counts, s.common_words)
    ends = counts.where(F.col("word") == END).first()
    model = docs.sparkSession.sparkContext.broadcast((vocabulary, fit(training, vocabulary, ends["n"] if ends else 0, s)))

    @F.pandas_udf("n_tokens long, n_known long, logs double, n_rare long, rare_logs double, score double, unknown array<long>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vocabulary, network = model.value
        for texts in batches:
            words, at = _tokens(texts)
            number, count = vocabulary.find(words)
            add = lambda x: np.add.reduceat(x, at[:-1], dtype=np.float64)  # every text has a token, its end
            logs, rare, unknown = np.log10(np.maximum(count, 0) + 1), number == RARE, np.flatnonzero(count < 0)
            edges = np.searchsorted(unknown, at)
            yield pd.DataFrame({
                "n_tokens": np.diff(at), "n_known": add(count > 0).astype(np.int64), "logs": add(logs),
                "n_rare": add(rare).astype(np.int64), "rare_logs": add(logs * rare),
                "score": network.log_likelihoods(number, at) / np.log(10),
                "unknown": [words[unknown[a:b]] for a, b in zip(edges[:-1], edges[1:], strict=True)]})

    found = materialize(
        docs.select("doc_id", held_out.alias("held_out"), score("text").alias("s"))
        .select("doc_id", "held_out", "s.*", F.monotonically_increasing_id().alias("row")), "scores")
    # Words outside the common ones are rare by definition, so no key of this join is hot.
    late = (
        found.select("row", F.explode("unknown").alias("word")).join(counts, "word")
        .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    )
    more, more_logs = F.coalesce("more", F.lit(0)), F.coalesce("more_logs", F.lit(0.0))
    return found.drop("unknown").join(late, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + more).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + more_logs - F.col("n_tokens") * float(np.log10(vocabulary.tokens + vocabulary.types + 1))).alias("base_score"),
        (F.col("score") + F.col("rare_logs") + more_logs - F.col("n_rare") * float(np.log10(vocabulary.rare_total))).alias("score"))
