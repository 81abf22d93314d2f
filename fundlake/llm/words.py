"""Vectorised word hashing over blocks of whole texts.

A word is a maximal run of bytes of one class. The class table decides what a word is; the byte map
decides which words count as equal (lower-cased, or reduced to their shape). Hashes depend only on a
word's mapped bytes, so they agree between tasks, executors and runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 19

_BYTES = np.arange(256)
_SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER = (_BYTES >= 97) & (_BYTES <= 122)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)

#: Words end only at white space (U+0020, U+0009 to U+000D).
SPACED = np.where(_SPACE, 0, 1).astype(np.uint8)
#: Letters and digits form words, and so does each run of other visible characters.
SPLIT_SYMBOLS = np.where(_SPACE, 0, np.where(_UPPER | _LOWER | _DIGIT | (_BYTES >= 128), 1, 2)).astype(np.uint8)

AS_WRITTEN = _BYTES.astype(np.uint8)
LOWER_CASE = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)
#: Letters become a or A, digits 0: `THE`, `BIG` and `AND` share one shape.
SHAPE = np.where(_UPPER, 65, np.where(_LOWER, 97, np.where(_DIGIT, 48, _BYTES))).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, BLOCK_BYTES + 4096), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(texts: Iterable[str | None], limit: int = BLOCK_BYTES, most: int = 1 << 14) -> Iterator[list[bytes]]:
    """Texts as UTF-8 (null: empty), in lists of about `limit` bytes and at most `most` texts; a longer text stands alone."""
    block, size = [], 0
    for text in texts:
        data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        if block and (size + len(data) > limit or len(block) == most):
            yield block
            block, size = [], 0
        block.append(data)
        size += len(data) + 1
    if block:
        yield block


def _slices(data: bytes) -> Iterator[tuple[int, int]]:
    """Cut a long buffer at line ends or spaces, so that the arrays made for a slice stay small."""
    at = 0
    while at < len(data):
        to = at + BLOCK_BYTES
        if to < len(data):
            cut = max(data.rfind(b" ", at, to), data.rfind(b"\n", at, to))
            if cut < 0:
                after = [x for x in (data.find(b" ", to), data.find(b"\n", to)) if x >= 0]
                cut = min(after, default=len(data) - 1)
            to = cut + 1
        yield at, min(to, len(data))
        at = to


def hash_words(block: Sequence[bytes], classes: np.ndarray = SPACED,
               *maps: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """(offsets, hashes for each byte map): words offsets[i]:offsets[i+1] belong to text i."""
    maps = maps or (AS_WRITTEN,)
    data = b"\n".join(block)
    starts: list[np.ndarray] = []
    hashes: list[list[np.ndarray]] = [[] for _ in maps]
    for low, high in _slices(data):
        raw = np.frombuffer(data, dtype=np.uint8, count=high - low, offset=low)
        kind = np.zeros(len(raw) + 2, dtype=np.uint8)
        kind[1:-1] = classes[raw]
        edge = np.flatnonzero(kind[1:] != kind[:-1])
        begin = edge[:-1][kind[edge[:-1] + 1] > 0] if len(edge) else edge
        end = edge[1:][kind[edge[1:]] > 0] if len(edge) else edge
        starts.append(begin + low)
        for found, table in zip(hashes, maps, strict=True):
            total = np.zeros(len(raw) + 1, dtype=np.uint64)
            np.cumsum((table.astype(np.uint64) + np.uint64(1))[raw] * _power_table(_BASE, len(raw)), out=total[1:])
            found.append(mix((total[end] - total[begin]) * _power_table(_INVERSE, len(raw) + 1)[begin]))
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, dtype=kind)
    bounds = np.zeros(len(block) + 1, dtype=np.int64)
    np.cumsum([len(x) + 1 for x in block], out=bounds[1:])
    return np.searchsorted(join(starts, np.int64), bounds), [join(x, np.uint64) for x in hashes]


def ngrams(words: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-word windows that lie within one text, and their offsets by text."""
    if n == 1:
        return words, offsets
    count = np.maximum(np.diff(offsets) - (n - 1), 0)
    bounds = np.zeros(len(offsets), dtype=np.int64)
    np.cumsum(count, out=bounds[1:])
    if len(words) < n:
        return np.zeros(0, dtype=np.uint64), bounds
    size = len(words) - n + 1
    total = np.zeros(size, dtype=np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + words[k:k + size]
    inside = np.ones(size, dtype=bool)
    for k in range(1, n):
        ends = offsets[1:-1] - k
        inside[ends[(ends >= 0) & (ends < size)]] = False
    # A window is outside if it starts in the last n-1 words of its text; short texts are covered too.
    return mix(total[inside]), bounds


def quality_features(block: list[bytes], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(feature numbers, text number of each), one entry for each occurrence.

    Features are words and word pairs as written, the same by shape, and one for a pair of equal words.
    """
    offsets, (words, shapes) = hash_words(block, SPLIT_SYMBOLS, AS_WRITTEN, SHAPE)
    found, owner = [], []
    for seed, hashes in enumerate((words, shapes)):
        for n in (1, 2):
            grams, bounds = ngrams(hashes, offsets, n)
            found.append((grams + np.uint64(seed * 2 + n)) >> np.uint64(64 - bits))
            owner.append(np.repeat(np.arange(len(block)), np.diff(bounds)))
    again = np.flatnonzero(words[1:] == words[:-1]) + 1
    text = np.searchsorted(offsets, again, side="right") - 1
    text = text[again > offsets[text]]
    found.append(np.zeros(len(text), dtype=np.uint64))
    owner.append(text)
    return np.concatenate(found).astype(np.int64), np.concatenate(owner)


def fold(key: str, folds: int) -> Column:
    """crc32 of an id's decimal text, modulo `folds`; a null id counts as an empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def forget_rare(known: dict, most: int = 800_000) -> None:
    """Keep a worker's memory of words bounded: drop those first seen late, which are mostly rare."""
    if len(known) > most:
        for word in list(known)[most // 2:]:
            del known[word]


def hash_sample(rows: DataFrame, key: str, about: int) -> DataFrame:
    """About `about` rows, or all if there are fewer, picked by the hash of their key at one rate.

    The pick is the same in every run, and no task has to rank all rows.
    """
    rate = min(1.0, about / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 40)) < rate * (1 << 40))
