"""Byte-level BPE with a sentencepiece model written straight from a rank vocabulary.

A rank file (base64 token and rank on each line) becomes a sentencepiece BPE model: every byte stands
for one printable character, a token's score is its negative rank, and normalisation is the identity.
Texts are split into pre-tokens and each is encoded on its own, so a merge never crosses a boundary.
Ids decode to the exact bytes by the inverse mapping.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import pandas as pd
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.words import forget_rare

#: How the vocabulary's texts are split before merging.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a text that are encoded at once.
PART_CHARS = 1 << 18

_WORD_GAP = re.compile(r" (?<=\S )(?=\S)")

# Letters that sentencepiece treats as ordinary: U+0100 onwards for all 256 bytes.
_TO_CHAR = {b: chr(0x100 + b) for b in range(256)}


def _mapped(data: bytes) -> str:
    return data.decode("latin-1").translate(_TO_CHAR)


def read_ranks(lines: Iterable[str]) -> list[bytes]:
    """Tokens in order of rank."""
    ranks = dict(line.split() for line in lines if line.strip())
    tokens = {int(rank): base64.b64decode(token) for token, rank in ranks.items()}
    if sorted(tokens) != list(range(len(tokens))):
        raise ValueError("ranks must run from 0 without gaps")
    return [tokens[k] for k in range(len(tokens))]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes(out + bytes([n]))


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol-buffer field: a varint, a 32-bit float or bytes."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def to_model(tokens: list[str]) -> bytes:
    """A serialised sentencepiece model whose piece k is token k; the piece after the last is unknown."""
    unknown = 2
    pieces = [_field(1, _field(1, token.encode()) + _field(2, -float(rank))) for rank, token in enumerate(tokens)]
    pieces.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown)))
    bpe, absent = 2, (1 << 64) - 1
    trainer = (_field(3, bpe) + _field(4, len(tokens) + 1) + _field(40, len(tokens))
               + _field(41, absent) + _field(42, absent) + _field(43, absent))
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + _field(2, trainer) + _field(3, normalizer)


class Codec:
    """Encodes texts to ids and back; one per worker process, built from the ranks.

    A single space between two visible characters always starts a pre-token, so the words between such
    spaces can be encoded apart and remembered.
    """

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.whole = {token: k for k, token in enumerate(tokens)}
        self.model = sentencepiece.SentencePieceProcessor(model_proto=to_model([_mapped(x) for x in tokens]))
        self.split = regex.compile(PRE_TOKENS).findall
        self.pre_tokens: dict[str, tuple[int, ...]] = {}
        self.words: dict[str, tuple[int, ...]] = {}

    def _learn(self, pre_tokens: set[str]) -> None:
        new = [(x, x.encode()) for x in pre_tokens]
        # A pre-token that is itself a token is never split.
        self.pre_tokens.update((x, (self.whole[data],)) for x, data in new if data in self.whole)
        rest = [(x, _mapped(data)) for x, data in new if data not in self.whole]
        if rest:
            ids = self.model.encode([mapped for _, mapped in rest], num_threads=1)
            self.pre_tokens.update((x, tuple(found)) for (x, _), found in zip(rest, ids, strict=True))

    def _encode_pieces(self, pieces: list[str]) -> list[tuple[int, ...]]:
        """Ids of each piece of text: those of its pre-tokens, each encoded on its own."""
        split = [self.split(x) for x in pieces]
        self._learn(set(chain.from_iterable(split)).difference(self.pre_tokens))
        known = self.pre_tokens
        return [known[x[0]] if len(x) == 1 else tuple(chain.from_iterable([known[y] for y in x])) for x in split]

    def encode(self, text: str) -> Iterator[list[int]]:
        """Ids of the text in parts, so that memory does not grow with a very long text."""
        at = 0
        while at < len(text):
            cut = _WORD_GAP.search(text, at + PART_CHARS) if len(text) - at > PART_CHARS else None
            to = cut.start() if cut else len(text)
            first, *words = text[at:to].split(" ")
            new = set(words).difference(self.words)
            if first.strip() != first or any(x.strip() != x or not x for x in new):
                # White space beside a space: only some spaces are word gaps.
                yield list(self._encode_pieces([text[max(0, at - 1):to]])[0])
            else:
                new = list(new)
                self.words.update(zip(new, self._encode_pieces([" " + x for x in new]), strict=True))
                ids = list(self._encode_pieces([text[max(0, at - 1):at] + first])[0])
                ids.extend(chain.from_iterable(map(self.words.__getitem__, words)))
                yield ids
            forget_rare(self.words)
            forget_rare(self.pre_tokens)
            at = cut.end() if cut else len(text)

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def _codec(tokens: tuple[bytes, ...]) -> Codec:
    """One codec for a worker process: what it remembers serves all tasks that run there."""
    return Codec(list(tokens))


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """doc_id, n_tokens, and digests of the ids and of the bytes they decode to, for every row.

    `ids_sha256` is over the decimal ids joined by one space. A null text is encoded as an empty one.
    The ranks are read once on the driver and broadcast; a vocabulary is a few hundred kilobytes.
    """
    with open(rank_file, encoding="ascii") as lines:
        tokens = docs.sparkSession.sparkContext.broadcast(tuple(read_ranks(lines)))

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = _codec(tokens.value)
        digits = [str(k) for k in range(len(tokens.value))]
        for texts in batches:
            rows = []
            for text in texts:
                count, ids_hash, bytes_hash = 0, sha256(), sha256()
                for ids in codec.encode(text) if isinstance(text, str) else ():
                    ids_hash.update((" " * (count > 0) + " ".join(map(digits.__getitem__, ids))).encode())
                    bytes_hash.update(codec.decode(ids))
                    count += len(ids)
                rows.append((count, ids_hash.hexdigest(), bytes_hash.hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digest("text").alias("d")).select("doc_id", "d.*")
