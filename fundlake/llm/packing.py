"""Pack whole documents into training sequences of several context sizes.

Each document is tokenised and closed with an end id. Full windows of the longest context leave it at
once; the rest is routed to the shortest context that holds it. A context's window is built once its
documents can fill it: whole documents first, then shorter contexts' documents into the gap, and a cut
only for what still remains. Every sequence is therefore full. What a task has left at its end is cut
into sequences whose lengths are powers of two.

Packing happens where the texts are read, so nothing is shuffled, a task holds only a few open windows,
and a repeated task gives the same sequences.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain, pairwise
from unicodedata import is_normalized, normalize

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from fundlake.llm.byte_bpe import to_model
from fundlake.llm.words import forget_rare

CONTEXTS = (256, 512, 1024, 2048)
END_ID = 1
ID_BYTES = 4
#: Tokens of one optimiser step on one worker, the same for every context size.
STEP_TOKENS = 16_384
#: Steps whose sequences are balanced against each other.
STEPS_AT_ONCE = 4
PART_CHARS = 1 << 20
#: Words that a worker remembers, in about 100 MB.
WORDS_KNOWN = 600_000
_MARKS = ".,!?;:"


def _byte_letters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, all other bytes for U+0100 onwards in their order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in visible]
    return [chr(b if b in visible else 0x100 + others.index(b)) for b in range(256)]


class WordEncoder:
    """Ids of texts as little-endian 32-bit numbers, word by word.

    The tokenizer never joins text across a space, so each word is encoded once and remembered. Words of
    letters only, which are most, are merged by a sentencepiece model with the same pieces and ranks; it
    is several times faster on single words. The tokenizer itself encodes all others.
    """

    WORD_END = "\u0400"
    #: A sigma's lower case depends on its place, a dotted capital I gives two characters, and special tokens have a case.
    CASED = ("\u03a3", "\u0130", "<|")

    def __init__(self, tokenizer: str):
        self.model = Tokenizer.from_str(tokenizer)
        bpe = json.loads(tokenizer)["model"]
        pieces = sorted(bpe["vocab"], key=bpe["vocab"].get)
        suffix = bpe["end_of_word_suffix"]
        pieces = [x.removesuffix(suffix) + self.WORD_END if x.endswith(suffix) else x for x in pieces]
        self.letters = sentencepiece.SentencePieceProcessor(model_proto=to_model([*pieces, self.WORD_END]))
        self.ends_word = np.array([x.endswith(self.WORD_END) for x in [*pieces, self.WORD_END]])
        # Words of letters hold no line end, so it can stand for a word's end.
        self.byte_letters = dict(enumerate(_byte_letters())) | {ord("\n"): self.WORD_END}
        self.packed = [k.to_bytes(ID_BYTES, "little") for k in range(self.model.get_vocab_size(True))]
        self.words: dict[str, bytes] = {"": b""}

    @staticmethod
    def _stem(word: str) -> tuple[str, str]:
        """(word, marks at its end); marks are tokens of their own after what the tokenizer sees as a letter."""
        if word.isascii() and word.isalpha():
            return word.lower(), ""
        stem = word.rstrip(_MARKS)
        last = stem[-1:]
        # Some letters end in a combining mark once normalised or in lower case, which joins the marks after it.
        if not last.isalpha() or not (last.isascii() or normalize("NFC", last).lower()[-1].isalpha()):
            return word, ""
        # A capital sigma's lower case depends on its place; the tokenizer has a rule of its own for it.
        return stem if "\u03a3" in stem else stem.lower(), word[len(stem):]

    def _learn_stems(self, stems: set[str]) -> None:
        plain = [x for x in stems if x.isalpha() and x.islower() and (x.isascii() or is_normalized("NFC", x))]
        if plain:
            # No piece reaches past a word's end, so all words are merged as one text, which is faster than one by one.
            text = "\n".join([*plain, ""]).encode().decode("latin-1").translate(self.byte_letters)
            ids = np.array(self.letters.encode(text), dtype="<u4")
            ends = ((np.flatnonzero(self.ends_word[ids]) + 1) * ID_BYTES).tolist()
            data = ids.tobytes()
            self.words.update(zip(plain, [data[a:b] for a, b in pairwise([0, *ends])], strict=True))
        if rest := list(stems.difference(plain)):
            packed = self.packed.__getitem__
            found = self.model.encode_batch_fast(rest, add_special_tokens=False)
            self.words.update([(x, b"".join(map(packed, e.ids))) for x, e in zip(rest, found, strict=True)])

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of `words`, and of their stems, which are words themselves."""
        split = [self._stem(x) for x in words]
        known = self.words
        self._learn_stems(set(chain.from_iterable(split)).difference(known))
        known.update([(x, known[a] + known[b] if b else known[a]) for x, (a, b) in zip(words, split, strict=True) if x != a])

    def encode(self, text: str) -> bytes:
        # In lower case, most words have one form. Where that could change ids, words keep their case until they are learned.
        if not any(x in text for x in self.CASED):
            text = text.lower()
        out, at = [], 0
        while at < len(text):
            to = text.find(" ", at + PART_CHARS)
            to = len(text) if to < 0 else to
            words = text[at:to].replace("\n", " ").split(" ")
            if new := set(words).difference(self.words):
                self._learn(list(new))
            out.append(b"".join(map(self.words.__getitem__, words)))
            forget_rare(self.words, WORDS_KNOWN)
            at = to
        return b"".join(out)


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordEncoder:
    """One encoder for a worker process: what it remembers serves all tasks that run there."""
    return WordEncoder(tokenizer)


@dataclass
class Piece:
    doc_id: object
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, n: int) -> tuple[Piece, Piece]:
        """The first n tokens and the rest."""
        head, tail = self.ids[:n * ID_BYTES], self.ids[n * ID_BYTES:]
        return Piece(self.doc_id, self.start, head, self.doc_tokens), Piece(self.doc_id, self.start + n, tail, self.doc_tokens)


@dataclass
class Packer:
    """Packs one task's documents; `add` and `finish` yield full sequences as (context, pieces)."""

    contexts: tuple[int, ...] = CONTEXTS
    waiting: dict[int, deque[Piece]] = field(init=False)
    tokens: dict[int, int] = field(init=False)

    def __post_init__(self) -> None:
        self.waiting = {c: deque() for c in self.contexts}
        self.tokens = dict.fromkeys(self.contexts, 0)

    def _route(self, piece: Piece) -> None:
        context = next(c for c in self.contexts if piece.length <= c)
        self.waiting[context].append(piece)
        self.tokens[context] += piece.length

    def _take(self, context: int) -> Piece:
        piece = self.waiting[context].popleft()
        self.tokens[context] -= piece.length
        return piece

    def _window(self, context: int) -> list[Piece]:
        """One full sequence; the context's own documents hold at least as many tokens."""
        pieces, gap = [], context
        for c in reversed(self.contexts[:self.contexts.index(context) + 1]):
            while self.waiting[c] and self.waiting[c][0].length <= gap:
                pieces.append(self._take(c))
                gap -= pieces[-1].length
        if gap:
            head, rest = self._take(context).cut(gap)
            pieces.append(head)
            self._route(rest)
        return pieces

    def add(self, piece: Piece) -> Iterator[tuple[int, list[Piece]]]:
        longest = self.contexts[-1]
        while piece.length > longest:
            head, piece = piece.cut(longest)
            yield longest, [head]
        self._route(piece)
        for context in reversed(self.contexts):
            while self.tokens[context] >= context:
                yield context, self._window(context)

    def finish(self) -> Iterator[tuple[int, list[Piece]]]:
        """The rest, longest first, in sequences whose lengths are powers of two."""
        rest = deque(x for c in reversed(self.contexts) for x in self.waiting[c])
        total = sum(x.length for x in rest)
        while total:
            size = min(self.contexts[-1], 1 << (total.bit_length() - 1))
            total -= size
            pieces, gap = [], size
            while gap:
                piece = rest.popleft()
                if piece.length > gap:
                    piece, tail = piece.cut(gap)
                    rest.appendleft(tail)
                pieces.append(piece)
                gap -= piece.length
            yield size, pieces


def balanced_steps(sequences: list[list[Piece]], per_step: int) -> list[list[list[Piece]]]:
    """Groups of at most `per_step` sequences, their counts at most one apart and their attention work even.

    Sequences are dealt in turns, back and forth, from the costliest (squared document lengths) down.
    """
    groups: list[list[list[Piece]]] = [[] for _ in range(-(-len(sequences) // per_step))]
    order = sorted(sequences, key=lambda s: -sum(x.length**2 for x in s))
    for k, sequence in enumerate(order):
        turn, place = divmod(k, len(groups))
        groups[place if turn % 2 == 0 else -1 - place].append(sequence)
    return groups


def pack_documents(docs: DataFrame, tokenizer_file: str, contexts: tuple[int, ...] = CONTEXTS) -> DataFrame:
    """One row for each piece of a document, with its ids.

    `start` counts the document's ids before the piece and `offset` the sequence's. `ids` holds
    little-endian 32-bit numbers. `context` is the sequence's length; all sequences are full. Sequences
    of one `step_group` share a context and make up one training step. A null text is packed as an empty
    one, which is its end id alone; repeated rows are packed once each.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    key = docs.schema["doc_id"].dataType
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "context", "step_group"]
    kinds = [to_arrow_type(key), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    schema = pa.schema(list(zip(names, kinds, strict=True)))
    contexts = tuple(sorted(contexts))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = _encoder(tokenizer.value), Packer(contexts)
        first = TaskContext.get().partitionId() << 33
        ready: dict[int, list[list[Piece]]] = {}
        sequence = group = 0

        def documents() -> Iterator[tuple[int, list[Piece]]]:
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                    ids = encoder.encode(text.as_py() or "") + END_ID.to_bytes(ID_BYTES, "little")
                    yield from packer.add(Piece(doc_id, 0, ids, len(ids) // ID_BYTES))
            yield from packer.finish()

        def emit(context: int) -> pa.RecordBatch:
            nonlocal sequence, group
            rows = []
            for step in balanced_steps(ready.pop(context), max(1, STEP_TOKENS // context)):
                for pieces in step:
                    offset = 0
                    for x in pieces:
                        rows.append((x.doc_id, x.start, x.length, x.ids, x.doc_tokens, first + sequence, offset, context, first + group))
                        offset += x.length
                    sequence += 1
                group += 1
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], schema=schema)

        for context, pieces in documents():
            ready.setdefault(context, []).append(pieces)
            if len(ready[context]) >= STEPS_AT_ONCE * max(1, STEP_TOKENS // context):
                yield emit(context)
        for context in sorted(ready):
            yield emit(context)

    kind = key.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        pack, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
              "context int, step_group long")
