"""Spelling variants against a comparison of all pairs of words, on texts that the test makes up."""

import random
import re
import zlib
from collections import Counter

from fundlake.llm import spelling_variants as SV

SCHEMA = "doc_id long, text string, word string, n long, id long"


def _near(a: str, b: str) -> bool:
    """One letter inserted, deleted or replaced."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def _texts() -> list[str | None]:
    draw = random.Random(5)
    words = ["".join(draw.choice("abéß") for _ in range(draw.randint(4, 7))) for _ in range(300)]
    shares = [1 / (k + 1) for k in range(len(words))]
    texts = [" ".join(x.capitalize() for x in draw.choices(words, shares, k=80)) for _ in range(120)]
    long = "z" * 300
    return [*texts, *[None, "", "123 ,;", f"{long} {long}z {long[1:]} É́tude ÿ×÷ aaaaa aaaaaa"] * 3]


def test_variants_match_all_pairs(spark):
    texts = _texts()
    docs = spark.createDataFrame([(k, t, "clash", 7, 7) for k, t in enumerate(texts)], SCHEMA)
    counts = Counter()
    lower = str.maketrans(SV.UPPER, SV.LOWER)
    for k, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(lower)
            h = zlib.crc32(f"{k}:{run}".encode())
            counts[run[:h % len(run)] + run[h % len(run) + 1:] if h % 7 == 0 else run] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    form, size = {}, {}
    for word, n in counts.items():
        near = [x for x in counts if x != word and _near(x, word)]
        size[word] = len(near)
        best = min(near, key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best and counts[best] >= 2 * n else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    found = SV.group_variants(SV.count_words(docs, 7)).collect()
    assert sum(x is not None for x in form.values()) > 50 and max(len(w) for w in counts) > 200
    assert sorted(map(tuple, found), key=str) == sorted(
        ((w, form[w], root(w), n, size[w], counts.get(form[w])) for w, n in counts.items()), key=str)


def test_no_words(spark):
    assert SV.group_variants(SV.count_words(spark.createDataFrame([], SCHEMA))).count() == 0
    assert SV.group_variants(SV.count_words(spark.createDataFrame([(None, None, None, None, None)], SCHEMA))).count() == 0


def test_no_vocabulary_is_broadcast(spark, capfd):
    words = spark.createDataFrame([("house", 9), ("hause", 3), ("horse", 4)], "word string, n long")
    for df in (SV.group_variants(words), SV.near_words(words.selectExpr("n AS id", "word", "n"))):
        df.explain()
        assert "Broadcast" not in capfd.readouterr().out
