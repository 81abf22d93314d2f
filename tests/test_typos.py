"""Similar words and typo candidates equal a comparison of all pairs, on words that the test makes up."""

import random

from fundlake.operators.typos import name_typo_candidates, similar_words


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def misspell(draw, word: str, errors: int) -> str:
    for _ in range(errors):
        at = draw.randrange(len(word) + 1)
        word = word[:at] + draw.choice(["", "A", "B"]) + word[at + draw.randint(0, 1):]
    return word


def test_similar_words_match_all_pairs(spark):
    draw = random.Random(11)
    known = {"".join(draw.choices("ABC", k=draw.randint(1, 17))) for _ in range(400)} | {"", "ABCA", "AAAAAAAA"}
    names = {misspell(draw, w, draw.randint(0, 4)) for w in known} | {"ABC", "ABCB", "AAAAAA"}
    frame = lambda words: spark.createDataFrame([(w,) for w in sorted(words)], "word string")
    want = {(a, b, d) for a in names for b in known if min(len(a), len(b)) >= 4 and 4 * (d := distance(a, b)) <= min(len(a), len(b))}
    found = similar_words(frame(names), frame(known)).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want) > 300
    assert {d for *_, d in want} >= {0, 1, 2, 3}


def test_candidates_name_every_company_of_a_word(spark):
    pending = spark.createDataFrame([("AAAA3", ["PETROLIO", "DO", "SUL"]), ("BBBB3", ["PETROLEO"]), ("CCCC3", ["NOVO"])], "ticker string, tokens array<string>")
    matched = spark.createDataFrame([("BBBB3",)], "ticker string")
    rows = [("1", "PETROLEO NORTE", "PETROLEO"), ("1", "PETROLEO NORTE", ""), ("2", "SUL PETROLEO", None), (" ", "PETROLEO", ""), ("", "PETROLIO", ""), (None, "X", "PETROLIO"), ("3", "OUTRO", "NOVA")]
    registry = spark.createDataFrame([(c.strip() if c else c, a, b) for c, a, b in rows], "cnpj string, legal_name string, trade_name string")
    found = name_typo_candidates(pending, matched, registry).collect()
    assert sorted(map(tuple, found)) == [("AAAA3", "1", "PETROLIO", "PETROLEO", 1, 2), ("AAAA3", "2", "PETROLIO", "PETROLEO", 1, 2), ("CCCC3", "3", "NOVO", "NOVA", 1, 1)]
