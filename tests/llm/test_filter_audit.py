"""The audit of filter orders against plain Python and DuckDB, on rows that the test makes up."""

import os
from itertools import permutations

import duckdb
import pytest

from fundlake.llm import filter_audit as FA

DOCS = "doc_id long, text string, lang string, part string, failed int, n int, good boolean"
LABELS = "doc_id long, quality int, toxic int, text string"


def _rows() -> list[tuple]:
    prose = " ".join(f"w{k}" for k in range(120))
    texts = [prose, prose, prose + " #1", "ABC " * 150, "ABC " * 150, None, "", " \n", prose + "&", "the same " * 60, "Ünï " * 9, prose]
    langs = ["en", "de", None, "en", "en", "", "de", None, "en", "en", "xx", "de"]
    return [(k, t, x, "clash", 3, 5, True) for k, (t, x) in enumerate(zip(texts, langs, strict=True))]


def _fails(text: str) -> set[str]:
    words = text.split()
    capitals = sum("A" <= c <= "Z" for c in text)
    checks = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * capitals > 10 * len(text),
              "D": bool(set(text) & set("#$%&*|"))}
    return {name for name, failed in checks.items() if failed}


def test_every_order_matches_plain_python(spark):
    rows = [*_rows(), _rows()[0], (None, None, None, None, None, None, None)]  # a repeated row and one of nulls
    labels = [(0, 1, 0, "x"), (1, 1, 1, "x"), (3, 0, 1, "x"), (4, None, None, "x"), (11, 1, 0, "x"), (11, 0, 0, "x"), (None, 1, 1, "x"), (99, 1, 1, "x")]
    good, toxic = {0, 1, 11}, {1, 3}
    docs = []
    for i, text, lang, *_ in rows:
        copy = i is not None and any(x[0] is not None and x[0] < i and (x[1] or "") == (text or "") for x in rows)
        docs.append((i, lang or "", _fails(text or "") | ({"E"} if copy else set())))
    want, removed = {}, {}
    for order in permutations("ABCDE"):
        for part in {x[1] for x in docs}:
            left = [x for x in docs if x[1] == part]
            for step, name in enumerate(order, 1):
                gone, failing = [x for x in left if name in x[2]], [x for x in docs if x[1] == part and name in x[2]]
                left = [x for x in left if name not in x[2]]
                removed[part, name] = removed.get((part, name), 0) + len(gone)
                want[part, "".join(order), step] = [len(left), len(gone), len(failing) - len(gone), sum(len(x[2]) == 1 for x in failing),
                                                    sum(x[0] in good for x in gone), sum(x[0] in toxic for x in gone)]
    found = FA.audit_filters(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, LABELS)).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in found} == {
        (part, order, step): [*x, removed[part, order[step - 1]]] for (part, order, step), x in want.items()}
    assert len(found) == len(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, sf001, odd, folder):
    path = sf001 if folder == "sf0.01" else odd
    db = duckdb.connect()
    for name in ("documents", "labels"):
        db.execute(f"CREATE VIEW {name} AS FROM read_parquet('{path}/{name}.parquet')")
    tables = [spark.read.parquet(os.path.join(path, f"{name}.parquet")) for name in ("documents", "labels")]
    assert sorted(map(tuple, FA.audit_filters(*tables).collect())) == sorted(db.execute(FA.FILTER_AUDIT_SQL).fetchall())


def test_no_documents(spark):
    assert FA.audit_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).count() == 0
