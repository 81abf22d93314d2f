"""How quality filters interact: what each removes in every order they could run in.

Filters look at one document each, except the last, which removes copies: a document fails it if the same
text stands under a smaller doc_id. That is an existential self-join. All failures are united by doc_id into
one bit for each filter, and counts of bit combinations then answer every order without another look at
the documents.
"""

from __future__ import annotations

import json
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.llm.membership import maybe_among
from fundlake.llm.storage import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_filters() -> dict[str, Column]:
    """Failure conditions on `text`: A few words, B few distinct words, C many capitals, D holds a symbol."""
    text = F.col("text")
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    n_words, distinct = F.size(words), F.size(F.array_distinct(words))
    return {
        "A": n_words < 100,
        "B": 100 * distinct.cast("long") < 80 * n_words,
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long") > 10 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def repeated_texts(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """The (doc_id, text_hash, part) of `rows` whose text also stands under a smaller doc_id.

    The inner side holds each text once, with its smallest doc_id, so a row meets one row however many copies
    there are. It is written first: the join then reads two plain exchanges, and Spark can split a text that
    many rows share.
    """
    again = rows.groupBy("text_hash").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    copies = maybe_among(texts, F.col("text_hash"), again, F.col("text_hash"))
    firsts = materialize(copies.groupBy("bucket", "text_hash", "text").agg(
        F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_id")).where("doc_id < last_id").drop("last_id"), "first_copies")
    row, first = copies.alias("row"), firsts.alias("first")
    return row.join(first, (F.col("row.bucket") == F.col("first.bucket")) & (F.col("row.text_hash") == F.col("first.text_hash"))
                    & (F.col("row.text") == F.col("first.text")) & (F.col("first.doc_id") < F.col("row.doc_id")), "left_semi").select("doc_id", "text_hash", "part")


def count_failures(docs: DataFrame, labels: DataFrame, filters: dict[str, Column], part: str = "lang") -> DataFrame:
    """(part, failed, good, toxic, n): documents by the set of filters they fail; bit k of `failed` is filter k.

    The bit after those of `filters` marks copies. Null texts are empty, a null `part` is an empty string.
    A row without a doc_id is no copy and has no label. Repeated rows each count. Several labels of one
    document join: it is good or toxic if any of them says so.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col(part), F.lit("")).alias("part"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    bits = sum((F.when(failed, 1 << k).otherwise(0) for k, failed in enumerate(filters.values())), F.lit(0))
    rows = materialize(texts.select("doc_id", "text_hash", "part", bits.alias("failed")), "failures")
    copies = repeated_texts(rows, texts).withColumn("failed", F.lit(1 << len(filters)))
    marked = labels.groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"), F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    united = rows.withColumn("n", F.lit(1)).unionByName(copies.withColumn("n", F.lit(0))).join(marked, "doc_id", "left")
    return (
        united.groupBy("doc_id", "text_hash", "part").agg(
            F.bit_or("failed").alias("failed"), F.sum("n").alias("n"), F.any_value("good").alias("good"), F.any_value("toxic").alias("toxic"))
        .groupBy("part", "failed", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))
        .agg(F.sum("n").alias("n"))
    )


def _steps(names: str) -> Column:
    """An array with each step of each order: its filter's bit, and the bits of those before it."""
    bit = {name: 1 << k for k, name in enumerate(names)}
    steps = [{"filter_order": "".join(order), "step": k + 1, "own": bit[name], "before": sum(bit[x] for x in order[:k])}
             for order in permutations(names) for k, name in enumerate(order)]
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, own: int, before: int>>")


def audit_filters(docs: DataFrame, labels: DataFrame, filters: dict[str, Column] | None = None, copies: str = "E", part: str = "lang") -> DataFrame:
    """One row for each part, order of the filters and step, with what that step's filter did.

    `filters` maps one-letter names to failure conditions on `text`; `copies` names the filter on repeated texts.
    kept: left after this step; removed: by it; redundant: failing it, but removed before; unique_fails: failing
    it alone; good_lost, toxic_lost: removed by it, by label; shapley: removed by this filter, summed over all orders.
    An empty table gives no rows. There are n! orders of n filters, so keep n small.
    """
    filters = filters or text_filters()
    counts = materialize(count_failures(docs, labels, filters, part), "failure_counts")
    at = counts.select("*", F.explode(_steps("".join([*filters, copies]))).alias("at")).select("*", "at.*")
    fails, earlier = F.col("failed").bitwiseAND(F.col("own")) != 0, F.col("failed").bitwiseAND(F.col("before")) != 0
    total = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    audited = at.groupBy("part", "filter_order", "step", "own").agg(
        total(~fails & ~earlier).alias("kept"), total(fails & ~earlier).alias("removed"), total(fails & earlier).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"),
        total(fails & ~earlier & F.col("good")).alias("good_lost"), total(fails & ~earlier & F.col("toxic")).alias("toxic_lost"))
    return audited.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")


# Reference SQL (DuckDB) of audit_filters with its default filters.
FILTER_AUDIT_SQL = r"""
WITH texts AS (
  SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text FROM documents
), words AS (
  SELECT doc_id, part, text, list_filter(regexp_split_to_array(text, '[\x20\x09-\x0D]+'), lambda x: x <> '') AS w,
         min(doc_id) OVER (PARTITION BY text) AS first_id
  FROM texts
), failures AS (
  SELECT part, doc_id,
         {'A': len(w) < 100, 'B': 100 * len(list_distinct(w)) < 80 * len(w),
          'C': 100 * length(regexp_replace(text, '[^A-Z]+', '', 'g')) > 10 * length(text),
          'D': regexp_matches(text, '[#$%&*|]'), 'E': coalesce(first_id < doc_id, false)} AS fails
  FROM words
), marks AS (
  SELECT doc_id, bool_or(quality = 1) AS good, bool_or(toxic = 1) AS toxic FROM labels GROUP BY doc_id
), long AS (
  SELECT f.part, unnest(['A', 'B', 'C', 'D', 'E']) AS name,
         unnest([fails.A, fails.B, fails.C, fails.D, fails.E]) AS failed,
         fails, coalesce(good, false) AS good, coalesce(toxic, false) AS toxic
  FROM failures f LEFT JOIN marks USING (doc_id)
), letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS l
), orders AS (
  SELECT a.l || b.l || c.l || d.l || e.l AS filter_order
  FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.l, b.l, c.l, d.l, e.l])) = 5
), steps AS (
  SELECT filter_order, CAST(step AS INT) AS step, filter_order[step] AS name, filter_order[:step - 1] AS before
  FROM orders, range(1, 6) r(step)
), grouped AS (
  SELECT part, name, failed, fails, good, toxic, count(*) AS n FROM long GROUP BY ALL
), judged AS (
  SELECT s.*, g.part, g.failed, g.good, g.toxic, g.n,
         (fails.A AND contains(before, 'A')) OR (fails.B AND contains(before, 'B')) OR (fails.C AND contains(before, 'C'))
         OR (fails.D AND contains(before, 'D')) OR (fails.E AND contains(before, 'E')) AS earlier,
         CAST(fails.A AS INT) + CAST(fails.B AS INT) + CAST(fails.C AS INT) + CAST(fails.D AS INT) + CAST(fails.E AS INT) AS n_fails
  FROM grouped g JOIN steps s USING (name)
), audited AS (
  SELECT part, filter_order, step, name,
         coalesce(sum(n) FILTER (NOT failed AND NOT earlier), 0) AS kept,
         coalesce(sum(n) FILTER (failed AND NOT earlier), 0) AS removed,
         coalesce(sum(n) FILTER (failed AND earlier), 0) AS redundant,
         coalesce(sum(n) FILTER (failed AND n_fails = 1), 0) AS unique_fails,
         coalesce(sum(n) FILTER (failed AND NOT earlier AND good), 0) AS good_lost,
         coalesce(sum(n) FILTER (failed AND NOT earlier AND toxic), 0) AS toxic_lost
  FROM judged GROUP BY ALL
)
SELECT part, filter_order, step, CAST(kept AS BIGINT) AS kept, CAST(removed AS BIGINT) AS removed,
       CAST(redundant AS BIGINT) AS redundant, CAST(unique_fails AS BIGINT) AS unique_fails,
       CAST(good_lost AS BIGINT) AS good_lost, CAST(toxic_lost AS BIGINT) AS toxic_lost,
       CAST(sum(removed) OVER (PARTITION BY part, name) AS BIGINT) AS shapley
FROM audited
"""
