"""Spelling variants: words one inserted, deleted or replaced letter apart, grouped under their commonest form.

All words form two tries, one read forwards and one backwards, whose nodes are numbered. A word cut at one
place is then a pair of numbers, its prefix's node and its suffix's node. Two words differ by one letter
exactly if such pairs meet once a letter is skipped: in both words for a replaced letter, in the longer one
for an inserted or deleted letter. Words that share a pair differ in one letter at one place, so no group
holds more words than the alphabet has letters, plus one.

Every table here grows with the vocabulary. As Parquet files they are a fraction of their size in memory, so joins ask
for a merge: a broadcast, chosen by file size, would gather them on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.llm.storage import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Longer parts of words name their trie node by digest, so that a word of many thousand letters stays cheap to shuffle.
WRITTEN_OUT = 64


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, all other characters as they are."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def drop_letters(run: Column, doc_id: Column, one_in: int) -> Column:
    """`run` with one letter deleted in about one of `one_in` documents and runs, chosen by a checksum of both."""
    h = F.crc32(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), run).cast("binary"))
    at = (h % F.length(run)).cast("int")
    return F.when(h % one_in == 0, F.concat(F.substring(run, F.lit(1), at), F.substring(run, at + 2, F.length(run)))).otherwise(run)


def count_words(docs: DataFrame, typo_one_in: int | None = None, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n): runs of letters in the whole texts of `docs`, counted over all rows.

    Null texts hold no words; a repeated row counts each time. With `typo_one_in`, letters are dropped at
    that rate first. Shorter and rarer words are left out.
    """
    run = F.explode(F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(LETTERS), F.lit(0)))
    runs = docs.select("doc_id", run.alias("run"))
    word = drop_letters(F.col("run"), F.col("doc_id"), typo_one_in) if typo_one_in else F.col("run")
    return runs.select(word.alias("word")).where(F.length("word") >= min_length).groupBy("word").agg(
        F.count("*").alias("n")).where(F.col("n") >= min_count)


def _node_text(part: Column) -> Column:
    return F.when(F.length(part) <= WRITTEN_OUT, part).otherwise(F.concat(F.lit("#"), F.sha2(part.cast("binary"), 256)))


def trie_nodes(words: DataFrame) -> DataFrame:
    """(id, prefixes, suffixes): for each word, its trie nodes as maps from the place of the cut to the node's number.

    Nodes below which lies a single word are left out: no other word can meet it there. The roots are number -1.
    """
    length = F.length("word")
    cuts = words.select("id", "word", F.explode(F.sequence(F.lit(0), length)).alias("at"))
    part = lambda forward, text: F.struct(F.lit(forward).alias("forward"), _node_text(text).alias("text"))
    parts = cuts.select("id", "at", F.explode(F.array(
        part(True, F.substring("word", F.lit(1), F.col("at"))), part(False, F.substring("word", F.col("at") + 1, length)))).alias("part")).select(
        "id", "at", "part.*")
    inner = parts.where("text <> ''")
    shared = inner.groupBy("forward", "text").agg(F.count("*").alias("words")).where("words > 1")
    numbered = materialize(shared.select("forward", "text", F.monotonically_increasing_id().alias("node")), "trie_nodes")
    found = inner.join(numbered.hint("merge"), ["forward", "text"]).select("id", "forward", "at", "node").unionByName(
        parts.where("text = ''").select("id", "forward", "at", F.lit(-1).cast("long").alias("node")))
    nodes = lambda side: F.map_from_entries(F.collect_list(F.when(side, F.struct("at", "node"))))  # one entry for each letter of one word
    return found.groupBy("id").agg(nodes(F.col("forward")).alias("prefixes"), nodes(~F.col("forward")).alias("suffixes"))


def near_words(words: DataFrame) -> DataFrame:
    """(id, n_near, best): how many words are one letter away, and the commonest of them as (n, rest), where rest is -id.

    `words` has (id, word, n), with ids in the order of the words.
    """
    letters = words.select("id", "n", "word").join(trie_nodes(words).hint("merge"), "id")
    # A letter dropped from a row of equal ones gives the same word wherever it stood; only the first one counts.
    first = (F.col("at") == 0) | (F.substring("word", F.col("at") + 1, F.lit(1)) != F.substring("word", F.col("at"), F.lit(1)))
    cuts = letters.select("*", F.explode(F.map_keys("prefixes")).alias("at"))
    pair = lambda skip: F.struct(F.lit(bool(skip)).alias("skipped"), F.try_element_at("suffixes", F.col("at") + skip).alias("suffix"))
    pairs = cuts.select("id", "n", F.try_element_at("prefixes", "at").alias("prefix"), first.alias("first"),
                        F.explode(F.array(pair(0), pair(1))).alias("pair")).select(
        "id", "n", "prefix", "first", "pair.*").where(F.col("suffix").isNotNull())

    # At most one word for each letter of the alphabet shares a pair with a skipped letter, and one more without.
    group = Window.partitionBy("prefix", "suffix")
    ranked = group.orderBy(F.col("skipped").desc(), F.col("n").desc(), "id")
    skipped, whole, itself = F.col("skipped"), ~F.col("skipped"), F.struct("n", (-F.col("id")).alias("rest"))
    met = pairs.select(
        "id", "skipped", "first",
        F.count_if(skipped).over(group).alias("skips"), F.count_if(skipped & F.col("first")).over(group).alias("longer"),
        F.max(F.when(whole, itself)).over(group).alias("shorter"), F.max(F.when(skipped & F.col("first"), itself)).over(group).alias("best_longer"),
        F.max(F.when(skipped, itself)).over(group).alias("best_skip"), F.row_number().over(ranked).alias("rank"),
        F.lead(F.when(skipped, itself)).over(ranked).alias("next"))
    shorter = F.when(F.col("first"), F.col("shorter"))
    near = F.when(skipped, F.col("skips") - 1 + shorter.isNotNull().cast("long")).otherwise(F.col("longer"))
    replaced = F.when(F.col("rank") == 1, F.col("next")).otherwise(F.col("best_skip"))
    best = F.when(skipped, F.greatest(replaced, shorter)).otherwise(F.col("best_longer"))
    return met.select("id", near.alias("near"), best.alias("best")).where("near > 0").groupBy("id").agg(
        F.sum("near").alias("n_near"), F.max("best").alias("best"))


def follow(links: DataFrame) -> DataFrame:
    """(id, last) for links (id, to) without circles: where each chain ends. Every round doubles the steps taken."""
    ends = materialize(links.select("id", F.col("to").alias("last")), "chains")
    while True:
        further = ends.select(F.col("id").alias("last"), F.col("last").alias("beyond"))
        ends = materialize(ends.join(further.hint("merge"), "last", "left").select(
            "id", F.coalesce("beyond", "last").alias("last"), F.col("beyond").isNotNull().alias("moved")), "chains")
        if ends.where("moved").isEmpty():
            return ends.select("id", "last")


def group_variants(words: DataFrame, times: float = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every distinct word of `words` (word, n).

    A word's form is the commonest word one letter away (ties: the first by code points) if that is at least
    `times` as common, else null. `root` is where the chain of forms ends: the word itself if it has none.
    `times` must be over 1, so that chains end.
    """
    counted = materialize(words, "words")
    numbered = materialize(counted.orderBy("word").select(F.monotonically_increasing_id().alias("id"), "word", "n"), "numbered_words")
    near = numbered.join(near_words(numbered).hint("merge"), "id", "left")
    formed = F.col("best.n") >= times * F.col("n")
    near = materialize(near.select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(formed, -F.col("best.rest")).alias("form_id"), F.when(formed, F.col("best.n")).alias("form_n")), "near_words")
    roots = follow(near.where(F.col("form_id").isNotNull()).select("id", F.col("form_id").alias("to")))
    forms, ends = (numbered.select(F.col("id").alias(f"{x}_id"), F.col("word").alias(x)).hint("merge") for x in ("form", "root"))
    return (
        near.join(roots.withColumnRenamed("last", "root_id").hint("merge"), "id", "left").join(forms, "form_id", "left").join(ends, "root_id", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
    )
