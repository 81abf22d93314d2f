"""Classes of near-duplicate texts: equal texts, and texts whose five-word shingles are 80 % alike.

Every text gets a dart signature, cut into bands. Texts that share a band meet in a bucket, where their
exact shingle sets are compared; links join into classes. Equal texts are one text throughout, so their
number costs nothing. A large bucket is compared in random parts, which joins most of a class cheaply; a
join on rare shingles then finds every link that is left between its classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.components import connected_components
from fundlake.llm.dart_minhash import signatures
from fundlake.llm.storage import materialize
from fundlake.llm.words import hash_words, mix, ngrams, text_blocks


#: Set members that one step of a comparison holds.
MEMBERS = 1 << 19


@dataclass(frozen=True)
class Settings:
    shingle: int = 5
    similarity: float = 0.8
    #: 25 bands of 5: two texts at the threshold miss each other in all bands once in 20,000 times.
    bands: int = 25
    band_size: int = 5
    #: Texts compared with each other in one go. Larger buckets are dealt into parts anew in each band, and
    #: links between the parts are found by rare shingles.
    together: int = 1024
    #: Texts signed in one go. Each throws about a thousand darts, however short it is.
    signed: int = 256


def shingle_sets(block: list[bytes], n: int) -> tuple[np.ndarray, np.ndarray]:
    """(distinct shingle hashes, offsets by text). A text of fewer than n words is one shingle."""
    offsets, (words,) = hash_words(block)
    grams, bounds = ngrams(words, offsets, n)
    owner = np.repeat(np.arange(len(block)), np.diff(bounds))
    size = np.diff(offsets)
    for k in range(1, n):
        short = np.flatnonzero(size == k)
        whole = np.full(len(short), k, dtype=np.uint64)
        for j in range(k):
            whole = mix(whole + words[offsets[short] + j])
        grams, owner = np.append(grams, whole), np.append(owner, short)
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    first = np.ones(len(grams), dtype=bool)
    first[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[first], np.searchsorted(owner[first], np.arange(len(block) + 1))


def band_keys(block: list[bytes], s: Settings) -> np.ndarray:
    """One row of band hashes for each text."""
    sets, offsets = shingle_sets(block, s.shingle)
    signs = signatures(sets, np.ones(len(sets)), offsets, s.bands * s.band_size).reshape(len(block), s.bands, s.band_size)
    keys = np.broadcast_to(np.arange(1, s.bands + 1, dtype=np.uint64), signs.shape[:2])
    for k in range(s.band_size):
        keys = mix(keys ^ signs[:, :, k])
    return keys.view(np.int64)


def linked(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """For each set, the position of the first set of its group; groups are chained by exact similarity.

    Sets are sorted arrays of 32-bit numbers. Shared numbers are counted range by range, so long sets need no more memory.
    """
    n, size = len(sets), np.array([len(x) for x in sets])
    common = np.zeros((n, n), dtype=np.float32)
    ranges = 1 + int(size.sum()) // MEMBERS
    bounds = np.linspace(0, 1 << 32, ranges + 1).astype(np.uint64)
    cuts = np.array([np.searchsorted(x, bounds) for x in sets])
    for k in range(ranges):
        parts = [x[a:b] for x, a, b in zip(sets, cuts[:, k], cuts[:, k + 1], strict=True)]
        words, column = np.unique(np.concatenate(parts), return_inverse=True)
        row = np.repeat(np.arange(n), [len(x) for x in parts])
        shared = np.bincount(column, minlength=len(words)) > 1
        place = np.cumsum(shared) - 1
        row, column = row[shared[column]], place[column[shared[column]]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        for low in range(0, int(shared.sum()), 1024):
            part = slice(*np.searchsorted(column, (low, low + 1024)))
            slab = np.zeros((n, 1024), dtype=np.float32)
            slab[row[part], column[part] - low] = 1
            common += slab @ slab.T
    alike = common >= similarity * (size[:, None] + size[None, :] - common) - 1e-3
    group = np.full(n, -1)
    for k in range(n):
        if group[k] < 0:
            front = np.array([k])
            while len(front):
                group[front] = k
                front = np.flatnonzero(alike[front].any(axis=0) & (group < 0))
    return group


def _compare(s: Settings):
    """Walk over rows sorted by bucket part and yield a link from each text to the first of its group."""

    def links(texts: np.ndarray, sets: list[bytes]) -> pd.DataFrame:
        group = linked([np.frombuffer(x, dtype=np.uint32) for x in sets], s.similarity)
        other = group != np.arange(len(group))
        return pd.DataFrame({"a": texts[group[other]], "b": texts[other]})

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for rows in batches:
            rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
            band, part = rows["band"].to_numpy(), rows["part"].to_numpy()
            edge = np.flatnonzero((band[1:] != band[:-1]) | (part[1:] != part[:-1])) + 1
            text, sets = rows["text_key"].to_numpy(), rows["shingles"].tolist()
            found = [links(text[a:b], sets[a:b]) for a, b in zip(np.append(0, edge[:-1]), edge, strict=False) if b - a > 1] if len(edge) else []
            if found:
                yield pd.concat(found)
            rest = rows.iloc[edge[-1]:] if len(edge) else rows
        if rest is not None and len(rest) > 1:
            yield links(rest["text_key"].to_numpy(), rest["shingles"].tolist())

    return walk


def _rarest(common: pd.DataFrame, similarity: float):
    """Yield the rarest shingles of each text, as many as must hold one that any similar text shares."""
    common = common.sort_values("shingle")
    words, counts = common["shingle"].to_numpy(np.int32), common["n"].to_numpy(np.int64)

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for data in rows["shingles"]:
                x = np.frombuffer(data, dtype=np.int32)
                at = np.minimum(np.searchsorted(words, x), max(0, len(words) - 1))
                n = np.where(words[at] == x, counts[at], 0) if len(words) else np.zeros(len(x))
                found.append(x[np.lexsort((x, n))[:len(x) - int(np.ceil(similarity * len(x) - 1e-3)) + 1]])
            size = [len(x) for x in found]
            if found:
                yield pd.DataFrame({
                    "text_key": np.repeat(rows["text_key"].to_numpy(), size), "component": np.repeat(rows["component"].to_numpy(), size),
                    "size": np.repeat(rows["shingles"].str.len().to_numpy() // 4, size),
                    "place": np.concatenate([np.arange(k) for k in size]), "shingle": np.concatenate(found)})

    return walk


def links_between(texts: DataFrame, similarity: float) -> DataFrame:
    """Every link (a, b) between different components of `texts` (text_key, component, shingles).

    All texts order their shingles alike, rare ones first. The first shingle that two similar texts share
    then stands near the front of both, so texts meet by an equi-join on their front shingles. Those that
    a large family has in common stand behind: they bring no two texts together that share only them.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            words, n = np.unique(np.frombuffer(b"".join(rows["shingles"]), dtype=np.int32), return_counts=True)
            yield pd.DataFrame({"shingle": words, "n": n})

    total = texts.agg(F.sum(F.octet_length("shingles") / 4)).first()[0] or 0
    # Fewer than 2**20 shingles can be this common. The others count as equally rare.
    common = (
        texts.select("shingles").mapInPandas(count, "shingle int, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
        .where(F.col("n") > total / (1 << 20)).toPandas()
    )
    front = materialize(texts.mapInPandas(
        _rarest(common, similarity), "text_key long, component long, size int, place int, shingle int"), "front_shingles")
    # The smaller text of a pair shares more of itself, so its part of the front is shorter.
    early = F.col("size") - F.col("place") >= 2 * similarity / (1 + similarity) * F.col("size") - 1e-3
    met = (
        front.groupBy("shingle", "component").agg(F.count("*").alias("n"), F.max(early).alias("early"))
        .groupBy("shingle").agg(F.max_by("component", "n").alias("main"), F.count("*").alias("components"), F.max("early").alias("early"))
        .where("components > 1 and early").select("shingle", "main")
    )
    front = materialize(front.join(met, "shingle").select("*", early.alias("early")), "shared_shingles")
    inside = F.col("component") == F.col("main")

    def pairs(small: DataFrame, large: DataFrame) -> DataFrame:
        x, y = small.alias("x"), large.alias("y")
        least = similarity / (1 + similarity) * (F.col("x.size") + F.col("y.size")) - 1e-3
        return x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component"))
                      & (F.col("x.size") <= F.col("y.size")) & (F.col("x.size") - F.col("x.place") >= least)
                      & (F.col("y.size") - F.col("y.place") >= least)).select(
            F.least("x.text_key", "y.text_key").alias("a"), F.greatest("x.text_key", "y.text_key").alias("b"))

    # A shingle's largest component never meets itself, so its size is not squared.
    met = pairs(front.where(F.col("early") & ~inside), front).unionByName(
        pairs(front.where(F.col("early") & inside), front.where(~inside))).distinct()

    @F.pandas_udf("boolean")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(a, b, strict=True):
            x, y = np.frombuffer(x, dtype=np.uint32), np.frombuffer(y, dtype=np.uint32)
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(both >= similarity * (len(x) + len(y) - both) - 1e-3)
        return pd.Series(out, dtype=bool)

    sets = texts.select("text_key", "shingles")
    return met.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").where(alike("x", "y")).select("a", "b")


def near_duplicate_classes(docs: DataFrame, s: Settings = Settings()) -> DataFrame:
    """(doc_id, text_key, class_id, kept) for every row of `docs`.

    `class_id` is the smallest doc_id of the class; `kept` marks that document, in each of its rows. Null texts count as empty
    ones, which are all equal; texts without words otherwise resemble nothing. `text_key` is a 64-bit
    hash of the text.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))

    @F.pandas_udf("array<long>")
    def bands(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([keys for block in text_blocks(texts, most=s.signed) for keys in band_keys(block, s)], dtype=object)

    @F.pandas_udf("binary")
    def shingles(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = []
            for block in text_blocks(texts):
                sets, at = shingle_sets(block, s.shingle)
                # 32 bits tell a text's shingles apart well enough, at half the shuffle.
                out += [np.unique((sets[a:b] >> np.uint64(32)).astype(np.uint32)).tobytes() for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pd.Series(out, dtype=object)

    has_word = F.col("text").rlike(r"[^\x20\x09-\x0D]")
    sketched = materialize(rows.select("doc_id", "text_key", F.when(has_word, bands("text")).alias("bands")), "sketches")
    firsts = sketched.groupBy("text_key").agg(F.min("doc_id").alias("first_id"))
    met = sketched.select("text_key", F.explode("bands").alias("band")).distinct()
    sizes = met.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    met = materialize(met.join(sizes, "band").select(
        "band", "text_key",
        F.pmod(F.xxhash64("text_key", "band"), F.ceil(F.col("n") / s.together)).cast("int").alias("part"), (F.col("n") > s.together).alias("dealt")), "buckets")

    def sets(texts: DataFrame) -> DataFrame:
        """(text_key, shingles) of distinct texts, each from one of its rows or from equal ones."""
        wanted = texts.join(firsts, "text_key").withColumnRenamed("first_id", "doc_id")
        return (
            rows.join(wanted, (rows["text_key"] == wanted["text_key"]) & rows["doc_id"].eqNullSafe(wanted["doc_id"]), "left_semi")
            .select("text_key", shingles("text").alias("shingles"))
        )

    links = (
        met.drop("dealt").join(sets(met.select("text_key").distinct()), "text_key").repartition("band", "part").sortWithinPartitions("band", "part", "text_key")
        .mapInPandas(_compare(s), "a long, b long")
    )
    classes = materialize(connected_components(links), "classes")
    # Large buckets that are not one class yet may hide links between their parts.
    dealt = met.where("dealt").select("band", "text_key").join(classes.withColumnRenamed("node", "text_key"), "text_key", "left").withColumn(
        "component", F.coalesce("component", "text_key"))
    mixed = dealt.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_texts = materialize(dealt.join(mixed, "band", "left_semi").select("text_key", "component").distinct(), "open_texts")
    if not open_texts.isEmpty():
        texts = materialize(sets(open_texts.select("text_key")).dropDuplicates(["text_key"]).join(open_texts, "text_key"), "open_sets")
        more = links_between(texts, s.similarity)
        classes = materialize(connected_components(classes.toDF("a", "b").unionByName(more)), "classes")
    named = firsts.join(classes.withColumnRenamed("node", "text_key"), "text_key", "left").withColumn(
        "component", F.coalesce("component", "text_key"))
    smallest = named.groupBy("component").agg(F.min(F.struct("first_id", "text_key")).alias("first"))
    names = named.join(smallest, "component").select(
        "text_key", F.col("first.first_id").alias("class_id"), F.col("first.text_key").alias("class_text"))
    return sketched.select("doc_id", "text_key").join(names, "text_key").select(
        "doc_id", "text_key", "class_id",
        (F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("text_key") == F.col("class_text"))).alias("kept"))


def without_near_duplicates(docs: DataFrame, s: Settings = Settings()) -> DataFrame:
    """One row of `docs`, with all its columns, for each class; of repeated rows, one stays.

    Null and empty texts are one class, and an empty table stays empty.
    """
    best = near_duplicate_classes(docs, s).where("kept").select(F.struct("doc_id", "text_key").alias("kept")).distinct()
    row = docs.select(F.struct(*docs.columns).alias("row"))
    key = F.struct(F.col("row.doc_id").alias("doc_id"), F.xxhash64(F.coalesce("row.text", F.lit(""))).alias("text_key"))
    return row.select("row", key.alias("key")).join(best, F.col("key").eqNullSafe(F.col("kept"))).dropDuplicates(["key"]).select("row.*")
