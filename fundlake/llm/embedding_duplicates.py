"""Near-duplicate embeddings: links of high cosine between vectors of one label, and their components.

Each label's distinct vectors are dealt into shards of bounded size, and each shard gets a navigable
small-world graph. Every shard is then searched with all vectors of its label, a shard at a time. Beams
widen to hold all links they meet, and start wider until an audit against exact cosines finds no link
missing and nearly all nearest neighbours, linked or not. Links are counted where they are found, so a large group of copies is never listed pair by pair.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.components import connected_components
from fundlake.llm.small_world import SmallWorld, build
from fundlake.llm.storage import materialize

log = logging.getLogger(__name__)

# What a search gives: rows of links, and one row of its audit.
FOUND = ["node", "other", "n", "recalled", "wanted"]


@dataclass(frozen=True)
class Settings:
    cosine: float = 0.98
    shard_vectors: int = 4096
    width: int = 32
    #: Queries of each search whose links and nearest vectors are also found exactly.
    audited: int = 256
    #: Nearest vectors of each audited query, and the share of them all that a search must find.
    neighbours: int = 10
    recall: float = 0.9


def unit_vectors(rows: list[np.ndarray]) -> np.ndarray:
    v = np.array(rows, dtype=np.float64)
    v /= np.abs(v).max(axis=1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def find_links(graph: SmallWorld, queries: np.ndarray, s: Settings) -> tuple[np.ndarray, int, int]:
    """Which of the graph's vectors each query links with, as a matrix; then how many nearest vectors of the audited
    queries the search found, and how many there are."""
    audit = np.random.default_rng(3).permutation(len(queries))[:s.audited]
    cosines = queries[audit] @ graph.vectors.T
    exact = cosines >= s.cosine
    nearest = min(s.neighbours, len(graph.vectors))
    # Vectors as near as the last of the nearest stand for one another.
    last = np.partition(cosines, -nearest, axis=1)[:, -nearest] - 1e-12

    def search(k: int, width: int) -> np.ndarray:
        ids, near = graph.search(queries[k], width, s.cosine)
        return ids[near >= s.cosine]

    def audited(width: int) -> tuple[bool, int]:
        """Whether no link is missing, and how many of the nearest vectors were found."""
        found = [graph.search(queries[k], width, s.cosine)[1] for k in audit]
        whole = all((near >= s.cosine).sum() == n for near, n in zip(found, exact.sum(axis=1), strict=True))
        return whole, sum(min(nearest, int((near >= x).sum())) for near, x in zip(found, last, strict=True))

    width, wanted = s.width, nearest * len(audit)
    whole, recalled = audited(width)
    while width < len(graph.vectors) and not (whole and recalled >= s.recall * wanted):
        width *= 2
        whole, recalled = audited(width)
    out = np.zeros((len(queries), len(graph.vectors)), dtype=bool)
    for k in range(len(queries)):
        out[k, search(k, width)] = True
    out[audit] |= exact
    # What has links at all is few and lies close together: there, exact cosines complete the counts.
    right = np.flatnonzero(out.any(axis=0))
    for left in _blocks(np.flatnonzero(out.any(axis=1))):
        out[np.ix_(left, right)] |= queries[left] @ graph.vectors[right].T >= s.cosine
    return out, recalled, wanted


def _blocks(rows: np.ndarray) -> list[np.ndarray]:
    return [rows[k:k + 256] for k in range(0, len(rows), 256)]


def _weigh(links: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """Sum of the linked vectors' copies for each row, a few rows at a time."""
    return np.concatenate([links[k] @ copies for k in _blocks(np.arange(len(links)))])


def _groups(links: np.ndarray) -> np.ndarray:
    """For each query and then each graph vector, the position of the first member of its linked group."""
    n, m = links.shape
    group = np.full(n + m, -1)
    for k in np.flatnonzero(links.any(axis=1)):
        if group[k] < 0:
            front = np.array([k])
            while len(front):
                group[front] = k
                right = np.flatnonzero(links[front].any(axis=0) & (group[n:] < 0))
                group[n + right] = k
                front = np.flatnonzero(links[:, right].any(axis=1) & (group[:n] < 0))
    return group


def _build_shard(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("node")
    graph = build(unit_vectors(rows["embedding"].tolist()))
    return pd.DataFrame({
        "family": rows["family"].iloc[:1], "shard": rows["shard"].iloc[:1], "entry": [graph.entry], "layers": [len(graph.links)],
        "nodes": [rows["node"].to_numpy(np.int64).tobytes()], "copies": [rows["copies"].to_numpy(np.int64).tobytes()],
        "vectors": [graph.vectors.tobytes()], "links": [graph.links.tobytes()]})


def _search_shards(s: Settings):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for r in rows.itertuples():
                nodes, copies = np.frombuffer(r.nodes, np.int64), np.frombuffer(r.copies, np.int64)
                asked, times = np.frombuffer(r.q_nodes, np.int64), np.frombuffer(r.q_copies, np.int64)
                vectors = np.frombuffer(r.vectors).reshape(len(nodes), -1)
                links = np.frombuffer(r.links, np.int32).reshape(r.layers, len(nodes), -1)
                found, recalled, wanted = find_links(
                    SmallWorld(vectors, links, r.entry), np.frombuffer(r.q_vectors).reshape(len(asked), -1), s)
                yield pd.DataFrame({"recalled": [recalled], "wanted": [wanted]}).reindex(columns=FOUND).astype("Int64")
                if r.shard == r.q_shard:
                    found |= found.T
                    np.fill_diagonal(found, True)  # each vector also stands for itself among the queries
                group, both = _groups(found), np.concatenate([asked, nodes])
                count = np.concatenate([_weigh(found, copies), _weigh(found.T, times)])
                hit = np.flatnonzero(group >= 0)
                if r.shard == r.q_shard:
                    hit, count = hit[hit < len(asked)], count - np.concatenate([times, copies])
                yield pd.DataFrame({"node": both[hit], "other": both[group[hit]], "n": count[hit]}).reindex(columns=FOUND).astype("Int64")

    return search


def link_embeddings(vectors: DataFrame, s: Settings = Settings()) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of `vectors` (vec_id, embedding, label).

    Vectors link only within a label and a length. A row without a label, or whose vector is null, zero
    or holds a null or non-finite component, links with nothing. Equal rows are vectors of their own. The recall that
    the audits measured is logged.
    """
    sound = (F.col("label").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists("embedding", lambda x: x != 0))
    node = F.when(F.coalesce(sound, F.lit(False)), F.xxhash64("label", "embedding"))
    keyed = vectors.select("vec_id", "embedding", node.alias("node"), F.xxhash64("label", F.size("embedding")).alias("family"))
    distinct = materialize(
        keyed.where(F.col("node").isNotNull()).groupBy("family", "node", "embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id")), "vectors")
    shards = distinct.groupBy("family").agg(F.ceil(F.count("*") / s.shard_vectors).alias("shards"))
    graphs = materialize(
        distinct.join(shards, "family").select(
            "family", F.pmod(F.xxhash64("node"), "shards").alias("shard"), "node", "copies", "embedding")
        .groupBy("family", "shard").applyInPandas(
            _build_shard, "family long, shard long, entry long, layers long, nodes binary, copies binary, vectors binary, links binary"),
        "graphs")
    queries = graphs.select("family", *[F.col(c).alias(f"q_{c}") for c in ("shard", "nodes", "copies", "vectors")])
    pairs = graphs.join(queries, "family").where("q_shard <= shard")
    searched = materialize(pairs.repartition("family", "shard", "q_shard").mapInPandas(
        _search_shards(s), ", ".join(f"{c} long" for c in FOUND)), "links")
    recalled, wanted = searched.agg(F.sum("recalled"), F.sum("wanted")).first()
    log.info("The graph searches found %s of the %s nearest vectors of their audited queries", recalled, wanted)
    found = searched.where(F.col("node").isNotNull())
    counts = found.groupBy("node").agg(F.sum("n").alias("links"))
    parts = materialize(connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b"))), "parts")
    named = distinct.select("node", "copies", "first_id").join(counts, "node", "left").join(parts, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    known = named.join(smallest, "component").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return keyed.select("vec_id", "node").join(known, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component_id", "vec_id")).alias("kept"))
