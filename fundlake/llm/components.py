"""Connected components by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b); the component's name is one of its nodes.

    Each round, every node points to its smallest neighbour, and links are redrawn between the nodes
    pointed to. Node numbers should be hashes: then the graph shrinks by a constant share each round.
    All steps are joins and minima that combine before the shuffle, so no group is ever gathered.
    """
    links = materialize(links.where(F.col("a") != F.col("b")).distinct(), "links")
    rounds = []
    while not rounds or not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rounds.append(materialize(
            both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("next"))
            .select("node", F.least("node", "next").alias("next")), "pointers"))
        to = rounds[-1]
        links = materialize(
            links.join(to.toDF("a", "c"), "a").join(to.toDF("b", "d"), "b")
            .where(F.col("c") != F.col("d")).select(F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b"))
            .distinct(), "links")
    found = rounds.pop().toDF("node", "component")
    while rounds:
        found = (
            rounds.pop().join(found.withColumnRenamed("node", "next"), "next", "left")
            .select("node", F.coalesce("component", "next").alias("component"))
        )
    return found
