"""Shards of near-equal byte size by histogram sort, with DataFrame operations only.

Rows are ordered by a hash key. Exact byte counts below candidate boundaries are gathered over all
partitions; around each wanted splitter the probes are refined until it is within tolerance or falls
between two single rows. Then the rows are exchanged once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.llm.storage import materialize

KEY_BITS = 63
#: Each round splits a cell into this power of two of probes.
ROUND_BITS = 9


@dataclass
class _Search:
    """One splitter's search: the cell it lies in and the bytes below that cell."""

    target: float
    cell: int = 0
    below: int = 0
    splitter: int | None = None


def find_splitters(rows: DataFrame, shards: int, tolerance: float) -> list[int]:
    """Keys at which shards 1, 2, ... begin; `rows` has `_key` (0 to 2**63 - 1) and `_size`.

    A round brings at most 2**ROUND_BITS sums for each splitter to the driver, whatever the input.
    """
    searches: list[_Search] = []
    allowed = 0.0
    for depth in range(0, KEY_BITS, ROUND_BITS):
        open_cells = sorted({s.cell for s in searches if s.splitter is None})
        if depth and not open_cells:
            break
        left = KEY_BITS - depth - ROUND_BITS
        near = rows.where(F.shiftrightunsigned("_key", KEY_BITS - depth).isin(open_cells)) if depth else rows
        sums = near.groupBy(F.shiftrightunsigned("_key", left).alias("cell")).agg(
            F.sum("_size").alias("size"), F.count("*").alias("n")).orderBy("cell").collect()
        if not depth:
            total = sum(r["size"] for r in sums)
            allowed = tolerance * total / shards
            searches = [_Search(total * k / shards) for k in range(1, shards)]
        inside: dict[int, list] = {}
        for r in sums:
            inside.setdefault(r["cell"] >> ROUND_BITS, []).append(r)
        for s in searches:
            if s.splitter is not None:
                continue
            for r in inside.get(s.cell, []):
                above = s.below + r["size"]
                if above < s.target:
                    s.below = above
                    continue
                low, high = s.target - s.below, above - s.target
                if min(low, high) <= allowed or r["n"] == 1 or not left:
                    s.splitter = (r["cell"] + (high < low)) << left
                s.cell = r["cell"]
                break
            else:
                s.splitter = (s.cell + 1) << (left + ROUND_BITS)
    return [s.splitter for s in searches]


def shard_rows(rows: DataFrame, size: Column, shards: int = 40, tolerance: float = 0.001,
               rows_per_cell: int = 50_000) -> DataFrame:
    """`rows` with `shard` and `slot`, the row's place in its shard (gapless from 0).

    Shards hold the same sum of `size`, a column of `rows`, to within `tolerance` of a shard or one row; null counts as 0.
    The order is that of a hash of the whole row. Equal rows are told apart by their place in the input, so a boundary
    can also fall between copies. Whole rows are exchanged, once. Input columns called shard or slot are replaced.
    """
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    content = F.shiftrightunsigned(F.xxhash64(*columns), 24)
    place = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 41)
    keyed = materialize(rows.select(F.struct(*columns).alias("row"), F.shiftleft(content, 23).bitwiseOR(place).alias("_key"),
                                    F.coalesce(size.cast("long"), F.lit(0)).alias("_size")), "shards")
    splitters = find_splitters(keyed, shards, tolerance)
    starts = F.array(*[F.lit(min(x, (1 << KEY_BITS) - 1)).cast("long") for x in splitters]) if splitters else None
    shard = F.size(F.filter(starts, lambda x: x <= F.col("_key"))) if splitters else F.lit(0)
    # Slots are counted in cells of bounded size, so that no task sorts a whole shard. Copies of a row lie close
    # together by key, so cells are dealt by its hash.
    cells = 1 << min(20, max(0, (keyed.count() // (shards * rows_per_cell)).bit_length()))
    placed = keyed.withColumn("shard", shard.cast("int")).withColumn("_cell", F.pmod(F.xxhash64("_key"), F.lit(cells)))
    before = placed.groupBy("shard", "_cell").agg(F.count("*").alias("_n")).select(
        "shard", "_cell",
        (F.sum("_n").over(Window.partitionBy("shard").orderBy("_cell")) - F.col("_n")).alias("_before"))
    number = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy("_key"))
    # One row for each cell of about `rows_per_cell` rows: a few megabytes even for the largest tables.
    return placed.withColumn("_number", number).join(F.broadcast(before), ["shard", "_cell"]).select(
        "row.*", "shard", (F.col("_before") + F.col("_number") - 1).alias("slot"))
