"""A first, cheap look at whether rows have a partner in a table that may be too large to broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the bitmap: 16 MB.
MARKS = 1 << 27


def maybe_among(rows: DataFrame, key: Column, members: DataFrame, member: Column) -> DataFrame:
    """The rows of `rows` whose `key` may be a `member` of `members`, with their `bucket`; few others get through.

    Members are marked by hash in a bitmap of fixed size, so it is safe to broadcast however many there are, and
    other rows are dropped where they are read, before any exchange. A full bitmap only lets more of them through.
    An exact join must follow. If that is a semi join, `bucket` belongs in its condition: it comes from the bitmap and
    keeps Spark from moving the join before this one.
    """
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(MARKS)) + 1
    marks = members.groupBy(F.bitmap_bucket_number(place(member)).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place(member))).alias("marks"))
    at = F.bitmap_bit_position(place(key))
    byte = F.conv(F.hex(F.substring("marks", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(marks), F.bitmap_bucket_number(place(key)) == F.col("bucket")).where(
        F.getbit(byte, at % 8) == 1).select(*rows.columns, "bucket")
