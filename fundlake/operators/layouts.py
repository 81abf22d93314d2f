"""An inventory of the table layouts that screener pages have shown."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.operators.quotes import NEEDED_HEADERS
from fundlake.sources.html import page_headers


def page_layouts(pages: DataFrame) -> DataFrame:
    """(kind, headers, pages, first_date, last_date, missing) for each kind and distinct set of headers.

    A site that renames or drops a column gives null quotes and no error. Here it shows as a new layout, with the
    needed headers that it lacks. Column order, case, accents and landed copies of a page make no difference.
    """
    parsed = page_headers(pages.select("page_id", "kind", "capture_date", "html"))
    names = F.array_join(F.array_sort(F.array_distinct("headers")), ";")
    needed = F.lit(None)
    for kind, headers in NEEDED_HEADERS.items():
        needed = F.when(F.col("kind") == kind, F.array(*map(F.lit, headers))).otherwise(needed)
    missing = F.array_sort(F.array_except(F.coalesce(needed, F.array().cast("array<string>")), "headers"))
    return (
        parsed.select("page_id", "kind", "capture_date", names.alias("headers"), missing.alias("missing")).distinct()
        .groupBy("kind", "headers").agg(
            F.count("*").alias("pages"), F.min("capture_date").alias("first_date"), F.max("capture_date").alias("last_date"),
            F.any_value("missing").alias("missing"))
    )
