"""Landed tables: one Parquet dataset per name below a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PROJECT_TABLES = (
    "screener_pages", "name_feeds", "archive_members", "listing_rows",
    "registry_rows", "statement_lines", "capital_rows", "ticker_aliases",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table; column pruning and filters push into the scan."""
    return spark.read.parquet(table_path(folder, name))


class Landed:
    """Lazy access to the landed tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
