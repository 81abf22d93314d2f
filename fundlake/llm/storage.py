"""Intermediate tables in the shared folder that the cluster names for checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundlake.session import run_folder


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to a new shared folder and return it read back.

    Later steps then see fixed rows whatever is recomputed, and the lineage ends here.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
