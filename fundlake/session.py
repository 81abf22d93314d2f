"""Spark session and shared-storage helpers."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = "local[*]", shuffle_partitions: int = 8, app: str = "fundlake",
                  extra: dict | None = None) -> SparkSession:
    """Session for local runs and tests; on a cluster the launcher supplies its own master."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state.

    Read from `spark.checkpoint.dir` (or the context's checkpoint dir). Jobs
    write their published tables and streaming state below it so that a lost
    executor or a restarted driver finds them again.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[.*\])?", master):
            raise ValueError("spark.checkpoint.dir is not set: name a folder that the driver and all executors share")
        # A local session is one process on one machine, so a folder of its own will do.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext._jsc.sc().getCheckpointDir().get()
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the checkpoint root."""
    return f"{checkpoint_root(spark)}/fundlake/{name}/{uuid.uuid4().hex[:12]}"
