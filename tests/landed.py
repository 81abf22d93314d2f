"""Build small landed-table folders for tests, with the schemas of the real tables."""

import json
import os

from pyspark.sql import Row


def write_tables(spark, folder, tables: dict) -> str:
    """Write each list of dict rows as `{folder}/{name}.parquet` with the landed schema."""
    ref = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    for name, rows in tables.items():
        schema = spark.read.parquet(f"{ref}/{name}.parquet").schema
        data = [Row(**{f.name: r.get(f.name) for f in schema.fields}) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def member(archive, no, name, header):
    source = f"{archive}/{name}" if archive else name
    return {"source_file": source, "archive": archive, "member_no": no, "member": name, "header": header}


def feed_body(items):
    return json.dumps({"stocks": items})
