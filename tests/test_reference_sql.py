"""Each query with reference SQL equals DuckDB's answer over the same landed tables."""

import math

import duckdb
import pytest

from fundlake import jobs
from fundlake.reference_sql import REFERENCE_SQL
from fundlake.sources.tables import PROJECT_TABLES


def norm(v):
    if isinstance(v, float):
        # Sums of large amounts differ in their last bits with the order of the terms.
        return "nan" if math.isnan(v) else float(f"{round(v, 6):.14g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows(data):
    return sorted((tuple(norm(x) for x in r) for r in data), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


@pytest.fixture(scope="module")
def con(folder):
    c = duckdb.connect()
    c.execute("SET TimeZone='UTC'")
    for t in PROJECT_TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return c


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, folder, con, name):
    want = rows(con.execute(REFERENCE_SQL[name]).fetchall())
    got = rows(getattr(jobs, name)(spark, folder).collect())
    assert got == want


def test_listing_changes_where_ids_change(spark):
    """The two smaller landings have no ticker whose company id changed; the larger one has some."""
    from conftest import data_dir

    folder = f"{data_dir()}/sf0.1"
    c = duckdb.connect()
    for t in PROJECT_TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = rows(c.execute(REFERENCE_SQL["listing_changes"]).fetchall())
    assert want
    assert rows(jobs.listing_changes(spark, folder).collect()) == want
