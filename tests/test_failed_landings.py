"""Landings whose pages or feeds all failed, pages with odd markup, and merges that keep what they do not carry."""

import datetime

import pytest
from pyspark.sql import functions as F

from fundlake import jobs
from fundlake.sources.feeds import feed_errors, feed_names
from fundlake.sources.html import parse_page

DAY = datetime.date(2026, 1, 5)


@pytest.fixture(scope="module")
def failed(spark, sf001, tmp_path_factory):
    """The landed tables with every page and every feed failed."""
    folder = str(tmp_path_factory.mktemp("failed"))
    pages = spark.read.parquet(f"{sf001}/screener_pages.parquet")
    pages.withColumn("html", F.lit(None).cast("string")).withColumn("http_status", F.lit(500)).write.parquet(f"{folder}/screener_pages.parquet")
    feeds = spark.read.parquet(f"{sf001}/name_feeds.parquet")
    feeds.withColumn("http_status", F.lit(500)).write.parquet(f"{folder}/name_feeds.parquet")
    return folder


@pytest.mark.parametrize("job", ["quote_history", "quote_history_stream"])
def test_history_of_a_failed_landing_is_empty(spark, failed, job):
    assert getattr(jobs, job)(spark, failed).count() == 0


@pytest.mark.parametrize("job", ["daily_quote_refresh", "snapshot_refresh_stream"])
def test_refresh_of_a_failed_landing_publishes_nothing(spark, failed, job):
    rows = getattr(jobs, job)(spark, failed).collect()
    assert rows and all((r.n_stocks, r.passed, r.live_capture) == (0, False, None) for r in rows)


def test_completeness_of_a_failed_landing(spark, failed):
    rows = jobs.capture_completeness_stream(spark, failed).collect()
    assert rows and all(r.rows == 0 and r.failed == r.pages for r in rows)


def test_comments_and_stray_end_tags_part_text_and_declarations_are_skipped():
    page = "<table id=resultado><thead><tr><th>A</th><th>B</th></tr></thead><tr><td>x <!-- c --> y</td><td><![x]>p </b> q</td></tr></table>"
    assert parse_page(page) == ([{"a": "xy", "b": "pq"}], None)


def test_feeds_with_trailing_text_or_one_odd_item(spark):
    bodies = ['{"stocks": [{"stock": "AAAA3", "name": "A"}]} rest', '{"stocks": ["odd", {"stock": "BBBB3", "name": "B"}]}']
    feeds = spark.createDataFrame([(i, DAY, datetime.datetime(2026, 1, 5), 200, b) for i, b in enumerate(bodies)],
                                  "feed_id long, capture_date date, fetched_at timestamp, http_status int, body string")
    assert [(r.ticker, r.name) for r in feed_names(feeds).collect()] == [("BBBB3", "B")]


def test_feeds_with_repeated_keys_give_their_names(spark):
    # Made-up bodies: the first two are objects with a repeated key, the others only look like objects.
    bodies = ['{"stocks": [{"stock": "AAAA3", "name": "x", "name": "A"}]}', '{"stocks": [], "stocks": [{"stock": "BBBB3", "name": "B"}]}',
              '{"stocks": [{"stock": "CCCC3", "name": "C"}]}] {', '{"stocks": [{"stock": "DDDD3", "name": "D"}]}, {}',
              '{"stocks": [{"stock": "EEEE3", "name": "E"}]}}', '[{"stock": "FFFF3", "name": "F"}]', '{"stocks": [{"stock": "GGGG3", "na', None]
    feeds = spark.createDataFrame([(i, DAY, datetime.datetime(2026, 1, 5), 200, b) for i, b in enumerate(bodies)],
                                  "feed_id long, capture_date date, fetched_at timestamp, http_status int, body string")
    assert sorted((r.ticker, r.name) for r in feed_names(feeds).collect()) == [("AAAA3", "A"), ("BBBB3", "B")]
    assert {r.feed_id: r.reason for r in feed_errors(feeds).collect()} == {i: "bad_json" for i in range(2, 8)}
