"""Quote-name feeds: landed JSON quote lists become ticker names per capture day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions.text import clean_ticker

_ITEM = "struct<stock: string, symbol: string, name: string>"
# Items are read one by one, so an odd one does not spoil its list.
BODY_SCHEMA = "struct<stocks: array<string>, results: array<string>>"


def is_object(body: Column) -> Column:
    """Whether the whole text is one JSON object, with nothing after it. Repeated keys are allowed; the last one counts."""
    # The parser stops after the first value. A bracket that ends it early inside an array breaks an object, and
    # the other way round, so text that is a single value in both has nothing after it.
    listed = F.json_array_length(F.concat(F.lit("["), body, F.lit("]")))
    held = F.size(F.json_object_keys(F.concat(F.lit('{"body":'), body, F.lit("}"))))
    return F.coalesce(body.rlike(r"^\s*\{") & (listed == 1) & (held == 1), F.lit(False))


def feed_items(feeds: DataFrame) -> DataFrame:
    """Every usable item of every readable feed, with its ordering keys.

    A feed is readable when its HTTP status is 200 and its body is a JSON
    object. Items come from 'stocks' when it is a non-empty array, else from
    'results'. The key is 'stock' when it is a non-empty string, else 'symbol'
    (a blank 'stock' does not fall back); blank keys and empty names drop.
    """
    # The bodies are few and large, so they are spread over the tasks first. A filter on them would run before that.
    body = F.from_json(F.when(is_object(F.col("body")), F.col("body")), BODY_SCHEMA)
    items = (
        feeds.where(F.col("http_status") == 200).hint("rebalance")
        .select("feed_id", "capture_date", "fetched_at", body.alias("doc"))
        .select(
            "feed_id", "capture_date", "fetched_at",
            F.when(F.size("doc.stocks") > 0, F.col("doc.stocks")).otherwise(F.col("doc.results")).alias("items"),
        )
        .select("feed_id", "capture_date", "fetched_at", F.posexplode(F.transform("items", lambda x: F.from_json(x, _ITEM))).alias("pos", "item"))
    )
    key = F.when(F.coalesce(F.col("item.stock"), F.lit("")) != "", F.col("item.stock")).otherwise(F.col("item.symbol"))
    return (
        items.select(
            "feed_id", "capture_date", "fetched_at", "pos",
            clean_ticker(key).alias("ticker"), F.col("item.name").alias("name"),
        )
        .where((F.coalesce(F.col("ticker"), F.lit("")) != "") & (F.coalesce(F.col("name"), F.lit("")) != ""))
    )


def latest_names(items: DataFrame) -> DataFrame:
    """Last item per (capture_date, ticker), by fetched_at, feed_id and position.

    max_by combines map-side, so a ticker repeated across many feeds costs one
    row per partition in the shuffle.
    """
    order = F.struct("fetched_at", "feed_id", "pos")
    return items.groupBy("capture_date", "ticker").agg(F.max_by("name", order).alias("name"))


def feed_names(feeds: DataFrame) -> DataFrame:
    """Name of each ticker per capture day from the landed quote-list feeds."""
    return latest_names(feed_items(feeds))


def feed_errors(feeds: DataFrame) -> DataFrame:
    """Feeds that contribute no name, with the reason: http, bad_json or no_items."""
    has_items = feed_items(feeds).select("feed_id").distinct().withColumn("ok", F.lit(True))
    reason = (
        F.when(F.col("http_status") != 200, "http")
        .when(~is_object(F.col("body")), "bad_json")
        .when(F.col("ok").isNull(), "no_items")
    )
    return (
        feeds.select("feed_id", "capture_date", "http_status", "body")
        .join(has_items, "feed_id", "left")
        .select("feed_id", "capture_date", "http_status", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


# Reference SQL (DuckDB) of feed_names.
FEED_NAMES_SQL = """
WITH ok AS (
  SELECT feed_id, capture_date, fetched_at, try_cast(body AS JSON) AS j
  FROM name_feeds WHERE http_status = 200
), docs AS (
  SELECT * FROM ok WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
), arr AS (
  SELECT feed_id, capture_date, fetched_at,
         CASE WHEN json_type(j, '$.stocks') = 'ARRAY' AND json_array_length(j, '$.stocks') > 0 THEN j->'$.stocks'
              WHEN json_type(j, '$.results') = 'ARRAY' THEN j->'$.results' END AS items
  FROM docs
), it AS (
  SELECT feed_id, capture_date, fetched_at, u.pos, u.item
  FROM arr, LATERAL (SELECT unnest(range(CAST(json_array_length(items) AS BIGINT))) AS pos) r,
       LATERAL (SELECT r.pos AS pos, items->(r.pos::INT) AS item) u
  WHERE items IS NOT NULL
), k AS (
  SELECT feed_id, capture_date, fetched_at, pos,
         upper(trim(CASE WHEN coalesce(item->>'$.stock', '') <> '' THEN item->>'$.stock' ELSE item->>'$.symbol' END))
           AS ticker,
         item->>'$.name' AS name
  FROM it
)
SELECT capture_date, ticker, arg_max(name, (fetched_at, feed_id, pos)) AS name
FROM k WHERE coalesce(ticker, '') <> '' AND coalesce(name, '') <> ''
GROUP BY capture_date, ticker
"""
