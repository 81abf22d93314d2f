"""The quote history merges by capture: any order of landings gives the same table, and each merge can be audited."""

import datetime as dt
import itertools

from fundlake import jobs
from landed import feed_body, write_tables
from test_pages_and_quotes import STOCK_HEAD, page, table

A, B = dt.date(2026, 3, 2), dt.date(2026, 3, 3)


def landed_page(page_id, day, fetched, quotes, kind="acoes"):
    html = page(table(STOCK_HEAD, [[t, p, "1,00", "1,00", "5,00"] for t, p in quotes])) if quotes else None
    return dict(page_id=page_id, kind=kind, capture_date=day, url=f"u{page_id}", http_status=200, fetched_at=fetched, html=html)


def landed_feed(feed_id, day, fetched, names):
    # a made-up quote list
    return dict(feed_id=feed_id, capture_date=day, fetched_at=fetched, http_status=200,
                body=feed_body([{"stock": t, "name": n} for t, n in names]))


def at(day, hour=6):
    return dt.datetime.combine(day, dt.time(hour))


PAGES = [landed_page(1, A, at(A), [("AAAA3", "10,00"), ("BBBB3", "1,00")]),
         landed_page(2, A, at(A, 18), [("AAAA3", "12,00"), ("BBBB3", "-")]),
         landed_page(3, B, at(B), [("AAAA3", "11,00")])]
FEEDS = [landed_feed(1, A, at(A), [("AAAA3", "Old"), ("BBBB3", "B")]), landed_feed(2, A, at(B), [("AAAA3", "New")])]
WANT = [(A, "AAAA3", 12.0, "New"), (A, "BBBB3", 1.0, "B"), (B, "AAAA3", 11.0, None)]


def snapshot(df):
    return sorted((r.capture_date, r.ticker, r.price, r.name) for r in df.collect())


def test_any_order_of_landings_gives_the_same_history(spark, tmp_path):
    folders = [write_tables(spark, str(tmp_path / f"l{i}"), {"screener_pages": [p], "name_feeds": FEEDS[i:i + 1]}) for i, p in enumerate(PAGES)]
    for n, order in enumerate(itertools.permutations(folders)):
        target = str(tmp_path / f"history{n}")
        for folder in (*order, order[0]):  # the first landing is merged again at the end
            found = jobs.quote_history(spark, folder, target=target)
        assert snapshot(found) == WANT


def test_merge_stats_count_what_each_merge_changed(spark, tmp_path):
    c = B + dt.timedelta(1)
    pages = [*PAGES, PAGES[0], landed_page(4, A, at(c), [("AAAA3", "12,00"), ("BBBB3", "2,00"), ("CCCC3", "3,00")]),
             landed_page(5, B, at(c), None), landed_page(6, c, at(c), None, kind="fiis"), landed_page(7, c, at(c), [("X", "1,00")], kind="other")]
    feeds = [*FEEDS, landed_feed(3, B, at(A), [("AAAA3", "Early")]), landed_feed(4, A, at(c + dt.timedelta(1)), [("AAAA3", "New"), ("ZZZZ3", "Z")])]
    target = tmp_path / "audit"
    found = jobs.quote_history_merge_stats(
        spark, write_tables(spark, str(tmp_path / "landed"), {"screener_pages": pages, "name_feeds": feeds}), target=str(target))
    assert sorted(map(tuple, found.collect())) == [
        (A, A, "acoes", 2, 0, 0),                      # two tickers; the second page of the day counts with the first
        (B, A, "acoes", 0, 1, 1),                      # a feed renames one
        (B, B, "acoes", 1, 0, 0),
        (c, A, "acoes", 1, 1, 1),                      # the same price again is no change
        (c, B, "acoes", 0, 0, 1),                      # an unreadable page
        (c, c, "fiis", 0, 0, 0),
        (c + dt.timedelta(1), A, "acoes", 0, 0, 3),    # the same name again
    ]
    assert list(target.glob("merge_audit/*/merge_date=2026-03-02/*.parquet"))


def test_merge_stats_equal_merges_made_one_by_one(spark, sf001, odd, tmp_path):
    """Builds the history anew for each fetch day and compares neighbouring states row by row."""
    from pyspark.sql import functions as F

    for name, folder in (("sf0.01", sf001), ("odd", odd)):
        pages, feeds = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("screener_pages", "name_feeds"))
        day = F.to_date("fetched_at")
        some = [r[0] for r in pages.select(day).distinct().orderBy(day.desc()).limit(2).collect()]
        found = {tuple(r[:3]): tuple(r[3:]) for r in jobs.quote_history_merge_stats(spark, folder).collect()}
        assert sum(x[0] for x in found.values()) == jobs.quote_history(spark, folder).count()
        states = {}
        for d in sorted(some):
            base = str(tmp_path / f"{name}-{d}")
            for t, df in (("screener_pages", pages), ("name_feeds", feeds)):
                df.where(day <= d).write.parquet(f"{base}/{t}.parquet")
            states[d] = {tuple(r[:3]): tuple(r) for r in jobs.quote_history(spark, base).collect()}
        for before, d in itertools.pairwise(sorted(some)):
            for (merged, capture, kind), (inserted, updated, unchanged) in found.items():
                if merged == d and not any(before < m < d for m, *_ in found):
                    now = {k: v for k, v in states[d].items() if k[:2] == (capture, kind)}
                    old = {k: v for k, v in states[before].items() if k in now}
                    changed = sum(now[k] != v for k, v in old.items())
                    assert (inserted, updated, unchanged) == (len(now) - len(old), changed, len(old) - changed)
