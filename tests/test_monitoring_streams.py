"""Monitoring streams, restarted and fed in shuffled order, against plain Python over all pages."""

import datetime as dt
import random

import pytest

from fundlake.sources.html import parse_page
from fundlake.streaming import monitoring
from landed import write_tables
from test_pages_and_quotes import STOCK_HEAD, page, table

DAYS = [dt.date(2026, 1, 1) + dt.timedelta(k) for k in range(36)]


def landed():
    """Made-up pages of a few weeks: some unreadable, some fetched again or late, some days without any fund page."""
    draw = random.Random(2)
    pages = []
    for n, day in enumerate(DAYS):
        for kind in ("acoes", "fiis")[:1 if n % 5 == 0 else 2]:
            for url in range(2):
                for again in range(draw.choice([1, 1, 2])):
                    fetched = dt.datetime.combine(day, dt.time(draw.randint(0, 23))) + again * dt.timedelta(hours=draw.choice([2, 24, 40]))
                    rows = [[f"t{draw.randint(0, 40 + n)}{draw.choice(['', ' '])}", "1", "1", "1", "1"] for _ in range(9)]
                    html = draw.choice([None, "<p>blocked</p>", page(table(STOCK_HEAD, [])), *[page(table(STOCK_HEAD, [*rows, [" ", "1", "1", "1", "1"]]))] * 4])
                    pages.append(dict(page_id=len(pages), kind=kind, capture_date=day, fetched_at=fetched, url=f"{kind}{url}", http_status=200, html=html))
    return pages + pages[:5]


@pytest.fixture(scope="module")
def arrivals(spark, tmp_path_factory):
    """(all pages, the folder after a first part has landed, the folder with all of it)."""
    pages = landed()
    shuffled = random.Random(4).sample(pages, len(pages))
    folder = str(tmp_path_factory.mktemp("pages"))
    return pages, folder, [shuffled[:90], shuffled[90:120], shuffled[120:]]


def run(spark, arrivals, tmp_path, job):
    """The job's result after each part of the pages has landed in one and the same folder."""
    _, _, parts = arrivals
    folder, root = tmp_path / "landed", str(tmp_path / "state")
    found = []
    for k, part in enumerate(parts):
        written = write_tables(spark, str(tmp_path / f"part{k}"), {"screener_pages": part})
        spark.read.parquet(f"{written}/screener_pages.parquet").write.mode("append").parquet(str(folder / "screener_pages.parquet"))
        found.append([tuple(r) for r in job(spark, str(folder), root, max_files=1).collect()])
    again = [tuple(r) for r in job(spark, str(folder), root).collect()]
    assert sorted(again) == sorted(found[-1])
    return found


def test_missed_deadlines_are_reported_once(spark, arrivals, tmp_path):
    def missed(pages):
        now = max(p["fetched_at"] for p in pages)
        want = []
        for day in {p["capture_date"] for p in pages}:
            deadline = dt.datetime.combine(day + dt.timedelta(1), dt.time())
            for kind in ("acoes", "fiis"):
                readable = {}
                for p in pages:
                    if (p["capture_date"], p["kind"]) == (day, kind):
                        readable.setdefault(p["url"], [])
                        if parse_page(p["html"])[1] is None:
                            readable[p["url"]].append(p["fetched_at"])
                late = [x for x in readable.values() if not any(t < deadline for t in x)]
                if deadline <= now and (late or not readable):
                    want.append((day, kind, deadline, len(readable), len(late), sum(bool(x) for x in late)))
        return sorted(want)

    seen = []
    for part, found in zip(arrivals[2], run(spark, arrivals, tmp_path, monitoring.capture_deadline_stream), strict=True):
        seen += part
        assert sorted(found) == missed(seen)


def test_rolling_tickers_are_close_to_exact(spark, arrivals, tmp_path):
    found = run(spark, arrivals, tmp_path, monitoring.rolling_distinct_tickers)[-1]
    shown = {}
    for p in arrivals[0]:
        rows = parse_page(p["html"])[0]
        shown.setdefault((p["kind"], p["capture_date"]), set()).update(r["papel"].strip().upper() for r in rows if r["papel"].strip())
    want = {}
    for kind in ("acoes", "fiis"):
        days = sorted(d for k, d in shown if k == kind)
        for i, day in enumerate(days):
            window = days[max(0, i - 29):i + 1]
            want[day, kind] = (len(window), len(set().union(*[shown[kind, d] for d in window])))
    assert {(d, k): n for d, k, n, _ in found} == {key: n for key, (n, _) in want.items()}
    assert all(abs(estimate - want[d, k][1]) <= 0.02 * want[d, k][1] for d, k, _, estimate in found)
