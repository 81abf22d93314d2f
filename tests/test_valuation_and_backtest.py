"""Point-in-time valuations, sector medians, factor groups and alarms against plain Python, on rows the tests make up."""

import datetime as dt
import random
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from fundlake import jobs
from fundlake.operators import analytics as AN
from fundlake.operators import backtest, capital, valuation
from fundlake.operators.layouts import page_layouts
from test_pages_and_quotes import landed_pages, page, table

DAYS = [dt.date(2026, 1, 1) + dt.timedelta(k) for k in range(40)]
QUOTES = "capture_date date, ticker string, price double, pe double, pb double, dividend_yield double, roe double, growth double"


# ------------------------------------------------------------------ valuation history

def archive(year, *landed):
    return [(f"dfp_cia_aberta_{year}.zip", dt.datetime.combine(d, dt.time(h), dt.timezone.utc)) for d, h in landed]


def valued(spark, archives):
    members = spark.createDataFrame(sum(archives, []), "archive string, landed_at timestamp")
    stocks = spark.createDataFrame([(d, t, 2.0) for d in DAYS[:5] for t in ("AAAA3", "BBBB3", "NONE3")], "capture_date date, ticker string, price double")
    companies = spark.createDataFrame([("AAAA3", "A"), ("BBBB3", "B")], "ticker string, cnpj string")
    shares = spark.createDataFrame([("A", 2023, 100.0), ("A", 2024, 200.0), ("A", 2025, 300.0), ("B", 2024, 0.0)], "cnpj string, year int, outstanding double")
    income = spark.createDataFrame([("A", 2019, 1.0), ("A", 2023, -50.0), ("A", 2025, 100.0), ("B", 2024, 0.0)], "cnpj string, year int, value double")
    found = valuation.valuation_history(stocks, companies, shares, income, valuation.landed_archives(members, 2026))
    return {(r.capture_date, r.ticker): tuple(r[3:]) for r in found.collect()}


def test_only_filings_known_on_the_day_count(spark):
    early = [archive(y, (dt.date(2025, 1, 1), 0)) for y in (2019, 2023)]
    base = early + [archive(2024, (DAYS[0], 5), (DAYS[1], 23))]
    found = valued(spark, base)
    old, new = (2023, 100.0, 200.0, 2023, -50.0, -4.0), (2024, 200.0, 400.0, 2023, -50.0, -8.0)
    # The archive of 2024 is whole late on the second day, so it counts from the third.
    assert {k: v for k, v in found.items() if k[1] == "AAAA3"} == {(d, "AAAA3"): old if k < 2 else new for k, d in enumerate(DAYS[:5])}
    assert {k: v for k, v in found.items() if k[1] == "BBBB3"} == {(d, "BBBB3"): (2024, 0.0, 0.0, 2024, 0.0, None) for d in DAYS[2:5]}
    # An archive that lands later leaves all earlier days as they were; the open year never counts.
    late = valued(spark, [*base, archive(2025, (DAYS[3], 0)), archive(2026, (DAYS[0], 0))])
    assert {k: v for k, v in late.items() if k[0] < DAYS[4]} == {k: v for k, v in found.items() if k[0] < DAYS[4]}
    assert {k: v for k, v in late.items() if k[0] == DAYS[4]} == {(DAYS[4], "AAAA3"): (2025, 300.0, 600.0, 2025, 100.0, 6.0)}


def test_income_before_the_window_is_too_old(spark):
    found = valued(spark, [archive(2019, (dt.date(2025, 1, 1), 0)), archive(2024, (dt.date(2025, 1, 1), 0))])
    assert found[DAYS[0], "AAAA3"] == (2024, 200.0, 400.0, None, None, None)
    assert valued(spark, [archive(2026, (dt.date(2025, 1, 1), 0))]) == {}


def test_the_latest_day_equals_the_current_valuation(spark, sf001):
    history = jobs.valuation_history(spark, sf001).collect()
    last = max(r.capture_date for r in history)
    now = {r.ticker: tuple(r) for r in jobs.filing_valuation(spark, sf001).collect()}
    assert now and {r.ticker: (r.ticker, r.price, *r[4:]) for r in history if r.capture_date == last} == now


# ------------------------------------------------------------------ capital

def test_files_without_versions_keep_the_last_valid_row(spark):
    rows = [(2019, "A", 1, False, 5.0), (2019, "A", 2, False, 0.0), (2019, "B", 1, False, None), (2019, "C", 1, False, 1.0), (2019, "C", 2, False, 2.0),
            (2021, "A", 1, True, 5.0), (2021, "A", 2, True, 0.0)]
    parsed = spark.createDataFrame(rows, "year int, cnpj string, row_no long, has_version boolean, total double").selectExpr(
        "*", "cast(if(has_version, row_no, 0) as double) version_num", "true has_total", "0D ordinary", "0D preferred", "cast(null as double) treasury")
    found = capital.valid_capital(capital.latest_versions(parsed)).collect()
    assert sorted(map(tuple, found)) == [(2019, "A", 5.0, 0.0), (2019, "C", 2.0, 0.0)]


# ------------------------------------------------------------------ backtest

def quotes_with_gaps():
    draw = random.Random(3)
    rows = []
    for k in range(23):
        for d in DAYS[k % 3:] if k else DAYS[:7]:  # one stock disappears early
            if draw.random() < 0.7:
                pick = lambda *odd: draw.choice([*odd, round(draw.uniform(-9, 9), 1), round(draw.uniform(-9, 9), 1)])
                rows.append((d, f"T{k:02}", round(draw.uniform(1, 9), 2), pick(0.0, None), pick(0.0), pick(None, 0.0), pick(1.0), None if k % 2 else pick(1.0)))
    return rows


@pytest.mark.parametrize("held", [1, 20])
def test_factor_groups_match_plain_python(spark, held):
    rows = quotes_with_gaps()
    days = sorted({r[0] for r in rows})
    prices = {(r[0], r[1]): r[2] for r in rows}
    want = {}
    for i, day in enumerate(days[:-held]):
        ahead = days[i + 1:i + held + 1]
        for name, value in (("earnings_yield", lambda r: 1 / r[3] if r[3] else None), ("book_yield", lambda r: 1 / r[4] if r[4] else None),
                            ("dividend_yield", lambda r: r[5]), ("roe", lambda r: r[6]), ("growth", lambda r: r[7])):
            ranked = []
            for r in rows:
                later = [prices[d, r[1]] for d in ahead if (d, r[1]) in prices]
                if r[0] == day and later and value(r) is not None:
                    ranked.append((value(r), r[1], later[-1] / r[2] - 1))
            ranked.sort()
            groups = {}
            for k, (*_, ret) in enumerate(ranked):
                groups.setdefault(1 + 5 * k // len(ranked), []).append(ret)
            want |= {(day, name, b): (ahead[-1], len(x), pytest.approx(mean(x))) for b, x in groups.items()}
    found = backtest.factor_backtest(spark.createDataFrame(rows, QUOTES), held).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == want and len(found) == len(want)


# ------------------------------------------------------------------ sectors

def test_sector_medians_match_plain_python(spark):
    draw = random.Random(8)
    value = lambda: draw.choice([None, -2.0, 0.0, *[round(draw.uniform(0.1, 30), 1)] * 6])
    stocks = [(DAYS[0], f"T{k:02}", 1.0, value(), value(), value(), None, None) for k in range(40)]
    companies = [(s[1], f"C{k % 13}") for k, s in enumerate(stocks) if k != 5]  # two tickers may share a company
    registry = [(k, f" C{k} ", x) for k, x in enumerate(["Energia", "energia", "Bancos", None, " "] * 2 + ["Bancos "] * 2)]
    registry += [(100, "C0", "Bancos"), (101, "C0", "  "), (102, "C1", None), (103, None, "Bancos")]
    sectors = valuation.company_sectors(spark.createDataFrame(registry, "row_no long, cnpj_cia string, setor_ativ string"))
    sector = {f"C{k}": x.strip() for k, _, x in registry[:12] if x and x.strip()} | {"C0": "Bancos"}
    assert {r.cnpj: r.sector for r in sectors.collect()} == sector
    of = {t: sector[c] for t, c in companies if c in sector}
    want = {}
    for s in stocks:
        if s[1] in of:
            peers = [x for x in stocks if of.get(x[1]) == of[s[1]]]
            pe, pb = ([x[k] for x in peers if (x[k] or 0) > 0] for k in (3, 4))
            dy = [x[5] for x in peers if x[5] is not None]
            mid = lambda x: pytest.approx(median(x)) if x else None
            gap = lambda own, x: pytest.approx(own / median(x) - 1) if (own or 0) > 0 else None
            want[s[1]] = (of[s[1]], len(peers), s[3], mid(pe), gap(s[3], pe), s[4], mid(pb), gap(s[4], pb), s[5], mid(dy))
    found = valuation.sector_peers(spark.createDataFrame(stocks, QUOTES), spark.createDataFrame(companies, "ticker string, cnpj string"), sectors)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == want


# ------------------------------------------------------------------ layouts and alarms

def test_layouts_ignore_order_case_and_accents_and_name_what_is_missing(spark):
    full = ["Papel", "Cotação", "P/L", "P/VP", "Div.Yield", "Cresc. Rec.5a", "ROE", "Liq.2meses"]
    row = [["X"] * len(full)]
    t = dt.datetime(2026, 1, 1)
    pages = [(1, "acoes", DAYS[2], t, "u", 200, page(table(full, row))), (1, "acoes", DAYS[2], t, "u", 200, page(table(full, row))),
             (2, "acoes", DAYS[0], t, "u", 200, page(table([h.upper() for h in reversed(full)], []))),  # no data rows
             (3, "acoes", DAYS[1], t, "u", 200, page(table(["Preço", *full[:1], *full[2:7]], row))),
             (4, "fiis", DAYS[1], t, "u", 200, page(table(["Papel", "Papel"], []))), (5, "other", DAYS[1], t, "u", 200, page(table(["A"], []))),
             (6, "acoes", DAYS[1], t, "u", 200, None), (7, "acoes", DAYS[1], t, "u", 200, "<table></table>")]
    found = {(r.kind, r.headers): tuple(r[2:]) for r in page_layouts(landed_pages(spark, pages)).collect()}
    assert found == {
        ("acoes", "cotacao;cresc. rec.5a;div.yield;liq.2meses;p/l;p/vp;papel;roe"): (2, DAYS[0], DAYS[2], []),
        ("acoes", "cresc. rec.5a;div.yield;p/l;p/vp;papel;preco;roe"): (1, DAYS[1], DAYS[1], ["cotacao", "liq.2meses"]),
        ("fiis", "papel"): (1, DAYS[1], DAYS[1], ["cotacao", "dividend yield", "liquidez", "p/vp", "segmento"]),
        ("other", "a"): (1, DAYS[1], DAYS[1], []),
    }


def test_a_sudden_drop_raises_an_alarm_and_a_slow_decline_does_not(spark):
    drop = [400] * 25 + [299, 300, 0, 400]
    decline = [1000 - 10 * k for k in range(40)]
    rows = [(DAYS[k], name, n) for name, counts in (("acoes", drop), ("fiis", decline)) for k, n in enumerate(counts)]
    gate = spark.createDataFrame(rows, "capture_date date, dataset string, n_rows long").withColumn("passed", F.lit(True))
    found = {(r.dataset, r.capture_date): (r.usual, r.alarm) for r in AN.row_count_alarms(gate).collect()}
    for name, counts in (("acoes", drop), ("fiis", decline)):
        for k, n in enumerate(counts):
            usual = median(counts[max(0, k - 20):k]) if k else None
            assert found[name, DAYS[k]] == (usual, k > 0 and n < 0.75 * usual)
    assert [d for (name, d), (_, alarm) in sorted(found.items()) if alarm] == [DAYS[25], DAYS[27]]
