"""Price indices, stock rankings, company records and statement checks against plain Python, on rows the tests make up."""

import datetime as dt
import random

import pytest

from fundlake.operators.companies import company_master
from fundlake.operators.indices import market_indices
from fundlake.operators.quotes import STOCKS, kind_rows
from fundlake.operators.statements import prior_year_restatements, revenue_by_year, statement_rollup_check
from fundlake.operators.valuation import magic_formula_ranks
from test_pages_and_quotes import landed_pages, page, table

DAYS = [dt.date(2026, 3, 1) + dt.timedelta(k) for k in range(12)]
LINES = "row_no long, cnpj string, year int, scope string, code string, description string, amount double, versao string, period string"


# ------------------------------------------------------------------ market indices

def test_indices_match_a_day_by_day_loop(spark):
    draw = random.Random(5)
    company = {f"T{k:02}": f"C{k % 9}" for k in range(14)}  # some companies have two share classes
    sector = {f"C{k}": ("Energia", "Bancos")[k % 2] for k in range(7)} | {"C7": "Nova"}
    rows = [(d, t, round(draw.uniform(1, 50), 2), 0.0 if company[t] == "C3" else round(draw.uniform(1e6, 9e8), 2))
            for k, d in enumerate(DAYS) for t in company
            if draw.random() < 0.6 and k != 4 and (company[t] != "C7" or k in (6, 7, 9))]
    rows.append((DAYS[4], "T00", 5.0, 1e6))
    days, want = sorted({r[0] for r in rows}), {}
    for name in ("", "Energia", "Bancos", "Nova"):
        level, last = None, {}
        for day in days:
            today = {t: (p, cap) for d, t, p, cap in rows if d == day and (name == "" or sector.get(company[t]) == name)}
            steps = [t for t in today if t in last]
            classes = [company[t] for t in steps]
            weights = [last[t][1] / classes.count(company[t]) for t in steps]
            if level is None:
                level = 100.0 if today else None
            elif sum(weights) > 0:
                level *= sum(w * today[t][0] / last[t][0] for w, t in zip(weights, steps)) / sum(weights)
            last |= today
            if level is not None:
                want[day, name] = (pytest.approx(level), len(steps))
    found = market_indices(
        spark.createDataFrame(rows, "capture_date date, ticker string, price double, market_cap double"),
        spark.createDataFrame(list(company.items()), "ticker string, cnpj string"), spark.createDataFrame(list(sector.items()), "cnpj string, sector string"))
    found = found.collect()
    assert {(r.capture_date, r.sector): (r.level, r.n_stocks) for r in found} == want and len(found) == len(want)


def test_no_valuations_give_no_index(spark):
    empty = lambda schema: spark.createDataFrame([], schema)
    assert market_indices(empty("capture_date date, ticker string, price double, market_cap double"), empty("ticker string, cnpj string"),
                          empty("cnpj string, sector string")).collect() == []


# ------------------------------------------------------------------ magic formula

def test_ranks_share_places_and_leave_out_losses(spark):
    head = ["Papel", "Cotação", "EV/EBIT", "ROIC", "Liq.2meses"]
    stock = lambda ticker, ev, roic, price="10,00": [ticker, price, ev, roic, "1.000,00"]
    rows = [stock("AAAA3", "5,00", "20,00%"), stock("BBBB3", "5,00", "-3,00%"), stock("CCCC3", "9,50", "30,00%"), stock("DDDD3", "0,00", "30,00%"),
            stock("EEEE3", "-2,00", "30,00%"), stock("FFFF3", "7,00", "-"), stock("GGGG3", "12,00", "0,00%"), stock("HHHH3", "1,00", "90,00%", "0,00"),
            stock("AAAA3", "6,00", "20,00%")]
    noon = dt.datetime(2026, 3, 1, 12)
    pages = [(1, "acoes", DAYS[0], noon, "u", 200, page(table(head, rows))), (2, "acoes", DAYS[1], noon, "u", 200, page(table(head[:3] + head[4:], [["AAAA3", "1", "2", "3"]])))]
    found = {r.ticker: tuple(r[4:]) for r in magic_formula_ranks(kind_rows(landed_pages(spark, pages), STOCKS)).collect()}
    # The later row of AAAA3 counts; places by cheapness, by return and in total.
    assert found == {"BBBB3": (1, 4, 3), "AAAA3": (2, 2, 1), "CCCC3": (3, 1, 1), "GGGG3": (4, 3, 4)}


# ------------------------------------------------------------------ companies

def test_one_record_for_each_company(spark):
    registry = [(1, " A ", "Alfa SA", " ", "Bancos", " ativo "), (2, "A", "Alfa velha", "x", None, "CANCELADA"), (1, "A", "Alfa SA", " ", "Bancos", " ativo "),
                (3, "B", "Beta 1", None, " ", "CANCELADA"), (4, "B", " Beta 2 ", None, " ", None), (5, " ", "none", "", "", "ATIVO"), (6, None, "none", "", "", "ATIVO")]
    lines = [("d/2020", "A"), ("d/2026", " A"), ("d/2020", "A"), ("other", "C"), ("d/2020", None), ("f/2019", "A")]
    members = [("d/2020", "dfp_cia_aberta_2020.zip"), ("d/2026", "dfp_cia_aberta_2026.zip"), ("f/2019", "fca_cia_aberta_2019.zip"), ("cad.csv", None)]
    found = company_master(
        spark.createDataFrame(registry, "row_no long, cnpj_cia string, denom_social string, denom_comerc string, setor_ativ string, sit string"),
        spark.createDataFrame([("D",), ("A",), ("",)], "cnpj_companhia string"), spark.createDataFrame(lines, "source_file string, cnpj_cia string"),
        spark.createDataFrame([("D ",), ("C",)], "cnpj_cia string"), spark.createDataFrame(members, "source_file string, archive string"),
        spark.createDataFrame([("TWOO4", "A"), ("ONEE3", "A"), ("GONE3", "Z")], "ticker string, cnpj string"))
    assert found.columns == ["cnpj", "legal_name", "trade_name", "sector", "status", "tickers", "first_year", "last_year", "sources"]
    assert {r.cnpj: tuple(r[1:]) for r in found.collect()} == {
        "A": ("Alfa SA", None, "Bancos", "ativo", ["ONEE3", "TWOO4"], 2020, 2026, ["listing_rows", "registry_rows", "statement_lines"]),
        "B": ("Beta 2", None, None, None, [], None, None, ["registry_rows"]),
        "C": (None, None, None, None, [], None, None, ["capital_rows", "statement_lines"]),
        "D": (None, None, None, None, [], None, None, ["capital_rows", "listing_rows"]),
    }


# ------------------------------------------------------------------ statements

def lines(spark, rows):
    """Scaled lines from (cnpj, year, scope, code, amount), a version and a period after them where they matter."""
    return spark.createDataFrame([(k, *r[:4], "lucro liquido" if r[3] == "3.11" else "conta", r[4], *(r[5:] or ("1", "ÚLTIMO"))) for k, r in enumerate(rows)], LINES)


def test_revenue_growth_and_margin_compare_one_scope(spark):
    rows = [("A", 2020, "con", "3.01", 100.0), ("A", 2021, "con", "3.01", 1.0), ("A", 2021, "con", "3.01", 150.0), ("A", 2021, "con", "3.01", None), ("A", 2021, "ind", "3.01", 7.0),
            ("A", 2021, "con", "3.11", 30.0), ("A", 2022, "ind", "3.01", 50.0), ("A", 2022, "con", "3.11", 5.0), ("A", 2024, "ind", "3.01", 60.0),
            ("B", 2020, "ind", "3.01", 0.0), ("B", 2020, "ind", "3.11", 9.0), ("B", 2021, "ind", "3.01", 5.0), (None, 2020, "con", "3.01", 1.0), ("", 2020, "con", "3.01", 1.0), ("C", 2020, "con", "3.11", 1.0)]
    assert {tuple(r[:2]): tuple(r[2:]) for r in revenue_by_year(lines(spark, rows)).collect()} == {
        ("A", 2020): ("con", 100.0, None, None, None), ("A", 2021): ("con", 150.0, 0.5, 30.0, 0.2), ("A", 2022): ("ind", 50.0, None, None, None),
        ("A", 2024): ("ind", 60.0, None, None, None), ("B", 2020): ("ind", 0.0, None, 9.0, None), ("B", 2021): ("ind", 5.0, None, None, None)}


def test_a_repeated_figure_meets_the_one_first_filed(spark):
    now, before = ("1", "ÚLTIMO"), ("1", "PENÚLTIMO")
    rows = [("A", 2020, "con", "3.11", -10.0, *now), ("A", 2021, "con", "3.11", -4.0, *before), ("A", 2021, "con", "3.11", 3.0, *now), ("A", 2022, "ind", "3.11", 3.0, *before),
            ("A", 2019, "con", "3.11", 8.0, *before), ("B", 2020, "con", "3.11", 0.0, *now), ("B", 2021, "con", "3.11", 2.0, *before), ("C", 2020, "con", "3.11", 1.0, *now)]
    assert {tuple(r[:2]): tuple(r[2:]) for r in prior_year_restatements(lines(spark, rows)).collect()} == {
        ("A", 2020): (-4.0, "con", -10.0, "con", 6.0, 0.6), ("A", 2021): (3.0, "ind", 3.0, "con", 0.0, 0.0),
        ("A", 2018): (8.0, "con", None, None, None, None), ("B", 2020): (2.0, "con", 0.0, "con", 2.0, None)}


def test_accounts_belong_to_the_longest_code_they_continue(spark):
    of = lambda code, amount, version="1": ("A", 2020, "con", code, amount, version, "ÚLTIMO")
    rows = [of("3.04", 100.0), of("3.04.01", 60.0), of("3.04.05.001", 39.5), of("3.04.01.1", 9.0), of("3.04.01.1", 58.0), of("3.040", 5.0), of("3.04.02", None),
            of("3.99", 1.0), of("3.99.01", 5.0), of("", 3.0), of(None, 3.0), of("3.04", 7.0, None), of("3.04.01", 7.0, "2"), of("3.05", 0.0, None), of("3.05.01", 0.0, None)]
    assert {tuple(r[3:5]): tuple(r[5:]) for r in statement_rollup_check(lines(spark, rows)).collect()} == {
        ("1", "3.04"): (100.0, 2, 99.5, True), ("1", "3.04.01"): (60.0, 1, 58.0, False), ("", "3.05"): (0.0, 1, 0.0, True)}
