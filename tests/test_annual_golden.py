import datetime as dt

import pytest

from fundlake import jobs
from landed import feed_body, member, write_tables
from test_pages_and_quotes import page, table

LISTING_HEADER = "CNPJ_Companhia;Versao;Codigo_Negociacao"
DRE_HEADER = "CNPJ_CIA;VERSAO;ESCALA_MOEDA;ORDEM_EXERC;CD_CONTA;DS_CONTA;VL_CONTA"
CAPITAL_HEADER = "CNPJ_CIA;VERSAO;QT_ACAO_TOTAL_CAP_INTEGR;QT_ACAO_TOTAL_TESOURO"
FCA25 = "fca_cia_aberta_2025.zip/fca_cia_aberta_valor_mobiliario_2025.csv"
FCA26 = "fca_cia_aberta_2026.zip/fca_cia_aberta_valor_mobiliario_2026.csv"
CON = "dfp_cia_aberta_2025.zip/dfp_cia_aberta_DRE_con_2025.csv"
IND = "dfp_cia_aberta_2025.zip/dfp_cia_aberta_DRE_ind_2025.csv"
CAP = "dfp_cia_aberta_2025.zip/dfp_cia_aberta_composicao_capital_2025.csv"
CON20 = "dfp_cia_aberta_2020.zip/dfp_cia_aberta_DRE_con_2020.csv"

UNIVERSE = [("AAAA3", None), ("BBBB4", None), ("KLBN4", None), ("ALFA3", "Bco Alfa ON"), ("ALFA4", "Alfa PN"),
            ("BETA3", "Beta Energia"), ("DELT3", "Delta"), ("GAMA3", "Gama"), ("SAFI3", "Safira"), ("AAAA5", None)]

INCOME = [  # cnpj, file, period, scale, code, description, amount
    ("K1", CON, "ÚLTIMO", "MIL", "3.11", "Lucro/Prejuízo do Período", "100.5"),
    ("K1", CON, "PENÚLTIMO", "MIL", "3.11", "Lucro/Prejuízo do Período", "90"),
    ("K1", IND, "ÚLTIMO", "UNIDADE", "3.11", "Lucro do Período", "80"),
    ("K2", CON, "ÚLTIMO", "UNIDADE", "3.11", "Lucro do Período", "70"),
    ("K2", CON, "ÚLTIMO", "UNIDADE", "3.09", "Prejuízo do Período", "-7"),
    ("K2", CON, "ÚLTIMO", "UNIDADE", "3.11", "Lucro do Período", "x"),
    ("K3", CON, "ÚLTIMO", None, "3.9", "Resultado Líquido", "3"),
    ("K3", CON, "ÚLTIMO", None, "3.13", "Lucro Líquido", "4"),
    ("K4", CON, "ÚLTIMO", "MIL", "3.13", "Lucro Líquido", "5"),
    ("K4", CON, "ÚLTIMO", "MIL", "3.13.01", "Lucro Líquido", None),
    ("K4", IND, "ÚLTIMO", "MIL", "3.11", "Lucro do Período", "0"),
    ("K6", IND, "ÚLTIMO", "MIL", "3.13", "Lucro Líquido", "2"),
    ("K1", CON20, "ÚLTIMO", "MIL", "3.11", "Lucro do Período", "1"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("landed"))
    day = dt.date(2026, 4, 30)
    t = dt.datetime(2026, 4, 30, 6, 0)
    head = ["Papel", "Cotação", "P/L", "P/VP", "Liq.2meses"]
    html = page(table(head, [[tk, "10,00", "5,00", "1,00", "100,00"] for tk, _ in UNIVERSE]))
    members = [
        member("fca_cia_aberta_2025.zip", 1, "fca_cia_aberta_valor_mobiliario_2025.csv", LISTING_HEADER),
        member("fca_cia_aberta_2026.zip", 1, "fca_cia_aberta_valor_mobiliario_2026.csv", LISTING_HEADER),
        member(None, 1, "cad_cia_aberta.csv", "CNPJ_CIA;DENOM_SOCIAL;DENOM_COMERC"),
        member("dfp_cia_aberta_2025.zip", 1, "dfp_cia_aberta_BPA_con_2025.csv", DRE_HEADER),
        member("dfp_cia_aberta_2025.zip", 2, "dfp_cia_aberta_composicao_capital_2025.csv", CAPITAL_HEADER),
        member("dfp_cia_aberta_2025.zip", 3, "dfp_cia_aberta_DRE_con_2025.csv", DRE_HEADER),
        member("dfp_cia_aberta_2025.zip", 4, "dfp_cia_aberta_DRE_ind_2025.csv", DRE_HEADER),
        member("dfp_cia_aberta_2020.zip", 1, "dfp_cia_aberta_DRE_con_2020.csv", DRE_HEADER),
    ]
    listings = [
        (FCA25, "AAAA3", "K9"), (FCA25, "KLBN11", "K2"), (FCA25, "BBBB4", "K3"),
        (FCA26, "aaaa3", "K1"), (FCA26, "BBBB4", None),
    ]
    registry = [("K4", "BANCO ALFA S.A.", "ALFA"), ("K5", "COMPANHIA BETA ENERGIA S/A", None),
                ("K6", "GAMA TÊXTIL S.A.", None), ("K7", "GAMA LOGÍSTICA S.A.", None), ("K8", "DELTA S.A.", None),
                ("K8", "DELTA S.A.", None), ("K10", "BANCO SAFIRA S.A.", None)]
    capital = [("K1", "10", "20", "2"), ("K1", "2", "10", "1"), ("K2", "1", "500", "600"), ("K3", "1", "9", "0"),
               ("K3", "2", "0", "0"), ("K5", "x", "7", None)]
    # made-up quote-list feed carrying the ticker names
    items = [{"stock": tk, "name": nm} for tk, nm in UNIVERSE if nm]
    return write_tables(spark, base, {
        "screener_pages": [dict(page_id=1, kind="acoes", capture_date=day, fetched_at=t, url="u", http_status=200,
                                html=html)],
        "name_feeds": [dict(feed_id=1, capture_date=day, fetched_at=t, http_status=200, body=feed_body(items))],
        "archive_members": members,
        "listing_rows": [dict(source_file=f, row_no=i, codigo_negociacao=tk, cnpj_companhia=c)
                         for i, (f, tk, c) in enumerate(listings)],
        "registry_rows": [dict(source_file="cad_cia_aberta.csv", row_no=i, cnpj_cia=c, denom_social=n, denom_comerc=tn)
                          for i, (c, n, tn) in enumerate(registry)],
        "statement_lines": [dict(source_file=f, row_no=i, cnpj_cia=c, ordem_exerc=p, escala_moeda=s, cd_conta=code,
                                 ds_conta=d, vl_conta=v, versao="1") for i, (c, f, p, s, code, d, v) in enumerate(INCOME)],
        "capital_rows": [dict(source_file=CAP, row_no=i, cnpj_cia=c, versao=v, qt_acao_total_cap_integr=tt,
                              qt_acao_total_tesouro=tr) for i, (c, v, tt, tr) in enumerate(capital)],
        "ticker_aliases": [dict(ticker="KLBN4", sibling="KLBN11", note="unit only"),
                           dict(ticker="KLBN3", sibling="KLBN11", note="unit only")],
    })


def test_ticker_company_map(spark, folder):
    got = {r.ticker: (r.cnpj, r.method) for r in jobs.ticker_company_map(spark, folder).collect()}
    assert got == {
        "AAAA3": ("K1", "listing"), "BBBB4": ("K3", "listing"), "KLBN11": ("K2", "listing"),
        "KLBN4": ("K2", "alias"), "KLBN3": ("K2", "alias"), "ALFA3": ("K4", "exact_name"),
        "ALFA4": ("K4", "exact_name"), "BETA3": ("K5", "token_name"), "DELT3": ("K8", "token_name"),
    }


def test_review_queues(spark, folder):
    amb = [(r.ticker, r.rank, r.candidate_name) for r in jobs.ambiguous_name_matches(spark, folder).collect()]
    assert sorted(amb) == [("GAMA3", 1, "GAMA TEXTIL"), ("GAMA3", 2, "GAMA LOGISTICA")]
    sug = {r.ticker: r.suggestions for r in jobs.prefix_suggestions(spark, folder).collect()}
    assert sug == {"GAMA3": [], "SAFI3": [], "AAAA5": ["AAAA3"]}


def test_net_income(spark, folder):
    got = {r.cnpj: (r.value, r.scope, r.rule) for r in jobs.net_income_by_year(spark, folder).collect()}
    assert got == {"K1": (100500.0, "con", "code"), "K2": (-7.0, "con", "code"),
                   "K3": (3000.0, "con", "description"), "K4": (0.0, "ind", "code"),
                   "K6": (2000.0, "ind", "description")}
    assert {r.year for r in jobs.income_history_backfill(spark, folder).collect()} == {2020, 2025}


def test_share_capital(spark, folder):
    got = {r.cnpj: (r.total, r.treasury, r.year) for r in jobs.share_capital(spark, folder).collect()}
    assert got == {"K1": (20000.0, 2000.0, 2025), "K2": (500.0, 600.0, 2025), "K5": (7000.0, 0.0, 2025)}
    issues = {(r.cnpj, r.issue) for r in jobs.capital_anomalies(spark, folder).collect()}
    assert issues == {("K3", "invalid_latest"), ("K2", "treasury_above_total"), ("K5", "bad_version")}


def test_fundamentals_gate_and_coverage(spark, folder):
    rows = {r.ticker: r for r in jobs.annual_fundamentals(spark, folder).collect()}
    assert set(rows) == {"AAAA3", "KLBN4", "ALFA3", "ALFA4", "BBBB4", "BETA3"}
    assert rows["AAAA3"].outstanding == 18000.0 and rows["KLBN4"].outstanding == 0.0
    assert rows["BETA3"].income_by_year is None and rows["ALFA3"].total is None
    assert rows["AAAA3"].income_by_year == {"2025": 100500.0}
    assert jobs.annual_publish_gate(spark, folder, floor=6).first().passed
    assert not jobs.annual_publish_gate(spark, folder, floor=7).first().passed
    cov = {(r.ticker, r.reason) for r in jobs.coverage_report(spark, folder).collect()}
    assert cov == {("AAAA5", "no_cnpj"), ("GAMA3", "no_cnpj"), ("SAFI3", "no_cnpj"), ("BETA3", "no_income"),
                   ("DELT3", "no_income"), ("ALFA3", "no_capital"), ("ALFA4", "no_capital"),
                   ("BBBB4", "no_capital"), ("DELT3", "no_capital")}


def test_run_metrics(spark, folder):
    got = {(r.stage, r.metric): r.n for r in jobs.run_metrics(spark, folder).collect()}
    income = {("income", f"{y}_{m}"): 0 for y in range(2021, 2026) for m in ("con_code", "con_description", "ind")}
    assert got == income | {
        ("quotes", "stocks_kept"): 10, ("quotes", "stocks_discarded"): 0, ("quotes", "funds_kept"): 0, ("quotes", "funds_discarded"): 0,
        ("resolution", "listing"): 3, ("resolution", "alias"): 2, ("resolution", "name"): 4, ("capital", "companies"): 3,
        ("income", "2025_con_code"): 2, ("income", "2025_con_description"): 1, ("income", "2025_ind"): 2}


def test_whole_words_option(spark, folder):
    got = {r.ticker: (r.cnpj, r.method) for r in jobs.ticker_company_map(spark, folder, whole_words=True).collect()}
    assert got["SAFI3"] == ("K10", "token_name")
