"""Golden rows of the publish gate, the header binding and the return tables, on rows that the tests make up."""

import datetime as dt

from fundlake.operators import analytics as AN
from fundlake.plans import daily
from fundlake.sources.archives import member_column_binding
from landed import member

A, B, C = (dt.date(2026, 1, k) for k in (5, 6, 9))


def test_publish_gate_counts_tickers_and_reports_empty_captures(spark):
    meta = spark.createDataFrame([(A,), (A,), (B,)], "capture_date date")
    quotes = lambda *rows: spark.createDataFrame(rows, "capture_date date, ticker string")
    found = daily.quote_publish_gate(meta, quotes((A, "X"), (A, "X"), (A, "Y")), quotes((A, "Z"), (B, "Z")), stock_floor=2, fund_floor=2)
    assert sorted(map(tuple, found.collect())) == [
        (A, "acoes", 2, 2, True), (A, "fiis", 1, 2, False), (B, "acoes", 0, 2, False), (B, "fiis", 1, 2, False)]


def test_binding_takes_the_first_fitting_header_and_marks_unusable_files(spark):
    capital = "dfp_cia_aberta_{}.zip", 1, "dfp_composicao_capital_{}.csv"
    members = [
        member(capital[0].format(2025), 1, capital[2].format(2025), " CNPJ_CIA ;VERSAO;QT_AÇÃO_TOTAL_TESOURO;QT_AÇÃO_TOTAL_CAP;QT_ACAO_TOTAL_2"),
        member(capital[0].format(2024), 1, capital[2].format(2024), "CNPJ_CIA;QT_ACAO_ORDIN_CAP;QT_ACAO_PREF_CAP"),
        member(capital[0].format(2023), 1, capital[2].format(2023), "CNPJ_CIA;QT_ACAO_ORDIN_CAP"),
        member("fca_cia_aberta_2025.zip", 1, "fca_valor_mobiliario_2025.csv", "CNPJ_Companhia;Ticker"),
        member(None, 1, "cad_cia_aberta.csv", "CNPJ_CIA;DENOM_SOCIAL"),
    ]
    rows = member_column_binding(spark.createDataFrame(members, "source_file string, archive string, member_no int, member string, header string")).collect()
    found = {}
    for r in rows:
        found.setdefault(r.source_file.rpartition("_")[2] if r.role == "capital" else r.role, {})[r.logical] = (r.header, r.usable)
    assert found == {
        "2025.csv": {"cnpj": ("cnpj_cia", True), "version": ("versao", True), "total": ("qt_acao_total_cap", True),
                     "treasury": ("qt_acao_total_tesouro", True), "ordinary": (None, True), "preferred": (None, True)},
        "2024.csv": {"cnpj": ("cnpj_cia", True), "version": (None, True), "total": (None, True), "treasury": (None, True),
                     "ordinary": ("qt_acao_ordin_cap", True), "preferred": ("qt_acao_pref_cap", True)},
        "2023.csv": {"cnpj": ("cnpj_cia", False), "version": (None, False), "total": (None, False), "treasury": (None, False),
                     "ordinary": ("qt_acao_ordin_cap", False), "preferred": (None, False)},
        "listing": {"cnpj": ("cnpj_companhia", False), "ticker": (None, False)},
        "registry": {"cnpj": ("cnpj_cia", True), "legal_name": ("denom_social", True), "trade_name": (None, True)},
    }


def test_returns_and_summaries_per_capture(spark):
    rows = [(A, "acoes", "X", 10.0), (C, "acoes", "X", 15.0), (B, "acoes", "X", 5.0), (A, "fiis", "X", 1.0), (A, "acoes", "Y", 1.0)]
    history = spark.createDataFrame(rows, "capture_date date, kind string, ticker string, price double")
    assert sorted(map(tuple, AN.price_returns(history).collect())) == [("acoes", "X", B, A, 10.0, -0.5), ("acoes", "X", C, B, 5.0, 2.0)]
    funds = spark.createDataFrame([(A, " Lajes ", 0.1, 1.0), (A, "Lajes", 0.3, None), (A, None, None, 2.0), (A, "", 0.5, 4.0)],
                                  "capture_date date, segment string, dividend_yield double, pb double")
    assert sorted(map(tuple, AN.fund_segment_summary(funds).collect())) == [(A, "", 2, 0.5, 3.0), (A, "Lajes", 2, 0.2, 1.0)]
    yields = spark.createDataFrame([(A, "k", f"T{k:02}", float(k // 2)) for k in range(14)] + [(A, "k", "NULL", None)],
                                   "capture_date date, kind string, ticker string, dividend_yield double")
    top = AN.top_k(yields, ["capture_date", "kind"], "dividend_yield").orderBy("rank").collect()
    assert [(r.rank, r.ticker) for r in top[:3]] == [(1, "T12"), (2, "T13"), (3, "T10")] and len(top) == 10
