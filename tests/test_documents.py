"""Published documents round-trip: export, parse back, compare with the tables they came from."""

import json

from pyspark.sql import functions as F

from fundlake.plans import daily as D
from fundlake.plans.annual import AnnualPlan, snapshot_document, snapshot_rows
from fundlake.sources.snapshots import quotes_document_rows, readable_snapshot, snapshot_universe


def test_quotes_document_round_trip(spark, sf001):
    plan = AnnualPlan(spark, sf001, staging=False)
    day = plan.stock_quotes.agg(F.max("capture_date")).first()[0]
    passed = spark.createDataFrame([(day,)], "capture_date date")
    rows = D.export_rows(plan.stock_quotes, plan.fund_quotes, passed)
    docs = D.snapshot_documents(rows, "2026-04-30T21:00:00+00:00")
    text = docs.first().value
    doc = json.loads(text)
    assert set(doc) == {"atualizado_em", "acoes", "fiis"}
    first_fund = next(iter(doc["fiis"].values()))
    assert "pl" not in first_fund and first_fund["lpa"] is None  # nulls are written, not omitted
    back = quotes_document_rows(docs.select("value"))
    want = rows.drop("capture_date")
    cols = [c for c in want.columns]
    assert sorted(map(tuple, back.select(*cols).collect()), key=repr) == \
        sorted(map(tuple, want.select(*[F.col(c) for c in cols]).collect()), key=repr)
    universe = snapshot_universe(docs.select("value"))
    assert {r.ticker for r in universe.collect()} == {r.ticker for r in plan.stock_quotes.where(
        F.col("capture_date") == day).collect()}
    assert readable_snapshot(docs.select("value"))
    assert not readable_snapshot(spark.createDataFrame([('{"acoes": ',)], "value string"))


def test_annual_document_omits_missing_facts(spark, sf001):
    plan = AnnualPlan(spark, sf001, staging=False)
    rows = snapshot_rows(plan.fundamentals)
    doc = json.loads(snapshot_document(rows, "2026-05-01T06:00:00+00:00", "label").first().value)
    assert doc["fonte"] == "label" and set(doc["unidades"]) == {"lucroLiquidoAnos", "acoesTotal", "acoesTesouraria",
                                                                  "acoesExTesouraria"}
    by_ticker = {r.ticker: r for r in rows.collect()}
    assert set(doc["dados"]) == set(by_ticker)
    for ticker, entry in doc["dados"].items():
        r = by_ticker[ticker]
        assert ("acoesTotal" in entry) == (r.acoesTotal is not None)
        assert ("lucroLiquidoAnos" in entry) == (r.lucroLiquidoAnos is not None)
