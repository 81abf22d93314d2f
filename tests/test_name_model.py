"""The learned name score ranks the listed company first for held-out tickers."""

from fundlake import jobs
from fundlake.operators import name_model as NM
from fundlake.plans.annual import AnnualPlan


def test_held_out_accuracy(spark, sf001):
    plan = AnnualPlan(spark, sf001, staging=False)
    listed = plan.universe.join(plan.merged_listings.select("ticker", "cnpj"), "ticker")
    pairs = NM.training_pairs(NM.std_names(listed), plan.registry)
    train, test = NM.split_by_ticker(pairs, test_share=30)
    assert test.count() > 0 and train.count() > 0
    assembler, model = NM.fit(train)
    assert NM.held_out_accuracy(assembler, model, test) >= 0.8


def test_scores_rank_every_candidate(spark, sf001):
    out = jobs.name_match_model(spark, sf001).collect()
    by_ticker = {}
    for r in out:
        assert 0.0 <= r.score <= 1.0
        by_ticker.setdefault(r.ticker, []).append(r)
    for rows in by_ticker.values():
        ranks = sorted(r.rank for r in rows)
        assert ranks == list(range(1, len(rows) + 1))
        best = min(rows, key=lambda r: r.rank)
        assert best.score == max(r.score for r in rows)


def test_every_candidate_of_the_word_rule_is_scored(spark):
    # Company names made up for the test; BETA and GAMA are more frequent than ALFA.
    names = ["ALFA LOGISTICA", "BETA ENERGIA", "GAMA ENERGIA", "BETA", "GAMA"]
    registry = spark.createDataFrame([(i, str(i), n, "") for i, n in enumerate(names)],
                                     "row_no long, cnpj string, legal_name string, trade_name string")
    wanted = spark.createDataFrame([("ABGE3", "ALFA BETA GAMA ENERGIA")], "ticker string, std_name string")
    assert {r.legal_name for r in NM.candidate_pairs(wanted, registry).collect()} == set(names)


def test_candidates_are_ranked_without_anything_to_learn_from(spark):
    # Company names made up for the test.
    registry = spark.createDataFrame([(1, "1", "BETA ENERGIA", ""), (2, "2", "ALFA BETA", "")],
                                     "row_no long, cnpj string, legal_name string, trade_name string")
    named = spark.createDataFrame([("ABET3", "ALFA BETA")], "ticker string, std_name string")
    listed = spark.createDataFrame([], "ticker string, std_name string, cnpj string")
    ranked = NM.score(*NM.fit(NM.training_pairs(listed, registry)), NM.candidate_pairs(named, registry)).collect()
    assert [(r.row_no, r.score) for r in sorted(ranked, key=lambda r: r.rank)][0] == (2, None)


def test_a_registry_row_without_company_id_is_no_match(spark):
    # Company names made up for the test.
    registry = spark.createDataFrame([(1, "1", "BETA ENERGIA", ""), (2, None, "BETA LOGISTICA", "")],
                                     "row_no long, cnpj string, legal_name string, trade_name string")
    listed = spark.createDataFrame([("BETA3", "BETA", "1")], "ticker string, std_name string, cnpj string")
    assert {r.row_no: r.label for r in NM.training_pairs(listed, registry).collect()} == {1: 1.0, 2: 0.0}
