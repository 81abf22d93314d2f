"""Physical-plan checks: no nested-loop or cartesian joins, Python only in the page parse, pruned scans."""

import pytest

from fundlake import jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["ticker_company_map", "name_match_candidates", "prefix_suggestions",
                                  "net_income_by_year", "share_capital", "annual_fundamentals"])
def test_no_nested_loop_joins(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


@pytest.mark.parametrize("name", ["net_income_by_year", "share_capital", "company_currency_scale",
                                  "merged_listings", "feed_names"])
def test_filing_and_feed_jobs_stay_in_the_jvm(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert "Python" not in text and "ArrowEval" not in text


def test_statement_scan_is_pruned(spark, sf001):
    text = jobs.net_income_by_year(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "In(source_file" in text or "source_file IN" in text
    assert "denom_cia" not in text and "st_conta_fixa" not in text


def test_duplicate_lines_are_counted_without_moving_their_texts(spark, sf001):
    text = plan_text(jobs.duplicate_statement_lines(spark, sf001))
    assert text.count("FileScan") == 1 and "Join" not in text
    above_the_first_exchange = text[:text.rindex("Exchange")]
    assert "ds_conta" not in above_the_first_exchange and "denom_cia" not in above_the_first_exchange


@pytest.mark.parametrize("name", ["screener_table_rows", "locale_number_typing"])
def test_pages_move_once_and_their_rows_never(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert text.count("Exchange") == 1 and text.index("MapInArrow") < text.index("Exchange")
    assert "hashpartitioning(page_id" in text and "Sort" not in text
