"""Tests that reports on the test split avoid unnecessary computation."""

from unittest import mock

from regulars.churn.stack import ChurnModel
from regulars.plans.analysis import Analysis
from tests.helpers import to_pandas


def test_scoring_only_test_split_matches_full_scoring(spark, analysis):
    expected = to_pandas(analysis.risk_scores.where("split = 'test'"), "user_id")
    uncached_analysis = Analysis(spark, analysis.tables.folder)
    model_spy = mock.Mock(ChurnModel, wraps=analysis.churn_model)
    vars(uncached_analysis).update(
        split_customers=analysis.split_customers, churn_model=model_spy
    )
    assert to_pandas(uncached_analysis.test_scores, "user_id").equals(expected)
    assert model_spy.score.call_args.args[0].count() == len(expected)


def test_complete_listings_title_case_city_only_once(analysis, capsys):
    analysis.standard_listings.where("complete").explain()
    assert capsys.readouterr().out.count("regexp_extract_all") == 1
