"""Tests for model and risk reports against hand-calculated values for a few scored customers."""

import numpy as np
import pytest

from regulars.churn import risk
from regulars.customers.profiles import get_email_addresses
from regulars.operators.scaling import Scaler
from regulars.segments.model import SegmentModel
from tests.helpers import to_pandas, spark_frame


@pytest.fixture(scope="module")
def scores(spark):
    df = spark_frame(
        spark,
        user_id=[1, 2, 3, 4, 5, 6],
        churn=[1, 0, 1, 1, 0, 0],
        predicted_prob=[0.9, 0.8, 0.8, 0.35, 0.3, 0.1],
        segment=[2, 2, 2, 0, 2, 0],
        total_sales_amount=[10.0, 100.0, 100.0, 40.0, 900.0, 20.0],
    )
    return df.selectExpr(
        "*",
        "'test' AS split",
        "0.5D AS net_prob",
        "1 - predicted_prob AS tree_prob",
        "int(predicted_prob > 0.5) AS predicted",
        "if(predicted_prob > 0.7, 'high', 'low') AS risk_level",
        "segment = 2 AS is_vip",
        *(
            f"{n} * user_id AS {name}"
            for n, name in enumerate(risk.PROFILED_FEATURES[1:])
        ),
    )


def test_risk_shares_include_empty_combinations(scores):
    model = SegmentModel(Scaler({}, {}), [[0.0], [1.0], [2.0]], vip_segment=2)
    actual = to_pandas(risk.shares_by_segment(scores, model), "segment", "risk_level")
    assert actual.share[2].to_dict() == {"high": 0.75, "low": 0.25, "mid": 0}
    assert actual.share[1].isna().all()
    assert actual.is_vip.tolist() == [False] * 6 + [True] * 3
    assert set(actual.test_users) == {6}


def test_behaviour_is_normalised_within_each_risk_level(scores):
    actual = to_pandas(risk.behaviour_by_level(scores), "risk_level", "feature")
    assert len(actual) == 14
    assert actual.loc["high", "total_sales_amount"].tolist() == [3, 3, 70, 1]
    assert np.allclose(actual.loc["low", "revisit_count"], [1, 3, 15, 15 / 320])


def test_label_distribution_by_risk_level(scores):
    actual = to_pandas(risk.labels_by_level(scores), "risk_level")
    assert np.allclose(actual.loc["high"], [1, 2, 100 / 3, 200 / 3, 6, 3])
    assert np.allclose(actual.loc["mid"], [0, 0, np.nan, np.nan, 6, 3], equal_nan=True)


def test_histogram_range_is_computed_per_cohort(scores):
    actual = to_pandas(risk.probability_histogram(scores), "cohort", "bin")
    assert len(actual) == 200
    assert actual.bin_start[:, 0].to_dict() == {"all": 0.1, "vip": 0.3}
    assert actual.user_count["vip"][lambda counts: counts > 0].to_dict() == {
        0: 1,
        83: 2,
        99: 1,
    }


def test_mailing_list(spark, scores):
    # These email addresses are synthetic.
    accounts_df = spark_frame(
        spark,
        row_no=[1, 2, 3, 4, 5],
        user_id=[1, 2, 2, 3, 5],
        email=[
            " A@example.org ",
            "broken",
            "b@example.org",
            "c@example.org",
            "e@example.org",
        ],
    )
    actual = to_pandas(
        risk.build_mailing_list(scores, get_email_addresses(accounts_df)), "rank"
    )
    assert actual[
        ["user_id", "email", "sales_at_risk", "send"]
    ].to_numpy().tolist() == [
        [5, "e@example.org", 270, False],
        [2, None, 80, False],
        [3, "c@example.org", 80, True],
        [1, "A@example.org", 9, True],
    ]
