"""Tests for risk scores by segment, using synthetic users and centroids."""

from regulars.operators.scaling import Scaler
from regulars.plans.analysis import Analysis
from regulars.segments.model import SEGMENT_FEATURES, SegmentModel


def test_vip_filter_does_not_recompute_distances(spark, capsys):
    users_df = spark.range(6).selectExpr(
        "id AS user_id", *(f"id AS {name}" for name in SEGMENT_FEATURES)
    )
    scaler = Scaler(
        dict.fromkeys(SEGMENT_FEATURES, 0.0), dict.fromkeys(SEGMENT_FEATURES, 1.0)
    )
    centroids = [[value] * len(SEGMENT_FEATURES) for value in (0.0, 5.0)]
    analysis = Analysis(spark, "")
    vars(analysis).update(
        paying_users=users_df,
        segment_model=SegmentModel(scaler, centroids, vip_segment=1),
        churn_model=None,
        risk_scores=users_df.select("user_id"),
    )
    vip_df = analysis.segmented_scores.filter("is_vip")
    vip_df.explain()
    assert "array_min" not in capsys.readouterr().out
    assert sorted(row.user_id for row in vip_df.collect()) == [3, 4, 5]
