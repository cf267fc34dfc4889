"""Boundary tests for the business rules, with hand-calculated expected values."""

from datetime import date, timedelta

from regulars.customers import cohorts, habits, lifetime, taste
from regulars.customers.lifetime import ChurnRule
from regulars.operators.profiling import describe_columns
from regulars.orders.features import with_rating_features, with_spend_features
from regulars.settings import DEFAULTS, apply_overrides
from tests.helpers import spark_frame

DAY = date(2020, 8, 31)


def test_spending_level_upper_bounds_are_inclusive(spark):
    expected_levels = {
        -100.01: "under_spender",
        -100.0: "expected_level",
        100.0: "expected_level",
        100.01: "premium_spender",
        500.0: "premium_spender",
        500.01: "vip_spender",
    }
    orders_df = spark_frame(
        spark, sales_amount=[2 * (300 + cost_diff) for cost_diff in expected_levels]
    ).selectExpr("*", "2D AS sales_qty", "300L AS cost", f"DATE '{DAY}' AS order_date")
    actual_df = with_spend_features(orders_df).select("cost_diff", "spending_level")
    assert dict(actual_df.collect()) == expected_levels


def test_rating_level_lower_bounds_are_inclusive(spark):
    expected_levels = {
        "3.4": "low",
        "3.5": "mid",
        "4.1": "mid",
        "4.2": "high",
        "4,2": "unknown",
    }
    ratings_df = spark_frame(spark, rating=list(expected_levels)).selectExpr(
        "*", "'' AS rating_count", "1 AS cost"
    )
    assert (
        dict(
            with_rating_features(ratings_df).select("rating", "rating_level").collect()
        )
        == expected_levels
    )


def test_churn_starts_after_200_inactive_days(spark):
    inactive_days = [0, 200, 300, 201, 300, 400]
    orders_df = spark_frame(
        spark,
        user_id=[None, 1, 1, 2, 2, 3],
        order_date=[DAY - timedelta(days) for days in inactive_days],
    ).selectExpr("*", "1D AS sales_qty", "1D AS sales_amount", "1L AS r_id")
    for label_fn in (lifetime.lifetime_values, habits.labelled_habits):
        actual_df = label_fn(orders_df, ChurnRule()).select("user_id", "churn")
        assert dict(actual_df.collect()) == {1: 0, 2: 1}


def test_cohort_retention_includes_inactive_months(spark):
    order_dates = [
        date(2020, 1, 31),
        date(2020, 1, 1),
        date(2020, 3, 1),
        date(2020, 3, 9),
        date(2020, 2, 2),
    ]
    orders_df = spark_frame(
        spark,
        user_id=[1, 2, 1, 1, 3],
        order_date=order_dates,
        sales_amount=[10.0, 30, 1, 3, 7],
    )
    assert sorted(cohorts.retention_by_cohort(orders_df).collect()) == [
        ("2020-01", 0, 2, 2, 1.0, 40.0, 20.0),
        ("2020-01", 1, 2, 0, 0.0, 0.0, 20.0),
        ("2020-01", 2, 2, 1, 0.5, 4.0, 22.0),
        ("2020-02", 0, 1, 1, 1.0, 7.0, 7.0),
        ("2020-02", 1, 1, 0, 0.0, 0.0, 7.0),
    ]


def test_cuisine_groups_are_configurable(spark):
    groups = apply_overrides(
        DEFAULTS, {"cuisine_groups": {"sweet": ["dessert", "beverages"]}}
    ).cuisine_groups
    users_df = spark_frame(
        spark, user_id=[1, 2], categories=[["asian", "dessert"], ["asian"]]
    )
    preferences_df = taste.with_preferences(users_df, groups)
    assert dict(preferences_df.select("user_id", "prefers_sweet_group").collect()) == {
        1: 1,
        2: 0,
    }


def test_describe_columns_reports_positions_and_types(spark):
    summary_df = describe_columns(
        spark_frame(spark, n=[1, 2, 2], tags=[["a"], [], None])
    )
    assert sorted(summary_df.collect()) == [
        (0, "n", "bigint", False, 3),
        (1, "tags", "array<string>", True, 3),
    ]
