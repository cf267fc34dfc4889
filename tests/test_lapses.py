"""Tests for churn over time under non-default rules, checked against a plain Python reference."""

import random
from datetime import date, timedelta

import pytest

from regulars.customers import lapses, lifetime
from regulars.customers.lifetime import ChurnRule
from tests.helpers import spark_frame

RULES = [ChurnRule(0, 3), ChurnRule(10, 20), ChurnRule(40, 50)]


@pytest.fixture(scope="module")
def days_by_user():
    rng = random.Random(5)
    start_date = date(2019, 11, 20)
    return {
        user: sorted(
            start_date + timedelta(rng.randrange(400)) for _ in range(rng.randint(1, 9))
        )
        for user in range(150)
    }


@pytest.fixture(scope="module")
def orders(spark, days_by_user):
    user_ids, order_dates = zip(
        *((user, day) for user, days in days_by_user.items() for day in days)
    )
    orders_df = spark_frame(spark, user_id=user_ids, order_date=order_dates)
    return orders_df.selectExpr("*", "1D AS sales_qty", "1D AS sales_amount")


def expected_churn_as_of(as_of, days_by_user, rule):
    order_history = {
        user: [day for day in days if day <= as_of]
        for user, days in days_by_user.items()
    }
    inactive_days = {
        user: (as_of - days[-1]).days
        for user, days in order_history.items()
        if len(days) >= 2
    }
    return len(inactive_days), {
        user for user, days in inactive_days.items() if days > rule.silence_days
    }


@pytest.mark.parametrize("rule", RULES)
def test_monthly_trend(orders, days_by_user, rule):
    trend = sorted(lapses.monthly_trend(orders, rule).collect())
    prev_churned = set()
    assert len(trend) == 14
    for row in trend:
        user_count, churned = expected_churn_as_of(row.as_of, days_by_user, rule)
        assert (row.user_count, row.churned) == (user_count, len(churned))
        assert (row.newly_churned, row.returned) == (
            len(churned - prev_churned),
            len(prev_churned - churned),
        )
        prev_churned = churned
    churned_rows = lifetime.lifetime_values(orders, rule).filter("churn = 1").collect()
    assert {row.user_id for row in churned_rows} == prev_churned


@pytest.mark.parametrize("rule", RULES)
def test_lapses(orders, days_by_user, rule):
    latest_order_date = max(days[-1] for days in days_by_user.values())
    expected = [
        (
            user,
            order_date,
            order_date + timedelta(rule.silence_days + 1),
            next_order_date,
        )
        for user, days in days_by_user.items()
        for order_date, next_order_date in zip(days[1:], [*days[2:], None])
        if ((next_order_date or latest_order_date) - order_date).days
        > rule.silence_days
    ]
    activity_periods_df = lapses.merge_activity_periods(
        lapses.build_partial_activity_periods(orders, rule), rule
    )
    actual_df = lapses.filter_started_lapses(
        lapses.with_lapses(activity_periods_df, rule)
    )
    assert sorted(actual_df.collect()) == expected
