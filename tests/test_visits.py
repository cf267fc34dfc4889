"""Tests for order deduplication before per-user aggregation, using synthetic orders."""

import pytest

from regulars.orders.cleaning import deduplicate_visits
from regulars.plans.analysis import Analysis
from tests.helpers import NO_BROADCASTS, configured


@pytest.fixture(scope="module")
def orders(spark):
    return spark.range(6000).selectExpr(
        "id AS order_no",
        "date_from_unix_date(nullif(int(id % 3), 0)) AS order_date",
        "if(id % 2 = 0, 7, nullif(id % 401, 0)) AS user_id",
        "nullif(id div 7 % 3, 0) AS r_id",
        "double(id % 5) AS sales_qty",
        "double(id) AS sales_amount",
    )


@pytest.mark.parametrize("busy", [{}, {7: 2}, {None: 2}, {7: 2, None: 2}])
def test_keeps_earliest_order_per_visit_regardless_of_hot_keys(orders, busy):
    earliest_by_visit = {}
    for order in sorted(orders.collect(), key=lambda order: order.order_no):
        earliest_by_visit.setdefault(
            (order.user_id, order.r_id, order.order_date), order
        )
    actual_df = deduplicate_visits(orders.union(orders), lambda: busy).orderBy(
        "order_no"
    )
    assert actual_df.collect() == list(earliest_by_visit.values())


def test_user_with_half_of_orders_is_detected_as_hot_key(spark, orders):
    with configured(spark, NO_BROADCASTS):
        assert list(Analysis(spark, "", food_orders=orders).busy_users()) == [7]


def test_deduplication_and_user_aggregation_share_one_shuffle(analysis, capsys):
    analysis.distinct_orders().groupBy("user_id").sum("sales_amount").explain()
    assert capsys.readouterr().out.count("hashpartitioning") == 1
