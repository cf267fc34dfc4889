"""Tests for physical plan properties that matter at scale but go unnoticed on small datasets."""

import re

import pytest
from regulars.customers.lapses import monthly_trend
from regulars.operators.ranking import with_rank
from regulars.orders.cleaning import filter_clean_orders
from regulars.orders.reports import sales_by_region_and_month
from regulars.settings import DEFAULTS
from regulars.sources import tables
from tests.helpers import NO_BROADCASTS, configured


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_pii_columns_are_pruned_from_scan(analysis, capsys):
    (schema,) = re.findall(r"ReadSchema: .*", get_query_plan(analysis.profiles, capsys))
    assert "occupation" in schema
    assert not re.search("name|email|password", schema)


def test_cleaning_and_outlier_filters_are_pushed_down_to_order_scan(analysis, capsys):
    pushed_filters = " ".join(
        re.findall(
            r"PushedFilters: .*", get_query_plan(analysis.inlier_orders(), capsys)
        )
    )
    assert "GreaterThanOrEqual(sales_amount,0.0)" in pushed_filters
    assert "LessThanOrEqual(sales_qty," in pushed_filters


def test_distinct_orders_shuffle_once_without_exploding_cuisines(analysis, capsys):
    plan = get_query_plan(analysis.distinct_orders(), capsys)
    assert "Generate" not in plan
    assert plan.count("hashpartitioning") == 1


def test_global_aggregates_avoid_cross_joins(analysis, capsys):
    trend_df = monthly_trend(analysis.tables["food_orders"], DEFAULTS.churn_rule)
    for df in (analysis.lifetime_values, analysis.training_set, trend_df):
        assert not re.search(
            "Cartesian|NestedLoop|EvalPython", get_query_plan(df, capsys)
        )


def test_listings_above_broadcast_threshold_use_salted_join(spark, analysis, capsys):
    with configured(spark, NO_BROADCASTS):
        plan = get_query_plan(
            filter_clean_orders(analysis.tables["food_orders"], analysis.listings),
            capsys,
        )
    assert len(re.findall(r"hashpartitioning\(r_id\S*, _salt", plan)) == 2


def test_global_rank_uses_partitioned_window(spark, capsys):
    plan = get_query_plan(with_rank(spark.range(100), ["id"]), capsys)
    assert re.search(r"windowspecdefinition\(_slice\S*, id\S* ASC", plan)


def test_subtotals_expand_preaggregated_rows(analysis, capsys):
    plan = get_query_plan(sales_by_region_and_month(analysis.clean_orders), capsys)
    operators = re.findall(r"^\(\d+\) (Expand|HashAggregate)", plan, re.MULTILINE)
    assert operators.count("Expand") == 1 and operators.index("Expand") == 2


def test_distinct_orders_shuffle_key_excludes_listing_text_columns(analysis, capsys):
    (partitioning,) = re.findall(
        r"hashpartitioning.*", get_query_plan(analysis.distinct_orders("city"), capsys)
    )
    assert "city" not in partitioning
