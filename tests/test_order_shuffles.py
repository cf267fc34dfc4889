"""Tests for column pruning before shuffles and subtotal aggregations in order queries."""

import re

from regulars.orders.reports import sales_by_region_and_month
from regulars.plans.analysis import Analysis
from tests.helpers import NO_BROADCASTS, configured


def get_operator_input_columns(operator_name, df, capsys):
    """Return the set of input column names for each matching operator in the physical plan."""
    df.explain("formatted")
    inputs = re.findall(
        rf"^\(\d+\) {operator_name}\nInput .*", capsys.readouterr().out, re.MULTILINE
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def test_subtotals_keep_no_state_per_buyer_or_restaurant(analysis, capsys):
    (expand_columns,) = get_operator_input_columns(
        "Expand", sales_by_region_and_month(analysis.clean_orders), capsys
    )
    assert "party" not in expand_columns


def test_habits_query_shuffles_three_order_columns_once(analysis, capsys):
    assert get_operator_input_columns("Exchange", analysis.habits, capsys) == [
        {"user_id", "r_id", "order_date"}
    ]


def test_order_shuffles_exclude_listing_text_columns(spark, dirty_dir, capsys):
    with configured(spark, NO_BROADCASTS):
        shuffle_inputs = get_operator_input_columns(
            "Exchange", Analysis(spark, dirty_dir).distinct_orders("city"), capsys
        )
    assert shuffle_inputs and not any(
        {"user_id", "city"} <= columns for columns in shuffle_inputs
    )
