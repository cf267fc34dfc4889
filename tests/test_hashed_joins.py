"""Tests for hash joins that avoid sorting the fact table. All rows are synthetic."""

import pytest

from regulars.operators import joins
from tests.helpers import NO_BROADCASTS, assert_same_rows, configured


@pytest.fixture
def facts(spark):
    with configured(spark, NO_BROADCASTS):
        yield spark.range(600).selectExpr(
            "id", "if(id % 2 = 0, 7, nullif(id % 61, 1)) AS key"
        )


@pytest.mark.parametrize(("how", "hot"), [("inner", {}), ("left", {7: 3, None: 2})])
def test_numeric_dimension_join_avoids_sort(spark, facts, capsys, how, hot):
    costs_df = spark.range(60).selectExpr("nullif(id % 50, 3) AS key", "id AS cost")
    actual_df = joins.join_dimension(facts, costs_df, "key", "id", how, lambda: hot)
    actual_df.explain()
    assert "Sort" not in capsys.readouterr().out
    assert_same_rows(actual_df, facts.join(costs_df, "key", how))


@pytest.mark.parametrize(("size", "detail"), [(10**9, "id"), (50, "string(id)")])
def test_large_or_string_dimensions_use_spillable_sort_merge_join(
    spark, facts, capsys, size, detail
):
    dimension_df = spark.range(size).selectExpr("id AS key", f"{detail} AS detail")
    joins.join_dimension(facts, dimension_df, "key", "id", hot=dict).explain()
    assert "SortMergeJoin" in capsys.readouterr().out
