"""Tests for the value counts used to compute outlier bounds, using synthetic orders."""

from regulars.orders.outliers import count_measure_values
from tests.helpers import spark_frame


def test_counts_values_per_measure_without_string_grouping_key(spark, capsys):
    orders_df = spark_frame(
        spark,
        sales_qty=[2.0, 2.0, None],
        sales_amount=[2.0, None, 5.0],
        cost=[5, 5, 5],
        entry_count=[1, 2, 4],
    )
    value_counts_df = count_measure_values(orders_df)
    value_counts_df.explain()
    assert "keys=[series" not in capsys.readouterr().out
    assert {
        (series, value): weight for series, value, weight in value_counts_df.collect()
    } == {
        ("sales_qty", 2.0): 3,
        ("sales_qty", None): 4,
        ("sales_amount", 2.0): 1,
        ("sales_amount", None): 2,
        ("sales_amount", 5.0): 4,
        ("cost", 5.0): 7,
    }
