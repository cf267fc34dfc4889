"""Deduplicate to one row per key, using an ordering column that is unique within the key.

Uses aggregations rather than windows: partial aggregation removes duplicates before the shuffle, so
even a key with billions of duplicates causes no skew. Unused columns are pruned from the scan.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_row(
    df: DataFrame, keys: Sequence[str], order_col: str, **agg_overrides: str
) -> DataFrame:
    """Keep the row with the lowest `order_col` per key; `agg_overrides` sets custom aggregates."""
    return _select_row_per_key(df, keys, order_col, "min", agg_overrides)


def last_row(
    df: DataFrame, keys: Sequence[str], order_col: str, **agg_overrides: str
) -> DataFrame:
    """Keep the row with the highest `order_col` per key; `agg_overrides` sets custom aggregates."""
    return _select_row_per_key(df, keys, order_col, "max", agg_overrides)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    agg_func: str,
    agg_overrides: dict[str, str],
) -> DataFrame:
    default_aggs = {
        name: (
            f"{agg_func}({name})"
            if name == order_col
            else f"{agg_func}_by({name}, {order_col})"
        )
        for name in df.columns
        if name not in keys
    }
    aggregates = [
        F.expr(f"{expr} AS {name}")
        for name, expr in {**default_aggs, **agg_overrides}.items()
    ]
    return df.groupBy(*keys).agg(*aggregates).select(*df.columns)
