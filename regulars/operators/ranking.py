"""Ranks and running totals for data too large to sort in a single task.

A window over a whole table, or over one skewed group, runs in a single task. This module splits the
sort order into contiguous slices and computes their cumulative sums in parallel. Each slice is then
offset by the totals of the preceding slices, looked up in a table with one row per slice.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regulars.sources.scratch import materialise

_HASH_SLICE_BITS = 12


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    sum_exprs: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add cumulative sums within each `by` group, ordered by `order_by`, which must have no ties.

    Each entry in `sum_exprs` adds a column that sums its integer expression up to and including the
    current row, and `<name>_overall` with the group total. `by` must have low cardinality.
    """
    # Range boundaries are sampled, so materialise the slices to keep both reads consistent.
    sliced = df.repartitionByRange(*by, *order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    return _add_cumulative_sums(materialise(sliced, "slices"), order_by, sum_exprs, by)


def with_rank(
    df: DataFrame,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    kind: str = "int",
) -> DataFrame:
    """Add a one-based `rank` within each `by` group, ordered by `order_by`."""
    ranked = running_totals(df, order_by, {"rank": "1"}, by)
    return ranked.selectExpr(*df.columns, f"CAST(rank AS {kind}) AS rank")


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first `n` rows ordered by `order_by`, with their `rank`."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )


def with_random_position(
    df: DataFrame, key: str, by: Sequence[str], seed: int
) -> DataFrame:
    """Add a zero-based pseudo-random `position` within each `by` group, and the `group_size`.

    Rows are ordered by a hash of key, group and seed, so the result is independent of partitioning.
    `by` must have low cardinality. `df` is scanned twice.
    """
    hash_expr = f"xxhash64({', '.join([key, *by])}, {seed})"
    sliced = df.selectExpr(
        "*",
        f"{hash_expr} AS _draw",
        f"shiftright({hash_expr}, {64 - _HASH_SLICE_BITS}) AS _slice",
    )
    return _add_cumulative_sums(sliced, ["_draw", key], {"_seen": "1"}, by).selectExpr(
        *df.columns, "_seen - 1 AS position", "_seen_overall AS group_size"
    )


def _add_cumulative_sums(
    sliced: DataFrame,
    order_by: Sequence[Column | str],
    sum_exprs: Mapping[str, str],
    by: Sequence[str],
) -> DataFrame:
    slice_key = [*by, "_slice"]
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    offsets = (
        sliced.groupBy(*slice_key)
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items()))
        .selectExpr(
            *slice_key,
            *(
                f"sum({name}) OVER ({partition_clause} ORDER BY _slice) - {name} AS _{name}"
                for name in sum_exprs
            ),
            *(
                f"sum({name}) OVER ({partition_clause}) AS {name}_overall"
                for name in sum_exprs
            ),
        )
    )
    running_window = (
        Window.partitionBy(*slice_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    slice_sums = {
        name: F.sum(F.expr(expr)).over(running_window)
        for name, expr in sum_exprs.items()
    }
    return (
        sliced.withColumns(slice_sums)
        .join(F.broadcast(offsets), slice_key)
        .withColumns({name: F.expr(f"{name} + _{name}") for name in sum_exprs})
        .drop("_slice", *(f"_{name}" for name in sum_exprs))
    )
