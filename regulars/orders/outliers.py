"""Outlier detection using IQR fences on log-transformed quantity, amount and cost.

Each order is weighted by `entry_count`, the number of cuisine entries of its restaurant.
"""

import math
import sys
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.functions.formulas import double
from regulars.operators.quantiles import unpivot_series, exact_quantiles
from regulars.sources.local import local_frame

MEASURES = ("sales_qty", "sales_amount", "cost")
# Values this close to a fence count as inliers, to absorb floating-point error.
_FENCE_TOLERANCE = 1e-9
# The relative rank error of approximate quartiles is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


class Fence(NamedTuple):
    """The quartiles of ln(1 + x) and the bounds derived from them."""

    q1: float
    q3: float
    lower_bound: float
    upper_bound: float

    @classmethod
    def around(cls, q1: float, q3: float, factor: float) -> "Fence":
        """Create a fence with bounds `factor` * IQR below `q1` and above `q3`."""
        return cls(q1, q3, q1 - factor * (q3 - q1), q3 + factor * (q3 - q1))


def unpivot_measures(orders: DataFrame) -> DataFrame:
    """Unpivot the three measures into rows of `series`, `value` and `weight`."""
    return unpivot_series(
        orders, {name: name for name in MEASURES}, weight="entry_count"
    )


def count_measure_values(orders: DataFrame) -> DataFrame:
    """Like `unpivot_measures`, but one row per distinct value. Prices repeat, so this is small."""
    measures = orders.selectExpr(
        *(f"double({m}) AS {m}" for m in MEASURES), "entry_count"
    )
    series = F.coalesce(*(F.when(F.grouping(name) == 0, name) for name in MEASURES))
    return (
        measures.groupingSets([[name] for name in MEASURES], *MEASURES)
        .agg(series.alias("series"), F.expr("sum(bigint(entry_count)) AS weight"))
        .select("series", F.coalesce(*MEASURES).alias("value"), "weight")
    )


def exact_fences(value_counts: DataFrame, factor: float) -> dict[str, Fence]:
    """Compute fences from exact quartiles. Measures with no value above -1 are omitted."""
    quartiles = exact_quantiles(value_counts.filter("value > -1"), (0.25, 0.75))
    return {
        measure: Fence.around(
            q1.interpolate(math.log1p), q3.interpolate(math.log1p), factor
        )
        for measure, (q1, q3) in quartiles.items()
    }


def estimated_fences(orders: DataFrame, factor: float) -> dict[str, Fence]:
    """Estimate fences from quantile sketches in a single pass, without shuffling the values."""
    entries = orders.selectExpr(*MEASURES, "explode(sequence(1, entry_count))")
    quartile_exprs = [
        f"percentile_approx({name}, array(0.25D, 0.75D), {SKETCH_ACCURACY})"
        f" FILTER (WHERE {name} > -1)"
        for name in MEASURES
    ]
    return {
        name: Fence.around(*map(math.log1p, quartiles), factor)
        for name, quartiles in zip(
            MEASURES, entries.selectExpr(*quartile_exprs).first()
        )
        if quartiles
    }


def is_inlier(fences: dict[str, Fence]) -> str:
    """Return a SQL predicate that is true when all three measures lie within their fences."""
    return " AND ".join(
        _within_fence_sql(measure, fences.get(measure)) for measure in MEASURES
    )


def removal_counts(orders: DataFrame, fences: dict[str, Fence]) -> dict[str, int]:
    """Count rows before, removed by and after outlier filtering, weighted by `entry_count`."""
    inlier_weight = f"if({is_inlier(fences)}, entry_count, 0)"
    before, after = orders.selectExpr(
        "nvl(sum(entry_count), 0)", f"nvl(sum({inlier_weight}), 0)"
    ).first()
    return {"rows_before": before, "rows_removed": before - after, "rows_after": after}


def fence_report(values: DataFrame, fences: dict[str, Fence]) -> DataFrame:
    """Report each measure's fence with its exact weighted row and outlier counts."""
    when_clauses = " ".join(
        f"WHEN '{m}' THEN {_within_fence_sql('value', fences.get(m))}" for m in MEASURES
    )
    counts = values.groupBy(F.col("series").alias("measure")).agg(
        F.expr("sum(weight) AS row_count"),
        F.expr(f"sum(if(CASE series {when_clauses} END, 0, weight)) AS outliers"),
    )
    bounds = local_frame(
        values.sparkSession,
        [(name, *fences.get(name, [None] * len(Fence._fields))) for name in MEASURES],
        "measure string, q1 double, q3 double, lower_bound double, upper_bound double",
    )
    return bounds.join(F.broadcast(counts), "measure", "left").selectExpr(
        "measure",
        "coalesce(row_count, 0) AS row_count",
        *Fence._fields,
        "coalesce(outliers, 0) AS outliers",
    )


def _within_fence_sql(column: str, fence: Fence | None) -> str:
    """Build the fence predicate on the original scale, allowing pushdown to the Parquet scan."""
    if fence is None:
        return "false"
    low = max(math.expm1(fence.lower_bound - _FENCE_TOLERANCE), math.nextafter(-1, 0))
    high = math.expm1(
        min(fence.upper_bound + _FENCE_TOLERANCE, math.log(sys.float_info.max))
    )
    return f"({column} BETWEEN {double(low)} AND {double(high)})"
