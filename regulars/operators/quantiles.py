"""Exact quantiles without sorting the data or moving it to a single partition.

Spark's `percentile` merges all distinct values of a column in one task. This module instead counts
values in order-preserving buckets, which allows partial aggregation. Only buckets that contain a
target position are split further, until each holds a single value. This typically takes two passes,
shared by all series and probabilities.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from regulars.functions.formulas import double, is_finite
from regulars.operators.joins import estimated_bytes
from regulars.sources.local import local_frame

# First-pass buckets: 2048 per factor of e on either side of zero, regardless of the values' scale.
_LOG_BUCKET_SQL = "signum(value) * ceil((ln(abs(value) + 1e-6) + 14) * 2048)"
_SPLITS_PER_PASS = 65536
# Inputs up to this size get one bucket per distinct value on the first pass.
ONE_PASS_BYTES = 512 * 1024


class Quantile(NamedTuple):
    """The two sorted values around position p * (n - 1), and the interpolation fraction."""

    lower: float
    upper: float
    fraction: float

    def interpolate(self, transform: Callable[[float], float] = float) -> float:
        """Return the linearly interpolated quantile, after an optional increasing `transform`."""
        lower = transform(self.lower)
        upper = transform(self.upper)
        return lower + self.fraction * (upper - lower)


def unpivot_series(
    rows: DataFrame, series: Mapping[str, str], weight: str = "1"
) -> DataFrame:
    """Unpivot named numeric expressions into rows of `series`, `value` and `weight`."""
    pairs = ", ".join(f"'{name}', double({expr})" for name, expr in series.items())
    return rows.selectExpr(
        f"stack({len(series)}, {pairs}) AS (series, value)",
        f"bigint({weight}) AS weight",
    )


def exact_quantiles(
    values: DataFrame, probabilities: Sequence[float | Fraction]
) -> dict[str, list[Quantile]]:
    """Compute the quantiles of each series from rows of `series`, `value` and positive `weight`.

    Each value counts `weight` times. Nulls, NaN and infinities are ignored, and a series with no
    finite values is omitted. `values` is scanned once per pass.
    """
    values = values.filter(is_finite("value"))
    band_expr = (
        "value" if estimated_bytes(values) <= ONE_PASS_BYTES else _LOG_BUCKET_SQL
    )
    banded = values.selectExpr("*", f"{band_expr} AS band")
    bucketed = banded.selectExpr(
        "*", "band AS bucket", "0L AS below", "bigint(NULL) AS total"
    )
    resolved: dict[str, list[Row]] = {}
    while True:
        unresolved = []
        for bucket in _collect_quantile_buckets(bucketed, probabilities):
            if bucket.low == bucket.high:
                resolved.setdefault(bucket.series, []).append(bucket)
            else:
                unresolved.append(bucket)
        if not unresolved:
            return {
                series: [_quantile_from_buckets(buckets, p) for p in probabilities]
                for series, buckets in resolved.items()
            }
        bucketed = _split(banded, unresolved)


def _collect_quantile_buckets(
    bucketed: DataFrame, probabilities: Sequence[float | Fraction]
) -> list[Row]:
    """Aggregate buckets and collect those at a target position (a few per series and probability)."""
    probabilities_sql = ", ".join(double(p) for p in probabilities)
    return (
        bucketed.groupBy("series", "band", "below", "total", "bucket")
        .agg(
            F.expr("sum(weight) AS size"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
        )
        .selectExpr(
            "series",
            "band",
            "low",
            "high",
            "size",
            "below + sum(size) OVER (PARTITION BY series, below ORDER BY bucket) - size AS start",
            "coalesce(total, sum(size) OVER (PARTITION BY series, below)) AS total",
        )
        .filter(
            f"exists(array({probabilities_sql}), p -> p * (total - 1) BETWEEN start - 1 AND start + size)"
        )
        .collect()
    )


def _split(banded: DataFrame, buckets: list[Row]) -> DataFrame:
    """Filter to the values in the given buckets and assign them to finer buckets."""
    ranges = local_frame(
        banded.sparkSession,
        [(b.series, b.band, b.low, b.high, b.start, b.total) for b in buckets],
        "series string, band double, low double, high double, below bigint, total bigint",
    )
    # Pre-filter with cheap comparisons so that nearly all rows skip the band logarithm and the join.
    range_filter = " OR ".join(
        f"value >= {double(b.low)} AND value <= {double(b.high)}" for b in buckets
    )
    return (
        banded.filter(range_filter)
        .join(F.broadcast(ranges), ["series", "band"])
        .filter("value BETWEEN low AND high")
        .withColumn(
            "bucket",
            F.expr(f"floor((value - low) / (high - low) * {_SPLITS_PER_PASS})"),
        )
    )


def _quantile_from_buckets(
    buckets: list[Row], probability: float | Fraction
) -> Quantile:
    def value_at(index: int) -> float:
        return next(b.low for b in buckets if b.start <= index < b.start + b.size)

    position = probability * (buckets[0].total - 1)
    lower_index = math.floor(position)
    return Quantile(
        value_at(lower_index),
        value_at(math.ceil(position)),
        float(position - lower_index),
    )
