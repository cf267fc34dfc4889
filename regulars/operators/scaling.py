"""Feature scaling with statistics that are fitted once and applied as SQL expressions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.functions.formulas import double
from regulars.operators.quantiles import unpivot_series, exact_quantiles


@dataclass(frozen=True)
class Scaler:
    """Scales each feature x to (x - centre) / scale, first applying log1p to those in `logged`.

    A feature with no values at fit time has no centre and scales to null.
    """

    centres: dict[str, float | None]
    scales: dict[str, float]
    logged: list[str] = field(default_factory=list)

    def formula(self, feature: str) -> str:
        """Return the SQL expression for one scaled feature."""
        centre = self.centres[feature]
        if centre is None:
            return "double(NULL)"
        value = scaler_input_sql(feature, self.logged)
        return f"(({value} - {double(centre)}) / {double(self.scales[feature])})"

    def rounded(self) -> "Scaler":
        """Return a copy rounded to seven significant digits, removing summation-order noise."""

        def round_values(values: dict[str, Any]) -> dict[str, Any]:
            return {
                name: value and float(f"{value:.7g}") for name, value in values.items()
            }

        return Scaler(
            round_values(self.centres), round_values(self.scales), self.logged
        )

    def transform(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Select `keep_cols`, followed by the scaled features under their original names."""
        return df.selectExpr(
            *keep_cols, *(f"{self.formula(name)} AS {name}" for name in self.centres)
        )


def scaler_input_sql(feature: str, log_features: Sequence[str]) -> str:
    """Return SQL for a scaler's input; for log features, values at or below -1 become null."""
    return f"log1p({feature})" if feature in log_features else f"double({feature})"


def fit_robust_scaler(df: DataFrame, features: Sequence[str]) -> Scaler:
    """Centre on the exact median and divide by the exact interquartile range, or by 1 if it is 0."""
    quartiles_by_feature = exact_quantiles(
        unpivot_series(df, {name: name for name in features}), (0.25, 0.5, 0.75)
    )
    centres = dict.fromkeys(features)
    scales = dict.fromkeys(features, 1.0)
    for name, quartiles in quartiles_by_feature.items():
        q1, centres[name], q3 = (quartile.interpolate() for quartile in quartiles)
        scales[name] = (q3 - q1) or 1.0
    return Scaler(centres, scales)


def fit_standard_scaler(
    df: DataFrame, features: Sequence[str], log_features: Sequence[str] = ()
) -> Scaler:
    """Centre on the mean and divide by the population standard deviation, or by 1 if constant."""
    return _standard_scaler(
        df.selectExpr(*_moments(features, log_features)).first(), features, log_features
    )


def fit_standard_scalers(
    df: DataFrame,
    by: str,
    features: Sequence[str],
    log_features: Sequence[str] = (),
    held_out: Sequence[Any] | None = None,
) -> dict[Any, Scaler]:
    """Fit one standard scaler per value of the low-cardinality column `by`, in a single pass.

    If `held_out` is given, instead fit one scaler per held-out value on all other non-null groups.
    """
    groups = (
        df.groupBy(by).agg(*map(F.expr, _moments(features, log_features))).collect()
    )
    if held_out is None:
        return {
            group[by]: _standard_scaler(group, features, log_features)
            for group in groups
        }

    def pool_excluding(value: Any) -> dict[str, list]:
        other_groups = [group for group in groups if group[by] not in (value, None)]
        return {
            name: _pool_moments([group[name] for group in other_groups])
            for name in features
        }

    return {
        value: _standard_scaler(pool_excluding(value), features, log_features)
        for value in held_out
    }


def _moments(features: Sequence[str], log_features: Sequence[str]) -> list[str]:
    template = "array(count({0}), avg({0}), stddev_pop({0}), min({0}), max({0})) AS {1}"
    return [
        template.format(scaler_input_sql(name, log_features), name) for name in features
    ]


def _pool_moments(group_moments: list[list]) -> list:
    """Combine one feature's per-group `_moments` into pooled statistics."""
    non_empty = sorted(moments for moments in group_moments if moments[0])
    if not non_empty:
        return [0, None, None, None, None]
    counts, means, stddevs, minimums, maximums = zip(*non_empty)
    total = sum(counts)
    mean = sum(count * group_mean for count, group_mean in zip(counts, means)) / total
    rms_deviations = (
        math.hypot(stddev, group_mean - mean)
        for stddev, group_mean in zip(stddevs, means)
    )
    weighted_deviations = (
        math.sqrt(count / total) * rms for count, rms in zip(counts, rms_deviations)
    )
    return [total, mean, math.hypot(*weighted_deviations), min(minimums), max(maximums)]


def _standard_scaler(
    moments: Any, features: Sequence[str], log_features: Sequence[str]
) -> Scaler:
    centres, scales = {}, {}
    for name in features:
        _, mean, stddev, minimum, maximum = moments[name]
        # Detect constant features by min and max; the mean of equal values can have rounding error.
        centres[name], scales[name] = (
            (minimum, 1.0) if minimum == maximum else (mean, stddev or 1.0)
        )
    return Scaler(centres, scales, list(log_features))
