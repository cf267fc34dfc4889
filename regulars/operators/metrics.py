"""Binary classification metrics, computed as aggregations over labelled rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.functions.formulas import ratio_or_zero
from regulars.operators.ranking import running_totals

# Metrics over the columns of `confusion_counts`; each is 0 where it is undefined.
ACCURACY = ratio_or_zero("tp + tn", "tp + fp + fn + tn")
PRECISION = ratio_or_zero("tp", "tp + fp")
RECALL = ratio_or_zero("tp", "tp + fn")
F1 = ratio_or_zero("2 * tp", "2 * tp + fp + fn")
_NEGATIVE_F1 = ratio_or_zero("2 * tn", "2 * tn + fp + fn")
MACRO_F1 = f"({F1} + {_NEGATIVE_F1}) / 2"
WEIGHTED_F1 = ratio_or_zero(
    f"{F1} * (tp + fn) + {_NEGATIVE_F1} * (tn + fp)", "tp + fp + fn + tn"
)

# Aggregates over `counts_by_threshold`. Tied scores get half credit; no interpolation is applied.
ROC_AUC = "sum(try_divide(negatives, fp_overall) * try_divide(tp - positives / 2, tp_overall))"
AVERAGE_PRECISION = "sum(tp / (tp + fp) * try_divide(positives, tp_overall))"


def confusion_counts(
    df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count `tp`, `fp`, `fn` and `tn` per group from actual and predicted positive conditions."""
    outcomes = df.selectExpr(*by, f"{actual} AS actual", f"{predicted} AS called")
    return outcomes.groupBy(*by).agg(
        F.expr("count_if(actual AND called) AS tp"),
        F.expr("count_if(NOT actual AND called) AS fp"),
        F.expr("count_if(actual AND NOT called) AS fn"),
        F.expr("count_if(NOT actual AND NOT called) AS tn"),
    )


def counts_by_threshold(
    df: DataFrame, actual: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and distinct `score`, for ROC and precision-recall curves.

    `positives` and `negatives` count the rows with that score, `tp` and `fp` count those with at
    least that score, and `tp_overall` and `fp_overall` are the group totals.
    """
    counts = df.groupBy(*by, F.expr(f"{score} AS score")).agg(
        F.expr(f"count_if({actual}) AS positives"),
        F.expr(f"count_if(NOT ({actual})) AS negatives"),
    )
    return running_totals(
        counts, [F.desc("score")], {"tp": "positives", "fp": "negatives"}, by
    )


def mark_best(candidates: DataFrame, score: str, tie_breaker: str) -> DataFrame:
    """Flag the top-scoring row of a small table as `is_best`; the lowest `tie_breaker` wins ties."""
    is_best_expr = (
        f"row_number() OVER (ORDER BY {score} DESC, {tie_breaker}) = 1 AS is_best"
    )
    return candidates.selectExpr("*", is_best_expr)
