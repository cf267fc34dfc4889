"""Global feature importance and per-customer attributions for the churn models."""

from collections.abc import Sequence
from statistics import fmean, pstdev

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.churn.inputs import CHURNED_CONDITION, FEATURE_COLUMNS, NUMERIC_FEATURES
from regulars.churn.leaves import (
    base_log_odds,
    leaves_of,
    shapley_values,
    permuted_log_odds,
)
from regulars.churn.network import NetModel
from regulars.churn.stack import BaseModels
from regulars.churn.trees import TreeModel
from regulars.functions.formulas import double
from regulars.functions.matrices import map_rows
from regulars.operators.blocks import repartition_if_small
from regulars.operators.encoding import null_safe_key
from regulars.operators.metrics import F1, confusion_counts
from regulars.operators.ranking import with_random_position, with_rank
from regulars.sources.local import local_frame
from regulars.sources.scratch import materialise

PERMUTATION_REPEATS = 10
_IMPORTANCE_SCHEMA = (
    "base_f1 double, drops array<double>, importance_mean double, importance_std double"
)


def permutation_importance(
    customers: DataFrame,
    models: BaseModels,
    seed: int,
    repeats: int = PERMUTATION_REPEATS,
) -> DataFrame:
    """Compute the drop in each model's F1 when a feature is permuted across all customers.

    Scoring is skipped for features that a model does not use.
    """
    paired = _with_permuted_features(customers, FEATURE_COLUMNS, seed, repeats)
    rows = []
    for name, model in models._asdict().items():
        f1 = _permuted_f1(paired, model)
        rows += [
            (name, feature, *_summarise_importance(f1, feature, repeats))
            for feature in model.inputs
        ]
    rank_expr = "row_number() OVER (PARTITION BY model ORDER BY importance_mean DESC, feature) AS rank"
    schema = f"model string, feature string, {_IMPORTANCE_SCHEMA}"
    return local_frame(customers.sparkSession, rows, schema).selectExpr("*", rank_expr)


def compute_feature_importance(
    customers: DataFrame,
    model: TreeModel,
    slots: DataFrame,
    seed: int,
    repeats: int = PERMUTATION_REPEATS,
) -> DataFrame:
    """Compute permutation importance and mean absolute Shapley value per encoded column.

    Covers the numeric features and the one-hot indicators in `slots`. Each column is permuted on its
    own, leaving the feature's other indicators unchanged. Columns that no tree splits on get zeros
    without being scored.
    """
    spark = customers.sparkSession
    names = model.encoder.columns
    leaves = leaves_of(spark, model.ensemble)
    used_columns = sorted(
        {int(feature) for leaf in leaves for feature in leaf.features}
    )
    vectors = model.encoder.transform(customers).withColumn(
        "x", vector_to_array("features")
    )
    log_odds = map_rows(
        lambda pairs: permuted_log_odds(leaves, *np.hsplit(pairs, 2), used_columns),
        F.concat("x", "_x"),
    )
    predictions = _with_permuted_features(vectors, ["x"], seed, repeats).select(
        "turn", "churn", F.posexplode(log_odds).alias("at", "log_odds")
    )
    scores = confusion_counts(
        predictions, CHURNED_CONDITION, "log_odds > 0", ["at", "turn"]
    ).selectExpr("at", "turn", F1)
    f1 = {(None, 0): 0.0} | {
        ([None, *used_columns][i], repeat): score
        for i, repeat, score in scores.collect()
    }
    abs_shap = map_rows(
        lambda rows: np.abs(shapley_values(leaves, rows)[:, used_columns]), "x"
    )
    mean_abs_shap = dict(
        vectors.select(F.posexplode(abs_shap)).groupBy("pos").avg("col").collect()
    )
    importances = [
        (
            names[column],
            *_summarise_importance(f1, column, repeats),
            mean_abs_shap.get(i, 0.0),
        )
        for i, column in enumerate(used_columns)
    ]
    importances = local_frame(
        spark,
        importances,
        f"name string, {_IMPORTANCE_SCHEMA}, mean_abs_contribution double",
    )

    numeric_rows = [(i, name, None) for i, name in enumerate(NUMERIC_FEATURES)]
    columns = local_frame(
        spark, numeric_rows, "position int, feature string, value string"
    ).union(slots.selectExpr(f"slot + {len(numeric_rows)}", "attribute", "value"))
    report = (
        columns.join(
            F.broadcast(importances),
            F.expr(f"name = feature || {null_safe_key('value')}"),
            "left",
        )
        .drop("name")
        .fillna({"base_f1": f1[None, 0]})
        .fillna(0.0)
        .withColumn("drops", F.coalesce("drops", F.lit([0.0] * repeats)))
    )
    return with_rank(report, [F.desc("importance_mean"), "position"])


def _with_permuted_features(
    customers: DataFrame, features: Sequence[str], seed: int, repeats: int
) -> DataFrame:
    """Return a row per customer and repeat (`turn`), with permuted values in `_`-prefixed columns.

    Each repeat orders the customers randomly. A row's permuted values come from the customer at
    the same position in repeat 0.
    """
    repeat_expr = f"explode(sequence(0, {repeats})) AS turn"
    replicated = customers.selectExpr("user_id", "churn", *features, repeat_expr)
    ordered = materialise(
        with_random_position(replicated, "user_id", ["turn"], seed), "permutations"
    )
    replacements = ordered.filter("turn = 0").selectExpr(
        "position", *(f"{x} AS _{x}" for x in features)
    )
    return repartition_if_small(ordered).join(replacements, "position", "left")


def _summarise_importance(
    f1: dict[tuple, float], feature: str | int, repeats: int
) -> tuple:
    """Compute the `_IMPORTANCE_SCHEMA` values from F1 scores keyed by (permuted feature, repeat)."""
    baseline = f1[None, 0]
    drops = [
        baseline - f1.get((feature, repeat), baseline)
        for repeat in range(1, repeats + 1)
    ]
    return baseline, drops, fmean(drops), pstdev(drops)


def _permuted_f1(paired: DataFrame, model: TreeModel | NetModel) -> dict[tuple, float]:
    """Return F1 by (feature, repeat). Repeat 0 is the unpermuted baseline; empty input scores 0."""
    used_features = ", ".join(map(repr, model.used_inputs))
    feature_expr = (
        f"explode(if(turn = 0, array(string(NULL)), array({used_features}))) AS feature"
    )
    permuted = paired.selectExpr("*", feature_expr).selectExpr(
        "feature",
        "turn",
        "churn",
        *(f"if(feature = '{x}', _{x}, {x}) AS {x}" for x in FEATURE_COLUMNS),
    )
    prediction_expr = f"risk > {double(model.threshold)}"
    counts = confusion_counts(
        model.score(permuted, "risk"),
        CHURNED_CONDITION,
        prediction_expr,
        ["feature", "turn"],
    )
    scores = counts.selectExpr("feature", "turn", F1).collect()
    return {(None, 0): 0.0} | {(feature, repeat): f1 for feature, repeat, f1 in scores}


def attributions(customers: DataFrame, model: TreeModel) -> DataFrame:
    """Compute each feature's Shapley `contribution` to the tree model's log-odds, per customer."""
    leaves = leaves_of(customers.sparkSession, model.ensemble)
    feature_indices = [FEATURE_COLUMNS.index(name) for name in model.encoder.owners]

    def sum_shap_by_feature(vectors: np.ndarray) -> np.ndarray:
        contributions = np.zeros((len(FEATURE_COLUMNS), len(vectors)))
        for feature_idx, values in zip(
            feature_indices, shapley_values(leaves, vectors).T
        ):
            contributions[feature_idx] += values
        return contributions.T

    scored = model.score(
        customers.select("user_id", *FEATURE_COLUMNS), "predicted_prob"
    )
    shap_col = map_rows(sum_shap_by_feature, vector_to_array("features")).alias("parts")
    explained = model.encoder.transform(scored).select(
        "user_id", "predicted_prob", shap_col
    )
    explained = materialise(explained, "attributions")
    mean_abs_exprs = [
        f"coalesce(avg(abs(parts[{i}])), 0D)" for i in range(len(FEATURE_COLUMNS))
    ]
    stack_args = ", ".join(
        f"'{name}', parts[{i}], {double(mean_abs)}"
        for i, (name, mean_abs) in enumerate(
            zip(FEATURE_COLUMNS, explained.selectExpr(*mean_abs_exprs).first())
        )
    )
    return explained.selectExpr(
        "*",
        f"stack({len(FEATURE_COLUMNS)}, {stack_args}) AS (feature, contribution, mean_abs_contribution)",
    ).selectExpr(
        "user_id",
        "feature",
        "contribution",
        f"{double(base_log_odds(leaves))} AS base_value",
        "predicted_prob",
        "mean_abs_contribution",
    )
