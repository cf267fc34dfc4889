"""Churn model training experiments: date-based splits, class balancing and forecasting."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.churn import augmentation, evaluation
from regulars.churn.inputs import (
    CHURNED_CONDITION,
    DECISION_THRESHOLD,
    NO_HOLDOUT,
    NUMERIC_FEATURES,
    TrainingSide,
)
from regulars.churn.network import NetModel, NetSettings, fit_net, net_probabilities
from regulars.churn.splits import NUM_FOLDS
from regulars.churn.trees import BoostSettings, fit_boosted_trees
from regulars.operators import metrics
from regulars.session import run_concurrently
from regulars.sources.local import local_frame
from regulars.sources.scratch import materialise


def train_class_sizes(customers: DataFrame) -> list[int]:
    """Return the class counts of the training split as [stayed, churned]."""
    class_counts = dict(
        customers.filter("split = 'train'").groupBy("churn").count().collect()
    )
    return [class_counts.get(label, 0) for label in (0, 1)]


def compare_to_majority_baseline(
    customers: DataFrame, fit_and_score: Callable[[], DataFrame]
) -> DataFrame:
    """Evaluate the three models and a majority-class baseline on the train and test splits.

    Stacking needs at least as many training users in each class as there are folds. With fewer,
    nothing is fitted and all models predict the majority class of the training split.
    """
    num_stayed, num_churned = train_class_sizes(customers)
    can_fit = min(num_stayed, num_churned) >= NUM_FOLDS
    scores = fit_and_score() if can_fit else customers
    majority_label = str(int(num_churned > num_stayed))
    prob_exprs = {**evaluation.MODEL_PROBABILITIES, "majority": majority_label}
    classifiers = {
        name: (expr if can_fit else majority_label, DECISION_THRESHOLD)
        for name, expr in prob_exprs.items()
    }
    split_metrics = (
        evaluation.rate_calls(
            scores.filter(f"split = '{split}'"), classifiers
        ).selectExpr(
            "model",
            f"'{split}' AS split",
            f"{can_fit} AND model != 'majority' AS fitted",
            *evaluation.COUNTS,
            *evaluation.SCORES,
        )
        for split in ("train", "test")
    )
    return reduce(DataFrame.union, split_metrics)


def compare_balancing_methods(
    customers: DataFrame, settings: NetSettings, seed: int
) -> DataFrame:
    """Fit one network per class-balancing method and evaluate each on the same test set."""
    spark = customers.sparkSession
    unaugmented_settings = replace(settings, synthetic_factor=0)
    train_df = customers.filter("split = 'train'").select(
        "user_id", "churn", *NUMERIC_FEATURES
    )
    samplers = {
        "none": lambda: train_df.limit(0).withColumnRenamed("user_id", "sample_no"),
        "repeated": partial(augmentation.minority_copies, customers),
        "interpolated": partial(augmentation.interpolate_minority, customers, seed),
        "synthetic": partial(augmentation.synthesise, customers, seed),
    }

    def fit(method: str) -> tuple[NetModel, tuple[str, int, int]]:
        samples_df = samplers[method]().selectExpr(
            "-1 - sample_no", *train_df.columns[1:]
        )
        augmented_df = materialise(
            train_df.union(samples_df).withColumn("split", F.lit("train")), method
        )
        train_set = TrainingSide.of(augmented_df)
        return fit_net(train_set, unaugmented_settings, seed), (
            method,
            train_set.size,
            train_set.class_sizes(NO_HOLDOUT)[1],
        )

    nets, train_sizes = zip(
        *run_concurrently(spark, *(partial(fit, method) for method in samplers))
    )
    prob_columns = (
        net_probabilities([net])[0].alias(method) for method, net in zip(samplers, nets)
    )
    test_scores = materialise(
        customers.filter("split = 'test'").select("churn", *prob_columns), "risks"
    )
    test_metrics = evaluation.rate_calls(
        test_scores, {name: (name, DECISION_THRESHOLD) for name in samplers}
    )
    scores_by_method = test_scores.unpivot("churn", None, "model", "risk")
    threshold_counts = metrics.counts_by_threshold(
        scores_by_method, CHURNED_CONDITION, "risk", ["model"]
    )
    auc_by_method = threshold_counts.groupBy("model").agg(
        F.expr(f"{metrics.ROC_AUC} AS roc_area")
    )
    return (
        local_frame(
            spark, train_sizes, "model string, train_rows bigint, train_churned bigint"
        )
        .join(test_metrics.drop("accuracy", "weighted_f1"), "model")
        .join(auc_by_method, "model", "left")
        .withColumnRenamed("model", "method")
    )


def with_future_churn_label(
    active_customers: DataFrame, orders: DataFrame, as_of: int, horizon: int
) -> DataFrame:
    """Relabel customers: `churn` is 1 if they have no order in the `horizon` days after `as_of`.

    `as_of` is in days since the Unix epoch (1970-01-01).
    """
    future_orders = orders.filter(
        F.unix_date("order_date").between(as_of + 1, as_of + horizon)
    )
    returning_customers = (
        future_orders.select("user_id").distinct().withColumn("returned", F.lit(True))
    )
    return active_customers.join(returning_customers, "user_id", "left").withColumns(
        {
            "churn": F.col("returned").isNull().cast("int"),
            "as_of": F.date_from_unix_date(F.lit(as_of)),
        }
    )


def forecast_churn(
    snapshots: DataFrame, settings: BoostSettings, seed: int
) -> DataFrame:
    """Add `predicted_prob` from trees fitted on the training split; null if it lacks a class."""
    if not all(train_class_sizes(snapshots)):
        return snapshots.withColumn("predicted_prob", F.lit(None).cast("double"))
    model = fit_boosted_trees(TrainingSide.of(snapshots), settings, seed)
    return model.score(snapshots, "predicted_prob")
