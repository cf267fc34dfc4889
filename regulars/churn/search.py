"""Seeded random hyperparameter search, evaluated on a 20% validation split of the training set.

The first N trees of an ensemble equal an N-tree ensemble with the same settings, and the same holds
for a network's first N epochs. Trials are therefore grouped into families that differ only in
training length and threshold, so each family needs a single fit. All fits share their passes over
the data.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Any, TypeVar

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.churn.inputs import CHURNED_CONDITION, TrainingSide
from regulars.churn.leaves import leaves_of, staged_log_odds
from regulars.churn.network import NetSettings, net_probabilities, fit_nets_by_epoch
from regulars.churn.trees import BoostSettings, TreeTrainer
from regulars.functions.formulas import double
from regulars.functions.matrices import map_rows
from regulars.operators.metrics import F1, MACRO_F1, confusion_counts, mark_best
from regulars.session import run_concurrently
from regulars.sources.local import local_frame
from regulars.sources.scratch import materialise

# Inclusive search range of each hyperparameter.
BOOST_RANGES = {
    "trees": (50, 300),
    "max_depth": (2, 4),
    "learning_rate": (0.005, 0.05),
    "min_leaf_weight": (1, 10),
    "row_share": (0.6, 1.0),
    "column_share": (0.6, 1.0),
    "min_split_gain": (0.0, 5.0),
}
NET_RANGES = {
    "hidden1": (32, 128),
    "hidden2": (16, 64),
    "hidden3": (8, 24),
    "epochs": (20, 120),
    "learning_rate": (0.0001, 0.01),
    "dropout": (0.1, 0.5),
    "threshold": (0.3, 0.7),
}
_VALIDATION_FOLD = 1

ModelSettings = TypeVar("ModelSettings", BoostSettings, NetSettings)


@dataclass(frozen=True)
class SearchSettings:
    """The number of trials and how many share a fit; `family_size=1` makes all independent."""

    trials: int = 50
    family_size: int = 5

    def family_sizes(self) -> list[int]:
        """Return the number of trials in each family."""
        if min(self.trials, self.family_size) < 1:
            raise ValueError(
                "a search needs at least one trial, and one trial per family"
            )
        num_families = math.ceil(self.trials / self.family_size)
        return [
            len(family) for family in np.array_split(range(self.trials), num_families)
        ]


def try_boosted_trees(
    customers: DataFrame, search: SearchSettings, seed: int, base: BoostSettings
) -> DataFrame:
    """Evaluate variations of `base`; return each one's confusion counts, churn `f1` and `is_best`."""
    families = propose_boost_families(search, seed, base)
    spark = customers.sparkSession
    train_set = TrainingSide.of(customers, part="validates")
    with TreeTrainer(train_set, seed, base.max_indicators) as trainer:
        largest_models = trainer.boost_all(
            [(family[-1], _VALIDATION_FOLD) for family in families]
        )
        model_leaves = run_concurrently(
            spark,
            *(partial(leaves_of, spark, model.ensemble) for model in largest_models),
        )
        staged_models = [
            (leaves, [trial.trees for trial in family])
            for leaves, family in zip(model_leaves, families)
        ]
        log_odds = map_rows(
            lambda rows: np.hstack(
                [
                    staged_log_odds(leaves, rows, stages)
                    for leaves, stages in staged_models
                ]
            ),
            vector_to_array("features"),
        )
        candidates = [settings for family in families for settings in family]
        counts = _compute_confusion_counts(
            trainer.rows, log_odds, [0.0] * search.trials
        )
        return _build_trial_table(candidates, BOOST_RANGES, counts, "f1", F1)


def try_nets(
    customers: DataFrame, search: SearchSettings, seed: int, base: NetSettings
) -> DataFrame:
    """Evaluate variations of `base`; return each one's confusion counts, `macro_f1` and `is_best`."""
    families = propose_net_families(search, seed, base)
    train_set = TrainingSide.of(customers, part="validates")
    nets_by_epoch = fit_nets_by_epoch(
        train_set, [(family[-1], _VALIDATION_FOLD) for family in families], seed
    )
    checkpoints = {
        (i, len(net.losses)): net
        for nets in nets_by_epoch
        for i, net in enumerate(nets)
    }
    nets = [
        checkpoints[i, trial.epochs]
        for i, family in enumerate(families)
        for trial in family
    ]
    candidates = [settings for family in families for settings in family]
    thresholds = [settings.threshold for settings in candidates]
    counts = _compute_confusion_counts(
        train_set.rows, net_probabilities(nets), thresholds
    )
    return _build_trial_table(candidates, NET_RANGES, counts, "macro_f1", MACRO_F1)


def get_best_trial(trials: DataFrame) -> int:
    """Return the number of the best trial."""
    return trials.filter("is_best").first().trial


def get_best_settings(trials: DataFrame, base: ModelSettings) -> ModelSettings:
    """Return a copy of `base` with the best trial's hyperparameters."""
    best = trials.filter("is_best").first().asDict()
    return replace(base, **{name: best[name] for name in asdict(base) if name in best})


def propose_boost_families(
    search: SearchSettings, seed: int, base: BoostSettings
) -> list[list[BoostSettings]]:
    """Sample distinct settings for each trial, in families with increasing tree counts."""
    random = np.random.default_rng(seed)
    sizes = search.family_sizes()
    min_trees, max_trees = BOOST_RANGES["trees"]
    families = []
    for params, size in zip(
        _sample_latin_hypercube(BOOST_RANGES, len(sizes), random), sizes
    ):
        family_settings = replace(base, **params)
        tree_counts = _sample_stratified(range(min_trees, max_trees + 1), size, random)
        families.append(
            [replace(family_settings, trees=num_trees) for num_trees in tree_counts]
        )
    return families


def propose_net_families(
    search: SearchSettings, seed: int, base: NetSettings
) -> list[list[NetSettings]]:
    """Sample distinct settings, in families with increasing epochs and a threshold per trial."""
    random = np.random.default_rng(seed)
    sizes = search.family_sizes()
    min_epochs, max_epochs = NET_RANGES["epochs"]
    families = []
    for params, size in zip(
        _sample_latin_hypercube(NET_RANGES, len(sizes), random, "learning_rate"), sizes
    ):
        family_settings = replace(base, **params)
        epochs = _sample_stratified(range(min_epochs, max_epochs + 1), size, random)
        threshold_samples = _sample_latin_hypercube(
            {"threshold": NET_RANGES["threshold"]}, size, random
        )
        families.append(
            [
                replace(family_settings, epochs=n, **sample)
                for n, sample in zip(epochs, threshold_samples)
            ]
        )
    return families


def _sample_stratified(
    choices: range, count: int, random: np.random.Generator
) -> list[int]:
    """Split `choices` into `count` consecutive strata and sample one value from each."""
    return [int(random.choice(stratum)) for stratum in np.array_split(choices, count)]


def _sample_latin_hypercube(
    ranges: dict[str, tuple],
    count: int,
    random: np.random.Generator,
    log_scaled_param: str = "",
) -> list[dict[str, Any]]:
    """Draw a Latin hypercube sample: split each range into `count` strata and use each once."""
    samples: list[dict[str, Any]] = [{} for _ in range(count)]
    for name, (low, high) in ranges.items():
        quantiles = (random.permutation(count) + random.random(count)) / count
        for params, quantile in zip(samples, quantiles.tolist()):
            if isinstance(low, int):
                params[name] = low + int(quantile * (high - low + 1))
            elif name == log_scaled_param:
                params[name] = low * (high / low) ** quantile
            else:
                params[name] = low + quantile * (high - low)
    return samples


def _compute_confusion_counts(
    train_df: DataFrame, scores: Column, thresholds: list[float]
) -> DataFrame:
    """Compute the validation confusion counts of all trials in one pass.

    `scores` and `thresholds` have one entry per trial.
    """
    predictions = (
        train_df.filter(f"part = {_VALIDATION_FOLD}")
        .select("churn", F.posexplode(scores).alias("at", "score"))
        .selectExpr(
            "*",
            "at + 1 AS trial",
            f"array({', '.join(map(double, thresholds))})[at] AS cut",
        )
    )
    return confusion_counts(predictions, CHURNED_CONDITION, "score > cut", ["trial"])


def _build_trial_table(
    candidates: Sequence[ModelSettings],
    ranges: dict[str, tuple],
    counts: DataFrame,
    metric_name: str,
    metric_expr: str,
) -> DataFrame:
    sql_types = {int: "int", float: "double"}
    param_schema = ", ".join(
        f"{name} {sql_types[type(low)]}" for name, (low, _) in ranges.items()
    )
    rows = [
        (trial, *(getattr(settings, name) for name in ranges))
        for trial, settings in enumerate(candidates, start=1)
    ]
    trials = local_frame(counts.sparkSession, rows, f"trial int, {param_schema}")
    scored = (
        trials.join(counts, "trial", "left")
        .fillna(0)
        .withColumn(metric_name, F.expr(metric_expr))
    )
    return materialise(mark_best(scored, metric_name, "trial"), "trials")
