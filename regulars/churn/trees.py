"""Gradient-boosted trees and random forests on behavioural features and one-hot demographics."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Self

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.churn.boosting import MAX_INDICATORS, BoostSettings, boost
from regulars.churn.ensembles import as_mllib_model
from regulars.churn.inputs import (
    CATEGORICAL_FEATURES,
    DECISION_THRESHOLD,
    FEATURE_COLUMNS,
    NO_HOLDOUT,
    NUMERIC_FEATURES,
    TrainingSide,
)
from regulars.churn.rules import (
    Rule,
    iter_split_features,
    predict_probabilities,
    extract_rules,
)
from regulars.errors import DataCheckError
from regulars.functions.matrices import map_rows
from regulars.operators.blocks import (
    Blocks,
    partition_count,
    repartition_deterministically,
)
from regulars.operators.encoding import SLOT_ORDER, attribute_values, null_safe_key
from regulars.session import run_concurrently
from regulars.sources import files
from regulars.sources.scratch import enable_checkpoints

# Building histograms is so cheap per user that only large partitions justify the task overhead.
_BOOST_GRAIN = 25_000
_MODEL_CLASSES = {
    cls.__name__: cls
    for cls in (GBTClassificationModel, RandomForestClassificationModel)
}


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters."""

    trees: int = 60
    max_depth: int = 6
    min_leaf_weight: int = 10
    column_share: float = 0.35
    max_indicators: int = MAX_INDICATORS


@dataclass(frozen=True)
class InputEncoder:
    """Builds the feature vector: numeric features, then one one-hot indicator per known category.

    Indicators are named 'attribute=value', or 'attribute' for null. Unseen values encode as zeros.
    """

    indicators: Sequence[str]

    @classmethod
    def fit(
        cls, customers: DataFrame, max_indicators: int = MAX_INDICATORS
    ) -> "InputEncoder":
        """Fit the encoder on the distinct categorical values in `customers`."""
        values = attribute_values(customers, CATEGORICAL_FEATURES).orderBy(*SLOT_ORDER)
        indicator_rows = values.selectExpr(
            f"attribute || {null_safe_key('value')}"
        ).take(max_indicators + 1)
        if len(indicator_rows) > max_indicators:
            raise DataCheckError(
                f"the categorical inputs have over {max_indicators} values; raise max_indicators"
            )
        return cls([name for (name,) in indicator_rows])

    @property
    def columns(self) -> list[str]:
        """The feature names, in feature vector order."""
        return [*NUMERIC_FEATURES, *self.indicators]

    @property
    def owners(self) -> list[str]:
        """The source column of each feature, in feature vector order."""
        return [name.partition("=")[0] for name in self.columns]

    def transform(self, customers: DataFrame) -> DataFrame:
        """Add the vector column `features`."""
        return self._stages.transform(_with_indicator_names(customers)).drop(
            "_names", "_indicators"
        )

    def feature(self, index: int) -> Column:
        """Return a column expression for the feature at `index` in the feature vector."""
        source_column, *key_parts = self.columns[index].partition("=")
        if index < len(NUMERIC_FEATURES):
            return F.col(source_column).cast("double")
        return (F.expr(null_safe_key(source_column)) == "".join(key_parts)).cast(
            "double"
        )

    def with_indicator_positions(self, customers: DataFrame) -> DataFrame:
        """Add `positions`: the indices of each row's non-zero `indicators`, in ascending order."""
        encoded = self._stages.stages[0].transform(_with_indicator_names(customers))
        positions = F.unwrap_udt("_indicators").indices.alias("positions")
        return encoded.select(*customers.columns, positions)

    @cached_property
    def _stages(self) -> PipelineModel:
        vectorizer = CountVectorizerModel.from_vocabulary(
            self.indicators, "_names", "_indicators"
        )
        assembler = VectorAssembler(
            inputCols=[*NUMERIC_FEATURES, "_indicators"], outputCol="features"
        )
        return PipelineModel([vectorizer, assembler])


def _with_indicator_names(customers: DataFrame) -> DataFrame:
    names_sql = ", ".join(
        f"'{name}' || {null_safe_key(name)}" for name in CATEGORICAL_FEATURES
    )
    return customers.selectExpr("*", f"array({names_sql}) AS _names")


@dataclass(frozen=True)
class TreeModel:
    """A fitted tree ensemble with its encoder.

    If `rules` are provided, scoring skips building a feature vector for each customer.
    """

    encoder: InputEncoder
    ensemble: GBTClassificationModel | RandomForestClassificationModel
    rules: list[Rule] | None = None

    inputs = FEATURE_COLUMNS
    threshold = DECISION_THRESHOLD

    @property
    def used_inputs(self) -> list[str]:
        """The input columns used in at least one tree split."""
        source_columns = self.encoder.owners
        return sorted(
            {source_columns[i] for i in self.ensemble.featureImportances.indices}
        )

    def score(self, customers: DataFrame, column: str) -> DataFrame:
        """Add each customer's churn probability as `column`."""
        if self.rules:
            feature_indices = sorted(
                {*range(len(NUMERIC_FEATURES)), *iter_split_features(self.rules)}
            )
            feature_values = F.array(*map(self.encoder.feature, feature_indices))
            scores = map_rows(
                partial(_score_batch, self.rules, feature_indices), feature_values
            )
            return customers.select("*", scores[0].alias(column))
        scored = self.ensemble.transform(self.encoder.transform(customers))
        return scored.select(
            *customers.columns, vector_to_array("probability")[1].alias(column)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the encoder, rules and ensemble to `folder`."""
        metadata = {
            "kind": type(self.ensemble).__name__,
            "indicators": self.encoder.indicators,
        }
        files.write_json(
            spark, f"{folder}/encoder.json", {**metadata, "rules": self.rules}
        )
        self.ensemble.save(f"{folder}/trees")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TreeModel":
        """Load a model written by `save`."""
        metadata = files.read_json(spark, f"{folder}/encoder.json")
        ensemble = _MODEL_CLASSES[metadata["kind"]].load(f"{folder}/trees")
        return cls(
            InputEncoder(metadata["indicators"]), ensemble, metadata.get("rules")
        )


def _score_batch(
    rules: list[Rule], features: list[int], rows: np.ndarray
) -> np.ndarray:
    if np.isnan(rows).any():
        raise DataCheckError(
            "a customer with a null or NaN numeric input cannot be scored"
        )
    return predict_probabilities(rules, features, rows)[:, None]


class TreeTrainer:
    """Fits multiple tree models, optionally concurrently, on one cached training set."""

    def __init__(
        self, train_set: TrainingSide, seed: int, max_indicators: int = MAX_INDICATORS
    ):
        self._side = train_set
        self._seed = seed
        self._encoder = InputEncoder.fit(train_set.rows, max_indicators)
        repartitioned = repartition_deterministically(
            train_set.rows, "user_id", partition_count(train_set.size)
        )
        self.rows = self._encoder.transform(repartitioned).select(
            "features", "churn", "part"
        )

    def __enter__(self) -> Self:
        enable_checkpoints(self.rows.sparkSession)
        self.rows.persist()
        return self

    def __exit__(self, *_: object) -> None:
        self.rows.unpersist()

    def boost(
        self, settings: BoostSettings, holdout_fold: int = NO_HOLDOUT
    ) -> TreeModel:
        """Fit gradient-boosted trees with balanced class weights."""
        (model,) = self.boost_all([(settings, holdout_fold)])
        return model

    def boost_all(
        self, fit_specs: Sequence[tuple[BoostSettings, int]]
    ) -> list[TreeModel]:
        """Fit one boosted model per (settings, holdout fold) pair, sharing passes over the data."""
        train_set = self._side
        encoder = self._encoder
        spark = self.rows.sparkSession
        for settings, holdout_fold in fit_specs:
            settings.check()
            train_set.require_both_classes(holdout_fold)
        cardinalities = [encoder.owners.count(name) for name in CATEGORICAL_FEATURES]
        category_exprs = [
            f"positions[{i}] - {sum(cardinalities[:i])}"
            for i in range(len(cardinalities))
        ]
        column_exprs = ["part", "churn", *NUMERIC_FEATURES, *category_exprs]
        encoded = encoder.with_indicator_positions(train_set.rows)
        blocks = Blocks(
            encoded, "user_id", column_exprs, train_set.size, _BOOST_GRAIN
        ).matrices()
        fitted_trees = boost(train_set, blocks, cardinalities, fit_specs, self._seed)
        loaders = (
            partial(as_mllib_model, spark, trees, settings, len(encoder.columns))
            for trees, (settings, _) in zip(fitted_trees, fit_specs)
        )
        return [
            TreeModel(encoder, ensemble, extract_rules(trees, settings))
            for ensemble, trees, (settings, _) in zip(
                run_concurrently(spark, *loaders), fitted_trees, fit_specs
            )
        ]

    def forest(self, settings: ForestSettings) -> TreeModel:
        """Fit a random forest."""
        classifier = RandomForestClassifier(
            labelCol="churn",
            numTrees=settings.trees,
            maxDepth=settings.max_depth,
            minInstancesPerNode=settings.min_leaf_weight,
            featureSubsetStrategy=str(float(settings.column_share)),
            seed=self._seed,
        )
        # Copy to drop the training summary, which holds the session and cannot be sent to executors.
        return TreeModel(self._encoder, classifier.fit(self.rows).copy())


def fit_boosted_trees(
    train_set: TrainingSide, settings: BoostSettings, seed: int
) -> TreeModel:
    """Fit one boosted model on the full training set."""
    with TreeTrainer(train_set, seed, settings.max_indicators) as trainer:
        return trainer.boost(settings)
