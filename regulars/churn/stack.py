"""The stacked churn model: boosted trees and a neural network, blended by a logistic regression."""

import warnings
from collections.abc import Callable, Sequence
from dataclasses import asdict, astuple, dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from regulars.churn.inputs import (
    DECISION_THRESHOLD,
    FEATURE_COLUMNS,
    NO_HOLDOUT,
    TrainingSide,
)
from regulars.churn.network import NetModel, NetSettings, fit_nets
from regulars.churn.splits import NUM_FOLDS
from regulars.churn.trees import BoostSettings, TreeModel, TreeTrainer
from regulars.functions.formulas import double
from regulars.session import run_concurrently
from regulars.sources import files
from regulars.sources.scratch import materialise

SCORE_COLUMNS = ("tree_prob", "net_prob", "predicted_prob", "predicted", "risk_level")


@dataclass(frozen=True)
class RiskThresholds:
    """A churn probability above `high` is 'high' risk, above `mid` 'mid' risk, else 'low'."""

    mid: float = 0.4
    high: float = 0.7

    def formula(self, probability: str) -> str:
        """Return the SQL expression that maps a probability to its risk level."""
        return f"""CASE WHEN {probability} > {double(self.high)} THEN 'high'
                        WHEN {probability} > {double(self.mid)} THEN 'mid' ELSE 'low' END"""


class BaseModels(NamedTuple):
    """The two models whose probabilities are blended."""

    trees: TreeModel
    net: NetModel

    def score(self, customers: DataFrame) -> DataFrame:
        """Add `tree_prob` and `net_prob`."""
        return self.net.score(self.trees.score(customers, "tree_prob"), "net_prob")


@dataclass(frozen=True)
class Blend:
    """Meta-learner that models churn log-odds as a linear function of the base probabilities."""

    intercept: float
    tree_weight: float
    net_weight: float

    @classmethod
    def fit(cls, oof_predictions: DataFrame, num_rows: int) -> "Blend":
        """Fit on out-of-fold predictions with a ridge (L2) penalty of `1 / num_rows`."""
        assembler = VectorAssembler(
            inputCols=["tree_prob", "net_prob"], outputCol="features"
        )
        estimator = LogisticRegression(
            labelCol="churn", regParam=1 / num_rows, standardization=False
        )
        model = estimator.fit(assembler.transform(oof_predictions))
        # MLlib merges partial sums in arrival order; rounding removes the floating-point noise.
        return cls(
            *(
                round(float(value), 6)
                for value in (model.intercept, *model.coefficients)
            )
        )

    def formula(self) -> str:
        """Return the SQL expression for the blended probability."""
        intercept, tree_weight, net_weight = map(double, astuple(self))
        return f"1 / (1 + exp(-({intercept} + {tree_weight} * tree_prob + {net_weight} * net_prob)))"


@dataclass(frozen=True)
class ChurnModel:
    """Base models fitted on all training users, and a blend fitted on out-of-fold probabilities."""

    base: BaseModels
    blend: Blend

    @classmethod
    def fit(
        cls,
        customers: DataFrame,
        boost_settings: BoostSettings,
        net_settings: NetSettings,
        seed: int,
    ) -> "ChurnModel":
        """Fit on the training split produced by `split_for_models`."""
        train_set = TrainingSide.of(customers, part="fold")
        *fold_models, final_models = _fit_base_models(
            train_set,
            [*range(NUM_FOLDS), NO_HOLDOUT],
            boost_settings,
            net_settings,
            seed,
        )
        oof_predictions = _score_folds(
            train_set, [models.score for models in fold_models]
        )
        return cls(
            final_models,
            Blend.fit(materialise(oof_predictions, "out_of_fold"), train_set.size),
        )

    def score(self, customers: DataFrame, risk_thresholds: RiskThresholds) -> DataFrame:
        """Add `SCORE_COLUMNS`: base and blended probabilities, predicted label and risk level.

        Missing feature columns are filled with 0, with a warning.
        """
        if missing_columns := [
            name for name in FEATURE_COLUMNS if name not in customers.columns
        ]:
            warnings.warn(
                f"filling absent model inputs with 0: {', '.join(missing_columns)}",
                stacklevel=2,
            )
            customers = customers.selectExpr(
                "*", *(f"0D AS {name}" for name in missing_columns)
            )
        return self.base.score(customers).selectExpr(
            "*",
            f"{self.blend.formula()} AS predicted_prob",
            f"int(predicted_prob > {double(DECISION_THRESHOLD)}) AS predicted",
            f"{risk_thresholds.formula('predicted_prob')} AS risk_level",
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write encoder, scaler, both base models and the blend."""
        self.base.trees.save(spark, folder)
        self.base.net.save(spark, folder)
        files.write_json(spark, f"{folder}/blend.json", asdict(self.blend))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ChurnModel":
        """Load a model written by `save`."""
        base_models = BaseModels(
            TreeModel.load(spark, folder), NetModel.load(spark, folder)
        )
        return cls(base_models, Blend(**files.read_json(spark, f"{folder}/blend.json")))


def predict_out_of_fold(
    customers: DataFrame,
    boost_settings: BoostSettings,
    net_settings: NetSettings,
    seed: int,
) -> DataFrame:
    """Return both base probabilities per training user, from models fitted on the other folds."""
    train_set = TrainingSide.of(customers, part="fold")
    fold_models = _fit_base_models(
        train_set, range(NUM_FOLDS), boost_settings, net_settings, seed
    )
    return _score_folds(train_set, [models.score for models in fold_models])


def predict_net_out_of_fold(
    customers: DataFrame, net_settings: NetSettings, seed: int
) -> DataFrame:
    """Return the `net_prob` of `predict_out_of_fold` without the cost of fitting any trees."""
    train_set = TrainingSide.of(customers, part="fold")
    nets = fit_nets(
        train_set, [(net_settings, fold) for fold in range(NUM_FOLDS)], seed
    )
    return _score_folds(
        train_set, [partial(net.score, column="net_prob") for net in nets]
    )


def _fit_base_models(
    train_set: TrainingSide,
    holdout_folds: Sequence[int],
    boost_settings: BoostSettings,
    net_settings: NetSettings,
    seed: int,
) -> list[BaseModels]:
    with TreeTrainer(train_set, seed) as trainer:
        nets, trees = run_concurrently(
            train_set.rows.sparkSession,
            partial(
                fit_nets,
                train_set,
                [(net_settings, fold) for fold in holdout_folds],
                seed,
            ),
            partial(
                trainer.boost_all, [(boost_settings, fold) for fold in holdout_folds]
            ),
        )
    return list(map(BaseModels, trees, nets))


def _score_folds(
    train_set: TrainingSide, scorers: list[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    scored_folds = [
        score(train_set.rows.filter(f"part = {fold}"))
        for fold, score in enumerate(scorers)
    ]
    scored = reduce(DataFrame.unionByName, scored_folds)
    return scored.select(
        "user_id", "churn", "fold", *scored.drop(*train_set.rows.columns).columns
    )
