"""Tests for hyperparameter tuning and model comparison jobs. Searches are kept short for speed."""

from dataclasses import asdict, replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from regulars.churn import search, splits
from regulars.churn.network import NetModel, NetSettings
from regulars.churn.stack import ChurnModel
from regulars.churn.trees import BoostSettings, TreeModel
from regulars.plans.analysis import Analysis
from regulars.plans.models import jobs as models
from regulars.settings import DEFAULTS, apply_overrides
from regulars.sources.outputs import Output
from tests.helpers import to_pandas

FAST_SETTINGS = replace(
    DEFAULTS,
    boost=BoostSettings(trees=8, learning_rate=0.3),
    net=NetSettings(epochs=8),
    search=search.SearchSettings(trials=4, family_size=2),
)


@pytest.fixture(autouse=True)
def short_fits(monkeypatch):
    monkeypatch.setitem(search.BOOST_RANGES, "trees", (2, 6))
    monkeypatch.setitem(search.NET_RANGES, "epochs", (2, 6))


@pytest.fixture(scope="module")
def data_dir(analysis):
    return analysis.tables.folder


def flip_test_labels(monkeypatch):
    original_split = splits.split_for_models
    flipped_label = F.expr("if(split = 'test', 1 - churn, churn)")
    monkeypatch.setattr(
        splits,
        "split_for_models",
        lambda *args: original_split(*args).withColumn("churn", flipped_label),
    )


def counts(labels, predictions):
    return [
        ((labels == a) & (predictions == b)).sum()
        for a, b in ((1, 1), (0, 1), (1, 0), (0, 0))
    ]


def assert_same_predictions(report, flipped_label_report):
    assert np.array_equal(
        report[["tp", "fp", "fn", "tn"]], flipped_label_report[["fp", "tp", "tn", "fn"]]
    )


def test_tree_search_saves_best_settings_and_refitted_model(spark, dirty_dir, tmp_path):
    trials = to_pandas(
        models.boosted_trees_search(spark, dirty_dir, str(tmp_path), FAST_SETTINGS),
        "trial",
    )
    best_settings = apply_overrides(
        FAST_SETTINGS, Output(spark, f"{tmp_path}/best_boost_settings").load_report()
    ).boost
    assert list(trials.index) == [1, 2, 3, 4] and trials.learning_rate.nunique() == 2
    assert (
        trials.loc[trials.f1.idxmax()].filter(asdict(best_settings)).to_dict().items()
        <= asdict(best_settings).items()
    )
    tuned_model = (
        Output(spark, f"{tmp_path}/tuned_boosted_trees").load_model(TreeModel).ensemble
    )
    assert (tuned_model.getNumTrees, tuned_model.getStepSize()) == (
        best_settings.trees,
        best_settings.learning_rate,
    )


def test_neural_net_search_saves_best_settings_and_refitted_model(
    spark, dirty_dir, tmp_path
):
    trials = to_pandas(
        models.neural_net_search(spark, dirty_dir, str(tmp_path), FAST_SETTINGS),
        "trial",
    )
    best_settings = apply_overrides(
        FAST_SETTINGS, Output(spark, f"{tmp_path}/best_net_settings").load_report()
    ).net
    assert best_settings.threshold == trials.threshold[trials.macro_f1.idxmax()]
    tuned_model = Output(spark, f"{tmp_path}/tuned_neural_net").load_model(NetModel)
    assert (tuned_model.settings, len(tuned_model.losses)) == (
        best_settings,
        best_settings.epochs,
    )


def test_saved_out_of_fold_predictions_and_forest_match_returned_results(
    spark, dirty_dir, tmp_path
):
    customers_df = Analysis(spark, dirty_dir).split_customers
    oof_predictions = to_pandas(
        models.stack_out_of_fold(spark, dirty_dir, str(tmp_path), FAST_SETTINGS),
        "user_id",
    )
    assert oof_predictions.equals(
        to_pandas(Output(spark, f"{tmp_path}/out_of_fold").load_table(), "user_id")
    )
    assert oof_predictions.fold.equals(
        to_pandas(customers_df.where("split = 'train'"), "user_id").fold
    )
    forest_predictions = to_pandas(
        models.churn_random_forest(spark, dirty_dir, str(tmp_path)), "user_id"
    )
    forest = Output(spark, f"{tmp_path}/random_forest").load_model(TreeModel)
    assert to_pandas(forest.score(customers_df, "p"), "user_id").p.equals(
        forest_predictions.predicted_prob
    )
