"""Tests for gradient-boosted tree training. All customers are synthetic."""

from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from regulars.churn import bins, boosting, search, stack, trees
from regulars.churn.inputs import CATEGORICAL_FEATURES, NUMERIC_FEATURES, TrainingSide
from regulars.churn.network import NetSettings
from regulars.churn.trees import BoostSettings, TreeModel, TreeTrainer
from regulars.operators import blocks
from tests.helpers import to_pandas

NUM_USERS = 1500


@pytest.fixture(scope="module")
def customers(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {name: rng.lognormal(size=NUM_USERS) for name in NUMERIC_FEATURES}
    )
    pdf["active_days"] = np.floor(pdf.active_days * 4)
    for name in CATEGORICAL_FEATURES:
        pdf[name] = rng.choice(["a", "b", "c", None], NUM_USERS)
    churn_logit = (
        2.0 * pdf.gender.isna() - np.log(pdf.total_quantity) - pdf.active_days / 5
    )
    pdf["churn"] = (churn_logit > rng.logistic(size=NUM_USERS)).astype("int32")
    pdf["user_id"] = range(NUM_USERS)
    return spark.createDataFrame(pdf).selectExpr(
        "*",
        "'train' AS split",
        "int(user_id % 5) AS fold",
        "user_id % 5 = 0 AS validates",
    )


@pytest.fixture
def passes():
    with mock.patch.object(
        boosting, "ordered_sum", wraps=boosting.ordered_sum
    ) as ordered_sum_spy:
        yield ordered_sum_spy


def test_multi_block_trees_match_mllib(customers, monkeypatch):
    monkeypatch.setattr(trees, "_BOOST_GRAIN", 200)
    monkeypatch.setattr(blocks, "FAN_IN", 2)
    training_set = TrainingSide.of(customers, "fold")
    num_retained, num_churned = training_set.class_sizes(3)
    classifier = GBTClassifier(
        labelCol="churn",
        weightCol="weight",
        maxIter=7,
        maxDepth=3,
        minInstancesPerNode=10,
    )
    with TreeTrainer(training_set, 42) as trainer:
        _, model = trainer.boost_all([(BoostSettings(2), 1), (BoostSettings(7, 3), 3)])
        weight = F.when(F.col("churn") == 1, num_retained / num_churned).otherwise(1.0)
        mllib_ensemble = classifier.fit(
            trainer.rows.where("part != 3").withColumn("weight", weight)
        )
    actual, expected = (
        to_pandas(tree_model.score(customers, "p"), "user_id").p
        for tree_model in (model, TreeModel(model.encoder, mllib_ensemble))
    )
    assert np.allclose(actual, expected, rtol=0, atol=1e-9)
    assert np.allclose(
        model.ensemble.featureImportances, mllib_ensemble.featureImportances
    )


def test_search_trials_share_data_passes(customers, passes, monkeypatch):
    monkeypatch.setitem(search.BOOST_RANGES, "trees", (2, 3))
    trials_df = search.try_boosted_trees(
        customers, search.SearchSettings(6, 2), 42, BoostSettings()
    )
    assert trials_df.count() == 6
    assert passes.call_count <= 3 * 4


def test_stacking_folds_share_data_passes(customers, passes):
    stack.ChurnModel.fit(customers, BoostSettings(trees=3), NetSettings(epochs=1), 42)
    assert passes.call_count == 3 * 2


def test_single_block_models_use_multiple_cores_with_identical_results(
    customers, passes, monkeypatch
):
    requests = [
        (BoostSettings(3, row_share=0.7), 1),
        (BoostSettings(1), 2),
        (BoostSettings(2), 1),
    ]
    monkeypatch.setattr(boosting, "_PASSES_PER_UPDATE", 3)
    monkeypatch.setattr(trees, "_BOOST_GRAIN", 500)
    monkeypatch.setattr(
        trees, "as_mllib_model", lambda _, fitted_trees, *args: fitted_trees
    )
    trainer = TreeTrainer(TrainingSide.of(customers, "fold"), 42)
    fits = []
    for num_cores in (2, 4):
        monkeypatch.setattr(SparkContext, "defaultParallelism", num_cores)
        fits.append([model.ensemble for model in trainer.boost_all(requests)])
        assert passes.call_args.args[0].getNumPartitions() == num_cores
    assert fits[0] == fits[1]


def test_bin_edges_match_weighted_quantiles_of_all_users(spark, customers, monkeypatch):
    monkeypatch.setattr(bins, "ANCHORS", 300)
    training_set = TrainingSide.of(customers)
    matrix = to_pandas(
        training_set.rows.select("part", "churn", *NUMERIC_FEATURES)
    ).to_numpy()
    bin_edges = bins.fit_bin_edges(
        training_set, spark.sparkContext.parallelize([matrix], 1), [-1], 42
    )[-1][0]
    weights = training_set.class_weights(-1)[matrix[:, 1].astype(int)]
    weighted_cdf = [
        weights[matrix[:, 2] <= edge].sum() / weights.sum() for edge in bin_edges
    ]
    assert np.allclose(weighted_cdf, np.arange(1, 32) / 32, atol=0.01)


@pytest.mark.parametrize(
    "change", [{"trees": 0}, {"row_share": 0.0}, {"learning_rate": 2.0}]
)
def test_rejects_out_of_range_settings(change):
    with pytest.raises(ValueError, match="out of range"):
        BoostSettings(**change).check()
