"""Tests for the input records and row counts of each boosting pass. All customers are synthetic."""

import pickle
from unittest import mock

from pyspark import SparkContext

from regulars.churn import boosting, trees
from regulars.churn.inputs import CATEGORICAL_FEATURES, NUMERIC_FEATURES, TrainingSide

NUM_USERS = 2000


def test_passes_read_one_compact_record_per_fold(spark, monkeypatch):
    customers_df = spark.range(0, NUM_USERS, 1, 2).selectExpr(
        "id AS user_id",
        "'train' AS split",
        *(f"double(hash(id, '{name}')) AS {name}" for name in NUMERIC_FEATURES),
        *(f"hash(id, '{name}') & 3 AS {name}" for name in CATEGORICAL_FEATURES),
        "int(active_days < hash(id)) AS churn",
    )
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    monkeypatch.setattr(
        trees, "as_mllib_model", lambda _, fitted_trees, *args: fitted_trees
    )
    trainer = trees.TreeTrainer(TrainingSide.of(customers_df, "user_id % 5"), 42)
    requests = [(boosting.BoostSettings(3), fold) for fold in range(5)]
    with mock.patch.object(
        boosting, "ordered_sum", wraps=boosting.ordered_sum
    ) as ordered_sum_spy:
        fitted_trees = trainer.boost_all(requests)[3].ensemble
    records = ordered_sum_spy.call_args.args[0].prev.collect()
    assert len(records) == 5
    assert max(len(pickle.dumps(record)) for record in records) < 20 * NUM_USERS
    assert [root.users for root in fitted_trees] == [NUM_USERS * 4 // 5] * 3
    assert fitted_trees == trainer.boost(*requests[3]).ensemble
