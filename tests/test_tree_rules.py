"""Tests for batch scoring with boosted trees, using synthetic customers."""

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from regulars.churn import risk
from regulars.churn.inputs import CATEGORICAL_FEATURES, NUMERIC_FEATURES, TrainingSide
from regulars.churn.trees import BoostSettings, TreeModel, fit_boosted_trees
from tests.helpers import to_pandas


@pytest.fixture(scope="module")
def customers(spark):
    categories = F.lit(["a=b", "it's", "", None])
    return spark.range(0, 800, 1, 2).select(
        F.col("id").alias("user_id"),
        F.lit("train").alias("split"),
        *(
            F.expr(f"double(pmod(hash(id, '{name}'), 9)) AS {name}")
            for name in NUMERIC_FEATURES
        ),
        *(
            categories[F.expr(f"hash(id, '{name}') & 3")].alias(name)
            for name in CATEGORICAL_FEATURES
        ),
    )


@pytest.fixture(scope="module")
def model(customers):
    churn_condition = (
        "gender IS NULL OR occupation <=> 'a=b' OR age <=> '' AND active_days < 4"
    )
    training_set = TrainingSide.of(
        customers.selectExpr("*", f"int({churn_condition}) AS churn")
    )
    return fit_boosted_trees(training_set, BoostSettings(3, 4), 42)


@pytest.mark.parametrize("odd", [{}, {"gender": "unseen", "active_days": 3.5}])
def test_batch_scoring_matches_mllib_without_feature_vectors(
    customers, model, capsys, odd
):
    assert {"gender", "occupation", "age", "active_days"} <= set(model.used_inputs)
    input_df = customers.withColumns(
        {name: F.lit(value) for name, value in odd.items()}
    )
    scored_df = model.score(input_df, "p")
    scored_df.explain("extended")
    assert "features" not in capsys.readouterr().out
    expected = to_pandas(
        TreeModel(model.encoder, model.ensemble).score(input_df, "p"), "user_id"
    )
    assert np.allclose(
        to_pandas(scored_df, "user_id").p, expected.p, rtol=0, atol=1e-14
    )


@pytest.mark.parametrize("gap", [None, float("nan")])
def test_scoring_rejects_null_or_nan_numeric_feature(customers, model, gap):
    input_df = customers.withColumn("total_quantity", F.lit(gap).cast("double"))
    with pytest.raises(PythonException, match="null or NaN numeric input"):
        model.score(input_df, "p").collect()


def test_histogram_computes_scores_once(spark):
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(len(batch))
            yield batch

    scores_df = spark.range(0, 50, 1, 1).selectExpr(
        "id < 5 AS is_vip", "id / 50 AS predicted_prob"
    )
    bins = to_pandas(
        risk.probability_histogram(scores_df.mapInArrow(count_rows, scores_df.schema))
    )
    assert (bins.user_count.sum(), rows_processed.value) == (55, 50)
