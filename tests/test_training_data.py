from datetime import date

import numpy as np
import pytest

from regulars.churn import augmentation, splits
from regulars.churn.inputs import NUMERIC_FEATURES, TrainingSide
from regulars.errors import DataCheckError
from regulars.sources.scratch import materialise
from tests.helpers import pairwise_distances, assert_same_rows, to_pandas

NUMERIC_COLUMNS = list(NUMERIC_FEATURES)


@pytest.fixture(scope="module")
def customers(analysis):
    return to_pandas(analysis.split_customers, "user_id")


@pytest.fixture(scope="module")
def train(customers):
    return customers[customers.split == "train"]


def create_identical_customers(spark, num_retained, num_churned):
    df = spark.range(num_retained + num_churned).selectExpr(
        "id AS user_id",
        f"int(id < {num_churned}) AS churn",
        *(f"2D AS {name}" for name in NUMERIC_COLUMNS),
    )
    return materialise(splits.split_for_models(df, 1), "customers")


def test_split_folds_and_validation_have_exact_sizes(customers, train):
    for _, class_rows in customers.groupby("churn"):
        assert (class_rows.split == "test").sum() == round(len(class_rows) / 5)
    for _, class_rows in train.groupby("churn"):
        assert class_rows.validates.sum() == round(len(class_rows) / 5)
        assert np.ptp(class_rows.fold.value_counts()[range(5)]) <= 1


def test_date_based_split_assigns_folds(analysis):
    cutoff = date(2020, 6, 1)
    labelled_df = analysis.split_customers.select("user_id", "churn", "last_order_date")
    actual = to_pandas(splits.split_for_models(labelled_df, 42, cutoff))
    assert ((actual.split == "train") == (actual.last_order_date < cutoff)).all()
    assert actual.fold[actual.split == "test"].isna().all()
    for _, class_rows in actual[actual.split == "train"].groupby("churn"):
        assert sorted(class_rows.position) == list(range(class_rows.class_size.max()))


def test_split_is_independent_of_features_and_partitioning(analysis, customers):
    for ordered in (customers, customers.sort_values("active_days")):
        assert 0.15 < (ordered.split[: len(ordered) // 2] == "test").mean() < 0.25
    labels_df = analysis.split_customers.select("user_id", "churn").repartition(7)
    assert to_pandas(splits.split_for_models(labels_df, 42), "user_id").split.equals(
        customers.split
    )


def test_oversampling_balances_only_training_set(analysis, customers):
    oversampled = to_pandas(augmentation.oversample_minority(analysis.split_customers))
    copy_stats = oversampled.groupby("user_id").copy_no.agg(["count", "nunique", "max"])
    is_train_minority = (customers.split == "train") & (customers.churn == 1)
    assert (copy_stats.nunique(axis=1) == 1).all()
    assert (copy_stats["max"][~is_train_minority] == 1).all()
    assert np.ptp(copy_stats["max"][is_train_minority]) <= 1
    assert oversampled.churn[oversampled.split == "train"].mean() == 0.5
    assert np.array_equal(
        oversampled[NUMERIC_COLUMNS],
        customers.loc[oversampled.user_id, NUMERIC_COLUMNS],
    )


def test_interpolated_samples_lie_between_nearest_minority_neighbours(analysis, train):
    samples = to_pandas(
        augmentation.interpolate_minority(analysis.split_customers, 42), "sample_no"
    )
    minority = train.loc[train.churn == 1, NUMERIC_COLUMNS]
    assert len(samples) == len(train) - 2 * len(minority)
    assert (
        np.ptp(samples.user_id.value_counts().reindex(minority.index, fill_value=0))
        <= 1
    )
    start, end = (
        minority.loc[ids].to_numpy() for ids in (samples.user_id, samples.neighbour_id)
    )
    assert np.allclose(
        samples[NUMERIC_COLUMNS], start + samples[["weight"]].to_numpy() * (end - start)
    )
    assert np.allclose(samples.weight.quantile([0, 0.5, 1]), [0, 0.5, 1], atol=0.07)

    distances = pairwise_distances((minority / train[NUMERIC_COLUMNS].std()).to_numpy())
    np.fill_diagonal(distances, np.inf)
    user_idx, neighbour_idx = (
        minority.index.get_indexer(ids)
        for ids in (samples.user_id, samples.neighbour_id)
    )
    assert (
        distances[user_idx, neighbour_idx] <= np.sort(distances)[user_idx, 4] + 1e-12
    ).all()


def test_synthetic_samples_match_training_distribution(analysis, train):
    synthetic_df = augmentation.synthesise(analysis.split_customers, 42)
    samples = to_pandas(synthetic_df, "sample_no")
    assert samples.churn.value_counts().equals(3 * train.churn.value_counts())
    assert len(samples.merge(train[NUMERIC_COLUMNS].drop_duplicates())) < 0.01 * len(
        samples
    )
    for label in (0, 1):
        real, generated = (
            df.loc[df.churn == label, NUMERIC_COLUMNS] for df in (train, samples)
        )
        assert (generated.min() >= real.min()).all() and (
            generated.max() <= real.max()
        ).all()
        assert np.allclose(generated.rank().corr(), real.rank().corr(), atol=0.1)
        for name in NUMERIC_COLUMNS:
            grid = np.concatenate([real[name], generated[name]])
            ecdfs = [
                np.sort(df[name]).searchsorted(grid, "right") / len(df)
                for df in (real, generated)
            ]
            assert np.allclose(*ecdfs, atol=0.08)

    train_df = analysis.split_customers.where("split = 'train'").repartition(3)
    assert_same_rows(augmentation.synthesise(train_df, 42), synthetic_df)
    distribution = augmentation.class_distribution_by_origin(
        augmentation.union_real_and_synthetic(synthetic_df, train_df)
    )
    assert (
        distribution["combined"]["rows"]
        == 4 * distribution["real"]["rows"]
        == 4 * len(train)
    )
    assert distribution["synthetic"]["churned"] == pytest.approx(train.churn.mean())


@pytest.mark.parametrize(
    ("stayed", "churned", "repeated", "interpolated", "synthetic"),
    [(0, 0, 0, 0, 0), (10, 0, 10, 0, 24), (10, 1, 18, 0, 27), (2, 10, 18, 6, 30)],
)
def test_augmentation_handles_small_classes(
    spark, stayed, churned, repeated, interpolated, synthetic
):
    customers_df = create_identical_customers(spark, stayed, churned)
    results = [
        to_pandas(augmentation.oversample_minority(customers_df)),
        to_pandas(augmentation.interpolate_minority(customers_df, 1)),
        to_pandas(augmentation.synthesise(customers_df, 1)),
    ]
    assert list(map(len, results)) == [repeated, interpolated, synthetic]
    assert all((result[NUMERIC_COLUMNS] == 2).all(axis=None) for result in results)


def test_training_rejects_single_class_and_nan_features(analysis):
    customers_df = analysis.split_customers
    with pytest.raises(DataCheckError, match="needs both classes"):
        TrainingSide.of(customers_df.where("churn = 1 OR split = 'test'"))
    with pytest.raises(DataCheckError, match="NaN"):
        TrainingSide.of(
            customers_df.drop("active_days").selectExpr(
                "*", "double('nan') active_days"
            )
        )
