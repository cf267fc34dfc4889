import numpy as np
import pytest
from pyspark.sql import functions as F
from regulars.segments import reports
from regulars.segments.model import (
    SEGMENT_FEATURES,
    VIP_WEIGHTS,
    SegmentModel,
    elbow_curve,
)
from tests.helpers import pairwise_distances, to_pandas


@pytest.fixture(scope="module")
def model(analysis):
    return analysis.segment_model


@pytest.fixture(scope="module")
def users(analysis, model):
    return to_pandas(model.assign(analysis.paying_users), "user_id")


@pytest.fixture(scope="module")
def points(users):
    features = users[list(SEGMENT_FEATURES)]
    return (
        (features - features.median())
        / (features.quantile(0.75) - features.quantile(0.25))
    ).to_numpy(float)


@pytest.fixture(scope="module")
def distances(points):
    return pairwise_distances(points)


def distances_to_centres(centroids, points):
    return np.linalg.norm(points[:, None] - np.array(list(centroids)), axis=2)


def best_inertia(points, k, restarts=8):
    """Return the lowest inertia from running Lloyd's algorithm with several k-means++ initialisations."""
    rng = np.random.default_rng(k)
    min_inertia = np.inf
    for _ in range(restarts):
        centroids = [rng.choice(points)]
        while len(centroids) < k:
            squared_distances = distances_to_centres(centroids, points).min(axis=1) ** 2
            centroids.append(
                rng.choice(points, p=squared_distances / squared_distances.sum())
            )
        for _ in range(30):
            labels = distances_to_centres(centroids, points).argmin(axis=1)
            centroids = [
                points[labels == label].mean(axis=0) for label in np.unique(labels)
            ]
        min_inertia = min(
            min_inertia,
            (distances_to_centres(centroids, points).min(axis=1) ** 2).sum(),
        )
    return min_inertia


def assert_converged(centroids, points):
    labels = distances_to_centres(centroids, points).argmin(axis=1)
    for label, centroid in enumerate(centroids):
        assert np.linalg.norm(points[labels == label].mean(axis=0) - centroid) < 0.01


def test_segments_converge_to_low_inertia_and_are_ordered_by_spend(
    model, users, points
):
    centroid_distances = distances_to_centres(model.centres, points)
    assert (users.segment == centroid_distances.argmin(axis=1)).all()
    assert np.allclose(users.distance, centroid_distances.min(axis=1))
    assert_converged(model.centres, points)
    assert (users.distance**2).sum() < 1.02 * best_inertia(points, 3)
    assert users.groupby("segment").total_sales_amount.mean().is_monotonic_increasing


def test_model_is_unchanged_by_repartitioning_or_reloading(
    spark, analysis, model, tmp_path
):
    assert SegmentModel.fit(analysis.paying_users.repartition(5), 3, 42) == model
    model.save(spark, str(tmp_path))
    assert SegmentModel.load(spark, str(tmp_path)) == model


def test_elbow_curve(analysis, points):
    curve = to_pandas(elbow_curve(analysis.paying_users, 10, 42), "k")
    assert list(curve.index) == list(range(1, 11))
    assert np.allclose(curve.centres[1][0], points.mean(axis=0), rtol=0, atol=1e-10)
    for k, row in curve.iterrows():
        assert_converged(row.centres, points)
        assert row.inertia == pytest.approx(
            (distances_to_centres(row.centres, points).min(axis=1) ** 2).sum()
        )
        assert row.inertia < 1.05 * best_inertia(points, k)


def test_vip_score(analysis, model, users):
    means = users.groupby("segment")[list(VIP_WEIGHTS)].mean()
    scaled_means = (means - means.min()) / (means.max() - means.min())
    expected = scaled_means @ np.array([0.35, 0.25, 0.15, 0.15, -0.10]) + 0.10
    actual = to_pandas(model.vip_scores(analysis.paying_users), "segment")
    assert np.allclose(actual.vip_score, expected)
    assert (
        list(actual.index[actual.is_vip]) == [expected.idxmax()] == [model.vip_segment]
    )
    assert (users.is_vip == (users.segment == model.vip_segment)).all()


def test_feature_means(analysis, model, users, points):
    actual = to_pandas(
        reports.feature_means(analysis.paying_users, model), "segment", "feature"
    )
    assert len(actual) == 33
    for (segment, name), row in actual.iterrows():
        segment_mask = users.segment == segment
        feature_index = SEGMENT_FEATURES.index(name)
        segment_mean = points[segment_mask, feature_index].mean()
        overall_mean = points[:, feature_index].mean()
        assert (row.user_count, row.centre) == (
            segment_mask.sum(),
            model.centres[segment][feature_index],
        )
        assert (row.scaled_mean, row.overall_mean) == pytest.approx(
            (segment_mean, overall_mean)
        )
        assert row.raw_mean == pytest.approx(users[name][segment_mask].mean())
        assert row.direction == ("above" if segment_mean > overall_mean else "below")


def test_silhouette_approximates_exact_pairwise_score(
    analysis, model, users, distances
):
    membership = users.segment.to_numpy()[:, None] == np.arange(3)
    mean_distances = distances @ membership / (membership.sum(axis=0) - membership)
    intra_distance = mean_distances[membership]
    inter_distance = np.where(membership, np.inf, mean_distances).min(axis=1)
    exact_scores = (inter_distance - intra_distance) / np.maximum(
        intra_distance, inter_distance
    )
    actual = to_pandas(reports.silhouette(analysis.paying_users, model, 42), "segment")
    assert np.allclose(
        actual.silhouette,
        exact_scores @ membership / membership.sum(axis=0),
        atol=0.005,
    )
    assert np.allclose(actual.overall_silhouette, exact_scores.mean(), atol=0.005)


def test_singleton_segment_has_zero_silhouette(analysis, users):
    sales_with_outlier = F.expr(
        f"if(user_id = {users.index[0]}, 1e9, total_sales_amount)"
    )
    skewed_df = analysis.paying_users.withColumn(
        "total_sales_amount", sales_with_outlier
    )
    actual = to_pandas(
        reports.silhouette(skewed_df, SegmentModel.fit(skewed_df, 3, 42), 42), "segment"
    )
    assert (actual.user_count[2], actual.silhouette[2]) == (1, 0)
    assert (actual.silhouette[:2] > 0).all()


def test_davies_bouldin(analysis, model, users, points):
    clusters = [points[users.segment == segment] for segment in range(3)]
    centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    scatter = np.array(
        [
            distances_to_centres([centroid], cluster).mean()
            for centroid, cluster in zip(centroids, clusters)
        ]
    )
    ratios = (scatter + scatter[:, None]) / (
        pairwise_distances(centroids) + np.diag([np.inf] * 3)
    )
    actual = to_pandas(reports.davies_bouldin(analysis.paying_users, model), "segment")
    assert np.allclose(actual.scatter, scatter)
    assert (actual.closest_segment == ratios.argmax(axis=1)).all()
    assert np.allclose(actual.davies_bouldin, ratios.max(axis=1).mean())
