import numpy as np
import pytest

from regulars.errors import DataCheckError
from regulars.operators import blocks
from regulars.operators.cells import PointCloud
from regulars.operators.components import connected_components
from regulars.operators.density import density_clusters
from regulars.operators.kmeans import fit_kmeans
from tests.helpers import pairwise_distances, spark_frame


def create_points_df(spark, points):
    return spark_frame(spark, id=range(len(points)), **dict(zip("xyz", points.T)))


def min_reachable_indices(adjacency):
    """Return each node's lowest reachable index, given a symmetric, reflexive adjacency matrix."""
    labels = np.arange(len(adjacency))
    while (
        (new_labels := np.where(adjacency, labels, len(adjacency)).min(axis=1))
        != labels
    ).any():
        labels = new_labels
    return labels


def brute_force_dbscan(points, radius, min_neighbours):
    is_neighbour = pairwise_distances(points) <= radius
    is_core = is_neighbour.sum(axis=1) >= min_neighbours
    labels = min_reachable_indices(
        is_neighbour & np.outer(is_core, is_core) | np.eye(len(points), dtype=bool)
    )
    for i, core_neighbours in enumerate(is_neighbour & is_core):
        role = "core" if is_core[i] else "border" if core_neighbours.any() else "noise"
        yield i, role, min(labels[core_neighbours], default=None)


def test_tree_reduced_block_totals_are_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(blocks, "FAN_IN", 2)

    def compute_totals(num_partitions):
        df = spark.range(0, 9000, 1, num_partitions)
        with blocks.Blocks(
            df, "id", ["1", "sqrt(id)"], 9000, grain=300
        ) as cached_blocks:
            return cached_blocks.total(lambda matrix: matrix.sum(axis=0)).tolist()

    assert (
        compute_totals(1)
        == compute_totals(5)
        == pytest.approx([9000, np.sqrt(np.arange(9000)).sum()])
    )


def test_aggregating_many_small_blocks_avoids_shuffle(spark, monkeypatch):
    monkeypatch.setattr(blocks, "FAN_IN", 2)
    monkeypatch.delattr(blocks, "_merge")
    with blocks.Blocks(
        spark.range(9000), "id", ["id"], 9000, grain=300
    ) as cached_blocks:
        actual = cached_blocks.total(
            lambda matrix: np.array([1, len(matrix), matrix.sum()])
        )
    assert actual.tolist() == [6, 9000, sum(range(9000))]


def test_totals_are_tree_reduced_when_task_count_exceeds_fan_in(spark, monkeypatch):
    monkeypatch.setattr(blocks, "FAN_IN", 2)
    monkeypatch.setattr(blocks, "MAX_BLOCK_ROWS", 2000)
    with blocks.Blocks(
        spark.range(9000), "id", ["id"], 9000, grain=100
    ) as cached_blocks:
        actual = cached_blocks.total(
            lambda matrix: np.array([1, len(matrix), matrix.sum()])
        )
    assert actual.tolist() == [10, 9000, sum(range(9000))]


def test_kmeans_finds_small_distant_clusters(spark):
    rng = np.random.default_rng(0)
    centres = np.array([[0, 0], [0, 900], [8, 0], [700, 0]])
    points = np.repeat(centres, [6000, 3, 3000, 2], axis=0) + rng.normal(size=(9005, 2))
    with PointCloud(create_points_df(spark, points), "id", ["x", "y"]) as cloud:
        model = fit_kmeans(cloud, [4], seed=1)[4]
    assert (
        np.linalg.norm(centres[:, None] - model.centres, axis=2).min(axis=1).max() < 3
    )
    assert model.inertia == pytest.approx(2 * len(points), rel=0.05)


def test_kmeans_caps_k_at_distinct_point_count(spark):
    points_df = create_points_df(spark, np.repeat([[0.0, 1.0], [2.0, 3.0]], 50, axis=0))
    with PointCloud(points_df, "id", ["x", "y"]) as cloud:
        models_by_k = fit_kmeans(cloud, range(1, 5), seed=1)
    assert {k: model.inertia for k, model in models_by_k.items()} == {1: 200, 2: 0}


@pytest.mark.parametrize("single_task_edges", [40, 10_000])
def test_connected_components_of_chain_and_star_graphs(spark, single_task_edges):
    ids = np.random.default_rng(0).permutation(400).tolist()
    chain, star = ids[:250], ids[250:]
    edges = [*zip(chain, chain[1:]), *((leaf, star[0]) for leaf in star), (999, 999)]
    actual_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), single_task_edges
    )
    assert sorted(actual_df.collect()) == sorted(
        (n, min(component)) for component in (chain, star) for n in component
    )


@pytest.mark.parametrize(
    ("radius", "min_neighbours"), [(0.1, 5), (0.25, 30), (0.05, 1)]
)
def test_density_clusters_match_brute_force_dbscan(spark, radius, min_neighbours):
    rng = np.random.default_rng(0)
    chain = np.outer(np.arange(200), [0.02, 0.01, 0]) + 2
    blob = rng.normal(0, 0.2, (900, 3))
    scattered = rng.uniform(-2, 2, (200, 3))
    points = rng.permutation(
        np.vstack([chain, blob, scattered, np.full((600, 3), 0.55)])
    )
    actual_df = density_clusters(
        create_points_df(spark, points), "id", "xyz", radius, min_neighbours
    )
    assert sorted(actual_df.collect()) == list(
        brute_force_dbscan(points, radius, min_neighbours)
    )


def test_density_clusters_connect_dense_cells_via_single_bridge_point(spark):
    direction = np.array([1, -1]) / np.sqrt(2)
    normal = np.array([1, 1]) / np.sqrt(2)
    line = np.outer(np.linspace(-0.3, 0.3, 60), direction) + 0.35
    bridge_point = 0.35 + 0.07 * direction + 0.0299 * normal
    points = np.vstack([line, line + 1.02 * normal, line + 2.04 * normal, bridge_point])
    points_df = create_points_df(spark, points)
    actual = density_clusters(points_df, "id", "xy", 1.0, 5, light_box=16).collect()
    assert sorted(actual) == list(brute_force_dbscan(points, 1.0, 5))
    assert {row.cluster_id for row in actual} == {0, 120}


def test_kmeans_raises_when_not_converged_or_k_is_too_large(spark):
    points_df = create_points_df(
        spark, np.random.default_rng(0).uniform(0, 1_000, (5_000, 3))
    )
    with PointCloud(points_df, "id", "xyz") as cloud:
        with pytest.raises(DataCheckError, match="not settled"):
            fit_kmeans(cloud, [7], seed=1, max_passes=1)
        with pytest.raises(DataCheckError, match="at most"):
            fit_kmeans(cloud, [2_000], seed=1)
