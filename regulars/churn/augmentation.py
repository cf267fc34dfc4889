"""Training data augmentation, using only the train split from `split_for_models`."""

from statistics import NormalDist
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.churn.inputs import NUMERIC_FEATURES, TrainingSide
from regulars.functions.formulas import normal_draw, uniform_draw
from regulars.functions.matrices import map_rows, to_double_array
from regulars.operators.blocks import Blocks, repartition_if_small
from regulars.operators.joins import join_dimension
from regulars.operators.neighbours import nearest_neighbours
from regulars.operators.quantiles import unpivot_series, exact_quantiles
from regulars.operators.scaling import fit_standard_scaler
from regulars.sources.scratch import materialise

SMOTE_NEIGHBOURS = 5
SYNTHETIC_FACTOR = 3
# Z-scores of the interpolation knots, where each feature's exact quantiles are computed.
_KNOT_Z_SCORES = np.linspace(-4, 4, 65)
_KNOT_PROBABILITIES = np.array([NormalDist().cdf(score) for score in _KNOT_Z_SCORES])


def minority_copies(customers: DataFrame) -> DataFrame:
    """Return the minority-class duplicates that balance the train split, keyed by `sample_no`."""
    class_sizes = _count_by_class(customers)
    return _allocate_minority_samples(
        _filter_minority_class(customers, class_sizes), class_sizes
    )


def oversample_minority(customers: DataFrame) -> DataFrame:
    """Return all customers plus enough minority-class duplicates to balance the train split."""
    copies = minority_copies(customers)
    columns = ("split", "churn", *NUMERIC_FEATURES)
    return customers.selectExpr("user_id", "1 AS copy_no", *columns).unionByName(
        copies.selectExpr(
            "user_id", "int(sample_no div class_size + 2) AS copy_no", *columns
        )
    )


def interpolate_minority(customers: DataFrame, seed: int) -> DataFrame:
    """Generate class-balancing samples by interpolating between neighbouring minority users.

    Implements SMOTE (Chawla, Bowyer, Hall and Kegelmeyer, 2002). Base users are chosen round-robin.
    """
    class_sizes = _count_by_class(customers)
    minority = _filter_minority_class(customers, class_sizes).select(
        "user_id", "position", "churn", *NUMERIC_FEATURES
    )
    scaler = fit_standard_scaler(customers.filter("split = 'train'"), NUMERIC_FEATURES)
    points = minority.select(
        "user_id", to_double_array(map(scaler.formula, NUMERIC_FEATURES))
    )
    neighbours = nearest_neighbours(points.toDF("id", "point"), SMOTE_NEIGHBOURS, seed)
    base_users = materialise(
        minority.join(neighbours.toDF("user_id", "neighbours"), "user_id"), "starts"
    )
    neighbour_features = minority.selectExpr(
        "user_id AS neighbour_id", *(f"{x} AS _{x}" for x in NUMERIC_FEATURES)
    )
    pick_expr, weight_expr = (
        uniform_draw(seed, "sample_no", repr(salt)) for salt in ("pick", "weight")
    )
    samples = _allocate_minority_samples(base_users, class_sizes).selectExpr(
        "*",
        f"neighbours[int({pick_expr} * size(neighbours))] AS neighbour_id",
        f"{weight_expr} AS weight",
    )
    return join_dimension(
        samples, neighbour_features, "neighbour_id", "sample_no"
    ).selectExpr(
        "sample_no",
        "user_id",
        "neighbour_id",
        "weight",
        "churn",
        *(f"{x} + weight * (_{x} - {x}) AS {x}" for x in NUMERIC_FEATURES),
    )


class _Copula(NamedTuple):
    """Gaussian copula for one class: quantile knots and a matrix that correlates normal scores."""

    knots: np.ndarray
    mixing: np.ndarray

    def draw(self, normals: np.ndarray) -> np.ndarray:
        """Transform rows of independent standard normal samples into feature rows."""
        scores = np.einsum("ij,kj->ki", normals, self.mixing)
        return np.array(
            [
                np.interp(z, _KNOT_Z_SCORES, quantiles)
                for z, quantiles in zip(scores, self.knots)
            ]
        ).T


def synthesise(
    customers: DataFrame, seed: int, factor: int = SYNTHETIC_FACTOR
) -> DataFrame:
    """Generate `factor` synthetic rows per training user from per-class Gaussian copulas.

    Each copula preserves the features' marginal distributions and rank correlations.
    """
    class_sizes = _count_by_class(customers)
    train = customers.filter("split = 'train'")
    copulas = _fit_copulas(train, class_sizes)

    def sample_features(rows: np.ndarray) -> np.ndarray:
        features = np.empty((len(rows), len(NUMERIC_FEATURES)))
        for label, copula in copulas.items():
            class_mask = rows[:, 0] == label
            features[class_mask] = copula.draw(rows[class_mask, 1:])
        return features

    normal_exprs = [
        normal_draw(seed, "sample_no", repr(name)) for name in NUMERIC_FEATURES
    ]
    start_expr = f"(position + churn * {class_sizes[0]}L) * {factor}"
    feature_exprs = [
        f"inputs[{i}] AS {name}" for i, name in enumerate(NUMERIC_FEATURES)
    ]
    return (
        repartition_if_small(train.select("churn", "position"))
        .selectExpr(
            "churn",
            f"explode(sequence({start_expr}, {start_expr} + {factor - 1})) AS sample_no",
        )
        .withColumn(
            "inputs",
            map_rows(sample_features, to_double_array(["churn", *normal_exprs])),
        )
        .selectExpr("sample_no", "churn", *feature_exprs)
    )


def augment_training_set(
    train_set: TrainingSide, factor: int, seed: int
) -> TrainingSide:
    """Add `factor` synthetic rows per user. The augmented set has numeric features only.

    Each fold's rows are generated from its own users, so a held-out fold cannot leak into training.
    """
    if not factor:
        return train_set
    augmented = train_set.rows.select("user_id", "part", "churn", *NUMERIC_FEATURES)
    for fold in sorted({fold for fold, _ in train_set.counts}):
        synthetic = synthesise(train_set.rows.filter(f"part = {fold}"), seed, factor)
        with_ids = synthetic.selectExpr(
            "*", "-1 - sample_no AS user_id", f"{fold} AS part"
        )
        augmented = augmented.unionByName(with_ids.drop("sample_no"))
    counts = {group: count * (1 + factor) for group, count in train_set.counts.items()}
    return TrainingSide(materialise(augmented, "enlarged_side"), counts)


def union_real_and_synthetic(synthetic: DataFrame, customers: DataFrame) -> DataFrame:
    """Union the real training rows with synthetic rows, tagging each with its `origin`."""
    real = customers.filter("split = 'train'").select(
        "user_id", "churn", *NUMERIC_FEATURES
    )
    return real.selectExpr("'real' AS origin", "*").unionByName(
        synthetic.selectExpr("'synthetic' AS origin", "*"), allowMissingColumns=True
    )


def class_distribution_by_origin(combined: DataFrame) -> dict[str, dict[str, float]]:
    """Return row counts and class shares of `union_real_and_synthetic`, by origin and 'combined'."""
    groups = combined.rollup("origin").agg(F.count("*"), F.avg("churn")).collect()
    return {
        origin
        or "combined": {
            "rows": row_count,
            "churned": churn_rate,
            "stayed": 1 - churn_rate,
        }
        for origin, row_count, churn_rate in groups
    }


def _count_by_class(customers: DataFrame) -> list[int]:
    train = customers.filter("split = 'train'")
    size_by_label = dict(train.groupBy("churn").agg(F.max("class_size")).collect())
    return [size_by_label.get(label, 0) for label in (0, 1)]


def _filter_minority_class(customers: DataFrame, class_sizes: list[int]) -> DataFrame:
    return customers.filter(
        f"split = 'train' AND churn = {class_sizes.index(min(class_sizes))}"
    )


def _allocate_minority_samples(
    minority: DataFrame, class_sizes: list[int]
) -> DataFrame:
    """Generate a `sample_no` per row needed to balance the classes and assign users round-robin.

    Generating the rows before the join avoids skew, even if a few users supply millions of samples.
    """
    samples = minority.sparkSession.range(max(class_sizes) - min(class_sizes))
    assignments = samples.selectExpr(
        "id AS sample_no", f"id % {max(min(class_sizes), 1)} AS position"
    )
    return join_dimension(
        assignments, minority, "position", spread_by="sample_no", how="inner"
    )


def _fit_copulas(train: DataFrame, class_sizes: list[int]) -> dict[int, _Copula]:
    labels = [label for label, size in enumerate(class_sizes) if size]
    if not labels:
        return {}
    series = {
        f"{x}{c}": f"if(churn = {c}, {x}, NULL)"
        for c in labels
        for x in NUMERIC_FEATURES
    }
    quantiles = exact_quantiles(
        unpivot_series(train, series), _KNOT_PROBABILITIES.tolist()
    )
    knots = {
        c: np.array(
            [[q.interpolate() for q in quantiles[f"{x}{c}"]] for x in NUMERIC_FEATURES]
        )
        for c in labels
    }

    def compute_rank_products(rows: np.ndarray) -> np.ndarray:
        products = []
        for label, class_knots in knots.items():
            class_rows = rows[rows[:, 0] == label, 1:]
            ranks = np.array(
                [np.ones(len(class_rows)), *map(_mid_ranks, class_rows.T, class_knots)]
            )
            products.append(ranks @ ranks.T)
        return np.array(products)

    with Blocks(
        train, "user_id", ["churn", *NUMERIC_FEATURES], sum(class_sizes)
    ) as blocks:
        products = blocks.total(compute_rank_products).reshape(
            len(labels), len(NUMERIC_FEATURES) + 1, -1
        )
    return {
        label: _Copula(knots[label], _compute_mixing_matrix(sums))
        for label, sums in zip(labels, products)
    }


def _mid_ranks(values: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Return ranks in [0, 1], using the midpoint for values tied across several knots."""
    upper_ranks = np.interp(values, knots, _KNOT_PROBABILITIES)
    lower_ranks = np.interp(-values, -knots[::-1], _KNOT_PROBABILITIES[::-1])
    return (upper_ranks + lower_ranks) / 2


def _compute_mixing_matrix(products: np.ndarray) -> np.ndarray:
    """Compute a matrix that reproduces rank correlations, given the Gram matrix of [1, ranks]."""
    means = products[0, 1:] / products[0, 0]
    covariance = products[1:, 1:] / products[0, 0] - np.outer(means, means)
    stddev = np.sqrt(np.maximum(np.diag(covariance), 1e-9))
    correlation = 2 * np.sin(np.pi / 6 * covariance / np.outer(stddev, stddev))
    np.fill_diagonal(correlation, 1)
    eigenvalues, eigenvectors = np.linalg.eigh(correlation)
    matrix_sqrt = (eigenvectors * np.sqrt(np.maximum(eigenvalues, 0))) @ eigenvectors.T
    return matrix_sqrt / np.linalg.norm(matrix_sqrt, axis=1, keepdims=True)
