"""Segment profiles and cluster quality metrics."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.functions.formulas import squared_distance
from regulars.functions.matrices import (
    apply_in_chunks,
    map_rows,
    find_nearest_centres,
    squared_distances,
    to_double_array,
)
from regulars.operators.blocks import repartition_if_small
from regulars.operators.cells import Cells
from regulars.segments.model import SEGMENT_FEATURES, SegmentModel, scaled_point_cloud
from regulars.sources.local import local_frame

# The relative rank error of approximate quartiles is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000
_EQUALITY_TOLERANCE = 1e-9
_SEGMENT_SCHEMA = "segment int, centre array<double>, user_count bigint"


def estimated_quartiles(users: DataFrame) -> DataFrame:
    """Compute approximate quartiles and the IQR scale of each segment feature in one pass."""
    quartiles_template = (
        f"percentile_approx(double({{}}), array(0.25D, 0.5D, 0.75D), {SKETCH_ACCURACY})"
    )
    entries_sql = ", ".join(
        f"struct('{name}' AS feature, {quartiles_template.format(name)} AS q)"
        for name in SEGMENT_FEATURES
    )
    return (
        users.selectExpr("count(*) AS user_count", f"array({entries_sql}) AS entries")
        .selectExpr("user_count", "inline(entries)")
        .selectExpr(
            "feature",
            "user_count",
            "q[0] AS q1",
            "q[1] AS median",
            "q[2] AS q3",
            "if(q[2] = q[0], 1D, q[2] - q[0]) AS scale",
        )
    )


def feature_means(users: DataFrame, model: SegmentModel) -> DataFrame:
    """Compute each feature's mean per segment and compare it with the overall mean."""
    entries_sql = ", ".join(
        f"'{name}', centre[{i}], {model.scaler.formula(name)}, {name}"
        for i, name in enumerate(SEGMENT_FEATURES)
    )
    feature_window = "OVER (PARTITION BY feature)"
    overall_mean_sql = f"sum(scaled_mean * user_count) {feature_window} / sum(user_count) {feature_window}"
    return (
        model.means(users, SEGMENT_FEATURES)
        .selectExpr(
            "segment",
            "user_count",
            f"stack({len(SEGMENT_FEATURES)}, {entries_sql})"
            " AS (feature, centre, scaled_mean, raw_mean)",
        )
        .selectExpr(
            "segment",
            "feature",
            "user_count",
            "centre",
            "scaled_mean",
            "raw_mean",
            f"{overall_mean_sql} AS overall_mean",
        )
        .selectExpr(
            "*",
            f"""CASE WHEN abs(scaled_mean - overall_mean) <= {_EQUALITY_TOLERANCE} THEN 'equal'
                     WHEN scaled_mean > overall_mean THEN 'above'
                     ELSE 'below' END AS direction""",
        )
    )


def davies_bouldin(users: DataFrame, model: SegmentModel) -> DataFrame:
    """Compute the Davies-Bouldin index, with each segment's scatter and worst similarity ratio."""
    spark = users.sparkSession
    scaled_exprs = [model.scaler.formula(name) for name in SEGMENT_FEATURES]
    means = dict(
        model.means(users, SEGMENT_FEATURES)
        .select("segment", to_double_array(scaled_exprs))
        .collect()
    )
    means_df = local_frame(spark, means.items(), "segment int, mean array<double>")
    sq_distance_sql = squared_distance(
        scaled_exprs, [f"mean[{i}]" for i in range(len(scaled_exprs))]
    )
    segment_stats = sorted(
        model.assign(users)
        .join(F.broadcast(means_df), "segment", "left")
        .groupBy("segment")
        .agg(
            F.count("*").alias("users"),
            F.expr(f"avg(sqrt({sq_distance_sql})) AS scatter"),
        )
        .collect()
    )
    rows = []
    for segment, size, scatter in segment_stats:
        ratios = {
            other: (scatter + other_scatter) / math.dist(means[segment], means[other])
            for other, _, other_scatter in segment_stats
            if other != segment
        }
        closest = max(ratios, key=ratios.get, default=None)
        rows.append(
            (
                segment,
                model.centres[segment],
                size,
                scatter,
                ratios.get(closest),
                closest,
            )
        )
    ddl = f"{_SEGMENT_SCHEMA}, scatter double, worst_ratio double, closest_segment int"
    segments = local_frame(spark, rows, ddl)
    return segments.selectExpr("*", "avg(worst_ratio) OVER () AS davies_bouldin")


def silhouette(users: DataFrame, model: SegmentModel, seed: int) -> DataFrame:
    """Compute the mean Euclidean silhouette score per segment and overall.

    Every user is scored, but distances are approximated from each segment's cell summaries.
    MLlib's evaluator cannot be used because it only supports Euclidean distance in squared form.
    """
    if len(model.centres) < 2:
        ddl = f"{_SEGMENT_SCHEMA}, silhouette double, overall_silhouette double"
        return local_frame(users.sparkSession, [], ddl)
    centres = np.array(model.centres)
    with scaled_point_cloud(users, model.scaler) as cloud:
        cells = cloud.summarise(seed, centres=centres)
    user_silhouette = map_rows(
        lambda points: apply_in_chunks(
            lambda chunk: _silhouettes(chunk, centres, cells), points
        ),
        to_double_array(map(model.scaler.formula, SEGMENT_FEATURES)),
    )
    return (
        model.assign(repartition_if_small(users))
        .select("segment", user_silhouette[0].alias("own"))
        .groupBy("segment")
        .agg(F.count("*").alias("user_count"), F.avg("own").alias("silhouette"))
        .selectExpr(
            "segment",
            f"{model.centre_formula()} AS centre",
            "user_count",
            "silhouette",
            "sum(silhouette * user_count) OVER () / sum(user_count) OVER () AS overall_silhouette",
        )
    )


def _silhouettes(points: np.ndarray, centres: np.ndarray, cells: Cells) -> np.ndarray:
    membership = (cells.group[:, None] == np.arange(len(centres))) * cells.weight[
        :, None
    ]
    sizes = membership.sum(axis=0)
    # The RMS distance to a cell's users can be computed exactly and approximates the mean distance.
    distance_sums = (
        np.sqrt(squared_distances(points, cells.mean) + cells.variance) @ membership
    )
    row_indices = np.arange(len(points))
    labels = find_nearest_centres(points, centres)
    intra_dist = distance_sums[row_indices, labels] / np.maximum(sizes[labels] - 1, 1)
    distance_sums[row_indices, labels] = np.inf
    inter_dist = (distance_sums / sizes).min(axis=1)
    return np.where(
        sizes[labels] > 1,
        (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
        0,
    )[:, None]
