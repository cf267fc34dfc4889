"""Segmentation model: robust scaling, k-means clustering and VIP segment selection."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.functions.aggregates import means
from regulars.functions.formulas import double, ratio_or_zero, squared_distance
from regulars.operators.cells import PointCloud
from regulars.operators.kmeans import fit_kmeans
from regulars.operators.metrics import mark_best
from regulars.operators.scaling import Scaler, fit_robust_scaler
from regulars.sources import files
from regulars.sources.local import local_frame

# Per-customer order metrics used as clustering features.
SEGMENT_FEATURES = (
    "total_sales_amount",
    "total_order_count",
    "avg_order_amount",
    "avg_quantity_per_order",
    "total_quantity",
    "active_days",
    "order_frequency",
    "monetary_per_day",
    "days_since_last_order",
    "avg_days_between_orders",
    "recency_ratio",
)
# Recency, frequency and monetary (RFM) features used for density-based clustering.
DENSITY_FEATURES = ("order_frequency", "total_sales_amount", "days_since_last_order")

# The weight of each segment mean in the VIP score.
VIP_WEIGHTS = {
    "total_sales_amount": 0.35,
    "revisit_count": 0.25,
    "order_frequency": 0.15,
    "total_order_count": 0.15,
    "avg_days_between_orders": 0.10,
}
_LOWER_IS_BETTER = ("avg_days_between_orders",)


def paying_users(user_stats: DataFrame) -> DataFrame:
    """Filter to users with at least one paid order, since only they can be segmented."""
    return user_stats.filter("avg_order_amount IS NOT NULL")


def scaled_point_cloud(users: DataFrame, scaler: Scaler) -> PointCloud:
    """Build a point cloud from the users' scaled segment features."""
    return PointCloud(
        users, "user_id", [scaler.formula(name) for name in SEGMENT_FEATURES]
    )


@dataclass(frozen=True)
class SegmentModel:
    """K-means segments numbered by ascending spend. Empty if fitted on too few users."""

    scaler: Scaler
    centres: list[list[float]]
    vip_segment: int = -1

    @classmethod
    def fit(cls, users: DataFrame, num_segments: int, seed: int) -> "SegmentModel":
        """Fit the model on the order metrics of paying users."""
        scaler = fit_robust_scaler(users, SEGMENT_FEATURES)
        with scaled_point_cloud(users, scaler) as cloud:
            fits_by_k = fit_kmeans(cloud, [num_segments], seed)
        if not fits_by_k:
            return cls(scaler, [])
        segments = (
            cls(scaler, fits_by_k[num_segments].centres.tolist())
            .vip_scores(users)
            .collect()
        )
        segments.sort(key=lambda row: (row.total_sales_amount, row.centre))
        scores = [row.vip_score for row in segments]
        return cls(scaler, [row.centre for row in segments], scores.index(max(scores)))

    def assign(self, users: DataFrame) -> DataFrame:
        """Assign each user to the nearest centre, adding `segment`, `distance` and `is_vip`."""
        if not self.centres:
            empty_df = users.limit(0)
            return empty_df.selectExpr(
                "*", "0 AS segment", "0D AS distance", "false AS is_vip"
            )
        scaled_cols = [f"_{name}" for name in SEGMENT_FEATURES]
        sq_distances_sql = ", ".join(
            squared_distance(scaled_cols, map(double, centre))
            for centre in self.centres
        )
        return (
            users.selectExpr(
                "*", *(f"{self.scaler.formula(f)} AS _{f}" for f in SEGMENT_FEATURES)
            )
            .selectExpr(*users.columns, f"array({sq_distances_sql}) AS _gaps")
            .selectExpr(
                *users.columns,
                "int(array_position(_gaps, array_min(_gaps)) - 1) AS segment",
                "sqrt(array_min(_gaps)) AS distance",
            )
            .selectExpr("*", f"segment = {self.vip_segment} AS is_vip")
        )

    def members(self, users: DataFrame) -> DataFrame:
        """Return only `user_id` and the columns added by `assign`."""
        return self.assign(users).select("user_id", "segment", "distance", "is_vip")

    def centre_formula(self) -> str:
        """Return SQL for the centre of the row's `segment`, as an array of scaled features."""
        centres_sql = ", ".join(
            f"array({', '.join(map(double, centre))})" for centre in self.centres
        )
        return f"get(CAST(array({centres_sql}) AS array<array<double>>), segment)"

    def vip_scores(self, users: DataFrame) -> DataFrame:
        """Score each segment by a weighted sum of its means, min-max normalised across segments."""

        def normalise(name: str) -> str:
            min_sql = f"min({name}) OVER ()"
            max_sql = f"max({name}) OVER ()"
            normalised_sql = ratio_or_zero(
                f"{name} - {min_sql}", f"{max_sql} - {min_sql}"
            )
            return (
                f"(1 - {normalised_sql})"
                if name in _LOWER_IS_BETTER
                else normalised_sql
            )

        score_sql = " + ".join(
            f"{double(w)} * {normalise(name)}" for name, w in VIP_WEIGHTS.items()
        )
        scored = self.means(users, tuple(VIP_WEIGHTS)).selectExpr(
            "*", f"{score_sql} AS vip_score"
        )
        return mark_best(scored, "vip_score", "segment").withColumnRenamed(
            "is_best", "is_vip"
        )

    def means(self, users: DataFrame, columns: tuple[str, ...]) -> DataFrame:
        """Return each segment's `centre`, `user_count` and unscaled means of `columns`."""
        return (
            self.assign(users)
            .groupBy("segment")
            .agg(F.expr("count(*) AS user_count"), *means(*columns))
            .selectExpr(
                "segment", f"{self.centre_formula()} AS centre", "user_count", *columns
            )
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the scaler, centres and VIP segment as JSON."""
        files.write_json(spark, f"{folder}/segments.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SegmentModel":
        """Load a model written by `save`."""
        params = files.read_json(spark, f"{folder}/segments.json")
        return cls(Scaler(**params["scaler"]), params["centres"], params["vip_segment"])


def elbow_curve(users: DataFrame, max_segments: int, seed: int) -> DataFrame:
    """Compute the k-means inertia and centres for each k from 1 to `max_segments`."""
    with scaled_point_cloud(users, fit_robust_scaler(users, SEGMENT_FEATURES)) as cloud:
        fits_by_k = fit_kmeans(cloud, range(1, max_segments + 1), seed)
    return local_frame(
        users.sparkSession,
        [(k, fit.inertia, fit.centres.tolist()) for k, fit in fits_by_k.items()],
        "k int, inertia double, centres array<array<double>>",
    )
