"""Churn risk reports over scored and segmented customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.functions.aggregates import means
from regulars.operators.histogram import histogram
from regulars.operators.ranking import with_rank
from regulars.segments.model import SegmentModel
from regulars.sources.local import local_frame
from regulars.sources.scratch import materialise

RISK_LEVELS = ("low", "mid", "high")
MAILING_RISK_LEVELS = ("mid", "high")
HISTOGRAM_BINS = 100
# Order metrics used to profile each risk level.
PROFILED_FEATURES = (
    "total_sales_amount",
    "avg_order_amount",
    "avg_quantity_per_order",
    "total_quantity",
    "revisit_count",
    "order_frequency",
    "avg_days_between_orders",
)
# Customer attributes used to break down churn rates.
COMPARED_ATTRIBUTES = (
    "gender",
    "marital_status",
    "occupation",
    "region",
    "preference_type",
)


def shares_by_segment(scores: DataFrame, model: SegmentModel) -> DataFrame:
    """Return the risk level distribution of each segment, including empty combinations."""
    grid = local_frame(
        scores.sparkSession,
        [
            (segment, level, segment == model.vip_segment)
            for segment in range(len(model.centres))
            for level in RISK_LEVELS
        ],
        "segment int, risk_level string, is_vip boolean",
    )
    counts = scores.groupBy("segment", "risk_level").agg(
        F.count("*").alias("user_count")
    )
    return (
        grid.join(F.broadcast(counts), ["segment", "risk_level"], "left")
        .fillna(0)
        .selectExpr(
            "*",
            "try_divide(user_count, sum(user_count) OVER (PARTITION BY segment)) AS share",
            "sum(user_count) OVER () AS test_users",
        )
    )


def behaviour_by_level(scores: DataFrame) -> DataFrame:
    """Return profiled feature means per risk level, raw and min-max scaled within the level."""
    min_expr, max_expr = (
        f"{agg}(mean_value) OVER (PARTITION BY risk_level)" for agg in ("min", "max")
    )
    return (
        scores.groupBy("risk_level")
        .agg(F.count("*").alias("user_count"), *means(*PROFILED_FEATURES))
        .unpivot(
            ["risk_level", "user_count"],
            list(PROFILED_FEATURES),
            "feature",
            "mean_value",
        )
        .selectExpr(
            "risk_level",
            "feature",
            f"int(array_position(array{RISK_LEVELS}, risk_level)) AS level_no",
            "user_count",
            "mean_value",
            f"try_divide(mean_value - {min_expr}, {max_expr} - {min_expr}) AS normalised",
        )
    )


def labels_by_level(scores: DataFrame) -> DataFrame:
    """Count the customers in each risk level who actually stayed and churned."""
    levels = local_frame(scores.sparkSession, zip(RISK_LEVELS), "risk_level string")
    counts = scores.groupBy("risk_level").agg(
        F.expr("count_if(churn = 0) AS stayed"),
        F.expr("count_if(churn = 1) AS churned"),
    )
    return (
        levels.join(F.broadcast(counts), "risk_level", "left")
        .fillna(0)
        .selectExpr(
            "*",
            "try_divide(100 * stayed, stayed + churned) AS stayed_percent",
            "try_divide(100 * churned, stayed + churned) AS churned_percent",
            "sum(stayed + churned) OVER () AS test_users",
            "sum(churned) OVER () AS test_churned",
        )
    )


def probability_histogram(scores: DataFrame) -> DataFrame:
    """Return a histogram of `predicted_prob` for the 'all' and 'vip' cohorts."""
    probabilities = materialise(
        scores.select("is_vip", "predicted_prob"), "probabilities"
    ).selectExpr(
        "explode(if(is_vip, array('all', 'vip'), array('all'))) AS series",
        "predicted_prob AS value",
        "1L AS weight",
    )
    return histogram(probabilities, HISTOGRAM_BINS).withColumnsRenamed(
        {"series": "cohort", "weight": "user_count"}
    )


def churn_rates(customers: DataFrame) -> DataFrame:
    """Return the actual churn rate for each compared attribute value, ranked per attribute."""
    rates = (
        customers.unpivot("churn", list(COMPARED_ATTRIBUTES), "attribute", "value")
        .filter("value IS NOT NULL")
        .groupBy("attribute", "value")
        .agg(F.count("*").alias("user_count"), F.expr("count_if(churn = 1) AS churned"))
        .selectExpr("*", "churned / user_count AS churn_rate")
    )
    return with_rank(rates, [F.desc("churn_rate"), "value"], by=["attribute"])


def build_mailing_list(scores: DataFrame, addresses: DataFrame) -> DataFrame:
    """Rank VIP customers by expected lost sales; `send` flags those to email."""
    columns = ("total_sales_amount", "predicted_prob", "risk_level")
    vip_customers = scores.filter("is_vip").selectExpr(
        "user_id", *columns, "predicted_prob * total_sales_amount AS sales_at_risk"
    )
    # Join email addresses last to keep them out of intermediate tables.
    ranked = with_rank(
        vip_customers, [F.desc("sales_at_risk"), "user_id"], kind="bigint"
    )
    return ranked.join(addresses, "user_id", "left").selectExpr(
        "user_id",
        "email",
        *columns,
        "sales_at_risk",
        "rank",
        f"email IS NOT NULL AND risk_level IN {MAILING_RISK_LEVELS} AS send",
    )
