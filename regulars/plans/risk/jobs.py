"""Churn risk by segment, behaviour and attribute, and the win-back mailing list."""

from pyspark.sql import DataFrame, SparkSession

from regulars.churn import risk
from regulars.customers.habits import HABIT_COLUMNS
from regulars.customers.profiles import get_email_addresses
from regulars.plans.analysis import Analysis
from regulars.segments.model import SegmentModel, paying_users
from regulars.settings import DEFAULTS, Settings
from regulars.sources.outputs import Output
from regulars.sources.scratch import materialise


def segment_risk_shares(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cross-tabulate test customers by segment and risk level.

    Returns one row per segment and risk level, showing how much of the VIP segment is at risk.
    """
    analysis = Analysis(spark, data_dir, settings)
    return risk.shares_by_segment(
        analysis.segmented_test_scores, analysis.segment_model
    )


def risk_feature_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile the ordering behaviour of low-, mid- and high-risk test customers.

    Returns one row per risk level and feature, with the feature's mean.
    """
    analysis = Analysis(spark, data_dir, settings)
    risk_levels = analysis.test_scores.select("user_id", "risk_level")
    return risk.behaviour_by_level(
        risk_levels.join(analysis.order_statistics, "user_id")
    )


def risk_label_mix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the churn label distribution of test customers at each risk level.

    The levels are useful if the churn rate increases from 'low' to 'high'.
    """
    return risk.labels_by_level(Analysis(spark, data_dir, settings).test_scores)


def risk_score_histogram(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build churn probability histograms for all test customers and for the VIP subset.

    Uses 100 equal-width bins per cohort, to show where the risk thresholds fall.
    """
    return risk.probability_histogram(
        Analysis(spark, data_dir, settings).segmented_test_scores
    )


def churn_rate_by_attribute(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the observed churn rate by gender, marital status, occupation, region and taste.

    Returns one row per attribute and value, over all labelled customers who have a value.
    """
    users = paying_users(Analysis(spark, data_dir, settings).user_features)
    return risk.churn_rates(users.filter("churn IS NOT NULL"))


def vip_churn_rate_by_attribute(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the observed churn rate by customer attribute within the VIP segment."""
    features = Analysis(spark, data_dir, settings).user_features.drop(*HABIT_COLUMNS)
    users = materialise(paying_users(features), "paying_users")
    segmented = SegmentModel.fit(users, settings.segments, settings.seed).assign(users)
    return risk.churn_rates(segmented.filter("is_vip AND churn IS NOT NULL"))


def vip_mailing_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank VIP customers by sales at risk and export a mailing list. Does not send email.

    Sales at risk are a customer's past sales times their churn probability. The export contains
    mid- and high-risk customers with a usable email address.
    """
    analysis = Analysis(spark, data_dir, settings)
    addresses = get_email_addresses(analysis.tables["app_users"])
    targets = risk.build_mailing_list(analysis.segmented_scores, addresses)
    Output.named(spark, output_dir, "vip_mailing_list").save_csv(
        targets.filter("send").drop("send")
    )
    return targets
