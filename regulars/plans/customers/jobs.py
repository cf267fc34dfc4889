"""Customer profiles, lifetime value, churn labels, cuisine preferences and the feature table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from regulars.customers import cohorts, lapses, lifetime, taste
from regulars.operators.checks import require_unique
from regulars.orders.cuisines import category_flags
from regulars.plans.analysis import Analysis
from regulars.settings import DEFAULTS, Settings
from regulars.sources.outputs import Output
from regulars.sources.scratch import materialise
from regulars.sources.tables import read_table


def user_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one demographic profile per user from the user export, excluding PII.

    Deduplication keeps each user's first account row as is, including nulls and anomalous values.
    """
    profiles = Analysis(spark, data_dir).profiles
    return Output.named(spark, output_dir, "user_profiles").save_table(profiles)


def user_ltv_churn(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute lifetime value, recency and the churn label of repeat customers from raw orders.

    One row per user with at least two dated orders, in any currency. Only positive amounts count
    as sales. `settings.churn_rule` holds the two duration thresholds that define churn.
    """
    ltv_df = Analysis(spark, data_dir, settings).lifetime_values
    return Output.named(spark, output_dir, "lifetime_values").save_table(ltv_df)


def churn_rule_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare churn at inactivity thresholds of 30, 60, 100, 150 and 200 days.

    One row per threshold, with the sales of churned customers and the agreement with the current
    churn label.
    """
    return lifetime.compare_idle_thresholds(
        Analysis(spark, data_dir, settings).lifetime_values
    )


def monthly_churn_trend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the dashboard extract of churned, newly churned and reactivated customers by month.

    Each row evaluates the churn rule as of that month's end, so the last row is consistent with
    `user_ltv_churn`.
    """
    trend = lapses.monthly_trend(
        read_table(spark, data_dir, "food_orders"), settings.churn_rule
    )
    return Output.named(spark, output_dir, "monthly_churn_trend").save_csv(trend)


def cohort_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the dashboard extract of cohort retention, with cohorts defined by first-order month.

    One row per cohort and calendar month since its start, including months without orders, with the
    retention rate and cumulative sales per customer.
    """
    retention = cohorts.retention_by_cohort(
        Analysis(spark, data_dir, settings).distinct_orders()
    )
    return Output.named(spark, output_dir, "cohort_retention").save_csv(retention)


def user_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each repeat customer's most frequent order weekday and restaurant.

    Uses all raw orders that have a date.
    """
    return Analysis(spark, data_dir).habits


def user_cuisine_flags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Collect the cuisine categories that each user has ordered from, as an array and as flags.

    The array includes unmapped cuisine names, each treated as its own category. The flags cover the
    twelve known categories.
    """
    return Analysis(spark, data_dir, settings).user_categories.selectExpr(
        "*", *category_flags()
    )


def popular_categories(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top five cuisine categories by user count.

    `user_preferences` uses these as the baseline for how mainstream a user's preferences are.
    """
    categories = Analysis(spark, data_dir, settings).user_categories
    return taste.get_top_categories(materialise(categories, "user_categories"))


def user_preferences(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each user's cuisine preferences by diversity, popularity and cuisine group.

    One row per user with an inlier order. In the output column names, 'region' means a cuisine
    category, not a geographic region.
    """
    categories = materialise(
        Analysis(spark, data_dir, settings).user_categories, "user_categories"
    )
    return taste.with_preferences(categories, settings.cuisine_groups).drop(
        "categories"
    )


def user_order_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute spend, frequency and recency of each user from cleaned, deduplicated orders.

    Unlike `user_ltv_churn`, it includes users with one order, counts repeat visits by day, and
    uses the latest order date itself as the reference date for recency.
    """
    return Analysis(spark, data_dir, settings).order_statistics


def user_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export the customer feature table as CSV and return the data read back from the export.

    One row per user in the deduplicated orders, with order statistics, cuisine preferences and most
    frequent region. Demographics, habits and the churn label are populated only for repeat
    customers with an account.
    """
    features = Analysis(spark, data_dir, settings).user_features
    output = Output.named(spark, output_dir, "user_features")
    return output.save_csv(features, check=partial(require_unique, key="user_id"))
