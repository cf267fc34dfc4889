"""Cuisine classification, outlier removal, order and restaurant features, and related reports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regulars.operators.histogram import histogram
from regulars.operators.profiling import describe_columns
from regulars.operators.ranking import with_rank
from regulars.orders import cleaning, cuisines, features, listings, outliers, reports
from regulars.plans.analysis import Analysis
from regulars.settings import DEFAULTS, Settings
from regulars.sources.outputs import Output
from regulars.sources.scratch import materialise

HISTOGRAM_BINS = 50


def order_cuisines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each clean order into its classified cuisine entries, omitting discarded entries.

    One row per order and entry. An order produces no rows if all its entries are discarded (for
    example, as promotional text).
    """
    analysis = Analysis(spark, data_dir)
    return cuisines.expand_orders(analysis.clean_orders, analysis.cuisine_entries)


def unmapped_cuisine_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cuisine tokens that map to none of the twelve categories, to help maintain the mapping.

    One row per token, with its entry, order and restaurant counts.
    """
    analysis = Analysis(spark, data_dir)
    tokens = cuisines.unmapped_tokens(analysis.clean_orders, analysis.cuisine_entries)
    return with_rank(tokens, [F.desc("row_count"), "token"])


def outlier_bounds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute exact outlier bounds and outlier counts for log-scaled quantity, amount and cost.

    One row per measure. Each order is weighted by its number of cuisine entries.
    """
    analysis = Analysis(spark, data_dir, settings)
    return outliers.fence_report(analysis.measure_tally, analysis.fences)


def approx_outlier_bounds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate outlier bounds from quantile sketches, with exact counts of the rows outside them.

    Use instead of `outlier_bounds` when a measure's cardinality is too high for exact value counts.
    """
    orders = Analysis(spark, data_dir).classified_orders()
    bounds = outliers.estimated_fences(orders, settings.fence_factor)
    return outliers.fence_report(outliers.unpivot_measures(orders), bounds)


def inlier_order_cuisines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the cuisine entries of orders within all outlier bounds, and report removal counts.

    All bounds are computed on the unfiltered rows, and an order's entries are kept or dropped
    together. The counts are written to `outlier_report`.
    """
    analysis = Analysis(spark, data_dir, settings)
    removal_counts = outliers.removal_counts(
        analysis.classified_orders(), analysis.fences
    )
    Output.named(spark, output_dir, "outlier_report").save_report(removal_counts)
    return cuisines.expand_orders(analysis.inlier_orders(), analysis.cuisine_entries)


def measure_histograms(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute histograms of quantity, amount and cost: raw, and log-scaled without outliers.

    Uses 50 equal-width bins per stage and measure, including empty bins, to show the effect of
    outlier removal.
    """
    analysis = Analysis(spark, data_dir, settings)
    inlier_counts = materialise(
        outliers.count_measure_values(analysis.inlier_orders()), "inlier_tally"
    )
    series_template = "struct('{}' AS stage, series AS measure) AS series"
    raw_df = analysis.measure_tally.selectExpr(
        series_template.format("raw"), "value", "weight"
    )
    log_df = inlier_counts.selectExpr(
        series_template.format("log"), "log1p(value) AS value", "weight"
    )
    return histogram(raw_df.unionByName(log_df), HISTOGRAM_BINS).selectExpr(
        "series.*", "bin", "bin_start", "bin_end", "weight AS row_count"
    )


def distinct_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate the clean inlier orders, keeping the first per restaurant, user and day.

    Later orders with the same key are dropped, not aggregated. All order and customer features are
    derived from these rows.
    """
    return Analysis(spark, data_dir, settings).distinct_orders(*listings.DETAIL_COLUMNS)


def cleaning_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the rows, orders, users and restaurants remaining after each cleaning stage.

    Five rows, from the raw export to the deduplicated orders, each with the number of orders
    dropped since the previous stage.
    """
    analysis = Analysis(spark, data_dir, settings)
    listings_df = analysis.standard_listings.select("r_id", "complete")
    lookup_df = listings_df.join(
        analysis.menus.select("r_id", "cost", "entry_count"), "r_id", "left"
    )
    validated_df = cleaning.validate_orders(
        analysis.tables["food_orders"], materialise(lookup_df, "listings")
    )
    return reports.funnel(validated_df, outliers.is_inlier(analysis.fences))


def order_spend_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Derive calendar fields, cost tertile, price per item and spending level of each order.

    One row per distinct order. The spending level compares the price per item with the restaurant's
    typical cost.
    """
    orders = materialise(
        Analysis(spark, data_dir, settings).distinct_orders("cost"), "orders"
    )
    return features.with_spend_features(orders).select(
        "order_no", *features.SPEND_FEATURES
    )


def order_rating_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Derive rating level, review volume and value for money of each order's restaurant.

    One row per distinct order. Value for money is the typical cost per rating point.
    """
    orders = Analysis(spark, data_dir, settings).distinct_orders(
        "rating", "rating_count", "cost"
    )
    return features.with_rating_features(orders).select(
        "order_no", *features.RATING_FEATURES
    )


def restaurant_cuisine_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Derive each restaurant's cuisine features: category flags, diversity and focus ratios.

    One row per restaurant with an inlier order. Only the twelve known categories are included.
    """
    return Analysis(spark, data_dir, settings).restaurant_features


def enriched_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the wide table of distinct orders with all order, customer and restaurant features.

    Demographics, lifetime value and habits are populated only for repeat customers with an account.
    """
    orders = Analysis(spark, data_dir, settings).enriched_orders.joined()
    return Output.named(spark, output_dir, "enriched_orders").save_table(orders)


def distinct_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the categorical and array columns of the wide order table by cardinality.

    Shows which columns can be one-hot encoded. For array columns, distinct elements are counted.
    """
    counts = Analysis(spark, data_dir, settings).enriched_orders.distinct_counts()
    rank = F.row_number().over(Window.orderBy(F.desc("distinct_values"), "column_name"))
    return counts.withColumn("rank", rank)


def table_shapes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the row count and schema (column position, name and type) of the main derived tables."""
    analysis = Analysis(spark, data_dir, settings)
    tables = {
        "clean_orders": analysis.clean_orders,
        "enriched_orders": analysis.enriched_orders.joined(),
        "user_features": analysis.features_of(analysis.detailed_orders),
    }
    summaries = [
        describe_columns(df).selectExpr(f"'{name}' AS table_name", "*")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, summaries)


def region_month_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the dashboard extract of orders, buyers and sales by region and month, with totals.

    Subtotals have 'All' as their region or month. Buyers and restaurants are exact distinct counts
    at each grouping level, so they are not additive across levels.
    """
    orders = Analysis(spark, data_dir, settings).distinct_orders("region")
    sales = reports.sales_by_region_and_month(orders)
    return Output.named(spark, output_dir, "region_month_sales").save_csv(sales)
