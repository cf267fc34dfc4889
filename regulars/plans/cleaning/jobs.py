"""Jobs for listing and order cleaning, city-region mapping and raw data profiling."""

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession

from regulars.operators.checks import require_count
from regulars.operators.profiling import approx_column_profile
from regulars.orders import cleaning, regions, reports
from regulars.plans.analysis import Analysis
from regulars.sources.outputs import Output
from regulars.sources.schemas import PERSONAL_COLUMNS
from regulars.sources.scratch import materialise
from regulars.sources.tables import Tables


def city_region_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the city-region mapping batches, with later batches taking precedence.

    One row per city. `conflicting` flags cities that have been mapped to more than one region and
    should be reviewed.
    """
    region_map = Analysis(spark, data_dir).region_map
    return Output.named(spark, output_dir, "region_map").save_table(region_map)


def restaurant_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated listings with a standardised city, region, and numeric cost and rating.

    One row per restaurant, from its first listing. Order cleaning keeps only orders whose listing
    is `complete`.
    """
    return Analysis(spark, data_dir).standard_listings


def clean_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join orders to listings and filter out incomplete, USD and negative-amount orders.

    Orders with zero amounts, unknown users or unmapped cities are retained, as are duplicates.
    Counts per rejection reason are written to `cleaning_report`.
    """
    analysis = Analysis(spark, data_dir)
    observation = Observation()
    validated_df = cleaning.validate_orders(
        analysis.tables["food_orders"], analysis.listings
    )
    clean_df = cleaning.kept(
        cleaning.observe_rejection_counts(validated_df, observation)
    )
    saved_df = Output.named(spark, output_dir, "clean_orders").save_table(clean_df)
    Output.named(spark, output_dir, "cleaning_report").save_report(observation.get)
    return saved_df


def rejected_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every order that fails validation, with its rejection reason.

    Rows are unchanged. They are published only if the valid and rejected row counts reconcile with
    the input count.
    """
    analysis = Analysis(spark, data_dir)
    observation = Observation()
    orders = analysis.tables["food_orders"]
    validated_df = cleaning.validate_orders(
        orders, analysis.listings.select("r_id", "complete")
    )
    rejected_df = cleaning.filter_rejected_orders(
        cleaning.observe_rejection_counts(validated_df, observation)
    )

    def reconcile_counts(saved_df: DataFrame) -> None:
        processed_count = observation.get["kept"] + saved_df.count()
        require_count(processed_count, orders.count(), "kept or rejected orders")

    return Output.named(spark, output_dir, "rejected_orders").save_table(
        rejected_df, reconcile_counts
    )


def region_coverage_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of orders with a region after each mapping batch.

    One row per batch, over all clean orders. Shows whether extending the mapping is still
    worthwhile.
    """
    analysis = Analysis(spark, data_dir)
    city_orders = regions.orders_per_city(analysis.clean_orders)
    return regions.coverage_by_batch(city_orders, analysis.tables["city_regions"])


def unmapped_cities_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top unmapped cities by order count after each batch, as candidates for the next.

    Returns ten cities for each earlier batch, and all remaining cities for the latest batch.
    """
    analysis = Analysis(spark, data_dir)
    city_orders = materialise(
        regions.orders_per_city(analysis.clean_orders), "city_orders"
    )
    return regions.unmapped_by_batch(city_orders, analysis.tables["city_regions"])


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cities by clean order count, with the total number of cities."""
    city_orders = regions.orders_per_city(Analysis(spark, data_dir).clean_orders)
    return regions.top_cities_by_orders(materialise(city_orders, "city_orders"))


def unrated_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of clean orders placed at restaurants without a rating."""
    return reports.unrated_orders(Analysis(spark, data_dir).clean_orders)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the raw orders and their raw listings.

    An order with no matching listing counts as missing in all listing columns, so this previews how
    much data cleaning will drop.
    """
    tables = Tables(spark, data_dir)
    return reports.missing_values(tables["food_orders"], tables["restaurants"])


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the three raw tables in one scan each: row, null and approximate distinct counts.

    One row per table and column, excluding PII columns. Distinct counts have a relative error of
    about 1%.
    """
    tables = Tables(spark, data_dir)
    raw_tables = {
        "food_orders": tables["food_orders"],
        "restaurants": tables["restaurants"],
        "app_users": tables["app_users"].drop(*PERSONAL_COLUMNS),
    }
    profiles = [
        approx_column_profile(df).selectExpr(f"'{name}' AS table_name", "*")
        for name, df in raw_tables.items()
    ]
    return reduce(DataFrame.unionByName, profiles)
