"""Jobs that ingest the order and restaurant feeds and upsert them into stored tables."""

from pyspark.sql import DataFrame, SparkSession

from regulars.ingest.feeds import LandedFeed
from regulars.ingest.refresh import (
    RegionMappedOrders,
    init_lifetime_values,
    sync_lifetime_values,
)
from regulars.ingest.upserts import UpsertTable
from regulars.operators.checks import require_unique
from regulars.operators.dedup import first_row
from regulars.plans.analysis import Analysis
from regulars.settings import DEFAULTS, Settings
from regulars.sources.outputs import Output
from regulars.sources.records import ORDER_RECORD, RESTAURANT_RECORD
from regulars.sources.tables import read_table

_LAYOUTS = {"order_feed": ORDER_RECORD, "restaurant_feed": RESTAURANT_RECORD}


def order_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw order records, quarantine invalid ones and return each line's status.

    Invalid lines keep their raw text so they can be fixed and resubmitted. Reruns append only new
    lines.
    """
    return _land_feed(spark, data_dir, output_dir, "order_feed").lines()


def restaurant_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw listing records, quarantine invalid ones and return each line's status.

    String values are stored exactly as received; the licence, link and menu fields are dropped.
    Reruns append only new lines.
    """
    return _land_feed(spark, data_dir, output_dir, "restaurant_feed").lines()


def order_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected orders from the feed and return the updated order table.

    The table is initialised from the order export. The latest valid record for an order overwrites
    its entire row; `change` indicates whether a row was 'kept', 'updated' or 'inserted'.
    """
    table = _load_order_table(spark, data_dir, output_dir)
    table.merge_drops(_land_feed(spark, data_dir, output_dir, "order_feed"))
    return table.read()


def restaurant_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and changed listings from the feed and return the updated restaurant table.

    The table is initialised with each restaurant's first listing. The latest valid record for a
    restaurant overwrites its entire row; `change` indicates whether a row was 'kept', 'updated' or
    'inserted'.
    """
    table = UpsertTable(Output.named(spark, output_dir, "restaurants"), "id")
    listings_df = read_table(spark, data_dir, "restaurants").filter("id IS NOT NULL")
    table.start_from(
        first_row(listings_df, ["id"], "row_no").select(*RESTAURANT_RECORD.kept)
    )
    table.merge_drops(_land_feed(spark, data_dir, output_dir, "restaurant_feed"))
    restaurants = table.read()
    require_unique(restaurants, "id")
    return restaurants


def user_ltv_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refresh stored lifetime values from the order feed, keeping each user's previous churn label.

    A correction can change an order's user or date, so users may be inserted or deleted. A newer
    maximum order date advances the reference date for all users, including those with no new
    orders.
    """
    order_table = _load_order_table(spark, data_dir, output_dir)
    ltv_output = Output.named(spark, output_dir, "current_lifetime_values")
    init_lifetime_values(
        ltv_output, read_table(spark, data_dir, "food_orders"), settings.churn_rule
    )
    order_table.merge_drops(_land_feed(spark, data_dir, output_dir, "order_feed"))
    return sync_lifetime_values(ltv_output, order_table, settings.churn_rule)


def region_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill regions on the stored clean orders and return the orders whose region changed.

    The first run stores the orders. Rerun whenever a batch is added to the city-region mapping.
    """
    analysis = Analysis(spark, data_dir)
    order_table = RegionMappedOrders(Output.named(spark, output_dir, "mapped_orders"))
    if not order_table.exists():
        order_table.store(analysis.clean_orders)
    return order_table.apply_map(analysis.region_map)


def _land_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None, name: str
) -> LandedFeed:
    feed = LandedFeed(spark, output_dir, name, _LAYOUTS[name])
    feed.take(read_table(spark, data_dir, name))
    return feed


def _load_order_table(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> UpsertTable:
    table = UpsertTable(Output.named(spark, output_dir, "orders"), "order_no")
    table.start_from(read_table(spark, data_dir, "food_orders"))
    return table
