"""Streaming jobs that validate, clean, deduplicate and aggregate incoming orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.functions.aggregates import sums
from regulars.operators.dedup import first_row, last_row
from regulars.orders import cleaning
from regulars.orders.listings import UNRATED
from regulars.orders.reports import UNMAPPED
from regulars.session import run_concurrently
from regulars.sources import records, schemas
from regulars.streaming.base import StreamJob

_LINE_COUNTS = ("line_count", *(f"{status}_lines" for status in records.STATUSES))
_DAILY_TOTALS = ("order_count", "total_sales", "unrated_orders")


def _sum_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Sum `columns`, grouping by all other columns."""
    group_keys = [name for name in df.columns if name not in columns]
    return df.groupBy(*group_keys).agg(*sums(*columns))


class FeedIngest(StreamJob):
    """Validates raw order records, upserts the valid ones and tracks data quality per file."""

    schema = schemas.FEED

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.orders = self.table(
            "orders", ["order_no"], lambda df: last_row(df, ["order_no"], "line_no")
        )
        self.health = self.table(
            "health", ["file_name"], lambda df: _sum_columns(df, *_LINE_COUNTS)
        )
        self.quarantine = self.table("quarantine")

    def process(self, batch_df: DataFrame, progress: dict[str, int]) -> None:
        parsed_df = records.parse_records(batch_df, records.ORDER_RECORD).persist()
        counts_df = parsed_df.selectExpr(
            "file_name",
            "1 AS line_count",
            *(
                f"int(status = '{status}') AS {status}_lines"
                for status in records.STATUSES
            ),
        )
        try:
            run_concurrently(
                self.spark,
                lambda: self.orders.apply(
                    records.filter_valid_records(parsed_df), progress
                ),
                lambda: self.quarantine.apply(
                    records.filter_invalid_records(parsed_df), progress
                ),
                lambda: self.health.apply(self.health.combine(counts_df), progress),
            )
        finally:
            parsed_df.unpersist()

    def result(self) -> DataFrame:
        """Return line counts by status and the current order count and amount per source file."""
        order_totals_df = (
            self.orders.read()
            .groupBy("file_name")
            .agg(
                F.expr("count(*) AS current_orders"),
                F.expr("sum(sales_amount) AS current_amount"),
            )
        )
        return self.health.read().join(order_totals_df, "file_name", "left").fillna(0)


class CleanOrders(StreamJob):
    """Appends clean orders to a table and quarantines the rest with their rejection reason."""

    def __init__(self, spark: SparkSession, output_dir: str, listings: DataFrame):
        super().__init__(spark, output_dir)
        self.listings = listings
        self.clean = self.table("clean_orders")
        self.quarantine = self.table("quarantine")

    def process(self, batch_df: DataFrame, progress: dict[str, int]) -> None:
        validated_df = cleaning.validate_orders(batch_df, self.listings).persist()
        try:
            self.clean.apply(cleaning.kept(validated_df), progress)
            self.quarantine.apply(
                cleaning.filter_rejected_orders(validated_df), progress
            )
        finally:
            validated_df.unpersist()

    def result(self) -> DataFrame:
        """Return all clean orders processed so far."""
        return self.clean.read()


class OrderDedup(StreamJob):
    """Deduplicates orders by restaurant, user and day, keeping the earliest even if it is late."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        dedup_key = cleaning.VISIT_KEY
        self.visits = self.table(
            "visits",
            dedup_key,
            lambda df: first_row(df, dedup_key, "order_no", copies="sum(copies)"),
        )

    def process(self, batch_df: DataFrame, progress: dict[str, int]) -> None:
        keyed_df = batch_df.dropna(subset=list(cleaning.VISIT_KEY)).selectExpr(
            "*", "1L AS copies"
        )
        self.visits.apply(self.visits.combine(keyed_df), progress)

    def result(self) -> DataFrame:
        """Return one order per visit, with the number of occurrences in `copies`."""
        return self.visits.read()


class RegionCoverage(StreamJob):
    """Maintains daily totals of clean orders per region, including updates to past days."""

    def __init__(self, spark: SparkSession, output_dir: str, listings: DataFrame):
        super().__init__(spark, output_dir)
        self.listings = listings
        self.days = self.table(
            "daily_totals",
            ["order_date", "region"],
            lambda df: _sum_columns(df, *_DAILY_TOTALS),
        )

    def process(self, batch_df: DataFrame, progress: dict[str, int]) -> None:
        orders_df = cleaning.filter_clean_orders(batch_df, self.listings).selectExpr(
            "order_date",
            f"coalesce(region, '{UNMAPPED}') AS region",
            "1 AS order_count",
            "sales_amount AS total_sales",
            f"int(rating = '{UNRATED}') AS unrated_orders",
        )
        self.days.apply(self.days.combine(orders_df), progress)

    def result(self) -> DataFrame:
        """Return totals per day and region, with each region's share of that day's orders."""
        share_expr = (
            "order_count / sum(order_count) OVER (PARTITION BY order_date) AS day_share"
        )
        return self.days.read().selectExpr("*", share_expr)
