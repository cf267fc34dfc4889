"""The manually maintained city-to-region mapping and reports on its order coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regulars.operators.ranking import top_n, with_rank

TOP_CITY_COUNT = 10


def merge_batches(city_regions: DataFrame) -> DataFrame:
    """Return one row per city from its latest batch, breaking ties alphabetically by region."""
    return city_regions.groupBy("city").agg(
        F.expr("min_by(region, (-bigint(priority), region)) AS region"),
        F.expr("max(priority) AS priority"),
        F.expr("count(*) AS entries"),
        F.expr("min(region) != max(region) AS conflicting"),
    )


def orders_per_city(clean_orders: DataFrame) -> DataFrame:
    """Count orders per `city` and `region`, the only order data the coverage reports need."""
    return clean_orders.groupBy("city", "region").agg(F.count("*").alias("order_count"))


def top_cities_by_orders(
    city_orders: DataFrame, limit: int = TOP_CITY_COUNT
) -> DataFrame:
    """Return the top cities by order count, each with the total number of distinct cities."""
    return top_n(city_orders, [F.desc("order_count"), "city"], limit).withColumn(
        "distinct_cities", city_orders.selectExpr("count(*)").scalar()
    )


def coverage_by_batch(city_orders: DataFrame, city_regions: DataFrame) -> DataFrame:
    """Report cumulative mapped orders and remaining unmapped cities after each mapping batch."""
    increments = _with_first_batch(city_orders, city_regions).selectExpr(
        "first_batch AS priority", "order_count AS orders", "1 AS cities"
    )
    batches = city_regions.selectExpr("priority", "0L AS orders", "0 AS cities")
    cumulative_window = "OVER (ORDER BY priority NULLS LAST)"
    return (
        increments.unionByName(batches)
        .groupBy("priority")
        .agg(F.sum("orders").alias("orders"), F.sum("cities").alias("cities"))
        .selectExpr(
            "priority",
            "sum(orders) OVER () AS order_count",
            f"sum(orders) {cumulative_window} AS mapped_orders",
            f"try_divide(sum(orders) {cumulative_window}, sum(orders) OVER ()) AS coverage",
            f"sum(cities) OVER () - sum(cities) {cumulative_window} AS unmapped_cities",
        )
        .filter("priority IS NOT NULL")
    )


def unmapped_by_batch(
    city_orders: DataFrame, city_regions: DataFrame, limit: int = TOP_CITY_COUNT
) -> DataFrame:
    """Rank unmapped cities by order count: the top `limit` after each batch, all after the last."""
    sort_order = [F.desc("order_count"), "city"]

    def top_n_per_group(df: DataFrame, group_column: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(group_column).orderBy(*sort_order)
        )
        return df.withColumn("rank", rank).filter(f"rank <= {limit}")

    cities = _with_first_batch(city_orders, city_regions)
    earlier_batches = city_regions.selectExpr(
        "array_remove(collect_set(priority), max(priority))"
    )
    # Cities sharing a first batch are mapped together, so only their top N can be in any top N.
    earlier_candidates = (
        top_n_per_group(cities, "first_batch")
        .withColumn("priorities", earlier_batches.scalar())
        .withColumn("priority", F.explode("priorities"))
        .filter("first_batch IS NULL OR priority < first_batch")
    )
    final_unmapped = with_rank(
        cities.filter("first_batch IS NULL"), sort_order
    ).withColumn("priority", city_regions.selectExpr("max(priority)").scalar())
    columns = ("priority", "rank", "city", "order_count")
    return (
        top_n_per_group(earlier_candidates, "priority")
        .select(*columns)
        .unionByName(final_unmapped.select(*columns))
    )


def _with_first_batch(city_orders: DataFrame, city_regions: DataFrame) -> DataFrame:
    first_batches = city_regions.groupBy("city").agg(
        F.min("priority").alias("first_batch")
    )
    return city_orders.join(first_batches, "city", "left")
