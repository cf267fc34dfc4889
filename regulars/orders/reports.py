"""Summaries of order tables for data-quality reviews and dashboards."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.functions.aggregates import sums
from regulars.operators.dedup import first_row
from regulars.operators.joins import join_dimension
from regulars.operators.profiling import null_counts
from regulars.orders.cleaning import VISIT_KEY
from regulars.orders.listings import UNRATED
from regulars.sources.local import local_frame
from regulars.sources.scratch import materialise

UNMAPPED = "Unmapped"
FUNNEL_STAGES = ("raw", "clean", "cuisines", "inliers", "distinct")
_PROFILED_COLUMNS = (
    "id",
    "name",
    "city",
    "rating",
    "rating_count",
    "cost",
    "cuisine",
    "address",
)


def missing_values(orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Count nulls per column after joining raw orders to their restaurant's first listing."""
    # Only nullness matters, so replace values with flags to keep the strings out of the join.
    presence_flags = restaurants.filter("id IS NOT NULL").selectExpr(
        "row_no",
        "id AS r_id",
        *(f"if({name} IS NULL, NULL, true) AS {name}" for name in _PROFILED_COLUMNS),
    )
    joined = join_dimension(
        orders, first_row(presence_flags, ["r_id"], "row_no"), "r_id", "order_no"
    )
    return null_counts(joined.drop("order_no", "row_no")).selectExpr(
        "*", "try_divide(null_count, row_count) AS null_share"
    )


def unrated_orders(clean_orders: DataFrame) -> DataFrame:
    """Return a single row with the count and share of orders at unrated restaurants."""
    return clean_orders.selectExpr(
        "count(*) AS order_count", f"count_if(rating = '{UNRATED}') AS unrated_orders"
    ).selectExpr("*", "try_divide(unrated_orders, order_count) AS unrated_share")


def funnel(validated_orders: DataFrame, inlier_predicate: str) -> DataFrame:
    """Count the rows, orders, users and restaurants remaining at each of the `FUNNEL_STAGES`.

    `validated_orders` holds all orders with their rejection reason, cost and `entry_count`. Each
    stage is a subset of the previous one, so only the last stage reached by each order, user and
    restaurant is needed. Inliers count as reaching the final stage, since deduplication never
    removes a user or restaurant.
    """
    orders = validated_orders.selectExpr(
        *VISIT_KEY,
        "entry_count",
        f"""CASE WHEN reason IS NOT NULL THEN 1
                 WHEN entry_count IS NULL THEN 2
                 WHEN {inlier_predicate} THEN 5
                 ELSE 3 END AS reach""",
    )
    orders = materialise(orders, "order_reach")

    def max_stage_by_key(key: str, metric: str) -> DataFrame:
        max_stages = (
            orders.dropna(subset=key).groupBy(key).agg(F.max("reach").alias("reach"))
        )
        return max_stages.selectExpr("reach", f"1 AS {metric}")

    metric_dfs = [
        orders.selectExpr("reach", "1 AS orders", "entry_count AS entries"),
        orders.filter("reach = 5")
        .groupBy("reach", *VISIT_KEY)
        .agg(F.lit(1).alias("visits")),
        max_stage_by_key("user_id", "users"),
        max_stage_by_key("r_id", "restaurants"),
        # A zero-count placeholder row ensures that empty stages still appear.
        local_frame(validated_orders.sparkSession, [(5,)], "reach int"),
    ]
    metrics = ("orders", "entries", "visits", "users", "restaurants")
    totals = [F.expr(f"coalesce(sum({metric}), 0) AS {metric}") for metric in metrics]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs)
        .groupBy("reach")
        .agg(*totals)
        .selectExpr("*", "explode(sequence(1, reach)) AS stage_no")
        .groupBy("stage_no")
        .agg(*totals)
        .selectExpr(
            "stage_no",
            f"element_at(array{FUNNEL_STAGES}, stage_no) AS stage",
            "element_at(array(orders, orders, entries, entries, visits), stage_no) AS row_count",
            "if(stage_no = 5, visits, orders) AS order_count",
            "users AS user_count",
            "restaurants AS restaurant_count",
        )
        .selectExpr(
            "*",
            "coalesce(lag(order_count) OVER (ORDER BY stage_no) - order_count, 0) AS orders_lost",
            "try_divide(order_count, first(order_count) OVER (ORDER BY stage_no)) AS kept_share",
        )
    )


def sales_by_region_and_month(orders: DataFrame) -> DataFrame:
    """Aggregate orders, buyers, restaurants and sales by region and month, with all subtotals.

    Orders are pre-aggregated to one row per region, month and entity (buyer or restaurant). Each
    entity's first row per region, per month and overall is then flagged, so subtotals count flags
    instead of holding distinct IDs in memory. Each entity has at most one row per region and month
    to sort.
    """
    # An explicit count stops AQE from coalescing partitions by their much smaller compressed size.
    num_partitions = int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entity_rows = orders.selectExpr(
        f"coalesce(region, '{UNMAPPED}') AS region",
        "trunc(order_date, 'month') AS month",
        """stack(2, true, user_id, 1, sales_amount, false, r_id, 0, 0D)
           AS (is_buyer, party, order_count, total_sales)""",
    )
    totals = sums("order_count", "total_sales")
    entity_key = ["is_buyer", "party"]

    def is_first_in_group(group_column: str, sort_column: str) -> str:
        window = f"OVER (PARTITION BY is_buyer, party ORDER BY {group_column}, {sort_column})"
        return f"row_number() {window} = 1 OR NOT lag({group_column}) {window} <=> {group_column}"

    def count_distinct_entities(entity_filter: str, alias: str) -> Column:
        flags = ("true", "first_in_region", "first_in_month", "first_overall")
        counts = F.array(
            *(F.expr(f"count_if({entity_filter} AND {flag})") for flag in flags)
        )
        return counts[F.grouping_id().cast("int")].alias(alias)

    return (
        entity_rows.repartition(num_partitions, *entity_key, "month")
        .groupBy(*entity_key, "region", "month")
        .agg(*totals)
        .repartition(num_partitions, *entity_key)
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY is_buyer, party ORDER BY region, month) = 1"
            " AS first_overall",
            f"{is_first_in_group('region', 'month')} AS first_in_region",
            f"{is_first_in_group('month', 'region')} AS first_in_month",
        )
        .cube("region", "month")
        .agg(
            *totals,
            count_distinct_entities("is_buyer", "user_count"),
            count_distinct_entities("NOT is_buyer", "restaurant_count"),
        )
        .selectExpr(
            """CASE WHEN region IS NULL AND month IS NULL THEN 'total'
                    WHEN region IS NULL THEN 'month'
                    WHEN month IS NULL THEN 'region'
                    ELSE 'region_month' END AS level""",
            "coalesce(region, 'All') AS region",
            "coalesce(date_format(month, 'yyyy-MM'), 'All') AS month",
            "order_count",
            "user_count",
            "restaurant_count",
            "total_sales",
            "total_sales / order_count AS avg_order_amount",
        )
    )
