"""The customer feature table.

These metrics are computed from cleaned, deduplicated orders. They share names with those in
`regulars.customers.lifetime`, which use raw orders and define the churn label, but several
are intentionally defined differently.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.customers.habits import HABIT_COLUMNS
from regulars.customers.profiles import DEMOGRAPHIC_COLUMNS
from regulars.customers.taste import PREFERENCE_TYPE_SQL
from regulars.sources.scratch import materialise

# For longer date ranges, a set of each user's order dates is smaller than a bitmap of all days.
MAX_BITMAP_DAYS = 2048


def get_order_date_range(orders: DataFrame) -> range:
    """Return the range from the first through the last order date, in days since 1970-01-01."""
    first_day, last_day = orders.select(
        *(agg_fn(F.unix_date("order_date")) for agg_fn in (F.min, F.max))
    ).first()
    return range(0) if first_day is None else range(first_day, last_day + 1)


def order_statistics(
    distinct_orders: DataFrame, date_range: range | None = None, **extra_aggs: Column
) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) metrics per user, plus any `extra_aggs`.

    Recency is relative to the latest order across all users. State per user is bounded by the
    number of days, not orders. Passing a `date_range` that covers all orders avoids a sort.
    """
    summaries = distinct_orders.groupBy("user_id").agg(
        F.expr("count(*) AS total_order_count"),
        F.expr("min(order_date) AS first_order_date"),
        F.expr("max(order_date) AS last_order_date"),
        F.expr("sum(sales_qty) AS total_quantity"),
        F.expr("sum(if(sales_amount > 0, sales_amount, 0D)) AS total_sales_amount"),
        F.expr("count_if(sales_amount > 0) AS paid_orders"),
        F.expr(f"{_distinct_order_days_sql(date_range)} AS order_days"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    summaries = materialise(summaries, "order_summaries")
    latest_day = summaries.selectExpr(
        "coalesce(max(unix_date(last_order_date)), 0)"
    ).first()[0]
    return summaries.selectExpr(
        "user_id",
        "total_order_count",
        "first_order_date",
        "last_order_date",
        "datediff(last_order_date, first_order_date) AS active_days",
        "total_quantity",
        "total_quantity / total_order_count AS avg_quantity_per_order",
        "total_sales_amount",
        "try_divide(total_sales_amount, paid_orders) AS avg_order_amount",
        f"{latest_day} - unix_date(last_order_date) AS days_since_last_order",
        "days_since_last_order / (active_days + 1) AS recency_ratio",
        "total_order_count / (active_days + 1) AS order_frequency",
        "total_sales_amount / (active_days + 1) AS monetary_per_day",
        "order_days - 1L AS revisit_count",
        "active_days / (total_order_count + 1) AS avg_days_between_orders",
        "revisit_count / (total_order_count + 1) AS revisit_rate",
        *extra_aggs,
    )


def _distinct_order_days_sql(date_range: range | None) -> str:
    """Build SQL to count distinct order dates. Unlike sets, bitmaps keep this a hash aggregation."""
    if not date_range or len(date_range) > MAX_BITMAP_DAYS:
        return "size(collect_set(order_date))"
    day_offset = f"(unix_date(order_date) - {date_range.start})"
    bitmaps = (
        f"bit_or(if(shiftright({day_offset}, 6) = {word_index}, shiftleft(1L, {day_offset} & 63), 0L))"
        for word_index in range(len(date_range[::64]))
    )
    return " + ".join(f"bit_count({bitmap})" for bitmap in bitmaps)


def known_customers(profiles: DataFrame, lifetime_values: DataFrame) -> DataFrame:
    """Return demographics and the churn label for repeat customers who still have an account."""
    return profiles.join(lifetime_values.select("user_id", "churn"), "user_id")


def build_feature_table(
    order_stats: DataFrame, profiles: DataFrame, habits: DataFrame
) -> DataFrame:
    """Build one feature row per user in `order_stats`, which must have `region` and `categories`.

    Demographic, habit and churn columns are null unless the user is in both `profiles` and `habits`.
    """
    return order_stats.join(
        profiles.join(habits, "user_id"), "user_id", "left"
    ).selectExpr(
        *order_stats.drop("region", "categories").columns,
        *DEMOGRAPHIC_COLUMNS,
        *HABIT_COLUMNS,
        "churn",
        PREFERENCE_TYPE_SQL,
        "region",
    )
