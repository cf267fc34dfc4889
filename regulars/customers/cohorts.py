"""Retention analysis for cohorts defined by the month of each customer's first order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.sources.scratch import materialise


def retention_by_cohort(orders: DataFrame) -> DataFrame:
    """Return active users, retention and sales per cohort and month, up to the latest order month.

    Orders are pre-aggregated to one row per user and month, so every window is bounded by the
    number of months.
    """
    activity = (
        orders.groupBy("user_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.sum("sales_amount").alias("sales"))
        .selectExpr("*", "min(month) OVER (PARTITION BY user_id) AS first_month")
        .groupBy("first_month", "month")
        .agg(F.count("*").alias("active_users"), F.sum("sales").alias("total_sales"))
    )
    activity = materialise(activity, "cohort_months")
    months = F.sequence(
        "first_month", activity.agg(F.max("month")).scalar(), F.expr("INTERVAL 1 MONTH")
    )
    date_spine = (
        activity.filter("month = first_month")
        .select(
            "first_month",
            F.col("active_users").alias("cohort_size"),
            months.alias("months"),
        )
        .selectExpr(
            "first_month", "cohort_size", "posexplode(months) AS (months_since, month)"
        )
    )
    cumulative_sales = "sum(total_sales) OVER (PARTITION BY first_month ORDER BY month)"
    return (
        date_spine.join(activity, ["first_month", "month"], "left")
        .fillna(0)
        .selectExpr(
            "date_format(first_month, 'yyyy-MM') AS cohort",
            "months_since",
            "cohort_size",
            "active_users",
            "active_users / cohort_size AS retention",
            "total_sales",
            f"{cumulative_sales} / cohort_size AS cumulative_sales_per_user",
        )
    )
