"""Lifetime value and churn labels for repeat customers, computed from raw orders.

The computation has two steps: partial aggregates (totals), which can be merged in any grouping,
and the metrics derived from them. Batch, refresh and streaming jobs all share these steps.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.functions.aggregates import sums
from regulars.functions.formulas import finite_or_null

MIN_REPEAT_ORDERS = 2
CANDIDATE_IDLE_THRESHOLDS = (30, 60, 100, 150, 200)
LIFETIME_COLUMNS = (
    "user_id",
    "total_order_count",
    "first_order_date",
    "last_order_date",
    "active_days",
    "total_quantity",
    "avg_quantity_per_order",
    "total_sales_amount",
    "avg_order_amount",
    "days_since_last_order",
    "recency_ratio",
    "order_frequency",
    "monetary_per_day",
    "revisit_count",
    "avg_days_between_orders",
    "churn",
)


@dataclass(frozen=True)
class ChurnRule:
    """Defines churn as a last order more than `idle_days` before the reference date.

    The reference date is `reference_lag_days` before the latest order across all users.
    """

    reference_lag_days: int = 100
    idle_days: int = 100

    @property
    def silence_days(self) -> int:
        """The maximum number of days without an order that does not count as churn."""
        return self.reference_lag_days + self.idle_days


def latest_date(df: DataFrame, column: str = "order_date") -> Column:
    """Return the latest date in `column` as a scalar subquery, usable in any DataFrame."""
    return df.agg(F.max(column)).scalar()


def churn_label(as_of_date: Column, rule: ChurnRule) -> Column:
    """Return 1 if `last_order_date` is over `rule.silence_days` before `as_of_date`, else 0."""
    return (F.datediff(as_of_date, "last_order_date") > rule.silence_days).cast("int")


def aggregate_order_totals(orders: DataFrame) -> DataFrame:
    """Aggregate dated orders into mergeable totals per user; null user ids share one row."""
    paid_amount = f"if(sales_amount > 0, {finite_or_null('sales_amount')}, NULL)"
    return merge_totals(
        orders.filter("order_date IS NOT NULL").selectExpr(
            "user_id",
            "1 AS total_order_count",
            "order_date AS first_order_date",
            "order_date AS last_order_date",
            f"{finite_or_null('sales_qty')} AS quantity",
            "int(quantity IS NOT NULL) AS counted_orders",
            f"{paid_amount} AS total_sales_amount",
            "int(total_sales_amount IS NOT NULL) AS paid_orders",
        )
    )


def merge_totals(totals: DataFrame) -> DataFrame:
    """Merge partial totals into one row per user."""
    sum_columns = (
        "total_order_count",
        "quantity",
        "counted_orders",
        "total_sales_amount",
        "paid_orders",
    )
    return totals.groupBy("user_id").agg(
        F.expr("min(first_order_date) AS first_order_date"),
        F.expr("max(last_order_date) AS last_order_date"),
        *sums(*sum_columns),
    )


def compute_lifetime_values(
    totals: DataFrame, as_of_date: Column, rule: ChurnRule
) -> DataFrame:
    """Compute lifetime value, recency and churn for repeat customers.

    `as_of_date` is the latest order date across all users.
    """
    repeat_customers = totals.filter(
        f"user_id IS NOT NULL AND total_order_count >= {MIN_REPEAT_ORDERS}"
    )
    metrics = repeat_customers.selectExpr(
        "*",
        "datediff(last_order_date, first_order_date) AS active_days",
        "coalesce(quantity, 0D) AS total_quantity",
        "try_divide(quantity, counted_orders) AS avg_quantity_per_order",
        "try_divide(total_sales_amount, paid_orders) AS avg_order_amount",
        "total_order_count / (active_days + 1) AS order_frequency",
        "total_sales_amount / (active_days + 1) AS monetary_per_day",
        "total_order_count - 1 AS revisit_count",
        "active_days / revisit_count AS avg_days_between_orders",
    )
    return with_recency(metrics, as_of_date, rule).select(*LIFETIME_COLUMNS)


def with_recency(metrics: DataFrame, as_of_date: Column, rule: ChurnRule) -> DataFrame:
    """Set the recency and churn columns, which depend on `as_of_date` for every user."""
    idle_days = F.datediff(as_of_date, "last_order_date") - rule.reference_lag_days
    return metrics.withColumn("days_since_last_order", idle_days).withColumns(
        {
            "recency_ratio": F.expr("days_since_last_order / (active_days + 1)"),
            "churn": churn_label(as_of_date, rule),
        }
    )


def lifetime_values(orders: DataFrame, rule: ChurnRule) -> DataFrame:
    """Compute lifetime value, recency and churn for every user with at least two dated orders."""
    return compute_lifetime_values(
        aggregate_order_totals(orders), latest_date(orders), rule
    )


def compare_idle_thresholds(
    metrics: DataFrame, thresholds: Sequence[int] = CANDIDATE_IDLE_THRESHOLDS
) -> DataFrame:
    """Compute churn at each idle-day threshold and its agreement rate with the actual label."""

    def build_summary_sql(threshold: int) -> str:
        is_churned = f"(days_since_last_order > {threshold})"
        return f"""struct(
            {threshold} AS limit_days,
            count(*) AS user_count,
            count_if({is_churned}) AS churned,
            try_divide(count_if({is_churned}), count(*)) AS churn_rate,
            coalesce(sum(total_sales_amount) FILTER (WHERE {is_churned}), 0D) AS churned_sales,
            try_divide(count_if(int({is_churned}) = churn), count(*)) AS agreement)"""

    summaries = metrics.selectExpr(
        f"array({', '.join(map(build_summary_sql, thresholds))}) AS outcomes"
    )
    return summaries.selectExpr("inline(outcomes)")
