"""Customer churn and reactivation over time.

An activity period is a run of a user's orders with no gap longer than the churn threshold. Periods
from separate batches can be merged, since additional orders can only shorten a gap. The number of
periods per user is bounded by the date range and the threshold, regardless of order count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.customers.lifetime import MIN_REPEAT_ORDERS, ChurnRule, latest_date
from regulars.sources.scratch import materialise

_USER_WINDOW = "PARTITION BY user_id ORDER BY first_date, last_date"
_PRECEDING_ROWS_WINDOW = (
    f"{_USER_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)


def build_partial_activity_periods(orders: DataFrame, rule: ChurnRule) -> DataFrame:
    """Aggregate each user's dated orders into date buckets too short to contain a lapse."""
    date_bucket = F.expr(
        f"floor(unix_date(order_date) / {rule.silence_days + 1}) AS block"
    )
    return (
        orders.filter("order_date IS NOT NULL")
        .groupBy("user_id", date_bucket)
        .agg(
            F.expr("min(order_date) AS first_date"),
            F.expr("max(order_date) AS last_date"),
            F.expr("count(*) AS orders"),
        )
        .drop("block")
    )


def merge_activity_periods(partial_periods: DataFrame, rule: ChurnRule) -> DataFrame:
    """Merge each user's periods that overlap or are at most `rule.silence_days` apart."""
    gap_days = f"datediff(first_date, max(last_date) OVER ({_PRECEDING_ROWS_WINDOW}))"
    return (
        partial_periods.selectExpr("*", f"{gap_days} > {rule.silence_days} AS resumes")
        .selectExpr("*", f"count_if(resumes) OVER ({_USER_WINDOW}) AS spell")
        .groupBy("user_id", "spell")
        .agg(
            F.expr("min(first_date) AS first_date"),
            F.expr("max(last_date) AS last_date"),
            F.expr("sum(orders) AS orders"),
        )
        .drop("spell")
    )


def with_lapses(periods: DataFrame, rule: ChurnRule) -> DataFrame:
    """Add the churn date and, if any, the reactivation date that follow each activity period.

    `churned_on` is null until the user is a repeat customer. For a user's last period it may be
    in the future.
    """
    is_repeat_customer = f"user_id IS NOT NULL AND sum(orders) OVER ({_USER_WINDOW}) >= {MIN_REPEAT_ORDERS}"
    return periods.selectExpr(
        "*",
        f"if({is_repeat_customer}, date_add(last_date, {rule.silence_days + 1}), NULL) AS churned_on",
        f"lead(first_date) OVER ({_USER_WINDOW}) AS returned_on",
    )


def filter_started_lapses(periods: DataFrame) -> DataFrame:
    """Filter the output of `with_lapses` to lapses that began by the overall latest order date."""
    return periods.filter(
        F.col("churned_on") <= latest_date(periods, "last_date")
    ).selectExpr("user_id", "last_date AS last_order_date", "churned_on", "returned_on")


def monthly_trend(orders: DataFrame, rule: ChurnRule) -> DataFrame:
    """Count repeat, churned, newly churned and reactivated customers as of each month end.

    To avoid a cross join of users and months, each user emits a few state transitions, which are
    then accumulated by month.
    """
    user_months = materialise(
        orders.filter("order_date IS NOT NULL")
        .groupBy("user_id", F.last_day("order_date").alias("active"))
        .agg(F.count("*").alias("orders"), F.max("order_date").alias("last_date")),
        "active_months",
    )
    date_spine = (
        user_months.selectExpr("min(last_date) AS earliest", "max(last_date) AS latest")
        .selectExpr(
            "latest",
            "explode(sequence(trunc(earliest, 'MM'), latest, INTERVAL 1 MONTH))",
        )
        .selectExpr(
            "last_day(col) AS month_end", "least(last_day(col), latest) AS as_of"
        )
    )
    transition_counts = (
        _state_transitions(user_months, rule)
        .groupBy("month_end")
        .pivot("change", ["joined", "lapsed", "returned"])
        .count()
    )
    return (
        date_spine.join(F.broadcast(transition_counts), "month_end", "left")
        .fillna(0)
        .selectExpr(
            "as_of",
            "sum(joined) OVER (ORDER BY as_of) AS user_count",
            "sum(lapsed - returned) OVER (ORDER BY as_of) AS churned",
            "lapsed AS newly_churned",
            "returned",
        )
        .selectExpr(
            "as_of",
            "user_count",
            "churned",
            "try_divide(churned, user_count) AS churn_rate",
            "newly_churned",
            "returned",
        )
    )


def _state_transitions(user_months: DataFrame, rule: ChurnRule) -> DataFrame:
    """Return repeat customers' 'joined', 'lapsed' and 'returned' events with their `month_end`."""
    month_window = "OVER (PARTITION BY user_id ORDER BY active)"
    active_months = (
        user_months.filter("user_id IS NOT NULL")
        .withColumn("latest", latest_date(user_months, "last_date"))
        .selectExpr(
            "*",
            f"sum(orders) {month_window} AS so_far",
            f"lead(active) {month_window} AS next_active",
            f"date_add(last_date, {rule.silence_days + 1}) AS due",
        )
        .filter(f"so_far >= {MIN_REPEAT_ORDERS}")
        .selectExpr(
            "*",
            """if(due <= latest AND (next_active IS NULL OR last_day(due) < next_active),
                  last_day(due), NULL) AS gone""",
        )
        .selectExpr("*", f"lag(gone) {month_window} IS NOT NULL AS was_gone")
    )
    # With a threshold under a month, a user can reactivate and churn again between two month ends.
    rechurned_in_month = "(was_gone AND gone <=> active)"
    return active_months.selectExpr(
        f"""stack(3, 'joined', if(so_far - orders < {MIN_REPEAT_ORDERS}, active, NULL),
                     'lapsed', if({rechurned_in_month}, NULL, gone),
                     'returned', if(was_gone AND NOT {rechurned_in_month}, active, NULL))
            AS (change, month_end)"""
    ).filter("month_end IS NOT NULL")
