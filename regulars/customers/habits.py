"""Each repeat customer's most frequent weekday and restaurant, computed from raw orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.customers.lifetime import (
    MIN_REPEAT_ORDERS,
    ChurnRule,
    churn_label,
    latest_date,
)
from regulars.functions.aggregates import sums
from regulars.operators.joins import lazy_oversized_keys, aggregate_by_key
from regulars.sources.scratch import materialise

HABIT_COLUMNS = ("most_active_weekday", "most_visited_restaurant")
# Ordered to match Spark's `weekday`.
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
_REPEAT_CUSTOMER_CONDITION = f"user_id IS NOT NULL AND visits >= {MIN_REPEAT_ORDERS}"


def compute_habits(orders: DataFrame) -> DataFrame:
    """Compute each repeat customer's most frequent weekday and restaurant in one pass.

    Ties are broken alphabetically for weekdays and by lowest id for restaurants.
    """
    summaries = _summarise_user_visits(orders.filter("user_id IS NOT NULL"))
    return summaries.filter(_REPEAT_CUSTOMER_CONDITION).select(
        "user_id", *HABIT_COLUMNS
    )


def labelled_habits(orders: DataFrame, rule: ChurnRule) -> DataFrame:
    """Compute the habit columns and the `churn` label in one pass."""
    summaries = materialise(_summarise_user_visits(orders), "habits")
    churn = churn_label(latest_date(summaries, "last_order_date"), rule)
    return summaries.filter(_REPEAT_CUSTOMER_CONDITION).select(
        "user_id", *HABIT_COLUMNS, churn.alias("churn")
    )


def _summarise_user_visits(orders: DataFrame) -> DataFrame:
    dated = orders.filter("order_date IS NOT NULL").select(
        "user_id", "r_id", "order_date"
    )
    return aggregate_by_key(
        dated, "user_id", lazy_oversized_keys(dated, "user_id"), _aggregate_visits
    )


def _aggregate_visits(dated: DataFrame) -> DataFrame:
    last_order_date = F.max("last_order_date").alias("last_order_date")
    visits = (
        dated.selectExpr(
            "user_id",
            "r_id",
            "weekday(order_date) AS day",
            "order_date AS last_order_date",
        )
        .groupBy("user_id", "r_id")
        .agg(
            F.count("*").alias("visits"),
            last_order_date,
            *(
                F.expr(f"count_if(day = {day}) AS {name}")
                for day, name in enumerate(WEEKDAYS)
            ),
        )
    )
    top_restaurant_sql = (
        "min_by(r_id, (-visits, r_id)) FILTER (WHERE r_id IS NOT NULL) AS favourite"
    )
    weekday_cases_sql = " ".join(
        f"WHEN {name} THEN '{name}'" for name in sorted(WEEKDAYS)
    )
    return (
        visits.groupBy("user_id")
        .agg(F.expr(top_restaurant_sql), last_order_date, *sums("visits", *WEEKDAYS))
        .selectExpr(
            "user_id",
            "visits",
            "last_order_date",
            f"CASE greatest({', '.join(WEEKDAYS)}) {weekday_cases_sql} END AS most_active_weekday",
            "favourite AS most_visited_restaurant",
        )
    )
