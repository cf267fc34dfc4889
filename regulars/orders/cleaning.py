"""Validation rules and deduplication for raw orders."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from regulars.functions.formulas import is_finite
from regulars.functions.text import trim_space
from regulars.operators.dedup import first_row
from regulars.operators.joins import (
    HotKeys,
    lazy_hot_keys,
    join_dimension,
    aggregate_by_key,
)
from regulars.sources import schemas

ORDER_COLUMNS = (
    "order_no",
    "order_date",
    "user_id",
    "r_id",
    "sales_qty",
    "sales_amount",
)
VISIT_KEY = ("r_id", "user_id", "order_date")
REJECTION_REASONS = (
    "missing_field",
    "unknown_restaurant",
    "incomplete_restaurant",
    "dollar_order",
    "negative_amount",
)
_USD = "USD"


def _rejection_conditions() -> dict[str, Column]:
    field_checks = [f"{name} IS NOT NULL" for name in schemas.ORDERS.names]
    field_checks += [is_finite("sales_qty"), is_finite("sales_amount")]
    return {
        "missing_field": F.expr(f"NOT ({' AND '.join(field_checks)})"),
        "unknown_restaurant": F.expr("complete IS NULL"),
        "incomplete_restaurant": F.expr("NOT complete"),
        # The substring check short-circuits the regex for nearly all rows.
        "dollar_order": F.col("currency").contains(_USD)
        & (trim_space("currency") == _USD),
        "negative_amount": F.expr("sales_amount < 0"),
    }


def filter_clean_orders(
    orders: DataFrame, listings: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return valid orders joined to their listings. Both sides are filtered before the join."""
    conditions = _rejection_conditions()
    is_invalid = (
        conditions["missing_field"]
        | conditions["dollar_order"]
        | conditions["negative_amount"]
    )
    valid_orders = orders.filter(~is_invalid).select(*ORDER_COLUMNS)
    complete_listings = listings.filter("complete").drop("complete")
    joined = join_dimension(
        valid_orders,
        complete_listings,
        "r_id",
        "order_no",
        "inner",
        hot_keys or lazy_hot_keys(orders, "r_id"),
    )
    return joined.select(*ORDER_COLUMNS, *complete_listings.drop("r_id").columns)


def validate_orders(orders: DataFrame, listings: DataFrame) -> DataFrame:
    """Join orders to listings and set `reason` to the first match in `REJECTION_REASONS`, or null."""
    conditions = _rejection_conditions()
    reason = F.coalesce(*(F.when(conditions[name], name) for name in REJECTION_REASONS))
    return join_dimension(orders, listings, "r_id", "order_no").withColumn(
        "reason", reason
    )


def kept(validated_orders: DataFrame) -> DataFrame:
    """Return the orders that passed validation, matching the output of `filter_clean_orders`."""
    listing_columns = validated_orders.drop(
        *schemas.ORDERS.names, "complete", "reason"
    ).columns
    return validated_orders.filter("reason IS NULL").select(
        *ORDER_COLUMNS, *listing_columns
    )


def filter_rejected_orders(validated_orders: DataFrame) -> DataFrame:
    """Return the orders that failed validation, with their raw columns and rejection reason."""
    return validated_orders.filter("reason IS NOT NULL").select(
        *schemas.ORDERS.names, "reason"
    )


def observe_rejection_counts(
    validated_orders: DataFrame, observation: Observation
) -> DataFrame:
    """Attach observed metrics that count valid ('kept') rows and rejected rows per reason."""
    reason = F.coalesce("reason", F.lit("kept"))
    return validated_orders.observe(
        observation,
        *(
            F.count_if(reason == name).alias(name)
            for name in ("kept", *REJECTION_REASONS)
        ),
    )


def deduplicate_visits(
    orders: DataFrame, hot_user_keys: HotKeys | None = None
) -> DataFrame:
    """Keep the earliest order per restaurant, user and day.

    If `hot_user_keys` is given, the orders of all other users are returned partitioned by user, so
    downstream per-user aggregations avoid another shuffle.
    """
    if hot_user_keys is None:
        return _earliest_by_visit(orders)
    return aggregate_by_key(orders, "user_id", hot_user_keys, _earliest_by_visit)


def _earliest_by_visit(orders: DataFrame) -> DataFrame:
    # Listing columns depend only on the restaurant. Grouping by them keeps this a hash aggregation.
    listing_columns = [name for name in orders.columns if name not in ORDER_COLUMNS]
    return first_row(orders, [*VISIT_KEY, *listing_columns], "order_no")
