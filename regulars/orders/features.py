"""Per-order calendar, spend and restaurant rating features."""

from fractions import Fraction

from pyspark.sql import DataFrame

from regulars.functions.formulas import double, round_to_hundredths
from regulars.functions.text import plain_decimal
from regulars.operators.quantiles import unpivot_series, exact_quantiles
from regulars.orders.listings import UNRATED

SPEND_FEATURES = (
    "order_month",
    "order_day",
    "is_weekend",
    "cost_level",
    "avg_price_per_item",
    "cost_diff",
    "spending_level",
)
RATING_FEATURES = (
    "is_unrated",
    "numeric_rating",
    "rating_level",
    "restaurant_review_scale",
    "cost_per_rating",
    "cost_per_rating_level",
)

# Maps each `rating_count` label used in listings to a size bucket.
REVIEW_SCALES = {
    "Too Few Ratings": "tiny",
    "20+ ratings": "small",
    "50+ ratings": "small",
    "100+ ratings": "medium",
    "500+ ratings": "medium",
    "1K+ ratings": "large",
    "5K+ ratings": "large",
    "10K+ ratings": "huge",
}


def cost_tertiles(orders: DataFrame) -> tuple[float, float]:
    """Return the upper bounds of the lowest and middle tertiles of order `cost`."""
    quantiles = exact_quantiles(
        unpivot_series(orders, {"cost": "cost"}), (Fraction(1, 3), Fraction(2, 3))
    )
    return (
        (quantiles["cost"][0].lower, quantiles["cost"][1].lower)
        if quantiles
        else (0.0, 0.0)
    )


def with_spend_features(
    orders: DataFrame, tertiles: tuple[float, float] | None = None
) -> DataFrame:
    """Add `SPEND_FEATURES`: calendar fields and price relative to the restaurant's listed cost.

    The orders are scanned more than once unless precomputed cost `tertiles` are passed.
    """
    low_max, mid_max = map(double, tertiles or cost_tertiles(orders))
    return orders.selectExpr(
        "*",
        "month(order_date) AS order_month",
        "weekday(order_date) AS order_day",
        "int(order_day >= 5) AS is_weekend",
        f"""CASE WHEN cost <= {low_max} THEN 'low'
                 WHEN cost <= {mid_max} THEN 'mid'
                 ELSE 'high' END AS cost_level""",
        f"{round_to_hundredths('try_divide(sales_amount, sales_qty)')} AS avg_price_per_item",
        f"{round_to_hundredths('avg_price_per_item - cost')} AS cost_diff",
        """CASE WHEN cost_diff < -100 THEN 'under_spender'
                WHEN cost_diff <= 100 THEN 'expected_level'
                WHEN cost_diff <= 500 THEN 'premium_spender'
                ELSE 'vip_spender' END AS spending_level""",
    )


def with_rating_features(df: DataFrame) -> DataFrame:
    """Add `RATING_FEATURES` to listings or orders with `rating`, `rating_count` and `cost`."""
    when_clauses = " ".join(
        f"WHEN '{label}' THEN '{scale}'" for label, scale in REVIEW_SCALES.items()
    )
    return df.withColumn("numeric_rating", plain_decimal("rating")).selectExpr(
        *df.columns,
        f"int(rating = '{UNRATED}') AS is_unrated",
        "numeric_rating",
        """CASE WHEN is_unrated = 1 THEN 'unrated'
                WHEN numeric_rating IS NULL THEN 'unknown'
                WHEN numeric_rating < 3.5D THEN 'low'
                WHEN numeric_rating < 4.2D THEN 'mid'
                ELSE 'high' END AS rating_level""",
        f"CASE rating_count {when_clauses} ELSE 'unknown' END AS restaurant_review_scale",
        "bround(try_divide(cost, numeric_rating), 2) AS cost_per_rating",
        f"""CASE WHEN cost_per_rating IS NULL THEN '{UNRATED}'
                 WHEN cost_per_rating <= 50 THEN 'Good Value'
                 WHEN cost_per_rating <= 65 THEN 'Average'
                 ELSE 'Poor Value' END AS cost_per_rating_level""",
    )
