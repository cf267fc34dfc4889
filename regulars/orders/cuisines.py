"""Cuisine parsing and classification, and the restaurant features derived from them.

Cuisine entries depend only on the restaurant, so they are split and classified once per listing.
Orders carry only their restaurant's entry count as a weight, and are expanded only on request.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.functions.text import trim_space
from regulars.operators.joins import join_dimension
from regulars.sources.scratch import materialise

# The twelve cuisine categories and their indicator column names.
CATEGORIES = (
    "asian",
    "beverages",
    "dessert",
    "fast food",
    "healthy",
    "indian",
    "meat/grill",
    "middle eastern",
    "north indian",
    "seafood",
    "south indian",
    "western",
)
FLAG_COLUMNS = {
    category: category.replace(" ", "_").replace("/", "_") for category in CATEGORIES
}

# Each focus ratio is the share of a restaurant's categories that belong to its group.
FOCUS_GROUPS = {
    "indian_focus": ("indian", "north indian", "south indian"),
    "global_ratio": ("asian", "western", "middle eastern"),
    "sweet_ratio": ("dessert", "beverages"),
    "snack_focus": ("fast food",),
}


def classify_entries(listings: DataFrame, cuisine_categories: DataFrame) -> DataFrame:
    """Explode comma-separated `cuisine` into one row per entry, with `pos`, `token` and `category`.

    Tokens mapped to a null category are dropped; unmapped tokens become their own category.
    `pos` is 1-based and assigned before any tokens are dropped.
    """
    listing_columns = listings.drop("cuisine").columns
    exploded = listings.selectExpr(
        *listing_columns, "posexplode(split(cuisine, ',')) AS (at, piece)"
    )
    tokens = exploded.withColumn("token", trim_space(F.lower("piece")))
    category_lookup = cuisine_categories.selectExpr(
        "token", "category", "category IS NULL AS discarded"
    )
    return (
        join_dimension(tokens, category_lookup, "token", spread_by="r_id")
        .filter("discarded IS NOT TRUE")
        .selectExpr(
            *listing_columns,
            "at + 1 AS pos",
            "token",
            "coalesce(category, token) AS category",
        )
    )


def summarise_entries(entries: DataFrame) -> DataFrame:
    """Aggregate entries to one row per listing, with `entry_count` and distinct `categories`."""
    listing_columns = entries.drop("pos", "token", "category").columns
    return entries.groupBy(*listing_columns).agg(
        F.expr("count(*) AS entry_count"), F.expr("collect_set(category) AS categories")
    )


def expand_orders(orders: DataFrame, entries: DataFrame) -> DataFrame:
    """Expand each order to one row per cuisine entry of its restaurant."""
    order_columns = (
        "user_id",
        "r_id",
        "order_date",
        "sales_qty",
        "sales_amount",
        "cost",
    )
    entries = materialise(
        entries.select("r_id", "pos", "token", "category"), "cuisine_entries"
    )
    expanded = join_dimension(
        orders.select("order_no", *order_columns),
        entries,
        "r_id",
        "order_no",
        how="inner",
    )
    return expanded.select("order_no", "pos", *order_columns, "token", "category")


def unmapped_tokens(clean_orders: DataFrame, entries: DataFrame) -> DataFrame:
    """Count expanded rows, orders and restaurants per token with a category not in `CATEGORIES`."""
    unmapped_entries = entries.filter(~F.col("category").isin(*CATEGORIES))
    token_counts = unmapped_entries.groupBy("r_id", "token").agg(
        F.count("*").alias("mentions")
    )
    order_counts = clean_orders.groupBy("r_id").agg(F.count("*").alias("orders"))
    return (
        token_counts.join(order_counts, "r_id")
        .groupBy("token")
        .agg(
            F.expr("sum(mentions * orders) AS row_count"),
            F.expr("sum(orders) AS order_count"),
            F.expr("count(*) AS restaurant_count"),
        )
    )


def category_flags() -> list[str]:
    """Return SQL expressions that multi-hot encode the `categories` array as twelve 0/1 columns."""
    return [
        f"int(array_contains(categories, '{name}')) AS {flag}"
        for name, flag in FLAG_COLUMNS.items()
    ]


def restaurant_features(restaurants: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Derive flags, variety and focus ratios from `categories`, keeping `passthrough_columns`."""
    ratio_exprs = [
        f"try_divide({' + '.join(FLAG_COLUMNS[name] for name in group)}, cuisine_variety) AS {ratio}"
        for ratio, group in FOCUS_GROUPS.items()
    ]
    category_names_sql = ", ".join(
        f"if({flag} = 1, '{name}', NULL)" for name, flag in FLAG_COLUMNS.items()
    )
    return (
        restaurants.selectExpr("r_id", *passthrough_columns, *category_flags())
        .selectExpr("*", f"{' + '.join(FLAG_COLUMNS.values())} AS cuisine_variety")
        .selectExpr(
            "*",
            "int(cuisine_variety = 1) AS single_cuisine",
            *ratio_exprs,
            f"array_compact(array({category_names_sql})) AS main_cuisines",
        )
    )
