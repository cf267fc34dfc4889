"""Cuisine preferences, derived from the categories of the restaurants each user orders from."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.operators.ranking import top_n

NUM_TOP_CATEGORIES = 5

# A user prefers a group if they have ordered from any of its categories.
CUISINE_GROUPS = {
    "north_indian": ("north indian",),
    "south_indian": ("south indian",),
    "chinese": ("asian",),
    "international": ("western", "asian"),
}

# Aggregate expression for the union of `categories` across a user's orders.
CATEGORY_UNION_SQL = "array_distinct(flatten(collect_set(categories)))"

_ONLY_UNKNOWN_CONDITION = "categories = array('unknown')"
PREFERENCE_TYPE_SQL = f"""CASE WHEN {_ONLY_UNKNOWN_CONDITION} THEN 'Unknown'
                           WHEN size(categories) = 1 THEN 'Single_Preference'
                           WHEN size(categories) <= 3 THEN 'Moderate_Diversity'
                           ELSE 'High_Diversity' END AS preference_type"""


def categories_per_user(orders: DataFrame) -> DataFrame:
    """Return the sorted, distinct `categories` across each user's orders.

    Sets are partially aggregated within each task and bounded by the number of distinct cuisines.
    """
    return (
        orders.selectExpr("user_id", "explode(categories) AS category")
        .groupBy("user_id")
        .agg(F.expr("sort_array(collect_set(category)) AS categories"))
    )


def get_top_categories(
    user_categories: DataFrame, limit: int = NUM_TOP_CATEGORIES
) -> DataFrame:
    """Return the top categories by user count, with their share of all users."""
    category_counts = (
        user_categories.selectExpr("explode(categories) AS category")
        .groupBy("category")
        .agg(F.count("*").alias("user_count"))
    )
    return top_n(category_counts, [F.desc("user_count"), "category"], limit).withColumn(
        "user_share",
        F.col("user_count") / user_categories.selectExpr("count(*)").scalar(),
    )


def with_preferences(
    user_categories: DataFrame, groups: Mapping[str, Sequence[str]] = CUISINE_GROUPS
) -> DataFrame:
    """Add preference diversity and popularity features, plus a flag for each cuisine group."""
    top_categories = (
        get_top_categories(user_categories).agg(F.collect_list("category")).scalar()
    )
    group_flags = {
        f"prefers_{group}_group": F.arrays_overlap(
            "categories", F.lit(list(categories))
        ).cast("int")
        for group, categories in groups.items()
    }
    return (
        user_categories.withColumn("popular", top_categories)
        .selectExpr(
            "*",
            "size(categories) AS preference_count",
            "size(array_intersect(categories, popular)) AS popular_region_count",
            "preference_count - popular_region_count AS rare_preference_count",
            "bround(popular_region_count / preference_count, 2) AS preference_density",
            "int(preference_count >= 2) AS has_multiple_preferences",
            f"int({_ONLY_UNKNOWN_CONDITION}) AS is_unknown_preference",
            "int(preference_count = 1 OR preference_count >= 5) AS is_extreme_preference",
            "int(preference_count = 1) AS is_single_region_user",
            "int(rare_preference_count = 0) AS is_only_popular_region_user",
            "int(popular_region_count = 0) AS is_only_rare_region_user",
        )
        .withColumns(group_flags)
        .selectExpr("*", PREFERENCE_TYPE_SQL)
        .drop("popular")
    )
