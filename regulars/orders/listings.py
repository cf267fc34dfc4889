"""Deduplication and standardisation of restaurant listings.

All text cleaning happens here, once per restaurant instead of once per order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.functions.text import digits_as_number, title_case, trim_space
from regulars.operators.dedup import first_row
from regulars.operators.joins import join_dimension

DETAIL_COLUMNS = ("name", "city", "region", "rating", "rating_count", "cost")
LISTING_COLUMNS = (*DETAIL_COLUMNS, "cuisine")
UNRATED = "Unrated"
_NO_RATING = "--"
_REQUIRED_COLUMNS = ("name", "city", "rating", "rating_count", "cost", "cuisine")


def standardise_listings(
    restaurants: DataFrame, city_aliases: DataFrame, region_map: DataFrame
) -> DataFrame:
    """Return the first listing per restaurant with standardised city, region, cost and rating.

    The city is the text after the last comma, normalised via `city_aliases` and title-cased.
    `complete` is true if the address and all required columns are non-null.
    """
    parsed = restaurants.filter("id IS NOT NULL").select(
        "row_no",
        F.col("id").alias("r_id"),
        "name",
        trim_space(F.substring_index("city", ",", -1)).alias("spelling"),
        F.expr(f"if(rating = '{_NO_RATING}', '{UNRATED}', rating) AS rating"),
        "rating_count",
        digits_as_number("cost").alias("cost"),
        "cuisine",
        F.expr("address IS NOT NULL AS has_address"),
    )
    with_aliases = join_dimension(
        first_row(parsed, ["r_id"], "row_no"), city_aliases, "spelling", "r_id"
    )
    not_null_sql = " AND ".join(f"{name} IS NOT NULL" for name in _REQUIRED_COLUMNS)
    # Compute `complete` first, so filtering on it does not re-evaluate `title_case` for each city.
    standardised = (
        with_aliases.withColumn("city", F.coalesce("city", "spelling"))
        .withColumn("complete", F.expr(f"has_address AND {not_null_sql}"))
        .withColumn("city", title_case("city"))
    )
    return join_dimension(
        standardised, region_map.select("city", "region"), "city", "r_id"
    ).select("r_id", *LISTING_COLUMNS, "complete")
