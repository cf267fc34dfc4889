"""Tests for optimisations that reduce the per-row cost of the enriched orders table."""

import numpy as np

from regulars.functions.formulas import round_to_hundredths
from regulars.orders.features import RATING_FEATURES
from tests.helpers import spark_frame


def test_text_columns_and_rating_features_stay_in_restaurant_dimension(analysis):
    orders_df, _, restaurants_df = analysis.enriched_orders
    restaurant_columns = {
        "name",
        "city",
        "region",
        "rating",
        "rating_count",
        *RATING_FEATURES,
    }
    assert restaurant_columns <= set(restaurants_df.columns)
    assert restaurant_columns.isdisjoint(
        [*orders_df.columns, *analysis.costed_orders.columns]
    )


def test_round_to_hundredths_matches_bround(spark):
    rng = np.random.default_rng(0)
    ties = np.arange(-4000, 4000) / 200
    random_values = rng.normal(size=20_000) * 10.0 ** rng.integers(-4, 17, 20_000)
    near_ties = [
        ties,
        ties + 999_999_000,
        np.nextafter(ties, np.inf),
        np.nextafter(ties, -np.inf),
    ]
    values = [
        *np.concatenate([random_values, *near_ties]),
        None,
        np.nan,
        np.inf,
        -np.inf,
        -0.0,
        1.7e308,
    ]
    rounded_df = spark_frame(spark, x=values).selectExpr(
        round_to_hundredths("x"), "bround(x, 2)"
    )
    actual, expected = zip(*rounded_df.collect())
    assert list(map(repr, actual)) == list(map(repr, expected))
