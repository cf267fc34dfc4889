"""The denormalised order table: orders joined to all buyer and restaurant features."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from regulars.operators.joins import lazy_hot_keys, join_dimension
from regulars.operators.profiling import distinct_counts
from regulars.orders.cleaning import ORDER_COLUMNS
from regulars.orders.cuisines import FLAG_COLUMNS
from regulars.orders.features import (
    RATING_FEATURES,
    SPEND_FEATURES,
    cost_tertiles,
    with_spend_features,
)
from regulars.orders.listings import DETAIL_COLUMNS
from regulars.sources.scratch import materialise

_LEADING_COLUMNS = (*ORDER_COLUMNS, *DETAIL_COLUMNS, *SPEND_FEATURES, *RATING_FEATURES)


class EnrichedOrders(NamedTuple):
    """Orders with `cost`, plus features for exactly the buyers and restaurants they reference.

    Listing details and rating features stay in `restaurants` until the wide table is built.
    """

    orders: DataFrame
    buyers: DataFrame
    restaurants: DataFrame

    def joined(self) -> DataFrame:
        """Build one wide row per order. Category flags end in `_by_user` or `_by_restaurant`."""
        buyers = _materialise_features(self.buyers, "user")
        restaurants = _materialise_features(self.restaurants, "restaurant")
        # Join buyers last: they have the most columns, which then avoid any further shuffle.
        wide_orders = join_dimension(
            self.orders, restaurants.drop("cost"), "r_id", spread_by="order_no"
        )
        wide_orders = with_spend_features(wide_orders, cost_tertiles(self.orders))
        hot_keys = lazy_hot_keys(self.orders, "user_id")
        return join_dimension(
            wide_orders, buyers, "user_id", spread_by="order_no", hot=hot_keys
        ).select(
            *_LEADING_COLUMNS,
            *buyers.drop(*_LEADING_COLUMNS).columns,
            *restaurants.drop(*_LEADING_COLUMNS).columns,
        )

    def distinct_counts(self) -> DataFrame:
        """Count distinct values per categorical column of the wide table, without the joins."""
        return (
            distinct_counts(with_spend_features(self.orders))
            .unionByName(distinct_counts(self.buyers, identifiers=["user_id"]))
            .unionByName(distinct_counts(self.restaurants, identifiers=["r_id"]))
        )


def _materialise_features(features: DataFrame, entity: str) -> DataFrame:
    renamed = features.withColumnsRenamed(
        {flag: f"{flag}_by_{entity}" for flag in FLAG_COLUMNS.values()}
    )
    return materialise(renamed, f"{entity}_features")
