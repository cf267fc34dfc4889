"""The stages of the analysis pipeline and their dependencies."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.churn import inputs, search, splits
from regulars.churn.network import NetModel, NetSettings, fit_net
from regulars.churn.stack import ChurnModel
from regulars.churn.trees import BoostSettings, TreeModel, fit_boosted_trees
from regulars.customers import features, habits, lifetime, profiles, taste
from regulars.operators.joins import (
    HotKeys,
    lazy_hot_keys,
    is_broadcastable,
    join_dimension,
    lazy_oversized_keys,
)
from regulars.operators.modes import most_frequent
from regulars.orders import cleaning, cuisines, listings, outliers, regions
from regulars.orders.enriched import EnrichedOrders
from regulars.orders.features import with_rating_features
from regulars.plans.stage import stage
from regulars.segments.model import SegmentModel, paying_users
from regulars.session import run_concurrently
from regulars.settings import DEFAULTS, Settings
from regulars.sources.scratch import materialise
from regulars.sources.tables import Tables

_ORDER_INPUT_TABLES = ("food_orders", "restaurants", "city_aliases", "city_regions")


class Analysis:
    """The analysis pipeline for one data directory.

    Stages are built lazily and cached, so one instance can serve many reports from a single pass
    over the orders and a single fit of each model. DataFrames passed as keyword arguments override
    the input tables of the same names.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: Settings = DEFAULTS,
        **given: DataFrame
    ):
        self.spark = spark
        self.settings = settings
        self.tables = Tables(spark, data_dir, **given)
        self._classified: list[DataFrame] = []

    def with_orders(self, orders: DataFrame) -> "Analysis":
        """Return a new analysis of `orders`, reusing `menus`, which does not depend on orders."""
        analysis = Analysis(
            self.spark, self.tables.folder, self.settings, food_orders=orders
        )
        vars(analysis)["menus"] = self.menus
        return analysis

    @stage
    def region_map(self) -> DataFrame:
        """The current region of each mapped city."""
        return regions.merge_batches(self.tables["city_regions"])

    @stage
    def standard_listings(self) -> DataFrame:
        """One standardised listing per restaurant."""
        restaurants, aliases, _ = self.tables.open(
            "restaurants", "city_aliases", "city_regions"
        )
        return listings.standardise_listings(restaurants, aliases, self.region_map)

    @stage
    def listings(self) -> DataFrame:
        """The standardised listings, materialised so that joins have size statistics."""
        return materialise(self.standard_listings, "listings")

    @stage
    def busy_restaurants(self) -> HotKeys:
        """Hot restaurant keys, whose orders must be spread across tasks to avoid join skew."""
        return lazy_hot_keys(self.tables["food_orders"], "r_id")

    @stage
    def busy_users(self) -> HotKeys:
        """Hot user keys, with too many orders to process in a single task."""
        return lazy_oversized_keys(
            self.tables["food_orders"].filter("user_id IS NOT NULL"), "user_id"
        )

    @stage
    def clean_orders(self) -> DataFrame:
        """Valid orders joined to their listings."""
        return cleaning.filter_clean_orders(
            self.tables["food_orders"], self.listings, self.busy_restaurants
        )

    @stage
    def cuisine_entries(self) -> DataFrame:
        """Complete listings exploded to one row per classified cuisine entry."""
        categories, *_ = self.tables.open("cuisine_categories", *_ORDER_INPUT_TABLES)
        return cuisines.classify_entries(
            self.standard_listings.filter("complete"), categories
        )

    @stage
    def menus(self) -> DataFrame:
        """Complete listings that have a classified cuisine, with entry count and categories."""
        return materialise(cuisines.summarise_entries(self.cuisine_entries), "menus")

    def classified_orders(self, *menu_columns: str) -> DataFrame:
        """Return clean orders that have a cuisine, with `cost`, `entry_count` and `menu_columns`.

        Recomputing a broadcast join is cheaper than materialising it, but repeating a shuffle is
        not. If the menus are too large to broadcast, the result is therefore materialised. Later
        calls reuse any result that has all the requested columns.
        """
        required_columns = list(dict.fromkeys(["cost", "entry_count", *menu_columns]))
        for orders in self._classified:
            if set(required_columns) <= set(orders.columns):
                return orders
        menus = self.menus.select("r_id", "complete", *required_columns)
        orders = cleaning.filter_clean_orders(
            self.tables["food_orders"], menus, self.busy_restaurants
        )
        if not is_broadcastable(menus):
            orders = materialise(orders, "classified_orders")
        self._classified.append(orders)
        return orders

    @stage
    def measure_tally(self) -> DataFrame:
        """Weighted value counts of quantity, amount and cost in the classified orders."""
        return materialise(
            outliers.count_measure_values(self.classified_orders()), "measure_tally"
        )

    @stage
    def fences(self) -> dict[str, outliers.Fence]:
        """The exact outlier fences."""
        return outliers.exact_fences(self.measure_tally, self.settings.fence_factor)

    def inlier_orders(self, *menu_columns: str) -> DataFrame:
        """Return the classified orders that lie within all outlier fences."""
        return self.classified_orders(*menu_columns).filter(
            outliers.is_inlier(self.fences)
        )

    def distinct_orders(self, *listing_columns: str) -> DataFrame:
        """Deduplicate inlier orders by restaurant, user and day, and add `listing_columns`.

        Listings are joined after deduplication, so only narrow rows are materialised and shuffled.
        """
        inliers = self.inlier_orders().select(*cleaning.ORDER_COLUMNS)
        orders = cleaning.deduplicate_visits(inliers, self.busy_users)
        return (
            self._with_listings(orders, *listing_columns) if listing_columns else orders
        )

    def _with_listings(self, orders: DataFrame, *listing_columns: str) -> DataFrame:
        details = self.menus.select("r_id", *listing_columns)
        joined = join_dimension(
            orders, details, "r_id", "order_no", "inner", self.busy_restaurants
        )
        return joined.select(*cleaning.ORDER_COLUMNS, *listing_columns)

    @stage
    def restaurant_features(self) -> DataFrame:
        """The cuisine features of the restaurants with inlier orders."""
        active_ids = self.inlier_orders().select("r_id").distinct()
        return cuisines.restaurant_features(self.menus.join(active_ids, "r_id"))

    @stage
    def user_categories(self) -> DataFrame:
        """The cuisine categories that each user has ordered from."""
        return taste.categories_per_user(self.inlier_orders("categories"))

    @stage
    def lifetime_values(self) -> DataFrame:
        """Lifetime value and churn label of the repeat customers."""
        return lifetime.lifetime_values(
            self.tables["food_orders"], self.settings.churn_rule
        )

    @stage
    def habits(self) -> DataFrame:
        """The most frequent weekday and restaurant of each repeat customer."""
        return habits.compute_habits(self.tables["food_orders"])

    @stage
    def profiles(self) -> DataFrame:
        """The demographics of each user."""
        return profiles.get_demographic_profiles(self.tables["app_users"])

    @stage
    def known_customers(self) -> DataFrame:
        """Demographics and churn label of the repeat customers with an account."""
        return features.known_customers(self.profiles, self.lifetime_values)

    @stage
    def labelled_habits(self) -> DataFrame:
        """The habits and churn label of the repeat customers."""
        return habits.labelled_habits(
            self.tables["food_orders"], self.settings.churn_rule
        )

    @stage
    def costed_orders(self) -> DataFrame:
        """Deduplicated orders with their listing's `cost`, materialised for reuse."""
        inliers = self.inlier_orders().select(*cleaning.ORDER_COLUMNS, "cost")
        return materialise(
            cleaning.deduplicate_visits(inliers, self.busy_users), "distinct_orders"
        )

    @stage
    def detailed_orders(self) -> DataFrame:
        """The materialised deduplicated orders with their listing's `region` and `categories`."""
        return self._with_listings(self.costed_orders, "region", "categories")

    @stage
    def enriched_orders(self) -> EnrichedOrders:
        """Deduplicated orders with all order, buyer and restaurant features."""
        orders = self.costed_orders
        categories = taste.categories_per_user(
            self._with_listings(orders, "categories")
        )
        categories = materialise(categories, "user_categories")
        category_flags = categories.selectExpr("*", *cuisines.category_flags())
        preferences = taste.with_preferences(
            category_flags, self.settings.cuisine_groups
        )
        user_habits = self.labelled_habits.drop("churn")
        customer_details = self.profiles.join(self.lifetime_values, "user_id").join(
            user_habits, "user_id"
        )
        active_restaurants = self.menus.join(orders.select("r_id").distinct(), "r_id")
        restaurant_features = cuisines.restaurant_features(
            active_restaurants, *listings.DETAIL_COLUMNS
        )
        return EnrichedOrders(
            orders=orders,
            buyers=preferences.join(customer_details, "user_id", "left"),
            restaurants=with_rating_features(restaurant_features),
        )

    @stage
    def order_statistics(self) -> DataFrame:
        """Spend, frequency and recency per user, from the deduplicated orders."""
        orders = self.tables["food_orders"]
        date_range, *_ = run_concurrently(
            self.spark,
            lambda: features.get_order_date_range(orders),
            self.busy_users,
            self.inlier_orders,
        )
        return features.order_statistics(self.distinct_orders(), date_range)

    @stage
    def user_features(self) -> DataFrame:
        """The customer feature table."""
        return self.features_of(self.distinct_orders("region", "categories"))

    def features_of(self, distinct_orders: DataFrame) -> DataFrame:
        """Build customer features from deduplicated orders that have `region` and `categories`."""
        extra_aggs = {
            "region": most_frequent(
                "region", among=self.tables["city_regions"].select("region")
            ),
            "categories": F.expr(taste.CATEGORY_UNION_SQL),
        }
        statistics, user_habits = run_concurrently(
            self.spark,
            lambda: features.order_statistics(distinct_orders, **extra_aggs),
            lambda: self.labelled_habits,
        )
        return features.build_feature_table(statistics, self.profiles, user_habits)

    @stage
    def paying_users(self) -> DataFrame:
        """The order statistics of the users eligible for segmentation."""
        return paying_users(self.order_statistics)

    @stage
    def segment_model(self) -> SegmentModel:
        """The fitted segmentation model."""
        return SegmentModel.fit(
            self.paying_users, self.settings.segments, self.settings.seed
        )

    @stage
    def members(self) -> DataFrame:
        """The segment assignment of each paying user.

        Materialised because a downstream filter would recompute each distance at every reference.
        """
        return materialise(self.segment_model.members(self.paying_users), "members")

    @stage
    def training_set(self) -> DataFrame:
        """The labelled customers with their model inputs."""
        labelled = self.order_statistics.join(self.known_customers, "user_id")
        return inputs.get_labelled_customers(labelled)

    @stage
    def split_customers(self) -> DataFrame:
        """The training set with train/test split, fold and 20% validation assignments.

        Rows are sorted by fold before being materialised, so a scan for one fold skips the Parquet
        pages of the others.
        """
        customers = materialise(self.training_set, "training_set")
        with_splits = splits.split_for_models(
            customers, self.settings.seed, self.settings.model_cutoff
        )
        return materialise(
            with_splits.sortWithinPartitions("fold", "user_id"), "split_customers"
        )

    @stage
    def training_side(self) -> inputs.TrainingSide:
        """All users in the train split."""
        return inputs.TrainingSide.of(self.split_customers)

    @stage
    def test_customers(self) -> DataFrame:
        """All users in the test split."""
        return self.split_customers.filter("split = 'test'")

    @stage
    def boost_trials(self) -> DataFrame:
        """Scored trials from the boosted-tree hyperparameter search."""
        settings = self.settings
        return search.try_boosted_trees(
            self.split_customers, settings.search, settings.seed, settings.boost
        )

    @stage
    def net_trials(self) -> DataFrame:
        """Scored trials from the neural net hyperparameter search."""
        settings = self.settings
        return search.try_nets(
            self.split_customers, settings.search, settings.seed, settings.net
        )

    @stage
    def boost_settings(self) -> BoostSettings:
        """The configured boosted-tree hyperparameters, or the best trial's if `tune` is set."""
        configured = self.settings.boost
        return (
            search.get_best_settings(self.boost_trials, configured)
            if self.settings.tune
            else configured
        )

    @stage
    def net_settings(self) -> NetSettings:
        """The configured neural net hyperparameters, or the best trial's if `tune` is set."""
        configured = self.settings.net
        return (
            search.get_best_settings(self.net_trials, configured)
            if self.settings.tune
            else configured
        )

    def model_settings(self) -> tuple[BoostSettings, NetSettings]:
        """Return the hyperparameters of both base models, running any searches concurrently."""
        return tuple(
            run_concurrently(
                self.spark, lambda: self.boost_settings, lambda: self.net_settings
            )
        )

    @stage
    def boosted_trees(self) -> TreeModel:
        """Boosted trees fitted on the full train split."""
        return fit_boosted_trees(
            self.training_side, self.boost_settings, self.settings.seed
        )

    @stage
    def neural_net(self) -> NetModel:
        """A neural net fitted on the full train split."""
        return fit_net(self.training_side, self.net_settings, self.settings.seed)

    @stage
    def churn_model(self) -> ChurnModel:
        """The fitted stacking ensemble."""
        return ChurnModel.fit(
            self.split_customers, *self.model_settings(), self.settings.seed
        )

    @stage
    def risk_scores(self) -> DataFrame:
        """The training set with its split and the ensemble's probabilities and risk levels."""
        return self._scored(self.split_customers)

    def _scored(self, customers: DataFrame) -> DataFrame:
        customers = customers.drop(*splits.SPLIT_ASSIGNMENT_COLUMNS)
        return materialise(
            self.churn_model.score(customers, self.settings.risk_levels), "scores"
        )

    @stage
    def test_scores(self) -> DataFrame:
        """Risk scores for the test split, reusing `risk_scores` if it is already materialised."""
        if "risk_scores" in vars(self):
            return self.risk_scores.filter("split = 'test'")
        return self._scored(self.test_customers)

    @stage
    def segmented_scores(self) -> DataFrame:
        """The risk scores with each user's segment."""
        return self._with_segments(lambda: self.risk_scores)

    @stage
    def segmented_test_scores(self) -> DataFrame:
        """Risk scores for the test split, with each user's segment."""
        return self._with_segments(lambda: self.test_scores)

    def _with_segments(self, get_scores: Callable[[], DataFrame]) -> DataFrame:
        members, scores = run_concurrently(self.spark, lambda: self.members, get_scores)
        return scores.join(members, "user_id", "left")

    def fit_models(self) -> tuple[SegmentModel, ChurnModel]:
        """Fit the segmentation and churn models concurrently."""
        models = run_concurrently(
            self.spark, lambda: self.segment_model, lambda: self.churn_model
        )
        return tuple(models)
