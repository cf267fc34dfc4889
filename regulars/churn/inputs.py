"""Feature definitions and training data for the churn models."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.customers.profiles import DEMOGRAPHIC_COLUMNS
from regulars.errors import DataCheckError
from regulars.functions.formulas import finite_or_null

# Recency defines the label, so recency features are excluded to avoid target leakage.
NUMERIC_FEATURES = (
    "total_sales_amount",
    "avg_order_amount",
    "avg_quantity_per_order",
    "total_quantity",
    "active_days",
    "order_frequency",
    "monetary_per_day",
    "avg_days_between_orders",
)
# Skewed features, transformed with ln(1 + x) for the neural network.
LOG_SCALED_FEATURES = (
    "total_sales_amount",
    "avg_order_amount",
    "avg_quantity_per_order",
    "total_quantity",
    "avg_days_between_orders",
)
# Demographic features, treated as unordered categories by the tree models.
CATEGORICAL_FEATURES = (
    "gender",
    "marital_status",
    "occupation",
    "monthly_income",
    "educational_qualifications",
    "family_size",
    "age",
)
FEATURE_COLUMNS = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
CHURNED_CONDITION = "churn = 1"
DECISION_THRESHOLD = 0.5
# Sentinel fold id meaning that no training rows are held out.
NO_HOLDOUT = -1


def get_labelled_customers(features: DataFrame) -> DataFrame:
    """Return the features, last order date and label of every labelled paying customer."""
    return features.filter(
        "churn IS NOT NULL AND avg_order_amount IS NOT NULL"
    ).selectExpr(
        "user_id",
        *(f"double({name}) AS {name}" for name in NUMERIC_FEATURES),
        *DEMOGRAPHIC_COLUMNS,
        "last_order_date",
        "churn",
    )


@dataclass(frozen=True)
class TrainingSide:
    """A validated training set divided into folds (`part`), with row counts per fold and label."""

    rows: DataFrame
    counts: dict[tuple[int, int], int]

    @classmethod
    def of(cls, customers: DataFrame, part: str = "0") -> "TrainingSide":
        """Build from the train split of `customers`; `part` is a SQL expression for the fold id."""
        train = customers.filter("split = 'train'").selectExpr(
            "*", f"int({part}) AS part"
        )
        invalid_expr = " OR ".join(
            f"{finite_or_null(name)} IS NULL" for name in NUMERIC_FEATURES
        )
        groups = (
            train.groupBy("part", "churn")
            .agg(
                F.count("*").alias("users"),
                F.expr(f"count_if({invalid_expr}) AS unusable"),
            )
            .collect()
        )
        if invalid_count := sum(group.unusable for group in groups):
            raise DataCheckError(
                f"{invalid_count} train users have a null, NaN or infinite numeric input"
            )
        train_set = cls(
            train, {(group.part, group.churn): group.users for group in groups}
        )
        train_set.require_both_classes(NO_HOLDOUT)
        return train_set

    @property
    def size(self) -> int:
        """The number of training users."""
        return sum(self.counts.values())

    def class_sizes(self, holdout_fold: int) -> list[int]:
        """Return the retained and churned user counts, excluding the held-out fold."""
        sizes = [0, 0]
        for (fold, churn), count in self.counts.items():
            if fold != holdout_fold:
                sizes[churn] += count
        return sizes

    def class_weights(self, holdout_fold: int) -> np.ndarray:
        """Return per-class sample weights that balance the classes, excluding the held-out fold."""
        retained, churned = self.class_sizes(holdout_fold)
        return np.array([1, retained / churned])

    def require_both_classes(self, holdout_fold: int) -> None:
        """Raise `DataCheckError` unless both classes are present outside the held-out fold."""
        retained, churned = self.class_sizes(holdout_fold)
        if not (retained and churned):
            raise DataCheckError(
                f"training needs both classes, but {retained} users stayed and {churned} churned"
            )
