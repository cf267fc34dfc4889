"""Train/test splits for labelled customers."""

from datetime import date

from pyspark.sql import DataFrame

from regulars.operators.ranking import with_random_position

NUM_FOLDS = 5
# The columns that `split_for_models` adds besides `split`.
SPLIT_ASSIGNMENT_COLUMNS = ("position", "class_size", "fold", "validates")


def split_by_date(customers: DataFrame, cutoff: date) -> DataFrame:
    """Add `split`: 'train' for a last order before the cutoff, else 'test'.

    The label also depends on the last order, so a split can end up with a single class.
    """
    return customers.selectExpr(
        "*",
        f"if(last_order_date < DATE '{cutoff.isoformat()}', 'train', 'test') AS split",
    )


def split_for_models(
    customers: DataFrame, seed: int, cutoff: date | None = None
) -> DataFrame:
    """Add `split`: 'test' for a stratified random 20% (rounded), or by date given a cutoff.

    A single random ordering of each class also determines, for its `class_size` training users,
    their zero-based `position`, their `fold`, and whether they are in the 20% validation set
    (`validates`).
    """
    if cutoff:
        ordered = with_random_position(
            split_by_date(customers, cutoff), "user_id", ["churn", "split"], seed
        )
        test_size_expr = "if(split = 'test', group_size, 0)"
    else:
        ordered = with_random_position(customers, "user_id", ["churn"], seed)
        test_size_expr = _rounded_fifth_sql("group_size")
    return (
        ordered.selectExpr("*", f"{test_size_expr} AS tested")
        .selectExpr(
            *customers.columns,
            "if(position < tested, 'test', 'train') AS split",
            "if(position < tested, NULL, position - tested) AS position",
            "group_size - tested AS class_size",
        )
        .selectExpr(
            "*",
            f"int(position % {NUM_FOLDS}) AS fold",
            f"position < {_rounded_fifth_sql('class_size')} AS validates",
        )
    )


def summarise_class_balance(customers: DataFrame) -> DataFrame:
    """Return class counts and the balancing weight for churners, per split and for 'all'."""

    def build_counts_sql(split: str, condition: str) -> str:
        return f"""struct('{split}' AS side,
                          count_if({condition}) AS user_count,
                          count_if({condition} AND churn = 1) AS churned,
                          count_if({condition} AND churn = 0) AS stayed)"""

    count_exprs = [
        build_counts_sql("train", "split = 'train'"),
        build_counts_sql("test", "split = 'test'"),
        build_counts_sql("all", "true"),
    ]
    return (
        customers.selectExpr(f"array({', '.join(count_exprs)}) AS sides")
        .selectExpr("inline(sides)")
        .selectExpr(
            "*",
            "try_divide(churned, user_count) AS churn_share",
            "try_divide(stayed, churned) AS class_ratio",
        )
    )


def _rounded_fifth_sql(count: str) -> str:
    return f"({count} + 2) div 5"
