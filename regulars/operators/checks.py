"""Data quality checks that fail a job before it publishes invalid data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from regulars.errors import DataCheckError
from regulars.functions.formulas import finite_or_null


def require_unique(rows: DataFrame, key: str, expected: int | None = None) -> None:
    """Check that `key` is unique and non-null, and that the row count is `expected`, if given."""
    row_count, key_count = rows.selectExpr("count(*)", f"count(DISTINCT {key})").first()
    if row_count != key_count:
        raise DataCheckError(
            f"{key} must identify each row, but {row_count} rows have {key_count} values"
        )
    if expected is not None:
        require_count(row_count, expected, f"values of {key}")


def require_count(actual: int, expected: int, description: str) -> None:
    """Check that the actual count matches the expected count."""
    if actual != expected:
        raise DataCheckError(f"expected {expected} {description}, found {actual}")


def require_finite(rows: DataFrame, columns: Sequence[str]) -> None:
    """Check that the given numeric columns contain no null, NaN or infinite values."""
    invalid_counts = rows.selectExpr(
        *(f"count_if({finite_or_null(name)} IS NULL) AS {name}" for name in columns)
    )
    violations = {
        name: count for name, count in invalid_counts.first().asDict().items() if count
    }
    if violations:
        raise DataCheckError(f"null, NaN or infinite values by column: {violations}")
