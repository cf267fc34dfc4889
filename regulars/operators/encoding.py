"""One-hot encoding using a lookup table of slot indices, for attributes of any cardinality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from regulars.operators.joins import lazy_hot_keys, join_dimension
from regulars.operators.ranking import with_rank

SLOT_ORDER = ("attribute_no", "is_null", "number", "value")


def attribute_values(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return the distinct `attribute` and string `value` pairs, with the `SLOT_ORDER` columns."""

    def build_stack_entry(index: int, name: str) -> str:
        numeric_expr = (
            name if isinstance(df.schema[name].dataType, NumericType) else "NULL"
        )
        return (
            f"{index}, {name} IS NULL, double({numeric_expr}), string({name}), '{name}'"
        )

    entries = ", ".join(
        build_stack_entry(index, name) for index, name in enumerate(attributes)
    )
    columns = ", ".join([*SLOT_ORDER, "attribute"])
    return df.selectExpr(
        f"stack({len(attributes)}, {entries}) AS ({columns})"
    ).distinct()


def fit_one_hot_slots(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Assign a zero-based `slot` index to each distinct value of each attribute.

    Attribute order is preserved. Within an attribute, numbers sort in ascending order, strings sort
    by code point, and null comes last.
    """
    ranked = with_rank(attribute_values(df, attributes), SLOT_ORDER)
    return ranked.selectExpr("rank - 1 AS slot", "attribute", "value")


def encode(
    df: DataFrame, key: str, attributes: Sequence[str], slots: DataFrame
) -> DataFrame:
    """Return each key's sorted active `slots` and the vector `width`, ignoring unseen values."""
    encoded = values = df.selectExpr(
        key, *(f"{null_safe_key(name)} AS {name}" for name in attributes)
    )
    for name in attributes:
        lookup = slots.filter(f"attribute = '{name}'")
        lookup = lookup.selectExpr(
            f"{null_safe_key('value')} AS {name}", f"slot AS {name}_slot"
        )
        encoded = join_dimension(
            encoded, lookup, name, spread_by=key, hot=lazy_hot_keys(values, name)
        )
    return encoded.select(
        key,
        F.array_compact(F.array(*(f"{name}_slot" for name in attributes))).alias(
            "slots"
        ),
        slots.selectExpr("int(count(*))").scalar().alias("width"),
    )


def null_safe_key(expr: str) -> str:
    """Return SQL for a non-null join key that distinguishes null from every string."""
    return f"coalesce('=' || string({expr}), '')"
