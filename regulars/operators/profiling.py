"""Column profiles, each computed in a single pass over the table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, MapType, StringType, StructType

from regulars.functions.formulas import finite_or_null
from regulars.sources.local import local_frame

# 2 ** 14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14
_NULL_COUNT_SQL = "count_if({} IS NULL)"
_CATEGORICAL_TYPES = (StringType, DateType, ArrayType)
_NESTED_TYPES = (ArrayType, MapType, StructType)


def describe_columns(df: DataFrame) -> DataFrame:
    """Return the `position`, `data_type`, `is_nested` and `row_count` of each column."""
    columns = local_frame(
        df.sparkSession,
        [
            (
                index,
                field.name,
                field.dataType.simpleString(),
                isinstance(field.dataType, _NESTED_TYPES),
            )
            for index, field in enumerate(df.schema)
        ],
        "position int, column_name string, data_type string, is_nested boolean",
    )
    return columns.withColumn("row_count", df.selectExpr("count(*)").scalar())


def null_counts(df: DataFrame) -> DataFrame:
    """Return `row_count` and `null_count` per column, counting NaN and infinities as null."""
    return _aggregate_columns(df, null_count=_NULL_COUNT_SQL)


def approx_column_profile(df: DataFrame) -> DataFrame:
    """Like `null_counts`, plus a HyperLogLog `distinct_estimate`. Only sketches are shuffled."""
    # Hash first to support every data type and to count empty strings, which the sketch would skip.
    sketch = f"hll_sketch_agg(xxhash64({{0}}), {_SKETCH_BITS}) FILTER (WHERE {{0}} IS NOT NULL)"
    return _aggregate_columns(
        df,
        null_count=_NULL_COUNT_SQL,
        distinct_estimate=f"hll_sketch_estimate({sketch})",
    )


def distinct_counts(df: DataFrame, identifiers: Sequence[str] = ()) -> DataFrame:
    """Return exact distinct counts for string, date and array columns and for `identifiers`.

    For array columns, distinct elements are counted.
    """
    is_array_by_column = {
        field.name: isinstance(field.dataType, ArrayType)
        for field in df.schema
        if isinstance(field.dataType, _CATEGORICAL_TYPES) or field.name in identifiers
    }
    array_exprs = [
        name if is_array else f"array({name})"
        for name, is_array in is_array_by_column.items()
    ]
    string_arrays = ", ".join(f"CAST({expr} AS array<string>)" for expr in array_exprs)
    counts = (
        df.selectExpr(f"posexplode(array({string_arrays})) AS (column_no, values)")
        .selectExpr("column_no", "explode(values) AS value")
        .groupBy("column_no")
        .agg(F.count_distinct("value").alias("found"))
    )
    columns = local_frame(
        df.sparkSession,
        [(index, *column) for index, column in enumerate(is_array_by_column.items())],
        "column_no int, column_name string, is_list boolean",
    )
    return columns.join(F.broadcast(counts), "column_no", "left").selectExpr(
        "column_name", "is_list", "coalesce(found, 0) AS distinct_values"
    )


def _aggregate_columns(df: DataFrame, **agg_templates: str) -> DataFrame:
    """Apply each SQL aggregate template to every column, returning one row per column."""

    def build_profile_expr(name: str, dtype: str) -> str:
        value = finite_or_null(name) if dtype in ("float", "double") else name
        fields = ", ".join(
            f"{template.format(value)} AS {alias}"
            for alias, template in agg_templates.items()
        )
        return f"struct('{name}' AS column_name, count(*) AS row_count, {fields})"

    profiles = ", ".join(build_profile_expr(name, dtype) for name, dtype in df.dtypes)
    return df.selectExpr(f"array({profiles}) AS profiles").selectExpr(
        "inline(profiles)"
    )
