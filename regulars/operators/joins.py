"""Skew-tolerant dimension joins and per-key aggregations for large fact tables with hot keys."""

from collections.abc import Callable, Mapping
from functools import cache
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType

KEY_SAMPLE_FRACTION = 0.01
# A key with fewer sampled rows than this is too rare to cause skew.
MIN_SAMPLED_ROWS = 5
# A task cannot spill its hash table, which is many times larger than the same rows on disk.
MAX_HASH_TABLE_BYTES = 1024 * 1024

HotKeys = Callable[[], Mapping[Any, int]]


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate, which is derived from the input files.

    It is accurate for stored tables but far too high after joins, so materialise first.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Whether rows are within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= conf.autoBroadcastJoinThreshold()


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    spread_by: str,
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join facts to a dimension that has a bounded number of rows per key.

    A small dimension is broadcast. Otherwise both sides are shuffled, and hot keys are salted with
    a hash of the fact column `spread_by`, with their dimension rows replicated once per salt
    value. `how` is 'left' or 'inner'.

    Detecting hot keys scans the key column of `facts`. If the facts are expensive to compute, pass
    `hot=lazy_hot_keys(source, key)` for the stored table they are derived from.
    """
    if is_broadcastable(dimension):
        return facts.join(F.broadcast(dimension), key, how)
    salt_counts = hot() if hot else find_hot_keys(facts, key)
    use_hash_join = _fits_hash_tables(dimension)

    def shuffle_join(left: DataFrame, right: DataFrame, *on: str) -> DataFrame:
        return left.join(
            right.hint("shuffle_hash") if use_hash_join else right, list(on), how
        )

    if not salt_counts:
        return shuffle_join(facts, dimension, key)
    hot_keys = F.lit(list(salt_counts)).cast(ArrayType(facts.schema[key].dataType))
    salt_entries = F.inline(F.arrays_zip(hot_keys, F.lit(list(salt_counts.values()))))
    salt_lookup = (
        facts.sparkSession.range(1, numPartitions=1)
        .select(salt_entries)
        .toDF("_hot", "_pieces")
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined = df.join(F.broadcast(salt_lookup), F.expr(f"{key} <=> _hot"), "left")
        return joined.withColumn("_salt", F.expr(salt_expr)).drop("_hot", "_pieces")

    salted_facts = add_salt(facts, f"pmod(xxhash64({spread_by}), coalesce(_pieces, 1))")
    salted_dimension = add_salt(
        dimension, "explode(sequence(0L, coalesce(_pieces, 1) - 1))"
    )
    return shuffle_join(salted_facts, salted_dimension, key, "_salt").drop("_salt")


def with_shuffle_hash_hint(keys: DataFrame) -> DataFrame:
    """Hint a shuffle hash join to avoid sorting, if the distinct right-side keys fit in memory."""
    return (
        keys.hint("shuffle_hash")
        if not is_broadcastable(keys) and _fits_hash_tables(keys)
        else keys
    )


def _fits_hash_tables(dimension: DataFrame) -> bool:
    """Return whether each dimension partition fits in a hash table, so the facts need no sorting.

    Only all-numeric schemas qualify, as file size is a poor memory estimate for strings and arrays.
    """
    num_partitions = int(
        dimension.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    all_numeric = all(
        isinstance(field.dataType, NumericType) for field in dimension.schema
    )
    return (
        all_numeric
        and estimated_bytes(dimension) <= num_partitions * MAX_HASH_TABLE_BYTES
    )


def aggregate_by_key(
    df: DataFrame, key: str, hot: HotKeys, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run aggregations whose grouping columns all include `key`, sharing one shuffle on that key.

    Hot keys are excluded from the repartition. Their rows are partially aggregated in each task
    first, then shuffled once per grouping.
    """
    hot_keys = list(hot())
    if not hot_keys:
        return aggregate(df.repartition(key))
    in_hot_keys = F.col(key).isin([value for value in hot_keys if value is not None])
    is_hot = F.when(F.col(key).isNull(), None in hot_keys).otherwise(in_hot_keys)
    non_skewed = df.filter(~is_hot).repartition(key)
    return aggregate(non_skewed).unionByName(aggregate(df.filter(is_hot)))


def find_hot_keys(facts: DataFrame, key: str) -> dict[Any, int]:
    """Map each key that fills over a quarter of a shuffle partition to its number of salt values.

    There are at most four such keys per partition. They are detected by sampling, which affects a
    join's partitioning but never its result.
    """
    num_buckets = 4 * int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = facts.select(key).sample(KEY_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    salt_count = F.ceil(
        F.col("count") * num_buckets / counts.agg(F.sum("count")).scalar()
    )
    frequent_keys = counts.filter(F.col("count") >= MIN_SAMPLED_ROWS)
    return dict(
        frequent_keys.select(key, salt_count.alias("pieces"))
        .filter("pieces > 1")
        .collect()
    )


def lazy_hot_keys(source: DataFrame, key: str) -> HotKeys:
    """Return a callable that detects a table's hot keys on first use and caches the result."""
    return cache(lambda: find_hot_keys(source, key))


def lazy_oversized_keys(source: DataFrame, key: str) -> HotKeys:
    """Like `lazy_hot_keys`, but skip detection if the table is so small that any key fits a task."""
    return cache(lambda: {} if is_broadcastable(source) else find_hot_keys(source, key))
