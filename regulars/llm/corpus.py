"""Shared helpers for document operators: text sanitisation, row keys and fold assignment.

A document table has `doc_id` and `text` columns. Any other columns are left unchanged, regardless
of their names. Null text is treated as empty. Ids may be null or duplicated, so a row is identified
by a composite key of its id and a hash of its text.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.operators.joins import estimated_bytes

ARROW_BATCH_BYTES = 4 << 20
_BYTES_PER_TASK = 1 << 20
_SMALL_BYTES_PER_CORE = 4 << 20


def sanitise_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def row_key() -> Column:
    """Return a non-null composite key that is equal for rows with the same id and text."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    Spark's default allows tens of megabytes of text per batch, and the JVM and the Python worker
    each hold several off-heap copies of it.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, ARROW_BATCH_BYTES)


def prepare_for_udf(df: DataFrame) -> DataFrame:
    """Cap the Arrow batch size and repartition small inputs to parallelise an expensive UDF."""
    limit_arrow_batch_size(df.sparkSession)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    if not _BYTES_PER_TASK < size_bytes <= num_cores * _SMALL_BYTES_PER_CORE:
        return df
    return df.repartition(min(num_cores, math.ceil(size_bytes / _BYTES_PER_TASK)))


def texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and the full, sanitised `text` of each document."""
    return docs.select(F.col("doc_id").cast("bigint"), sanitise_text().alias("text"))


def pack_rows(docs: DataFrame) -> DataFrame:
    """Return `row_key` and a `row` struct that nests all columns to avoid name collisions."""
    return docs.select(row_key().alias("row_key"), F.struct("*").alias("row"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the id string's CRC-32 modulo `num_folds` is `fold`; false for a null id."""
    assigned_fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    return F.coalesce(assigned_fold == fold, F.lit(False))
