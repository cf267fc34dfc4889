"""Read and write arbitrary binary files using Spark's output committers and file systems.

Spark has no binary sink, but its text sink copies bytes unchanged and adds only the line separator.
With one row per file and a zero byte as separator, it writes any content that ends in a zero byte.
Failed or retried tasks therefore leave no partial or duplicate files, on any storage backend.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.session import run_concurrently
from regulars.sources import files

_WRITTEN_SUFFIX = ".txt"


def write_files(df: DataFrame, output_dir: str, suffix: str) -> None:
    """Write each row's `content`, which must end in a zero byte, to a file in a new directory."""
    spark = df.sparkSession
    body = F.expr(
        """CASE WHEN substring(content, -1) = X'00' THEN substring(content, 1, length(content) - 1)
                ELSE raise_error('the content of a file must end in a zero byte') END"""
    )
    writer = df.select(body.cast("string")).write.option("maxRecordsPerFile", 1)
    writer.text(output_dir, compression="none", lineSep="\0")
    written_paths = [
        f"{output_dir}/{name}"
        for name in files.list_names(spark, output_dir)
        if name.endswith(_WRITTEN_SUFFIX)
    ]
    renames = (
        partial(files.rename, spark, path, path.removesuffix(_WRITTEN_SUFFIX) + suffix)
        for path in written_paths
    )
    run_concurrently(spark, *renames)


def read_files(spark: SparkSession, input_dir: str, pattern: str) -> DataFrame:
    """Return the `file_name` and `content` of each non-empty file matching the glob pattern."""
    df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(input_dir)
    )
    return df.filter("length > 0").select("_metadata.file_name", "content")
