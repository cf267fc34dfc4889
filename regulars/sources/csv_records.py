"""Splittable CSV record reader that supports line breaks in quoted fields.

Files are read as text lines, split by byte range. Lines with an odd number of quotes ("odd lines")
alternately open and close multiline records. One pass counts these lines per range, and a prefix
sum over the ranges determines whether each range starts inside a record. Only ranges that contain
part of a multiline record are shuffled.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.errors import InputError
from regulars.sources.scratch import materialise

_RANGE_KEY = ["file", "range_start"]
_STRIP_CR_SQL = r"if(endswith(line, '\r'), left(line, length(line) - 1), line)"


class CsvRecords(NamedTuple):
    """The header shared by all files, and the non-empty data records in a `record` column."""

    header: str
    rows: DataFrame


def read_records(spark: SparkSession, path: str) -> CsvRecords:
    """Read LF- or CRLF-terminated records from a file or folder, preserving quoted line breaks."""
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS range_start",
        "value AS line",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS odd""",
    )
    numbered_lines = lines.withColumn("nth", F.monotonically_increasing_id())
    ranges = materialise(_summarise_byte_ranges(numbered_lines), "csv_ranges")
    first_ranges = ranges.filter("range_start = 0")
    file_stats = first_ranges.selectExpr(
        f"{_STRIP_CR_SQL} AS header", "odd_in_file AS odd"
    )
    header, max_header, has_unclosed_quote, has_multiline_records = (
        file_stats.selectExpr(
            "coalesce(min(header), '')",
            "coalesce(max(header), '')",
            "any(odd % 2 = 1)",
            "any(odd > 0)",
        ).first()
    )
    if header != max_header:
        raise InputError(f"the files of {path} have different headers")
    if has_unclosed_quote:
        raise InputError(f"a file of {path} has a quote that is never closed")
    if has_multiline_records:
        # Safe to broadcast: with one row per byte range, this is no larger than the task list.
        multiline_ranges = F.broadcast(
            ranges.filter("has_odd_line OR odd_before % 2 = 1").drop("line")
        )
        single_line_records = lines.join(
            multiline_ranges, _RANGE_KEY, "left_anti"
        ).select("line")
        lines = single_line_records.union(
            _reassemble_multiline_records(
                numbered_lines.join(multiline_ranges, _RANGE_KEY)
            )
        )
    records = lines.selectExpr(f"{_STRIP_CR_SQL} AS record")
    return CsvRecords(header, records.filter(~F.col("record").isin("", header)))


def _summarise_byte_ranges(lines: DataFrame) -> DataFrame:
    """Return each byte range's first line and the odd line counts in it, before it and per file."""
    return (
        lines.groupBy(*_RANGE_KEY)
        .agg(
            F.expr("min_by(line, nth) AS line"),
            F.expr("sum(odd) AS odd_lines"),
            # Without collect_set, Spark would sort all lines to compute min_by on a string column.
            F.expr("array_contains(collect_set(odd), 1) AS has_odd_line"),
        )
        .selectExpr(
            "*",
            """sum(odd_lines) OVER (PARTITION BY file ORDER BY range_start) - odd_lines
               AS odd_before""",
            "sum(odd_lines) OVER (PARTITION BY file) AS odd_in_file",
        )
    )


def _reassemble_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into records. A file's n-th multiline record spans odd lines 2n to 2n + 1."""
    prior_odd_count_sql = "odd_before - odd + sum(odd) OVER (PARTITION BY file, range_start ORDER BY nth) AS seen"
    multiline_id_sql = "if(odd = 1 OR seen % 2 = 1, seen div 2, NULL) AS spanning"
    tagged_lines = lines.selectExpr("*", prior_odd_count_sql).selectExpr(
        *_RANGE_KEY, "nth", "line", multiline_id_sql
    )
    tagged_lines = materialise(tagged_lines, "csv_lines")
    sorted_lines = F.sort_array(F.collect_list(F.struct("range_start", "nth", "line")))
    multiline_records = (
        tagged_lines.filter("spanning IS NOT NULL")
        .groupBy("file", "spanning")
        .agg(F.array_join(sorted_lines["line"], "\n").alias("line"))
    )
    return (
        tagged_lines.filter("spanning IS NULL")
        .select("line")
        .union(multiline_records.select("line"))
    )
