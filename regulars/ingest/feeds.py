"""Ingestion of a raw CSV feed into a typed table, a quarantine table and a header table."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.operators.checks import require_count
from regulars.operators.joins import join_dimension
from regulars.session import run_concurrently
from regulars.sources import records
from regulars.sources.incremental import IncrementalTable
from regulars.sources.local import local_frame
from regulars.sources.outputs import Output

log = logging.getLogger(__name__)


def filter_new_lines(lines: DataFrame, progress: Mapping[str, int]) -> DataFrame:
    """Return the lines after each file's committed offset, and all lines of unseen files."""
    if not progress:
        return lines
    offsets = local_frame(
        lines.sparkSession, progress.items(), "file_name string, reached bigint"
    )
    lines_with_offsets = join_dimension(
        lines, offsets, "file_name", spread_by="line_no"
    )
    return lines_with_offsets.filter("reached IS NULL OR line_no > reached").select(
        *lines.columns
    )


class LandedFeed:
    """The ingested lines of a feed, routed by parse status to valid, quarantine and header tables.

    Each table tracks the last line number ingested per file. Line numbers increase with arrival,
    so replaying the same or an extended feed appends only new lines, even after an interrupted run.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None,
        name: str,
        layout: records.RecordLayout,
    ):
        self.layout = layout
        self.valid, self.quarantine, self.headers = (
            IncrementalTable(Output.named(spark, output_dir, f"{name}_{suffix}"))
            for suffix in ("valid", "quarantine", "headers")
        )

    def take(self, feed: DataFrame) -> None:
        """Parse and write the lines of a feed that have not been ingested yet."""
        # The valid table commits last, so its offsets are never ahead of the other two tables.
        new_lines = filter_new_lines(feed, self.valid.progress())
        parsed = records.parse_records(new_lines, self.layout).persist()
        try:
            write_lines = partial(
                _write_new_lines,
                _validate_and_get_offsets(parsed, expected=new_lines.count()),
            )
            headers = parsed.filter("status = 'header'").select(
                "line_no", "file_name", "status"
            )
            run_concurrently(
                feed.sparkSession,
                partial(
                    write_lines, self.quarantine, records.filter_invalid_records(parsed)
                ),
                partial(write_lines, self.headers, headers),
            )
            write_lines(self.valid, records.filter_valid_records(parsed))
        finally:
            parsed.unpersist()

    def lines(self) -> DataFrame:
        """Return every stored line with its status and, for valid lines, its typed fields."""
        quarantine_and_headers = (
            self.quarantine.read().drop("line").unionByName(self.headers.read())
        )
        return (
            self.valid.read()
            .selectExpr("line_no", "file_name", "'ok' AS status", *self.layout.kept)
            .unionByName(quarantine_and_headers, allowMissingColumns=True)
        )


def _validate_and_get_offsets(parsed: DataFrame, expected: int) -> dict[str, int]:
    """Check that the status counts sum to `expected` and return the last line number per file."""
    count_exprs = [
        F.expr(f"count_if(status = '{status}') AS {status}")
        for status in records.STATUSES
    ]
    file_stats = (
        parsed.groupBy("file_name")
        .agg(F.max("line_no").alias("last"), *count_exprs)
        .collect()
    )
    status_counts = {
        status: sum(row[status] for row in file_stats) for status in records.STATUSES
    }
    require_count(sum(status_counts.values()), expected, "lines with a status")
    log.info("%d drops with new lines: %s", len(file_stats), status_counts)
    return {row.file_name: row.last for row in file_stats}


def _write_new_lines(
    progress: dict[str, int], table: IncrementalTable, lines: DataFrame
) -> None:
    if table.exists():
        table.apply(filter_new_lines(lines, table.progress()), progress)
    else:
        table.replace(lines, progress)
