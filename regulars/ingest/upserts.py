"""Tables that upsert the latest valid feed record for each key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.ingest.feeds import LandedFeed
from regulars.operators.dedup import last_row
from regulars.sources.incremental import IncrementalTable
from regulars.sources.outputs import Output

_MIN_SOURCE_LINE = -(2**63)
_CHANGE_TYPE_SQL = """CASE WHEN max(source_line) IS NULL THEN 'kept'
                  WHEN bool_and(change = 'inserted') THEN 'inserted'
                  ELSE 'updated' END"""


class UpsertTable(IncrementalTable):
    """A table with one row per key, tracking each row's latest `source_line` and `change` type.

    The highest line number takes precedence, so merges are idempotent and order-independent.
    """

    def __init__(self, output: Output, key: str):
        def deduplicate(df: DataFrame) -> DataFrame:
            return last_row(
                df,
                [key],
                f"nvl(source_line, {_MIN_SOURCE_LINE})",
                change=_CHANGE_TYPE_SQL,
            )

        super().__init__(output, [key], deduplicate)

    def start_from(self, df: DataFrame) -> None:
        """Write the initial rows if the table does not already exist."""
        if not self.exists():
            self.replace(
                df.selectExpr("*", "bigint(NULL) AS source_line", "'kept' AS change")
            )

    def merge_drops(self, feed: LandedFeed, through: str | None = None) -> None:
        """Upsert landed files that have not been applied yet, oldest first, one commit per file.

        If `through` is set, files whose names sort after it remain pending.
        """
        landed = feed.valid.progress()
        applied = self.progress()
        records = feed.valid.read()
        for file_name in sorted(landed, key=landed.get):
            if applied.get(file_name) != landed[file_name] and (
                through is None or file_name <= through
            ):
                changes = records.filter(F.col("file_name") == file_name).selectExpr(
                    *feed.layout.kept, "line_no AS source_line", "'inserted' AS change"
                )
                self.apply(changes, {file_name: landed[file_name]})
