"""Incremental tables that apply batches of changes with exactly-once semantics."""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regulars.operators.joins import with_shuffle_hash_hint
from regulars.sources import files
from regulars.sources.outputs import Output, Version

COMPACT_AFTER_BATCHES = 32
# The snapshot is rewritten only when the batches reach this fraction of its size.
REWRITE_SHARE = 0.25
_BUCKET_COLUMN = "key_bucket"


class IncrementalTable:
    """A merge-on-read table made up of a snapshot and the batches applied since.

    Applying a batch writes only that batch, so its cost does not depend on the size of the table.
    `combine` reduces rows that share `keys` to their current state. It must be commutative and
    associative, so that the order of batches does not affect the result. Without `combine`, the
    table is append-only.

    Each commit also records the offset of every source, such as the last line of a file drop or
    the last batch of a stream. Rows and offsets are committed atomically, so a batch that is
    replayed after a restart is detected and skipped.

    Batches are compacted as they accumulate, so a reader opens at most about `compact_after`
    folders. With multiple `buckets`, rows are hash-partitioned by key, and key lookups read only
    the matching buckets. The number of buckets is fixed when the table is created.
    """

    def __init__(
        self,
        output: Output,
        keys: Sequence[str] = (),
        combine: Callable[[DataFrame], DataFrame] | None = None,
        compact_after: int = COMPACT_AFTER_BATCHES,
        buckets: int = 1,
    ):
        self.output = output
        self.keys = list(keys)
        self.combine = combine
        self.compact_after = compact_after
        latest = output.latest()
        self.buckets = latest.notes.get("buckets", 1) if latest else buckets

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.output.latest() is not None

    def progress(self) -> dict[str, int]:
        """Return the committed offset of each source."""
        latest = self.output.latest()
        return latest.notes["progress"] if latest else {}

    def replace(
        self, rows: DataFrame, progress: Mapping[str, int] | None = None
    ) -> None:
        """Replace the table contents with a snapshot of `rows`, which must already be combined."""
        metadata = {"progress": dict(progress or {}), "batches": []}
        with self.output.publish(**metadata) as version:
            self._write(rows, version)
            version.notes["snapshot"] = version.number

    def apply(self, rows: DataFrame, progress: Mapping[str, int]) -> bool:
        """Merge one batch into the table. Returns False if it was already applied."""
        latest = self.output.latest()
        metadata = (
            latest.notes
            if latest
            else {"snapshot": None, "batches": [], "progress": {}}
        )
        committed_offsets = metadata["progress"]
        if all(
            source in committed_offsets and committed_offsets[source] >= offset
            for source, offset in progress.items()
        ):
            return False
        with self.output.publish(snapshot=metadata["snapshot"]) as version:
            self._write(rows, version)
            version.notes.update(
                batches=[*metadata["batches"], version.number],
                progress={**committed_offsets, **progress},
            )
        if len(version.notes["batches"]) >= self.compact_after:
            self._tidy(version)
        return True

    def compact(self) -> None:
        """Compact all batches into a new snapshot, so that reads need no merge."""
        self.replace(self.read(), self.progress())

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the table as of `version`, defaulting to the current version."""
        return self._read(version or self.output.current())

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Look up the current rows for the given keys, using null-safe equality."""
        bucket_ids = [
            bucket for (bucket,) in keys_df.select(self._bucket()).distinct().collect()
        ]
        version = self.output.current()
        version_numbers = filter(
            None, [version.notes["snapshot"], *version.notes["batches"]]
        )
        return self._combined(
            self._by_key(
                self._open(version, version_numbers, bucket_ids), keys_df, "left_semi"
            )
        )

    def batches_between(self, start: Version, end: Version) -> DataFrame:
        """Return the unmerged batch rows from `start` (exclusive) to `end` (inclusive)."""
        version_numbers = range(start.number + 1, end.number + 1)
        commits = filter(None, map(self.output.version, version_numbers))
        applied_batches = [
            commit.number
            for commit in commits
            if commit.number in commit.notes["batches"]
        ]
        return self._open(end, applied_batches)

    def _tidy(self, latest: Version) -> None:
        """Compact the batches into the snapshot if they are large enough, otherwise into one batch.

        Older batches that are larger than all newer ones combined are left as they are, so a row
        is rewritten only a logarithmic number of times.
        """
        snapshot = latest.notes["snapshot"]
        batches = latest.notes["batches"]
        sizes = [self._size(version_number) for version_number in batches]
        if sum(sizes) >= REWRITE_SHARE * (self._size(snapshot) if snapshot else 0):
            self.compact()
            return
        merge_start = next(
            (i for i in range(len(sizes)) if sizes[i] <= sum(sizes[i + 1 :])), 0
        )
        with self.output.publish(**latest.notes) as version:
            self._write(
                self._combined(self._open(latest, batches[merge_start:])), version
            )
            version.notes["batches"] = [*batches[:merge_start], version.number]

    def _size(self, version_number: int) -> int:
        return files.total_size(self.output.spark, self.output.folder(version_number))

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets))

    def _write(self, rows: DataFrame, version: Version) -> None:
        version.notes.update(schema=rows.schema.jsonValue(), buckets=self.buckets)
        if self.buckets == 1:
            rows.write.parquet(version.folder)
        else:
            bucketed_df = rows.withColumn(_BUCKET_COLUMN, self._bucket()).hint(
                "rebalance", _BUCKET_COLUMN
            )
            bucketed_df.write.partitionBy(_BUCKET_COLUMN).parquet(version.folder)

    def _open(
        self,
        version: Version,
        version_numbers: Iterable[int],
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the stored rows of the given commits, optionally pruned to `buckets`."""
        spark = self.output.spark
        schema = StructType.fromJson(version.notes["schema"])
        folders = [
            self.output.folder(version_number) for version_number in version_numbers
        ]
        if self.buckets > 1 and buckets is not None:
            partition_names = {f"{_BUCKET_COLUMN}={bucket}" for bucket in buckets}
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in partition_names.intersection(
                    files.list_names(spark, folder)
                )
            ]
        return (
            spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*folders)
        )

    def _read(self, version: Version) -> DataFrame:
        snapshot = version.notes["snapshot"]
        batches = version.notes["batches"]
        if snapshot is None:
            return self._combined(self._open(version, batches))
        if self.combine and batches:
            return self._merge(
                self._open(version, [snapshot]), self._open(version, batches)
            )
        return self._open(version, [snapshot, *batches])

    def _combined(self, rows: DataFrame) -> DataFrame:
        return self.combine(rows) if self.combine else rows

    def _merge(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        """Merge changes into the snapshot. Only changed keys incur the `combine` shuffle."""
        matched_df = self._by_key(snapshot, changes, "left_semi")
        unmatched_df = self._by_key(snapshot, changes, "left_anti")
        return unmatched_df.unionByName(self.combine(matched_df.unionByName(changes)))

    def _by_key(self, rows: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
        keys_df = other_df.select(
            *(F.col(key).alias(f"_{key}") for key in self.keys)
        ).distinct()
        join_conditions = [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in self.keys]
        return rows.join(with_shuffle_hash_hint(keys_df), join_conditions, how)
