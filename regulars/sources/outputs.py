"""Versioned outputs that a new run replaces without exposing partially written files.

Every write goes to the output's next version folder (`v000001`, `v000002`, ...) and is committed
by writing `_commit.json` to it. The current version is the highest one with this commit marker. A
job that fails midway therefore leaves the previous version in place, and nothing is ever deleted.
Concurrent writers to the same output are not supported.
"""

import logging
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from regulars.errors import InputError
from regulars.sources import files
from regulars.sources.csv_files import read_csv, write_csv
from regulars.sources.scratch import scratch_path

log = logging.getLogger(__name__)

COMMIT_FILE = "_commit.json"


@dataclass
class Version:
    """A version folder of an output and its commit metadata (`notes`)."""

    number: int
    folder: str
    notes: dict[str, Any] = field(default_factory=dict)


class Output:
    """A versioned table, export, report or model."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._last_seen = 0

    @classmethod
    def named(cls, spark: SparkSession, output_dir: str | None, name: str) -> "Output":
        """Return the output `name` under `output_dir`, or in scratch space if that is unset."""
        return cls(
            spark, f"{output_dir}/{name}" if output_dir else scratch_path(spark, name)
        )

    def folder(self, number: int) -> str:
        """Return the folder path for a version number."""
        return f"{self.path}/v{number:06d}"

    def version(self, number: int) -> Version | None:
        """Return the given version, or None if it was not committed."""
        folder = self.folder(number)
        if not files.exists(self.spark, f"{folder}/{COMMIT_FILE}"):
            return None
        return Version(
            number, folder, files.read_json(self.spark, f"{folder}/{COMMIT_FILE}")
        )

    def latest(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(
            filter(None, map(self.version, range(self._last_number(), 0, -1))), None
        )

    def current(self) -> Version:
        """Return the latest committed version, raising `InputError` if there is none."""
        version = self.latest()
        if version is None:
            raise InputError(f"nothing has been written to {self.path} yet")
        return version

    @contextmanager
    def publish(self, **metadata: Any) -> Iterator[Version]:
        """Yield the next version to write to, and commit it if the block succeeds."""
        number = self._last_number() + 1
        version = Version(number, self.folder(number), metadata)
        yield version
        files.write_json(self.spark, f"{version.folder}/{COMMIT_FILE}", version.notes)
        log.info("wrote %s", version.folder)

    def save_table(
        self,
        rows: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
        **metadata: Any,
    ) -> DataFrame:
        """Write rows as Parquet, commit if the written data passes `check`, and return it."""
        with self.publish(**metadata) as version:
            rows.write.parquet(version.folder)
            written_df = self.spark.read.schema(rows.schema).parquet(version.folder)
            if check:
                check(written_df)
        return written_df

    def save_csv(
        self,
        rows: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
        **metadata: Any,
    ) -> DataFrame:
        """Write rows as CSV, commit if the written data passes `check`, and return it."""
        with self.publish(**metadata) as version:
            written_df = write_csv(rows, version.folder)
            if check:
                check(written_df)
        return written_df

    def save_report(self, report: dict[str, Any]) -> None:
        """Log a small set of metrics or settings and publish it as `report.json`."""
        log.info("%s: %s", self.path, report)
        with self.publish() as version:
            files.write_json(self.spark, f"{version.folder}/report.json", report)

    def save_model(self, model: Any, **metadata: Any) -> None:
        """Publish any object that has a `save(spark, folder)` method."""
        with self.publish(**metadata) as version:
            model.save(self.spark, version.folder)

    def load_table(self) -> DataFrame:
        """Read the current version of a table written by `save_table`."""
        return self.spark.read.parquet(self.current().folder)

    def load_csv(self, schema: StructType) -> DataFrame:
        """Read the current version of an export written by `save_csv`."""
        return read_csv(self.spark, self.current().folder, schema)

    def load_report(self) -> dict[str, Any]:
        """Read the current version of a report written by `save_report`."""
        return files.read_json(self.spark, f"{self.current().folder}/report.json")

    def load_model(self, model_class: type) -> Any:
        """Load the current version of a model written by `save_model`."""
        return model_class.load(self.spark, self.current().folder)

    def _last_number(self) -> int:
        """Return the highest version number, committed or not.

        The last number seen is cached so that a long version history is listed only once.
        """
        number = self._last_seen
        if not number:
            names = files.list_names(self.spark, self.path)
            number = max(
                (int(n[1:]) for n in names if re.fullmatch(r"v[0-9]+", n)), default=0
            )
        while files.exists(self.spark, self.folder(number + 1)):
            number += 1
        self._last_seen = number
        return number
