"""Base class for all streaming jobs.

Orders can arrive over a year late and none may be dropped, so no watermark could ever evict state.
The jobs therefore keep no state in executors. Each micro-batch is reduced to mergeable rows and
committed to an `IncrementalTable` together with its batch id, which makes replays idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from regulars.errors import InputError
from regulars.sources import files, schemas
from regulars.sources.incremental import IncrementalTable
from regulars.sources.outputs import Output
from regulars.sources.scratch import scratch_scope


class StreamJob(ABC):
    """A job that streams from a Parquet folder, with its tables and checkpoint in `output_dir`."""

    schema = schemas.ORDERS

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir
        self._tables: list[IncrementalTable] = []

    @abstractmethod
    def process(self, batch_df: DataFrame, progress: dict[str, int]) -> None:
        """Apply one micro-batch to the job's tables, recording `progress` with each commit."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result over all batches processed so far."""

    def start(
        self,
        input_dir: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query with a trigger `interval` such as '5 minutes'.

        Without an interval, the query stops once all available files are processed.
        """
        checkpoint_dir = f"{self.output_dir}/checkpoint"
        # A new checkpoint restarts batch ids at 0, which the tables would skip as already applied.
        if not files.exists(self.spark, checkpoint_dir) and any(
            t.exists() for t in self._tables
        ):
            raise InputError(
                f"{self.output_dir} has tables but no checkpoint; use a new folder"
            )
        reader = self.spark.readStream.schema(self.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return (
            reader.parquet(input_dir)
            .writeStream.foreachBatch(self._take)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .start()
        )

    def catch_up(self, input_dir: str, files_per_batch: int | None = None) -> DataFrame:
        """Process all files that have arrived since the last run, and return the result."""
        self.start(input_dir, files_per_batch).awaitTermination()
        return self.result()

    def table(
        self,
        name: str,
        keys: Sequence[str] = (),
        combine: Callable[[DataFrame], DataFrame] | None = None,
        num_buckets: int = 1,
    ) -> IncrementalTable:
        """Register and return an incremental table in the job's output folder."""
        output = Output.named(self.spark, self.output_dir, name)
        table = IncrementalTable(output, keys, combine, buckets=num_buckets)
        self._tables.append(table)
        return table

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.process(batch_df, {"batch": batch_id})
