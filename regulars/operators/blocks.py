"""Cached matrix blocks and deterministic aggregation for reproducible iterative model fitting."""

import gc
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import starmap
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.operators.joins import is_broadcastable

MAX_BLOCK_ROWS = 250_000
# Maximum number of partial results summed by a single task or by the driver.
FAN_IN = 32
TASK_GRAIN = 5_000
_BLOCK_SCHEMA = "block int, content binary"


def partition_count(row_count: int, grain: int = TASK_GRAIN) -> int:
    """Choose the number of partitions for repeated passes over `row_count` rows.

    Scheduling overhead scales with the number of partitions and run time with their size, so the
    count grows with the square root of `row_count` until partitions reach `MAX_BLOCK_ROWS`. `grain`
    is the number of rows whose processing cost equals the overhead of one task.
    """
    return max(
        1,
        math.ceil(math.sqrt(row_count / grain)),
        math.ceil(row_count / MAX_BLOCK_ROWS),
    )


def repartition_deterministically(
    rows: DataFrame, key: str, num_partitions: int
) -> DataFrame:
    """Repartition and sort by a unique key, so that seeded fits do not depend on input layout."""
    return rows.repartition(num_partitions, key).sortWithinPartitions(key)


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a table small enough to be read by one task, to parallelise expensive work."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(parallelism) if is_broadcastable(rows) else rows


@cache
def prepare_for_short_tasks() -> None:
    """Exclude already loaded libraries from garbage collection, once per Python worker.

    Workers run GC after every task, and scanning libraries can take longer than processing a block.
    """
    gc.collect()
    gc.freeze()


class Blocks:
    """Context manager that caches numeric columns as matrix blocks.

    A lost block is recomputed bit for bit from its source, and partial results are summed in a
    fixed order, so fits are reproducible. When there are many small blocks, each task processes
    several and pre-aggregates their results to reduce data transfer.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str,
        values: Sequence[str],
        row_count: int,
        grain: int = TASK_GRAIN,
    ):
        self._width = len(values)
        num_blocks = partition_count(row_count, grain)
        numeric_rows = rows.selectExpr(
            key, *(f"double({expr}) AS x{i}" for i, expr in enumerate(values))
        )
        partitioned_rows = repartition_deterministically(
            numeric_rows, key, num_blocks
        ).withColumn(key, F.spark_partition_id())
        self._blocks = partitioned_rows.mapInArrow(_pack_block, _BLOCK_SCHEMA)
        self._tasks = min(
            num_blocks, max(FAN_IN, math.ceil(row_count / MAX_BLOCK_ROWS))
        )
        if self._tasks < num_blocks:
            repartitioned_blocks = self._blocks.repartitionById(
                self._tasks, F.col("block") % self._tasks
            )
            self._blocks = repartitioned_blocks.sortWithinPartitions("block")

    def __enter__(self) -> Self:
        self._blocks.persist()
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.unpersist()

    def matrices(self) -> RDD:
        """Return an RDD of (block id, matrix) pairs, for fits that maintain per-block state."""
        num_columns = self._width
        return self._blocks.rdd.mapValues(
            lambda content: np.frombuffer(content).reshape(-1, num_columns)
        )

    def total(self, kernel: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Apply a kernel with a fixed output size to every block and return the flattened sum."""
        num_columns, num_tasks = self._width, self._tasks

        def aggregate_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            prepare_for_short_tasks()
            sums: dict[int, np.ndarray] = {}
            for batch in batches:
                for block, content in zip(*batch.columns):
                    matrix = np.frombuffer(content.as_buffer()).reshape(-1, num_columns)
                    task_id = block.as_py() % num_tasks
                    sums[task_id] = sums.get(task_id, 0) + np.asarray(
                        kernel(matrix), np.float64
                    )
            yield from starmap(_record, sums.items())

        partial, num_partials = (
            self._blocks.mapInArrow(aggregate_partition, _BLOCK_SCHEMA),
            num_tasks,
        )
        while num_partials > FAN_IN:
            num_partials = math.ceil(num_partials / FAN_IN)
            partial = (
                partial.selectExpr("*", f"int(block div {FAN_IN}) AS parent")
                .repartition(num_partials, "parent")
                .groupBy("parent")
                .applyInArrow(_merge, _BLOCK_SCHEMA)
            )
        return sum(np.frombuffer(content) for _, content in sorted(partial.collect()))


def ordered_sum(results: RDD) -> np.ndarray:
    """Sum the arrays in an RDD of (block id, array) pairs in a deterministic order."""

    def sum_in_order(pairs: Iterable[tuple[int, np.ndarray]]) -> np.ndarray:
        return sum(values for _, values in sorted(pairs, key=itemgetter(0)))

    num_partitions = results.getNumPartitions()
    while num_partitions > FAN_IN:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        results = results.groupBy(
            lambda pair: pair[0] // FAN_IN, num_partitions
        ).mapValues(sum_in_order)
    return sum_in_order(results.collect())


def _record(block: int, content: np.ndarray) -> pa.RecordBatch:
    content_bytes = np.ascontiguousarray(content, dtype=np.float64).tobytes()
    return pa.record_batch(
        {"block": pa.array([block], pa.int32()), "content": [content_bytes]}
    )


def _pack_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if batches:
        block, *columns = pa.Table.from_batches(batches).columns
        yield _record(
            block[0].as_py(), np.column_stack([column.to_numpy() for column in columns])
        )


def _merge(parent: tuple[pa.Scalar, ...], partial: pa.Table) -> pa.Table:
    contents = partial.sort_by("block")["content"]
    merged = sum(np.frombuffer(content.as_buffer()) for content in contents)
    return pa.Table.from_batches([_record(parent[0].as_py(), merged)])
