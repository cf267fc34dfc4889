"""Executor-side caching and checkpointing of state for iterative algorithms."""

from typing import Self

from pyspark import RDD, StorageLevel
from pyspark.sql import SparkSession

from regulars.sources.scratch import scratch_path

CHECKPOINT_INTERVAL = 14


class IterationCache:
    """Context manager that caches the latest in a sequence of RDDs keyed by partition.

    State is periodically checkpointed to the current scratch scope. This bounds the lineage, the
    shuffle files it retains, and the recomputation needed after an executor is lost.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._newest: RDD | None = None
        self._count = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        if self._newest is not None:
            self._newest.unpersist()

    def advance(self, state: RDD) -> RDD:
        """Compute and cache the new state, then unpersist the previous one."""
        self._count += 1
        if self._count % CHECKPOINT_INTERVAL == 0:
            path = scratch_path(self._spark, "generation")
            state.saveAsPickleFile(path, batchSize=1)
            state = state.context.pickleFile(path).partitionBy(state.getNumPartitions())
        previous, self._newest = self._newest, state.persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        try:
            state.count()
        finally:
            if previous is not None:
                previous.unpersist()
        return state
