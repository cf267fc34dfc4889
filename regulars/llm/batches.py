"""Helpers for using NumPy in Spark tasks: chunking, bounded caches and cross-task array sums."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

Batches = Iterable[pa.RecordBatch]
Built = TypeVar("Built")

CHUNK_BYTES = 1 << 19
# Fixed per-row overhead added to the text size, which also caps the number of rows per chunk.
_ROW_BYTES = 1 << 11
_MAX_CACHED_KEY_LENGTH = 48
_SUM_SLICES = 256
_SLICE_SCHEMA = "slice int, content binary"


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most `max_size`; oversized items get their own slice."""
    offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts, sized so that their temporary arrays fit in the CPU cache."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + _ROW_BYTES, CHUNK_BYTES)


def iter_text_chunks(
    batches: Batches, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks of bounded text size."""
    for batch in batches:
        for span in iter_text_slices(batch[column]):
            yield batch[span]


def map_texts(kernel: Callable[[list[str]], np.ndarray], texts: pa.Array) -> np.ndarray:
    """Apply `kernel` to the texts chunk by chunk. It must return one row per text."""
    return np.concatenate(
        [kernel(texts[span].to_pylist()) for span in iter_text_slices(texts)]
    )


class MemoCache(dict):
    """A bounded dictionary that computes values on a cache miss.

    When full, it evicts the newest half of its entries, since frequent keys tend to appear early.
    Long keys rarely repeat and are not cached, which bounds memory usage.
    """

    def __init__(self, compute: Callable[[Any], Any], capacity: int):
        self._compute = compute
        self._capacity = capacity

    def __missing__(self, key: str | tuple) -> Any:
        if len(key) > _MAX_CACHED_KEY_LENGTH:
            return self._compute(key)
        if len(self) >= self._capacity:
            for _ in range(self._capacity // 2):
                self.popitem()
        value = self[key] = self._compute(key)
        return value


def cache_per_worker(
    spark: SparkSession, factory: Callable[[str], Built], source: str
) -> Callable[[], Built]:
    """Return a getter that lazily calls `factory(source)` once per worker and caches the result.

    The cache lives in a broadcast value, which a worker retains for as long as its tasks use it.
    """
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_resource() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = factory(broadcast.value["source"])
        return broadcast.value["built"]

    return get_resource


def sum_over_tasks(
    df: DataFrame, kernel: Callable[[Batches], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Apply `kernel` to each partition and sum the resulting arrays, which must match `shape`.

    Each array is split into slices that are reduced by different tasks, so the driver collects
    only one array's worth of data regardless of the number of partitions.
    """

    def compute_partial_sums(batches: Batches) -> Iterator[pa.RecordBatch]:
        flat = np.asarray(kernel(batches), dtype=np.float64).ravel()
        yield _slices_to_batch(dict(enumerate(np.array_split(flat, _SUM_SLICES))))

    def merge_partial_sums(batches: Batches) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for slice_id, content in zip(batch["slice"].to_pylist(), batch["content"]):
                sums[slice_id] = sums.get(slice_id, 0) + np.frombuffer(
                    content.as_buffer()
                )
        yield _slices_to_batch(sums)

    partial_sums = df.mapInArrow(compute_partial_sums, _SLICE_SCHEMA).repartition(
        "slice"
    )
    total = np.zeros(shape)
    slices = np.array_split(total.reshape(-1), _SUM_SLICES)
    for slice_id, content in partial_sums.mapInArrow(
        merge_partial_sums, _SLICE_SCHEMA
    ).collect():
        slices[slice_id] += np.frombuffer(content)
    return total


def _slices_to_batch(slices: dict[int, np.ndarray]) -> pa.RecordBatch:
    nonzero = {
        slice_id: values.tobytes()
        for slice_id, values in slices.items()
        if values.any()
    }
    return pa.record_batch(
        {
            "slice": pa.array(nonzero.keys(), pa.int32()),
            "content": pa.array(nonzero.values(), pa.binary()),
        }
    )
