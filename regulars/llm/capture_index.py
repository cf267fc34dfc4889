"""Build a globally sorted index of web archive captures using an external merge sort.

Each task that reads archives writes its captures as one locally sorted run. The runs are then
range-partitioned into partitions of bounded size, and each task merges its run segments with a
loser tree. Partitioning uses the full sort key to handle skew: even a URL with a third of all
captures is spread over many tasks. An offset table with one row per partition carries positions
and per-URL capture counts across partition boundaries.

Captures are ordered by URL key, time, page id, file name and offset. A null URL has an empty key.
Null times and page ids sort first. Empty input produces an empty index.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from typing import TypeVar

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.llm.batches import Batches
from regulars.sources.scratch import materialise

CAPTURES_PER_RANGE = 100_000
_SORT_COLUMNS = ("url_key", "time_order", "id_order", "file_name", "offset")
_INT64_MIN = -(1 << 63)

Item = TypeVar("Item")


def url_key(url: Column) -> Column:
    """Canonicalise a URL into a SURT-style sort key, such as `com,example)/a?b=1&c=2`.

    Lowercases the URL and strips its scheme, user info, leading `www.`, default port and fragment.
    Host labels are reversed and query parameters are sorted.
    """
    prefix_pattern = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\.)?"
    pattern = prefix_pattern + r"([^/?#:]*)([^/?#]*)([^?#]*)\??([^#]*)"
    lower_url = F.lower(F.coalesce(url, F.lit("")))
    host, port, path, query = (
        F.regexp_extract(lower_url, pattern, i) for i in (1, 2, 3, 4)
    )
    key = F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        F.when(port.isin(":80", ":443"), "").otherwise(port),
        F.lit(")"),
        F.when(path == "", "/").otherwise(path),
        F.when(query == "", "").otherwise("?"),
        F.array_join(F.sort_array(F.split(query, "&")), "&"),
    )
    return F.when(lower_url == "", "").otherwise(key)


def build_capture_index(
    captures: DataFrame, captures_per_range: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Add `url_key`, `position` and `capture_no` to the captures from `warc.read_archives`.

    `position` is the 0-based global row number in index order, and `capture_no` is the 1-based row
    number within each URL key. Input columns with these three names are replaced.
    """
    keyed = captures.drop("url_key", "position", "capture_no").select(
        url_key(F.col("url")).alias("url_key"),
        F.coalesce(F.unix_micros("captured_at"), F.lit(_INT64_MIN)).alias("time_order"),
        F.coalesce("page_id", F.lit(_INT64_MIN)).alias("id_order"),
        F.coalesce("file_name", F.lit("")).alias("file_name"),
        F.coalesce("offset", F.lit(_INT64_MIN)).alias("offset"),
        F.struct("*").alias("capture"),
    )
    runs = materialise(keyed.sortWithinPartitions(*_SORT_COLUMNS), "runs")
    parallelism = captures.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(runs.count() / captures_per_range))
    schema = runs.selectExpr(
        "capture", "url_key", "0L AS part", "0L AS nth", "0L AS nth_of_key"
    ).schema
    merged = runs.repartitionByRange(num_partitions, *_SORT_COLUMNS).mapInArrow(
        _merge_range, schema
    )
    merged = materialise(merged, "merged")
    return merged.join(F.broadcast(_compute_range_offsets(merged)), "part").selectExpr(
        "capture.*",
        "url_key",
        "captures_before + nth AS position",
        "nth_of_key + if(url_key = open_key, open_count, 0) AS capture_no",
    )


def merge_runs(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge sorted runs with a loser tree, using one comparison per level for each item.

    Node `n` has children `2n` and `2n + 1` and stores the loser of its comparison; the runs are the
    leaves. After an item is emitted, only the path from its run to the root is replayed. The merge
    is stable: equal items are emitted in run order.
    """
    if not runs:
        return
    iterators = [iter(run) for run in runs]
    num_runs = len(runs)

    def next_entry(run_index: int) -> tuple:
        return next(
            ((False, item, run_index) for item in iterators[run_index]),
            (True, None, run_index),
        )

    winners = [None] * num_runs + [
        next_entry(run_index) for run_index in range(num_runs)
    ]
    losers = [None] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    exhausted, item, run_index = winners[1]
    while not exhausted:
        yield item
        winner = next_entry(run_index)
        node = (num_runs + run_index) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2
        exhausted, item, run_index = winner


def _merge_range(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Merge the sorted runs in one range partition and assign partition-local row numbers.

    A new run starts wherever the sort key decreases, so the result does not depend on the order in
    which shuffle blocks arrive.
    """
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    keys = list(
        zip(*(table[name].to_pylist() for name in _SORT_COLUMNS), range(len(table)))
    )
    run_starts = (i for i in range(1, len(keys)) if keys[i] < keys[i - 1])
    merged = list(
        merge_runs(
            [keys[start:stop] for start, stop in pairwise([0, *run_starts, len(keys)])]
        )
    )
    url_groups = (group for _, group in groupby(key[0] for key in merged))
    sorted_table = table.take([key[-1] for key in merged])
    yield from pa.table(
        {
            "capture": sorted_table["capture"],
            "url_key": sorted_table["url_key"],
            "part": [TaskContext.get().partitionId()] * len(table),
            "nth": range(len(table)),
            "nth_of_key": [i for group in url_groups for i, _ in enumerate(group, 1)],
        }
    ).to_batches()


def _compute_range_offsets(merged: DataFrame) -> DataFrame:
    """Compute the offsets that convert partition-local row numbers to global ones.

    For each partition, returns the number of preceding captures, the last URL key among them and
    that key's cumulative capture count.
    """
    partition_stats = merged.groupBy("part").agg(
        F.count("*").alias("captures"),
        F.max("url_key").alias("last_key"),
        F.max_by("nth_of_key", "nth").alias("last_count"),
    )
    return partition_stats.selectExpr(
        "*", "sum(last_count) OVER (PARTITION BY last_key ORDER BY part) AS history"
    ).selectExpr(
        "part",
        "sum(captures) OVER (ORDER BY part) - captures AS captures_before",
        "lag(last_key) OVER (ORDER BY part) AS open_key",
        "lag(history) OVER (ORDER BY part) AS open_count",
    )
