"""Mode (most frequent value) aggregation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_COUNTERS = 32


def most_frequent(column: str, among: DataFrame) -> Column:
    """Return an aggregate for the most frequent non-null value, breaking ties by lowest value.

    `among` is a single-column DataFrame of all possible values. At low cardinality each value gets
    its own counter, which is several times faster than the hash map `mode` keeps for every group.
    """
    values = sorted(
        value for (value,) in among.dropna().distinct().take(MAX_COUNTERS + 1)
    )
    if not 0 < len(values) <= MAX_COUNTERS:
        return F.mode(column, deterministic=True)
    counts = F.array(*(F.count_if(F.col(column) == value) for value in values))
    max_count = F.array_max(counts)
    mode_position = F.array_position(counts, max_count).cast("int")
    return F.when(max_count > 0, F.element_at(F.lit(values), mode_position))
