"""Equal-width histograms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def histogram(values: DataFrame, num_bins: int) -> DataFrame:
    """Bin rows of `series`, `value` and `weight` between each series' minimum and maximum.

    Returns `series`, `bin`, `bin_start`, `bin_end` and `weight`, including empty bins. The maximum
    falls in the last bin, and a constant series in the first. `series` must have low cardinality.
    """
    bounds = values.groupBy("series").agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    bin_index = f"floor({num_bins} * (value - low) / (high - low))"
    counts = (
        values.join(F.broadcast(bounds), "series")
        .groupBy(
            "series",
            F.expr(
                f"int(if(high = low, 0, least({bin_index}, {num_bins - 1}))) AS bin"
            ),
        )
        .agg(F.sum("weight").alias("weight"))
    )
    return (
        bounds.selectExpr("*", f"explode(sequence(0, {num_bins - 1})) AS bin")
        .join(F.broadcast(counts), ["series", "bin"], "left")
        .selectExpr(
            "series",
            "bin",
            f"low + bin * (high - low) / {num_bins} AS bin_start",
            f"least(low + (bin + 1) * (high - low) / {num_bins}, high) AS bin_end",
            "coalesce(weight, 0) AS weight",
        )
    )
