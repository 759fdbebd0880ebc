"""Exact running totals and percentiles for groups too large for a single task.

A window partitioned by fleet or by a busy zone would sort all its trips in one task. These
operators first aggregate equal values, then split each group into value-range blocks. Each window
then processes either the distinct values of one block or one summary row per block.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, floor, lit, when

from farehouse.functions.numbers import log_bucket

# Gives each block a relative width of about 2%.
_BLOCKS_PER_DOUBLING = 32


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    weights: Sequence[str],
    block_filter: Column | None = None,
) -> DataFrame:
    """Add a running total ``<weight>_so_far`` and a group total ``<weight>_overall`` per weight.

    ``df`` must have non-null keys and one row per group and finite ``order_col`` value. A running
    total is the sum of the preceding blocks plus the cumulative sum within the row's block.
    ``block_filter`` is a predicate on a block's ``<weight>`` sum, ``<weight>_earlier`` and
    ``<weight>_overall``; blocks that fail it are neither sorted nor returned.
    """
    # A non-nullable block key stops Spark from adding a null filter to only one side of the join
    # below, which would prevent the two sides from sharing one scan of the trips.
    block = coalesce(log_bucket(col(order_col), _BLOCKS_PER_DOUBLING), lit(0))
    binned_df = df.withColumn("_block", block)
    group_window = Window.partitionBy(*keys)
    offsets = binned_df.groupBy(*keys, "_block").agg(
        *[F.sum(name).alias(name) for name in weights]
    )
    for name in weights:
        offsets = offsets.withColumns(
            {
                f"{name}_earlier": F.sum(name).over(group_window.orderBy("_block"))
                - col(name),
                f"{name}_overall": F.sum(name).over(group_window),
            }
        )
    if block_filter is not None:
        offsets = offsets.filter(block_filter)

    block_window = Window.partitionBy(*keys, "_block").orderBy(order_col)
    totals_df = binned_df.join(offsets.drop(*weights), [*keys, "_block"])
    for name in weights:
        running_total = col(f"{name}_earlier") + F.sum(name).over(block_window)
        totals_df = totals_df.withColumn(f"{name}_so_far", running_total).drop(
            f"{name}_earlier"
        )
    return totals_df.drop("_block")


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value: Column, percentiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's row count as ``trips`` and the named percentiles of a finite value.

    Percentile ``p`` of ``n`` values is at zero-based position ``p * (n - 1)``, linearly
    interpolated between adjacent values. Spark's ``percentile`` gives the same results but holds
    all of a group's distinct values in one task's memory.
    """
    positions = {
        name: (col("trips_overall") - 1) * p for name, p in percentiles.items()
    }
    start = col("trips_earlier")
    end = col("trips_earlier") + col("trips")
    block_filters = [
        (start <= ceil(pos)) & (floor(pos) < end) for pos in positions.values()
    ]

    def value_at(position: Column) -> Column:
        return F.min(when(col("trips_so_far") > position, col("value")))

    def interpolate(position: Column) -> Column:
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (position - floor(position)) * (upper - lower)

    histogram_df = df.groupBy(*keys, value.alias("value")).agg(
        count("*").alias("trips")
    )
    return (
        running_totals(
            histogram_df, keys, "value", ["trips"], reduce(or_, block_filters)
        )
        .groupBy(*keys, "trips_overall")
        .agg(
            *[interpolate(position).alias(name) for name, position in positions.items()]
        )
        .withColumnRenamed("trips_overall", "trips")
    )
