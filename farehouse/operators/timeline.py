"""Exact peaks and gaps in time series, without sorting all events.

Both operators first pre-aggregate events into time slots, which allows map-side partial aggregation.
The aggregates prune most slots, and only the remaining candidates are examined in detail. Window
functions see one row per slot, so a hot key or timestamp never overloads a single task.
"""

from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lead,
    lit,
    struct,
    window,
)

from farehouse.functions.wallclock import seconds_between, slot_start
from farehouse.operators.frames import broadcast_if_small
from farehouse.session import checkpoint_dataframe


def daily_peaks(changes_df: DataFrame, key_column: str) -> DataFrame:
    """Return the maximum running total of ``change`` over ``time`` for each group and ``day``.

    ``peak`` is the maximum and ``peak_at`` is the earliest time it is reached. Changes with the same
    timestamp are applied together, and only timestamps with a change are considered.
    """
    changes_df = changes_df.withColumn("minute", slot_start("time", "1 minute"))
    day = col("minute").cast("date").alias("day")
    opening_total = col("opening")
    closing_total = col("closing")

    # Prune by upper bound: a minute's total can't exceed its opening total plus its positive changes.
    candidate_minutes_df = (
        changes_df.groupBy(key_column, "minute")
        .agg(
            F.sum("change").alias("net"),
            F.sum(greatest("change", lit(0))).alias("rises"),
        )
        .withColumn(
            "closing",
            F.sum("net").over(Window.partitionBy(key_column).orderBy("minute")),
        )
        .select("*", day, (closing_total - col("net")).alias("opening"))
        .withColumn(
            "reached", F.max(closing_total).over(Window.partitionBy(key_column, "day"))
        )
        .filter(opening_total + col("rises") >= col("reached"))
        .select(key_column, "minute", "opening")
    )
    minute_window = Window.partitionBy(key_column, "minute").orderBy("time")
    peak = F.min(struct((-col("total")).alias("rank"), "time"))
    return (
        changes_df.join(
            broadcast_if_small(candidate_minutes_df), [key_column, "minute"]
        )
        .groupBy(key_column, "minute", "opening", "time")
        .agg(F.sum("change").alias("change"))
        .withColumn("total", opening_total + F.sum("change").over(minute_window))
        .groupBy(key_column, day)
        .agg((-peak["rank"]).alias("peak"), peak["time"].alias("peak_at"))
    )


def summarise_time_gaps(
    df: DataFrame, key_column: str, time_column: str, long_gap_seconds: int
) -> DataFrame:
    """Summarise the gaps between consecutive timestamps per group. Key and time must be non-null.

    Returns ``trips``, ``long_gaps``, ``longest_gap_seconds`` and ``longest_gap_start`` (the earliest
    on a tie). A long gap can't fit in a slot of ``long_gap_seconds``, so the gaps between slots resolve
    most groups. Only groups whose longest gap may lie inside a slot are re-aggregated into finer slots.
    """
    slot_widths = (f"{long_gap_seconds} seconds", "1 second", "1 microsecond")
    gap, span = col("gap"), col("span")
    gap_aggregates = (
        F.min(struct((-gap).alias("rank"), col("last").alias("start"))).alias(
            "longest"
        ),
        F.max(seconds_between(col("first"), col("last"))).alias("span"),
    )
    gaps_df = checkpoint_dataframe(
        _aggregate_slots(df, key_column, time_column, slot_widths[0])
        .groupBy(key_column)
        .agg(
            F.sum("trips").alias("trips"),
            count_if(gap > long_gap_seconds).alias("long_gaps"),
            *gap_aggregates,
        )
    )
    for coarse_width, fine_width in pairwise(slot_widths):
        unresolved_keys_df = gaps_df.filter(
            (span > 0) & (span >= -col("longest.rank"))
        ).select(key_column)
        if unresolved_keys_df.isEmpty():
            break
        fine_slots_df = _aggregate_slots(
            df.join(broadcast_if_small(unresolved_keys_df), key_column, "semi"),
            key_column,
            time_column,
            fine_width,
            coarse_width,
        )
        gaps_df = checkpoint_dataframe(
            gaps_df.unionByName(
                fine_slots_df.groupBy(key_column).agg(*gap_aggregates),
                allowMissingColumns=True,
            )
            .groupBy(key_column)
            .agg(
                *[
                    F.min(name).alias(name)
                    for name in ("trips", "long_gaps", "longest", "span")
                ]
            )
        )
    return gaps_df.select(
        key_column,
        "trips",
        "long_gaps",
        F.abs("longest.rank").alias("longest_gap_seconds"),
        col("longest.start").alias("longest_gap_start"),
    )


def _aggregate_slots(
    df: DataFrame,
    key_column: str,
    time_column: str,
    width: str,
    outer_width: str | None = None,
) -> DataFrame:
    """Compute each slot's trip count, time range and ``gap`` to the next in its ``outer`` slot."""
    slot_window = Window.partitionBy(key_column, "outer").orderBy("first")
    next_event_time = coalesce(lead("first").over(slot_window), "last")
    return (
        df.groupBy(key_column, window(time_column, width))
        .agg(
            count("*").alias("trips"),
            F.min(time_column).alias("first"),
            F.max(time_column).alias("last"),
        )
        .drop("window")
        .withColumn(
            "outer", slot_start("first", outer_width) if outer_width else lit(0)
        )
        .withColumn("gap", seconds_between(col("last"), next_event_time))
    )
