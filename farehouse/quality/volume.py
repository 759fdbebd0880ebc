"""Volume checks on the gold rollup to detect feed outages.

The windows here process at most one row per hour of the period, regardless of trip volume.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, coalesce, col, datediff, lead, lit, when

from farehouse.functions.wallclock import hours_after
from farehouse.operators.frames import build_dimension_grid
from farehouse.operators.rollup import sum_rollup
from farehouse.periods import Period

_BASELINE_DAYS = 7


def find_missing_hours(
    gold: DataFrame, period: Period, colors: Sequence[str]
) -> DataFrame:
    """Return each fleet's gaps of consecutive hours with no trips, clipped to the period."""
    hour_index = datediff("pickup_date", lit(period.first)) * 24 + col("pickup_hour")
    active_hours = gold.filter(period.contains("pickup_date")).select(
        "color", hour_index.alias("hour")
    )

    # Add a sentinel hour on either side of the period to detect leading and trailing gaps.
    sentinel_hours = build_dimension_grid(
        gold.sparkSession, color=colors, hour=[-1, period.days * 24]
    )
    candidate_gaps = active_hours.unionByName(sentinel_hours).select(
        "color",
        (col("hour") + 1).alias("start"),
        lead("hour").over(Window.partitionBy("color").orderBy("hour")).alias("end"),
    )
    return candidate_gaps.filter(col("end") > col("start")).select(
        "color",
        hours_after(period.first, col("start")).alias("gap_start"),
        hours_after(period.first, col("end")).alias("gap_end"),
        (col("end") - col("start")).cast("bigint").alias("hours"),
    )


def classify_daily_volume(
    gold: DataFrame,
    period: Period,
    colors: Sequence[str],
    low_ratio: float = 0.5,
    high_ratio: float = 1.5,
) -> DataFrame:
    """Classify each fleet's daily volume as ``low``, ``high`` or ``ok`` vs. the prior 7-day mean.

    Days without trips count as 0. The period's first week serves only as a baseline.
    """
    daily_totals = sum_rollup(
        gold.filter(period.contains("pickup_date")), "color", "pickup_date"
    )
    date_spine = build_dimension_grid(
        gold.sparkSession, color=colors, pickup_date=period.dates()
    )
    date_window = Window.partitionBy("color").orderBy("pickup_date")
    trip_count = col("trips")
    baseline = col("baseline")
    status = when(trip_count < low_ratio * baseline, "low").when(
        trip_count > high_ratio * baseline, "high"
    )
    return (
        date_spine.join(daily_totals, ["color", "pickup_date"], "left")
        .select("color", "pickup_date", coalesce("quantity", lit(0)).alias("trips"))
        .withColumn(
            "baseline",
            avg(trip_count).over(date_window.rowsBetween(-_BASELINE_DAYS, -1)),
        )
        .withColumn("status", status.otherwise("ok"))
        .filter(col("pickup_date") >= period.first + timedelta(days=_BASELINE_DAYS))
    )
