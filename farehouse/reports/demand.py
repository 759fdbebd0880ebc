"""Trip demand and duration reports."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    element_at,
    greatest,
    hour,
    lit,
    row_number,
    stack,
)

from farehouse.functions.wallclock import midnight, trip_seconds, year_and_month
from farehouse.operators.frames import build_dimension_grid
from farehouse.operators.ordered import exact_percentiles
from farehouse.operators.rollup import mean_per_trip, sum_rollup
from farehouse.operators.timeline import daily_peaks
from farehouse.periods import Period


def weekday_hour_profile(gold: DataFrame, period: Period) -> DataFrame:
    """Aggregate each fleet's demand by hour and weekday, from Monday (1) to Sunday (7).

    ``trips_per_day`` averages over every such weekday in the period, including those with no trips.
    """
    weekday_counts = Counter(
        (period.first.weekday() + day) % 7 for day in range(period.days)
    )
    day_count = element_at(
        lit([weekday_counts[weekday] for weekday in range(7)]), col("weekday")
    )
    weekday = (F.weekday("pickup_date") + 1).alias("weekday")
    hourly_totals = gold.filter(period.contains("pickup_date"))
    return sum_rollup(hourly_totals, "color", weekday, "pickup_hour").select(
        "color",
        "weekday",
        "pickup_hour",
        col("quantity").alias("trips"),
        (col("quantity") / day_count).alias("trips_per_day"),
        mean_per_trip("passenger_count"),
        mean_per_trip("total_amount"),
    )


def peak_hours(gold: DataFrame, period: Period, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` busiest hours per fleet and month, breaking ties by earliest hour."""
    rank_window = Window.partitionBy("color", "year", "month").orderBy(
        desc("quantity"), "pickup_date", "pickup_hour"
    )
    hourly_cols = ("pickup_date", "pickup_hour", "quantity", "total_amount")
    return (
        gold.filter(period.contains("pickup_date"))
        .select("color", *year_and_month("pickup_date"), *hourly_cols)
        .select(
            "color",
            "year",
            "month",
            row_number().over(rank_window).alias("place"),
            *hourly_cols
        )
        .filter(col("place") <= top_n)
    )


def duration_percentiles(trips: DataFrame) -> DataFrame:
    """Compute exact p50/p90/p99 durations per fleet and hour of day, excluding negative ones."""
    valid_trips = trips.filter(col("pickup_datetime") <= col("dropoff_datetime"))
    return exact_percentiles(
        valid_trips.withColumn("pickup_hour", hour("pickup_datetime")),
        ["color", "pickup_hour"],
        trip_seconds(),
        {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99},
    )


def peak_concurrent_trips(
    trips: DataFrame, period: Period, colors: Sequence[str]
) -> DataFrame:
    """Return peak concurrent trips per fleet and date, and when the peak was first reached.

    Uses a sweep line over the half-open intervals [pickup, dropoff). Each trip emits a +1 and a -1
    event regardless of duration, and their running total is the concurrent trip count. A zero-delta
    event at each midnight captures the count carried over from the previous day.
    """
    pickup = col("pickup_datetime")
    dropoff = col("dropoff_datetime")
    period_start = midnight(period.first)
    period_end = midnight(period.end)
    trip_events = stack(
        lit(2), greatest(pickup, period_start), lit(1), dropoff, lit(-1)
    )
    midnight_events = build_dimension_grid(
        trips.sparkSession, color=colors, day=period.dates()
    ).select("color", midnight(col("day")).alias("time"), lit(0).alias("change"))
    events = (
        trips.filter(
            (pickup < dropoff) & (pickup < period_end) & (dropoff > period_start)
        )
        .select("color", trip_events.alias("time", "change"))
        .filter(col("time") < period_end)
        .unionByName(midnight_events)
    )
    peaks = daily_peaks(events, "color").filter(col("peak") > 0)
    return peaks.withColumnsRenamed({"day": "service_date", "peak": "peak_trips"})
