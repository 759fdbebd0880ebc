"""Trips that end before they start. Equal times and unknown times are no violation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from farehouse.functions.wallclock import trip_seconds
from farehouse.operators.frames import build_dimension_grid


def is_pickup_after_dropoff() -> Column:
    """Return a predicate that is true if the pickup is strictly later than the dropoff."""
    return col("pickup_datetime") > col("dropoff_datetime")


def count_violations(trips: DataFrame, colors: Sequence[str]) -> DataFrame:
    """Count violations per fleet for the daily alert, with 0 if it has no violations or no trips."""
    counts_df = (
        trips.filter(is_pickup_after_dropoff())
        .groupBy("color")
        .agg(count("*").alias("violations"))
    )
    return (
        build_dimension_grid(trips.sparkSession, color=colors)
        .join(counts_df, "color", "left")
        .fillna(0)
    )


def violations(trips: DataFrame) -> DataFrame:
    """Return the violating trips, with ``reversed_seconds`` as the time from dropoff to pickup."""
    return trips.filter(is_pickup_after_dropoff()).withColumn(
        "reversed_seconds", -trip_seconds()
    )


def summarize_violations_by_day(trips: DataFrame) -> DataFrame:
    """Report the violation count, rate and maximum seconds per affected fleet, vendor and day."""
    violation_count = count_if(is_pickup_after_dropoff())
    return (
        trips.groupBy("color", "vendor_id", "pickup_date")
        .agg(
            count("*").alias("trips"),
            violation_count.alias("violations"),
            (violation_count / count("*")).alias("violation_rate"),
            F.max(when(is_pickup_after_dropoff(), -trip_seconds())).alias(
                "worst_seconds"
            ),
        )
        .filter(col("violations") > 0)
    )
