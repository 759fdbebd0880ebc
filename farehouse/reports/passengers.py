"""Passenger count reports, aggregated across all fleets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, hour

from farehouse.functions.numbers import rounded_mean
from farehouse.operators.rollup import sum_rollup
from farehouse.periods import Period


def average_passengers(gold: DataFrame, period: Period, *, by_date: bool) -> DataFrame:
    """Return average passengers per trip by hour of day, or by date and hour, latest first.

    Averages are rounded to two decimals. Feeds that do not report passenger counts are excluded,
    since their trips would count as having zero passengers.
    """
    group_keys = ["pickup_date", "pickup_hour"] if by_date else ["pickup_hour"]
    hourly_totals = gold.filter(
        period.contains("pickup_date") & col("passenger_count").isNotNull()
    )
    average = rounded_mean(col("passenger_count"), col("quantity"))
    return (
        sum_rollup(hourly_totals, *group_keys)
        .select(*group_keys, average.alias("average_passenger_count"))
        .orderBy(*map(desc, group_keys))
    )


def party_sizes(trips: DataFrame, period: Period) -> DataFrame:
    """Compute the passenger count distribution per hour of day, with average trip amounts."""
    hour_window = Window.partitionBy("pickup_hour")
    return (
        trips.filter(period.contains("pickup_date"))
        .groupBy(hour("pickup_datetime").alias("pickup_hour"), "passenger_count")
        .agg(
            count("*").alias("trips"), avg("total_amount").alias("average_total_amount")
        )
        .withColumn("hour_share", col("trips") / F.sum("trips").over(hour_window))
        .select(
            "pickup_hour",
            "passenger_count",
            "trips",
            "hour_share",
            "average_total_amount",
        )
    )
