"""Arithmetic on wall-clock times that doesn't depend on the session time zone.

``date_trunc``, ``timestamp_diff`` and ``unix_timestamp`` first convert a ``TIMESTAMP_NTZ`` to an
instant, which shifts times in the daylight saving gap. These expressions avoid that conversion.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    make_dt_interval,
    month,
    trunc,
    weekday,
    window,
    year,
)


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (end - start).cast("decimal(18, 6)").cast("double")


def trip_seconds() -> Column:
    """A trip's duration; negative if it ends before it starts."""
    return seconds_between(col("pickup_datetime"), col("dropoff_datetime"))


def midnight(day: Column | date) -> Column:
    """Return the start of the day as a ``TIMESTAMP_NTZ``."""
    return lit(day).cast("timestamp_ntz")


def hours_after(day: Column | date, hours: Column) -> Column:
    """Return the timestamp at the given number of hours after the start of the day."""
    return midnight(day) + make_dt_interval(lit(0), hours)


def slot_start(time_column: str, window_duration: str) -> Column:
    """Return the start of a timestamp's tumbling window, for a duration such as "30 minutes".

    Rows with a null timestamp are dropped.
    """
    return window(time_column, window_duration)["start"]


def is_weekend(day: Column) -> Column:
    """Return true for Saturday and Sunday."""
    return weekday(day) >= 5


def pickup_month(pickup_column: str = "pickup_date") -> Column:
    """Truncate a pickup date or timestamp to the first day of its month."""
    return trunc(col(pickup_column).cast("date"), "month").alias("pickup_month")


def year_and_month(date_column: str) -> list[Column]:
    """Return the ``year`` and ``month`` grouping keys for a date column."""
    return [year(date_column).alias("year"), month(date_column).alias("month")]
