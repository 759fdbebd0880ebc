"""Repartition rows before a partitioned write to control output file sizes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, last_day, lit

from farehouse.schemas import BATCH
from farehouse.sources.batches import batch_month


def arrange_by_date(trips: DataFrame, date_column: str = "pickup_date") -> DataFrame:
    """Prepare trips for a date-partitioned write, shuffling only those outside their batch month.

    Trips with a null date, or with no month in their batch tag, count as outside.
    """
    day = col(date_column)
    month = batch_month(col(BATCH))
    return repartition_outliers_by_date(
        trips, day.between(month, last_day(month)), date_column
    )


def repartition_outliers_by_date(
    rows: DataFrame, in_range: Column, date_column: str
) -> DataFrame:
    """Rebalance out-of-range rows by date, leaving rows that match ``in_range`` unshuffled.

    In-range rows span few dates, so each input task can write large files, and a high-volume date
    stays distributed across tasks. Without a shuffle, outliers would make every task write a small
    file for each of many dates. Adaptive query execution splits dates with too many outliers.
    """
    is_inlier = coalesce(in_range, lit(False))
    return rows.filter(is_inlier).unionByName(
        rows.filter(~is_inlier).hint("rebalance", date_column)
    )


def arrange_compactly(rows: DataFrame) -> DataFrame:
    """Rebalance the sparse partitions left by a selective filter to avoid writing small files."""
    return rows.hint("rebalance")
