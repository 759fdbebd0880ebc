"""Revisions to monthly metrics caused by late-arriving trips and reversals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from farehouse.functions.wallclock import pickup_month
from farehouse.operators.rollup import sum_rollup
from farehouse.periods import Period
from farehouse.quality.deliveries import match_reversals
from farehouse.schemas import BATCH
from farehouse.sources.batches import batch_month


def monthly_restatements(contributions: DataFrame, period: Period) -> DataFrame:
    """Return cumulative metrics per fleet and pickup month as of each contributing batch.

    This gives a point-in-time view of each month and shows how long late data keeps arriving.
    """
    batch_month_col = batch_month(col(BATCH)).alias("batch_month")
    hourly_totals = contributions.filter(period.contains("pickup_date"))
    cumulative_window = Window.partitionBy("color", "pickup_month").orderBy(
        "batch_month"
    )
    cumulative_trips = F.sum("quantity").over(cumulative_window)
    return sum_rollup(hourly_totals, "color", pickup_month(), batch_month_col).select(
        "color",
        "pickup_month",
        "batch_month",
        col("quantity").alias("added_trips"),
        cumulative_trips.alias("trips"),
        (F.sum("total_amount").over(cumulative_window) / cumulative_trips).alias(
            "average_total_amount"
        ),
    )


def monthly_net_revenue(unfiltered_trips: DataFrame, period: Period) -> DataFrame:
    """Return each fleet's monthly trips and revenue, both gross (as in gold) and net of reversals.

    The quality rule drops a reversal but keeps the original trip, so gold overstates both metrics.
    """
    net_trips = col("originals") - col("cancelled")
    return (
        match_reversals(unfiltered_trips.filter(period.contains("pickup_date")))
        .filter(col("originals") > 0)
        .groupBy("color", "pickup_month")
        .agg(
            F.sum("originals").alias("trips"),
            F.sum(col("originals") * col("amount")).alias("revenue"),
            F.sum(net_trips).alias("net_trips"),
            F.sum(when(net_trips > 0, net_trips * col("amount")).otherwise(0.0)).alias(
                "net_revenue"
            ),
        )
    )
