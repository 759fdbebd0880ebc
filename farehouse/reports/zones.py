"""Zone-level traffic reports, aggregated across all fleets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, hour

from farehouse.functions.wallclock import hours_after, trip_seconds
from farehouse.operators.graphs import page_rank, shortest_paths
from farehouse.operators.ordered import exact_percentiles
from farehouse.operators.timeline import summarise_time_gaps
from farehouse.periods import Period
from farehouse.reports.routes import route_counts
from farehouse.schemas import ROUTE
from farehouse.session import checkpoint_dataframe


def hourly_flow(trips: DataFrame) -> DataFrame:
    """Compute pickups, dropoffs and net inflow per zone and hour.

    Trips are unpivoted into pickup and dropoff events in a single scan. Events with a null zone or
    timestamp are excluded.
    """
    events = trips.selectExpr(
        """stack(2,
            pickup_zone, pickup_datetime, 1, 0, total_amount,
            dropoff_zone, dropoff_datetime, 0, 1, 0D) AS (zone_id, time, pickup, dropoff, amount)"""
    )
    return (
        events.filter(col("zone_id").isNotNull() & col("time").isNotNull())
        .groupBy(
            "zone_id", col("time").cast("date").alias("day"), hour("time").alias("hour")
        )
        .agg(
            F.sum("pickup").alias("pickups"),
            F.sum("dropoff").alias("dropoffs"),
            F.sum("amount").alias("pickup_amount"),
        )
        .select(
            "zone_id",
            hours_after(col("day"), col("hour")).alias("hour_start"),
            "pickups",
            "dropoffs",
            (col("dropoffs") - col("pickups")).alias("net_inflow"),
            "pickup_amount",
        )
    )


def pickup_gaps(
    trips: DataFrame, period: Period, long_gap_seconds: int = 1800
) -> DataFrame:
    """Summarize pickup gaps for zones with at least two pickups, to identify underserved zones."""
    pickups = trips.filter(
        period.contains("pickup_date") & col("pickup_zone").isNotNull()
    )
    gaps = summarise_time_gaps(
        pickups, "pickup_zone", "pickup_datetime", long_gap_seconds
    )
    return gaps.filter(col("trips") >= 2)


def zone_page_rank(trips: DataFrame) -> DataFrame:
    """Compute each zone's PageRank in the route graph, weighted by trip count."""
    scores = page_rank(route_counts(trips).toDF("source", "target", "weight"))
    return scores.toDF("zone_id", "pickups", "score")


def shortest_travel_times(trips: DataFrame, min_route_trips: int = 3) -> DataFrame:
    """Compute the shortest travel time from the busiest zone to every reachable zone.

    Each route with at least ``min_route_trips`` trips is an edge weighted by median duration.
    Intra-zone trips and trips without a positive duration are excluded.
    """
    interzone_trips = trips.filter(
        "pickup_zone != dropoff_zone AND pickup_datetime < dropoff_datetime"
    )
    route_medians = checkpoint_dataframe(
        exact_percentiles(interzone_trips, ROUTE, trip_seconds(), {"seconds": 0.5})
    )
    edges = route_medians.filter(col("trips") >= min_route_trips).select(
        *ROUTE, "seconds"
    )
    busiest_zone = checkpoint_dataframe(
        route_medians.groupBy(col("pickup_zone").alias("node"))
        .agg(F.sum("trips").alias("trips"))
        .orderBy(desc("trips"), "node")
        .limit(1)
        .select("node")
    )
    return shortest_paths(
        edges.toDF("source", "target", "weight"), busiest_zone
    ).select(
        busiest_zone.scalar().alias("origin_zone"),
        col("node").alias("zone_id"),
        col("distance").alias("travel_seconds"),
    )
