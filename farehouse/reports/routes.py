"""Route frequency and cardinality reports. A route is a (pickup zone, dropoff zone) pair."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    row_number,
    stack,
    xxhash64,
)

from farehouse.functions.wallclock import pickup_month
from farehouse.periods import Period, month_range
from farehouse.schemas import ROUTE
from farehouse.session import checkpoint_dataframe
from farehouse.storage.table import Table
from farehouse.storage.warehouse import Warehouse

# 2^14 HLL registers give a standard error of 0.8% in about 8 kB per fleet and day.
_SKETCH_SIZE_LOG2 = 14


def filter_known_routes(trips: DataFrame) -> DataFrame:
    """Return trips with non-null pickup and dropoff zones."""
    return trips.filter(
        col("pickup_zone").isNotNull() & col("dropoff_zone").isNotNull()
    )


def route_counts(trips: DataFrame) -> DataFrame:
    """Count trips per known route."""
    return filter_known_routes(trips).groupBy(*ROUTE).agg(count("*").alias("trips"))


def top_destinations(trips: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each zone's ``top_n`` most common destinations, breaking ties by lowest zone ID."""
    origin_window = Window.partitionBy("pickup_zone")
    return (
        filter_known_routes(trips)
        .groupBy(*ROUTE)
        .agg(
            count("*").alias("trips"), avg("total_amount").alias("average_total_amount")
        )
        .select(
            "pickup_zone",
            row_number()
            .over(origin_window.orderBy(desc("trips"), "dropoff_zone"))
            .alias("place"),
            "dropoff_zone",
            "trips",
            (col("trips") / F.sum("trips").over(origin_window)).alias("origin_share"),
            "average_total_amount",
        )
        .filter(col("place") <= top_n)
    )


def frequent_routes(trips: DataFrame, inverse_min_share: int = 500) -> DataFrame:
    """Return routes that account for at least ``1 / inverse_min_share`` of known-route trips.

    There are far fewer routes than trips, so counting with map-side partial aggregation costs no
    more than a sketch would, and ``estimated_trips`` is exact.
    """
    counts = route_counts(trips)
    return counts.select(
        *ROUTE,
        col("trips").alias("estimated_trips"),
        counts.agg(F.sum("trips")).scalar().alias("all_trips"),
    ).filter(col("estimated_trips") * inverse_min_share >= col("all_trips"))


def store_daily_route_sketches(
    warehouse: Warehouse, trips: DataFrame, period: Period
) -> None:
    """Write a mergeable HyperLogLog (HLL) sketch of routes per fleet and date in the period.

    Sketches for other dates are preserved, so new days can be added without rescanning old trips.
    """
    table = _open_sketch_table(warehouse)
    sketch = hll_sketch_agg(xxhash64(*ROUTE), _SKETCH_SIZE_LOG2)
    new_sketches = (
        filter_known_routes(trips.filter(period.contains("pickup_date")))
        .groupBy("color", "pickup_date")
        .agg(count("*").alias("trips"), sketch.alias("routes"))
        .select("*", pickup_month())
    )
    month_partitions = [
        month.isoformat() for month in month_range(period.first, period.last)
    ]
    retained_sketches = table.read(month_partitions).filter(
        ~period.contains("pickup_date")
    )
    table.replace(
        month_partitions,
        checkpoint_dataframe(new_sketches.unionByName(retained_sketches)),
    )


def estimate_distinct_routes(warehouse: Warehouse, period: Period) -> DataFrame:
    """Merge daily HLL sketches to estimate each fleet's distinct routes by day, month and period."""
    grains_expr = stack(
        lit(3),
        *(lit("day"), col("pickup_date")),
        *(lit("month"), col("pickup_month")),
        *(lit("total"), lit(period.first)),
    )
    return (
        _open_sketch_table(warehouse)
        .read()
        .filter(period.contains("pickup_date"))
        .select("*", grains_expr.alias("grain", "period_start"))
        .groupBy("color", "grain", "period_start")
        .agg(
            F.sum("trips").alias("trips"),
            hll_sketch_estimate(hll_union_agg("routes")).alias("routes"),
        )
    )


def _open_sketch_table(warehouse: Warehouse) -> Table:
    columns = {
        "color": "string",
        "pickup_date": "date",
        "trips": "bigint",
        "routes": "binary",
        "pickup_month": "date",
    }
    return warehouse.table("gold", "route_sketches", columns, ["pickup_month"])
