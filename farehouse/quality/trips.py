"""Data quality checks on accepted trips, for anomalies that the quality rule does not catch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    lit,
    map_from_arrays,
    month,
    try_divide,
    try_element_at,
    when,
    year,
)

from farehouse.functions.numbers import HALF_CENT, is_finite
from farehouse.functions.wallclock import pickup_month
from farehouse.operators.frames import build_dimension_grid, broadcast_if_small
from farehouse.operators.ordered import exact_percentiles, running_totals
from farehouse.reports.routes import filter_known_routes
from farehouse.schemas import BATCH, DETAIL_COLUMNS, ROUTE
from farehouse.sources.batches import Batch, batch_month, batch_index

_WORD_BITS = 64


def out_of_month_trips(trips: DataFrame) -> DataFrame:
    """Aggregate each batch's trips and amounts by the offset from batch month to pickup month.

    ``month_offset`` is negative for late-arriving trips and null for trips with no pickup date.
    """
    pickup_month_col = col("pickup_month")
    batch_month_col = batch_month(col(BATCH))
    month_offset = (
        (year(pickup_month_col) - year(batch_month_col)) * 12
        + month(pickup_month_col)
        - month(batch_month_col)
    )
    return (
        trips.groupBy(BATCH, pickup_month())
        .agg(count("*").alias("trips"), F.sum("total_amount").alias("total_amount"))
        .select(
            BATCH,
            month_offset.alias("month_offset"),
            "trips",
            "total_amount",
            (col("trips") / F.sum("trips").over(Window.partitionBy(BATCH))).alias(
                "batch_share"
            ),
        )
    )


def find_duplicate_trips(trips: DataFrame, batches: Sequence[Batch]) -> DataFrame:
    """Return one row per group of exact duplicates in ``batches``, with its batch count and range.

    Batch membership is tracked as a bitmask. A distinct count of batch names would shuffle every
    trip a second time, and nearly all trips are unique.
    """
    batch_names = sorted(batch.name for batch in batches)
    batch_idx = col("place")
    batch_bit = F.expr(f"shiftleft(1L, place % {_WORD_BITS})")
    bitmasks = [
        bit_or(
            when(batch_idx.between(start, start + _WORD_BITS - 1), batch_bit).otherwise(
                0
            )
        )
        for start in range(0, len(batch_names), _WORD_BITS)
    ]
    agg_exprs = {
        "copies": count("*"),
        "batches": sum(bit_count(mask) for mask in bitmasks).cast("bigint"),
        "first_batch": lit(batch_names)[F.min(batch_idx)],
        "last_batch": lit(batch_names)[F.max(batch_idx)],
    }
    return (
        trips.filter(col(BATCH).isin(batch_names))
        .withColumn("place", batch_index(batch_names))
        .groupBy(
            *[name for name in DETAIL_COLUMNS if name not in (BATCH, "pickup_date")]
        )
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .filter(col("copies") > 1)
        .select(
            "color",
            "vendor_id",
            "pickup_datetime",
            "dropoff_datetime",
            "total_amount",
            *agg_exprs,
        )
    )


def find_route_fare_outliers(
    trips: DataFrame, factor: float = 4, min_route_trips: int = 5
) -> DataFrame:
    """Return trips whose amount exceeds ``factor`` times the exact median for their route."""
    amount = col("total_amount")
    valid_trips = filter_known_routes(trips).filter(is_finite(amount))
    route_medians = broadcast_if_small(
        exact_percentiles(valid_trips, ROUTE, amount, {"route_median": 0.5})
        .filter(col("trips") >= min_route_trips)
        .withColumnRenamed("trips", "route_trips")
    )
    return (
        valid_trips.join(route_medians, list(ROUTE))
        .filter(amount - factor * col("route_median") > HALF_CENT)
        .select(
            "color",
            "pickup_datetime",
            *ROUTE,
            "total_amount",
            "route_trips",
            "route_median",
        )
    )


def compute_amount_drift(trips: DataFrame, batches: Sequence[Batch]) -> DataFrame:
    """Measure distribution drift in finite amounts between consecutive batches of each feed.

    ``max_share_gap`` is the exact Kolmogorov-Smirnov distance: the maximum difference between the
    two empirical CDFs. It is null if either batch has no trips. A batch is omitted if its
    predecessor is not in ``batches``.
    """
    comparable_batches = [batch for batch in batches if batch.previous in batches]
    if not comparable_batches:
        raise ValueError("Drift needs two consecutive batches of a feed.")
    batch_names = [batch.name for batch in comparable_batches]
    successor_map = map_from_arrays(
        lit([batch.previous.name for batch in comparable_batches]), lit(batch_names)
    )

    # Emit each batch twice: for its own comparison and as the baseline for the next batch.
    amount_counts = (
        trips.filter(is_finite(col("total_amount")))
        .groupBy(BATCH, "total_amount")
        .agg(count("*").alias("count"))
        .withColumn("successor", try_element_at(successor_map, col(BATCH)))
        .selectExpr(
            "total_amount",
            f"stack(2, {BATCH}, count, 0L, successor, 0L, count) AS ({BATCH}, later, earlier)",
        )
        .filter(col(BATCH).isin(batch_names))
        .groupBy(BATCH, "total_amount")
        .agg(F.sum("later").alias("later"), F.sum("earlier").alias("earlier"))
    )
    current_cdf = try_divide("later_so_far", "later_overall")
    previous_cdf = try_divide("earlier_so_far", "earlier_overall")
    drift = (
        running_totals(amount_counts, [BATCH], "total_amount", ["later", "earlier"])
        .groupBy(BATCH)
        .agg(
            F.max("later_overall").alias("trips"),
            F.max("earlier_overall").alias("previous_trips"),
            F.max(F.abs(current_cdf - previous_cdf)).alias("max_share_gap"),
        )
    )
    expected_batches = build_dimension_grid(trips.sparkSession, **{BATCH: batch_names})
    return expected_batches.join(drift, BATCH, "left").fillna(
        0, ["trips", "previous_trips"]
    )
