"""Streaming jobs. Each processes the given deliveries incrementally and is safe to rerun.

Use ``SourceFolder.arrived`` to find the deliveries. The first micro-batch of a correction replaces
the original delivery's data in the job's tables, except in the append-only distinct trips table.

Trips can arrive months late or be dated years ahead, so no watermark could safely close an hourly
window, and streaming state would grow without bound. The jobs keep their state in tables instead:
each micro-batch is aggregated independently and stored as one part of its batch.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window

from farehouse import filesystem
from farehouse.operators.conform import to_common, with_load_time
from farehouse.operators.frames import distinct_except, union_all
from farehouse.operators.layout import arrange_compactly, repartition_outliers_by_date
from farehouse.operators.rollup import hourly_rollup
from farehouse.operators.sieve import flag_possible_matches
from farehouse.plans import bronze, gold
from farehouse.quality import time_order
from farehouse.schemas import BATCH, LOADED_AT, PART, TRIP_IDENTITY, detail_columns
from farehouse.session import checkpoint_dataframe
from farehouse.sources.feeds import Feed
from farehouse.sources.folder import Delivery
from farehouse.storage.table import Table, partition_filter
from farehouse.storage.warehouse import Warehouse
from farehouse.streaming.sinks import SharedWriter, store_once, write_micro_batches
from farehouse.streaming.streams import (
    BRONZE_AND_GOLD_JOB,
    BRONZE_JOB,
    GOLD_JOB,
    MicroBatch,
    consume,
)

_ROLLUP_INPUTS = detail_columns(
    "color", BATCH, "pickup_date", "pickup_datetime", "passenger_count", "total_amount"
)
_ALERT_COLUMNS = {
    **detail_columns(
        "color", BATCH, "vendor_id", "pickup_datetime", "dropoff_datetime"
    ),
    "reversed_seconds": "double",
    LOADED_AT: "timestamp",
}
_DISTINCT_TRIP_COLUMNS = detail_columns(
    *TRIP_IDENTITY, "passenger_count", "total_amount"
)
_ZONE_DEMAND_INPUTS = detail_columns(
    BATCH, "pickup_zone", "pickup_datetime", "total_amount"
)
_HALF_HOUR_COLUMNS = {
    "pickup_zone": "bigint",
    "half_hour": "timestamp_ntz",
    "trips": "bigint",
    "total_amount": "double",
    BATCH: "string",
    PART: "int",
}

# Dates with at most this fraction of a micro-batch's trips are outliers (late or misdated trips).
_MAX_OUTLIER_FRACTION = 0.005


def ingest_bronze(warehouse: Warehouse, deliveries: Sequence[Delivery]) -> DataFrame:
    """Load accepted rows into bronze exactly once, and return the stored trips."""
    sink = partial(_write_to_bronze, warehouse)
    consume(warehouse, BRONZE_JOB, deliveries, lambda df, _: with_load_time(df), sink)
    return bronze.read_trips(warehouse)


def maintain_gold(warehouse: Warehouse, deliveries: Sequence[Delivery]) -> DataFrame:
    """Update gold incrementally without storing individual trips, and return the gold table."""
    consume(
        warehouse,
        GOLD_JOB,
        deliveries,
        _make_projection(_ROLLUP_INPUTS),
        _make_gold_sink(warehouse),
    )
    return gold.read(warehouse)


def maintain_bronze_and_gold(
    warehouse: Warehouse, deliveries: Sequence[Delivery]
) -> DataFrame:
    """Load bronze, keep gold in sync with it, and return the gold table."""
    merge_into_gold = _make_gold_sink(warehouse)

    def sink(micro_batch: MicroBatch) -> None:
        _write_to_bronze(warehouse, micro_batch)
        trips = to_common(micro_batch.rows, micro_batch.batch.feed)
        merge_into_gold(replace(micro_batch, rows=trips))

    consume(
        warehouse,
        BRONZE_AND_GOLD_JOB,
        deliveries,
        lambda df, _: with_load_time(df),
        sink,
    )
    return gold.read(warehouse)


def raise_time_order_alerts(
    warehouse: Warehouse, deliveries: Sequence[Delivery]
) -> DataFrame:
    """Append an alert for each accepted trip that ends before it starts. Returns all alerts."""
    table = _open_alert_table(warehouse)

    def build_alerts(df: DataFrame, feed: Feed) -> DataFrame:
        return with_load_time(time_order.violations(to_common(df, feed))).select(
            *_ALERT_COLUMNS
        )

    consume(
        warehouse, "time_order", deliveries, build_alerts, partial(store_once, table)
    )
    return table.read()


def append_distinct_trips(
    warehouse: Warehouse, deliveries: Sequence[Delivery]
) -> DataFrame:
    """Deduplicate incoming trips, append those not yet stored, and return all distinct trips.

    Files are roughly in time order, so most of a micro-batch falls on a few dense dates, and is
    compared with all stored trips for those dates. For outlier dates, only the stored rows that may
    match an incoming trip are shuffled. Other dates aren't read.
    """
    table = _open_distinct_trip_table(warehouse)

    def append_new_trips(micro_batches: Sequence[MicroBatch]) -> None:
        trips = union_all(micro_batch.rows for micro_batch in micro_batches)
        trips = checkpoint_dataframe(
            trips.withColumn("pickup_date", col("pickup_datetime").cast("date"))
        )
        counts = dict(
            trips.groupBy(col("pickup_date").cast("string")).count().collect()
        )
        threshold = _MAX_OUTLIER_FRACTION * sum(counts.values())
        is_dense = partition_filter(
            "pickup_date", [day for day in counts if counts[day] > threshold]
        )
        is_outlier = partition_filter(
            "pickup_date", [day for day in counts if counts[day] <= threshold]
        )

        stored = table.read([micro_batches[0].batch.feed.color])
        flagged = flag_possible_matches(
            stored.filter(is_outlier),
            trips.filter(is_outlier),
            trips.columns,
            "contested",
        )
        candidates = stored.filter(is_dense).unionByName(
            flagged.filter("contested").drop("contested")
        )
        table.append(
            repartition_outliers_by_date(
                distinct_except(trips, candidates), is_dense, "pickup_date"
            )
        )

    writers = {
        delivery.batch.feed: SharedWriter(append_new_trips) for delivery in deliveries
    }

    def sink(micro_batch: MicroBatch) -> None:
        writers[micro_batch.batch.feed].write(micro_batch)

    consume(
        warehouse,
        "distinct_trips",
        deliveries,
        _make_projection(_DISTINCT_TRIP_COLUMNS),
        sink,
    )
    return table.read().select(*_DISTINCT_TRIP_COLUMNS)


def track_zone_demand(
    warehouse: Warehouse, deliveries: Sequence[Delivery]
) -> DataFrame:
    """Track pickups and revenue per zone over one-hour windows that slide every 30 minutes.

    Trips are pre-aggregated into 30-minute tumbling windows, so each is counted and stored once.
    Returns the view that rolls these up into the sliding windows.
    """
    table = _open_half_hour_table(warehouse)

    def sink(micro_batch: MicroBatch) -> None:
        half_hour_totals = (
            micro_batch.rows.filter(col("pickup_zone").isNotNull())
            .groupBy(BATCH, "pickup_zone", window("pickup_datetime", "30 minutes"))
            .agg(count("*").alias("trips"), F.sum("total_amount").alias("total_amount"))
            .withColumn("half_hour", col("window.start"))
        )
        write_micro_batches(table, [replace(micro_batch, rows=half_hour_totals)])

    consume(
        warehouse,
        "zone_demand",
        deliveries,
        _make_projection(_ZONE_DEMAND_INPUTS),
        sink,
    )
    return warehouse.spark.table(_create_zone_demand_view(warehouse))


def register_tables(warehouse: Warehouse) -> None:
    """Register the streaming-only tables so that a new session can query them by name."""
    _open_distinct_trip_table(warehouse)
    _create_zone_demand_view(warehouse)
    if filesystem.exists(warehouse.spark, warehouse.path("alerts")):
        _open_alert_table(warehouse)


def _write_to_bronze(warehouse: Warehouse, micro_batch: MicroBatch) -> None:
    store_once(warehouse.bronze(micro_batch.batch.feed), micro_batch)
    if micro_batch.starts_delivery:
        bronze.delete_archived_batch(warehouse, micro_batch.batch)


def _open_alert_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "alerts", "reversed_trips", _ALERT_COLUMNS, [BATCH], arrange_compactly
    )


def _open_distinct_trip_table(warehouse: Warehouse) -> Table:
    columns = {**_DISTINCT_TRIP_COLUMNS, "pickup_date": "date"}
    return warehouse.table(
        "silver", "distinct_trips", columns, ["color", "pickup_date"]
    )


def _open_half_hour_table(warehouse: Warehouse) -> Table:
    return warehouse.table("gold", "zone_half_hours", _HALF_HOUR_COLUMNS, [BATCH, PART])


def _create_zone_demand_view(warehouse: Warehouse) -> str:
    return warehouse.view(
        "gold",
        "zone_demand",
        f"""SELECT pickup_zone, window.start AS window_start, window.end AS window_end,
                sum(trips) AS trips, sum(total_amount) AS total_amount
            FROM {_open_half_hour_table(warehouse).name}
            GROUP BY pickup_zone, window(half_hour, '60 minutes', '30 minutes')""",
    )


def _make_projection(
    columns: Mapping[str, str],
) -> Callable[[DataFrame, Feed], DataFrame]:
    return partial(to_common, columns=columns)


def _make_gold_sink(warehouse: Warehouse) -> Callable[[MicroBatch], None]:
    """Build a sink that aggregates trips concurrently and serializes only the merges into gold."""

    def merge_rollups(rollups: Sequence[MicroBatch]) -> None:
        write_micro_batches(warehouse.contributions(), rollups)
        gold.settle(warehouse)

    writer = SharedWriter(merge_rollups)

    def sink(micro_batch: MicroBatch) -> None:
        rollup = checkpoint_dataframe(hourly_rollup(micro_batch.rows, BATCH))
        writer.write(replace(micro_batch, rows=rollup))

    return sink
