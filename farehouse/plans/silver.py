"""The silver layer: trips from all feeds in one table with a common schema."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp

from farehouse.operators.layout import arrange_by_date
from farehouse.periods import Period
from farehouse.plans import bronze
from farehouse.schemas import BATCH, DETAIL_COLUMNS, REFRESHED_AT, TRIP_COLUMNS
from farehouse.sources.batches import Batch
from farehouse.storage.rewriting import rewrite_partitions
from farehouse.storage.table import PartitionValue, Table, partition_filter
from farehouse.storage.warehouse import Warehouse


def read(warehouse: Warehouse) -> DataFrame:
    """Read all silver trips, selecting only the guaranteed columns."""
    return warehouse.silver().read().select(*TRIP_COLUMNS)


def read_trips_in_period(warehouse: Warehouse, period: Period) -> DataFrame:
    """Read the guaranteed columns of trips picked up in a period, using partition pruning."""
    return warehouse.spark.sql(
        f"SELECT {', '.join(TRIP_COLUMNS)} FROM {warehouse.silver().name}"
        " WHERE pickup_date BETWEEN :first AND :last",
        args={"first": period.first, "last": period.last},
    )


def rebuild(warehouse: Warehouse) -> None:
    """Rebuild silver from all bronze trips in a single write, so no feed can be left out.

    Trips whose color has no bronze table were appended by another job and are preserved.
    """
    table = warehouse.silver()
    trips = with_refresh_time(bronze.read_trips(warehouse))
    colors = [feed.color for feed in warehouse.stored_feeds()]
    appended_df = table.read().filter(_is_null_or_not_in("color", colors))
    if table.partitions() and not appended_df.isEmpty():
        rewrite_partitions(
            table,
            table.partitions(),
            appended_df.unionByName(trips.select(*appended_df.columns)),
        )
    else:
        table.overwrite(trips)


def overwrite(warehouse: Warehouse, trips: DataFrame) -> None:
    """Overwrite silver with the given trips."""
    warehouse.silver().overwrite(with_refresh_time(trips))


def append(warehouse: Warehouse, trips: DataFrame) -> None:
    """Append trips to silver, matching columns by name."""
    warehouse.silver().append(with_refresh_time(trips))


def sync_batches(warehouse: Warehouse, batches: Collection[Batch]) -> None:
    """Incrementally update silver for batches that were added, reloaded or deleted in bronze.

    If none of the batches are in silver yet, they are appended. Otherwise, every date partition
    containing their old or new trips is rewritten in full. The old dates come from silver's own
    lineage column, so this is idempotent and safe to retry after an interruption.
    """
    _sync_table(warehouse, warehouse.silver(), batches)


def remove_before(warehouse: Warehouse, cutoff: date) -> None:
    """Delete pickups before the cutoff from both silver tables, unless silver has the only copy."""
    tables = [
        warehouse.silver(),
        *([open_details_table(warehouse)] if _has_details_table(warehouse) else []),
    ]
    is_silver_only = _is_null_or_not_in(BATCH, _get_recoverable_batches(warehouse))
    for table in tables:
        expired_dates = {
            day for day in table.keys() if day and day < cutoff.isoformat()
        }
        silver_only_df = table.read(expired_dates).filter(is_silver_only)
        if silver_only_df.isEmpty():
            table.delete(expired_dates)
        else:
            rewrite_partitions(table, {(day,) for day in expired_dates}, silver_only_df)


def open_details_table(warehouse: Warehouse) -> Table:
    """Open the wide silver details table, which includes zones, distances and itemised charges."""
    return warehouse.table(
        "silver", "trip_details", DETAIL_COLUMNS, ["pickup_date"], arrange_by_date
    )


def overwrite_details(warehouse: Warehouse, trips: DataFrame) -> None:
    """Overwrite the details table with the given trips."""
    open_details_table(warehouse).overwrite(trips)


def sync_details(warehouse: Warehouse, batches: Collection[Batch]) -> None:
    """Incrementally update the details table, if it exists. See ``sync_batches``."""
    if _has_details_table(warehouse):
        _sync_table(warehouse, open_details_table(warehouse), batches)


def with_refresh_time(trips: DataFrame) -> DataFrame:
    """Add a refresh timestamp column that records the write time."""
    return trips.withColumn(REFRESHED_AT, current_timestamp())


def _has_details_table(warehouse: Warehouse) -> bool:
    return warehouse.holds("silver", "trip_details")


def _sync_table(warehouse: Warehouse, table: Table, batches: Collection[Batch]) -> None:
    if not (batch_names := {batch.name for batch in batches}):
        return
    existing_batch_dates = (
        table.read()
        .select(BATCH, col("pickup_date").cast("string"))
        .distinct()
        .collect()
    )
    bronze_partitions = set().union(
        *[warehouse.bronze(feed).partitions() for feed in warehouse.stored_feeds()]
    )
    old_dates = {day for name, day in existing_batch_dates if name in batch_names}
    # A whole date partition can be missing if an earlier run failed while Spark was swapping its files.
    missing_dates = {
        day for name, day in bronze_partitions if name not in batch_names
    } - table.keys()
    if not old_dates and not missing_dates:
        table.append(with_refresh_time(bronze.read_batches(warehouse, batches)))
        return

    affected_dates = (
        old_dates
        | missing_dates
        | {day for name, day in bronze_partitions if name in batch_names}
    )
    trips = with_refresh_time(
        bronze.read_trips(warehouse).filter(
            partition_filter("pickup_date", affected_dates)
        )
    )
    replaced_batches = batch_names | _get_recoverable_batches(warehouse)
    if any(
        day in affected_dates and name not in replaced_batches
        for name, day in existing_batch_dates
    ):
        silver_only_df = table.read(affected_dates).filter(
            _is_null_or_not_in(BATCH, replaced_batches)
        )
        combined_df = silver_only_df.unionByName(trips.select(*silver_only_df.columns))
        rewrite_partitions(table, {(day,) for day in affected_dates}, combined_df)
    else:
        table.replace(affected_dates, trips)


def _get_recoverable_batches(warehouse: Warehouse) -> set[PartitionValue]:
    """Return the batches in bronze or the archive. Silver has the only copy of any other batch."""
    feeds = warehouse.stored_feeds()
    archives = [
        warehouse.archive(feed)
        for feed in feeds
        if warehouse.holds("archive", feed.name)
    ]
    return set().union(
        *[table.keys() for table in (*map(warehouse.bronze, feeds), *archives)]
    )


def _is_null_or_not_in(column: str, values: Collection[PartitionValue]) -> Column:
    return col(column).isNull() | ~partition_filter(column, values)
