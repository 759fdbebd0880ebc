"""A deduplicated silver table with one row per trip, taken from the latest batch that has it."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from farehouse.functions.wallclock import pickup_month
from farehouse.operators.frames import join_null_safe, broadcast_if_small
from farehouse.operators.layout import arrange_by_date
from farehouse.operators.sieve import flag_possible_matches
from farehouse.plans import bronze
from farehouse.schemas import BATCH, TRIP_IDENTITY, detail_columns
from farehouse.session import checkpoint_dataframe
from farehouse.sources.batches import Batch
from farehouse.storage.rewriting import rewrite_partitions
from farehouse.storage.table import Table, partition_filter
from farehouse.storage.warehouse import Warehouse

_TABLE_NAME = "latest_trips"
_COLUMNS = detail_columns(
    *TRIP_IDENTITY, "passenger_count", "total_amount", BATCH, "pickup_date"
)

# Spark sorts by these keys, which is several times faster when the first has high cardinality.
_MERGE_KEYS = sorted(
    [*TRIP_IDENTITY, "pickup_date"], key=lambda name: name != "pickup_datetime"
)
# Order of precedence between versions of a trip. Within a feed, batch names sort by month.
_VERSION_COLUMNS = (BATCH, "total_amount", "passenger_count")


def open_table(warehouse: Warehouse) -> Table:
    """Open the table, partitioned by color and date. Both derive from the trip key, so rows never move."""
    return warehouse.table(
        "silver", _TABLE_NAME, _COLUMNS, ["color", "pickup_date"], arrange_by_date
    )


def upsert(warehouse: Warehouse, batch: Batch, trips_df: DataFrame) -> None:
    """Insert a batch's new trips and update existing ones.

    Keeps the row from the latest batch, breaking ties by highest amount, then highest passenger
    count. Taking a maximum makes the upsert idempotent and independent of batch order.

    New trips are appended, and only partitions with a superseded row are rewritten. A batch has few
    trips outside its own month, so existing rows that can't match them are pruned before the shuffle.
    """
    table = open_table(warehouse)
    _mark_batch_upserted(warehouse, batch)
    incoming_df = trips_df.select(*_COLUMNS)
    in_batch_month = pickup_month().eqNullSafe(batch.month)
    existing_df = table.read_beside(incoming_df)
    out_of_month_df = incoming_df.filter(~in_batch_month)
    flagged_existing_df = flag_possible_matches(
        existing_df.filter(~in_batch_month), out_of_month_df, TRIP_IDENTITY, "stored"
    )
    version = struct(*_VERSION_COLUMNS)
    changes_df = checkpoint_dataframe(
        incoming_df.withColumn("stored", lit(False))
        .unionByName(existing_df.filter(in_batch_month).withColumn("stored", lit(True)))
        .unionByName(flagged_existing_df.filter("stored"))
        .groupBy(*_MERGE_KEYS)
        .agg(
            F.max(version).alias("new"),
            F.max(when(col("stored"), version)).alias("old"),
        )
        .filter("NOT new <=> old")
        .selectExpr(*_MERGE_KEYS, "new.*", "old IS NOT NULL AS supersedes")
    )

    updates_df = changes_df.filter("supersedes")
    stale_partitions = table.partitions_for(updates_df)
    is_stale_date = partition_filter(
        "pickup_date", {day for _, day in stale_partitions}
    ).eqNullSafe(True)
    if stale_partitions:
        updated_keys_df = broadcast_if_small(updates_df.select(*TRIP_IDENTITY))
        unchanged_df = join_null_safe(
            existing_df.filter(is_stale_date), updated_keys_df, TRIP_IDENTITY, "anti"
        )
        rewrite_partitions(
            table,
            stale_partitions,
            unchanged_df.unionByName(
                changes_df.filter(is_stale_date).select(*_COLUMNS)
            ),
        )
    table.append(changes_df.filter(~is_stale_date))


def sync_batches(warehouse: Warehouse, batches: Collection[Batch]) -> None:
    """If the table is in use, recompute the partitions of added, reloaded or deleted bronze batches.

    A trip removed from one of these batches falls back to its row from an earlier upserted batch.
    """
    if not warehouse.record_names(_TABLE_NAME):
        return
    table = open_table(warehouse)
    for batch in batches:
        _mark_batch_upserted(warehouse, batch)
    in_changed_batch = partition_filter(BATCH, [batch.name for batch in batches])
    history_df = bronze.read_history(warehouse).select(*_COLUMNS)
    upserted_history_df = history_df.filter(
        partition_filter(BATCH, warehouse.record_names(_TABLE_NAME))
    )
    affected_partitions = table.partitions_for(
        table.read().unionByName(upserted_history_df).filter(in_changed_batch)
    )
    for color in sorted({color for color, _ in affected_partitions}):
        dates = {
            day
            for partition_color, day in affected_partitions
            if partition_color == color
        }
        candidates_df = (
            table.read().filter(~in_changed_batch).unionByName(upserted_history_df)
        )
        latest_df = (
            candidates_df.filter(
                partition_filter("color", [color])
                & partition_filter("pickup_date", dates)
            )
            .groupBy(*_MERGE_KEYS)
            .agg(F.max(struct(*_VERSION_COLUMNS)).alias("new"))
        )
        rewrite_partitions(
            table,
            {(color, day) for day in dates},
            latest_df.select(*_MERGE_KEYS, "new.*"),
        )


def read(warehouse: Warehouse) -> DataFrame:
    """Read the latest version of every trip."""
    return open_table(warehouse).read().drop("pickup_date")


def _mark_batch_upserted(warehouse: Warehouse, batch: Batch) -> None:
    warehouse.record(_TABLE_NAME, batch.name).write({"upserted": True})
