"""The bronze layer: one typed, filtered table per feed, with batch lineage on every row."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, unix_micros

from farehouse.operators.conform import (
    filter_accepted_rows,
    conform,
    validate_source_files,
    to_common,
    with_load_time,
)
from farehouse.operators.frames import union_all
from farehouse.periods import Month
from farehouse.plans import landing, quarantine
from farehouse.schemas import BATCH, DETAIL_COLUMNS, LOAD_ID, LOADED_AT
from farehouse.session import run_in_parallel
from farehouse.sources.batches import Batch, monthly_batches
from farehouse.sources.feeds import Feed
from farehouse.storage import ledger
from farehouse.storage.table import partition_filter
from farehouse.storage.warehouse import Warehouse


def load_months(warehouse: Warehouse, first_month: Month, last_month: Month) -> None:
    """Load or backfill an inclusive month range from the landing tables; see ``load``."""
    load(
        warehouse,
        landing.read_landed(
            warehouse, monthly_batches(warehouse.feeds, first_month, last_month)
        ),
    )


def load(warehouse: Warehouse, source_dfs: Mapping[Batch, DataFrame]) -> None:
    """Replace each batch's bronze rows, across all dates, with the accepted rows of its file.

    Other batches are unaffected. A missing declared column or an uncastable value in any file raises
    an error before anything is written. The feed's ``keep_nulls`` setting controls whether rows with
    nulls are accepted, and ``quarantine`` controls whether rejected rows are also stored.
    """
    validate_source_files(source_dfs)

    def write_batch(batch: Batch) -> None:
        accepted_df = with_load_time(
            filter_accepted_rows(conform(source_dfs[batch], batch), batch.feed)
        )
        ledger.begin_entry(warehouse, batch)
        warehouse.bronze(batch.feed).replace([batch.name], accepted_df)
        delete_archived_batch(warehouse, batch)
        if batch.feed.quarantine:
            quarantine.load(warehouse, {batch: source_dfs[batch]})

    run_in_parallel(warehouse.spark, write_batch, source_dfs)


def delete_batch(warehouse: Warehouse, batch: Batch) -> None:
    """Delete a batch's bronze, archived and quarantined rows, but keep its landing table."""
    ledger.begin_entry(warehouse, batch)
    warehouse.bronze(batch.feed).delete([batch.name])
    delete_archived_batch(warehouse, batch)
    if warehouse.holds("quarantine", batch.feed.name):
        quarantine.table(warehouse, batch.feed).delete([batch.name])


def delete_archived_batch(warehouse: Warehouse, batch: Batch) -> None:
    """Delete the archived rows of a replaced or withdrawn batch."""
    if warehouse.holds("archive", batch.feed.name):
        warehouse.archive(batch.feed).delete([batch.name])


def read_trips(
    warehouse: Warehouse, columns: Mapping[str, str] = DETAIL_COLUMNS
) -> DataFrame:
    """Read all stored feeds' bronze rows in the common schema, whichever job loaded them."""
    return union_all(
        to_common(warehouse.bronze(feed).read(), feed, columns)
        for feed in warehouse.stored_feeds()
    )


def read_history(warehouse: Warehouse) -> DataFrame:
    """Read all accepted trips from bronze and the archive in the common schema."""
    return union_archived_trips(warehouse, read_trips(warehouse))


def union_archived_trips(warehouse: Warehouse, trips_df: DataFrame) -> DataFrame:
    """Union common-schema trips with the same columns of archived trips no longer in bronze."""
    feeds = [
        feed
        for feed in warehouse.stored_feeds()
        if warehouse.holds("archive", feed.name)
    ]
    archived_dfs = [
        to_common(_read_archive_only_rows(warehouse, feed), feed, dict(trips_df.dtypes))
        for feed in feeds
    ]
    return union_all([trips_df, *archived_dfs])


def with_load_id(df: DataFrame) -> DataFrame:
    """Add the load ID used by the archive, derived from each bronze row's load timestamp."""
    return df.withColumn(LOAD_ID, unix_micros(LOADED_AT))


def read_batches(warehouse: Warehouse, batches: Collection[Batch]) -> DataFrame:
    """Read the given batches from bronze in the common schema, without scanning other batches."""
    batch_names = [batch.name for batch in batches]
    feeds = dict.fromkeys(batch.feed for batch in batches)
    return union_all(
        to_common(warehouse.bronze(feed).read(batch_names), feed) for feed in feeds
    )


def totals_by_batch_and_date(warehouse: Warehouse) -> DataFrame:
    """Return the bronze trip count and total amount per batch and pickup date."""
    return (
        read_trips(warehouse)
        .groupBy(BATCH, "pickup_date")
        .agg(count("*").alias("trips"), F.sum("total_amount").alias("total_amount"))
    )


def _read_archive_only_rows(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Read a feed's archived rows, excluding any still in bronze after an interrupted archive run."""
    bronze_table = warehouse.bronze(feed)
    archive_table = warehouse.archive(feed)
    if not (
        shared_partitions := bronze_table.partitions()
        & {partition[:2] for partition in archive_table.partitions()}
    ):
        return archive_table.read()
    bronze_df = with_load_id(
        bronze_table.read().filter(
            partition_filter(feed.pickup_date, {day for _, day in shared_partitions})
        )
    )
    join_keys = list(archive_table.partition_by)
    return archive_table.read().join(
        bronze_df.select(*join_keys).distinct(), join_keys, "anti"
    )
