"""Data retention: archive expired trips from bronze and silver, keeping them counted in gold."""

from datetime import date

from pyspark.sql.functions import col, count

from farehouse.operators.frames import broadcast_if_small
from farehouse.plans import bronze, silver
from farehouse.session import run_in_parallel
from farehouse.sources.feeds import Feed
from farehouse.storage.table import Partition
from farehouse.storage.warehouse import Warehouse


def archive_before(warehouse: Warehouse, cutoff: date) -> None:
    """Move each stored feed's trips picked up before the cutoff into its archive table.

    Archived trips keep all bronze columns. Trips with a null pickup date stay in place, as do silver
    rows with no bronze source. Reloading or withdrawing a batch also removes it from the archive.

    All trips are copied before any are deleted, so an interrupted call is safe to retry.
    """

    def copy_expired_partitions(feed: Feed) -> set[Partition]:
        partitions = warehouse.bronze(feed).partitions()
        expired = {
            (batch, day)
            for batch, day in partitions
            if day and day < cutoff.isoformat()
        }
        if expired:
            _copy_to_archive(warehouse, feed, cutoff)
        return expired

    spark = warehouse.spark
    feeds = warehouse.stored_feeds()
    archived_partitions = dict(
        zip(feeds, run_in_parallel(spark, copy_expired_partitions, feeds))
    )
    silver.remove_before(warehouse, cutoff)
    run_in_parallel(
        spark,
        lambda feed: warehouse.bronze(feed).drop(archived_partitions[feed]),
        feeds,
    )


def _copy_to_archive(warehouse: Warehouse, feed: Feed, cutoff: date) -> None:
    """Copy expired partitions (batch, date and load) with fewer rows in the archive than in bronze.

    Comparing row counts makes retries safe after a failure at any point: a partial copy is
    rewritten, and a partially deleted source never overwrites its complete copy.
    """
    archive = warehouse.archive(feed)
    expired_df = bronze.with_load_id(
        warehouse.bronze(feed).read().filter(col(feed.pickup_date) < cutoff)
    )
    partition_columns = list(archive.partition_by)
    archived_counts_df = (
        archive.read_beside(expired_df)
        .groupBy(*partition_columns)
        .agg(count("*").alias("archived"))
    )
    pending_df = (
        expired_df.groupBy(*partition_columns)
        .count()
        .join(archived_counts_df, partition_columns, "left")
    )
    pending_df = pending_df.filter("count > coalesce(archived, 0)")
    archive.overwrite_partitions(
        expired_df.join(broadcast_if_small(pending_df), partition_columns, "semi")
    )
