"""The gold layer: trip count, amount and passengers per pickup date, hour and color.

Gold is the sum of per-batch hourly aggregates (contributions), which are stored in a separate table.
A merge replaces a batch's contribution instead of adjusting running totals. It therefore reads no
other batch's trips, is idempotent, and can remove a NaN from a total.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from farehouse.functions.wallclock import pickup_month
from farehouse.operators.rollup import hourly_rollup, diff_rollups, sum_rollup
from farehouse.plans import bronze
from farehouse.schemas import BATCH, GOLD_COLUMNS, GOLD_KEY, PART
from farehouse.session import checkpoint_dataframe
from farehouse.sources.batches import Batch
from farehouse.storage.table import partition_filter
from farehouse.storage.warehouse import Warehouse

# Where the streaming jobs record their batches, and the name of the job that stores only aggregates.
STREAM_RECORDS = "streams"
STREAM_JOB = "gold"


def read(warehouse: Warehouse) -> DataFrame:
    """Read the hourly rollup from the gold table."""
    return warehouse.gold().read().select(*GOLD_COLUMNS)


def rebuild(warehouse: Warehouse) -> None:
    """Rebuild gold and the batch contributions in one pass over silver and the archive.

    A batch streamed directly into gold has no stored trips, so its contribution is preserved.
    """
    contributions_table = warehouse.contributions()
    contributions_df = _aggregate_batch_contributions(
        bronze.union_archived_trips(warehouse, warehouse.silver().read())
    )
    if streamed_batches := set(warehouse.record_names(STREAM_RECORDS, STREAM_JOB)):
        rebuilt_batches = {
            name for name, _ in contributions_table.partitions_for(contributions_df)
        }
        contributions_table.replace(
            (contributions_table.keys() - streamed_batches) | rebuilt_batches,
            contributions_df,
        )
        contributions_df = contributions_table.read()
    else:
        contributions_table.overwrite(contributions_df)
    warehouse.gold().overwrite(
        _with_pickup_month(sum_rollup(contributions_df, *GOLD_KEY))
    )


def merge_batches(warehouse: Warehouse, batches: Collection[Batch]) -> DataFrame:
    """Merge added, reloaded or deleted bronze batches into gold; see ``settle``."""
    trips_df = bronze.union_archived_trips(
        warehouse, bronze.read_batches(warehouse, batches)
    )
    return merge_trips(warehouse, batches, trips_df)


def merge_trips(
    warehouse: Warehouse, batches: Collection[Batch], trips: DataFrame
) -> DataFrame:
    """Recompute the batches' contributions from ``trips`` and update gold; see ``settle``."""
    batch_names = [batch.name for batch in batches]
    warehouse.contributions().replace(
        batch_names,
        _aggregate_batch_contributions(
            trips.filter(partition_filter(BATCH, batch_names))
        ),
    )
    return settle(warehouse)


def settle(warehouse: Warehouse) -> DataFrame:
    """Insert, update and delete gold rows to match the sum of the stored contributions.

    Only month partitions with a changed hour are rewritten. Returns every hour in the old or new
    rollup with its merge action; see ``diff_rollups``.
    """
    gold_table = warehouse.gold()
    new_rollup_df = sum_rollup(warehouse.contributions().read(), *GOLD_KEY)
    diff_df = checkpoint_dataframe(
        _with_pickup_month(diff_rollups(gold_table.read(), new_rollup_df))
    )
    if changed_months := {
        month for (month,) in gold_table.partitions_for(diff_df.filter("differs"))
    }:
        retained_df = diff_df.filter(col("merge_action") != "delete")
        gold_table.replace(
            changed_months,
            retained_df.filter(partition_filter("pickup_month", changed_months)),
        )
    return diff_df.drop("differs", "pickup_month")


def _aggregate_batch_contributions(trips: DataFrame) -> DataFrame:
    return checkpoint_dataframe(hourly_rollup(trips, BATCH)).withColumn(PART, lit(0))


def _with_pickup_month(rollup_df: DataFrame) -> DataFrame:
    return rollup_df.select("*", pickup_month())
