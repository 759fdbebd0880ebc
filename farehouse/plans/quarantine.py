"""Quarantine tables: rows rejected from bronze, with all their columns and the rejection reasons."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from farehouse.operators.conform import (
    conform,
    filter_rejected_rows,
    to_common,
    with_load_time,
)
from farehouse.operators.frames import union_all
from farehouse.operators.layout import arrange_compactly
from farehouse.schemas import BATCH, DETAIL_COLUMNS
from farehouse.session import run_in_parallel
from farehouse.sources.batches import Batch
from farehouse.sources.feeds import Feed
from farehouse.storage.table import Table
from farehouse.storage.warehouse import Warehouse

# Comma-separated names of a row's validated columns that are negative or null, respectively.
REASON_COLUMNS = {"negative_columns": "string", "null_columns": "string"}


def table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return a feed's quarantine table, partitioned by batch."""
    columns = {**feed.bronze_columns, **REASON_COLUMNS}
    return warehouse.table("quarantine", feed.name, columns, [BATCH], arrange_compactly)


def load(warehouse: Warehouse, source_dfs: Mapping[Batch, DataFrame]) -> None:
    """Replace each batch's quarantined rows with the source rows that fail bronze validation."""

    def write_batch(batch: Batch) -> None:
        rejected_df = with_load_time(
            filter_rejected_rows(conform(source_dfs[batch], batch), batch.feed)
        )
        table(warehouse, batch.feed).replace([batch.name], rejected_df)

    run_in_parallel(warehouse.spark, write_batch, source_dfs)


def read(warehouse: Warehouse) -> DataFrame:
    """Read all feeds' quarantined rows in the common schema, with their rejection reasons."""
    columns = {**DETAIL_COLUMNS, **REASON_COLUMNS}
    return union_all(
        to_common(table(warehouse, feed).read(), feed, columns)
        for feed in warehouse.feeds
    )
