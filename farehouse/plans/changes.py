"""Propagate new, corrected or withdrawn batches through all layers without a rebuild.

Every step is idempotent, so an interrupted call can simply be retried.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from farehouse.operators.conform import validate_source_files
from farehouse.plans import bronze, gold, landing, latest_trips, silver
from farehouse.sources.batches import Batch
from farehouse.storage import ledger
from farehouse.storage.warehouse import Warehouse


def reload_bronze(warehouse: Warehouse, source_dfs: Mapping[Batch, DataFrame]) -> None:
    """Write each source file to its batch's landing table, then load bronze from that table.

    If any file is corrupt, lacks a declared column or has an uncastable value,
    ``BadDeliveryError`` is raised and no layer is modified.
    """
    validate_source_files(source_dfs)
    landing.land(warehouse, source_dfs)
    bronze.load(warehouse, landing.read_landed(warehouse, list(source_dfs)))


def apply_deliveries(
    warehouse: Warehouse, source_dfs: Mapping[Batch, DataFrame]
) -> DataFrame:
    """Apply new or corrected files to all four layers, and return the gold merge result."""
    reload_bronze(warehouse, source_dfs)
    return _propagate_batch_changes(warehouse, source_dfs, ledger.LOADED)


def withdraw_batch(warehouse: Warehouse, batch: Batch) -> DataFrame:
    """Remove a batch from bronze, silver and gold, and return the gold merge result."""
    bronze.delete_batch(warehouse, batch)
    return _propagate_batch_changes(warehouse, [batch], ledger.WITHDRAWN)


def sync_side_tables(warehouse: Warehouse, batches: Collection[Batch]) -> None:
    """Sync changed batches to the trip details and latest trips tables, if they are in use."""
    silver.sync_details(warehouse, batches)
    latest_trips.sync_batches(warehouse, batches)


def _propagate_batch_changes(
    warehouse: Warehouse, batches: Collection[Batch], ledger_state: str
) -> DataFrame:
    silver.sync_batches(warehouse, batches)
    sync_side_tables(warehouse, batches)
    merge_result_df = gold.merge_batches(warehouse, batches)
    ledger.close_entries(warehouse, batches, ledger_state)
    return merge_result_df
