"""Full refresh pipeline, from monthly source files to gold."""

import hashlib
import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from farehouse import filesystem
from farehouse.operators.conform import validate_source_files
from farehouse.periods import Month
from farehouse.plans import (
    bronze,
    gold,
    landing,
    latest_trips,
    quarantine,
    releases,
    silver,
)
from farehouse.plans.changes import sync_side_tables
from farehouse.session import run_in_parallel
from farehouse.sources.batches import Batch, monthly_batches
from farehouse.sources.folder import SourceFolder
from farehouse.sources.origins import Origin
from farehouse.storage import ledger
from farehouse.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


def refresh(
    warehouse: Warehouse,
    source_folder: str,
    first: Month,
    last: Month,
    *,
    run_id: str | None = None,
    corrections: bool = False,
) -> list[Batch]:
    """Ingest an inclusive month range, rebuild silver and gold, and return the batches.

    Each layer reads from the persisted upstream layer. A missing or invalid file fails the run
    before any layer is modified. Batches outside the range remain in bronze, and therefore in
    silver and gold. With ``corrections``, a corrected file is loaded instead of its original.

    Every step is idempotent, so an interrupted refresh is safe to retry. A retry with the same
    ``run_id`` and source files skips completed steps. Reusing the ID of a completed run starts
    a new run.
    """
    batches = monthly_batches(warehouse.feeds, first, last)
    source = SourceFolder(warehouse.spark, source_folder)
    source_dfs = source.read_all(batches, corrections=corrections)
    validate_source_files(source_dfs)
    for batch in batches:
        if not corrections and source.latest(batch).is_correction:
            logger.warning(
                "Loading the first file of %s, although it has a correction", batch.name
            )
    journal = _RunJournal(warehouse, run_id, source_dfs.values())

    def load_bronze_batch(batch: Batch) -> None:
        landed_dfs = landing.read_landed(warehouse, [batch])
        journal.once(f"bronze_{batch.name}", lambda: bronze.load(warehouse, landed_dfs))

    journal.once("landing", lambda: landing.land(warehouse, source_dfs))
    run_in_parallel(warehouse.spark, load_bronze_batch, batches)
    journal.once("silver", lambda: silver.rebuild(warehouse))
    journal.once("side_tables", lambda: sync_side_tables(warehouse, batches))
    journal.once("gold", lambda: gold.rebuild(warehouse))
    ledger.close_entries(warehouse, batches, ledger.LOADED)
    return batches


def register_layers(warehouse: Warehouse) -> None:
    """Register tables written by earlier sessions so this session can query them by name."""
    batch_names = landing.list_landed_batch_names(warehouse)
    run_in_parallel(
        warehouse.spark, lambda name: landing.open_table(warehouse, name), batch_names
    )
    for feed in warehouse.stored_feeds():
        warehouse.bronze(feed)
        if warehouse.holds("archive", feed.name):
            warehouse.archive(feed)
        if feed.quarantine:
            quarantine.table(warehouse, feed)
    warehouse.silver()
    silver.open_details_table(warehouse)
    latest_trips.open_table(warehouse)
    warehouse.gold()
    if filesystem.exists(warehouse.spark, warehouse.path(releases.LAYER)):
        releases.ReleaseManager(warehouse)


class _RunJournal:
    """Remembers the finished steps of a named run, as empty files in the warehouse.

    They count only for the same files, and only until the ledger sees any run through to its end.
    """

    def __init__(
        self, warehouse: Warehouse, run_id: str | None, source_dfs: Iterable[DataFrame]
    ) -> None:
        self._spark = warehouse.spark
        self._folder = None
        if run_id:
            inputs = repr(
                [
                    ledger.get_last_run_number(warehouse),
                    *map(Origin.of_rows, source_dfs),
                ]
            ).encode()
            self._folder = warehouse.path(
                "_runs", run_id, hashlib.sha256(inputs).hexdigest()
            )

    def once(self, step_name: str, step_fn: Callable[[], None]) -> None:
        """Execute a step unless it has already completed in this run."""
        marker_path = f"{self._folder}/{step_name}" if self._folder else None
        if marker_path and filesystem.exists(self._spark, marker_path):
            logger.info("Skipped %s, which had finished before the restart", step_name)
            return
        step_fn()
        if marker_path:
            filesystem.touch(self._spark, marker_path)
        logger.info("Finished %s", step_name)
