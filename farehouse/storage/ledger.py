"""The load ledger, which tracks each batch's source file and load state.

Every job that changes a batch marks it unfinished before its first write. The entry is closed only
after the change has reached all layers, so an interrupted job always leaves the batch pending.
"""

from collections.abc import Collection
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame

from farehouse.schemas import BATCH
from farehouse.sources.batches import Batch
from farehouse.sources.origins import Origin
from farehouse.storage.warehouse import Warehouse

UNFINISHED = "unfinished"
LOADED = "loaded"
WITHDRAWN = "withdrawn"

_LEDGER_RECORDS = "ledger"


@dataclass(frozen=True)
class LedgerEntry:
    """A batch's state, latest source file, and the number of the last run that closed the entry."""

    state: str = UNFINISHED
    file_name: str | None = None
    fingerprint: str | None = None
    run: int = 0

    def settles(self, origin: Origin) -> bool:
        """Return whether this exact version of the file has been fully loaded or withdrawn."""
        return self.state != UNFINISHED and self.fingerprint == origin.fingerprint


def get_entry(warehouse: Warehouse, batch_name: str) -> LedgerEntry:
    """Return a batch's ledger entry, defaulting to unfinished if it was never loaded."""
    return LedgerEntry(**warehouse.record(_LEDGER_RECORDS, batch_name).read())


def read(warehouse: Warehouse) -> DataFrame:
    """Return one row per batch with its ``state``, ``file_name`` and ``run``."""
    rows = [
        (name, entry.state, entry.file_name, entry.run)
        for name, entry in _list_entries(warehouse)
    ]
    schema = f"{BATCH} string, state string, file_name string, run int"
    return warehouse.spark.createDataFrame(rows, schema)


def get_last_run_number(warehouse: Warehouse) -> int:
    """Return the number of the last run that closed an entry, or 0 if there is none."""
    return max((entry.run for _, entry in _list_entries(warehouse)), default=0)


def begin_entry(
    warehouse: Warehouse, batch: Batch, origin: Origin | None = None
) -> None:
    """Mark a batch as unfinished before changing it, and record its source file if known."""
    _update_entry(
        warehouse, batch, state=UNFINISHED, **(asdict(origin) if origin else {})
    )


def close_entries(warehouse: Warehouse, batches: Collection[Batch], state: str) -> None:
    """Mark the batches as loaded into all layers, or withdrawn, under one new run number."""
    run_number = get_last_run_number(warehouse) + 1
    for batch in batches:
        _update_entry(warehouse, batch, state=state, run=run_number)


def _list_entries(warehouse: Warehouse) -> list[tuple[str, LedgerEntry]]:
    return [
        (name, get_entry(warehouse, name))
        for name in warehouse.record_names(_LEDGER_RECORDS)
    ]


def _update_entry(warehouse: Warehouse, batch: Batch, **changes: object) -> None:
    updated_entry = replace(get_entry(warehouse, batch.name), **changes)
    warehouse.record(_LEDGER_RECORDS, batch.name).write(asdict(updated_entry))
