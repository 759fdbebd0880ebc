"""Incremental refresh: load only new or changed files."""

from farehouse.periods import Month
from farehouse.plans import changes
from farehouse.sources.batches import monthly_batches
from farehouse.sources.folder import Delivery, SourceFolder
from farehouse.storage import ledger
from farehouse.storage.warehouse import Warehouse


def load_arrivals(
    warehouse: Warehouse, source_folder: str, first_month: Month, last_month: Month
) -> list[Delivery]:
    """Load the pending deliveries in a month range into all layers, and return them.

    A batch's corrected file takes precedence over its original. A file is pending unless the ledger
    shows that a job has loaded its current version. Months without a file are skipped, and a
    withdrawn batch is not reloaded until its file changes.
    """
    source = SourceFolder(warehouse.spark, source_folder)
    deliveries = source.arrived(
        monthly_batches(warehouse.feeds, first_month, last_month), corrections=True
    )
    pending = [
        delivery
        for delivery in deliveries
        if not ledger.get_entry(warehouse, delivery.batch.name).settles(
            source.origin(delivery)
        )
    ]
    if pending:
        changes.apply_deliveries(
            warehouse, {delivery.batch: source.read(delivery) for delivery in pending}
        )
    return pending
