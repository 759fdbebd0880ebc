"""Crash-safe overwrites of partitions with data read from those same partitions.

The new rows are written to a staging table first. Once staging is complete, a marker records which
partitions they replace. From then on, the rewrite can be resumed after any number of interruptions.
"""

from pyspark.sql import DataFrame

from farehouse.storage.records import MetadataRecord
from farehouse.storage.table import Partition, Table

_STAGING_SUFFIX = "__rewriting"


def rewrite_partitions(
    table: Table, old_partitions: set[Partition], df: DataFrame
) -> None:
    """Replace ``old_partitions`` with ``df``, overwriting any other partitions it has rows for."""
    with table.rewriting:
        resume_rewrite(table)
        table.spare(_STAGING_SUFFIX).overwrite(table.arranged(df))
        _open_rewrite_marker(table).write({"superseded": list(old_partitions)})
        resume_rewrite(table)


def resume_rewrite(table: Table) -> None:
    """Complete any pending rewrite. The warehouse calls this before returning a table."""
    with table.rewriting:
        if marker := _open_rewrite_marker(table).read():
            staging = table.spare(_STAGING_SUFFIX)
            table.supersede(set(map(tuple, marker["superseded"])), staging.read())
            _open_rewrite_marker(table).write({})
            staging.clear()


def _open_rewrite_marker(table: Table) -> MetadataRecord:
    return MetadataRecord(table.spark, f"{table.location}{_STAGING_SUFFIX}_note")
