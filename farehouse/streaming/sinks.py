"""Idempotent micro-batch sinks that neither lose nor duplicate rows on replay after a restart."""

from collections.abc import Callable, Sequence
from threading import Lock

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from farehouse.operators.frames import union_all
from farehouse.schemas import LOADED_AT, PART
from farehouse.storage.table import Table
from farehouse.streaming.streams import MicroBatch


def store_once(table: Table, micro_batch: MicroBatch) -> None:
    """Idempotently write a micro-batch with a load timestamp column to a table keyed by batch.

    Spark checkpoints the micro-batch timestamp, so a replay has the same load timestamp as the
    interrupted attempt. This identifies the rows already written, and only the rest are appended.
    """
    key = [micro_batch.batch.name]
    df = micro_batch.rows
    if micro_batch.starts_delivery:
        table.replace(key, df)
        return
    if micro_batch.may_be_replayed:
        existing_df = table.read(key).filter(
            col(LOADED_AT) == df.agg(F.max(LOADED_AT)).scalar()
        )
        if not existing_df.isEmpty():
            df = df.select(*existing_df.columns).exceptAll(existing_df)
    table.append(df)


def write_micro_batches(table: Table, micro_batches: Sequence[MicroBatch]) -> None:
    """Write micro-batches partitioned by batch and part, so a replay overwrites its own partition."""
    table.delete([mb.batch.name for mb in micro_batches if mb.starts_delivery])
    combined_df = union_all(
        mb.rows.withColumn(PART, lit(mb.number)) for mb in micro_batches
    )
    table.overwrite_partitions(combined_df)


class SharedWriter:
    """Serializes calls from concurrent streams to a write function that must not run concurrently.

    Pending micro-batches are combined into a single write. Each stream blocks until its own rows
    are written, so its checkpoint never advances ahead of the table.
    """

    def __init__(self, write_fn: Callable[[Sequence[MicroBatch]], None]) -> None:
        self._write = write_fn
        self._waiting: list[MicroBatch] = []
        self._turn = Lock()

    def write(self, micro_batch: MicroBatch) -> None:
        """Block until the micro-batch is written, either by this call or by another stream's."""
        self._waiting.append(micro_batch)
        with self._turn:
            if micro_batch not in self._waiting:
                return
            # A failed write stops only this stream. Other micro-batches stay queued for a retry.
            self._waiting.remove(micro_batch)
            pending = list(self._waiting)
            self._write([micro_batch, *pending])
            for mb in pending:
                self._waiting.remove(mb)
