"""Run one streaming query per delivery.

A Parquet stream needs its schema up front, schemas drift between months, and sources can't be added
to an existing checkpoint. Each delivery therefore runs as a separate streaming query with its own
schema and checkpoint, and adding a month just adds a query.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from farehouse import filesystem
from farehouse.operators.conform import (
    filter_accepted_rows,
    conform,
    validate_source_files,
)
from farehouse.plans.gold import STREAM_JOB, STREAM_RECORDS
from farehouse.session import run_in_parallel
from farehouse.sources.batches import Batch
from farehouse.sources.feeds import Feed
from farehouse.sources.folder import Delivery, SourceFolder
from farehouse.sources.origins import Origin
from farehouse.storage import ledger
from farehouse.storage.warehouse import Warehouse

# Limits reprocessing after a restart. A single file above this limit still forms one micro-batch.
MICRO_BATCH_BYTES = 256 * 1024**3

# These jobs write to the same tables as the batch jobs, so they are recorded in the ledger.
BRONZE_JOB, GOLD_JOB, BRONZE_AND_GOLD_JOB = _LAYER_JOBS = (
    "bronze",
    STREAM_JOB,
    "bronze_gold",
)


@dataclass(frozen=True, eq=False)
class MicroBatch:
    """The rows and metadata that a delivery's stream passes to a sink."""

    batch: Batch
    rows: DataFrame
    # Zero-based micro-batch ID within the delivery. A replay has the same ID and the same rows.
    number: int
    # True for the first micro-batch of a run: an interrupted run may have written some or all of it.
    may_be_replayed: bool

    @property
    def starts_delivery(self) -> bool:
        """Whether this is the first micro-batch, which replaces the batch's existing data."""
        return self.number == 0


def consume(
    warehouse: Warehouse,
    job: str,
    deliveries: Sequence[Delivery],
    transform: Callable[[DataFrame, Feed], DataFrame],
    sink: Callable[[MicroBatch], None],
) -> None:
    """Stream all data in the deliveries that the job has not yet processed, then return.

    ``transform`` receives a stream of a feed's accepted rows in its declared schema, and only the
    columns it selects are read. The sink is called concurrently for different deliveries. Call this
    again to resume after an interruption or to process new data. Once the job has started a batch's
    correction, it skips any further data from the original. A delivery is reprocessed from scratch,
    replacing its previous output, if one of its part files is replaced or a batch job has loaded it.
    """
    if len({delivery.batch.name for delivery in deliveries}) < len(deliveries):
        raise ValueError("Only the latest delivery of a batch can be streamed.")

    def run_query(delivery: Delivery) -> None:
        batch, has_written = delivery.batch, False
        if not (checkpoint := _resolve_checkpoint(warehouse, job, delivery)):
            return

        def write_micro_batch(df: DataFrame, micro_batch_id: int) -> None:
            nonlocal has_written
            sink(MicroBatch(batch, df, micro_batch_id, may_be_replayed=not has_written))
            has_written = True

        accepted_df = filter_accepted_rows(
            conform(_read_stream(warehouse, delivery), batch), batch.feed
        )
        query = (
            transform(accepted_df, batch.feed)
            .writeStream.queryName(f"{warehouse.name}_{job}_{delivery.name}")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .foreachBatch(write_micro_batch)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    run_in_parallel(warehouse.spark, run_query, deliveries)


def _resolve_checkpoint(
    warehouse: Warehouse, job: str, delivery: Delivery
) -> str | None:
    """Record the delivery's state and return a new or existing checkpoint path, or None to skip it."""
    batch = delivery.batch
    record = warehouse.record(STREAM_RECORDS, job, delivery.batch.name)
    saved_state = record.read()
    entry = ledger.get_entry(warehouse, batch.name)
    if saved_state.get("correction") and not delivery.is_correction:
        return None
    file_states = filesystem.get_file_states(warehouse.spark, [delivery.path])
    origin = Origin.of_parts(file_states)
    if entry.state == ledger.WITHDRAWN and entry.settles(origin):
        return None

    generation = saved_state.get("start", 0)
    if (
        not saved_state
        or saved_state["run"] != entry.run
        or not saved_state["parts"].items() <= file_states.items()
    ):
        validate_source_files(
            {batch: SourceFolder(warehouse.spark, delivery.folder).read(delivery)}
        )
        generation += 1
    new_state = {
        "start": generation,
        "run": entry.run,
        "correction": delivery.is_correction,
        "parts": file_states,
    }
    if new_state != saved_state and job in _LAYER_JOBS:
        ledger.begin_entry(warehouse, batch, origin)
    record.write(new_state)
    return warehouse.path("_streams", job, batch.name, str(generation))


def _read_stream(warehouse: Warehouse, delivery: Delivery) -> DataFrame:
    spark = warehouse.spark
    return (
        spark.readStream.schema(spark.read.parquet(delivery.path).schema).option(
            "maxBytesPerTrigger", MICRO_BATCH_BYTES
        )
        # By default, Spark ignores part files more than a week older than the newest one.
        .option("maxFileAge", "36500d")
        # A plain path must be a directory, whereas a glob pattern also matches a single file.
        .parquet(f"{delivery.folder}/{{{delivery.name}}}.parquet")
    )
