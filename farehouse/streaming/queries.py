"""Queries that run the streaming jobs on the January-May 2023 files until all input is consumed."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.presets import BATCHES, YELLOW_BATCHES, YELLOW_MARCH
from farehouse.schemas import BATCH, LOADED_AT, TRIP_COLUMNS
from farehouse.sources.feeds import YELLOW
from farehouse.sources.folder import Delivery, SourceFolder
from farehouse.storage.warehouse import Warehouse
from farehouse.streaming import jobs


def stream_bronze_ingest(spark: SparkSession, source_folder: str) -> DataFrame:
    """Stream the source files into both bronze tables with exactly-once semantics."""
    trips = jobs.ingest_bronze(
        Warehouse.temporary(spark), _list_deliveries(spark, source_folder)
    )
    return trips.select(*TRIP_COLUMNS, BATCH)


def stream_gold_hourly(spark: SparkSession, source_folder: str) -> DataFrame:
    """Incrementally update the hourly gold table from the streams, including late-arriving trips."""
    return jobs.maintain_gold(
        Warehouse.temporary(spark), _list_deliveries(spark, source_folder)
    )


def stream_time_order_alert(spark: SparkSession, source_folder: str) -> DataFrame:
    """Report trips that end before they start as their files arrive."""
    deliveries = _list_deliveries(spark, source_folder)
    return jobs.raise_time_order_alerts(Warehouse.temporary(spark), deliveries).drop(
        LOADED_AT
    )


def stream_corrected_batches(spark: SparkSession, source_folder: str) -> DataFrame:
    """Stream the monthly yellow batches into bronze and gold, then apply the March correction."""
    warehouse = Warehouse.temporary(spark, [YELLOW])
    source = SourceFolder(spark, source_folder)
    jobs.maintain_bronze_and_gold(warehouse, source.arrived(YELLOW_BATCHES))
    return jobs.maintain_bronze_and_gold(warehouse, [source.correction(YELLOW_MARCH)])


def stream_distinct_trips(spark: SparkSession, source_folder: str) -> DataFrame:
    """Deduplicate streamed trips within and across source files."""
    return jobs.append_distinct_trips(
        Warehouse.temporary(spark), _list_deliveries(spark, source_folder)
    )


def stream_zone_demand(spark: SparkSession, source_folder: str) -> DataFrame:
    """Aggregate pickups and revenue per zone over a one-hour window sliding every 30 minutes."""
    return jobs.track_zone_demand(
        Warehouse.temporary(spark), _list_deliveries(spark, source_folder)
    )


def _list_deliveries(spark: SparkSession, source_folder: str) -> list[Delivery]:
    return SourceFolder(spark, source_folder).arrived(BATCHES)
