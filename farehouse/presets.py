"""Presets for the predefined queries: the green and yellow fleets from January to May 2023.

Each package's ``queries`` module runs its jobs on this scope, given only a SparkSession and the
folder of monthly source files. Queries that persist tables use a temporary warehouse and
materialize only the layers that their job reads or writes.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farehouse.layers import FileLayers
from farehouse.periods import Period
from farehouse.plans import bronze, silver
from farehouse.sources.batches import Batch, monthly_batches
from farehouse.sources.feeds import APP_RIDES, FLEETS, YELLOW, Feed
from farehouse.sources.folder import SourceFolder
from farehouse.storage.warehouse import Warehouse

JANUARY, FEBRUARY, MARCH, APRIL, MAY = (date(2023, month, 1) for month in range(1, 6))

JANUARY_TO_MAY = Period.of_months(JANUARY, MAY)
JANUARY_TO_APRIL = Period.of_months(JANUARY, APRIL)
MAY_PERIOD = Period.of_months(MAY, MAY)

COLORS = tuple(feed.color for feed in FLEETS)
BATCHES = tuple(monthly_batches(FLEETS, JANUARY, MAY))
YELLOW_BATCHES = tuple(monthly_batches([YELLOW], JANUARY, MAY))

# The redelivered batch, and the only month available for the app rides feed.
YELLOW_MARCH = Batch(YELLOW, MARCH)
APP_RIDES_MAY = Batch(APP_RIDES, MAY)


def build_file_layers(
    spark: SparkSession,
    source_folder: str,
    batches: Sequence[Batch] = BATCHES,
    *,
    lineage: bool = False,
) -> FileLayers:
    """Build layers that are computed on the fly from the monthly source files."""
    return FileLayers(SourceFolder(spark, source_folder), batches, lineage=lineage)


def read_corrected_march(
    spark: SparkSession, source_folder: str
) -> dict[Batch, DataFrame]:
    """Read the corrected yellow March file, keyed by the batch it replaces."""
    source = SourceFolder(spark, source_folder)
    return {YELLOW_MARCH: source.read(source.correction(YELLOW_MARCH))}


def build_bronze_warehouse(
    spark: SparkSession, source_folder: str, feeds: Sequence[Feed] = FLEETS
) -> Warehouse:
    """Create a temporary warehouse with the feeds' January to May data loaded into bronze."""
    warehouse = Warehouse.temporary(spark, feeds)
    source_dfs = SourceFolder(spark, source_folder).read_all(
        monthly_batches(feeds, JANUARY, MAY)
    )
    bronze.load(warehouse, source_dfs)
    return warehouse


def build_silver_warehouse(spark: SparkSession, source_folder: str) -> Warehouse:
    """Create a temporary warehouse with both fleets' January to May data loaded into silver."""
    warehouse = Warehouse.temporary(spark)
    silver.overwrite(
        warehouse, build_file_layers(spark, source_folder, lineage=True).trips()
    )
    return warehouse
