"""Data quality checks for January to May 2023, run on a folder of monthly source files."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from farehouse import presets
from farehouse.plans import bronze, gold, silver
from farehouse.presets import (
    BATCHES,
    COLORS,
    JANUARY_TO_MAY,
    MAY,
    YELLOW_MARCH,
    build_file_layers,
)
from farehouse.quality import (
    codes,
    deliveries,
    reconciliation,
    schema,
    time_order,
    trips,
    volume,
)
from farehouse.sources.batches import Batch
from farehouse.sources.feeds import YELLOW
from farehouse.sources.folder import SourceFolder


def time_order_alert(spark: SparkSession, source_folder: str) -> DataFrame:
    """Count the trips in each fleet's stored bronze table that end before they start."""
    warehouse = presets.build_bronze_warehouse(spark, source_folder)
    return time_order.count_violations(bronze.read_trips(warehouse), COLORS)


def time_order_violations_by_day(spark: SparkSession, source_folder: str) -> DataFrame:
    """Break down time-order violations by fleet, vendor and day."""
    return time_order.summarize_violations_by_day(
        build_file_layers(spark, source_folder).trips()
    )


def source_schema_check(spark: SparkSession, source_folder: str) -> DataFrame:
    """Validate all source file schemas, treating the app rides file as a yellow delivery."""
    source = SourceFolder(spark, source_folder)
    mislabeled_delivery = replace(
        source.original(presets.APP_RIDES_MAY), batch=Batch(YELLOW, MAY)
    )
    files = [
        *map(source.original, BATCHES),
        source.correction(YELLOW_MARCH),
        mislabeled_delivery,
    ]
    return schema.check_schemas(source, files)


def batch_correction_diff(spark: SparkSession, source_folder: str) -> DataFrame:
    """Return the rows added or removed by the corrected yellow March file."""
    source = SourceFolder(spark, source_folder)
    original = source.original(YELLOW_MARCH)
    correction = source.correction(YELLOW_MARCH)
    return deliveries.diff_deliveries(
        YELLOW_MARCH, source.read(original), source.read(correction)
    )


def batch_load_audit(spark: SparkSession, source_folder: str) -> DataFrame:
    """Report landed, accepted and rejected row counts for each batch."""
    delivered_df = build_file_layers(spark, source_folder, lineage=True).delivered()
    return deliveries.audit_batch_loads(delivered_df, BATCHES)


def column_profile(spark: SparkSession, source_folder: str) -> DataFrame:
    """Profile the nine columns validated by the quality rule, per batch."""
    delivered_df = build_file_layers(spark, source_folder, lineage=True).delivered()
    return deliveries.profile_columns(delivered_df, BATCHES, YELLOW.guarded)


def filter_policy_comparison(spark: SparkSession, source_folder: str) -> DataFrame:
    """Compare trip counts and average amounts across filter policies."""
    delivered_df = build_file_layers(spark, source_folder).delivered()
    return deliveries.compare_filter_policies(delivered_df, JANUARY_TO_MAY).drop("year")


def fare_total_mismatch(spark: SparkSession, source_folder: str) -> DataFrame:
    """Check that the itemised charges sum to the total, per batch and vendor."""
    delivered_df = build_file_layers(spark, source_folder, lineage=True).delivered()
    return deliveries.summarize_fare_mismatches(delivered_df)


def reversal_matching(spark: SparkSession, source_folder: str) -> DataFrame:
    """Match the dropped reversals to the accepted trips that they cancel."""
    return deliveries.summarize_reversal_matches(
        build_file_layers(spark, source_folder).delivered()
    )


def out_of_month_trips(spark: SparkSession, source_folder: str) -> DataFrame:
    """Report the counts and amounts of late, early and undated trips per batch."""
    return trips.out_of_month_trips(
        build_file_layers(spark, source_folder, lineage=True).trips()
    )


def repeated_trips(spark: SparkSession, source_folder: str) -> DataFrame:
    """Find duplicates among accepted trips, within a batch or across batches."""
    return trips.find_duplicate_trips(
        build_file_layers(spark, source_folder, lineage=True).trips(), BATCHES
    )


def unknown_codes(spark: SparkSession, source_folder: str) -> DataFrame:
    """Find undocumented vendor IDs, rate codes, payment types, trip types, flags and zones."""
    return codes.find_unknown_codes(
        build_file_layers(spark, source_folder, lineage=True).trips()
    )


def route_fare_outliers(spark: SparkSession, source_folder: str) -> DataFrame:
    """Find trips charged more than four times the median for their route."""
    return trips.find_route_fare_outliers(
        build_file_layers(spark, source_folder).trips()
    )


def amount_drift_between_batches(spark: SparkSession, source_folder: str) -> DataFrame:
    """Measure month-over-month drift in each batch's amount distribution."""
    return trips.compute_amount_drift(
        build_file_layers(spark, source_folder, lineage=True).trips(), BATCHES
    )


def missing_hours(spark: SparkSession, source_folder: str) -> DataFrame:
    """Find ranges of consecutive hours in which a fleet has no trips."""
    return volume.find_missing_hours(
        build_file_layers(spark, source_folder).gold(), JANUARY_TO_MAY, COLORS
    )


def daily_volume_alerts(spark: SparkSession, source_folder: str) -> DataFrame:
    """Flag days on which a fleet's trip count is anomalous compared with the previous week."""
    hourly_df = build_file_layers(spark, source_folder).gold()
    return volume.classify_daily_volume(hourly_df, JANUARY_TO_MAY, COLORS)


def stale_layer_dates(spark: SparkSession, source_folder: str) -> DataFrame:
    """Reload yellow March in bronze only, and find the fleets and dates where silver is stale."""
    warehouse = presets.build_bronze_warehouse(spark, source_folder)
    silver.rebuild(warehouse)
    gold.rebuild(warehouse)
    bronze.load(warehouse, presets.read_corrected_march(spark, source_folder))
    return reconciliation.find_stale_dates(warehouse)
