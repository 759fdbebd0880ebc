"""Preconfigured runs of the batch jobs. Each returns results read back from the stored tables."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit

from farehouse import presets
from farehouse.operators.conform import accepted_trips, to_common, with_quality_flags
from farehouse.operators.frames import join_null_safe, union_all
from farehouse.operators.rollup import hourly_rollup
from farehouse.periods import Period
from farehouse.plans import (
    bronze,
    changes,
    gold,
    landing,
    latest_trips,
    quarantine,
    silver,
)
from farehouse.plans.arrivals import load_arrivals
from farehouse.plans.refresh import refresh
from farehouse.plans.retention import archive_before
from farehouse.presets import APRIL, FEBRUARY, JANUARY, MARCH, MAY, YELLOW_MARCH
from farehouse.quality.reconciliation import reconcile
from farehouse.schemas import BATCH, GOLD_KEY, LOADED_AT, detail_columns
from farehouse.session import run_in_parallel
from farehouse.sources.batches import Batch, monthly_batches
from farehouse.sources.feeds import APP_RIDES, FLEETS, GREEN, YELLOW, Feed
from farehouse.sources.folder import SourceFolder
from farehouse.storage import ledger
from farehouse.storage.compaction import compact
from farehouse.storage.warehouse import Warehouse

_TRIP_LINEAGE_COLUMNS = (
    "color",
    BATCH,
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
)


def land_monthly_files(spark: SparkSession, source_folder: str) -> DataFrame:
    """Copy each monthly file, unchanged, into its own landing table, and profile its columns."""
    warehouse = Warehouse.temporary(spark)
    batches = landing.land_months(warehouse, source_folder, JANUARY, MAY)
    return landing.describe_landed(warehouse, batches)


def bronze_load_yellow(spark: SparkSession, source_folder: str) -> DataFrame:
    """Load the landed yellow batches into one typed, filtered table with lineage."""
    return _land_and_load(spark, source_folder, YELLOW, JANUARY)


def bronze_load_green(spark: SparkSession, source_folder: str) -> DataFrame:
    """Load the landed green batches into one typed, filtered table with lineage."""
    return _land_and_load(spark, source_folder, GREEN, JANUARY)


def bronze_load_configured_feed(spark: SparkSession, source_folder: str) -> DataFrame:
    """Load May's app-booked rides, a feed defined entirely by configuration."""
    return _land_and_load(spark, source_folder, APP_RIDES, MAY)


def bronze_load_keep_nulls(spark: SparkSession, source_folder: str) -> DataFrame:
    """Load bronze, rejecting only rows with negative values, and flag trips with nulls."""
    feeds = [replace(feed, keep_nulls=True) for feed in FLEETS]
    warehouse = presets.build_bronze_warehouse(spark, source_folder, feeds)
    columns = detail_columns(*_TRIP_LINEAGE_COLUMNS, "passenger_count", "total_amount")
    columns["has_null"] = "boolean"
    return union_all(
        to_common(
            with_quality_flags(warehouse.bronze(feed).read(), feed), feed, columns
        )
        for feed in feeds
    )


def quarantine_rejected_trips(spark: SparkSession, source_folder: str) -> DataFrame:
    """Quarantine the rows rejected from bronze, with their batch and rejection reasons."""
    warehouse = Warehouse.temporary(spark)
    quarantine.load(
        warehouse, SourceFolder(spark, source_folder).read_all(presets.BATCHES)
    )
    rejected_df = quarantine.read(warehouse)
    return rejected_df.select(
        *_TRIP_LINEAGE_COLUMNS, "total_amount", *quarantine.REASON_COLUMNS
    )


def bronze_backfill_months(spark: SparkSession, source_folder: str) -> DataFrame:
    """Load March to May, then backfill January to March. March must not be duplicated."""
    warehouse = Warehouse.temporary(spark)
    landing.land_months(warehouse, source_folder, JANUARY, MAY)
    bronze.load_months(warehouse, MARCH, MAY)
    bronze.load_months(warehouse, JANUARY, MARCH)
    return bronze.totals_by_batch_and_date(warehouse)


def bronze_reload_corrected_batch(spark: SparkSession, source_folder: str) -> DataFrame:
    """Replace the yellow March batch with its corrected file, matching by lineage, not by date."""
    warehouse = Warehouse.temporary(spark, [YELLOW])
    landing.land_months(warehouse, source_folder, JANUARY, MAY)
    bronze.load_months(warehouse, JANUARY, MAY)
    changes.reload_bronze(warehouse, presets.read_corrected_march(spark, source_folder))
    return warehouse.bronze(YELLOW).read().drop(LOADED_AT)


def bronze_delete_batch(spark: SparkSession, source_folder: str) -> DataFrame:
    """Delete the yellow February batch from bronze, keeping February trips from other batches."""
    warehouse = presets.build_bronze_warehouse(spark, source_folder, [YELLOW])
    bronze.delete_batch(warehouse, Batch(YELLOW, FEBRUARY))
    return bronze.totals_by_batch_and_date(warehouse)


def bronze_add_column(spark: SparkSession, source_folder: str) -> DataFrame:
    """Add ``revision_note`` to the schema, load the corrected file, and count notes per batch."""
    warehouse = presets.build_bronze_warehouse(spark, source_folder, [YELLOW])
    evolved_feed = YELLOW.with_column("revision_note", "string")
    evolved_table = warehouse.bronze(evolved_feed)
    corrected_df = presets.read_corrected_march(spark, source_folder)[YELLOW_MARCH]
    bronze.load(warehouse, {Batch(evolved_feed, MARCH): corrected_df})
    return (
        evolved_table.read()
        .groupBy(BATCH)
        .agg(count("*").alias("trips"), *_revision_note_aggregates())
    )


def silver_unify_fleets(spark: SparkSession, source_folder: str) -> DataFrame:
    """Rebuild silver from both fleets' bronze trips in the common schema, labelled by color."""
    warehouse = presets.build_bronze_warehouse(spark, source_folder)
    silver.rebuild(warehouse)
    return silver.read(warehouse)


def silver_full_detail(spark: SparkSession, source_folder: str) -> DataFrame:
    """Write both fleets' trips to one table with all their columns."""
    trips_df = presets.build_file_layers(spark, source_folder, lineage=True).trips()
    warehouse = Warehouse.temporary(spark)
    silver.overwrite_details(warehouse, trips_df)
    return silver.open_details_table(warehouse).read()


def silver_date_range_query(spark: SparkSession, source_folder: str) -> DataFrame:
    """Query the silver table by name in SQL for trips from 27 February to 12 March."""
    period = Period(date(2023, 2, 27), date(2023, 3, 12))
    return silver.read_trips_in_period(
        presets.build_silver_warehouse(spark, source_folder), period
    )


def silver_refresh_changed_dates(spark: SparkSession, source_folder: str) -> DataFrame:
    """Reload the corrected March batch, and rewrite only the affected dates in silver."""
    warehouse = presets.build_bronze_warehouse(spark, source_folder)
    silver.rebuild(warehouse)
    bronze.load(warehouse, presets.read_corrected_march(spark, source_folder))
    silver.sync_batches(warehouse, [YELLOW_MARCH])
    return silver.read(warehouse)


def silver_append_feed(spark: SparkSession, source_folder: str) -> DataFrame:
    """Append the app-booked rides to the fleets' silver table, and rebuild gold for all three feeds."""
    warehouse = presets.build_silver_warehouse(spark, source_folder)
    app_ride_layers = presets.build_file_layers(
        spark, source_folder, [presets.APP_RIDES_MAY], lineage=True
    )
    silver.append(warehouse, app_ride_layers.trips())
    gold.rebuild(warehouse)
    return gold.read(warehouse)


def silver_upsert_latest_trip(spark: SparkSession, source_folder: str) -> DataFrame:
    """Upsert each fleet's batches, month by month, into a table with one row per trip."""
    warehouse = Warehouse.temporary(spark)
    source_dfs = SourceFolder(spark, source_folder).read_all(presets.BATCHES)

    def upsert_months(feed: Feed) -> None:
        for batch in monthly_batches([feed], JANUARY, MAY):
            latest_trips.upsert(
                warehouse, batch, accepted_trips({batch: source_dfs[batch]})
            )

    run_in_parallel(spark, upsert_months, FLEETS)
    return latest_trips.read(warehouse)


def gold_hourly_rollup(spark: SparkSession, source_folder: str) -> DataFrame:
    """Rebuild gold from silver: trip count, amount and passengers per date, hour and color."""
    warehouse = presets.build_silver_warehouse(spark, source_folder)
    gold.rebuild(warehouse)
    return gold.read(warehouse)


def gold_merge_new_month(spark: SparkSession, source_folder: str) -> DataFrame:
    """Build gold for January to April, merge May, and return each gold row with its merge action."""
    warehouse = Warehouse.temporary(spark)
    trips_df = presets.build_file_layers(spark, source_folder, lineage=True).trips()
    gold.merge_trips(warehouse, monthly_batches(FLEETS, JANUARY, APRIL), trips_df)
    merge_result_df = gold.merge_trips(
        warehouse, monthly_batches(FLEETS, MAY, MAY), trips_df
    )
    actions_df = merge_result_df.select(*GOLD_KEY, "merge_action")
    return join_null_safe(gold.read(warehouse), actions_df, GOLD_KEY, "left")


def gold_merge_correction(spark: SparkSession, source_folder: str) -> DataFrame:
    """Merge the corrected yellow March batch into gold, and return the hours that changed."""
    warehouse = Warehouse.temporary(spark, [YELLOW])
    batches = presets.YELLOW_BATCHES
    trips_df = presets.build_file_layers(
        spark, source_folder, batches, lineage=True
    ).trips()
    gold.merge_trips(warehouse, batches, trips_df)
    corrected_df = accepted_trips(presets.read_corrected_march(spark, source_folder))
    merge_result_df = gold.merge_trips(warehouse, [YELLOW_MARCH], corrected_df)
    return merge_result_df.filter(col("merge_action") != "keep").drop("color")


def full_refresh(spark: SparkSession, source_folder: str) -> DataFrame:
    """Run landing, bronze, silver and gold in order, and reconcile the stored layers."""
    warehouse = Warehouse.temporary(spark)
    return reconcile(warehouse, refresh(warehouse, source_folder, JANUARY, MAY))


def incremental_refresh(spark: SparkSession, source_folder: str) -> DataFrame:
    """Load the latest files up to April, then up to May, and report which run loaded each batch."""
    warehouse = Warehouse.temporary(spark)
    load_arrivals(warehouse, source_folder, JANUARY, APRIL)
    load_arrivals(warehouse, source_folder, JANUARY, MAY)
    batch_totals_df = (
        warehouse.contributions()
        .read()
        .groupBy(BATCH)
        .agg(
            F.sum("quantity").alias("trips"),
            F.sum("total_amount").alias("total_amount"),
        )
    )
    return (
        ledger.read(warehouse)
        .select(BATCH, "file_name", "run")
        .join(batch_totals_df, BATCH)
    )


def correct_batch_in_all_layers(spark: SparkSession, source_folder: str) -> DataFrame:
    """Load both fleets, apply the corrected March file to all four layers, and reconcile them."""
    warehouse = Warehouse.temporary(spark)
    batches = refresh(warehouse, source_folder, JANUARY, MAY)
    changes.apply_deliveries(
        warehouse, presets.read_corrected_march(spark, source_folder)
    )
    return reconcile(warehouse, batches)


def withdraw_batch_from_all_layers(
    spark: SparkSession, source_folder: str
) -> DataFrame:
    """Load both fleets, remove yellow February from bronze, silver and gold, and reconcile them."""
    warehouse = Warehouse.temporary(spark)
    batches = refresh(warehouse, source_folder, JANUARY, MAY)
    changes.withdraw_batch(warehouse, Batch(YELLOW, FEBRUARY))
    return reconcile(warehouse, batches)


def maintain_reopened_warehouse(spark: SparkSession, source_folder: str) -> DataFrame:
    """Reopen a warehouse with only the yellow feed's original schema, load May, and compact bronze.

    An earlier job has loaded green, the app-booked rides and the corrected March file's notes.
    Returns silver and gold trip counts and bronze revision note totals per color and date.
    """
    source = SourceFolder(spark, source_folder)
    original_warehouse = Warehouse.temporary(spark)
    yellow_may = Batch(YELLOW, MAY)
    evolved_feed = YELLOW.with_column("revision_note", "string")
    initial_batches = [batch for batch in presets.BATCHES if batch != yellow_may]
    changes.apply_deliveries(original_warehouse, source.read_all(initial_batches))
    changes.apply_deliveries(
        original_warehouse,
        source.read_all([Batch(evolved_feed, MARCH)], corrections=True),
    )
    app_rides_df = accepted_trips(source.read_all([presets.APP_RIDES_MAY]))
    silver.append(original_warehouse, app_rides_df)
    gold.merge_trips(original_warehouse, [presets.APP_RIDES_MAY], app_rides_df)

    reopened_warehouse = Warehouse(
        spark,
        original_warehouse.location,
        [YELLOW],
        name=f"{original_warehouse.name}_reopened",
    )
    changes.apply_deliveries(reopened_warehouse, source.read_all([yellow_may]))
    compact(reopened_warehouse.bronze(YELLOW))

    group_keys = ["color", "pickup_date"]
    note_columns = {**detail_columns(*group_keys), "revision_note": "string"}
    return _full_outer_join_aggregates(
        group_keys,
        silver.read(reopened_warehouse)
        .groupBy(*group_keys)
        .agg(count("*").alias("silver_trips")),
        gold.read(reopened_warehouse)
        .groupBy(*group_keys)
        .agg(F.sum("quantity").alias("gold_trips")),
        to_common(reopened_warehouse.bronze(YELLOW).read(), YELLOW, note_columns)
        .groupBy(*group_keys)
        .agg(*_revision_note_aggregates()),
    ).fillna(0)


def archive_old_trips(spark: SparkSession, source_folder: str) -> DataFrame:
    """Archive trips before 15 March, load May, archive again, and count trips per hour and layer."""
    warehouse = Warehouse.temporary(spark)
    cutoff = date(2023, 3, 15)
    refresh(warehouse, source_folder, JANUARY, APRIL)
    archive_before(warehouse, cutoff)
    may_dfs = SourceFolder(spark, source_folder).read_all(
        monthly_batches(FLEETS, MAY, MAY)
    )
    changes.apply_deliveries(warehouse, may_dfs)
    archive_before(warehouse, cutoff)

    layer_dfs = {
        "archived_trips": union_all(
            to_common(warehouse.archive(feed).read(), feed) for feed in FLEETS
        ),
        "bronze_trips": bronze.read_trips(warehouse),
        "silver_trips": silver.read(warehouse),
    }
    count_dfs = [
        hourly_rollup(trips_df).select(*GOLD_KEY, col("quantity").alias(name))
        for name, trips_df in layer_dfs.items()
    ]
    return _full_outer_join_aggregates(
        GOLD_KEY, *count_dfs, gold.read(warehouse)
    ).fillna(0, list(layer_dfs))


def _revision_note_aggregates() -> list[Column]:
    return [
        count("revision_note").alias("noted_trips"),
        coalesce(F.sum(length("revision_note")), lit(0)).alias("note_characters"),
    ]


def _full_outer_join_aggregates(
    join_keys: Sequence[str], *aggregate_dfs: DataFrame
) -> DataFrame:
    """Combine aggregates with the equivalent of a null-safe full outer join on ``join_keys``."""
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), aggregate_dfs
    )
    measures = [
        F.max(name).alias(name) for name in union_df.columns if name not in join_keys
    ]
    return union_df.groupBy(*join_keys).agg(*measures)


def _land_and_load(
    spark: SparkSession, source_folder: str, feed: Feed, first: date
) -> DataFrame:
    warehouse = Warehouse.temporary(spark, [feed])
    landing.land_months(warehouse, source_folder, first, MAY)
    bronze.load_months(warehouse, first, MAY)
    return warehouse.bronze(feed).read().drop(LOADED_AT)
