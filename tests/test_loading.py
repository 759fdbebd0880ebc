"""Tests for landing source files and for loading, reloading and deleting bronze batches."""

from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest

from farehouse import YELLOW, Batch, presets
from farehouse.plans import bronze, changes, landing, quarantine, queries
from farehouse.schemas import BATCH, LOADED_AT
from farehouse.sources.origins import MissingColumnsError
from tests.building import (
    GREEN_JANUARY,
    YELLOW_FEBRUARY,
    YELLOW_JANUARY,
    list_data_files,
    open_warehouse,
    make_trip,
)
from tests.comparing import assert_same_rows, collect_sorted_rows

SPARK_TYPES = {"int32": "int", "int64": "bigint", "timestamp[us]": "timestamp_ntz"}


@pytest.fixture
def table(warehouse, inbox):
    """Return the yellow bronze table loaded with two batches whose pickup dates overlap."""
    january_trips = [
        make_trip("2023-01-15"),
        make_trip("2023-01-16"),
        make_trip("2023-02-01"),
        make_trip(None),
    ]
    february_trips = [
        make_trip("2023-02-01", total_amount=20.0),
        make_trip("2023-01-16", total_amount=30.0),
    ]
    files = inbox.deliver(YELLOW_JANUARY, january_trips) | inbox.deliver(
        YELLOW_FEBRUARY, february_trips
    )
    bronze.load(warehouse, files)
    return warehouse.bronze(YELLOW)


@pytest.mark.parametrize("files", ["sample", "awkward"])
def test_landing_preserves_source_schema_and_rows(request, spark, files):
    source_dir = request.getfixturevalue(files)
    expected = []
    for batch in presets.BATCHES:
        arrow_table = pq.read_table(f"{source_dir}/{batch.name}.parquet")
        for ordinal, column in enumerate(arrow_table.schema, start=1):
            spark_type = SPARK_TYPES.get(str(column.type), str(column.type))
            null_count = arrow_table[column.name].null_count
            expected.append(
                (
                    batch.name,
                    column.name,
                    ordinal,
                    spark_type,
                    len(arrow_table),
                    null_count,
                )
            )
    assert_same_rows(queries.land_monthly_files(spark, source_dir), expected)


def test_landing_rerun_overwrites_rows_and_schema(warehouse, inbox):
    landing.land(warehouse, inbox.deliver(YELLOW_JANUARY, [make_trip(), make_trip()]))
    options = {"correction": True, "types": {"note": "string"}}
    corrected_files = inbox.deliver(YELLOW_JANUARY, [make_trip(note="new")], **options)
    reopened = open_warehouse(warehouse.spark, warehouse.location)
    for _ in range(2):
        landing.land(reopened, corrected_files)
        assert collect_sorted_rows(
            landing.open_table(reopened, YELLOW_JANUARY.name), "note"
        ) == [("new",)]


def test_missing_file_fails_landing_before_any_write(warehouse, inbox):
    inbox.write(GREEN_JANUARY, [make_trip()])
    with pytest.raises(FileNotFoundError, match="yellow_tripdata_2023_01"):
        landing.land_months(warehouse, inbox.path, "2023-01", "2023-01")
    with pytest.raises(FileNotFoundError, match="has not been landed"):
        landing.open_table(warehouse, GREEN_JANUARY.name)


def test_landing_table_without_success_marker_is_not_loaded(warehouse, inbox, tmp_path):
    landing.land(warehouse, inbox.deliver(YELLOW_JANUARY, [make_trip()]))
    (tmp_path / "warehouse" / "transient" / YELLOW_JANUARY.name / "_SUCCESS").unlink()
    assert landing.list_landed_batch_names(warehouse) == []
    with pytest.raises(FileNotFoundError, match="has not been landed"):
        landing.read_landed(warehouse, [YELLOW_JANUARY])


def test_reload_replaces_only_rows_from_same_batch(warehouse, inbox, table):
    february_rows = collect_sorted_rows(table.read([YELLOW_FEBRUARY.name]))
    loaded_at = table.read([YELLOW_JANUARY.name]).first()[LOADED_AT]
    corrected_files = inbox.deliver(
        YELLOW_JANUARY, [make_trip("2023-01-15")] * 2, correction=True
    )
    for _ in range(2):
        bronze.load(warehouse, corrected_files)
        january_df = table.read([YELLOW_JANUARY.name])
        assert (
            collect_sorted_rows(january_df, "tpep_pickup_date")
            == [(date(2023, 1, 15),)] * 2
        )
        assert january_df.first()[LOADED_AT] > loaded_at
        assert collect_sorted_rows(table.read([YELLOW_FEBRUARY.name])) == february_rows


def test_correction_without_accepted_trips_empties_batch(warehouse, inbox, table):
    bronze.load(
        warehouse, inbox.deliver(YELLOW_JANUARY, [make_trip(extra=-1)], correction=True)
    )
    assert collect_sorted_rows(table.read(), BATCH) == [(YELLOW_FEBRUARY.name,)] * 2


def test_missing_column_in_any_file_fails_load_before_any_write(
    warehouse, inbox, table
):
    files_before = list_data_files(table)
    valid_files = inbox.deliver(YELLOW_JANUARY, [make_trip()], correction=True)
    invalid_files = inbox.deliver(
        YELLOW_FEBRUARY, [make_trip()], correction=True, types={"extra": None}
    )
    with pytest.raises(MissingColumnsError):
        bronze.load(warehouse, valid_files | invalid_files)
    assert list_data_files(table) == files_before


def test_invalid_correction_does_not_overwrite_landing_table(warehouse, inbox):
    landing.land(warehouse, inbox.deliver(YELLOW_JANUARY, [make_trip(), make_trip()]))
    invalid_files = inbox.deliver(
        YELLOW_JANUARY, [make_trip()], correction=True, types={"extra": None}
    )
    with pytest.raises(MissingColumnsError):
        changes.reload_bronze(warehouse, invalid_files)
    assert landing.open_table(warehouse, YELLOW_JANUARY.name).count() == 2


def test_reversed_month_range_loads_nothing(warehouse, table):
    files_before = list_data_files(table)
    bronze.load_months(warehouse, "2023-02", "2023-01")
    assert list_data_files(table) == files_before


def test_delete_batch_preserves_same_month_trips_from_other_batches(warehouse, table):
    february_rows = collect_sorted_rows(table.read([YELLOW_FEBRUARY.name]))
    bronze.delete_batch(warehouse, YELLOW_JANUARY)
    assert collect_sorted_rows(table.read()) == february_rows


def test_added_column_reads_as_null_in_batches_not_reloaded(warehouse, inbox, table):
    january_files = {
        path for path in list_data_files(table) if YELLOW_JANUARY.name in path
    }
    batch = Batch(YELLOW.with_column("note", "string"), YELLOW_FEBRUARY.month)
    bronze.load(
        warehouse, inbox.deliver(batch, [make_trip(note=" late\n")], correction=True)
    )
    assert collect_sorted_rows(warehouse.spark.table(table.name), "note") == [
        (None,)
    ] * 4 + [(" late\n",)]
    assert january_files < list_data_files(table)


def test_every_row_is_either_accepted_or_quarantined(spark, inbox, tmp_path):
    feed = replace(YELLOW, quarantine=True)
    batch = Batch(feed, YELLOW_JANUARY.month)
    warehouse = open_warehouse(spark, tmp_path / "warehouse", [feed])

    bronze.load(
        warehouse,
        inbox.deliver(
            batch, [make_trip(), make_trip(extra=-1), make_trip(mta_tax=None)]
        ),
    )
    assert warehouse.bronze(feed).read().count() == 1
    reasons = collect_sorted_rows(
        quarantine.read(warehouse), *quarantine.REASON_COLUMNS
    )
    assert reasons == [("", "mta_tax"), ("extra", "")]

    bronze.load(
        warehouse, inbox.deliver(batch, [make_trip(tip_amount=-1)], correction=True)
    )
    assert collect_sorted_rows(quarantine.read(warehouse), "negative_columns") == [
        ("tip_amount",)
    ]

    bronze.delete_batch(warehouse, batch)
    assert quarantine.read(warehouse).isEmpty()
