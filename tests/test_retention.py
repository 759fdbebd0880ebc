"""Tests for archiving trips older than the retention cutoff."""

from datetime import date

import pytest

from farehouse import YELLOW, presets, refresh
from farehouse.plans import bronze, changes, gold, silver
from farehouse.plans.retention import archive_before
from farehouse.schemas import LOAD_ID
from farehouse.streaming import jobs
from tests.building import YELLOW_FEBRUARY, YELLOW_JANUARY, open_warehouse, make_trip
from tests.comparing import assert_matches_full_rebuild, collect_sorted_rows

CUTOFF = date(2023, 1, 15)
JANUARY_TRIPS = [
    make_trip("2023-01-14 23:59"),
    make_trip("2023-01-14 23:59"),
    make_trip("2023-01-15"),
    make_trip(None),
]


@pytest.fixture
def loaded(spark, inbox, tmp_path):
    warehouse = open_warehouse(spark, tmp_path / "warehouse", [YELLOW])
    changes.apply_deliveries(warehouse, inbox.deliver(YELLOW_JANUARY, JANUARY_TRIPS))
    return warehouse


def counts(warehouse):
    tables = (warehouse.archive(YELLOW), warehouse.bronze(YELLOW), warehouse.silver())
    gold_trip_count = sum(
        quantity
        for (quantity,) in collect_sorted_rows(gold.read(warehouse), "quantity")
    )
    return [*[table.read().count() for table in tables], gold_trip_count]


def test_archive_is_idempotent_and_lossless_and_reload_restores_trips(loaded, inbox):
    original_rows = collect_sorted_rows(loaded.bronze(YELLOW).read())
    silver.overwrite_details(loaded, bronze.read_trips(loaded))
    for _ in range(2):
        archive_before(loaded, CUTOFF)
    assert silver.open_details_table(loaded).read().count() == 2
    assert counts(loaded) == [2, 2, 2, 4]
    combined_df = (
        loaded.bronze(YELLOW)
        .read()
        .unionByName(loaded.archive(YELLOW).read().drop(LOAD_ID))
    )
    assert collect_sorted_rows(combined_df) == original_rows

    refresh(loaded, inbox.path, "2023-01", "2023-01")
    assert_matches_full_rebuild(loaded, trips=4)


def test_interrupted_archive_recovers_without_data_loss_or_duplicates(loaded, inbox):
    table = loaded.bronze(YELLOW)

    def fail_after_partial_drop(_partitions):
        table.overwrite_partitions(
            table.read().filter("tpep_pickup_date = '2023-01-14'").limit(1)
        )
        raise InterruptedError

    table.drop = fail_after_partial_drop
    with pytest.raises(InterruptedError):
        archive_before(loaded, CUTOFF)
    restarted = open_warehouse(loaded.spark, loaded.location, [YELLOW])
    archive_before(restarted, CUTOFF)
    inbox.write(YELLOW_FEBRUARY, [make_trip("2023-01-14")])
    refresh(restarted, inbox.path, "2023-02", "2023-02")
    assert counts(restarted) == [2, 3, 3, 5]


def test_late_part_for_archived_date_is_appended_to_archive(warehouse, inbox):
    for part in range(2):
        inbox.write(YELLOW_JANUARY, [make_trip("2023-01-14")], part=part)
        jobs.ingest_bronze(warehouse, inbox.arrived([YELLOW_JANUARY]))
        assert bronze.read_history(warehouse).count() == part + 1
        archive_before(warehouse, CUTOFF)
    assert counts(warehouse)[:2] == [2, 0]


def test_archive_preserves_silver_only_trips(loaded, inbox):
    silver.append(
        loaded, inbox.accepted([make_trip("2023-01-14")], presets.APP_RIDES_MAY)
    )
    archive_before(loaded, CUTOFF)
    assert collect_sorted_rows(silver.read(loaded), "color") == [
        ("fhvhv",),
        ("yellow",),
        ("yellow",),
    ]
