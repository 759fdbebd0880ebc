"""Tests for the full refresh and for incremental updates, which must produce the same tables."""

import math
from datetime import date

import pytest

from farehouse import YELLOW, Batch, Period, refresh
from farehouse.plans import bronze, changes, gold, silver
from farehouse.plans.arrivals import load_arrivals
from farehouse.plans.refresh import register_layers
from farehouse.presets import JANUARY_TO_MAY
from farehouse.quality.reconciliation import find_stale_dates
from farehouse.reports.fares import monthly_average_amount
from farehouse.sources.origins import MissingColumnsError
from tests.building import (
    GREEN_FEBRUARY,
    GREEN_JANUARY,
    YELLOW_FEBRUARY,
    YELLOW_JANUARY,
    list_data_files,
    open_warehouse,
    make_trip,
)
from tests.comparing import (
    assert_matches_full_rebuild,
    physical_plan,
    collect_sorted_rows,
)

FILES = {
    YELLOW_JANUARY: [
        make_trip("2023-01-15"),
        make_trip("2023-01-16"),
        make_trip("2023-02-01"),
        make_trip(None),
    ],
    YELLOW_FEBRUARY: [
        make_trip("2023-02-01"),
        make_trip("2023-02-10"),
        make_trip(total_amount=-1.0),
    ],
    GREEN_JANUARY: [make_trip("2023-01-15")],
    GREEN_FEBRUARY: [make_trip("2023-02-10")],
}


@pytest.fixture
def source(inbox):
    for batch, trips in FILES.items():
        inbox.write(batch, trips)
    return inbox.path


@pytest.fixture
def refreshed(warehouse, source):
    refresh(warehouse, source, "2023-01", "2023-02")
    return warehouse


def stop(*_args):
    raise InterruptedError


def update(warehouse, source):
    return [
        delivery.name
        for delivery in load_arrivals(warehouse, source, "2023-01", "2023-12")
    ]


def correct_january(warehouse, inbox, trips):
    files = inbox.deliver(YELLOW_JANUARY, trips, correction=True)
    return changes.apply_deliveries(warehouse, files).filter("merge_action != 'keep'")


def test_partial_refresh_preserves_other_months_without_duplicates(refreshed, source):
    refresh(refreshed, source, "2023-02", "2023-02")
    assert_matches_full_rebuild(refreshed, trips=8)


def test_new_session_can_query_every_layer_by_name(spark, refreshed):
    reopened = open_warehouse(spark, refreshed.location, read_only=True)
    register_layers(reopened)
    expected_counts = {
        "transient.yellow_tripdata_2023_02": 3,
        "bronze.yellow_tripdata": 6,
        "bronze.green_tripdata": 2,
        "silver.trips": 8,
        "gold.trips_by_hour": 7,
    }
    for table_name, row_count in expected_counts.items():
        assert (
            spark.sql(f"SELECT count(*) FROM {reopened.name}_{table_name}").first()[0]
            == row_count
        )


def test_sql_on_gold_table_matches_monthly_report(spark, refreshed):
    sql_df = spark.sql(
        f"""SELECT year(pickup_month), month(pickup_month), sum(total_amount) / sum(quantity)
        FROM {refreshed.name}_gold.trips_by_hour
        WHERE color = 'yellow' AND pickup_month IS NOT NULL GROUP BY pickup_month"""
    )
    report_df = monthly_average_amount(gold.read(refreshed), JANUARY_TO_MAY, "yellow")
    assert (
        collect_sorted_rows(report_df)
        == collect_sorted_rows(sql_df)
        == [(2023, 1, 10.0), (2023, 2, 10.0)]
    )


def test_missing_column_fails_refresh_before_any_write(
    warehouse, inbox, source, tmp_path
):
    inbox.write(YELLOW_FEBRUARY, [make_trip()], types={"tip_amount": None})
    with pytest.raises(MissingColumnsError):
        refresh(warehouse, source, "2023-01", "2023-02")
    assert not list((tmp_path / "warehouse").rglob("*.parquet"))


def test_restarted_run_skips_completed_steps(warehouse, source, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(gold, "rebuild", stop)
        refresh(warehouse, source, "2023-01", "2023-02", run_id="nightly")
    files_before = list_data_files(warehouse.bronze(YELLOW)) | list_data_files(
        warehouse.silver()
    )

    restarted = open_warehouse(warehouse.spark, warehouse.location)
    refresh(restarted, source, "2023-01", "2023-02", run_id="nightly")
    assert (
        list_data_files(restarted.bronze(YELLOW)) | list_data_files(restarted.silver())
        == files_before
    )
    assert_matches_full_rebuild(restarted, trips=8)


def test_correction_rewrites_only_affected_partitions(refreshed, inbox):
    unaffected_files = {
        path for path in list_data_files(refreshed.silver()) if "2023-02-10" in path
    }
    trips = [
        make_trip("2023-01-15", total_amount=99.0),
        make_trip("2023-01-20"),
        make_trip("2023-02-01"),
    ]

    assert collect_sorted_rows(
        correct_january(refreshed, inbox, trips), "pickup_date", "merge_action"
    ) == [
        (None, "delete"),
        (date(2023, 1, 15), "update"),
        (date(2023, 1, 16), "delete"),
        (date(2023, 1, 20), "insert"),
    ]
    assert_matches_full_rebuild(refreshed, trips=7)
    assert refreshed.silver().keys() == {
        "2023-01-15",
        "2023-01-20",
        "2023-02-01",
        "2023-02-10",
    }
    assert unaffected_files and unaffected_files < list_data_files(refreshed.silver())

    gold_files = list_data_files(refreshed.gold())
    assert correct_january(refreshed, inbox, trips).isEmpty()
    assert list_data_files(refreshed.gold()) == gold_files


def test_correction_removes_nan_from_gold_aggregate(refreshed, inbox):
    correct_january(refreshed, inbox, [make_trip("2023-02-01", total_amount=math.nan)])
    changed_df = correct_january(
        refreshed, inbox, [make_trip("2023-02-01", total_amount=5.0)]
    )
    assert collect_sorted_rows(
        changed_df, "merge_action", "quantity", "total_amount"
    ) == [("update", 2, 15.0)]


def test_new_month_is_appended_and_late_arriving_trips_update_aggregates(
    refreshed, inbox
):
    march_batch = Batch(YELLOW, date(2023, 3, 1))
    files = inbox.deliver(
        march_batch, [make_trip("2023-03-05"), make_trip("2023-02-10")]
    )
    silver_files = list_data_files(refreshed.silver())
    january_gold_files = {
        path for path in list_data_files(refreshed.gold()) if "2023-01-01" in path
    }

    changes.apply_deliveries(refreshed, files)
    assert silver_files < list_data_files(refreshed.silver())
    assert january_gold_files and january_gold_files < list_data_files(refreshed.gold())

    changes.apply_deliveries(refreshed, files)
    assert_matches_full_rebuild(refreshed, trips=10)


def test_withdrawn_batch_is_removed_from_all_layers_downstream_of_landing(refreshed):
    changes.withdraw_batch(refreshed, YELLOW_JANUARY)
    assert_matches_full_rebuild(refreshed, trips=4)


def test_rerun_restores_silver_partition_lost_in_interrupted_write(refreshed):
    refreshed.silver().delete(["2023-01-15"])
    silver.sync_batches(refreshed, [GREEN_JANUARY])
    assert_matches_full_rebuild(refreshed, trips=8)


def test_find_stale_dates_reports_first_stale_layer(refreshed, inbox):
    def collect_stale_dates():
        return collect_sorted_rows(
            find_stale_dates(refreshed), "color", "pickup_date", "stale_layer"
        )

    corrected_trips = [make_trip("2023-01-15", total_amount=11.0)]
    bronze.load(
        refreshed, inbox.deliver(GREEN_JANUARY, corrected_trips, correction=True)
    )
    assert collect_stale_dates() == [("green", date(2023, 1, 15), "silver")]
    silver.rebuild(refreshed)
    assert collect_stale_dates() == [("green", date(2023, 1, 15), "gold")]
    gold.rebuild(refreshed)
    assert collect_stale_dates() == []


def test_date_range_query_prunes_partitions(refreshed):
    trips_df = silver.read_trips_in_period(
        refreshed, Period(date(2023, 1, 16), date(2023, 2, 1))
    )
    assert [day.day for (day,) in collect_sorted_rows(trips_df, "pickup_date")] == [
        16,
        1,
        1,
    ]
    (partition_filters,) = [
        line
        for line in physical_plan(trips_df).splitlines()
        if "PartitionFilters" in line
    ]
    assert ">= 2023-01-16" in partition_filters and "<= 2023-02-01" in partition_filters


def test_update_loads_only_new_changed_or_corrected_files(warehouse, inbox, source):
    assert len(update(warehouse, source)) == 4
    files_before = list_data_files(warehouse.silver())
    assert update(open_warehouse(warehouse.spark, warehouse.location), source) == []
    assert list_data_files(warehouse.silver()) == files_before

    changes.withdraw_batch(warehouse, GREEN_FEBRUARY)
    inbox.write(GREEN_JANUARY, [make_trip("2023-01-17"), make_trip("2023-01-18")])
    inbox.write(YELLOW_JANUARY, [make_trip("2023-01-19")], correction=True)
    assert update(warehouse, source) == [
        "green_tripdata_2023_01",
        "yellow_resent_2023_01",
    ]
    assert_matches_full_rebuild(warehouse, trips=5)


def test_interrupted_update_reprocesses_same_files_on_restart(
    warehouse, source, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(gold, "settle", stop)
        update(warehouse, source)
    restarted = open_warehouse(warehouse.spark, warehouse.location)
    assert len(update(restarted, source)) == 4
    assert_matches_full_rebuild(restarted, trips=8)


def test_update_skips_refreshed_and_withdrawn_batches(refreshed, source):
    assert update(refreshed, source) == []
    changes.withdraw_batch(refreshed, YELLOW_JANUARY)
    assert update(open_warehouse(refreshed.spark, refreshed.location), source) == []
    assert_matches_full_rebuild(refreshed, trips=4)


def test_update_reapplies_correction_overwritten_by_refresh(warehouse, inbox, source):
    inbox.write(YELLOW_JANUARY, [make_trip()], correction=True)
    update(warehouse, source)
    refresh(warehouse, source, "2023-01", "2023-01")
    assert update(warehouse, source) == ["yellow_resent_2023_01"]
    assert_matches_full_rebuild(warehouse, trips=5)


def test_reusing_completed_run_id_starts_new_run(warehouse, source):
    refresh(warehouse, source, "2023-01", "2023-01", run_id="nightly")
    warehouse.silver().clear()
    refresh(warehouse, source, "2023-01", "2023-01", run_id="nightly")
    assert_matches_full_rebuild(warehouse, trips=5)


def test_restarted_run_repeats_all_steps_when_source_file_changes(
    warehouse, inbox, source, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(gold, "rebuild", stop)
        refresh(warehouse, source, "2023-01", "2023-01", run_id="nightly")
    inbox.write(YELLOW_JANUARY, [make_trip()], correction=True)
    refresh(warehouse, source, "2023-01", "2023-01", run_id="nightly", corrections=True)
    assert_matches_full_rebuild(warehouse, trips=2)
