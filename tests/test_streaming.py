"""Tests for streaming jobs with multi-part deliveries, crash recovery and corrections."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import count, window

from farehouse import YELLOW, refresh
from farehouse.operators.conform import accepted_trips
from farehouse.operators.frames import distinct_except
from farehouse.operators.rollup import hourly_rollup
from farehouse.plans import bronze, changes, gold
from farehouse.quality.time_order import violations
from farehouse.schemas import LOADED_AT, TRIP_IDENTITY
from farehouse.streaming import jobs, streams
from tests.building import (
    GREEN_JANUARY,
    YELLOW_FEBRUARY,
    YELLOW_JANUARY,
    open_warehouse,
    make_trip,
)
from tests.comparing import assert_same_rows, collect_sorted_rows

BATCHES = [YELLOW_JANUARY, YELLOW_FEBRUARY]
REVERSED_TRIP = make_trip("2023-01-15 08:10", minutes=-5)


def distinct_trips(trips):
    return trips.select(*TRIP_IDENTITY, "passenger_count", "total_amount").distinct()


def zone_demand(trips):
    return (
        trips.groupBy(
            "pickup_zone", window("pickup_datetime", "60 minutes", "30 minutes")
        )
        .agg(count("*").alias("trips"), F.sum("total_amount").alias("amount"))
        .select("pickup_zone", "window.*", "trips", "amount")
    )


# Maps each streaming job to the batch transformation its output must match.
JOBS = {
    jobs.ingest_bronze: lambda trips: trips,
    jobs.maintain_gold: hourly_rollup,
    jobs.maintain_bronze_and_gold: hourly_rollup,
    jobs.raise_time_order_alerts: violations,
    jobs.append_distinct_trips: distinct_trips,
    jobs.track_zone_demand: zone_demand,
}


def catch_up_and_compare(job, warehouse, inbox):
    """Run a job on a reopened warehouse and assert it matches a batch run on the latest files."""
    deliveries = inbox.arrived(BATCHES, corrections=True)
    actual_df = job(
        open_warehouse(warehouse.spark, warehouse.location), deliveries
    ).drop(LOADED_AT)
    trips = accepted_trips(
        {delivery.batch: inbox.read(delivery) for delivery in deliveries}
    )
    expected_df = JOBS[job](trips)
    if job is jobs.raise_time_order_alerts:
        expected_df = expected_df.select(*actual_df.columns)
    assert_same_rows(actual_df, expected_df)


def crash_before_commit(job, warehouse, inbox, monkeypatch):
    """Run a job and make it fail after writing a micro-batch but before committing it."""

    def failing_consume(warehouse, name, deliveries, transform, sink):
        def write_then_fail(micro_batch):
            sink(micro_batch)
            raise InterruptedError

        streams.consume(warehouse, name, deliveries, transform, write_then_fail)

    with monkeypatch.context() as patch:
        patch.setattr(jobs, "consume", failing_consume)
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            job(
                open_warehouse(warehouse.spark, warehouse.location),
                inbox.arrived(BATCHES),
            )


@pytest.mark.parametrize("job", JOBS)
def test_micro_batch_replay_is_idempotent(job, warehouse, inbox, monkeypatch):
    inbox.write(
        YELLOW_JANUARY,
        [REVERSED_TRIP, make_trip("2038-01-01"), make_trip(None)],
        part=0,
    )
    crash_before_commit(job, warehouse, inbox, monkeypatch)
    catch_up_and_compare(job, warehouse, inbox)

    inbox.write(
        YELLOW_JANUARY, [REVERSED_TRIP, REVERSED_TRIP, make_trip("2023-01-02")], part=1
    )
    crash_before_commit(job, warehouse, inbox, monkeypatch)
    late_trips = [
        REVERSED_TRIP,
        make_trip(None),
        make_trip("2001-01-01"),
        make_trip(extra=-1),
    ]
    inbox.write(YELLOW_FEBRUARY, late_trips, types={"passenger_count": "bigint"})
    catch_up_and_compare(job, warehouse, inbox)


def test_partially_written_micro_batch_is_completed_on_restart(
    warehouse, inbox, monkeypatch
):
    inbox.write(YELLOW_JANUARY, [make_trip("2023-01-01")], part=0)
    jobs.ingest_bronze(warehouse, inbox.arrived(BATCHES))
    inbox.write(
        YELLOW_JANUARY, [make_trip("2023-01-01"), make_trip("2023-01-02")] * 2, part=1
    )
    crash_before_commit(jobs.ingest_bronze, warehouse, inbox, monkeypatch)

    table = open_warehouse(warehouse.spark, warehouse.location).bronze(YELLOW)
    table.overwrite(table.read().filter("tpep_pickup_date = '2023-01-01'"))
    assert table.read().count() == 3
    catch_up_and_compare(jobs.ingest_bronze, warehouse, inbox)


@pytest.mark.parametrize(
    "job", [job for job in JOBS if job is not jobs.append_distinct_trips]
)
def test_multi_part_correction_replaces_entire_batch(
    job, warehouse, inbox, monkeypatch
):
    monkeypatch.setattr(streams, "MICRO_BATCH_BYTES", 1)
    for part, day in enumerate(["2023-01-01", "2023-01-02", "2023-02-01"]):
        inbox.write(YELLOW_JANUARY, [make_trip(day, minutes=-1)], part=part)
    inbox.write(YELLOW_FEBRUARY, [make_trip("2023-02-01", minutes=-1)])
    job(warehouse, inbox.arrived(BATCHES))

    for part, day in enumerate(["2023-01-02", "2023-01-03"]):
        inbox.write(
            YELLOW_JANUARY,
            [make_trip(day, -2, total_amount=3.0)],
            part=part,
            correction=True,
        )
    catch_up_and_compare(job, warehouse, inbox)


def test_second_correction_replaces_first(warehouse, inbox):
    for trips in (
        [make_trip(total_amount=2.0)],
        [make_trip(total_amount=3.0), make_trip("2023-01-20")],
    ):
        inbox.write(YELLOW_JANUARY, trips, correction=True)
        catch_up_and_compare(jobs.maintain_bronze_and_gold, warehouse, inbox)


def test_refresh_preserves_stream_only_gold_aggregates(warehouse, inbox):
    inbox.write(YELLOW_FEBRUARY, [make_trip("2023-02-10", total_amount=2.0)])
    jobs.maintain_gold(warehouse, inbox.arrived(BATCHES))
    inbox.write(YELLOW_JANUARY, [make_trip(total_amount=1.0)])
    inbox.write(GREEN_JANUARY, [])
    refresh(warehouse, inbox.path, "2023-01", "2023-01")
    assert collect_sorted_rows(gold.read(warehouse), "total_amount") == [(1.0,), (2.0,)]

    changes.withdraw_batch(warehouse, YELLOW_FEBRUARY)
    gold_df = jobs.maintain_gold(warehouse, inbox.arrived(BATCHES))
    assert collect_sorted_rows(gold_df, "total_amount") == [(1.0,)]


def test_stream_does_not_duplicate_parts_loaded_by_batch_job(warehouse, inbox):
    inbox.write(YELLOW_JANUARY, [make_trip()], part=0)
    jobs.maintain_bronze_and_gold(warehouse, inbox.arrived(BATCHES))
    inbox.write(YELLOW_JANUARY, [make_trip("2023-01-20")], part=1)
    changes.apply_deliveries(warehouse, inbox.read_all([YELLOW_JANUARY]))
    catch_up_and_compare(jobs.maintain_bronze_and_gold, warehouse, inbox)


def test_deduplication_does_not_compare_micro_batch_with_entire_month(
    warehouse, inbox, monkeypatch
):
    compared_row_counts = []

    def distinct_except_spy(df, existing_df):
        compared_row_counts.append(existing_df.count())
        return distinct_except(df, existing_df)

    monkeypatch.setattr(streams, "MICRO_BATCH_BYTES", 1)
    monkeypatch.setattr(jobs, "distinct_except", distinct_except_spy)
    for day in range(1, 7):
        daily_trips = [
            make_trip(f"2023-01-0{day}", minutes=duration) for duration in range(300)
        ]
        inbox.write(YELLOW_JANUARY, [*daily_trips, make_trip("2023-01-01")], part=day)
    assert jobs.append_distinct_trips(warehouse, inbox.arrived(BATCHES)).count() == 1800
    assert len(compared_row_counts) == 6 and max(compared_row_counts) == 1


def test_original_arriving_after_correction_is_skipped(warehouse, inbox):
    inbox.write(YELLOW_JANUARY, [make_trip(total_amount=2.0)], correction=True)
    inbox.write(YELLOW_JANUARY, [make_trip(total_amount=1.0)])
    for delivery in (inbox.correction(YELLOW_JANUARY), inbox.original(YELLOW_JANUARY)):
        jobs.ingest_bronze(warehouse, [delivery])
    assert collect_sorted_rows(bronze.read_trips(warehouse), "total_amount") == [(2.0,)]


def test_stream_rejects_multiple_deliveries_of_same_batch(warehouse, inbox):
    deliveries = [inbox.original(YELLOW_JANUARY), inbox.correction(YELLOW_JANUARY)]
    with pytest.raises(ValueError, match="latest delivery"):
        jobs.ingest_bronze(warehouse, deliveries)


def test_half_hour_pickup_falls_in_two_wall_clock_sliding_windows(warehouse, inbox):
    inbox.write(
        YELLOW_JANUARY,
        [make_trip("2023-03-12 02:30"), make_trip(pickup_zone=None), make_trip(None)],
    )
    demand_df = jobs.track_zone_demand(warehouse, inbox.arrived(BATCHES))
    assert collect_sorted_rows(demand_df, "window_start", "window_end", "trips") == [
        (datetime(2023, 3, 12, 2, 0), datetime(2023, 3, 12, 3, 0), 1),
        (datetime(2023, 3, 12, 2, 30), datetime(2023, 3, 12, 3, 30), 1),
    ]
