"""Tests for upserting batches into the deduplicated latest trips table."""

import math

import pytest

from farehouse.plans import bronze, changes, latest_trips, silver
from farehouse.schemas import BATCH
from tests.building import (
    GREEN_JANUARY,
    YELLOW_FEBRUARY,
    YELLOW_JANUARY,
    list_data_files,
    make_trip,
)
from tests.comparing import assert_same_rows, collect_sorted_rows

# vendor_id distinguishes the trips in this test data.
FILES = {
    YELLOW_JANUARY: [
        make_trip("2023-01-15", vendor_id=1, total_amount=50.0),
        make_trip("2023-01-15", vendor_id=2, total_amount=10.0, passenger_count=1),
        make_trip("2023-01-15", vendor_id=2, total_amount=10.0, passenger_count=3),
        make_trip("2023-01-15", vendor_id=2, total_amount=9.0, passenger_count=6),
        make_trip("2023-02-01", vendor_id=3, total_amount=50.0),
        make_trip(None, vendor_id=None, total_amount=50.0),
    ],
    YELLOW_FEBRUARY: [
        make_trip("2023-01-15", vendor_id=1, total_amount=5.0),
        make_trip("2023-01-15", vendor_id=2, total_amount=-10.0),
        make_trip("2023-02-01", vendor_id=3, total_amount=math.nan),
        make_trip("2023-02-01", vendor_id=3, total_amount=math.inf),
        make_trip(None, vendor_id=None, total_amount=6.0),
    ],
    GREEN_JANUARY: [make_trip("2023-01-15", vendor_id=1, total_amount=7.0)],
}


@pytest.mark.parametrize(
    "order",
    [
        [GREEN_JANUARY, YELLOW_JANUARY, YELLOW_FEBRUARY, YELLOW_JANUARY],
        [YELLOW_FEBRUARY, YELLOW_JANUARY, GREEN_JANUARY],
    ],
    ids=["replayed", "newest first"],
)
def test_upsert_keeps_latest_record_regardless_of_batch_order(warehouse, inbox, order):
    for batch in order:
        latest_trips.upsert(warehouse, batch, inbox.accepted(FILES[batch], batch))
    assert_same_rows(
        latest_trips.read(warehouse).select(
            BATCH, "vendor_id", "total_amount", "passenger_count"
        ),
        [
            (GREEN_JANUARY.name, 1, 7.0, 1.0),
            (YELLOW_JANUARY.name, 2, 10.0, 3.0),
            (YELLOW_FEBRUARY.name, 1, 5.0, 1.0),
            (YELLOW_FEBRUARY.name, 3, math.nan, 1.0),
            (YELLOW_FEBRUARY.name, None, 6.0, 1.0),
        ],
    )


def test_upsert_rewrites_only_partitions_with_superseded_rows(warehouse, inbox):
    january_trips = [
        make_trip(f"2023-01-{day}", vendor_id=vendor)
        for day in (14, 15, 16)
        for vendor in (1, 2)
    ]
    latest_trips.upsert(warehouse, YELLOW_JANUARY, inbox.accepted(january_trips))
    files_before = list_data_files(latest_trips.open_table(warehouse))

    late_trips = [
        make_trip("2023-01-15", total_amount=5.0),
        make_trip("2023-01-16", vendor_id=6),
    ]
    latest_trips.upsert(
        warehouse, YELLOW_FEBRUARY, inbox.accepted(late_trips, YELLOW_FEBRUARY)
    )
    removed_files = files_before - list_data_files(latest_trips.open_table(warehouse))
    assert removed_files == {path for path in files_before if "2023-01-15" in path}
    assert (
        collect_sorted_rows(latest_trips.read(warehouse), "total_amount")
        == [(5.0,)] + [(10.0,)] * 6
    )


def test_corrections_and_withdrawals_propagate_to_details_and_latest_trips(
    warehouse, inbox
):
    def check_details_and_collect_amounts():
        assert_same_rows(
            silver.open_details_table(warehouse).read(), bronze.read_trips(warehouse)
        )
        return collect_sorted_rows(
            latest_trips.read(warehouse), "vendor_id", "total_amount"
        )

    january_trips = [
        make_trip(vendor_id=vendor, total_amount=50.0) for vendor in (1, 2, 3)
    ]
    files = inbox.deliver(YELLOW_JANUARY, january_trips)
    files |= inbox.deliver(YELLOW_FEBRUARY, [make_trip(vendor_id=1, total_amount=7.0)])
    changes.apply_deliveries(warehouse, files)
    silver.overwrite_details(warehouse, bronze.read_trips(warehouse))
    for batch in files:
        latest_trips.upsert(warehouse, batch, bronze.read_batches(warehouse, [batch]))

    corrected_trips = [
        make_trip(vendor_id=vendor, total_amount=20.0) for vendor in (1, 2)
    ]
    changes.apply_deliveries(
        warehouse, inbox.deliver(YELLOW_JANUARY, corrected_trips, correction=True)
    )
    assert check_details_and_collect_amounts() == [(1, 7.0), (2, 20.0)]
    changes.withdraw_batch(warehouse, YELLOW_FEBRUARY)
    assert check_details_and_collect_amounts() == [(1, 20.0), (2, 20.0)]
