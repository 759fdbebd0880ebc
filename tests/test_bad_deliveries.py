"""Tests that an invalid file never overwrites a loaded month. The file corruption is synthetic."""

import pytest

from farehouse import refresh
from farehouse.plans import changes
from farehouse.quality.reconciliation import reconcile
from farehouse.sources.origins import BadDeliveryError, UncastableValueError
from farehouse.streaming import jobs
from tests.building import GREEN_JANUARY, YELLOW_JANUARY, make_trip
from tests.comparing import assert_matches_full_rebuild, collect_sorted_rows

BATCHES = [GREEN_JANUARY, YELLOW_JANUARY]


def test_invalid_deliveries_report_fault_type_and_leave_layers_unchanged(
    warehouse, inbox
):
    def write_correction(trips, **options):
        return inbox.write(YELLOW_JANUARY, trips, correction=True, **options)

    def assert_rejected(fault, message):
        with pytest.raises(
            BadDeliveryError, match=f"yellow_resent_2023_01 {message}"
        ) as exc_info:
            refresh(warehouse, inbox.path, "2023-01", "2023-01", corrections=True)
        assert exc_info.value.fault == fault

    for batch in BATCHES:
        inbox.write(batch, [make_trip(), make_trip()])
    refresh(warehouse, inbox.path, "2023-01", "2023-01")
    baseline_rows = collect_sorted_rows(reconcile(warehouse, BATCHES))
    inbox.write(GREEN_JANUARY, [make_trip()], correction=True)

    file = write_correction([make_trip()])
    content = file.read_bytes()
    file.write_bytes(content[:4] + b"\xff" * 400 + content[404:])
    assert_rejected("unreadable", "can't be read")
    file.write_bytes(content[:100])
    assert_rejected("unreadable", "can't be read")
    write_correction([make_trip()], types={"total_amount": None})
    assert_rejected("missing_column", "lacks the columns total_amount")
    write_correction(
        [make_trip(total_amount="9.5"), make_trip(total_amount="10,50")],
        types={"total_amount": "string"},
    )
    assert_rejected("uncastable", "has a total_amount that is no double: 10,50")
    write_correction(
        [make_trip(pickup_datetime="noon")], types={"tpep_pickup_datetime": "string"}
    )
    assert_rejected("uncastable", "has a tpep_pickup_datetime")
    assert collect_sorted_rows(reconcile(warehouse, BATCHES)) == baseline_rows

    write_correction([make_trip(total_amount="9.5")], types={"total_amount": "string"})
    changes.apply_deliveries(warehouse, inbox.read_all(BATCHES, corrections=True))
    assert_matches_full_rebuild(warehouse, trips=2)


def test_streaming_ingest_rejects_uncastable_correction(warehouse, inbox):
    inbox.write(YELLOW_JANUARY, [make_trip()])
    jobs.ingest_bronze(warehouse, inbox.arrived(BATCHES))
    type_overrides = {"total_amount": "string"}
    inbox.write(
        YELLOW_JANUARY,
        [make_trip(total_amount="10,50")],
        correction=True,
        types=type_overrides,
    )
    with pytest.raises(UncastableValueError):
        jobs.ingest_bronze(warehouse, inbox.arrived(BATCHES, corrections=True))
    assert collect_sorted_rows(jobs.ingest_bronze(warehouse, []), "total_amount") == [
        (10.0,)
    ]
