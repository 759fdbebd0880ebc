"""Tests for a warehouse shared by sequential jobs, each with its own configuration."""

import random
from datetime import date

import pytest

from farehouse import YELLOW, Batch, presets, refresh
from farehouse.operators.conform import accepted_trips
from farehouse.operators.rollup import hourly_rollup
from farehouse.plans import bronze, changes, gold, silver
from farehouse.plans.arrivals import load_arrivals
from farehouse.plans.retention import archive_before
from farehouse.quality.reconciliation import find_stale_dates
from farehouse.schemas import TRIP_COLUMNS
from farehouse.storage.compaction import compact
from tests.building import (
    GREEN_FEBRUARY,
    GREEN_JANUARY,
    YELLOW_FEBRUARY,
    YELLOW_JANUARY,
    open_warehouse,
    make_trip,
)
from tests.comparing import assert_same_rows, collect_sorted_rows

BATCHES = [GREEN_JANUARY, GREEN_FEBRUARY, YELLOW_JANUARY, YELLOW_FEBRUARY]


def reopen_warehouse(warehouse, feeds=(YELLOW,)):
    return open_warehouse(warehouse.spark, warehouse.location, feeds)


def test_job_with_narrower_schema_preserves_existing_columns(warehouse, inbox):
    batch_with_note = Batch(YELLOW.with_column("note", "string"), YELLOW_JANUARY.month)
    for part in range(3):
        inbox.write(batch_with_note, [make_trip(note=f"note {part}")], part=part)
    bronze.load(warehouse, inbox.read_all([batch_with_note]))

    reopened = reopen_warehouse(warehouse)
    bronze.load(reopened, inbox.deliver(YELLOW_FEBRUARY, [make_trip()]))
    assert compact(reopened.bronze(YELLOW)) == 1
    notes = collect_sorted_rows(
        reopen_warehouse(warehouse).bronze(YELLOW).read(), "note"
    )
    assert notes == [(None,), ("note 0",), ("note 1",), ("note 2",)]


def test_job_with_subset_of_feeds_preserves_other_feeds(warehouse, inbox):
    def assert_amounts(yellow_amounts):
        expected = [
            ("fhvhv", 10.0),
            ("green", 7.0),
            *[("yellow", amount) for amount in yellow_amounts],
        ]
        for layer in (silver, gold):
            assert (
                collect_sorted_rows(
                    layer.read(reopen_warehouse(warehouse)), "color", "total_amount"
                )
                == expected
            )

    inbox.write(GREEN_JANUARY, [make_trip(total_amount=7.0)])
    inbox.write(YELLOW_JANUARY, [make_trip(total_amount=1.0)])
    refresh(warehouse, inbox.path, "2023-01", "2023-01")
    silver.append(warehouse, inbox.accepted([make_trip()], presets.APP_RIDES_MAY))
    gold.rebuild(warehouse)

    corrected_files = inbox.deliver(
        YELLOW_JANUARY, [make_trip(total_amount=2.0)], correction=True
    )
    changes.apply_deliveries(reopen_warehouse(warehouse), corrected_files)
    assert_amounts([2.0])
    refresh(reopen_warehouse(warehouse), inbox.path, "2023-01", "2023-01")
    assert_amounts([1.0])
    changes.withdraw_batch(reopen_warehouse(warehouse), YELLOW_JANUARY)
    assert_amounts([])


@pytest.mark.parametrize("seed", range(2))
def test_random_job_sequence_matches_full_rebuild_from_active_files(
    warehouse, inbox, seed
):
    rng = random.Random(seed)

    def make_random_trips():
        days = [None, "2022-12-31", "2023-01-15", "2023-02-01", "2023-02-10"]
        return [
            make_trip(rng.choice(days), total_amount=rng.randint(-1, 99))
            for _ in range(4)
        ]

    for batch in BATCHES:
        inbox.write(batch, make_random_trips())
    # Track the latest file loaded for each batch and the batches withdrawn since their last load.
    loaded, withdrawn = {}, set()
    steps = ["update", "refresh", "correct", "withdraw", "archive", "compact"]
    for step in ["update", *rng.sample(steps, len(steps)), *rng.choices(steps, k=3)]:
        batch, changed = rng.choice(BATCHES), {}
        job_warehouse = reopen_warehouse(
            warehouse, warehouse.feeds if step == "update" else [batch.feed]
        )
        if step == "update":
            changed = {
                b: inbox.latest(b) for b in BATCHES if inbox.latest(b) != loaded.get(b)
            }
            assert load_arrivals(
                job_warehouse, inbox.path, "2023-01", "2023-02"
            ) == list(changed.values())
        elif step == "refresh":
            refresh(
                job_warehouse, inbox.path, batch.month, batch.month, run_id="nightly"
            )
            changed = {batch: inbox.original(batch)}
        elif step == "correct":
            changes.apply_deliveries(
                job_warehouse,
                inbox.deliver(batch, make_random_trips(), correction=True),
            )
            changed = {batch: inbox.correction(batch)}
        elif step == "withdraw":
            changes.withdraw_batch(job_warehouse, batch)
            withdrawn.add(batch)
        elif step == "archive":
            archive_before(job_warehouse, date(2023, 2, 1))
        else:
            compact(job_warehouse.silver())
        loaded, withdrawn = loaded | changed, withdrawn - set(changed)

    expected_df = accepted_trips(
        {b: inbox.read(loaded[b]) for b in BATCHES if b not in withdrawn}
    )
    final_warehouse = reopen_warehouse(warehouse)
    assert_same_rows(bronze.read_history(final_warehouse), expected_df)
    assert_same_rows(
        silver.read(final_warehouse), bronze.read_trips(final_warehouse, TRIP_COLUMNS)
    )
    assert_same_rows(gold.read(final_warehouse), hourly_rollup(expected_df))
    assert find_stale_dates(final_warehouse).isEmpty()
