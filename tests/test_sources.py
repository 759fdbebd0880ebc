"""Tests for month ranges, feed configuration and source file discovery."""

from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from farehouse import FLEETS, YELLOW, Batch, Period, monthly_batches, parse_feeds
from farehouse.periods import add_months, month_range, month_start
from tests.building import GREEN_JANUARY, YELLOW_FEBRUARY, YELLOW_JANUARY, make_trip

SHUTTLE_FEED_TOML = """
[shuttle_rides]
color = "blue"
pickup_time = "left_at"
dropoff_time = "arrived_at"
guarded = ["price"]
columns = { left_at = "timestamp_ntz", arrived_at = "timestamp_ntz", price = "double" }
"""


def test_month_range_is_inclusive_and_crosses_year_boundary():
    names = [batch.name for batch in monthly_batches([YELLOW], "2022-11", "2023-02")]
    assert names == [
        f"yellow_tripdata_{m}" for m in ("2022_11", "2022_12", "2023_01", "2023_02")
    ]


def test_reversed_month_range_is_empty():
    assert monthly_batches(FLEETS, "2023-03", "2023-02") == []


def test_month_range_ignores_day_of_month():
    assert month_range(date(2023, 1, 31), date(2023, 3, 1)) == month_range(
        "2023-01", "2023-03"
    )


@given(st.dates(date(1900, 1, 1), date(2100, 1, 1)), st.integers(0, 40))
def test_period_of_months_covers_full_months(start_date, month_offset):
    months = month_range(start_date, add_months(start_date, month_offset))
    period = Period.of_months(months[0], months[-1])
    assert len(months) == month_offset + 1
    assert (period.first, period.end.day) == (month_start(start_date), 1)
    assert period.days == sum(Period.of_months(month, month).days for month in months)


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        Period(date(2023, 2, 1), date(2023, 1, 31))


def test_feed_is_parsed_from_config():
    columns = list(parse_feeds(SHUTTLE_FEED_TOML)["blue"].bronze_columns)
    assert columns[:3] == ["left_at", "arrived_at", "price"]
    assert columns[3:] == ["pickup_date", "transient_table_name", "ingestion_datetime"]


@pytest.mark.parametrize(
    ("configuration", "complaint"),
    [
        (
            SHUTTLE_FEED_TOML.replace('["price"]', '["fare"]'),
            "undeclared columns: fare",
        ),
        (SHUTTLE_FEED_TOML.replace("blue", "navy blue"), "lower-case letters"),
        (
            SHUTTLE_FEED_TOML + SHUTTLE_FEED_TOML.replace("shuttle", "ferry"),
            "color of its own",
        ),
    ],
    ids=["undeclared column", "unusable color", "shared color"],
)
def test_invalid_feed_config_raises(configuration, complaint):
    with pytest.raises(ValueError, match=complaint):
        parse_feeds(configuration)


def test_file_name_allows_hyphen_before_month(inbox):
    path = inbox.write(YELLOW_JANUARY, [make_trip()])
    path.rename(path.with_name("yellow_tripdata_2023-01.parquet"))
    assert inbox.read_all([YELLOW_JANUARY])[YELLOW_JANUARY].count() == 1


def test_correction_supersedes_original_only_when_enabled(inbox):
    inbox.write(YELLOW_JANUARY, [make_trip()])
    inbox.write(YELLOW_JANUARY, [make_trip()], correction=True)
    batches = [YELLOW_JANUARY, YELLOW_FEBRUARY]
    assert [delivery.name for delivery in inbox.arrived(batches)] == [
        "yellow_tripdata_2023_01"
    ]
    latest_deliveries = inbox.arrived(batches, corrections=True)
    assert [delivery.name for delivery in latest_deliveries] == [
        "yellow_resent_2023_01"
    ]


def test_only_files_with_same_feed_and_schema_share_scan(inbox):
    march_batch = Batch(YELLOW, date(2023, 3, 1))
    inbox.write(GREEN_JANUARY, [make_trip()])
    inbox.write(YELLOW_JANUARY, [make_trip()])
    for batch in (YELLOW_FEBRUARY, march_batch):
        inbox.write(batch, [make_trip()], types={"passenger_count": "bigint"})
    scans = inbox.read_pooled(
        [GREEN_JANUARY, YELLOW_JANUARY, YELLOW_FEBRUARY, march_batch]
    )
    assert [df.count() for df in scans.values()] == [1, 1, 2]
