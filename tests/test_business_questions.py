"""Tests for the fare and passenger reports and the daily alert, using hand-computed results."""

import math
from datetime import date

import pytest

from farehouse.operators.conform import accepted_trips
from farehouse.operators.rollup import hourly_rollup
from farehouse.presets import MAY_PERIOD, APP_RIDES_MAY, COLORS, JANUARY_TO_MAY
from farehouse.quality.time_order import count_violations
from farehouse.reports.fares import monthly_average_amount
from farehouse.reports.passengers import average_passengers
from tests.building import GREEN_JANUARY, YELLOW_JANUARY, make_trip
from tests.comparing import collect_sorted_rows


@pytest.fixture
def trips(inbox):
    yellow_trips = [
        make_trip("2023-01-15 08:10", total_amount=10.0),
        make_trip("2023-01-15 08:10", total_amount=10.0),
        make_trip("2023-01-16 09:00", total_amount=40.0, passenger_count=2),
        make_trip("2022-12-31 23:59:59", total_amount=99.0),
        make_trip("2023-02-01 00:00", total_amount=30.0),
        make_trip("2023-02-01 00:30", total_amount=20.0, congestion_surcharge=-2.5),
        make_trip("2023-02-02 10:00", total_amount=-5.0),
        make_trip("2023-02-02 11:00", total_amount=70.0, passenger_count=None),
        make_trip("2023-03-12 02:30", total_amount=12.5),
        make_trip("2023-05-01 00:00", minutes=0, total_amount=0.0, passenger_count=0),
        make_trip("2023-05-31 23:59:59", total_amount=2.01, passenger_count=2),
        make_trip(None, total_amount=7.0),
    ]
    green_trips = [
        make_trip("2023-05-01 00:45", minutes=-5, passenger_count=3),
        make_trip("2023-05-02 00:15", dropoff_datetime=None, passenger_count=5),
        make_trip("2023-06-01 00:00", passenger_count=6),
    ]
    deliveries = inbox.deliver(YELLOW_JANUARY, yellow_trips) | inbox.deliver(
        GREEN_JANUARY, green_trips
    )
    return accepted_trips(deliveries)


def test_gold_keeps_duplicates_null_dates_and_dst_gap_hour(trips):
    gold_rows = collect_sorted_rows(hourly_rollup(trips))
    assert len(gold_rows) == 11
    assert (date(2023, 1, 15), 8, "yellow", 2, 20.0, 2.0) in gold_rows
    assert (date(2023, 3, 12), 2, "yellow", 1, 12.5, 1.0) in gold_rows
    assert (None, None, "yellow", 1, 7.0, 1.0) in gold_rows


def test_monthly_average_is_per_trip_rounded_half_up_and_sorted_latest_first(trips):
    averages = monthly_average_amount(
        hourly_rollup(trips), JANUARY_TO_MAY, "yellow"
    ).collect()
    assert averages == [
        (2023, 5, 1.01),
        (2023, 3, 12.5),
        (2023, 2, 25.0),
        (2023, 1, 20.0),
    ]


def test_average_rounds_half_up_despite_floating_point_error(inbox):
    amounts = [0.01, 0.06, 0.03, 0.0]
    gold_df = hourly_rollup(
        inbox.accepted([make_trip(total_amount=amount) for amount in amounts])
    )
    assert gold_df.first().total_amount < 0.1
    assert monthly_average_amount(gold_df, JANUARY_TO_MAY, "yellow").collect() == [
        (2023, 1, 0.03)
    ]


def test_nan_amount_propagates_to_average(inbox):
    gold_df = hourly_rollup(
        inbox.accepted([make_trip(), make_trip(total_amount=math.nan)])
    )
    assert math.isnan(
        monthly_average_amount(gold_df, JANUARY_TO_MAY, "yellow").first()[2]
    )


def test_passenger_average_covers_both_fleets_and_sorts_latest_first(trips):
    gold_df = hourly_rollup(trips)
    assert average_passengers(gold_df, MAY_PERIOD, by_date=True).collect() == [
        (date(2023, 5, 31), 23, 2.0),
        (date(2023, 5, 2), 0, 5.0),
        (date(2023, 5, 1), 0, 1.5),
    ]
    assert average_passengers(gold_df, MAY_PERIOD, by_date=False).collect() == [
        (23, 2.0),
        (0, 2.67),
    ]


def test_feed_without_passenger_counts_does_not_lower_average(inbox):
    trip = make_trip("2023-05-03 09:00", passenger_count=2)
    trips_df = inbox.accepted([trip]).unionByName(inbox.accepted([trip], APP_RIDES_MAY))
    assert average_passengers(
        hourly_rollup(trips_df), MAY_PERIOD, by_date=False
    ).first() == (9, 2.0)


def test_violation_requires_pickup_strictly_after_dropoff(trips):
    assert collect_sorted_rows(count_violations(trips, COLORS)) == [
        ("green", 1),
        ("yellow", 0),
    ]
