"""Tests for the reports that explain monthly figures, using hand-calculated expected values."""

from datetime import date

from farehouse.operators.conform import accepted_trips, delivered_rows
from farehouse.operators.rollup import hourly_rollup
from farehouse.presets import FEBRUARY, JANUARY, JANUARY_TO_MAY
from farehouse.quality.codes import find_unknown_codes
from farehouse.reports.fares import price_mix_decomposition
from farehouse.reports.revisions import monthly_net_revenue, monthly_restatements
from farehouse.schemas import BATCH
from tests.building import YELLOW_FEBRUARY, YELLOW_JANUARY, make_trip
from tests.comparing import assert_same_rows, collect_sorted_rows


def test_late_arriving_trip_restates_previous_month(inbox):
    files = inbox.deliver(
        YELLOW_JANUARY, [make_trip(total_amount=10.0), make_trip(total_amount=20.0)]
    )
    february_trips = [
        make_trip(total_amount=60.0),
        make_trip("2023-02-01"),
        make_trip(None),
    ]
    files |= inbox.deliver(YELLOW_FEBRUARY, february_trips)
    contributions_df = hourly_rollup(accepted_trips(files), BATCH)
    assert collect_sorted_rows(
        monthly_restatements(contributions_df, JANUARY_TO_MAY)
    ) == [
        ("yellow", JANUARY, JANUARY, 2, 2, 15.0),
        ("yellow", JANUARY, FEBRUARY, 1, 3, 30.0),
        ("yellow", FEBRUARY, FEBRUARY, 1, 1, 10.0),
    ]


def test_reversal_cancels_at_most_one_matching_charge(inbox):
    charges = [make_trip(total_amount=amount) for amount in (10.0, 10.0, 25.0, 40.0)]
    reversals = [
        make_trip(total_amount=amount) for amount in (-10.0, -25.0, -25.0, -7.0)
    ]
    files = inbox.deliver(
        YELLOW_JANUARY, [*charges, make_trip(vendor_id=1, total_amount=-40.0)]
    )
    files |= inbox.deliver(YELLOW_FEBRUARY, reversals)
    revenue_df = monthly_net_revenue(delivered_rows(files), JANUARY_TO_MAY)
    assert collect_sorted_rows(revenue_df) == [
        ("yellow", date(2023, 1, 1), 4, 85.0, 2, 50.0)
    ]


def test_unknown_codes_are_counted_per_column(inbox):
    unknown_code_trips = [
        make_trip(vendor_id=7),
        make_trip(vendor_id=7, pickup_zone=266),
        make_trip(store_and_fwd_flag="n"),
    ]
    ignored_trips = [
        make_trip(),
        make_trip(vendor_id=None),
        make_trip(vendor_id=7, extra=-1.0),
    ]
    assert collect_sorted_rows(
        find_unknown_codes(inbox.accepted([*unknown_code_trips, *ignored_trips])).drop(
            BATCH
        )
    ) == [
        ("pickup_zone", "266", 1),
        ("store_and_fwd_flag", "n", 1),
        ("vendor_id", "7", 2),
    ]


def test_decomposition_separates_price_effect_from_route_mix_effect(inbox):
    def make_month_trips(month, *zones_and_amounts):
        day = f"2023-0{month}-10"
        return [
            make_trip(day, pickup_zone=zone, total_amount=amount)
            for zone, amount in zones_and_amounts
        ]

    # Both routes cost 10% more in February, while the mean amount rises from 20 to 44.
    january_trips = make_month_trips(1, (1, 10.0), (1, 10.0), (1, 10.0), (None, 50.0))
    february_trips = make_month_trips(
        2, (1, 11.0), (None, 55.0), (None, 55.0), (None, 55.0)
    )
    trips_df = inbox.accepted(
        [
            *january_trips,
            *february_trips,
            *make_month_trips(3, (9, 22.0)),
            *make_month_trips(5, (1, 1.0)),
        ]
    )
    assert_same_rows(
        price_mix_decomposition(trips_df, JANUARY_TO_MAY),
        [
            ("yellow", 2023, 2, 2.2, 2, 1.1, 2.0),
            ("yellow", 2023, 3, 0.5, 0, None, None),
        ],
    )
