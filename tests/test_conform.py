"""Tests for conforming files to their feed schema and applying the data quality rule."""

import math
from dataclasses import replace
from datetime import date, datetime

import pytest

from farehouse import YELLOW
from farehouse.operators.conform import (
    filter_accepted_rows,
    conform,
    filter_rejected_rows,
)
from farehouse.schemas import BATCH
from farehouse.sources.origins import MissingColumnsError
from tests.building import GREEN_JANUARY, YELLOW_JANUARY, make_trip
from tests.comparing import collect_sorted_rows


def deliver_and_conform(inbox, trips, batch=YELLOW_JANUARY, **options):
    return conform(inbox.deliver(batch, trips, **options)[batch], batch)


def test_resolves_columns_by_name_ignoring_case_and_order(inbox):
    type_overrides = {
        "VendorID": "int",
        "airport_fee": None,
        "Airport_fee": "double",
        "note": "string",
    }
    raw_df = inbox.deliver(
        YELLOW_JANUARY, [make_trip(airport_fee=1.25)], types=type_overrides
    )[YELLOW_JANUARY]
    conformed_df = conform(raw_df.select(*reversed(raw_df.columns)), YELLOW_JANUARY)
    assert conformed_df.dtypes == list(YELLOW.bronze_columns.items())[:-1]
    assert collect_sorted_rows(
        conformed_df, "VendorID", "airport_fee", "tpep_pickup_date", BATCH
    ) == [(2, 1.25, date(2023, 1, 15), "yellow_tripdata_2023_01")]


def test_missing_column_raises_error(inbox):
    with pytest.raises(MissingColumnsError, match="lacks the columns tip_amount"):
        deliver_and_conform(inbox, [make_trip()], types={"tip_amount": None})


def test_integer_cast_truncates_fractions_and_nulls_invalid_values(inbox):
    fees = [1.95, -1.95, 1e12, math.nan]
    trips = [make_trip(vendor_id=i, ehail_fee=fee) for i, fee in enumerate(fees)]
    conformed_df = deliver_and_conform(
        inbox, trips, GREEN_JANUARY, types={"ehail_fee": "double"}
    )
    assert collect_sorted_rows(conformed_df, "VendorID", "ehail_fee") == [
        (0, 1),
        (1, -1),
        (2, None),
        (3, None),
    ]


def test_guarded_column_casts_valid_strings_and_fails_on_invalid(inbox):
    type_overrides = {"total_amount": "string"}
    conformed_df = deliver_and_conform(
        inbox,
        [make_trip(total_amount="10.5"), make_trip(total_amount=None)],
        types=type_overrides,
    )
    assert collect_sorted_rows(conformed_df, "total_amount") == [(None,), (10.5,)]
    with pytest.raises(Exception, match="total_amount that is no double: 10,50"):
        deliver_and_conform(
            inbox, [make_trip(total_amount="10,50")], types=type_overrides
        ).collect()


def test_preserves_timestamp_in_dst_gap(inbox):
    conformed_df = deliver_and_conform(inbox, [make_trip("2023-03-12 02:30")])
    assert collect_sorted_rows(conformed_df, "tpep_pickup_datetime") == [
        (datetime(2023, 3, 12, 2, 30),)
    ]


def test_each_guarded_column_rejects_negatives_and_nulls(inbox):
    trips = [
        make_trip(**{name: value}) for name in YELLOW.guarded for value in (-1, None)
    ]
    conformed_df = deliver_and_conform(inbox, trips)
    reasons = collect_sorted_rows(
        filter_rejected_rows(conformed_df, YELLOW), "negative_columns", "null_columns"
    )
    assert len(YELLOW.guarded) == 9
    assert filter_accepted_rows(conformed_df, YELLOW).isEmpty()
    assert reasons == sorted(
        pair for name in YELLOW.guarded for pair in [(name, ""), ("", name)]
    )


def test_accepts_zero_nan_and_unguarded_negatives(inbox):
    trips = [
        make_trip(total_amount=amount) for amount in (0.0, -0.0, math.nan, math.inf)
    ]
    conformed_df = deliver_and_conform(
        inbox, [*trips, make_trip(congestion_surcharge=-2.5), make_trip(None)]
    )
    assert filter_accepted_rows(conformed_df, YELLOW).count() == 6
    assert filter_rejected_rows(conformed_df, YELLOW).isEmpty()


def test_parquet_predicate_pushdown_does_not_drop_nan_among_negatives(inbox):
    conformed_df = deliver_and_conform(
        inbox, [make_trip(total_amount=-5.0), make_trip(total_amount=math.nan)]
    )
    assert filter_accepted_rows(conformed_df, YELLOW).count() == 1


def test_keep_nulls_still_rejects_negatives(inbox):
    lenient_feed = replace(YELLOW, keep_nulls=True)
    trip_with_null = make_trip(vendor_id=1, passenger_count=None)
    conformed_df = deliver_and_conform(
        inbox,
        [
            trip_with_null,
            {**trip_with_null, "vendor_id": 6, "extra": -1, "mta_tax": -1},
        ],
    )
    assert collect_sorted_rows(
        filter_accepted_rows(conformed_df, lenient_feed), "VendorID"
    ) == [(1,)]
    rejected_rows = collect_sorted_rows(
        filter_rejected_rows(conformed_df, lenient_feed),
        "VendorID",
        "negative_columns",
        "null_columns",
    )
    assert rejected_rows == [(6, "extra,mta_tax", "passenger_count")]
