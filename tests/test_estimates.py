"""Tests for reports with no SQL equivalent: sketches vs. exact results, graphs vs. brute force."""

from collections import Counter
from datetime import date

import numpy as np
import pytest

from farehouse import Period
from farehouse.reports import queries, routes
from tests import brute_force
from tests.building import YELLOW_FEBRUARY, make_trip
from tests.comparing import (
    query_duckdb,
    assert_same_rows,
    load_duckdb,
    collect_sorted_rows,
)

KNOWN_ROUTE_PREDICATE = "pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL"


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def database(folder):
    return load_duckdb(folder)


def test_approx_percentiles_are_within_rank_tolerance(spark, folder, database):
    groups = query_duckdb(
        database,
        """SELECT color, month, list(total_amount) FROM accepted
        WHERE in_period AND isfinite(total_amount) GROUP BY ALL""",
    )
    amounts = {(color, month): np.array(values) for color, month, values in groups}
    estimates = queries.approx_amount_percentiles(spark, folder).collect()
    assert len(estimates) == 3 * len(groups)
    for color, month, percentile, trip_count, amount in estimates:
        values, quantile = amounts[color, month], percentile / 100
        assert trip_count == len(values)
        assert (values < amount).sum() <= (quantile + 0.002) * trip_count + 1
        assert (values <= amount).sum() >= (quantile - 0.002) * trip_count - 1


def test_approx_distinct_routes_are_within_tolerance_at_every_grain(
    spark, folder, database
):
    exact_rows = query_duckdb(
        database,
        f"""SELECT color, grain, start::DATE, count(*), count(DISTINCT (pickup_zone, dropoff_zone))
        FROM (
            SELECT *, unnest(['day', 'month', 'total']) AS grain,
                unnest([pickup_date, date_trunc('month', pickup_date), DATE '2023-01-01']) AS start
            FROM accepted WHERE in_period AND {KNOWN_ROUTE_PREDICATE}
        ) GROUP BY ALL""",
    )
    estimated_rows = collect_sorted_rows(queries.approx_distinct_routes(spark, folder))
    for actual, expected in zip(estimated_rows, sorted(exact_rows), strict=True):
        assert actual[:4] == expected[:4]
        assert actual[4] == pytest.approx(expected[4], rel=0.03, abs=1)


def test_storing_route_sketches_overwrites_only_requested_days(warehouse, inbox):
    first_day = date(2023, 1, 1)
    second_day = date(2023, 1, 2)
    full_period = Period(first_day, second_day)
    initial_df = inbox.accepted(
        [make_trip("2023-01-01"), make_trip("2023-01-02", dropoff_zone=9)]
    )
    updated_df = inbox.accepted(
        [make_trip("2023-01-02"), make_trip("2023-01-02")], YELLOW_FEBRUARY
    )
    routes.store_daily_route_sketches(warehouse, initial_df, full_period)
    routes.store_daily_route_sketches(
        warehouse, updated_df, Period(second_day, second_day)
    )
    total_df = routes.estimate_distinct_routes(warehouse, full_period).filter(
        "grain = 'total'"
    )
    assert collect_sorted_rows(total_df, "trips", "routes") == [(3, 1)]


def test_zone_scores_match_reference_pagerank(spark, folder, database):
    edges = query_duckdb(
        database,
        f"SELECT pickup_zone, dropoff_zone, count(*) FROM accepted WHERE {KNOWN_ROUTE_PREDICATE} GROUP BY ALL",
    )
    pickup_counts = Counter()
    for zone, _, trip_count in edges:
        pickup_counts[zone] += trip_count
    scores = brute_force.page_rank(edges) if edges else {}
    expected = [(zone, pickup_counts[zone], score) for zone, score in scores.items()]
    assert_same_rows(queries.zone_flow_rank(spark, folder), expected)


def test_travel_times_match_shortest_paths_from_busiest_zone(spark, folder, database):
    interzone_trips_sql = (
        "FROM accepted WHERE pickup_zone <> dropoff_zone AND seconds > 0"
    )
    edges = query_duckdb(
        database,
        f"""SELECT pickup_zone, dropoff_zone, median(seconds) {interzone_trips_sql}
        GROUP BY ALL HAVING count(*) >= 3""",
    )
    busiest_zone_rows = query_duckdb(
        database,
        f"SELECT pickup_zone {interzone_trips_sql} GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1",
    )
    expected = [
        (origin, zone, seconds)
        for (origin,) in busiest_zone_rows
        for zone, seconds in brute_force.shortest_distances(edges, origin).items()
    ]
    assert_same_rows(queries.zone_travel_times(spark, folder), expected)
