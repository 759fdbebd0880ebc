"""Tests comparing generic operators with brute-force results on random data with ties and key skew."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from farehouse.operators import frames, layout, sieve
from farehouse.operators.conform import accepted_trips
from farehouse.operators.graphs import page_rank, shortest_paths
from farehouse.operators.ordered import exact_percentiles, running_totals
from farehouse.operators.timeline import daily_peaks, summarise_time_gaps
from farehouse.plans import bronze, silver
from farehouse.schemas import BATCH, TRIP_COLUMNS
from tests import brute_force
from tests.building import YELLOW_JANUARY, make_trip
from tests.comparing import assert_same_rows, physical_plan, collect_sorted_rows

# 130 minutes before the spring-forward DST transition in the session time zone.
START = datetime(2023, 3, 11, 23, 50)


@pytest.fixture
def chance():
    return random.Random(11)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, monkeypatch):
    if request.param == "shuffle":
        monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)


def after(seconds):
    return START + timedelta(seconds=seconds)


def test_lookup_table_is_broadcast_only_if_small(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 10)
    for row_count, join_strategy in ((10, "BroadcastHashJoin"), (11, "SortMergeJoin")):
        joined_df = spark.range(99).join(
            frames.broadcast_if_small(spark.range(row_count)), "id"
        )
        assert join_strategy in physical_plan(joined_df)


def test_distinct_except_matches_null_nan_and_signed_zero(spark):
    df = spark.createDataFrame(
        [(None,), (math.nan,), (-0.0,), (1.0,), (1.0,)], "x double"
    )
    excluded_df = spark.createDataFrame(
        [(None,), (math.nan,), (0.0,), (2.0,)], "x double"
    )
    assert collect_sorted_rows(frames.distinct_except(df, excluded_df)) == [(1.0,)]


@pytest.mark.parametrize(
    ("words", "most_flagged"), [(sieve.FILTER_WORDS, 1010), (2, 100_000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_flagged
):
    monkeypatch.setattr(sieve, "FILTER_WORDS", words)
    flagged_df = sieve.flag_possible_matches(
        spark.range(100_000), spark.range(1000), ["id"], "maybe"
    )
    assert flagged_df.columns == ["id", "maybe"]
    assert flagged_df.count() == 100_000
    assert flagged_df.filter("maybe AND id < 1000").count() == 1000
    assert flagged_df.filter("maybe").count() <= most_flagged


def test_bloom_filter_matches_null_nan_and_signed_zero(spark):
    df = spark.createDataFrame([(None,), (math.nan,), (-0.0,), (1.0,)], "x double")
    keys_df = spark.createDataFrame([(None,), (-math.nan,), (0.0,)], "x double")
    flagged_df = sieve.flag_possible_matches(df, keys_df, ["x"], "maybe")
    assert collect_sorted_rows(flagged_df.filter("NOT maybe"), "x") == [(1.0,)]


def test_load_shuffles_only_trips_outside_batch_month(warehouse, inbox):
    days = ["2023-01-01", "2023-01-31 23:59", "2022-12-31 23:59", "2023-02-01", None]
    for part in range(3):
        inbox.write(
            YELLOW_JANUARY, [make_trip(day, vendor_id=part) for day in days], part=part
        )
    bronze.load(warehouse, inbox.read_all([YELLOW_JANUARY]))
    silver.rebuild(warehouse)

    table = warehouse.bronze(YELLOW_JANUARY.feed)
    assert dict(table.files().groupBy("tpep_pickup_date").count().collect()) == {
        date(2023, 1, 1): 3,
        date(2023, 1, 31): 3,
        date(2022, 12, 31): 1,
        date(2023, 2, 1): 1,
        None: 1,
    }
    assert table.read().count() == 15
    assert_same_rows(silver.read(warehouse), bronze.read_trips(warehouse, TRIP_COLUMNS))


def test_silver_stores_trips_with_any_batch_name_and_date(warehouse, inbox):
    days = [None, "2022-12-31", *["2023-01-15"] * 30]
    trips_df = inbox.accepted(
        [make_trip(day, vendor_id=vendor) for day in days for vendor in range(4)]
    )
    batch_names = lit([None, "", "own_feed_2023_13", YELLOW_JANUARY.name])
    tagged_df = trips_df.withColumn(BATCH, batch_names[col("vendor_id").cast("int")])
    silver.overwrite(warehouse, tagged_df)
    assert_same_rows(silver.read(warehouse), tagged_df.select(*TRIP_COLUMNS))


def test_duplicate_trips_are_distributed_across_write_tasks(inbox):
    for part in range(8):
        distinct_trips = [
            make_trip(f"2023-01-{day:02} 0{part}:00") for day in range(1, 21)
        ]
        inbox.write(YELLOW_JANUARY, [make_trip()] * 20 + distinct_trips, part=part)
    partitioned_df = layout.arrange_by_date(
        accepted_trips(inbox.read_all([YELLOW_JANUARY]))
    )
    partition_sizes = Counter(partitioned_df.select(spark_partition_id()).collect())
    assert partition_sizes.total() == 320
    assert max(partition_sizes.values()) <= 60


def test_running_totals_accumulate_across_blocks_and_zero(spark, chance):
    values = sorted({0.0, *(round(chance.gauss(0, 50), 1) for _ in range(300))})
    weights = [chance.randint(-3, 9) for _ in values]
    df = spark.createDataFrame(list(zip(values, weights)), "value double, w long")
    totals_df = running_totals(df.withColumn("key", lit(1)), ["key"], "value", ["w"])
    expected = [(*pair, sum(weights)) for pair in zip(values, accumulate(weights))]
    assert_same_rows(totals_df.select("value", "w_so_far", "w_overall"), expected)


def test_percentiles_are_exact(spark, chance):
    groups = {
        "one": [5.0],
        "two": [1.0, 1e9],
        "signed": [chance.gauss(0, 100) for _ in range(201)],
        "hot": [7.0] * 900 + [chance.expovariate(0.01) for _ in range(1800)],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    quantiles = {"least": 0.0, "median": 0.5, "tail": 0.99, "most": 1.0}
    df = spark.createDataFrame(rows, "key string, x double")
    expected = [
        (key, len(values), *np.quantile(values, list(quantiles.values())).tolist())
        for key, values in groups.items()
    ]
    assert_same_rows(exact_percentiles(df, ["key"], col("x"), quantiles), expected)


@pytest.mark.usefixtures("either_join")
def test_time_gaps_are_exact_for_all_gap_sizes(spark, chance):
    groups = {
        "sparse": [chance.uniform(0, 400_000) for _ in range(60)],
        "on the limit": [0, 1800, 3600.000001, 5400.000002],
        "dense": [chance.randrange(9000) for _ in range(3000)],
        "denser than seconds": [chance.randrange(3_000_000) / 1e6 for _ in range(200)],
        "inside one slot": [610, 620, 1500, 1500],
        "inner tie first": [700, 1700, 2700],
        "one instant": [42.5] * 1500,
    }
    rows, expected = [], []
    for key, seconds in groups.items():
        times = sorted(map(after, seconds))
        gaps = [
            ((end - start).total_seconds(), start) for start, end in pairwise(times)
        ]
        longest_gap = max(gaps, key=lambda gap: gap[0])
        rows += [(key, time) for time in times]
        expected.append(
            (key, len(times), sum(gap > 1800 for gap, _ in gaps), *longest_gap)
        )
    df = spark.createDataFrame(rows, "key string, time timestamp_ntz")
    assert_same_rows(summarise_time_gaps(df, "key", "time", 1800), expected)


@pytest.mark.usefixtures("either_join")
def test_daily_peaks_are_exact_at_sub_minute_resolution(spark, chance):
    intervals = [
        ("brief", chance.uniform(0, 9000), chance.uniform(0.1, 9)) for _ in range(600)
    ]
    intervals += [
        ("tied", 30 * chance.randrange(6000), 30 * chance.randint(1, 9))
        for _ in range(300)
    ]
    intervals += [("hot", 610, 5)] * 500 + [("hot", 615, 5)] * 500
    events = [(key, after(start), 1) for key, start, _ in intervals]
    events += [(key, after(start + duration), -1) for key, start, duration in intervals]

    net_deltas = Counter()
    totals = Counter()
    daily_levels = defaultdict(list)
    for key, time, delta in events:
        net_deltas[key, time] += delta
    for (key, time), delta in sorted(net_deltas.items()):
        totals[key] += delta
        daily_levels[key, time.date()].append((totals[key], time))
    expected = [
        (*group, *max(levels, key=lambda level: level[0]))
        for group, levels in daily_levels.items()
    ]

    df = spark.createDataFrame(events, "key string, time timestamp_ntz, change int")
    assert_same_rows(daily_peaks(df, "key"), expected)


@pytest.mark.usefixtures("either_join")
def test_page_rank_handles_dangling_nodes_self_loops_and_disconnected_components(spark):
    edges = [
        (1, 2, 5),
        (2, 1, 1),
        (2, 3, 1),
        (1, 1, 2),
        (4, 1, 7),
        (8, 9, 1),
        (6, 6, 3),
    ]
    ranks_df = page_rank(
        spark.createDataFrame(edges, "source long, target long, weight long")
    )
    assert dict(collect_sorted_rows(ranks_df, "node", "score")) == pytest.approx(
        brute_force.page_rank(edges), abs=1e-9
    )
    assert collect_sorted_rows(ranks_df.filter("node < 4"), "node", "out_weight") == [
        (1, 7),
        (2, 2),
        (3, 0),
    ]


@pytest.mark.usefixtures("either_join")
def test_shortest_paths_minimise_total_weight_not_hop_count(spark):
    edges = [(node, node + 1, 1.0) for node in range(18)] + [
        (0, 18, 50.0),
        (99, 0, 1.0),
    ]
    edges_df = spark.createDataFrame(edges, "source long, target long, weight double")
    distances_df = shortest_paths(edges_df, spark.range(1).toDF("node"))
    assert collect_sorted_rows(distances_df) == [
        (node, float(node)) for node in range(19)
    ]
