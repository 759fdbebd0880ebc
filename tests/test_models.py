"""Tests for model accuracy on held-out months, data leakage and edge-case inputs."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from farehouse import YELLOW
from farehouse.models import queries
from farehouse.models.additive import fit_additive
from farehouse.models.amount import score_amounts
from farehouse.models.anomalies import MAX_SCORE, score_anomalies
from farehouse.models.forecast import forecast_hourly_trips
from farehouse.models.passengers import impute_passengers
from farehouse.presets import MAY_PERIOD, COLORS, JANUARY_TO_APRIL, build_file_layers
from tests.building import make_trip
from tests.comparing import query_duckdb, assert_same_rows, collect_sorted_rows

IN_MAY = "in_period AND month = 5"
BEFORE_MAY = "in_period AND month < 5"

OUTPUTS = {
    queries.total_amount_model: "predicted_amount",
    queries.hourly_demand_forecast: "forecast",
    queries.passenger_count_imputation: "estimated_passengers",
    queries.trip_anomaly_scores: "anomaly_score",
    queries.zone_demand_clusters: "cluster",
}


def collect_column_arrays(df, *columns):
    return np.array(df.select(*columns).collect(), dtype=float).T


def triple_may_values(df, column):
    tripled = when(MAY_PERIOD.contains("pickup_date"), col(column) * 3)
    return df.withColumn(column, tripled.otherwise(col(column)))


@pytest.mark.parametrize("files", ["awkward", "empty"])
@pytest.mark.parametrize("query", OUTPUTS)
def test_outputs_are_finite_and_non_negative_on_edge_case_inputs(
    request, spark, query, files
):
    values = collect_sorted_rows(
        query(spark, request.getfixturevalue(files)), OUTPUTS[query]
    )
    assert values or files == "empty"
    assert all(math.isfinite(value) and value >= 0 for (value,) in values)


def test_additive_model_recovers_effects_and_ignores_unseen_levels(spark):
    train_rows = [(a, b, 10.0 * a + (b or 7)) for a in range(3) for b in (1, 4, None)]
    train_df = spark.createDataFrame(train_rows, "a int, b int, y double")
    model = fit_additive(train_df, col("y"), {"a": ["a"]}, {"b": ["b"]}, prior_rows=0)
    assert_same_rows(model.predict(train_df.drop("y"), "y"), train_rows)
    unseen_df = spark.createDataFrame([(2, 99)], "a int, b int")
    assert_same_rows(model.predict(unseen_df, "y"), [(2, 99, 24.0)])


def test_amount_model_outperforms_median_baseline(spark, sample, sample_database):
    scored_df = queries.total_amount_model(spark, sample)
    actual, predicted = collect_column_arrays(
        scored_df, "total_amount", "predicted_amount"
    )
    [(median, trip_count)] = query_duckdb(
        sample_database,
        f"""SELECT median(total_amount) FILTER ({BEFORE_MAY}), count(*) FILTER ({IN_MAY})
        FROM accepted""",
    )
    assert len(actual) == trip_count
    assert np.median(abs(actual - predicted)) < 0.45 * np.median(abs(actual - median))


def test_passenger_imputation_outperforms_mean_baseline(spark, sample, sample_database):
    imputed_df = queries.passenger_count_imputation(spark, sample)
    actual, estimated = collect_column_arrays(
        imputed_df, "passenger_count", "estimated_passengers"
    )
    training_mean_sql = f"SELECT avg(passenger_count) FROM accepted WHERE {BEFORE_MAY}"
    [(mean,)] = query_duckdb(sample_database, training_mean_sql)
    assert np.isnan(actual).any()
    assert np.nanmean((actual - estimated) ** 2) < 0.98 * np.nanmean(
        (actual - mean) ** 2
    )


@pytest.mark.parametrize("color", COLORS)
def test_forecast_outperforms_seasonal_naive_baseline(
    spark, sample, sample_database, color
):
    hourly_counts = query_duckdb(
        sample_database,
        f"""SELECT pickup_date, pickup_hour, quantity FROM gold
        WHERE color = '{color}' AND pickup_date BETWEEN DATE '2023-04-24' AND DATE '2023-04-30'""",
    )
    last_week = {
        (day.weekday(), hour): trip_count for day, hour, trip_count in hourly_counts
    }
    rows = (
        queries.hourly_demand_forecast(spark, sample)
        .filter(col("color") == color)
        .collect()
    )
    baseline = [
        last_week.get((row.pickup_date.weekday(), row.pickup_hour), 0) for row in rows
    ]
    actual, forecast = np.array([(row.quantity, row.forecast) for row in rows]).T
    assert len(rows) == 31 * 24
    assert np.mean((actual - forecast) ** 2) < np.mean((actual - baseline) ** 2)


def test_forecast_is_robust_to_outlier_days(spark):
    days = [
        JANUARY_TO_APRIL.first + timedelta(days=day)
        for day in range(JANUARY_TO_APRIL.days)
    ]
    daily_counts = dict.fromkeys(days, 1000) | {days[-3]: 2500, days[-9]: 200}
    gold_df = spark.createDataFrame(
        [("green", day, 8, quantity) for day, quantity in daily_counts.items()],
        "color string, pickup_date date, pickup_hour int, quantity long",
    )
    forecast_df = forecast_hourly_trips(
        gold_df, ["green"], JANUARY_TO_APRIL, MAY_PERIOD
    )
    assert (
        collect_sorted_rows(
            forecast_df.filter("forecast > 0"), "pickup_hour", "forecast"
        )
        == [(8, 1000.0)] * 31
    )


@pytest.mark.parametrize("seed", range(3))
def test_forecast_error_is_bounded_when_poisson_noise_is_negligible(spark, seed):
    rng = np.random.default_rng(seed)
    days = np.arange(JANUARY_TO_APRIL.days + MAY_PERIOD.days)
    counts = {}
    for color, (level, growth) in {
        "green": (250, -0.002),
        "yellow": (2000, 0.003),
    }.items():
        seasonality = rng.uniform(0.3, 1.7, (7, 24))[days % 7]
        drift = np.exp(np.cumsum(rng.normal(0, 0.01, seasonality.shape), axis=0))
        outlier_factors = rng.choice([1, 0.4, 1.6], len(days), p=[0.94, 0.03, 0.03])
        daily_levels = level * outlier_factors * (1 + growth * days)
        counts[color] = rng.poisson(daily_levels[:, None] * seasonality * drift)
    gold_df = spark.createDataFrame(
        [
            (color, JANUARY_TO_APRIL.first + timedelta(days=day), hour, int(quantity))
            for color, hourly_counts in counts.items()
            for (day, hour), quantity in np.ndenumerate(hourly_counts)
        ],
        "color string, pickup_date date, pickup_hour int, quantity long",
    )
    rows = collect_sorted_rows(
        forecast_hourly_trips(gold_df, COLORS, JANUARY_TO_APRIL, MAY_PERIOD)
    )
    for color, hourly_counts in counts.items():
        history, actual = np.split(hourly_counts, [JANUARY_TO_APRIL.days])
        forecast = np.reshape(
            [row[-1] for row in rows if row[0] == color], actual.shape
        )
        baseline = np.resize(history[-7:], actual.shape)
        assert np.linalg.norm(actual - forecast) <= 1.1 * np.linalg.norm(
            actual - baseline
        )


def test_holdout_targets_do_not_leak_into_predictions(spark, awkward):
    layers = build_file_layers(spark, awkward)
    periods = (JANUARY_TO_APRIL, MAY_PERIOD)
    models = {
        "total_amount": (layers.trips(), lambda df: score_amounts(df, *periods)),
        "quantity": (
            layers.gold(),
            lambda df: forecast_hourly_trips(df, COLORS, *periods),
        ),
        "passenger_count": (
            layers.delivered(),
            lambda df: impute_passengers(df, YELLOW.guarded, *periods),
        ),
    }
    for target, (df, model) in models.items():
        assert_same_rows(
            model(triple_may_values(df, target)).drop(target), model(df).drop(target)
        )


def test_clusters_have_low_inertia_and_assign_zones_to_nearest_centroid(
    spark, sample, sample_database
):
    assignments = collect_sorted_rows(queries.zone_demand_clusters(spark, sample))
    hourly_counts = np.zeros((266, 24))
    for zone, hour, num_trips in query_duckdb(
        sample_database,
        """SELECT pickup_zone, pickup_hour, count(*) FROM accepted
        WHERE pickup_zone IS NOT NULL AND pickup_hour IS NOT NULL GROUP BY ALL""",
    ):
        hourly_counts[zone, hour] = num_trips
    zones, num_trips, labels = np.array(assignments).T
    assert list(zones) == list(np.flatnonzero(hourly_counts.sum(axis=1) >= 30))
    assert list(num_trips) == list(hourly_counts[zones].sum(axis=1))

    profiles = hourly_counts[zones] / num_trips[:, None]
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert list(distances.argmin(axis=1)) == list(labels)
    assert (
        distances.min(axis=1).sum()
        < 0.7 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def test_injected_anomalies_are_flagged_with_expected_reason(inbox):
    rng = random.Random(3)

    def make_metered_trip(**overrides):
        miles = rng.uniform(1, 6)
        minutes = miles * rng.uniform(4, 6)
        fare = 3 + 2.5 * miles + 0.2 * minutes
        pickup_time = datetime(2023, 1, 2) + timedelta(minutes=rng.randrange(9000))
        defaults = {
            "trip_distance": miles,
            "fare_amount": fare,
            "total_amount": fare * 1.25,
        }
        return make_trip(pickup_time, **{"minutes": minutes, **defaults, **overrides})

    anomalous_trips = [
        make_metered_trip(pickup_zone=101, trip_distance=90_000.0),
        make_metered_trip(pickup_zone=102, minutes=2000),
        make_metered_trip(pickup_zone=103, total_amount=800.0),
        make_metered_trip(pickup_zone=104, fare_amount=4000.0, total_amount=5000.0),
        make_metered_trip(pickup_zone=105, total_amount=math.nan),
    ]
    normal_trips = [make_metered_trip() for _ in range(600)] + [
        make_metered_trip(dropoff_datetime=None)
    ]
    scored_rows = score_anomalies(
        inbox.accepted(normal_trips + anomalous_trips)
    ).collect()
    flagged = {row.pickup_zone: row for row in scored_rows if row.is_anomaly}

    assert len(scored_rows) == 606
    assert sorted(flagged) == [101, 102, 103, 104, 105]
    assert flagged[101].reason in ("speed", "fare_per_mile")
    assert flagged[102].reason in ("speed", "fare_per_minute")
    assert flagged[103].reason == "total_over_fare"
    assert flagged[104].reason in ("fare_per_mile", "fare_per_minute")
    assert flagged[105].anomaly_score == MAX_SCORE
