"""Score accepted trips for anomalous combinations of distance, duration and charges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    log1p,
    percentile,
    posexplode,
    rint,
    struct,
    when,
    xxhash64,
)

from farehouse.functions.numbers import clamp, is_finite, log_bucket
from farehouse.functions.wallclock import trip_seconds
from farehouse.operators.frames import broadcast_if_small
from farehouse.schemas import BATCH, ROUTE

# Each signal is the log ratio of two trip measures, given as (numerator, denominator).
_SIGNALS = {
    "speed": ("trip_distance", "minutes"),
    "fare_per_mile": ("fare_amount", "trip_distance"),
    "fare_per_minute": ("fare_amount", "minutes"),
    "total_over_fare": ("total_amount", "fare_amount"),
}

# Baselines bin signals in 1% steps within these limits, so a histogram has at most 4,001 bins.
_STEPS_PER_UNIT = 100
_SIGNAL_LIMIT = 20.0

# Higher fares share one peer group. Otherwise, extreme fares would define their own baseline.
_TOP_FARE = 50.0
_MIN_PEERS = 30

# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Flat fares have almost no variance. Without a floor, a few cents would make a trip an outlier.
_MIN_SPREAD = 0.1

MAX_SCORE = 1000.0


def score_anomalies(trips: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Return each trip with its ``anomaly_score``, main ``reason`` and ``is_anomaly`` flag.

    A peer group has the same fleet, rate code and fare bucket. The score is the largest absolute
    robust z-score across signals, based on the peer median and IQR so that outliers can't inflate
    the spread. Trips with too few peers fall back to the fleet baseline. A NaN or infinite measure
    gets ``MAX_SCORE``; null measures are ignored.
    """
    fare_bucket = log_bucket(
        clamp(col("fare_amount"), 0.0, _TOP_FARE), bands_per_doubling=2
    )
    signals_df = (
        trips.withColumn("duration_seconds", trip_seconds())
        .withColumn("minutes", col("duration_seconds") / 60)
        .transform(_with_signals)
        .withColumn("peers", xxhash64("color", "rate_code", fare_bucket))
        .withColumn("fleet", xxhash64("color"))
    )
    baselines_df = broadcast_if_small(_compute_peer_baselines(signals_df))
    joined_df = signals_df.join(
        baselines_df.toDF("peers", "peer_norms"), "peers", "left"
    ).join(baselines_df.toDF("fleet", "fleet_norms"), "fleet", "left")

    def score_signal(signal: str) -> Column:
        peer_stats = col("peer_norms")[signal]
        fleet_stats = col("fleet_norms")[signal]
        baseline = when(peer_stats["trips"] >= _MIN_PEERS, peer_stats).otherwise(
            fleet_stats
        )
        z_score = F.abs(col(signal) - baseline["median"]) / baseline["spread"]
        return when(~is_finite(col(signal)), MAX_SCORE).otherwise(z_score)

    max_z = greatest(*_SIGNALS)
    score = coalesce(clamp(max_z, 0.0, MAX_SCORE), lit(0.0))
    return joined_df.withColumns(
        {name: score_signal(name) for name in _SIGNALS}
    ).select(
        *("color", BATCH, "pickup_datetime", *ROUTE),
        *("trip_distance", "duration_seconds", "fare_amount", "total_amount"),
        score.alias("anomaly_score"),
        coalesce(*[when(col(name) == max_z, name) for name in _SIGNALS]).alias(
            "reason"
        ),
        (score > threshold).alias("is_anomaly"),
    )


def _with_signals(trips: DataFrame) -> DataFrame:
    """Add the signals, using log1p to handle zeros. Negative values, e.g. durations, count as 0."""
    log_cols = {
        f"log_{name}": log1p(when(col(name) < 0, 0.0).otherwise(col(name)))
        for measures in _SIGNALS.values()
        for name in measures
    }
    signal_cols = {
        name: col(f"log_{numerator}") - col(f"log_{denominator}")
        for name, (numerator, denominator) in _SIGNALS.items()
    }
    return trips.withColumns(log_cols).withColumns(signal_cols)


def _compute_peer_baselines(df: DataFrame) -> DataFrame:
    """Return one row per peer group and per fleet, with each signal's count, median and spread."""
    bin_index = rint(
        clamp(col("value"), -_SIGNAL_LIMIT, _SIGNAL_LIMIT) * _STEPS_PER_UNIT
    )
    histogram_df = (
        df.select(
            "fleet", "peers", posexplode(array(*_SIGNALS)).alias("signal", "value")
        )
        .filter(is_finite(col("value")))
        .groupBy("fleet", "peers", "signal", bin_index.alias("step"))
        .agg(count("*").alias("trips"))
    )
    quartiles = percentile(
        col("step") / _STEPS_PER_UNIT, [0.25, 0.5, 0.75], col("trips")
    )
    spread = greatest((quartiles[2] - quartiles[0]) / _NORMAL_IQR, lit(_MIN_SPREAD))
    baseline = struct(
        F.sum("trips").alias("trips"),
        quartiles[1].alias("median"),
        spread.alias("spread"),
    )
    pivot_cols = [
        F.max(when(col("signal") == index, col("norm"))).alias(name)
        for index, name in enumerate(_SIGNALS)
    ]
    return (
        histogram_df.withColumn("group", explode(array("fleet", "peers")))
        .groupBy("group", "signal")
        .agg(baseline.alias("norm"))
        .groupBy("group")
        .agg(struct(*pivot_cols).alias("norms"))
    )
