"""Impute passenger counts for trips that fail the quality rule only because the count is null."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, hour

from farehouse.functions.guards import accepted
from farehouse.functions.numbers import clamp, is_finite
from farehouse.functions.wallclock import is_weekend
from farehouse.models.additive import fit_additive
from farehouse.periods import Period
from farehouse.schemas import ROUTE

# Upper bound on cab capacity. Training counts are capped so a typo can't skew its zone or hour.
_MAX_PASSENGERS = 20.0


def impute_passengers(
    raw_df: DataFrame,
    guarded_cols: Sequence[str],
    train_period: Period,
    score_period: Period,
) -> DataFrame:
    """Train on ``train_period`` and estimate passenger counts for ``score_period``.

    A row is used if its other ``guarded_cols`` pass the quality rule and its count is either null
    or finite and non-negative. ``estimated_passengers`` is added to every row without overwriting
    the reported count, so the estimates can be evaluated against known counts.
    """
    count = col("passenger_count")
    has_valid_count = is_finite(count) & (count >= 0)
    valid_df = raw_df.filter(
        accepted([name for name in guarded_cols if name != "passenger_count"])
    )
    factors = {
        "start_time": [is_weekend(col("pickup_date")), hour("pickup_datetime")],
        "fleet": ["color"],
        "origin": ["pickup_zone"],
    }
    model = fit_additive(
        valid_df.filter(train_period.contains("pickup_date") & has_valid_count),
        clamp(count, 0.0, _MAX_PASSENGERS),
        factors,
        prior_rows=50,
    )
    scoring_df = valid_df.filter(
        score_period.contains("pickup_date") & (has_valid_count | count.isNull())
    )
    estimate = clamp(col("estimate"), 0.0, _MAX_PASSENGERS).alias(
        "estimated_passengers"
    )
    predictions_df = model.predict(scoring_df, "estimate")
    return predictions_df.select("color", "pickup_datetime", *ROUTE, count, estimate)
