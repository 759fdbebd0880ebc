"""Predict a trip's total amount from its distance, zones, rate code and pickup time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expm1, hour, least, lit, log1p, trunc, when

from farehouse.functions.numbers import clamp, is_finite, log_bucket
from farehouse.functions.wallclock import is_weekend
from farehouse.models.additive import AdditiveModel, fit_additive
from farehouse.periods import Period
from farehouse.schemas import ROUTE

# Longer distances are meter errors, and are no more predictive of the price than a distance of 0.
_MAX_MILES = 200

# Prevents overflow when exponentiating. Corresponds to nearly half a billion dollars.
_MAX_LOG_AMOUNT = 20.0


def fit_amount_model(trips: DataFrame, train_period: Period) -> AdditiveModel:
    """Fit a model of the log amount on trips picked up in the training period.

    On the log scale, effects are multiplicative and robust to rare fares of thousands of dollars.
    Trips after the training period use the effect of its last month.
    """
    miles = col("trip_distance")
    pickup_date = col("pickup_date")
    miles_bucket = log_bucket(
        when(miles <= _MAX_MILES, miles).otherwise(0), bands_per_doubling=6
    )
    fare_factors = {
        "distance": [miles_bucket],
        "tariff": ["rate_code"],
        "fleet_price": ["color", "rate_code", miles_bucket],
        "start_time": [is_weekend(pickup_date), hour("pickup_datetime")],
        "month": [trunc(least(pickup_date, lit(train_period.last)), "month")],
    }
    route_factors = {"origin": ["pickup_zone"], "destination": ["dropoff_zone"]}
    return fit_additive(
        filter_priced_trips(trips, train_period),
        log1p("total_amount"),
        fare_factors,
        route_factors,
    )


def predict_amounts(model: AdditiveModel, trips: DataFrame) -> DataFrame:
    """Add ``predicted_amount``, which is finite and non-negative for any input."""
    amount = expm1(clamp(col("predicted_amount"), 0.0, _MAX_LOG_AMOUNT))
    return model.predict(trips, "predicted_amount").withColumn(
        "predicted_amount", amount
    )


def filter_priced_trips(trips: DataFrame, period: Period) -> DataFrame:
    """Return the trips in ``period`` that have a finite total amount."""
    return trips.filter(period.contains("pickup_date") & is_finite(col("total_amount")))


def score_amounts(
    trips: DataFrame, train_period: Period, score_period: Period
) -> DataFrame:
    """Train on ``train_period`` and return actual and predicted amounts for ``score_period``."""
    model = fit_amount_model(trips, train_period)
    return predict_amounts(model, filter_priced_trips(trips, score_period)).select(
        "color",
        "pickup_datetime",
        *ROUTE,
        "trip_distance",
        "total_amount",
        "predicted_amount"
    )
