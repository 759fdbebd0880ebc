"""Forecast hourly trip counts from the gold rollup."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_diff,
    greatest,
    lit,
    percentile_approx,
    regr_slope,
    sqrt,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from farehouse.functions.numbers import clamp
from farehouse.operators.frames import build_dimension_grid
from farehouse.periods import Period
from farehouse.session import checkpoint_dataframe

_RECENT_DAYS = 28

# A day is an outlier if it deviates from its weekday median by this fraction plus a noise margin.
_OUTLIER_DAY_THRESHOLD = 0.25


def forecast_hourly_trips(
    gold_df: DataFrame, colors: Sequence[str], history: Period, horizon: Period
) -> DataFrame:
    """Return the ``forecast`` and actual ``quantity`` for each fleet and hour of the horizon.

    Blends two base forecasts. The trend-adjusted weekly average smooths out count noise. The last
    week (seasonal naive) tracks pattern changes, which matter more at higher volumes. Each fleet's
    blend weight is fitted by backtesting the last four weeks of history against the earlier weeks.
    All intermediate DataFrames have at most one row per fleet and hour of the two periods.
    """
    in_range = history.contains("pickup_date") | horizon.contains("pickup_date")
    hourly_df = checkpoint_dataframe(gold_df.filter(in_range))
    holdout_length = timedelta(days=min(_RECENT_DAYS, history.days // 2))
    train = Period(history.first, history.last - holdout_length)
    backtest_df = _compute_base_forecasts(
        hourly_df, colors, train, Period(train.end, history.last)
    )
    error = col("quantity") - col("typical")
    delta = col("last_week") - col("typical")
    weight = clamp(
        zeroifnull(try_divide(F.sum(error * delta), F.sum(delta * delta))), 0, 1
    )
    forecast = col("typical") + col("trust") * delta
    return (
        _compute_base_forecasts(hourly_df, colors, history, horizon)
        .join(backtest_df.groupBy("color").agg(weight.alias("trust")), "color")
        .select(
            "color",
            "pickup_date",
            "pickup_hour",
            "quantity",
            forecast.alias("forecast"),
        )
    )


def _compute_base_forecasts(
    gold_df: DataFrame, colors: Sequence[str], history: Period, horizon: Period
) -> DataFrame:
    """Return the ``typical`` and ``last_week`` forecasts for each hour of the horizon.

    Both exclude outlier days, so one-off events such as storms or festivals aren't extrapolated.
    """
    keys = ["color", "weekday", "pickup_hour"]
    daily_trips = col("day_trips")
    median = col("normal_trips")
    is_inlier = F.abs(
        daily_trips - median
    ) <= _OUTLIER_DAY_THRESHOLD * median + 3 * sqrt(median + 1)
    day_offset = date_diff("pickup_date", lit(history.last))
    rolling_window = Window.partitionBy(keys).orderBy("pickup_date").rowsBetween(-3, 3)
    history_df = checkpoint_dataframe(
        _fill_missing_hours(gold_df, colors, history)
        .withColumn(
            "day_trips",
            F.sum("quantity").over(Window.partitionBy("color", "pickup_date")),
        )
        .withColumn(
            "normal_trips", percentile_approx(daily_trips, 0.5).over(rolling_window)
        )
        .filter(is_inlier)
        .withColumn("usual", avg("quantity").over(Window.partitionBy(keys)))
    )
    seasonal_df = history_df.groupBy(*keys).agg(
        F.max("usual").alias("usual"),
        F.max(when(day_offset > -7, col("quantity"))).alias("last"),
    )
    slope = zeroifnull(
        regr_slope("ratio", day_offset).over(Window.partitionBy("color"))
    )
    trend_df = (
        history_df.groupBy("color", "pickup_date")
        .agg(try_divide(F.sum("quantity"), F.sum("usual")).alias("ratio"))
        .withColumn("slope", slope)
        .filter(day_offset > -_RECENT_DAYS)
        .groupBy("color", "slope")
        .agg(F.median(col("ratio") - col("slope") * day_offset).alias("level"))
    )
    typical = greatest(
        col("usual") * (col("level") + col("slope") * day_offset), lit(0.0)
    )
    return (
        _fill_missing_hours(gold_df, colors, horizon)
        .join(seasonal_df, keys, "left")
        .join(trend_df, "color", "left")
        .withColumns({"typical": typical, "last_week": coalesce("last", typical)})
    )


def _fill_missing_hours(
    df: DataFrame, colors: Sequence[str], period: Period
) -> DataFrame:
    grid_df = build_dimension_grid(
        df.sparkSession, color=colors, pickup_date=period.dates(), pickup_hour=range(24)
    )
    return grid_df.join(
        df.filter(period.contains("pickup_date")), grid_df.columns, "left"
    ).select(
        *grid_df.columns,
        weekday("pickup_date").alias("weekday"),
        coalesce("quantity", lit(0)).alias("quantity"),
    )
