"""Fare and revenue reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    try_divide,
    unix_date,
    when,
)

from farehouse.functions.numbers import is_finite, rounded_mean
from farehouse.functions.wallclock import pickup_month, year_and_month
from farehouse.operators.rollup import mean_per_trip, sum_rollup
from farehouse.periods import Period
from farehouse.schemas import GOLD_MEASURES, ROUTE


def monthly_average_amount(gold: DataFrame, period: Period, color: str) -> DataFrame:
    """Return one fleet's monthly average amount per trip, rounded to the cent, newest first."""
    hourly_totals = gold.filter(
        period.contains("pickup_date") & (col("color") == color)
    )
    average_amount = rounded_mean(col("total_amount"), col("quantity"))
    return (
        sum_rollup(hourly_totals, *year_and_month("pickup_date"))
        .select("year", "month", average_amount.alias("average_total_amount"))
        .orderBy(desc("year"), desc("month"))
    )


def price_mix_decomposition(trips: DataFrame, period: Period) -> DataFrame:
    """Decompose each fleet's month-over-month change in average amount into price and route mix.

    ``average_ratio`` is ``price_index`` times ``mix_index``. The price index is a Laspeyres index:
    the previous month's trips at current prices divided by their actual cost, restricted to the
    ``shared_routes`` present in both months. A null zone is treated as a regular grouping value,
    and division by zero returns null.

    Each route's totals are emitted for their own month and as the baseline for the next, so the
    trips are scanned once and no join is needed.
    """
    stack_expr = """stack(2,
        pickup_month, trips, amount, NULL, NULL,
        add_months(pickup_month, 1), NULL, NULL, trips, amount
    ) AS (pickup_month, trips, amount, old_trips, old_amount)"""
    measure_cols = curr_trips, curr_amount, prev_trips, prev_amount = (
        "trips",
        "amount",
        "old_trips",
        "old_amount",
    )
    is_shared_route = col(curr_trips).isNotNull() & col(prev_trips).isNotNull()
    average_ratio = try_divide(
        F.sum(curr_amount) / F.sum(curr_trips), F.sum(prev_amount) / F.sum(prev_trips)
    )
    repriced_amount = F.sum(col(prev_trips) * col(curr_amount) / col(curr_trips))
    return (
        trips.filter(period.contains("pickup_date"))
        .groupBy("color", pickup_month(), *ROUTE)
        .agg(count("*").alias(curr_trips), F.sum("total_amount").alias(curr_amount))
        .selectExpr("color", *ROUTE, stack_expr)
        .groupBy("color", "pickup_month", *ROUTE)
        .agg(*[F.sum(name).alias(name) for name in measure_cols])
        .groupBy("color", *year_and_month("pickup_month"))
        .agg(
            average_ratio.alias("average_ratio"),
            count_if(is_shared_route).alias("shared_routes"),
            try_divide(
                repriced_amount, F.sum(when(is_shared_route, col(prev_amount)))
            ).alias("price_index"),
            (least(count(curr_trips), count(prev_trips)) > 0).alias("comparable"),
        )
        .filter("comparable")
        .drop("comparable")
        .withColumn("mix_index", try_divide("average_ratio", "price_index"))
    )


def averages_at_all_grains(gold: DataFrame) -> DataFrame:
    """Compute per-trip averages by day, month, year and overall, for each color and for ``all``."""
    grains_expr = """stack(4,
        'day', pickup_date, 'month', trunc(pickup_date, 'month'),
        'year', trunc(pickup_date, 'year'), 'total', NULL) AS (grain, period_start)"""
    expanded_totals = (
        sum_rollup(gold.filter(col("pickup_date").isNotNull()), "pickup_date", "color")
        .selectExpr("*", grains_expr)
        .withColumn("color", explode(array("color", lit("all"))))
    )
    group_keys = ("grain", "period_start", "color")
    return sum_rollup(expanded_totals, *group_keys).select(
        *group_keys,
        "quantity",
        mean_per_trip("total_amount"),
        mean_per_trip("passenger_count")
    )


def monthly_revenue_growth(gold: DataFrame, period: Period) -> DataFrame:
    """Compute each fleet's monthly revenue, period-to-date revenue and month-over-month ratio.

    The ratio is null if the previous calendar month has no trips in the period, or no revenue.
    """
    hourly_totals = gold.filter(period.contains("pickup_date"))
    month_window = Window.partitionBy("color").orderBy(col("year") * 12 + col("month"))
    revenue = F.sum("total_amount")
    previous_revenue = revenue.over(month_window.rangeBetween(-1, -1))
    return sum_rollup(hourly_totals, "color", *year_and_month("pickup_date")).select(
        "color",
        "year",
        "month",
        col("quantity").alias("trips"),
        col("total_amount").alias("revenue"),
        revenue.over(month_window).alias("revenue_to_date"),
        try_divide("total_amount", previous_revenue).alias("growth_ratio"),
    )


def rolling_weekly_average(gold: DataFrame) -> DataFrame:
    """Compute per-trip averages over the seven days ending on each date with trips, per fleet."""
    daily_totals = sum_rollup(
        gold.filter(col("pickup_date").isNotNull()), "color", "pickup_date"
    )
    rolling_window = (
        Window.partitionBy("color")
        .orderBy(unix_date("pickup_date"))
        .rangeBetween(-6, 0)
    )
    return (
        daily_totals.withColumn("trips", col("quantity"))
        .withColumns({name: F.sum(name).over(rolling_window) for name in GOLD_MEASURES})
        .select(
            "color",
            "pickup_date",
            "trips",
            col("quantity").alias("week_trips"),
            mean_per_trip("total_amount"),
            mean_per_trip("passenger_count"),
        )
    )


def vendor_monthly_share(trips: DataFrame, period: Period) -> DataFrame:
    """Compute each vendor's trip count, revenue and share of both, per fleet and month."""
    fleet_month_window = Window.partitionBy("color", "year", "month")
    return (
        trips.filter(period.contains("pickup_date"))
        .groupBy("color", *year_and_month("pickup_date"), "vendor_id")
        .agg(count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
        .withColumns(
            {
                "trip_share": col("trips") / F.sum("trips").over(fleet_month_window),
                "revenue_share": try_divide(
                    "revenue", F.sum("revenue").over(fleet_month_window)
                ),
            }
        )
    )


def tips_by_payment_type(trips: DataFrame) -> DataFrame:
    """Sum revenue and tips by fleet and payment type. ``tip_rate`` is total tips / total fares."""
    return trips.groupBy("color", "payment_type").agg(
        count("*").alias("trips"),
        count_if(col("tip_amount") > 0).alias("tipped_trips"),
        F.sum("total_amount").alias("total_amount"),
        F.sum("tip_amount").alias("tip_amount"),
        try_divide(F.sum("tip_amount"), F.sum("fare_amount")).alias("tip_rate"),
    )


def approx_amount_percentiles(
    trips: DataFrame,
    period: Period,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate percentiles of finite amounts per fleet and month.

    Each task keeps a bounded-size quantile sketch per group. ``rank_error`` is the maximum error in
    an estimate's rank, as a fraction of the group's trip count.
    """
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx("total_amount", quantiles, round(1 / rank_error))
    percentile_map = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        trips.filter(period.contains("pickup_date") & is_finite(col("total_amount")))
        .groupBy("color", *year_and_month("pickup_date"))
        .agg(count("*").alias("trips"), estimates.alias("estimates"))
        .select("*", explode(percentile_map).alias("percentile", "amount"))
        .select("color", "year", "month", "percentile", "trips", "amount")
    )
