"""Reports for January to May 2023, computed directly from a directory of monthly source files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import dayofmonth

from farehouse.presets import MAY_PERIOD, COLORS, JANUARY_TO_MAY, build_file_layers
from farehouse.reports import demand, fares, passengers, revisions, routes, zones
from farehouse.sources.feeds import YELLOW
from farehouse.storage.warehouse import Warehouse


def monthly_average_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the monthly average amount per yellow taxi trip, newest first."""
    gold = build_file_layers(spark, source_dir).gold()
    return fares.monthly_average_amount(gold, JANUARY_TO_MAY, YELLOW.color)


def average_amount_price_and_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decompose the month-over-month change in average amount into price and route mix."""
    trips = build_file_layers(spark, source_dir).trips()
    return fares.price_mix_decomposition(trips, JANUARY_TO_MAY).drop("year")


def passengers_by_day_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return average passengers per trip for each day and hour of May, latest first."""
    gold = build_file_layers(spark, source_dir).gold()
    return passengers.average_passengers(gold, MAY_PERIOD, by_date=True).select(
        dayofmonth("pickup_date").alias("day"), "pickup_hour", "average_passenger_count"
    )


def passengers_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return average passengers per trip by hour of day in May."""
    gold = build_file_layers(spark, source_dir).gold()
    return passengers.average_passengers(gold, MAY_PERIOD, by_date=False)


def passenger_count_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the passenger count distribution per hour of day."""
    return passengers.party_sizes(
        build_file_layers(spark, source_dir).trips(), JANUARY_TO_MAY
    )


def averages_at_all_grains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return per-trip averages by day, month, year and overall, per fleet and combined."""
    return fares.averages_at_all_grains(build_file_layers(spark, source_dir).gold())


def monthly_revenue_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each fleet's monthly revenue, running total and month-over-month ratio."""
    gold = build_file_layers(spark, source_dir).gold()
    return fares.monthly_revenue_growth(gold, JANUARY_TO_MAY).drop("year")


def rolling_weekly_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each fleet's trailing seven-day averages of amount and passengers per trip."""
    return fares.rolling_weekly_average(build_file_layers(spark, source_dir).gold())


def vendor_monthly_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each vendor's share of trips and revenue per fleet and month."""
    trips = build_file_layers(spark, source_dir).trips()
    return fares.vendor_monthly_share(trips, JANUARY_TO_MAY).drop("year")


def tips_by_payment_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue and tips by fleet and payment type."""
    return fares.tips_by_payment_type(build_file_layers(spark, source_dir).trips())


def approx_amount_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return approximate p50/p90/p99 amounts per fleet and month."""
    trips = build_file_layers(spark, source_dir).trips()
    return fares.approx_amount_percentiles(trips, JANUARY_TO_MAY).drop("year")


def monthly_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each month's trip count and average amount as restated by successive batches."""
    contributions = build_file_layers(spark, source_dir, lineage=True).contributions()
    return revisions.monthly_restatements(contributions, JANUARY_TO_MAY)


def monthly_net_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each fleet's monthly revenue, gross and net of reversals."""
    unfiltered_trips = build_file_layers(spark, source_dir).delivered()
    return revisions.monthly_net_revenue(unfiltered_trips, JANUARY_TO_MAY)


def weekday_hour_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each fleet's demand, average passengers and average amount by weekday and hour."""
    return demand.weekday_hour_profile(
        build_file_layers(spark, source_dir).gold(), JANUARY_TO_MAY
    )


def peak_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ten busiest hours per fleet and month."""
    return demand.peak_hours(
        build_file_layers(spark, source_dir).gold(), JANUARY_TO_MAY
    ).drop("year")


def trip_duration_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return exact p50/p90/p99 durations per fleet and hour of day."""
    return demand.duration_percentiles(build_file_layers(spark, source_dir).trips())


def trips_in_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return peak concurrent trips per fleet and date, and when the peak was first reached."""
    trips = build_file_layers(spark, source_dir).trips()
    return demand.peak_concurrent_trips(trips, JANUARY_TO_MAY, COLORS)


def top_destinations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the three most common destinations per pickup zone."""
    return routes.top_destinations(build_file_layers(spark, source_dir).trips())


def approx_frequent_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return routes that account for at least 0.2% of trips with a known route."""
    return routes.frequent_routes(build_file_layers(spark, source_dir).trips())


def approx_distinct_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each fleet's distinct routes by day, month and overall from stored HLL sketches."""
    warehouse = Warehouse.temporary(spark)
    trips = build_file_layers(spark, source_dir).trips()
    routes.store_daily_route_sketches(warehouse, trips, JANUARY_TO_MAY)
    return routes.estimate_distinct_routes(warehouse, JANUARY_TO_MAY)


def zone_hourly_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return pickups, dropoffs and net inflow per zone and hour."""
    return zones.hourly_flow(build_file_layers(spark, source_dir).trips())


def zone_pickup_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize the time gaps between consecutive pickups in each zone."""
    return zones.pickup_gaps(
        build_file_layers(spark, source_dir).trips(), JANUARY_TO_MAY
    )


def zone_flow_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each zone's PageRank in the route graph, weighted by trip count."""
    return zones.zone_page_rank(build_file_layers(spark, source_dir).trips())


def zone_travel_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the shortest travel time from the busiest zone to every reachable zone."""
    return zones.shortest_travel_times(build_file_layers(spark, source_dir).trips())
