"""Registry of reports, checks and models, for any feeds and months, from tables or source files."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from farehouse.layers import Layers
from farehouse.models.amount import score_amounts
from farehouse.models.anomalies import score_anomalies
from farehouse.models.clusters import cluster_zones
from farehouse.models.forecast import forecast_hourly_trips
from farehouse.models.passengers import impute_passengers
from farehouse.operators.frames import union_all
from farehouse.periods import Period, add_months
from farehouse.quality import codes, deliveries, time_order, trips, volume
from farehouse.reports import demand, fares, passengers, revisions, routes, zones
from farehouse.sources.feeds import YELLOW


def _monthly_average_amounts(layers: Layers) -> DataFrame:
    def get_fleet_averages(color: str) -> DataFrame:
        averages = fares.monthly_average_amount(layers.gold(), layers.period, color)
        return averages.select(lit(color).alias("color"), "*")

    return union_all(map(get_fleet_averages, layers.colors)).orderBy(
        "color", desc("year"), desc("month")
    )


def _get_training_and_scoring_periods(layers: Layers) -> tuple[Period, Period]:
    """Return the training period (all but the last month) and scoring period (the last month)."""
    first = layers.period.first
    last = layers.period.last
    return Period.of_months(first, add_months(last, -1)), Period.of_months(last, last)


ANALYSES: dict[str, Callable[[Layers], DataFrame]] = {
    # Fares and revenue
    "monthly_average_amount": _monthly_average_amounts,
    "average_amount_price_and_mix": lambda layers: fares.price_mix_decomposition(
        layers.trips(), layers.period
    ),
    "averages_at_all_grains": lambda layers: fares.averages_at_all_grains(
        layers.gold()
    ),
    "monthly_revenue_growth": lambda layers: fares.monthly_revenue_growth(
        layers.gold(), layers.period
    ),
    "rolling_weekly_average": lambda layers: fares.rolling_weekly_average(
        layers.gold()
    ),
    "vendor_monthly_share": lambda layers: fares.vendor_monthly_share(
        layers.trips(), layers.period
    ),
    "tips_by_payment_type": lambda layers: fares.tips_by_payment_type(layers.trips()),
    "approx_amount_percentiles": lambda layers: fares.approx_amount_percentiles(
        layers.trips(), layers.period
    ),
    "monthly_restatements": lambda layers: revisions.monthly_restatements(
        layers.contributions(), layers.period
    ),
    "monthly_net_revenue": lambda layers: revisions.monthly_net_revenue(
        layers.delivered(), layers.period
    ),
    # Passengers and demand
    "passengers_by_day_hour": lambda layers: passengers.average_passengers(
        layers.gold(), layers.period, by_date=True
    ),
    "passengers_by_hour": lambda layers: passengers.average_passengers(
        layers.gold(), layers.period, by_date=False
    ),
    "passenger_count_distribution": lambda layers: passengers.party_sizes(
        layers.trips(), layers.period
    ),
    "weekday_hour_profile": lambda layers: demand.weekday_hour_profile(
        layers.gold(), layers.period
    ),
    "peak_hours": lambda layers: demand.peak_hours(layers.gold(), layers.period),
    "trip_duration_percentiles": lambda layers: demand.duration_percentiles(
        layers.trips()
    ),
    "trips_in_progress": lambda layers: demand.peak_concurrent_trips(
        layers.trips(), layers.period, layers.colors
    ),
    # Zones and routes
    "top_destinations": lambda layers: routes.top_destinations(layers.trips()),
    "frequent_routes": lambda layers: routes.frequent_routes(layers.trips()),
    "zone_hourly_flow": lambda layers: zones.hourly_flow(layers.trips()),
    "zone_pickup_gaps": lambda layers: zones.pickup_gaps(layers.trips(), layers.period),
    "zone_flow_rank": lambda layers: zones.zone_page_rank(layers.trips()),
    "zone_travel_times": lambda layers: zones.shortest_travel_times(layers.trips()),
    # Data quality
    "batch_load_audit": lambda layers: deliveries.audit_batch_loads(
        layers.delivered(), layers.batches
    ),
    "column_profile": lambda layers: deliveries.profile_columns(
        layers.delivered(), layers.batches, YELLOW.guarded
    ),
    "filter_policy_comparison": lambda layers: deliveries.compare_filter_policies(
        layers.delivered(), layers.period
    ),
    "fare_total_mismatch": lambda layers: deliveries.summarize_fare_mismatches(
        layers.delivered()
    ),
    "reversal_matching": lambda layers: deliveries.summarize_reversal_matches(
        layers.delivered()
    ),
    "time_order_violations_by_day": lambda layers: time_order.summarize_violations_by_day(
        layers.trips()
    ),
    "out_of_month_trips": lambda layers: trips.out_of_month_trips(layers.trips()),
    "repeated_trips": lambda layers: trips.find_duplicate_trips(
        layers.trips(), layers.batches
    ),
    "unknown_codes": lambda layers: codes.find_unknown_codes(layers.trips()),
    "route_fare_outliers": lambda layers: trips.find_route_fare_outliers(
        layers.trips()
    ),
    "amount_drift_between_batches": lambda layers: trips.compute_amount_drift(
        layers.trips(), layers.batches
    ),
    "missing_hours": lambda layers: volume.find_missing_hours(
        layers.gold(), layers.period, layers.colors
    ),
    "daily_volume_alerts": lambda layers: volume.classify_daily_volume(
        layers.gold(), layers.period, layers.colors
    ),
    # Models
    "zone_demand_clusters": lambda layers: cluster_zones(layers.trips()),
    "trip_anomaly_scores": lambda layers: score_anomalies(layers.trips()),
    "total_amount_model": lambda layers: score_amounts(
        layers.trips(), *_get_training_and_scoring_periods(layers)
    ),
    "hourly_demand_forecast": lambda layers: forecast_hourly_trips(
        layers.gold(), layers.colors, *_get_training_and_scoring_periods(layers)
    ),
    "passenger_count_imputation": lambda layers: impute_passengers(
        layers.delivered(), YELLOW.guarded, *_get_training_and_scoring_periods(layers)
    ),
}
