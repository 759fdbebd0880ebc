"""Run the models on a folder of monthly files. Predictive models train through April, score May."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.models.amount import score_amounts
from farehouse.models.anomalies import score_anomalies
from farehouse.models.clusters import cluster_zones
from farehouse.models.forecast import forecast_hourly_trips
from farehouse.models.passengers import impute_passengers
from farehouse.presets import MAY_PERIOD, COLORS, JANUARY_TO_APRIL, build_file_layers
from farehouse.sources.feeds import YELLOW


def zone_demand_clusters(spark: SparkSession, source_folder: str) -> DataFrame:
    """Group pickup zones into four clusters by hourly demand profile."""
    return cluster_zones(build_file_layers(spark, source_folder).trips())


def total_amount_model(spark: SparkSession, source_folder: str) -> DataFrame:
    """Predict each May trip's amount from its distance, zones, rate code and pickup time."""
    return score_amounts(
        build_file_layers(spark, source_folder).trips(), JANUARY_TO_APRIL, MAY_PERIOD
    )


def hourly_demand_forecast(spark: SparkSession, source_folder: str) -> DataFrame:
    """Forecast each fleet's hourly trips for May, alongside the actual counts."""
    gold_df = build_file_layers(spark, source_folder).gold()
    return forecast_hourly_trips(gold_df, COLORS, JANUARY_TO_APRIL, MAY_PERIOD)


def passenger_count_imputation(spark: SparkSession, source_folder: str) -> DataFrame:
    """Estimate passenger counts for May trips, including those with a null count."""
    raw_df = build_file_layers(spark, source_folder).delivered()
    return impute_passengers(raw_df, YELLOW.guarded, JANUARY_TO_APRIL, MAY_PERIOD)


def trip_anomaly_scores(spark: SparkSession, source_folder: str) -> DataFrame:
    """Score every accepted trip by its deviation from its peer group."""
    return score_anomalies(
        build_file_layers(spark, source_folder, lineage=True).trips()
    )
