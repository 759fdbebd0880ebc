"""Build the hourly rollup, and re-aggregate or diff it without rescanning the trips."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from farehouse.functions.numbers import amounts_match
from farehouse.schemas import GOLD_KEY, GOLD_MEASURES


def hourly_rollup(trips: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate trip count, amount and passengers by pickup date, hour and color.

    Trips with a null pickup time form one row per color. Map-side aggregation means only hourly
    partial sums are shuffled, even when a single hour is heavily skewed.
    """
    hour = F.hour("pickup_datetime").alias("pickup_hour")
    return trips.groupBy("pickup_date", hour, "color", *extra_keys).agg(
        count("*").alias("quantity"),
        F.sum("total_amount").alias("total_amount"),
        F.sum("passenger_count").alias("passenger_count"),
    )


def sum_rollup(rollup_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate the rollup's three measures to a coarser grain."""
    return rollup_df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in GOLD_MEASURES]
    )


def mean_per_trip(measure: str) -> Column:
    """Return ``average_<measure>`` for a rollup row: a per-trip mean, not a mean of means."""
    return (col(measure) / col("quantity")).alias(f"average_{measure}")


def diff_rollups(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two rollups and return the merge action for every key present in either.

    ``merge_action`` is ``insert``, ``delete``, ``update`` or, if the trip counts are equal and the
    sums match within half a cent, ``keep``. ``differs`` also flags differences within that
    tolerance. The measures come from ``new``, and ``old_quantity`` is the previous trip count.
    """
    old_df = old.select(
        struct(*GOLD_KEY).alias("hour"), struct(*GOLD_MEASURES).alias("old")
    )
    new_df = new.select(
        struct(*GOLD_KEY).alias("hour"), struct(*GOLD_MEASURES).alias("new")
    )
    is_unchanged = (
        (col("old.quantity") == col("new.quantity"))
        & amounts_match(col("old.total_amount"), col("new.total_amount"))
        & amounts_match(col("old.passenger_count"), col("new.passenger_count"))
    )
    action = (
        when(col("old").isNull(), "insert")
        .when(col("new").isNull(), "delete")
        .when(is_unchanged, "keep")
        .otherwise("update")
    )
    # A struct join key compares its fields null-safely, so rows with a null date still match.
    return old_df.join(new_df, "hour", "full").select(
        "hour.*",
        action.alias("merge_action"),
        coalesce("old.quantity", lit(0)).alias("old_quantity"),
        coalesce("new.quantity", lit(0)).alias("quantity"),
        "new.total_amount",
        "new.passenger_count",
        (~col("old").eqNullSafe(col("new"))).alias("differs"),
    )
