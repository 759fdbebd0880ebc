"""Checks on delivered rows, before the quality rule filters them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    posexplode,
    sqrt,
    try_divide,
    when,
)

from farehouse.functions.guards import any_negative
from farehouse.functions.numbers import HALF_CENT, is_finite
from farehouse.functions.wallclock import pickup_month, year_and_month
from farehouse.operators.conform import conform
from farehouse.operators.frames import build_dimension_grid
from farehouse.operators.sieve import flag_possible_matches
from farehouse.periods import Period
from farehouse.schemas import BATCH, TRIP_IDENTITY
from farehouse.session import checkpoint_dataframe
from farehouse.sources.batches import Batch, batch_index

# The charges that should sum to a trip's total. The quality rule doesn't validate the fees.
_FEES = ("congestion_surcharge", "airport_fee", "ehail_fee")
_CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    *_FEES,
)

# Filter policies, from least to most strict. Each keeps a subset of the previous policy's rows.
_POLICIES = ("unfiltered", "keep_nulls", "standard", "strict")

_ACCEPTED_PREDICATE = "NOT has_negative AND NOT has_null"


def audit_batch_loads(delivered_df: DataFrame, batches: Sequence[Batch]) -> DataFrame:
    """Count each batch's rows by outcome: accepted, negative, or rejected only for a null."""
    is_accepted = F.expr(_ACCEPTED_PREDICATE)
    count_exprs = {
        "landed_rows": count("*"),
        "accepted_rows": count_if(is_accepted),
        "negative_rows": count_if("has_negative"),
        "null_only_rows": count_if(~col("has_negative") & col("has_null")),
    }
    accepted_pickup = when(is_accepted, col("pickup_datetime"))
    audit_df = delivered_df.groupBy(BATCH).agg(
        *[expr.alias(name) for name, expr in count_exprs.items()],
        F.sum(when(is_accepted, col("total_amount"))).alias("accepted_amount"),
        F.min(accepted_pickup).alias("first_pickup"),
        F.max(accepted_pickup).alias("last_pickup"),
    )
    grid_df = build_dimension_grid(
        delivered_df.sparkSession, **{BATCH: [batch.name for batch in batches]}
    )
    return grid_df.join(audit_df, BATCH, "left").fillna(0, list(count_exprs))


def profile_columns(
    delivered_df: DataFrame, batches: Sequence[Batch], columns: Sequence[str]
) -> DataFrame:
    """Profile numeric columns per batch: null, negative and zero counts, and finite-value stats.

    The input is scanned once to build per-column value counts, from which all metrics are derived.
    """
    batch_names = [batch.name for batch in batches]
    group_keys = [BATCH, "column_name"]
    value = col("value")
    finite_value = col("finite")
    frequency = col("rows")
    histogram_df = checkpoint_dataframe(
        delivered_df.filter(col(BATCH).isin(batch_names))
        .select(batch_index(batch_names).alias("batch"), *columns)
        .select("batch", posexplode(array(*columns)).alias("column", "value"))
        .groupBy("batch", "column", "value")
        .agg(count("*").alias("rows"))
        .select(
            lit(batch_names)[col("batch")].alias(BATCH),
            lit(list(columns))[col("column")].alias("column_name"),
            value,
            when(is_finite(value), value).alias("finite"),
            frequency,
        )
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, frequency))

    finite_count = count_rows_where(finite_value.isNotNull())
    means_df = histogram_df.groupBy(*group_keys).agg(
        (F.sum(finite_value * frequency) / finite_count).alias("mean")
    )
    sum_squared_deviations = F.sum((finite_value - col("mean")) ** 2 * frequency)
    count_exprs = {
        "row_count": F.sum(frequency),
        "null_count": count_rows_where(value.isNull()),
        "negative_count": count_rows_where(value < 0),
        "zero_count": count_rows_where(value == 0),
        "distinct_count": count(finite_value),
    }
    profile_df = (
        # Safe to broadcast: one row per requested batch and column, regardless of input size.
        histogram_df.join(broadcast(means_df), group_keys)
        .groupBy(*group_keys)
        .agg(
            *[expr.alias(name) for name, expr in count_exprs.items()],
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            F.max("mean").alias("mean_value"),
            sqrt(try_divide(sum_squared_deviations, finite_count - 1)).alias(
                "stddev_value"
            ),
        )
    )
    grid_df = build_dimension_grid(
        delivered_df.sparkSession, **{BATCH: batch_names, "column_name": columns}
    )
    return grid_df.join(profile_df, group_keys, "left").fillna(0, list(count_exprs))


def compare_filter_policies(delivered_df: DataFrame, period: Period) -> DataFrame:
    """Compare trip counts and mean amounts per fleet and month under four filter policies.

    ``keep_nulls`` drops negatives in validated columns, ``standard`` also nulls, and ``strict`` also
    negative fees. Each row is aggregated once, grouped by the number of policies it passes.
    """
    num_policies_passed = (
        when(col("has_negative"), 1)
        .when(col("has_null"), 2)
        .when(any_negative(_FEES), 3)
        .otherwise(4)
    )
    return (
        delivered_df.filter(period.contains("pickup_date"))
        .groupBy(
            "color",
            *year_and_month("pickup_date"),
            num_policies_passed.alias("readings"),
        )
        .agg(
            count("*").alias("trips"),
            F.sum("total_amount").alias("amount"),
            count("total_amount").alias("amounts"),
        )
        .withColumn(
            "policy", explode(F.slice(lit(list(_POLICIES)), 1, col("readings")))
        )
        .groupBy("policy", "color", "year", "month")
        .agg(
            F.sum("trips").alias("trips"),
            try_divide(F.sum("amount"), F.sum("amounts")).alias("average_total_amount"),
        )
    )


def summarize_fare_mismatches(delivered_df: DataFrame) -> DataFrame:
    """Count and sum the differences between totals and itemised charges, per batch and vendor.

    Null charges are treated as 0. Rows whose difference isn't a finite number are skipped.
    """
    charges_total = F.expr(" + ".join(f"coalesce({name}, 0)" for name in _CHARGES))
    difference = col("gap")
    mismatch_amount = when(F.abs(difference) > HALF_CENT, F.abs(difference)).otherwise(
        0.0
    )
    return (
        delivered_df.withColumn("gap", col("total_amount") - charges_total)
        .filter(is_finite(difference))
        .groupBy(BATCH, "vendor_id")
        .agg(
            count("*").alias("checked_rows"),
            count_if(difference > HALF_CENT).alias("total_too_high"),
            count_if(difference < -HALF_CENT).alias("total_too_low"),
            F.sum(mismatch_amount).alias("absolute_gap"),
        )
    )


def match_reversals(
    delivered_df: DataFrame, filter_words: int | None = None
) -> DataFrame:
    """Count reversals, accepted originals and cancelled trips per trip key and amount.

    A reversal has the same key as a trip but a negated total, and cancels at most one trip. Both
    are counted in one aggregation rather than joined, which avoids fan-out on duplicate keys.

    Reversals are rare. Trips that definitely have none aren't flagged ``contested`` and are grouped
    only by color, pickup month and amount, which keeps their rows out of the shuffle.
    ``filter_words`` sizes the prefilter that sets the flag; see ``flag_possible_matches``. With 0,
    the plan is a single scan and aggregation over all trips.
    """
    is_reversal = col("total_amount") < 0
    trips = delivered_df.withColumn("amount", F.abs("total_amount"))
    flagged_df = flag_possible_matches(
        trips.filter(is_reversal | F.expr(_ACCEPTED_PREDICATE)),
        trips.filter(is_reversal),
        [*TRIP_IDENTITY, "amount"],
        "contested",
        filter_words,
    )
    key_columns = [
        name if name == "color" else when(col("contested"), col(name)).alias(name)
        for name in TRIP_IDENTITY
    ]
    return (
        flagged_df.groupBy("contested", pickup_month(), *key_columns, "amount")
        .agg(
            count_if(is_reversal).alias("reversals"),
            count_if(~is_reversal).alias("originals"),
        )
        .withColumn("cancelled", least("reversals", "originals"))
    )


def summarize_reversal_matches(
    delivered_df: DataFrame, filter_words: int | None = None
) -> DataFrame:
    """Match reversals, which the quality rule drops, to the accepted trips they cancel."""
    reversed_trips_df = match_reversals(delivered_df, filter_words).filter(
        "contested AND reversals > 0"
    )
    return reversed_trips_df.drop("contested", "pickup_month")


def diff_deliveries(batch: Batch, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the rows whose occurrence counts differ between two deliveries of a batch.

    All declared columns are compared, without applying the quality rule. An updated trip appears
    twice: once with its old values and once with its new values.
    """
    is_new = col("_is_new")
    return (
        conform(old_df, batch)
        .withColumn("_is_new", lit(False))
        .unionByName(conform(new_df, batch).withColumn("_is_new", lit(True)))
        .groupBy(*batch.feed.columns)
        .agg(
            count_if(~is_new).alias("old_copies"), count_if(is_new).alias("new_copies")
        )
        .filter(col("old_copies") != col("new_copies"))
    )
