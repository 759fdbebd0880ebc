"""Resample sources to target mixture weights using entropy balancing (Hainmueller, 2012).

Each document gets a sampling *rate*, its expected number of copies. The rates minimise relative
entropy from one copy per document, subject to the per-source token targets and the copy limit. The
convex dual has one Lagrange multiplier per source, its exponential *tilt*, and gives

    rate = min(max_copies, exp(tilt * size)).

The tilts are solved by Newton's method, with one Spark aggregation per step for the gradient and
Hessian. Long documents are reweighted most, so a target is met by changing few documents.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    shiftleft,
    shiftright,
    struct,
    when,
)

from farehouse.llm.columns import (
    deterministic_uniform,
    unique_column_name,
    extract_words,
)
from farehouse.operators.frames import join_null_safe
from farehouse.session import checkpoint_dataframe

Source = str | None

# Per-source statistics are collected to the driver and broadcast, so cap the number of sources.
MAX_SOURCES = 100_000

_TOLERANCE = 1e-5
_MAX_NEWTON_STEPS = 100
_PRIORITY_BITS = 36
_DIGIT_BITS = 12


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float],
    epochs: float = 1.0,
    max_copies: int = 2,
    *,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count for a mixture ``epochs`` times the size of the corpus.

    Adds ``size`` (the word count, unless a custom ``size`` is given), the ``source_size`` and
    ``target`` of the document's ``source``, its ``rate``, and ``copies`` (the rate rounded down or
    up). Each source's total is within half a document of its target. Text is never shuffled.

    A null source is treated as a separate source. Sources without a weight and documents of size 0,
    such as null or empty texts, get no copies. Rows with the same ID, source and text are all
    counted, but are rounded together as one document; null IDs are treated like any other value.
    Other columns are preserved unless an output column overwrites them. Empty input returns an
    empty DataFrame.
    """
    if max_copies < 1 or epochs < 0 or min(weights.values(), default=0) < 0:
        raise ValueError(
            "Weights and epochs can't be negative, and max_copies must be positive."
        )
    size = F.size(extract_words(col("text"))) if size is None else size
    sized_df = docs.withColumn("size", greatest(size, lit(0)).cast("long"))
    draw = deterministic_uniform(lit(seed), "doc_id", "source", "text")
    doc_stats_df = checkpoint_dataframe(
        sized_df.select("source", "size", draw.alias("draw"))
    )

    histogram_df = checkpoint_dataframe(
        doc_stats_df.groupBy("source", "size").agg(F.sum("size").alias("tokens"))
    )
    source_sizes = dict(
        _collect_per_source(histogram_df.groupBy("source").agg(F.sum("tokens")))
    )
    targets = allocate_source_targets(
        source_sizes, weights, epochs * sum(source_sizes.values()), max_copies
    )
    params_df = _solve_tilts(histogram_df, source_sizes, targets, max_copies)
    rates_df = _join_source_params(doc_stats_df, params_df).withColumn(
        "rate", _sampling_rate(col("tilt"), max_copies)
    )
    params_df = checkpoint_dataframe(
        join_null_safe(
            params_df, _compute_rounding_cutoffs(rates_df), ["source"], "left"
        )
    )

    temp_col = unique_column_name(sized_df, "plan")
    params = col(temp_col)
    rate = _sampling_rate(params["tilt"], max_copies)
    should_round_up = coalesce(
        _sampling_priority(rate, draw) < params["cutoff"], lit(False)
    )
    broadcast_params_df = broadcast(params_df.select(struct("*").alias(temp_col)))
    return (
        sized_df.join(broadcast_params_df, col("source").eqNullSafe(params["source"]))
        .withColumns(
            {
                "source_size": params["source_size"],
                "target": params["target"],
                "rate": rate,
            }
        )
        .withColumn("copies", (floor(rate) + should_round_up.cast("int")).cast("int"))
        .drop(temp_col)
    )


def explode_copies(mix_df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times."""
    temp_col = unique_column_name(mix_df, "copy")
    return mix_df.withColumn(
        temp_col, explode(array_repeat(lit(0), col("copies")))
    ).drop(temp_col)


def get_sorted_sources(docs: DataFrame) -> list[Source]:
    """Return the distinct sources in code point order, with null last."""
    return [
        source for (source,) in _collect_per_source(docs.select("source").distinct())
    ]


def allocate_source_targets(
    source_sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_copies: int,
) -> dict[Source, float]:
    """Allocate ``total`` tokens by weight, redistributing any source's shortfall to the others."""
    targets = dict.fromkeys(source_sizes, 0.0)
    active_sources = [source for source in source_sizes if weights.get(source, 0) > 0]
    active_sources.sort(key=lambda source: source_sizes[source] / weights[source])
    remaining_weights = np.cumsum(
        [weights[source] for source in reversed(active_sources)]
    )[::-1]
    for source, remaining_weight in zip(active_sources, remaining_weights):
        allocation = max(total, 0) * weights[source] / remaining_weight
        targets[source] = float(min(allocation, max_copies * source_sizes[source]))
        total -= targets[source]
    return targets


def _solve_tilts(
    histogram_df: DataFrame,
    source_sizes: Mapping[Source, int],
    targets: Mapping[Source, float],
    max_copies: int,
) -> DataFrame:
    """Return one row per source with the tilt at which its expected token count meets its target.

    Each document has one source, so the Hessian is diagonal. The ``max_copies`` cap makes the
    gradient non-smooth, so a Newton step that would leave the bracket falls back to bisection.
    """
    size = np.array(list(source_sizes.values()), np.int64)
    target = np.array([targets[source] for source in source_sizes], np.float64)
    source_table = pa.table(
        {
            "source": pa.array(list(source_sizes), pa.string()),
            "place": np.arange(len(size)),
            "source_size": size,
            "target": target,
        }
    )
    # Every non-empty document has at least one token, so these bounds bracket the solution.
    low = np.log(np.clip(target / np.maximum(size, 1), np.finfo(float).tiny, 1)) - 1
    high = np.full(len(size), math.log(max_copies) + 1)
    tilt = np.select([target == 0, target >= max_copies * size], [-np.inf, high], 0.0)

    rate = _sampling_rate(col("tilt"), max_copies)
    sampled_tokens = rate * col("tokens")
    derivative = when(
        (rate < max_copies) | (col("tilt") == 0), sampled_tokens * col("size")
    ).otherwise(0.0)
    for _ in range(_MAX_NEWTON_STEPS):
        params_df = histogram_df.sparkSession.createDataFrame(
            source_table.append_column("tilt", [tilt])
        )
        totals_df = (
            _join_source_params(histogram_df, params_df)
            .groupBy("place")
            .agg(F.sum(sampled_tokens), F.sum(derivative))
        )
        _, expected_tokens, hessian = (
            np.array(sorted(totals_df.collect())).reshape(-1, 3).T
        )
        gradient = expected_tokens - target
        unconverged = np.abs(gradient) > _TOLERANCE * target
        if not unconverged.any():
            return params_df
        low = np.where(gradient < 0, tilt, low)
        high = np.where(gradient > 0, tilt, high)
        newton_tilt = tilt - gradient / np.maximum(hessian, _TOLERANCE)
        next_tilt = np.where(
            (low < newton_tilt) & (newton_tilt < high), newton_tilt, (low + high) / 2
        )
        # Round to float32 to mask differences in summation order, keeping reruns deterministic.
        tilt = np.where(unconverged, next_tilt.astype(np.float32), tilt)
    raise ArithmeticError(f"The tilts didn't settle in {_MAX_NEWTON_STEPS} steps.")


def _compute_rounding_cutoffs(rates_df: DataFrame) -> DataFrame:
    """Compute the per-source priority cutoff below which rates are rounded up to meet the target.

    The cutoff is a weighted quantile. It is found by radix selection, aggregating one digit per
    pass, so a source's documents never need to be sorted or collected.
    """
    shortfall = F.round(F.max("target")) - F.sum(floor("rate") * col("size"))
    cutoffs_df = rates_df.groupBy("source").agg(
        lit(0).alias("start"), greatest(shortfall, lit(0)).alias("wanted")
    )
    priorities_df = rates_df.select(
        "source", "size", _sampling_priority(col("rate"), col("draw")).alias("priority")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("source").orderBy("start")
    ) - col("tokens")
    for shift in range(_PRIORITY_BITS - _DIGIT_BITS, -1, -_DIGIT_BITS):
        bucket_start = shiftleft(shiftright("priority", shift), shift).alias("start")
        cutoffs_df = (
            _join_source_params(priorities_df, checkpoint_dataframe(cutoffs_df))
            .filter(
                (col("priority") - col("start")).between(
                    0, 2 ** (shift + _DIGIT_BITS) - 1
                )
            )
            .groupBy("source", "wanted", bucket_start)
            .agg(F.sum("size").alias("tokens"))
            .withColumn("wanted", col("wanted") - preceding_tokens)
            .filter(col("wanted") >= 0)
            .groupBy("source")
            .agg(F.max(struct("start", "wanted", "tokens")).alias("last"))
            .select("source", "last.*")
        )
    return cutoffs_df.selectExpr(
        "source", "start + int(2 * wanted >= tokens) AS cutoff"
    )


def _sampling_rate(tilt: Column, max_copies: int) -> Column:
    size = col("size")
    return when(size > 0, least(exp(tilt * size), lit(float(max_copies)))).otherwise(
        0.0
    )


def _sampling_priority(rate: Column, draw: Column) -> Column:
    """Return a document's priority for rounding up (lowest first), or null for an integer rate.

    Uses Pareto sampling (Rosén, 1997): the probability of rounding up is the fractional part of
    the rate, while the sampled total stays fixed.
    """
    fraction = rate % 1
    down_weight = draw * (1 - fraction)
    up_weight = fraction * (1 - draw)
    return when(
        fraction > 0,
        floor(down_weight / (down_weight + up_weight) * (2**_PRIORITY_BITS - 1)),
    )


def _join_source_params(rows: DataFrame, params_df: DataFrame) -> DataFrame:
    return join_null_safe(rows, broadcast(params_df), ["source"], "inner")


def _collect_per_source(rows: DataFrame) -> list[tuple]:
    collected = rows.orderBy(asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
    if len(collected) > MAX_SOURCES:
        raise ValueError(
            f"A mix can weigh {MAX_SOURCES} sources at most. Group them first."
        )
    return [tuple(row) for row in collected]
