"""Deterministically shuffle a corpus into shards using a Feistel permutation of its row numbers.

Rows are numbered once, in an order determined by their values. A keyed permutation then maps each
row number to a *position* in the shuffled order, where position ``p`` is slot ``p // shards`` of
shard ``p % shards``. Readers can therefore compute the row-to-slot mapping in either direction.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    expr,
    first,
    row_number,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from farehouse.llm.arrays import splitmix64_hash
from farehouse.llm.columns import unique_column_name
from farehouse.llm.tasks import ship_package

# Rows are numbered within hash ranges. Only the per-range row counts are collected to the driver.
_RANGE_BITS = 16

# Skew margin: only duplicate rows can push a range this far above twice the average size.
_CROWD = 1_000

_ROUNDS = 8
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class Permutation:
    """A seeded permutation of the integers in ``[0, size)`` that needs no lookup table.

    A Feistel network permutes all integers of an even bit width. Out-of-range results are permuted
    again (cycle walking), which takes fewer than four passes on average.
    """

    size: int
    seed: int = 0

    def positions(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to their shuffled positions."""
        return self._walk(row_numbers, self._round_keys())

    def numbers(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to row numbers."""
        return self._walk(positions, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        seeds = splitmix64_hash(np.full(_ROUNDS, self.seed % 2**64, np.uint64))
        return splitmix64_hash(seeds + np.arange(1, _ROUNDS + 1, dtype=np.uint64))

    def _walk(self, start: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(start).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(
                f"Only the numbers from 0 to {self.size - 1} are permuted."
            )
        half_bits = max(((self.size - 1).bit_length() + 1) // 2, 1)
        mask = 2**half_bits - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (splitmix64_hash(right ^ key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    rows: DataFrame, shards: int, seed: int = 0, keys: Sequence[str] | None = None
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot``. Shard sizes differ by at most one.

    The result depends only on the seed and the values of ``keys``, not on input order or
    partitioning. ``keys`` defaults to all sortable columns. Key values must be deterministic
    because the input is scanned twice: once to count rows and once to shuffle them.

    Nulls and strings of any length are supported. Duplicate rows each get their own slot; rows
    that tie on all keys are ordered arbitrarily. Input columns are preserved unless an added
    column overwrites them. Empty input returns an empty DataFrame.
    """
    if shards < 1:
        raise ValueError("There must be one shard at least.")
    if keys is None:
        keys = [
            name
            for name, dtype in rows.dtypes
            if "map<" not in dtype and "variant" not in dtype
        ]
    position_col = unique_column_name(rows, "position")
    numbered_df, row_count = number_rows(rows, keys, position_col)
    permutation = Permutation(row_count, seed)
    ship_package(rows.sparkSession)

    @arrow_udf("bigint")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.positions(row_numbers.to_numpy()))

    shard_cols = {
        "shard": expr(f"int({position_col} % {shards})"),
        "slot": expr(f"{position_col} DIV {shards}"),
    }
    return (
        numbered_df.withColumn(position_col, permute(position_col))
        .withColumns(shard_cols)
        .drop(position_col)
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write a new Parquet table with one file per ``shard=S/part=P`` partition, sorted by slot.

    Shards are split into parts of ``rows_per_file`` rows so that no task has to write an entire
    shard. An existing ``part`` column is overwritten.
    """
    parts_df = sharded_df.withColumn("part", expr(f"slot DIV {rows_per_file}"))
    sorted_df = parts_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(path)


def number_rows(
    rows: DataFrame, keys: Sequence[str], name: str
) -> tuple[DataFrame, int]:
    """Add zero-based row numbers ordered by key hash, and return the DataFrame and its row count.

    Each hash range is sorted independently and offset by the row count of all preceding ranges.
    """
    aliases = {column: f"value_{index}" for index, column in enumerate(rows.columns)}
    key_cols = [col(aliases[key]) for key in keys]
    order = [xxhash64(*key_cols), *key_cols]
    bucketed_df = rows.toDF(*aliases.values())
    bucketed_df = bucketed_df.withColumn(
        "range", shiftright(order[0], 64 - _RANGE_BITS)
    )

    ranges = bucketed_df.groupBy("range").count().toArrow().sort_by("range")
    counts = ranges["count"].to_numpy()
    is_skewed = counts > 2 * counts.sum() / 2**_RANGE_BITS + _CROWD
    ranges = ranges.select(["range"]).append_column(
        "start", [np.cumsum(counts) - counts]
    )

    def number_selected_ranges(
        range_mask: np.ndarray, add_row_numbers: Callable[..., DataFrame]
    ) -> DataFrame:
        offsets_df = rows.sparkSession.createDataFrame(ranges.filter(range_mask))
        numbered_df = add_row_numbers(
            bucketed_df.join(broadcast(offsets_df), "range"), order
        )
        return numbered_df.select(*aliases.values(), "number").toDF(*aliases, name)

    result_df = number_selected_ranges(~is_skewed, _number_rows_in_ranges)
    if is_skewed.any():
        result_df = result_df.union(
            number_selected_ranges(is_skewed, _number_rows_with_duplicates)
        )
    return result_df, int(counts.sum())


def _number_rows_in_ranges(bucketed_df: DataFrame, order: list[Column]) -> DataFrame:
    index_in_range = row_number().over(Window.partitionBy("range").orderBy(*order)) - 1
    return bucketed_df.withColumn("number", col("start") + index_in_range)


def _number_rows_with_duplicates(
    bucketed_df: DataFrame, order: list[Column]
) -> DataFrame:
    """Number skewed ranges by aggregating duplicates into counts, then exploding them in blocks."""
    window = (
        Window.partitionBy("range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Spark can't group by every data type, so group by each row's JSON serialization.
    return (
        bucketed_df.groupBy(
            to_json(struct(*bucketed_df.columns), _TIMESTAMP_FORMAT_OPTIONS)
        )
        .agg(
            count("*").alias("count"),
            *[first(name).alias(name) for name in bucketed_df.columns],
        )
        .withColumn("stop", col("start") + F.sum("count").over(window))
        .selectExpr(
            "*", f"explode(sequence(stop - count, stop - 1, {_CROWD})) AS block"
        )
        .repartition("block")
        .selectExpr(
            "*",
            f"explode(sequence(block, least(block + {_CROWD}, stop) - 1)) AS number",
        )
    )
