"""DataFrame helpers for unions, joins and dimension grids."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, explode, lit

from farehouse.session import checkpoint_dataframe

# Lookup tables have a few numeric columns, so this many rows take about 100 MB as a hash table.
MAX_BROADCAST_ROWS = 1_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def build_dimension_grid(
    spark: SparkSession, **dimensions: Sequence | Column
) -> DataFrame:
    """Build the Cartesian product of constant dimension values, such as colors and dates.

    Reports join their counts to this grid to include groups with no trips.
    """
    grid_df = spark.range(1, numPartitions=1)
    for name, values in dimensions.items():
        array = values if isinstance(values, Column) else lit(list(values))
        grid_df = grid_df.withColumn(name, explode(array))
    return grid_df.select(*dimensions)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join using null-safe equality on the join keys."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def distinct_except(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Return the distinct rows that are not in ``known``. Null equals null, and NaN equals NaN.

    Uses a single aggregation instead of the join and aggregation of ``subtract``, so each side is
    shuffled once, after map-side deduplication.
    """
    return (
        rows.withColumn("_known", lit(False))
        .unionByName(known.withColumn("_known", lit(True)))
        .groupBy(*rows.columns)
        .agg(bool_or("_known").alias("_known"))
        .filter(~col("_known"))
        .drop("_known")
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint a narrow aggregate and add a broadcast hint if it is small enough.

    A broadcast join avoids shuffling the trips, so key skew has no cost. Larger aggregates use a
    sort-merge join, where adaptive query execution splits skewed partitions.
    """
    df = checkpoint_dataframe(rows)
    return df.hint("broadcast" if df.count() <= MAX_BROADCAST_ROWS else "merge")
