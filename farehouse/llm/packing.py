"""Pack document chunks into training sequences with an island-model grouping genetic algorithm.

Chunks are stratified by length into bounded-size *pools*. Each pool is representative of the corpus
and can be packed independently with almost no loss. Several *islands* evolve packings of each pool
in separate groups of a Spark stage. Between stages, each island's best packing migrates to the next.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_sort,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    reduce,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from farehouse.llm.columns import unique_column_name
from farehouse.llm.genetic import Island
from farehouse.llm.tables import materialize
from farehouse.llm.tasks import ship_package
from farehouse.session import checkpoint_dataframe

# Chunks are sorted by length only within random groups of about this many pools.
_POOLS_PER_GROUP = 16

# Islands are CPU-heavy but small in bytes, so by default Spark would put far more in one task.
_ISLANDS_PER_TASK = 256

_POPULATION_SCHEMA = (
    "pool bigint, island bigint, length array<bigint>, bin array<smallint>"
)
_MAX_POOL_SIZE = 2**15


@dataclass(frozen=True)
class EvolutionConfig:
    """Search settings. Each island generates ``children`` packings in each of ``epochs`` stages."""

    pool_size: int = 2048
    islands: int = 3
    population: int = 4
    epochs: int = 3
    children: int = 30
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.pool_size, self.islands, self.population, self.epochs) < 1:
            raise ValueError("Pools, islands, populations and epochs can't be empty.")
        if self.pool_size > _MAX_POOL_SIZE:
            raise ValueError(f"A pool holds {_MAX_POOL_SIZE} pieces at most.")


def pack_chunks(
    chunks: DataFrame, capacity: int, evolution: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Pack chunks contiguously by ``length``, adding each one's ``sequence_id`` and ``offset``.

    No sequence exceeds ``capacity``, and no pool uses more sequences than best-fit decreasing
    would. The result is deterministic for the same input and partitioning.

    Both columns are null if the length is null, non-positive or above the capacity. Duplicate rows
    and chunks of equal length are each placed separately. Other columns pass through unchanged
    unless an added column overwrites them. Empty input produces empty output.
    """
    key_col = unique_column_name(chunks, "key")
    placement_col = unique_column_name(chunks, "place")
    keyed = materialize(chunks.withColumn(key_col, monotonically_increasing_id()))
    length = col("length").cast("long")
    is_short = coalesce(length.between(1, capacity - 1), lit(False))
    short_chunks = keyed.filter(is_short)
    other_chunks = keyed.filter(~is_short)
    lengths = short_chunks.select(key_col, length).toDF("key", "length")
    pools = checkpoint_dataframe(_build_pools(lengths, evolution.pool_size))

    sequence_window = Window.partitionBy("pool", "bin").orderBy("key")
    fields = {"sequence_id": F.min("key"), "stop": F.sum("length")}
    placement_struct = struct(
        *[value.over(sequence_window).alias(name) for name, value in fields.items()]
    )
    placements = (
        pools.join(_find_best_packings(pools, capacity, evolution), "pool")
        .select("pool", inline(arrays_zip("key", "length", "bin")))
        .select(col("key").alias(key_col), placement_struct.alias(placement_col))
    )
    # A full-length chunk fills its own sequence, so its tokens don't need to be shuffled.
    fits = length.between(1, capacity)
    placement = col(placement_col)
    return (
        short_chunks.join(placements, key_col)
        .unionByName(other_chunks, allowMissingColumns=True)
        .withColumn(
            "sequence_id", when(fits, coalesce(placement["sequence_id"], col(key_col)))
        )
        .withColumn("offset", when(fits, coalesce(placement["stop"], length) - length))
        .drop(key_col, placement_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``token_ids`` per ``sequence_id`` and list its chunks' ``doc_ids`` and ``offsets``."""
    chunks = array_sort(collect_list(struct("offset", "doc_id", "token_ids")))
    token_ids = reduce("pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(chunks.alias("pieces"))
        .select("sequence_id", token_ids, "pieces.doc_id", "pieces.offset")
        .toDF("sequence_id", "token_ids", "doc_ids", "offsets")
    )


def _build_pools(chunks: DataFrame, pool_size: int) -> DataFrame:
    """Return one row per ``pool``, with arrays of its chunks' ``key`` and ``length``."""
    n_groups = chunks.count() // (pool_size * _POOLS_PER_GROUP) + 1
    group_window = Window.partitionBy("lot")
    rank = row_number().over(group_window.orderBy("length", xxhash64("key"), "key")) - 1
    n_pools = ceil(count("*").over(group_window) / pool_size)
    # Assign in snake order so the first pool doesn't get the shortest chunk of every round.
    pool_index = least(rank % (2 * n_pools), 2 * n_pools - 1 - rank % (2 * n_pools))
    return (
        chunks.withColumn("lot", pmod(xxhash64("key"), lit(n_groups)))
        .withColumn("pool", pool_index * n_groups + col("lot"))
        .groupBy("pool")
        .agg(sort_array(collect_list(struct("length", "key"))).alias("pieces"))
        .select("pool", "pieces.key", "pieces.length")
    )


def _find_best_packings(
    pools: DataFrame, capacity: int, evolution: EvolutionConfig
) -> DataFrame:
    """Return each ``pool``'s best packing across all islands, as an array of ``bin`` assignments."""
    ship_package(pools.sparkSession)
    individuals = pools.select(
        "pool",
        explode(sequence(lit(0).cast("long"), lit(evolution.islands - 1))).alias(
            "island"
        ),
        "length",
        lit(None).cast("array<smallint>").alias("bin"),
    )
    parallelism = pools.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        pools.count() * evolution.islands // _ISLANDS_PER_TASK, parallelism
    )
    for epoch in range(evolution.epochs):
        islands = individuals.repartition(n_partitions, "pool", "island").groupBy(
            "pool", "island"
        )
        individuals = islands.applyInArrow(
            _make_epoch_kernel(capacity, evolution, epoch), _POPULATION_SCHEMA
        )
    best = F.min(struct(array_max("bin"), "bin"))
    return individuals.groupBy("pool").agg(best["bin"].alias("bin"))


def _make_epoch_kernel(
    capacity: int, evolution: EvolutionConfig, epoch: int
) -> Callable[[pa.Table], pa.Table]:
    """Build a kernel that evolves one island's packings into a row per survivor plus one migrant."""

    def evolve(table: pa.Table) -> pa.Table:
        pool_id = table["pool"][0].as_py()
        island_id = table["island"][0].as_py()
        lengths = table["length"].drop_null()[0].values.to_numpy()
        rng = np.random.default_rng([evolution.seed, pool_id, island_id, epoch])
        island = Island(lengths, capacity, rng)
        input_packings = [
            packing.values.to_numpy() for packing in table["bin"].drop_null()
        ]
        input_packings.sort(key=np.ndarray.tobytes)
        population = [packing.astype(np.int64) for packing in input_packings] or [
            island.founder(disorder=0.05 * (island_id + i))
            for i in range(evolution.population)
        ]
        survivors = island.evolve(population, evolution.population, evolution.children)
        n_survivors = len(survivors)
        return pa.table(
            {
                "pool": [pool_id] * (n_survivors + 1),
                "island": [island_id] * n_survivors
                + [(island_id + 1) % evolution.islands],
                "length": [lengths] + [None] * n_survivors,
                "bin": [
                    packing.astype(np.int16) for packing in (*survivors, survivors[0])
                ],
            }
        )

    return evolve
