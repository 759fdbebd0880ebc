"""Crash-safe compaction of fragmented partitions into fewer files.

Spark overwrites a partition by deleting the old directory and then moving the new one into place,
so a crash between the two steps would lose data. Compaction therefore writes the compacted files to
a staging table first, and clears it only after the target table has been fully written.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    least,
    lit,
    pmod,
    struct,
    to_json,
)

from farehouse import filesystem
from farehouse.operators.frames import join_null_safe, broadcast_if_small
from farehouse.storage.table import Table

TARGET_FILE_BYTES = 128 * 1024 * 1024

_STAGING_SUFFIX = "__compacting"

# Tasks sort rows uncompressed, at many times their size on disk. Small partitions are therefore
# packed into one task only up to this fraction of the target file size, or this many output files.
_TASK_FILL_RATIO = 0.25
_FILES_PER_TASK = 16


def compact(table: Table, target_file_bytes: int = TARGET_FILE_BYTES) -> int:
    """Compact partitions whose file count can be at least halved; return the number compacted.

    Other partitions are neither read nor written, and the data is unchanged. Regardless of table
    size, each task processes at most about ``target_file_bytes`` of on-disk data.
    """
    if not table.partitions():
        return 0
    label = to_json(struct(*table.partition_by))
    plan_df = broadcast_if_small(_plan_compaction(table, target_file_bytes))
    task_ends = dict(
        plan_df.select(label, col("_first_task") + col("_pieces")).collect()
    )
    if not task_ends:
        return 0

    # Assign rows to tasks round-robin by row index, offset by a hash of the file name. This splits
    # a skewed date evenly, even with identical rows or very small files, and is deterministic
    # across task retries.
    df = table.read().filter(label.isin(*task_ends))
    df = df.withColumn(
        "_place", col("_metadata.row_index") + F.hash("_metadata.file_name")
    )
    compacted_df = (
        join_null_safe(df, plan_df, table.partition_by, "inner")
        .withColumn(
            "_task", (col("_first_task") + pmod("_place", "_pieces")).cast("int")
        )
        .repartitionById(max(task_ends.values()), "_task")
    )
    staging = table.spare(_STAGING_SUFFIX)
    staging.overwrite(compacted_df)
    try:
        table.overwrite_partitions(staging.read())
    except Exception:
        recover(table)
        raise
    staging.clear()
    return len(task_ends)


def recover(table: Table) -> None:
    """Restore partitions that lost rows in an interrupted compaction from the staging table.

    This must run before any other write to the table, so the warehouse calls it when opening one.
    Comparing row counts makes it safe after a failure at any step: a partially staged copy never
    has more rows than its source partition.
    """
    if not filesystem.exists(table.spark, table.location + _STAGING_SUFFIX):
        return
    staging = table.spare(_STAGING_SUFFIX)
    if not (keys := staging.keys()):
        return
    cols = table.partition_by
    staged_counts = staging.read().groupBy(*cols).agg(count("*").alias("saved"))
    target_counts = table.read(keys).groupBy(*cols).agg(count("*").alias("present"))
    incomplete = join_null_safe(staged_counts, target_counts, cols, "left").filter(
        "saved > coalesce(present, 0)"
    )
    table.overwrite_partitions(
        join_null_safe(staging.read(), broadcast_if_small(incomplete), cols, "semi")
    )
    staging.clear()


def _plan_compaction(table: Table, target_file_bytes: int) -> DataFrame:
    """Assign each fragmented partition ``_pieces`` write tasks, starting at ``_first_task``.

    Task IDs come from a running total of sizes, since hash partitioning would assign several full
    files to some tasks. The windows process one row per table partition, regardless of table size.
    """
    num_cores = table.spark.sparkContext.defaultParallelism
    bytes_per_core = F.sum("_bytes").over(Window.partitionBy()) / num_cores
    weight = col("_bytes") / least(
        bytes_per_core, lit(_TASK_FILL_RATIO * target_file_bytes)
    )
    largest_first = Window.orderBy(desc("_bytes"), *table.partition_by)
    task_offset = F.sum("_tasks").over(
        largest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        table.files()
        .groupBy(*table.partition_by)
        .agg(count("*").alias("_files"), F.sum("length").alias("_bytes"))
        .withColumn("_pieces", ceil(col("_bytes") / target_file_bytes))
        .filter(col("_files") >= 2 * col("_pieces"))
        .withColumn(
            "_tasks", least("_pieces", greatest(weight, lit(1 / _FILES_PER_TASK)))
        )
        .withColumn("_first_task", floor(coalesce(task_offset, lit(0))))
        .select(*table.partition_by, "_pieces", "_first_task")
    )
