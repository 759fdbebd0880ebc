"""Read corpus tables and materialize intermediate results."""

from pyspark.sql import DataFrame, SparkSession

from farehouse import filesystem
from farehouse.session import checkpoint_dataframe, get_checkpoint_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a folder on any file system accessible to Spark."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to temporary Parquet files on shared storage and read it back.

    The files are kept until the application ends. Like a checkpoint, they survive executor loss,
    but they are smaller and support column pruning.
    """
    spark = df.sparkSession
    path = f"{filesystem.create_temp_folder(spark, get_checkpoint_dir(spark))}/rows"
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def join_skewed_aggregate(
    df: DataFrame, aggregate_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join rows to an aggregate on its grouping keys, where one key may hold a third of the rows.

    A direct join would reuse the aggregate's partitioning and process a hot key in a single task.
    Checkpointing the aggregate makes both sides shuffle, so AQE can split the skewed partition.
    """
    return df.join(checkpoint_dataframe(aggregate_df), join_keys)
