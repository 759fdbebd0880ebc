"""The landing layer, ``transient``: a raw copy of each source file, retained for later reloads."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, element_at

from farehouse import filesystem
from farehouse.operators.frames import union_all
from farehouse.periods import Month
from farehouse.session import run_in_parallel
from farehouse.sources.batches import Batch, monthly_batches
from farehouse.sources.folder import SourceFolder
from farehouse.sources.origins import Origin, reading
from farehouse.sqltext import column_definitions, quoted, sql_text
from farehouse.storage import ledger
from farehouse.storage.warehouse import Warehouse

LAYER = "transient"

# Enables the _SUCCESS marker, which distinguishes a complete write from an interrupted one.
_MARK_SUCCESS_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_ALTERNATE_FOLDER_SUFFIX = "__second"


def land_months(
    warehouse: Warehouse, source_folder: str, first_month: Month, last_month: Month
) -> list[Batch]:
    """Land every feed's files for an inclusive month range, and return their batches.

    A missing file raises an error before anything is written.
    """
    batches = monthly_batches(warehouse.feeds, first_month, last_month)
    land(warehouse, SourceFolder(warehouse.spark, source_folder).read_all(batches))
    return batches


def land(warehouse: Warehouse, source_dfs: Mapping[Batch, DataFrame]) -> None:
    """Create or replace each batch's landing table, preserving the source schema and all rows.

    Each table alternates between two folders. All files are staged in the inactive folders before
    any table is switched, so a corrupt file leaves every table unchanged. The previous copy remains
    available to in-flight readers until the next landing overwrites its folder.
    """
    spark = warehouse.spark

    def stage_batch(batch: Batch) -> tuple[Batch, Origin, str]:
        source_df = source_dfs[batch]
        origin = Origin.of_rows(source_dfs[batch])
        is_primary_active = _get_current_folder(warehouse, batch.name) == batch.name
        folder = (
            batch.name + _ALTERNATE_FOLDER_SUFFIX if is_primary_active else batch.name
        )
        with reading(origin.file_name or batch.name):
            writer = source_df.write.option(_MARK_SUCCESS_CONF, True)
            writer.parquet(warehouse.path(LAYER, folder), mode="overwrite")
        return batch, origin, folder

    def commit_batch(staged_batch: tuple[Batch, Origin, str]) -> None:
        batch, origin, folder = staged_batch
        ledger.begin_entry(warehouse, batch, origin)
        schema_ddl = column_definitions(dict(source_dfs[batch].dtypes))
        warehouse.record(LAYER, batch.name).write(
            {"folder": folder, "columns": schema_ddl}
        )
        open_table(warehouse, batch.name)

    run_in_parallel(
        spark, commit_batch, run_in_parallel(spark, stage_batch, source_dfs)
    )


def read_landed(
    warehouse: Warehouse, batches: Sequence[Batch]
) -> dict[Batch, DataFrame]:
    """Read each batch's landing table."""
    landed_dfs = run_in_parallel(
        warehouse.spark, lambda batch: open_table(warehouse, batch.name), batches
    )
    return dict(zip(batches, landed_dfs))


def list_landed_batch_names(warehouse: Warehouse) -> list[str]:
    """Return the sorted names of all fully landed batches."""
    folders = filesystem.list_subfolders(warehouse.spark, warehouse.path(LAYER))
    batch_names = {folder.removesuffix(_ALTERNATE_FOLDER_SUFFIX) for folder in folders}
    return sorted(name for name in batch_names if _get_current_folder(warehouse, name))


def open_table(warehouse: Warehouse, batch_name: str) -> DataFrame:
    """Read a landing table, re-registering it in case another session has replaced it."""
    if not (folder := _get_current_folder(warehouse, batch_name)):
        raise FileNotFoundError(f"{batch_name} has not been landed.")
    spark = warehouse.spark
    table_name = warehouse.sql_name(LAYER, batch_name)
    schema_ddl = warehouse.record(LAYER, batch_name).read()["columns"]
    location = sql_text(warehouse.path(LAYER, folder))
    spark.sql(f"DROP TABLE IF EXISTS {table_name}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({schema_ddl}) USING parquet LOCATION {location}"
    )
    return spark.table(table_name)


def describe_landed(warehouse: Warehouse, batches: Sequence[Batch]) -> DataFrame:
    """Return one row per landing table column with its position, type, row count and null count."""
    landed_dfs = {
        batch.name: df for batch, df in read_landed(warehouse, batches).items()
    }
    values_sql = ", ".join(
        f"({sql_text(table_name)}, {sql_text(column_name)}, {ordinal}, {sql_text(data_type)}, {table_index})"
        for table_index, (table_name, df) in enumerate(landed_dfs.items())
        for ordinal, (column_name, data_type) in enumerate(df.dtypes, start=1)
    )
    columns_df = warehouse.spark.sql(
        f"VALUES {values_sql} AS listed (table_name, column_name, ordinal, data_type, place)"
    )

    # Count nulls by column position so that tables with different schemas share one aggregation.
    max_columns = max(len(df.columns) for df in landed_dfs.values())
    flag_columns = [f"null_{index}" for index in range(max_columns)]

    def select_null_flags(table_index: int, df: DataFrame) -> DataFrame:
        null_checks = [f"{quoted(name)} IS NULL" for name in df.columns]
        padding = ["false"] * (max_columns - len(null_checks))
        return df.selectExpr(str(table_index), *null_checks, *padding).toDF(
            "place", *flag_columns
        )

    counts_df = (
        union_all(
            select_null_flags(table_index, df)
            for table_index, df in enumerate(landed_dfs.values())
        )
        .groupBy("place")
        .agg(
            count("*").alias("row_count"),
            array(*map(count_if, flag_columns)).alias("nulls"),
        )
    )
    return (
        columns_df.join(counts_df, "place", "left")
        .withColumn("null_count", element_at("nulls", col("ordinal")))
        .drop("place", "nulls")
        .fillna(0, ["row_count", "null_count"])
    )


def _get_current_folder(warehouse: Warehouse, batch_name: str) -> str | None:
    """Return a batch's active landing folder, or None if it is missing or incomplete."""
    folder = warehouse.record(LAYER, batch_name).read().get("folder")
    if folder and filesystem.exists(
        warehouse.spark, warehouse.path(LAYER, folder, "_SUCCESS")
    ):
        return folder
    return None
