"""Tests for replace, append, delete and compaction on partitioned tables."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id, udf, when

from farehouse import YELLOW, Warehouse
from farehouse.plans import bronze
from farehouse.session import run_in_parallel
from farehouse.storage.compaction import compact
from farehouse.storage.rewriting import rewrite_partitions
from farehouse.storage.table import Table
from tests.building import (
    YELLOW_FEBRUARY,
    YELLOW_JANUARY,
    list_data_files,
    open_warehouse,
    make_trip,
)
from tests.comparing import collect_sorted_rows

COLUMNS = {"batch": "string", "day": "date", "value": "int"}
FIRST, SECOND = date(2023, 1, 1), date(2023, 1, 2)
ROWS = [("a", None, 0), ("a", FIRST, 1), ("a", SECOND, 2), ("b", FIRST, 3)]


@pytest.fixture
def frame(spark):
    return lambda rows: spark.createDataFrame(rows, "batch string, day date, value int")


@pytest.fixture
def table(warehouse, frame):
    table = warehouse.table("test", "rows", COLUMNS, ["batch", "day"])
    table.append(frame(ROWS))
    return table


@pytest.fixture(params=["static", "dynamic"])
def either_overwrite_mode(request, spark):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", request.param)
    yield
    spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


@pytest.mark.usefixtures("either_overwrite_mode")
def test_replace_drops_stale_partitions_for_key(table, frame):
    table.replace(["a"], frame([("a", FIRST, 9)]))
    assert collect_sorted_rows(table.read()) == [("a", FIRST, 9), ("b", FIRST, 3)]
    assert table.partitions() == {("a", "2023-01-01"), ("b", "2023-01-01")}

    table.replace(["a"], frame([]))
    assert collect_sorted_rows(table.read()) == [("b", FIRST, 3)]


def test_replace_evaluates_input_once(spark, table):
    evaluation_count = spark.sparkContext.accumulator(0)

    @udf("date")
    def counting_day_udf():
        evaluation_count.add(1)
        return FIRST

    columns = {"batch": lit("a"), "day": counting_day_udf(), "value": lit(9)}
    table.replace(["a"], spark.range(1).withColumns(columns))
    assert evaluation_count.value == 1
    assert collect_sorted_rows(table.read(["a"])) == [("a", FIRST, 9)]


def test_append_matches_columns_by_name(table, frame):
    table.append(frame([("b", FIRST, 4)]).select("value", "day", "batch"))
    assert collect_sorted_rows(table.read()) == [*ROWS, ("b", FIRST, 4)]


def test_delete_is_idempotent_and_ignores_unknown_keys(table):
    for key in ("a", "a", "never loaded"):
        table.delete([key])
        assert collect_sorted_rows(table.read()) == [("b", FIRST, 3)]


def test_bulk_partition_drop_persists_with_concurrent_append(warehouse, table, frame):
    days = [SECOND + timedelta(days=offset) for offset in range(1, 25)]
    table.append(frame([("a", day, 5) for day in days]))
    writes = [
        lambda: table.drop({("a", day.isoformat()) for day in days}),
        lambda: table.append(frame([("c", day, 6) for day in days])),
    ]
    run_in_parallel(warehouse.spark, lambda write: write(), writes)
    reopened_warehouse = open_warehouse(warehouse.spark, warehouse.location)
    reopened_table = reopened_warehouse.table("test", "rows", COLUMNS, ["batch", "day"])
    assert collect_sorted_rows(reopened_table.read()) == [
        *ROWS,
        *[("c", day, 6) for day in days],
    ]
    assert reopened_table.partitions() == table.partitions()
    assert not Path(table.location.removeprefix("file:"), "_temporary").exists()


def test_partition_key_supports_path_and_sql_special_characters(table, frame):
    key = "it's 50%/a=b"
    table.replace([key], frame([(key, FIRST, 5)]))
    assert table.keys() == {"a", "b", key}
    table.delete([key])
    assert collect_sorted_rows(table.read()) == ROWS


def test_failed_overwrite_preserves_existing_rows(table, frame):
    failing_expr = when(col("value") == 3, raise_error("bad row")).otherwise(7)
    with pytest.raises(Exception, match="bad row"):
        table.overwrite(frame(ROWS).withColumn("value", failing_expr))
    assert collect_sorted_rows(table.read()) == ROWS


def test_new_catalog_reads_only_current_rows_after_overwrite(warehouse, table, frame):
    table.overwrite(frame([("a", SECOND, 8), ("c", None, 9)]))
    reopened_warehouse = open_warehouse(warehouse.spark, warehouse.location)
    reopened_table = reopened_warehouse.table("test", "rows", COLUMNS, ["batch", "day"])
    assert collect_sorted_rows(reopened_table.read()) == [
        ("a", SECOND, 8),
        ("c", None, 9),
    ]


def test_new_table_has_no_files(warehouse):
    assert warehouse.bronze(YELLOW).files().isEmpty()
    assert compact(warehouse.bronze(YELLOW)) == 0


def test_reusing_warehouse_name_for_different_location_raises(warehouse, tmp_path):
    warehouse.silver()
    conflicting_warehouse = Warehouse(
        warehouse.spark, str(tmp_path / "other"), name=warehouse.name
    )
    with pytest.raises(ValueError, match="Choose another name"):
        conflicting_warehouse.silver()


class SimulatedCrash(BaseException):
    """Simulates process termination by bypassing ``except Exception`` handlers."""


def test_interrupted_rewrite_completes_on_reopen(warehouse, table):
    def delete_then_crash(*_args):
        table.delete(["a"])
        raise SimulatedCrash

    table.supersede = delete_then_crash
    old_partitions = {
        partition for partition in table.partitions() if partition[0] == "a"
    }
    with pytest.raises(SimulatedCrash):
        rewrite_partitions(table, old_partitions, table.read(["a"]).filter("value < 2"))
    reopened_warehouse = open_warehouse(warehouse.spark, warehouse.location)
    reopened_table = reopened_warehouse.table("test", "rows", COLUMNS, ["batch", "day"])
    assert collect_sorted_rows(reopened_table.read()) == [
        row for row in ROWS if row[2] != 2
    ]


def test_truncated_record_falls_back_to_previous_value(warehouse, tmp_path):
    record = warehouse.record("fact")
    record.write({"value": 1})
    (tmp_path / "warehouse" / "_records" / "fact" / "000001.json").write_text('{"val')
    assert record.read() == {"value": 1}
    record.write({"value": 3})
    assert record.read() == {"value": 3}


@pytest.fixture
def fragmented(warehouse, inbox):
    """Yellow bronze table with two multi-file January partitions and a single February file."""
    files = inbox.deliver(YELLOW_JANUARY, [make_trip(), make_trip(None)] * 8)
    bronze.load(warehouse, files | inbox.deliver(YELLOW_FEBRUARY, [make_trip()]))
    table = warehouse.bronze(YELLOW)
    table.overwrite_partitions(table.read([YELLOW_JANUARY.name]).repartition(6))
    return table


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_data(fragmented):
    original_rows = collect_sorted_rows(fragmented.read())
    original_files = list_data_files(fragmented)
    assert compact(fragmented) == 2
    assert collect_sorted_rows(fragmented.read()) == original_rows
    assert len(list_data_files(fragmented)) == 3
    assert original_files & list_data_files(fragmented) == {
        path for path in original_files if "2023_02" in path
    }
    assert compact(fragmented) == 0


def test_compaction_splits_partition_exceeding_target_file_size(warehouse, frame):
    table = warehouse.table("test", "rows", COLUMNS, ["batch", "day"])
    table.append(frame([("a", FIRST, 1)] * 200).coalesce(1).repartition(20))
    total_bytes = table.files().agg(F.sum("length")).first()[0]
    assert compact(table, target_file_bytes=total_bytes // 5) == 1
    assert 1 < len(list_data_files(table)) <= 6
    assert table.read().count() == 200


@pytest.fixture
def task_rows(monkeypatch):
    """Record per-task row counts for every full table overwrite, including staging tables."""
    row_counts = []
    original_overwrite = Table.overwrite

    def overwrite_spy(table, df):
        row_counts.extend(
            count for _, count in df.groupBy(spark_partition_id()).count().collect()
        )
        original_overwrite(table, df)

    monkeypatch.setattr(Table, "overwrite", overwrite_spy)
    return row_counts


@pytest.mark.parametrize("days", [12, 36])
def test_compaction_uses_one_task_per_target_size_file(
    warehouse, frame, task_rows, days
):
    table = warehouse.table("test", "rows", COLUMNS, ["batch", "day"])
    for value in (1, 2):
        table.append(
            frame([("a", FIRST + timedelta(days=day), value) for day in range(days)])
        )
    original_rows = collect_sorted_rows(table.read())
    max_file_bytes = table.files().agg(F.max("length")).first()[0]
    assert compact(table, target_file_bytes=2 * max_file_bytes) == days
    assert task_rows == [2] * days
    assert collect_sorted_rows(table.read()) == original_rows
    assert len(list_data_files(table)) == days


def test_compaction_balances_small_partitions_across_cores(warehouse, frame, task_rows):
    cores = warehouse.spark.sparkContext.defaultParallelism
    table = warehouse.table("test", "rows", COLUMNS, ["batch", "day"])
    for value in (1, 2):
        table.append(
            frame(
                [("a", FIRST + timedelta(days=day), value) for day in range(4 * cores)]
            )
        )
    assert compact(table) == 4 * cores
    assert task_rows == [8] * cores
    assert len(list_data_files(table)) == 4 * cores


def test_compaction_splits_large_partition_of_single_row_files(
    warehouse, frame, task_rows
):
    table = warehouse.table("test", "rows", COLUMNS, ["batch", "day"])
    table.append(
        frame([("a", None, value) for value in range(60)]).repartitionById(60, "value")
    )
    original_rows = collect_sorted_rows(table.read())
    max_file_bytes = table.files().agg(F.max("length")).first()[0]
    assert compact(table, target_file_bytes=20 * max_file_bytes) == 1
    assert len(task_rows) == 3 and max(task_rows) < 45
    assert collect_sorted_rows(table.read()) == original_rows


@pytest.mark.parametrize("old_files_are_gone", [False, True])
def test_interrupted_compaction_recovers_without_data_loss(
    warehouse, fragmented, old_files_are_gone
):
    original_rows = collect_sorted_rows(fragmented.read())

    def crash_on_overwrite(_df):
        if old_files_are_gone:
            fragmented.delete([YELLOW_JANUARY.name])
        raise SimulatedCrash

    fragmented.overwrite_partitions = crash_on_overwrite
    with pytest.raises(SimulatedCrash):
        compact(fragmented)

    reader = open_warehouse(warehouse.spark, warehouse.location, read_only=True)
    remaining_files = list_data_files(fragmented)
    assert list_data_files(reader.bronze(YELLOW)) == remaining_files
    writer = open_warehouse(warehouse.spark, warehouse.location)
    assert collect_sorted_rows(writer.bronze(YELLOW).read()) == original_rows
