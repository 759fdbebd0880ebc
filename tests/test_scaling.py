"""Tests for report scalability, based on physical plans and Spark session behavior."""

import re
import threading

import pytest

from farehouse import session
from farehouse.analyses import ANALYSES
from farehouse.presets import build_file_layers
from farehouse.quality.deliveries import summarize_reversal_matches
from farehouse.reports import queries
from tests.comparing import assert_same_rows, physical_plan

SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.mark.parametrize("name", ANALYSES)
def test_analysis_avoids_cross_joins_and_python_udfs(spark, awkward, name):
    plan = physical_plan(
        ANALYSES[name](build_file_layers(spark, awkward, lineage=True))
    )
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]


def test_single_fleet_report_prunes_files_and_columns_and_pushes_down_date_filter(
    spark, sample
):
    plan = physical_plan(queries.monthly_average_amount(spark, sample))
    assert "yellow_tripdata" in plan and "green_tripdata" not in plan
    assert "PULocationID" not in plan
    pushed_filters = re.findall(r"PushedFilters: .*", plan)
    assert pushed_filters and all(
        "GreaterThanOrEqual(tpep_pickup_datetime" in line for line in pushed_filters
    )


def test_unfiltered_reversal_matching_scans_once_and_returns_same_rows(spark, awkward):
    delivered_df = build_file_layers(spark, awkward).delivered()
    unfiltered_df = summarize_reversal_matches(delivered_df, filter_words=0)
    assert physical_plan(unfiltered_df).count("Scan") == physical_plan(
        delivered_df
    ).count("Scan")
    assert "Broadcast" not in physical_plan(unfiltered_df)
    assert_same_rows(unfiltered_df, summarize_reversal_matches(delivered_df))


def test_checkpoints_use_configured_shared_directory(spark):
    checkpoint_dir = session.get_checkpoint_dir(spark)
    assert checkpoint_dir == spark.conf.get("spark.checkpoint.dir", checkpoint_dir)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_without_checkpoint_dir_raises(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda _key, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(spark)


def test_actions_run_concurrently_and_preserve_result_order(spark):
    start_barrier = threading.Barrier(3, timeout=30)

    def double(number):
        start_barrier.wait()
        return 2 * number

    assert session.run_in_parallel(spark, double, [3, 1, 2]) == [6, 2, 4]
    with pytest.raises(ZeroDivisionError):
        session.run_in_parallel(spark, lambda number: 1 / number, [1, 0])
