"""End-to-end CLI tests covering arguments, output and exit codes."""

from uuid import uuid4

import pytest

from farehouse import Batch, parse_feeds
from farehouse.cli import EXIT_CHECK_FAILED, main
from tests.building import GREEN_JANUARY, YELLOW_JANUARY, make_trip
from tests.comparing import collect_sorted_rows

JANUARY = ("2023-01", "2023-01")

SHUTTLE_FEED_TOML = """
[shuttle_rides]
color = "blue"
pickup_time = "left_at"
dropoff_time = "arrived_at"
guarded = ["price"]
columns = { left_at = "timestamp_ntz", arrived_at = "timestamp_ntz", price = "double" }
common = { total_amount = "price" }
"""


@pytest.fixture
def run(spark, inbox, tmp_path):
    """Return a CLI runner. Each call uses a new name, so like a new session it sees only stored files."""
    inbox.write(
        YELLOW_JANUARY,
        [make_trip(total_amount=10.0), make_trip(minutes=-1, total_amount=20.0)],
    )
    inbox.write(
        GREEN_JANUARY, [make_trip(total_amount=7.0), make_trip(total_amount=-7.0)]
    )

    def run_command(*args):
        warehouse_name = f"cli_{uuid4().hex}"
        args = [arg.format(name=warehouse_name) for arg in args]
        return main(
            [
                "--warehouse",
                str(tmp_path / "the warehouse"),
                "--name",
                warehouse_name,
                *args,
            ]
        )

    return run_command


@pytest.fixture
def result(spark, run, tmp_path):
    """Return a function that runs a command and collects its output rows."""

    def run_and_collect(*args):
        output_path = str(tmp_path / uuid4().hex)
        assert run(*args, "--output", output_path) == 0
        return collect_sorted_rows(spark.read.parquet(output_path))

    return run_and_collect


def test_reports_match_between_warehouse_and_source_files(run, result, inbox):
    assert run("refresh", inbox.path, *JANUARY) == 0
    averages = result("report", "monthly_average_amount", *JANUARY)
    assert averages == [("green", 2023, 1, 7.0), ("yellow", 2023, 1, 15.0)]
    for report_name in (
        "peak_hours",
        "batch_load_audit",
        "out_of_month_trips",
        "monthly_restatements",
    ):
        warehouse_rows = result("report", report_name, *JANUARY)
        assert warehouse_rows and warehouse_rows == result(
            "report", report_name, *JANUARY, "--source", inbox.path
        )


def test_builds_layers_individually(run, inbox, capsys):
    run("land", inbox.path, *JANUARY)
    run("bronze", *JANUARY)
    run("silver")
    assert run("check-layers") == EXIT_CHECK_FAILED
    run("gold")
    assert run("check-layers") == 0
    run("sql", "SELECT sum(total_amount) FROM {name}_gold.trips_by_hour")
    assert "37.0" in capsys.readouterr().out


def test_alert_fails_when_violations_exceed_threshold(run, inbox, capsys):
    run("stream", "bronze", inbox.path, "2023-01", "2023-12")
    assert run("alert") == EXIT_CHECK_FAILED
    assert "yellow: 1 trips end before they start" in capsys.readouterr().out
    assert run("alert", "--allowed", "1") == 0


def test_batches_are_corrected_withdrawn_and_published(run, result, inbox):
    run("update", inbox.path, "2023-01", "2023-12")
    inbox.write(YELLOW_JANUARY, [make_trip(total_amount=12.0)], correction=True)
    run("apply", inbox.path, "yellow", "2023-01")
    run("withdraw", "green", "2023-01")
    run("compact")
    run("publish", "--keep", "1")
    for layer in ("gold", "published"):
        query = f"SELECT color, total_amount FROM {{name}}_{layer}.trips_by_hour"
        assert result("sql", query) == [("yellow", 12.0)]
    assert [state for _, state, *_ in result("ledger")] == ["withdrawn", "loaded"]

    run("archive", "2023-02-01")
    assert result("sql", "SELECT total_amount FROM {name}_archive.yellow_tripdata") == [
        (12.0,)
    ]
    run("withdraw", "yellow", "2023-01")
    report_args = ("report", "monthly_average_amount", *JANUARY)
    assert result(*report_args) == []
    assert result(*report_args, "--published") == [("yellow", 2023, 1, 12.0)]


def test_builds_derived_tables_from_bronze(run, result, inbox):
    run("stream", "bronze", inbox.path, *JANUARY)
    run("trip-details")
    run("latest-trips", *JANUARY)
    run("route-summaries", *JANUARY)
    for table in ("trip_details", "latest_trips"):
        query = f"SELECT count(*), sum(dropoff_zone) FROM {{name}}_silver.{table}"
        assert result("sql", query) == [(3, 6)]
    assert {row[-1] for row in result("distinct-routes", *JANUARY)} == {1}


@pytest.mark.parametrize(
    ("job", "table", "rows"),
    [
        ("alerts", "alerts.reversed_trips", 1),
        ("distinct-trips", "silver.distinct_trips", 3),
        ("zone-demand", "gold.zone_demand", 2),
    ],
)
def test_streaming_output_is_queryable_in_later_run(
    run, result, inbox, job, table, rows
):
    run("stream", job, inbox.path, *JANUARY)
    assert result("sql", f"SELECT count(*) FROM {{name}}_{table}") == [(rows,)]


def test_diff_shows_rows_removed_by_correction(result, inbox):
    inbox.write(GREEN_JANUARY, [make_trip(total_amount=7.0)], correction=True)
    (removed_row,) = result("diff", inbox.path, "green", "2023-01")
    assert -7.0 in removed_row and removed_row[-2:] == (1, 0)


def test_check_files_fails_on_missing_month(run, inbox):
    assert run("check-files", inbox.path, *JANUARY) == 0
    assert run("check-files", inbox.path, "2023-01", "2023-02") == EXIT_CHECK_FAILED


def test_custom_feed_requires_only_config(run, result, inbox, tmp_path):
    config_path = tmp_path / "feeds.toml"
    config_path.write_text(SHUTTLE_FEED_TOML)
    batch = Batch(parse_feeds(SHUTTLE_FEED_TOML)["blue"], YELLOW_JANUARY.month)
    inbox.write(batch, [make_trip(total_amount=4.0), make_trip(total_amount=-4.0)])
    options = ("--feeds", str(config_path), "--colors", "blue,green")
    run(*options, "refresh", inbox.path, *JANUARY)
    query = "SELECT color, passenger_count, total_amount FROM {name}_silver.trips"
    assert result(*options, "sql", query) == [("blue", None, 4.0), ("green", 1.0, 7.0)]


def test_unknown_color_raises_usage_error(run):
    with pytest.raises(SystemExit):
        run("--colors", "mauve", "alert")
