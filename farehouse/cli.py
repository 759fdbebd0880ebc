"""Load, maintain, check and query a warehouse of monthly trip files."""

import logging
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from farehouse.analyses import ANALYSES
from farehouse.layers import FileLayers, PublishedLayers, StoredLayers
from farehouse.periods import Period, month_start
from farehouse.plans import (
    arrivals,
    bronze,
    changes,
    gold,
    landing,
    latest_trips,
    silver,
)
from farehouse.plans.refresh import refresh, register_layers
from farehouse.plans.releases import ReleaseManager
from farehouse.plans.retention import archive_before
from farehouse.quality import reconciliation, schema, time_order
from farehouse.quality.deliveries import diff_deliveries
from farehouse.reports import routes
from farehouse.session import build_session, checkpoint_dataframe
from farehouse.sources.batches import Batch, monthly_batches
from farehouse.sources.feeds import BUILT_IN_FEEDS, FLEETS, parse_feeds
from farehouse.sources.folder import SourceFolder
from farehouse.storage import ledger
from farehouse.storage.compaction import compact
from farehouse.storage.warehouse import Warehouse
from farehouse.streaming import jobs

# Exit code for a check that completed but found violations. Python exits with 1 on an error.
EXIT_CHECK_FAILED = 3

_STREAM_JOBS = {
    "bronze": jobs.ingest_bronze,
    "gold": jobs.maintain_gold,
    "bronze-and-gold": jobs.maintain_bronze_and_gold,
    "alerts": jobs.raise_time_order_alerts,
    "distinct-trips": jobs.append_distinct_trips,
    "zone-demand": jobs.track_zone_demand,
}

_ARGUMENTS = {
    "source": {"help": "folder with the monthly Parquet files"},
    "first": {"type": month_start, "help": "first month, such as 2023-01"},
    "last": {"type": month_start, "help": "last month, included"},
    "month": {"type": month_start, "help": "the batch's month, such as 2023-03"},
    "cutoff": {
        "type": date.fromisoformat,
        "help": "first date to keep, such as 2023-03-15",
    },
    "color": {"help": "the batch's feed"},
    "job": {"choices": _STREAM_JOBS},
    "report": {"choices": ANALYSES, "metavar": "report", "help": "one of %(choices)s"},
    "statement": {"help": "a Spark SQL query"},
    "--run-id": {"help": "skip the steps that a stopped run with this id had finished"},
    "--corrections": {
        "action": "store_true",
        "help": "prefer a month's corrected file",
    },
    "--keep": {"type": int, "help": "delete all but this many of the latest releases"},
    "--poll": {
        "type": float,
        "metavar": "SECONDS",
        "help": "keep looking for new files",
    },
    "--allowed": {
        "type": int,
        "default": 0,
        "help": "violations per fleet to tolerate",
    },
    "--source": {
        "help": "compute from the files in this folder instead of the stored layers"
    },
    "--published": {
        "action": "store_true",
        "help": "read the latest release, as one version",
    },
    "--output": {"help": "write the whole result to this new folder as Parquet"},
    "--rows": {"type": int, "default": 100, "help": "how many rows to print otherwise"},
}

Command = Callable[[Warehouse, Namespace], int | None]


def _refresh(warehouse: Warehouse, args: Namespace) -> None:
    """Run landing, bronze, silver and gold for a month range."""
    options = {"run_id": args.run_id, "corrections": args.corrections}
    refresh(warehouse, args.source, args.first, args.last, **options)


def _update(warehouse: Warehouse, args: Namespace) -> None:
    """Incrementally load new or modified files into all layers."""
    loaded = arrivals.load_arrivals(warehouse, args.source, args.first, args.last)
    print(f"Loaded {', '.join(delivery.name for delivery in loaded) or 'nothing'}")


def _land(warehouse: Warehouse, args: Namespace) -> None:
    """Copy each monthly file, unchanged, into its landing table."""
    landing.land_months(warehouse, args.source, args.first, args.last)


def _bronze(warehouse: Warehouse, args: Namespace) -> None:
    """Load or backfill bronze from the landing tables."""
    bronze.load_months(warehouse, args.first, args.last)


def _silver(warehouse: Warehouse, _: Namespace) -> None:
    """Rebuild silver from bronze."""
    silver.rebuild(warehouse)


def _gold(warehouse: Warehouse, _: Namespace) -> None:
    """Rebuild gold from silver."""
    gold.rebuild(warehouse)


def _rebuild_trip_details(warehouse: Warehouse, _: Namespace) -> None:
    """Rebuild the wide silver table, which includes zones, distances and itemised charges."""
    silver.overwrite_details(warehouse, bronze.read_trips(warehouse))


def _upsert_latest_trips(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert bronze batches into the table that has only the latest version of each trip."""
    for batch in _get_batches(warehouse, args):
        latest_trips.upsert(warehouse, batch, bronze.read_batches(warehouse, [batch]))


def _write_route_summaries(warehouse: Warehouse, args: Namespace) -> None:
    """Write daily route sketches per fleet for a month range."""
    period = Period.of_months(args.first, args.last)
    routes.store_daily_route_sketches(warehouse, bronze.read_trips(warehouse), period)


def _apply(warehouse: Warehouse, args: Namespace) -> None:
    """Apply one batch's latest file to all layers without a full rebuild."""
    batch = Batch(warehouse.feed(args.color), args.month)
    batch_dfs = SourceFolder(warehouse.spark, args.source).read_all(
        [batch], corrections=True
    )
    changes.apply_deliveries(warehouse, batch_dfs).groupBy(
        "merge_action"
    ).count().show()


def _withdraw(warehouse: Warehouse, args: Namespace) -> None:
    """Remove one batch from bronze, silver and gold."""
    batch = Batch(warehouse.feed(args.color), args.month)
    changes.withdraw_batch(warehouse, batch).groupBy("merge_action").count().show()


def _compact(warehouse: Warehouse, _: Namespace) -> None:
    """Compact small files in bronze and silver."""
    for table in (*map(warehouse.bronze, warehouse.stored_feeds()), warehouse.silver()):
        print(f"{table.name}: compacted {compact(table)} partitions")


def _archive(warehouse: Warehouse, args: Namespace) -> None:
    """Archive bronze and silver trips before a cutoff date. Gold aggregates still include them."""
    archive_before(warehouse, args.cutoff)


def _publish(warehouse: Warehouse, args: Namespace) -> None:
    """Publish all accepted trips, archived or not, as the next release of silver and gold."""
    releases = ReleaseManager(warehouse)
    print(f"Published release {releases.publish(bronze.read_history(warehouse))}")
    if args.keep is not None:
        releases.expire(args.keep)


def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Run a streaming job until it has processed all available files."""
    source = SourceFolder(warehouse.spark, args.source)
    while True:
        deliveries = source.arrived(_get_batches(warehouse, args), corrections=True)
        _STREAM_JOBS[args.job](warehouse, deliveries)
        if args.poll is None:
            return
        time.sleep(args.poll)


def _alert(warehouse: Warehouse, args: Namespace) -> int:
    """Count each fleet's bronze trips that end before they start."""
    colors = [feed.color for feed in warehouse.feeds]
    counts = dict(
        time_order.count_violations(bronze.read_trips(warehouse), colors).collect()
    )
    for color in colors:
        print(f"{color}: {counts[color]} trips end before they start")
    return EXIT_CHECK_FAILED if max(counts.values()) > args.allowed else 0


def _check_files(warehouse: Warehouse, args: Namespace) -> int:
    """Check source files in a month range for missing columns and lossy casts."""
    source = SourceFolder(warehouse.spark, args.source)
    files = [source.latest(batch) for batch in _get_batches(warehouse, args)]
    violation_filter = "(status = 'missing' AND NOT loadable) OR lossy_values > 0"
    return _report_check_results(
        schema.check_schemas(source, files).filter(violation_filter), args
    )


def _check_layers(warehouse: Warehouse, args: Namespace) -> int:
    """List the dates on which silver lags behind bronze, or gold behind silver."""
    return _report_check_results(reconciliation.find_stale_dates(warehouse), args)


def _ledger(warehouse: Warehouse, args: Namespace) -> None:
    """List each batch's file, and whether it is loaded, withdrawn or unfinished."""
    _write_or_show(ledger.read(warehouse), args)


def _diff(warehouse: Warehouse, args: Namespace) -> None:
    """List the rows added or removed between a batch's original and corrected files."""
    batch = Batch(warehouse.feed(args.color), args.month)
    source = SourceFolder(warehouse.spark, args.source)
    original_df = source.read(source.original(batch))
    corrected_df = source.read(source.correction(batch))
    _write_or_show(diff_deliveries(batch, original_df, corrected_df), args)


def _estimate_distinct_routes(warehouse: Warehouse, args: Namespace) -> None:
    """Estimate each fleet's distinct route count from the stored route sketches."""
    _write_or_show(
        routes.estimate_distinct_routes(
            warehouse, Period.of_months(args.first, args.last)
        ),
        args,
    )


def _report(warehouse: Warehouse, args: Namespace) -> None:
    """Run a report, a quality check or a model."""
    batches = _get_batches(warehouse, args)
    if args.source:
        layers = FileLayers(SourceFolder(warehouse.spark, args.source), batches)
    elif args.published:
        layers = PublishedLayers(ReleaseManager(warehouse).current(), batches)
    else:
        layers = StoredLayers(warehouse, batches)
    _write_or_show(ANALYSES[args.report](layers), args)


def _sql(warehouse: Warehouse, args: Namespace) -> None:
    """Query the stored tables by name."""
    register_layers(warehouse)
    jobs.register_tables(warehouse)
    _write_or_show(warehouse.spark.sql(args.statement), args)


_WRITE_COMMANDS: dict[str, tuple[Command, list[str]]] = {
    "refresh": (_refresh, ["source", "first", "last", "--run-id", "--corrections"]),
    "update": (_update, ["source", "first", "last"]),
    "land": (_land, ["source", "first", "last"]),
    "bronze": (_bronze, ["first", "last"]),
    "silver": (_silver, []),
    "gold": (_gold, []),
    "trip-details": (_rebuild_trip_details, []),
    "latest-trips": (_upsert_latest_trips, ["first", "last"]),
    "route-summaries": (_write_route_summaries, ["first", "last"]),
    "apply": (_apply, ["source", "color", "month"]),
    "withdraw": (_withdraw, ["color", "month"]),
    "compact": (_compact, []),
    "archive": (_archive, ["cutoff"]),
    "publish": (_publish, ["--keep"]),
    "stream": (_stream, ["job", "source", "first", "last", "--poll"]),
}
_READ_COMMANDS: dict[str, tuple[Command, list[str]]] = {
    "alert": (_alert, ["--allowed"]),
    "check-files": (_check_files, ["source", "first", "last", "--output", "--rows"]),
    "check-layers": (_check_layers, ["--output", "--rows"]),
    "ledger": (_ledger, ["--output", "--rows"]),
    "diff": (_diff, ["source", "color", "month", "--output", "--rows"]),
    "distinct-routes": (
        _estimate_distinct_routes,
        ["first", "last", "--output", "--rows"],
    ),
    "report": (
        _report,
        ["report", "first", "last", "--source", "--published", "--output", "--rows"],
    ),
    "sql": (_sql, ["statement", "--output", "--rows"]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    configured_feeds = parse_feeds(args.feeds.read_text("utf-8")) if args.feeds else {}
    feeds_by_color = BUILT_IN_FEEDS | configured_feeds
    colors = args.colors or list(configured_feeds) or [feed.color for feed in FLEETS]
    if unknown_colors := [color for color in colors if color not in feeds_by_color]:
        parser.error(f"no feed has the color {', '.join(unknown_colors)}")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("farehouse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    feeds = [feeds_by_color[color] for color in colors]
    read_only = args.command in _READ_COMMANDS
    warehouse = Warehouse(spark, args.warehouse, feeds, args.name, read_only=read_only)
    return args.run(warehouse, args) or 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="farehouse", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="folder that holds the tables"
    )
    parser.add_argument(
        "--name", default="farehouse", help="prefix of the SQL database names"
    )
    parser.add_argument("--feeds", type=Path, help="TOML file that describes the feeds")
    parser.add_argument(
        "--colors",
        type=lambda text: text.split(","),
        help="the feeds to load; by default those in --feeds, or else green,yellow",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arguments) in (_WRITE_COMMANDS | _READ_COMMANDS).items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _get_batches(warehouse: Warehouse, args: Namespace) -> list[Batch]:
    return monthly_batches(warehouse.feeds, args.first, args.last)


def _report_check_results(violations: DataFrame, args: Namespace) -> int:
    violations = checkpoint_dataframe(violations)
    _write_or_show(violations, args)
    return 0 if violations.isEmpty() else EXIT_CHECK_FAILED


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)
