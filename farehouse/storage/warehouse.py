"""The warehouse: a root directory, one database per layer, and the tables shared across jobs."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import partial
from threading import RLock
from urllib.parse import unquote

from pyspark.sql import SparkSession

from farehouse import filesystem
from farehouse.operators.layout import arrange_by_date
from farehouse.schemas import BATCH, GOLD_COLUMNS, LOAD_ID, PART, SILVER_COLUMNS
from farehouse.session import get_checkpoint_dir
from farehouse.sources.feeds import FLEETS, Feed
from farehouse.sqltext import validate_identifier, sql_text
from farehouse.storage import compaction, rewriting
from farehouse.storage.records import MetadataRecord
from farehouse.storage.table import WriteLayout, Table


class Warehouse:
    """Manages the tables in each layer for a set of feeds.

    Table ``trips`` in layer ``silver`` is stored at ``<location>/silver/trips`` and registered as
    ``<name>_silver.trips``. The files are the source of truth: on first access, a table is created,
    or re-registered if the session has a new catalog.

    ``feeds`` are the feeds this job loads. The warehouse persists every feed and column declared by
    any job, so a job that declares only a subset can't remove the rest.

    Only one application may write at a time. All others must pass ``read_only``, which prevents
    them from mistaking the writer's in-progress compaction for an interrupted one.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        feeds: Sequence[Feed] = FLEETS,
        name: str = "farehouse",
        *,
        read_only: bool = False,
    ) -> None:
        validate_identifier(name)
        self.spark = spark
        self.location = filesystem.qualify_path(spark, location)
        self.feeds = tuple(feeds)
        self.name = name
        self._read_only = read_only
        self._layers: set[str] = set()
        self._tables: dict[tuple[str, str], Table] = {}
        self._remembered: dict[str, dict] = {}
        self._opening = RLock()

    @classmethod
    def temporary(
        cls, spark: SparkSession, feeds: Sequence[Feed] = FLEETS
    ) -> "Warehouse":
        """Create an empty warehouse on shared storage that lasts until the application ends."""
        location = filesystem.create_temp_folder(spark, get_checkpoint_dir(spark))
        return cls(spark, location, feeds, name=location.rpartition("/")[2])

    def feed(self, color: str) -> Feed:
        """Return the feed with the given color."""
        for feed in self.feeds:
            if feed.color == color:
                return feed
        raise LookupError(f"The warehouse has no feed with the color {color}.")

    def stored_feeds(self) -> list[Feed]:
        """Return this job's feeds, plus any for which other jobs have created a bronze table."""
        configured_names = {feed.name for feed in self.feeds}
        other_names = [
            name for name in self.record_names("feeds") if name not in configured_names
        ]
        definitions = filter(
            None, (self.record("feeds", name).read() for name in other_names)
        )
        return [*self.feeds, *[Feed(**definition) for definition in definitions]]

    def bronze(self, feed: Feed) -> Table:
        """Return a feed's bronze table of accepted trips, adding any newly declared columns.

        The table is partitioned by batch, then by pickup date. Batches overlap in dates, so this
        order lets one batch be replaced or withdrawn without rewriting the others.
        """
        partition_by = [BATCH, feed.pickup_date]
        arrange = partial(arrange_by_date, date_column=feed.pickup_date)
        with self._opening:
            self._remember(self.record("feeds", feed.name), asdict(feed))
        return self.table(
            "bronze", feed.name, feed.bronze_columns, partition_by, arrange
        )

    def archive(self, feed: Feed) -> Table:
        """Return the table of trips archived from a feed's bronze table, with all its columns."""
        columns = {**self.bronze(feed).columns, LOAD_ID: "bigint"}
        return self.table(
            "archive", feed.name, columns, [BATCH, feed.pickup_date, LOAD_ID]
        )

    def silver(self) -> Table:
        """Return the table of all feeds' trips in the common schema, partitioned by pickup date."""
        return self.table(
            "silver", "trips", SILVER_COLUMNS, ["pickup_date"], arrange_by_date
        )

    def gold(self) -> Table:
        """Return the hourly rollup, partitioned by pickup month so merges skip other months."""
        columns = {**GOLD_COLUMNS, "pickup_month": "date"}
        return self.table("gold", "trips_by_hour", columns, ["pickup_month"])

    def contributions(self) -> Table:
        """Return gold's partial hourly aggregates per batch, and per part for streamed batches."""
        columns = {**GOLD_COLUMNS, BATCH: "string", PART: "int"}
        return self.table("gold", "trips_by_batch_hour", columns, [BATCH, PART])

    def table(
        self,
        layer: str,
        name: str,
        columns: Mapping[str, str],
        partition_by: Sequence[str],
        arrange: WriteLayout | None = None,
    ) -> Table:
        """Get or create a table in the given layer, preserving its existing columns."""
        schema_record = self.record("columns", layer, name)
        with self._opening:
            stored_columns = schema_record.read() or columns
            if (layer, name) not in self._tables:
                sql_name = self.sql_name(layer, name)
                location = self.path(layer, name)
                table = Table(
                    self.spark,
                    sql_name,
                    location,
                    stored_columns,
                    partition_by,
                    arrange,
                )
                if not self._read_only:
                    compaction.recover(table)
                self._tables[layer, name] = table
            table = self._tables[layer, name]
            table.declare(stored_columns)
            table.declare(columns)
            self._remember(schema_record, table.columns)
        if not self._read_only:
            rewriting.resume_rewrite(table)
        return table

    def holds(self, layer: str, name: str) -> bool:
        """Return whether the table has ever been written to, i.e. its directory exists."""
        return filesystem.exists(self.spark, self.path(layer, name))

    def record(self, *parts: str) -> MetadataRecord:
        """One of the small facts that the warehouse keeps about itself."""
        return MetadataRecord(self.spark, self.path("_records", *parts))

    def record_names(self, *parts: str) -> list[str]:
        """The names that follow the given ones among the warehouse's records."""
        return filesystem.list_subfolders(self.spark, self.path("_records", *parts))

    def view(self, layer: str, name: str, query: str) -> str:
        """Create a view if it doesn't exist, and return its qualified name."""
        view_name = self.sql_name(layer, name)
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {view_name} AS {query}")
        return view_name

    def path(self, *parts: str) -> str:
        """A location inside the warehouse."""
        return "/".join([self.location, *parts])

    def sql_name(self, layer: str, name: str) -> str:
        """Return the qualified name of a table or view, creating the layer's database if needed."""
        database = f"{self.name}_{layer}"
        with self._opening:
            if layer not in self._layers:
                self._create_database(database, self.path(layer))
                self._layers.add(layer)
        return f"{database}.{name}"

    def _remember(self, record: MetadataRecord, value: dict) -> None:
        if not self._read_only and self._remembered.get(record.folder) != value:
            record.write(value)
            self._remembered[record.folder] = value

    def _create_database(self, database: str, location: str) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {sql_text(location)}"
        )
        actual_uri = unquote(self.spark.catalog.getDatabase(database).locationUri)
        if filesystem.qualify_path(self.spark, actual_uri) != location:
            raise ValueError(
                f"Database {database} belongs to {actual_uri}. Choose another name."
            )
