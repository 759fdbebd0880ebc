"""A partitioned Parquet table that is written only through Spark SQL statements."""

import random
from collections.abc import Callable, Collection, Mapping, Sequence
from threading import Lock, RLock
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse import filesystem
from farehouse.session import run_in_parallel
from farehouse.sqltext import column_definitions, quoted, sql_text

# A partition value in the catalog's string format, such as "2023-03-12", or None for null.
PartitionValue = str | None
Partition = tuple[PartitionValue, ...]
WriteLayout = Callable[[DataFrame], DataFrame]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Concurrent empty writes can share the committer's temporary directory if they all skip cleanup.
_CONCURRENT_WRITE_OPTIONS = (
    "'mapreduce.fileoutputcommitter.cleanup.skipped' = 'true'",
    "'mapreduce.fileoutputcommitter.marksuccessfuljobs' = 'false'",
)


def partition_filter(column: str, values: Collection[PartitionValue]) -> Column:
    """Build a null-safe predicate that matches the given values and allows partition pruning."""
    predicate = F.col(column).isin(
        sorted(value for value in values if value is not None)
    )
    return (predicate | F.col(column).isNull()) if None in values else predicate


class Table:
    """A partitioned external table with a declared schema, whose files persist across sessions.

    The first partition column is the table's *key*: the unit in which rows are replaced and
    deleted. Threads may write different keys concurrently, but only one application may write at
    a time.

    Writes match columns by name. ``arrange`` repartitions the rows to control the output file
    layout; see ``farehouse.operators.layout``.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        columns: Mapping[str, str],
        partition_by: Sequence[str],
        arrange: WriteLayout | None = None,
    ) -> None:
        """Create the table if it isn't in the catalog, preserving any data at the location."""
        self.spark = spark
        self.name = name
        self.location = location
        self.partition_by = tuple(partition_by)
        self.columns: dict[str, str] = {}
        self.rewriting = RLock()
        self._optional: set[str] = set()
        self._arrange = arrange
        # Appends and static overwrites share one temporary directory, so they must be serialized.
        self._working_folder = Lock()

        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({column_definitions(columns)}) USING parquet"
            f" PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
            f" LOCATION {sql_text(location)}"
        )
        if filesystem.exists(spark, location):
            self.discover_partitions()
        self.declare(columns)

    def declare(self, columns: Mapping[str, str]) -> None:
        """Evolve the schema by adding new columns. Existing columns are never dropped or retyped.

        New columns read as null from existing files. A column missing from any declaration is
        optional on write and defaults to null.
        """
        declared = {name.lower() for name in columns}
        existing = {name.lower() for name in self.columns}
        new = {
            name: dtype
            for name, dtype in columns.items()
            if name.lower() not in existing
        }
        if new:
            in_catalog = {name.lower() for name in self.spark.table(self.name).columns}
            if added := {
                name: dtype
                for name, dtype in new.items()
                if name.lower() not in in_catalog
            }:
                self.spark.sql(
                    f"ALTER TABLE {self.name} ADD COLUMNS ({column_definitions(added)})"
                )
        if existing:
            self._optional |= declared ^ existing
        self.columns = self.columns | new

    def spare(self, suffix: str) -> "Table":
        """Return a staging table next to this one, with the same schema and partitioning."""
        name = self.name + suffix
        location = self.location + suffix
        return Table(self.spark, name, location, self.columns, self.partition_by)

    def discover_partitions(self) -> None:
        """Sync the catalog with partition directories added or removed by other sessions."""
        self.spark.sql(f"MSCK REPAIR TABLE {self.name} SYNC PARTITIONS")

    def read(self, keys: Collection[PartitionValue] | None = None) -> DataFrame:
        """Read the table in declared column order, optionally pruned to the given keys."""
        df = self.spark.table(self.name).selectExpr(*map(quoted, self.columns))
        return (
            df
            if keys is None
            else df.filter(partition_filter(self.partition_by[0], keys))
        )

    def read_beside(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions whose value for each partition column occurs in ``rows``."""
        targets = self.partitions_for(rows) if self.partitions() else set()
        df = self.read()
        for index, column in enumerate(self.partition_by):
            df = df.filter(
                partition_filter(column, {partition[index] for partition in targets})
            )
        return df

    def partitions(self) -> set[Partition]:
        """Return the existing partitions, using catalog metadata only."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {
            _parse_partition_values(row.partition.split("/")) for row in partition_rows
        }

    def keys(self) -> set[PartitionValue]:
        """Return the existing keys, using catalog metadata only."""
        return {partition[0] for partition in self.partitions()}

    def partitions_for(self, rows: DataFrame) -> set[Partition]:
        """Return the partitions that ``rows`` maps to, collecting only one row per partition."""
        distinct_df = rows.select(*self.partition_by).distinct()
        string_df = distinct_df.select(
            *[F.col(col).cast("string") for col in self.partition_by]
        )
        return {tuple(row) for row in string_df.collect()}

    def files(self) -> DataFrame:
        """List each data file's partition, ``path`` and ``length`` without opening any files."""
        partition_columns = {
            column: self.columns[column] for column in self.partition_by
        }
        schema = f"{_BINARY_FILE_SCHEMA}, {column_definitions(partition_columns)}"
        if self.partitions():
            files_df = (
                self.spark.read.format("binaryFile").schema(schema).load(self.location)
            )
        else:
            files_df = self.spark.createDataFrame([], schema)
        return files_df.select(*self.partition_by, "path", "length")

    def append(self, rows: DataFrame) -> None:
        """Append rows to the table."""
        # A job commit picks up all committed task output under its attempt ID. With the default
        # of 0, that would include output left by an application that was killed mid-write.
        attempt = (
            f"'mapreduce.job.application.attempt.id' = '{random.randrange(1, 2**31)}'"
        )
        with self._working_folder:
            self._insert(f"INTO {self.name} WITH ({attempt})", self.arranged(rows))

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table. Existing data is preserved if the job fails."""
        self.supersede(self.partitions(), self.arranged(rows))

    def replace(self, keys: Collection[PartitionValue], rows: DataFrame) -> None:
        """Replace all data for ``keys`` with ``rows``. Old data is preserved if the job fails."""
        old_partitions = {
            partition for partition in self.partitions() if partition[0] in keys
        }
        # Write a single key as a static partition value to avoid shuffling it and sorting by it.
        static_prefix = (
            tuple(keys) if len(keys) == 1 and len(self.partition_by) > 1 else ()
        )
        self.supersede(old_partitions, self.arranged(rows), within=static_prefix)

    def supersede(
        self, partitions: set[Partition], rows: DataFrame, within: Partition = ()
    ) -> None:
        """Dynamically overwrite with ``rows`` as is, then drop any ``partitions`` not written to.

        Without the second step, a date missing from a corrected file would keep its stale trips.
        Stale partitions are detected by having no new files, so only the write evaluates ``rows``.
        """
        old_files = self._paths(partitions)
        self._insert(self._overwriting("dynamic"), rows, within=within)
        depth = len(self.partition_by)
        written_dirs = {
            tuple(path.split("/")[-depth - 1 : -1])
            for path in self._paths(partitions) - old_files
        }
        self.drop(partitions - set(map(_parse_partition_values, written_dirs)))

    def overwrite_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows``, without applying the write layout."""
        self._insert(self._overwriting("dynamic"), rows)

    def delete(self, keys: Collection[PartitionValue]) -> None:
        """Delete all rows for the given keys, ignoring keys that don't exist."""
        self._empty({(key,) for key in self.keys().intersection(keys)})

    def drop(self, partitions: set[Partition]) -> None:
        """Delete all rows in the given partitions without reading them."""
        if partitions:
            remaining_keys = {
                partition[0] for partition in self.partitions() - partitions
            }
            self._empty({p if p[0] in remaining_keys else p[:1] for p in partitions})

    def clear(self) -> None:
        """Delete all rows."""
        self._empty({()})

    def arranged(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` using the table's write layout, if it has one."""
        return self._arrange(self._as_stored(rows)) if self._arrange else rows

    def _empty(self, prefixes: set[Partition]) -> None:
        """Truncate the partitions matching any prefix by overwriting them with an empty DataFrame.

        Each prefix needs its own statement. All run in parallel except the last, which cleans up
        the temporary directory.
        """
        if not prefixes:
            return
        nulls = [
            f"CAST(NULL AS {dtype}) AS {quoted(name)}"
            for name, dtype in self.columns.items()
        ]
        empty_df = self.spark.range(0).selectExpr(*nulls).limit(0)
        *others, last = prefixes
        concurrent_target = self._overwriting("static", *_CONCURRENT_WRITE_OPTIONS)
        with self._working_folder:
            run_in_parallel(
                self.spark,
                lambda prefix: self._insert(concurrent_target, empty_df, prefix),
                others,
            )
            self._insert(self._overwriting("static"), empty_df, within=last)
        if partitions := [
            prefix for prefix in prefixes if len(prefix) == len(self.partition_by)
        ]:
            specs = ", ".join(map(self._partition_spec, partitions))
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {specs}")

    def _paths(self, partitions: set[Partition]) -> set[str]:
        """Return the paths of all data files under the keys of the given partitions."""
        keys = {partition[0] for partition in partitions}
        return set(map(unquote, self.read(keys).inputFiles())) if keys else set()

    def _overwriting(self, mode: str, *options: str) -> str:
        # Set the mode per statement to avoid changing the caller's session config.
        options_sql = ", ".join([f"'partitionOverwriteMode' = '{mode}'", *options])
        return f"OVERWRITE {self.name} WITH ({options_sql})"

    def _as_stored(self, rows: DataFrame, without: Collection[str] = ()) -> DataFrame:
        missing = self._optional and self._optional - {
            name.lower() for name in rows.columns
        }
        return rows.selectExpr(
            *[
                (
                    f"CAST(NULL AS {dtype}) {quoted(name)}"
                    if name.lower() in missing
                    else quoted(name)
                )
                for name, dtype in self.columns.items()
                if name not in without
            ]
        )

    def _insert(self, target: str, rows: DataFrame, within: Partition = ()) -> None:
        """Run one INSERT, using ``within`` as static values for the leading partition columns."""
        rows = self._as_stored(rows, without=self.partition_by[: len(within)])
        spec = self._partition_spec(within) if within else ""
        try:
            # A micro-batch belongs to a cloned session, which has its own table cache.
            rows.sparkSession.sql(
                f"INSERT {target} {spec} BY NAME TABLE {{rows}}", rows=rows
            )
        finally:
            self.spark.catalog.refreshTable(self.name)

    def _partition_spec(self, prefix: Partition) -> str:
        parts = [quoted(column) for column in self.partition_by]
        for index, value in enumerate(prefix):
            parts[index] += f" = {sql_text(value)}"
        return f"PARTITION ({', '.join(parts)})"


def _parse_partition_values(dir_names: Sequence[str]) -> Partition:
    """Parse partition values from directory names such as ``pickup_date=2023-03-12``."""
    values = [unquote(dir_name.partition("=")[2]) for dir_name in dir_names]
    return tuple(None if value == _NULL_PARTITION else value for value in values)
