"""Numbered releases of silver and gold, for reports that run while the warehouse is refreshed.

The working tables are overwritten in place, so a report can catch them half written. A release is
written beside the earlier ones and becomes visible, for both tables at once, when its number is
added to the release log. A failed write never gets that far and leaves the last release in force.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from farehouse.operators.layout import arrange_by_date
from farehouse.operators.rollup import hourly_rollup
from farehouse.plans.silver import with_refresh_time
from farehouse.schemas import GOLD_COLUMNS, SILVER_COLUMNS
from farehouse.storage.table import WriteLayout, Table
from farehouse.storage.warehouse import Warehouse

LAYER = "published"


@dataclass(frozen=True)
class Release:
    """A complete snapshot of silver and the gold aggregates derived from it."""

    number: int
    silver: DataFrame
    gold: DataFrame


class ReleaseManager:
    """Publishes releases and provides access to the current one.

    The layer's ``trips`` and ``trips_by_hour`` SQL views expose the current release.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        # Open the log first, so every release it lists is complete in the other two tables.
        log_columns = {"published_at": "timestamp", "release": "int"}
        self._log = warehouse.table(LAYER, "releases", log_columns, ["release"])
        partition_columns = ["release", "pickup_date"]
        self._silver = self._open(
            "trips", SILVER_COLUMNS, partition_columns, arrange_by_date
        )
        self._gold = self._open("trips_by_hour", GOLD_COLUMNS, ["release"])

    def current(self) -> Release:
        """Return the latest release. Its DataFrames are unaffected by later releases."""
        if not (release_numbers := self._published()):
            raise LookupError("Nothing has been published yet.")
        partition_values = [str(release_numbers[-1])]
        silver_df, gold_df = (
            table.read(partition_values).drop("release")
            for table in (self._silver, self._gold)
        )
        return Release(release_numbers[-1], silver_df, gold_df)

    def publish(self, trips: DataFrame) -> int:
        """Write trips and their rollup as the next release, and return its number."""
        release_number = max(self._published(), default=0) + 1
        partition_values = [str(release_number)]

        # Overwrite rather than append, to clear partial output from a failed attempt at this release.
        silver_df = with_refresh_time(trips).withColumn("release", lit(release_number))
        self._silver.replace(partition_values, silver_df)
        self._gold.replace(
            partition_values,
            hourly_rollup(self._silver.read(partition_values), "release"),
        )
        log_entry_sql = (
            f"SELECT current_timestamp() AS published_at, {release_number} AS release"
        )
        self._log.overwrite_partitions(self._warehouse.spark.sql(log_entry_sql))
        return release_number

    def expire(self, keep: int) -> None:
        """Delete all but the latest ``keep`` releases. Call only once older ones have no readers."""
        if keep < 1:
            raise ValueError("At least the current release must be kept.")
        expired_releases = [str(number) for number in self._published()[:-keep]]
        for table in (self._silver, self._gold, self._log):
            table.delete(expired_releases)

    def _published(self) -> list[int]:
        return sorted(int(key) for key in self._log.keys())

    def _open(
        self,
        view_name: str,
        columns: dict[str, str],
        partition_by: list[str],
        write_layout: WriteLayout | None = None,
    ) -> Table:
        table_columns = {**columns, "release": "int"}
        table = self._warehouse.table(
            LAYER, f"{view_name}_by_release", table_columns, partition_by, write_layout
        )
        current_release_sql = f"SELECT max(release) FROM {self._log.name}"
        query = f"SELECT {', '.join(columns)} FROM {table.name} WHERE release = ({current_release_sql})"
        self._warehouse.view(LAYER, view_name, query)
        return table
