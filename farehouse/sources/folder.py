"""Discovery and reading of monthly Parquet files in the source folder."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farehouse import filesystem
from farehouse.session import run_in_parallel
from farehouse.sources.batches import Batch
from farehouse.sources.feeds import Feed
from farehouse.sources.origins import Origin, reading


@dataclass(frozen=True)
class Delivery:
    """A complete batch, delivered as a Parquet file or a folder of part files with one schema."""

    batch: Batch
    folder: str
    name: str
    is_correction: bool = False

    @property
    def path(self) -> str:
        """The full path of the Parquet file or folder."""
        return f"{self.folder}/{self.name}.parquet"


class SourceFolder:
    """Finds and reads deliveries.

    An original delivery is named like ``yellow_tripdata_2023-03.parquet``, and a correction that
    replaces it like ``yellow_resent_2023-03.parquet``. An underscore may replace the hyphen.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def original(self, batch: Batch) -> Delivery:
        """Return the original delivery for a batch, whether or not it exists yet."""
        return self._delivery(batch, is_correction=False)

    def correction(self, batch: Batch) -> Delivery:
        """Return the corrected delivery for a batch, whether or not it exists yet."""
        return self._delivery(batch, is_correction=True)

    def latest(self, batch: Batch) -> Delivery:
        """Return the corrected delivery if it exists, otherwise the original."""
        correction = self.correction(batch)
        return correction if self.holds(correction) else self.original(batch)

    def holds(self, delivery: Delivery) -> bool:
        """Return whether the delivery's path exists."""
        return filesystem.exists(self.spark, delivery.path)

    def arrived(
        self, batches: Iterable[Batch], *, corrections: bool = False
    ) -> list[Delivery]:
        """List the existing deliveries. With ``corrections``, prefer corrections to originals."""
        deliveries = map(self.latest if corrections else self.original, batches)
        return [delivery for delivery in deliveries if self.holds(delivery)]

    def read(self, delivery: Delivery) -> DataFrame:
        """Read a delivery with its source column names and types."""
        if not self.holds(delivery):
            raise FileNotFoundError(f"{delivery.path} has not been delivered.")
        with reading(delivery.name):
            return self.spark.read.parquet(delivery.path)

    def origin(self, delivery: Delivery) -> Origin:
        """Return the delivery's name and current fingerprint without opening any files."""
        return Origin.of_parts(filesystem.get_file_states(self.spark, [delivery.path]))

    def read_all(
        self, batches: Sequence[Batch], *, corrections: bool = False
    ) -> dict[Batch, DataFrame]:
        """Read each batch's delivery, selected as in ``arrived``. Raise if any is missing.

        Numeric types and column name spellings vary between months. A single Parquet scan can't
        reconcile this schema drift, so each file is scanned separately.
        """
        deliveries = map(self.latest if corrections else self.original, batches)
        return dict(zip(batches, run_in_parallel(self.spark, self.read, deliveries)))

    def read_pooled(self, batches: Sequence[Batch]) -> dict[Batch, DataFrame]:
        """Like ``read_all``, but with one scan per feed and schema, keyed by its first batch.

        Rows can no longer be traced to their batch. In exchange, the query plan and generated code
        grow with the number of schemas instead of the number of months.
        """
        groups: dict[tuple[Feed, StructType], list[Delivery]] = {}
        deliveries = [self.original(batch) for batch in batches]
        for delivery, df in zip(
            deliveries, run_in_parallel(self.spark, self.read, deliveries)
        ):
            groups.setdefault((delivery.batch.feed, df.schema), []).append(delivery)
        return {
            group[0]
            .batch: self.spark.read.schema(schema)
            .parquet(*[d.path for d in group])
            for (_, schema), group in groups.items()
        }

    def _delivery(self, batch: Batch, is_correction: bool) -> Delivery:
        prefix = f"{batch.feed.color}_resent" if is_correction else batch.feed.name
        hyphenated = Delivery(
            batch, self.path, f"{prefix}_{batch.month:%Y-%m}", is_correction
        )
        if self.holds(hyphenated):
            return hyphenated
        return replace(hyphenated, name=f"{prefix}_{batch.month:%Y_%m}")
