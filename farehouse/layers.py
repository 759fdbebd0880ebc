"""Inputs for reports, checks and models, read from a warehouse or directly from source files."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from farehouse.operators.conform import accepted_trips, delivered_rows
from farehouse.operators.rollup import hourly_rollup
from farehouse.periods import Period
from farehouse.plans import bronze, gold, landing
from farehouse.plans.releases import Release
from farehouse.schemas import BATCH
from farehouse.sources.batches import Batch
from farehouse.sources.folder import SourceFolder
from farehouse.storage.table import partition_filter
from farehouse.storage.warehouse import Warehouse


class Layers(ABC):
    """Layer access interface. Rows include the common detail columns; Spark prunes unused ones."""

    def __init__(self, batches: Sequence[Batch]) -> None:
        if not batches:
            raise ValueError("There is no batch to report on.")
        months = [batch.month for batch in batches]
        self.batches = tuple(batches)
        self.period = Period.of_months(min(months), max(months))
        self.colors = sorted({batch.feed.color for batch in batches})

    @abstractmethod
    def delivered(self) -> DataFrame:
        """Return all source rows, with ``has_negative`` and ``has_null`` for guarded columns."""

    @abstractmethod
    def trips(self) -> DataFrame:
        """Return the accepted trips."""

    @abstractmethod
    def gold(self) -> DataFrame:
        """Return the hourly rollup of the accepted trips."""

    @abstractmethod
    def contributions(self) -> DataFrame:
        """Return the hourly rollup per batch."""

    def _own_colors(self, df: DataFrame) -> DataFrame:
        return df.filter(partition_filter("color", self.colors))


class FileLayers(Layers):
    """Layers computed from the original source files of the given batches. Nothing is written.

    With ``lineage=False``, the batch column is omitted so files with the same schema can share a
    scan.
    """

    def __init__(
        self, source: SourceFolder, batches: Sequence[Batch], *, lineage: bool = True
    ) -> None:
        super().__init__(batches)
        self._source = source
        self._lineage = lineage

    def delivered(self) -> DataFrame:
        return self._scan(delivered_rows)

    def trips(self) -> DataFrame:
        return self._scan(accepted_trips)

    def gold(self) -> DataFrame:
        return hourly_rollup(self.trips())

    def contributions(self) -> DataFrame:
        return hourly_rollup(self.trips(), BATCH)

    def _scan(
        self, combine: Callable[[Mapping[Batch, DataFrame]], DataFrame]
    ) -> DataFrame:
        if self._lineage:
            return combine(self._source.read_all(self.batches))
        return combine(self._source.read_pooled(self.batches)).drop(BATCH)


class StoredLayers(Layers):
    """Layers backed by the batches' landing tables and all bronze and gold rows of their colors."""

    def __init__(self, warehouse: Warehouse, batches: Sequence[Batch]) -> None:
        super().__init__(batches)
        self._warehouse = warehouse

    def delivered(self) -> DataFrame:
        return delivered_rows(landing.read_landed(self._warehouse, self.batches))

    def trips(self) -> DataFrame:
        return self._own_colors(bronze.read_trips(self._warehouse))

    def gold(self) -> DataFrame:
        return self._own_colors(gold.read(self._warehouse))

    def contributions(self) -> DataFrame:
        return self._own_colors(self._warehouse.contributions().read())


class PublishedLayers(Layers):
    """One release, which stays the same for every report on it while the warehouse is refreshed.

    A release holds silver and gold. Its trips have only the silver columns, and it can't serve the
    reports that need zones, itemised charges or rejected rows.
    """

    def __init__(self, release: Release, batches: Sequence[Batch]) -> None:
        super().__init__(batches)
        self._release = release

    def delivered(self) -> DataFrame:
        raise LookupError("A release doesn't hold the rows as they were delivered.")

    def trips(self) -> DataFrame:
        return self._own_colors(self._release.silver)

    def gold(self) -> DataFrame:
        return self._own_colors(self._release.gold)

    def contributions(self) -> DataFrame:
        return hourly_rollup(self.trips(), BATCH)
