"""Monthly feed batches, the unit of loading, correction and deletion."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import array_position, col, concat_ws, lit, substring

from farehouse.periods import Month, add_months, month_range
from farehouse.schemas import BATCH
from farehouse.sources.feeds import Feed


@dataclass(frozen=True)
class Batch:
    """One month of a feed. Trips may have any date, as late data and bad timestamps are common."""

    feed: Feed
    month: date

    @property
    def name(self) -> str:
        """The batch's landing table name, also used as its value in the lineage column."""
        return f"{self.feed.name}_{self.month:%Y_%m}"

    @property
    def previous(self) -> "Batch":
        """The previous month's batch for the same feed."""
        return Batch(self.feed, add_months(self.month, -1))


def monthly_batches(
    feeds: Iterable[Feed], start_month: Month, end_month: Month
) -> list[Batch]:
    """Return each feed's batches for an inclusive month range; empty if the range is reversed."""
    return [
        Batch(feed, month)
        for feed in feeds
        for month in month_range(start_month, end_month)
    ]


def batch_month(batch_name: Column) -> Column:
    """Parse a batch name's ``YYYY_MM`` suffix to the first day of the month, or null if invalid."""
    return concat_ws(
        "-", substring(batch_name, -7, 4), substring(batch_name, -2, 2)
    ).try_cast("date")


def batch_index(batch_names: Sequence[str]) -> Column:
    """Return the batch's 0-based index in ``batch_names``, a cheaper grouping key than its name."""
    return array_position(lit(list(batch_names)), col(BATCH)).cast("int") - 1
