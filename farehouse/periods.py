"""Calendar months and inclusive date ranges."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, sequence

# Any date in the month, or a string such as "2023-01".
Month = date | str


def month_start(month: Month) -> date:
    """Return the first day of the month."""
    if isinstance(month, str):
        month = datetime.strptime(month, "%Y-%m")
    return date(month.year, month.month, 1)


def add_months(month: Month, num_months: int) -> date:
    """Return the first day of the month ``num_months`` later, or earlier if negative."""
    start = month_start(month)
    year_offset, month_index = divmod(start.month - 1 + num_months, 12)
    return date(start.year + year_offset, month_index + 1, 1)


def month_range(first_month: Month, last_month: Month) -> list[date]:
    """Return the months in an inclusive range, or an empty list if the range is reversed."""
    start = month_start(first_month)
    end = month_start(last_month)
    num_months = (end.year - start.year) * 12 + end.month - start.month + 1
    return [add_months(start, offset) for offset in range(num_months)]


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"The period ends on {self.last}, before it starts on {self.first}."
            )

    @classmethod
    def of_months(cls, first_month: Month, last_month: Month) -> "Period":
        """Create a period from the start of ``first_month`` to the end of ``last_month``."""
        return cls(
            month_start(first_month), add_months(last_month, 1) - timedelta(days=1)
        )

    @property
    def days(self) -> int:
        """The number of days in the period."""
        return (self.last - self.first).days + 1

    @property
    def end(self) -> date:
        """The exclusive end date: the first date after the period."""
        return self.last + timedelta(days=1)

    def contains(self, date_column: str) -> Column:
        """Return a range predicate that Spark can push down to scans. Null dates don't match."""
        return col(date_column).between(self.first, self.last)

    def dates(self) -> Column:
        """Return an array of all dates in the period, for reports that include days without trips."""
        return sequence(lit(self.first), lit(self.last))
