"""Data quality predicates: guarded measures must be non-null and non-negative."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, expr, when

from farehouse.sqltext import quoted


def accepted(guarded_columns: Sequence[str], *, keep_nulls: bool = False) -> Column:
    """Return true if no guarded value is negative or (unless ``keep_nulls`` is set) null.

    Zero and NaN pass. NaN is checked explicitly even though Spark orders it above zero: Parquet
    statistics exclude NaN, so predicate pushdown of a bare ``>= 0`` can skip a row group whose only
    passing value is NaN.
    """
    conditions = [
        (
            f"({name} IS NULL OR {name} >= 0 OR isnan({name}))"
            if keep_nulls
            else f"{name} IS NOT NULL AND ({name} >= 0 OR isnan({name}))"
        )
        for name in map(quoted, guarded_columns)
    ]
    return expr(" AND ".join(conditions) or "true")


def any_negative(columns: Sequence[str]) -> Column:
    """Return true if any of the columns is negative. The result is never null."""
    return expr(
        " OR ".join(f"({quoted(name)} < 0) IS TRUE" for name in columns) or "false"
    )


def any_null(columns: Sequence[str]) -> Column:
    """Return true if any of the columns is null."""
    return expr(" OR ".join(f"{quoted(name)} IS NULL" for name in columns) or "false")


def matching_column_names(
    columns: Sequence[str], predicate: Callable[[Column], Column]
) -> Column:
    """Return the comma-separated names of columns matching the predicate, or an empty string."""
    return concat_ws(",", *[when(predicate(col(name)), name) for name in columns])
