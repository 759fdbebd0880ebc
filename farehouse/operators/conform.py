"""Conform source files to their feed's declared schema, then map them to the common schema.

All transformations are projections or filters, so they work on batch and streaming DataFrames.
"""

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, current_timestamp

from farehouse.functions.guards import (
    accepted,
    any_negative,
    any_null,
    matching_column_names,
)
from farehouse.operators.frames import union_all
from farehouse.schemas import BATCH, DETAIL_COLUMNS, LOADED_AT
from farehouse.sources.batches import Batch
from farehouse.sources.feeds import Feed
from farehouse.sources.origins import (
    MissingColumnsError,
    UncastableValueError,
    file_name,
    reading,
)
from farehouse.sqltext import quoted, sql_text

# Bronze truncates the e-hail fee to whole dollars, but checks on the raw rows need the cents.
_SOURCE_TYPE_OVERRIDES = {"ehail_fee": "double"}
_QUALITY_FLAGS = {"has_negative": "boolean", "has_null": "boolean"}

# Casting from any of these types to a later one always succeeds.
_TYPE_WIDENING_ORDER = ("tinyint", "smallint", "int", "bigint", "float", "double")


def validate_source_files(files: Mapping[Batch, DataFrame]) -> None:
    """Raise if a file lacks a required column or has an uncastable guarded value or trip time.

    Treating these as null could let the quality rule silently drop a whole batch. Rows are only
    scanned for columns whose source type may fail the cast, such as strings.
    """
    for batch, rows in files.items():
        _require_columns(rows, batch)
        if checks := _build_cast_checks(rows, batch.feed):
            name = file_name(rows, batch.name)
            error = coalesce(*map(F.expr, checks.values()))
            with reading(name):
                first_error = rows.select(error).filter(error.isNotNull()).first()
            if first_error:
                raise UncastableValueError(f"{name} has {first_error[0]}.")


def conform(
    rows: DataFrame, batch: Batch, overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Cast a batch to its declared schema and add the pickup date and lineage tag.

    Columns are matched by name, ignoring case and order, and extra columns are dropped. Fractional
    values in integer columns are truncated toward zero. An uncastable value fails the job if it is
    a guarded value or a trip time, and becomes null otherwise. ``overrides`` maps column names to
    types that replace the declared ones.
    """
    _require_columns(rows, batch)
    feed, overrides = batch.feed, overrides or {}
    source_cols = {name.lower(): quoted(name) for name in rows.columns}
    exprs = {
        name: f"try_cast({source_cols.get(name.lower(), 'NULL')} AS {overrides.get(name, dtype)})"
        for name, dtype in feed.columns.items()
    }
    for name, error in _build_cast_checks(rows, feed).items():
        exprs[name] = (
            f"nvl2({error}, raise_error('{batch.name} has ' || {error}), {exprs[name]})"
        )
    exprs[feed.pickup_date] = f"CAST({exprs[feed.pickup_time]} AS DATE)"
    exprs[BATCH] = f"'{batch.name}'"
    return rows.selectExpr(
        *[f"{expr} AS {quoted(name)}" for name, expr in exprs.items()]
    )


def filter_accepted_rows(rows: DataFrame, feed: Feed) -> DataFrame:
    """Return the conformed rows that pass the feed's quality rule."""
    return rows.filter(accepted(feed.guarded, keep_nulls=feed.keep_nulls))


def filter_rejected_rows(rows: DataFrame, feed: Feed) -> DataFrame:
    """Return conformed rows that fail the quality rule, listing their negative and null columns."""
    return rows.filter(~accepted(feed.guarded, keep_nulls=feed.keep_nulls)).withColumns(
        {
            "negative_columns": matching_column_names(
                feed.guarded, lambda value: value < 0
            ),
            "null_columns": matching_column_names(feed.guarded, Column.isNull),
        }
    )


def with_load_time(rows: DataFrame) -> DataFrame:
    """Add a load timestamp: the write time, or the micro-batch time when streaming."""
    return rows.withColumn(LOADED_AT, current_timestamp())


def with_quality_flags(rows: DataFrame, feed: Feed) -> DataFrame:
    """Add ``has_negative`` and ``has_null`` flags computed over the guarded columns."""
    return rows.withColumns(
        {"has_negative": any_negative(feed.guarded), "has_null": any_null(feed.guarded)}
    )


def to_common(
    rows: DataFrame, feed: Feed, columns: Mapping[str, str] = DETAIL_COLUMNS
) -> DataFrame:
    """Map a feed's conformed rows to the common schema and add the feed's color.

    Each column uses the feed's mapping, falling back to the column of the same name, then to null.
    """
    source_exprs = {
        **{name.lower(): quoted(name) for name in rows.columns},
        "color": f"'{feed.color}'",
        "pickup_date": quoted(feed.pickup_date),
        "pickup_datetime": quoted(feed.pickup_time),
        "dropoff_datetime": quoted(feed.dropoff_time),
        **feed.common,
    }
    return rows.selectExpr(
        *[
            f"CAST({source_exprs.get(name, 'NULL')} AS {data_type}) AS {quoted(name)}"
            for name, data_type in columns.items()
        ]
    )


def accepted_trips(files: Mapping[Batch, DataFrame]) -> DataFrame:
    """Return the accepted rows of ``files`` in the common detail schema."""
    feed_dfs = _conform_by_feed(files).items()
    return union_all(
        to_common(filter_accepted_rows(rows, feed), feed) for feed, rows in feed_dfs
    )


def delivered_rows(files: Mapping[Batch, DataFrame]) -> DataFrame:
    """Return all rows of ``files`` in the common detail schema, with quality flags."""
    columns = {**DETAIL_COLUMNS, **_SOURCE_TYPE_OVERRIDES, **_QUALITY_FLAGS}
    return union_all(
        to_common(with_quality_flags(rows, feed), feed, columns)
        for feed, rows in _conform_by_feed(files, _SOURCE_TYPE_OVERRIDES).items()
    )


def _require_columns(rows: DataFrame, batch: Batch) -> None:
    if missing := batch.feed.missing_columns(rows.columns):
        name = file_name(rows, batch.name)
        raise MissingColumnsError(f"{name} lacks the columns {', '.join(missing)}.")


def _build_cast_checks(rows: DataFrame, feed: Feed) -> dict[str, str]:
    """Map each column whose required cast may fail to SQL that returns an error message or null."""
    source_cols = {name.lower(): (quoted(name), dtype) for name, dtype in rows.dtypes}
    checks = {}
    for name in (feed.pickup_time, feed.dropoff_time, *feed.guarded):
        target_type = feed.columns[name]
        expr, dtype = source_cols.get(name.lower(), ("NULL", target_type))
        if dtype != target_type and (dtype, target_type) not in combinations(
            _TYPE_WIDENING_ORDER, 2
        ):
            cast_failed = (
                f"{expr} IS NOT NULL AND try_cast({expr} AS {target_type}) IS NULL"
            )
            error_prefix = sql_text(f"a {name} that is no {target_type}: ")
            checks[name] = f"IF({cast_failed}, {error_prefix} || string({expr}), NULL)"
    return checks


def _conform_by_feed(
    files: Mapping[Batch, DataFrame], overrides: Mapping[str, str] | None = None
) -> dict[Feed, DataFrame]:
    dfs_by_feed: dict[Feed, list[DataFrame]] = {}
    for batch, rows in files.items():
        dfs_by_feed.setdefault(batch.feed, []).append(conform(rows, batch, overrides))
    return {feed: union_all(dfs) for feed, dfs in dfs_by_feed.items()}
