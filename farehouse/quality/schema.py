"""Validation of source files against their declared schema before loading."""

import logging
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, LongType, NumericType, StructType

from farehouse.operators.frames import union_all
from farehouse.session import run_in_parallel
from farehouse.sources.folder import Delivery, SourceFolder
from farehouse.sources.origins import UnreadableFileError
from farehouse.sqltext import column_definitions, quoted, sql_text

logger = logging.getLogger(__name__)

_MAX_BIGINT = 2**63 - 1


def check_schemas(source: SourceFolder, deliveries: Sequence[Delivery]) -> DataFrame:
    """Return one row per file and expected or actual column, matching names case-insensitively.

    ``status`` is ``missing``, ``surplus``, ``cast`` or ``ok``, and ``lossy_values`` counts the values
    a cast would change. A file is ``loadable`` unless a required column is missing. A missing or
    unreadable file reports every column as missing instead of raising. Only the columns that need
    a cast are scanned.
    """
    return union_all(
        run_in_parallel(
            source.spark,
            lambda delivery: _check_delivery_schema(source, delivery),
            deliveries,
        )
    )


def _check_delivery_schema(source: SourceFolder, delivery: Delivery) -> DataFrame:
    feed = delivery.batch.feed
    expected_types = _types_by_name(
        StructType.fromDDL(column_definitions(feed.columns))
    )
    try:
        df = source.read(delivery)
        actual_types = _types_by_name(df.schema)
        lossy_counts = _count_lossy_casts(df, actual_types, expected_types)
    except (
        FileNotFoundError,
        UnreadableFileError,
        PySparkException,
        Py4JJavaError,
    ) as error:
        logger.warning(
            "Can't read %s: %s", delivery.path, str(error).partition("\n\tat ")[0]
        )
        actual_types, lossy_counts = {}, {}
    is_loadable = not feed.missing_columns(list(actual_types))

    def format_result_row(name: str) -> str:
        expected = expected_types.get(name)
        actual = actual_types.get(name)
        type_names = [
            data_type and data_type.simpleString() for data_type in (expected, actual)
        ]
        literals = ", ".join(
            map(
                sql_text,
                [
                    delivery.name,
                    name,
                    *type_names,
                    _get_column_status(expected, actual),
                ],
            )
        )
        return f"({literals}, {lossy_counts.get(name, 0)}L, {is_loadable})"

    return source.spark.sql(
        f"VALUES {', '.join(map(format_result_row, expected_types | actual_types))} AS findings"
        " (table_name, column_name, declared_type, file_type, status, lossy_values, loadable)"
    ).withColumn("file_type", col("file_type").cast("string"))


def _types_by_name(schema: StructType) -> dict[str, DataType]:
    return {field.name.lower(): field.dataType for field in schema}


def _get_column_status(expected: DataType | None, actual: DataType | None) -> str:
    if actual is None:
        return "missing"
    if expected is None:
        return "surplus"
    return "ok" if expected == actual else "cast"


def _count_lossy_casts(
    df: DataFrame,
    actual_types: dict[str, DataType],
    expected_types: dict[str, DataType],
) -> dict[str, int]:
    count_exprs = [
        f"count_if({_lossy_cast_predicate(quoted(name), actual, expected_types[name])}) AS {quoted(name)}"
        for name, actual in actual_types.items()
        if _get_column_status(expected_types.get(name), actual) == "cast"
    ]
    return df.selectExpr(*count_exprs).first().asDict() if count_exprs else {}


def _lossy_cast_predicate(
    column: str, source_type: DataType, target_type: DataType
) -> str:
    """Build a SQL predicate matching values that the target type can't represent exactly."""
    target_ddl = target_type.simpleString()
    source_ddl = source_type.simpleString()
    if not (
        isinstance(source_type, NumericType) and isinstance(target_type, NumericType)
    ):
        return f"{column} IS NOT NULL AND try_cast(CAST({column} AS string) AS {target_ddl}) IS NULL"
    round_trip_differs = f"try_cast(try_cast({column} AS {target_ddl}) AS {source_ddl}) IS DISTINCT FROM {column}"
    if LongType() in (source_type, target_type) and {target_ddl, source_ddl} & {
        "float",
        "double",
    }:
        # 2^63 and the maximum bigint cast to each other, so a round trip hides this precision loss.
        return f"{round_trip_differs} OR try_cast({column} AS bigint) = {_MAX_BIGINT}"
    return round_trip_differs
