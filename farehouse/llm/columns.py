"""Column expressions and naming helpers shared across operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    regexp_extract_all,
    shiftrightunsigned,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def extract_words(text: Column) -> Column:
    """Extract an array of words from a text. Null text returns an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform pseudorandom number in the open interval (0, 1).

    Unlike ``rand``, the result is stable across task retries and repartitioning.
    """
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(2**52)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any in ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column with the same name.

    The struct is evaluated once per row. It is wrapped in ``explode`` because Spark would
    otherwise inline the whole expression into every downstream filter on one of its fields.
    """
    temp_name = unique_column_name(df, "fields")
    df = df.withColumn(temp_name, explode(array(struct_column)))
    field_columns = {
        field: col(temp_name)[field] for field in df.schema[temp_name].dataType.names
    }
    return df.withColumns(field_columns).drop(temp_name)
