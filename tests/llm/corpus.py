"""Builders for small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Output and intermediate column names, including case variants, plus a name containing a dot.
COLLIDING_COLUMNS = (
    *(
        "bucket",
        "copies",
        "copy",
        "count",
        "fields",
        "hits",
        "kept",
        "Key",
        "label",
        "lang_pred",
    ),
    *(
        "n_words",
        "node",
        "number",
        "place",
        "plan",
        "position",
        "range",
        "rate",
        "row",
        "Score",
    ),
    *("secrets", "shard", "size", "start", "strength", "target", "with.dot"),
)


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences of pseudo-words, four per line. Different seeds share no passages."""
    rng = random.Random(str(seed))
    syllables = [
        "ta",
        "re",
        "mo",
        "ki",
        "su",
        "den",
        "por",
        "an",
        "es",
        "vu",
        "gor",
        "ne",
    ]
    separators = {9: ". ", 19: ". ", 29: ". ", 39: ".\n"}
    tokens = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )
    text = "".join(word + separators.get(i % 40, " ") for i, word in enumerate(tokens))
    return text.rstrip(" .\n") + "."


LONG_TEXT = prose(-1, 200_000)

# Covers nulls in every column, empty and very long texts, ties, duplicate rows and duplicate IDs.
EDGE_CASE_ROWS = [
    (1, prose(1), "en", "a"),
    (1, prose(1), "en", "a"),
    (2, prose(1), None, "a"),
    (2, prose(2), "en", None),
    (None, prose(3), "de", "b"),
    (None, None, None, None),
    (5, None, "en", "a"),
    (6, "", "en", "empty"),
    (7, " \t\r\n\x0b\x0c", "de", "b"),
    (8, "🚕 İß\x00 一二三  ", "de", ""),
    (-9, "12 + 34", "en", "b"),
    (2**63 - 1, LONG_TEXT, "en", "b"),
]


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from rows, filling omitted trailing columns with nulls."""
    records = [dict(zip(_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, _SCHEMA))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add every column in ``COLLIDING_COLUMNS``, set to the sentinel value "mine"."""
    return df.select("*", *[lit("mine").alias(name) for name in COLLIDING_COLUMNS])


def get_overwritten_columns(df: DataFrame) -> set[str]:
    """Return the colliding columns that were overwritten, asserting that column names are unique."""
    row = {name.lower(): value for name, value in zip(df.columns, df.first())}
    assert len(row) == len(df.columns)
    return {name.lower() for name in COLLIDING_COLUMNS if row[name.lower()] != "mine"}


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
