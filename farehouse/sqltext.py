"""Helpers for validating and quoting SQL identifiers and literals."""

import re
from collections.abc import Mapping


def validate_identifier(name: str) -> None:
    """Raise ``ValueError`` unless the name is safe to use unquoted in both SQL and paths."""
    if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
        raise ValueError(
            f"{name!r} must consist of lower-case letters, digits and underscores."
        )


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str | None) -> str:
    """Format a string as an escaped SQL literal, or ``None`` as ``NULL``."""
    if value is None:
        return "NULL"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column_definitions(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL column list, as used in ``CREATE TABLE``."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )
