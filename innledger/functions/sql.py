"""Helpers for safely quoting and escaping Python values and identifiers in SQL."""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime


def literal(value: str | int | float | date | datetime) -> str:
    """Format `value` as a SQL literal. Naive datetimes are treated as UTC."""
    if isinstance(value, datetime):
        return f"TIMESTAMP '{as_utc(value).isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"double('{value!r}')"
    if isinstance(value, int):
        return str(value)
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def as_utc(dt: datetime) -> datetime:
    """Convert `dt` to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def quote_identifier(name: str) -> str:
    """Quote a column or field name."""
    return "`" + name.replace("`", "``") + "`"


def is_in(value: str, choices: Iterable) -> str:
    """Build an IN predicate for `value` from Python values, or `false` if `choices` is empty."""
    literals = ", ".join(map(literal, choices))
    return f"({value} IN ({literals}))" if literals else "false"


def string_array(values: Iterable[str]) -> str:
    """Build an ARRAY<STRING> literal from a possibly empty iterable of strings."""
    return f"CAST(array({', '.join(map(literal, values))}) AS ARRAY<STRING>)"


def projection(columns: Iterable[str], column_exprs: Mapping[str, str]) -> list[str]:
    """Build select expressions for `columns`, computing those in `column_exprs` and passing the rest through."""
    return [
        f"{column_exprs[column]} AS {column}" if column in column_exprs else column
        for column in columns
    ]
