"""Helpers for writing input tables and comparing results."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from innledger.definitions import build_query_sql
from innledger.sources.schemas import SCHEMAS

_TIMESTAMP = pa.timestamp("us", "UTC")
_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DATE": pa.date32(),
    "TIMESTAMP": _TIMESTAMP,
    "BINARY": pa.binary(),
}
ARROW_SCHEMAS = {
    table: pa.schema(
        (name, _ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, schema.split(","))
    )
    for table, schema in SCHEMAS.items()
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_rows(path: Path, table: str, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), ARROW_SCHEMAS[table]), path)


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every input table to `data_dir` as Parquet. Omitted tables are written empty."""
    for name in ARROW_SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, ()))
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql_definition(name: str, data_dir: str) -> pa.Table:
    """Run a SQL definition in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as conn:
        for table in ARROW_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(build_query_sql(name)).to_arrow_table()


def get_feature_sets(data_dir: str) -> dict[str, set[str]]:
    """Return each accommodation's feature set from the `accommodation_own_features` SQL definition."""
    feature_sets = {}
    for row in run_sql_definition("accommodation_own_features", data_dir).to_pylist():
        feature_sets.setdefault(row["accommodation_bk"], set()).add(row["feature"])
    return feature_sets


def to_dicts(rows: DataFrame | pa.Table | Iterable[dict]) -> list[dict]:
    """Return rows as dicts, with timestamps in UTC."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        fields = [
            field.with_type(_TIMESTAMP) if pa.types.is_timestamp(field.type) else field
            for field in rows.schema
        ]
        return rows.cast(pa.schema(fields)).to_pylist()
    return list(rows)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal as multisets, tolerating floating-point error from summation order."""
    actual_rows, expected_rows = (
        sorted(to_dicts(rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert row.keys() == expected_row.keys() and all(
            _values_match(row[name], expected_row[name]) for name in row
        ), (row, expected_row)
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    non_float_keys = [
        (value is None, str(value)) for value in values if not isinstance(value, float)
    ]
    return non_float_keys, [value for value in values if isinstance(value, float)]


def _values_match(actual, expected) -> bool:
    both_floats = isinstance(actual, float) and isinstance(expected, float)
    return (
        math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
        if both_floats
        else actual == expected
    )
