"""Convert decoded chunks to JSON records that are independent of the source file's column order."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame

from innledger.functions.payload import to_json_number, to_json_string
from innledger.functions.sql import is_in, literal, string_array
from innledger.parallelism import get_partition_count

CHUNK_FIELDS = "header ARRAY<STRING>, first_record INT, records ARRAY<ARRAY<STRING>>"

# A key missing from the header gets the index just past its end, which is out of bounds for every record.
_LAST_HEADER_INDEX = "int(size(header) - array_position(reverse(header), key))"


def build_json_records(
    chunks_df: DataFrame,
    context_columns: Sequence[str],
    numeric_keys: Iterable[str],
    parse_number: Callable[[str], str],
    required_keys: Iterable[str] = (),
) -> DataFrame:
    """Return one row per record with `context_columns`, `record_no` and `raw_json`; use `cell` to read one field.

    The JSON keys are the header names plus `required_keys`, sorted; duplicate headers use the last column.
    Values under `numeric_keys` are `parse_number(cell)` unless that is null. All other values are unchanged text,
    or null for an empty or missing cell. An empty chunk produces one row with a null `raw_json`.

    Each file must be decoded by a single task. Its chunks are repartitioned before per-record processing,
    so that cleaning and hashing a very large file still run in parallel.
    """
    keys_expr = f"sort_array(array_union(header, {string_array(required_keys)}))"
    layout_expr = f"""transform({keys_expr}, key -> struct(
        concat({to_json_string("key")}, ':') AS label,
        {_LAST_HEADER_INDEX} AS place,
        {is_in("key", numeric_keys)} AS is_numeric))"""
    index_map_expr = f"map_from_entries(transform(array_distinct(header), key -> struct(key, {_LAST_HEADER_INDEX})))"
    cell_expr = "get(record, slot.place)"
    value_expr = f"coalesce(if(slot.is_numeric, {to_json_number(parse_number(cell_expr))}, NULL), {to_json_string(_null_if_empty(cell_expr))})"
    members_expr = (
        f"array_join(transform(layout, slot -> concat(slot.label, {value_expr})), ',')"
    )
    return (
        chunks_df.repartition(
            get_partition_count(chunks_df.sparkSession),
            *context_columns,
            "first_record",
        )
        .selectExpr(
            *context_columns,
            "first_record",
            "records",
            f"{layout_expr} AS layout",
            f"{index_map_expr} AS places",
        )
        .selectExpr("*", "posexplode_outer(records) AS (offset_no, record)")
        .selectExpr(
            *context_columns,
            "first_record + offset_no AS record_no",
            f"if(record IS NULL, NULL, concat('{{', {members_expr}, '}}')) AS raw_json",
            "record",
            "places",
        )
    )


def cell(key: str) -> str:
    """Return a SQL expression for the text under header `key` in a row from `build_json_records`."""
    return _null_if_empty(f"get(record, places[{literal(key)}])")


def _null_if_empty(expr: str) -> str:
    """Return a SQL expression mapping '' and 'NaN' to null, since exporters use both for missing values."""
    return f"if({expr} = '' OR {expr} = 'NaN', NULL, {expr})"
