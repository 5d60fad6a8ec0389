"""Schema-on-read: typed columns from a JSON payload, parsed once per row."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from innledger.functions.numbers import number
from innledger.functions.payload import clean_field_text, parse_json_object
from innledger.functions.sql import string_array
from innledger.parallelism import spread


def with_json_fields(
    df: DataFrame,
    text_fields: Mapping[str, str],
    numeric_fields: Mapping[str, str],
    payload_col: str = "raw_json",
) -> DataFrame:
    """Add string and double columns, each specified as column name -> JSON key, plus a `parsable` flag.

    Missing keys, JSON null, unquoted NaN, '' and all fields of a malformed payload become null, as does
    any numeric field that is neither a number nor a numeric string. Unrequested keys are skipped.

    The payload is parsed inside a generator to block predicate pushdown. Catalyst pushes filters below
    projections, which would reparse the payload for every filter on a field, but not below a generator.
    """
    # Name fields by position, because JSON keys are case-sensitive and Spark field names are not.
    slots = {
        key: f"slot_{i}"
        for i, key in enumerate(
            dict.fromkeys([*text_fields.values(), *numeric_fields.values()])
        )
    }
    parsed = f"CAST({parse_json_object(payload_col, slots)} AS {_string_struct_type([*slots.values(), 'spare'])})"

    def build_array(keys: Iterable[str]) -> str:
        return f"CAST(array({', '.join(f'document.{slots[key]}' for key in keys)}) AS ARRAY<STRING>)"

    text_key = f"{string_array(text_fields.values())}[place]"
    generator = f"""inline(transform(array({parsed}), document -> named_struct(
        'parsable', document IS NOT NULL,
        'texts', transform({build_array(text_fields.values())}, (cell, place) -> {clean_field_text("cell", text_key, payload_col)}),
        'numbers', transform({build_array(numeric_fields.values())}, cell -> {number("cell")}))))"""
    return (
        spread(df)
        .selectExpr("*", generator)
        .selectExpr(
            *df.columns,
            "parsable",
            *(f"texts[{i}] AS {column}" for i, column in enumerate(text_fields)),
            *(f"numbers[{i}] AS {column}" for i, column in enumerate(numeric_fields)),
        )
    )


def _string_struct_type(names: Iterable[str]) -> str:
    return f"STRUCT<{', '.join(f'{name}: STRING' for name in names)}>"
