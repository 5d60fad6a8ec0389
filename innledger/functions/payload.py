"""Parsing and serialization of the flat JSON payloads in bronze rows."""

import uuid
from collections.abc import Iterable

from innledger.functions.numbers import number
from innledger.functions.sql import quote_identifier, literal

# Matches from the end of the previous match to the next unquoted NaN, skipping over quoted strings.
_UP_TO_BARE_NAN = r"""r'\G((?:[^"N]++|"(?:[^"\\]++|\\.)*+")*+)NaN'"""
# Likewise, matches from the start of the input to an unquoted Infinity or INF.
_UP_TO_BARE_INFINITY = r"""r'\A(?:[^"I]++|"(?:[^"\\]++|\\.)*+")*+I'"""
_REFORMATTED_NUMBER_PATTERN = r"""r'^(?:"NaN"|"-?Infinity"|-?[0-9]\.[0-9]+E-?[0-9]+|(?=.{16})-?[0-9]+\.[0-9]+)\z'"""
# Enough decimal places for any double.
_PLAIN_DECIMAL_FORMAT = "concat('0.0', repeat('#', 340))"
# Envelope keys are randomized so that a payload cannot spoof them.
_FIELDS, _SEAL = (f"{name}_{uuid.uuid4().hex[:12]}" for name in ("fields", "seal"))


def parse_json_object(text: str, keys: Iterable[str] | None = None) -> str:
    """Parse `text` as exactly one JSON object, returning null if it is invalid. Unquoted NaN is allowed.

    Returns a struct of the `keys` as strings plus a sentinel field, or a map of variants if `keys` is omitted.
    On its own, `from_json` ignores trailing text and returns partial results on error. To detect both, the input
    is wrapped in an array followed by a sentinel object, which must be parsed as the second and last element.
    """
    element_type = "MAP<STRING, VARIANT>"
    if keys is not None:
        element_type = f"STRUCT<{', '.join(f'{quote_identifier(key)}: STRING' for key in (*keys, _SEAL))}>"
    envelope = f"""concat('{{"{_FIELDS}":[', {text}, ',{{"{_SEAL}":"."}}]}}')"""
    schema = literal(f"{_FIELDS} ARRAY<{element_type}>, damage STRING")
    options = "map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', 'damage')"
    elements = f"envelope.{_FIELDS}"
    is_valid = f"envelope.damage IS NULL AND size({elements}) = 2 AND get({elements}, 1).{_SEAL} IS NOT NULL"
    has_infinity = f"(contains({text}, 'Infinity') OR contains({text}, 'INF')) AND {text} RLIKE {_UP_TO_BARE_INFINITY}"
    return f"""transform(
        array(from_json({envelope}, {schema}, {options})),
        envelope -> if({is_valid} AND NOT ({has_infinity}), get({elements}, 0), NULL))[0]"""


def clean_field_text(value: str, key: str, payload: str) -> str:
    """Normalize the field `key`, parsed as STRING: convert '' and unquoted NaN to null, and numbers to plain decimals.

    Spark returns an unquoted NaN wrapped in quotes, and very large or small numbers in scientific notation.
    The payload is reparsed to check the field's type only if it also contains a matching quoted string.
    Most values start with a letter and short-circuit after a single comparison.
    """
    has_quoted_match = (
        rf"""contains({payload}, concat('"', replace({value}, '"', r'\"'), '"'))"""
    )
    variant = f"from_json({payload}, 'MAP<STRING, VARIANT>')[{key}]"
    is_unquoted = (
        f"NOT ({has_quoted_match} AND schema_of_variant({variant}) = 'STRING')"
    )
    # A double guarantees 15 digits of precision, while a variant holds up to 38.
    is_high_precision = f"(length({value}) >= 16 OR abs({number(value)}) >= 1e15)"
    plain_decimal = rf"""if({is_high_precision} AND startswith(schema_of_variant({variant}), 'DECIMAL'),
        regexp_replace(to_json({variant}), r'^[^.]+\z', '$0.0'), format_number({number(value)}, {_PLAIN_DECIMAL_FORMAT}))"""
    return f"""CASE
        WHEN coalesce({value} >= 'A', true) THEN {value}
        WHEN {value} RLIKE {_REFORMATTED_NUMBER_PATTERN} AND {is_unquoted} THEN {plain_decimal}
        WHEN {value} <> '' THEN {value} END"""


def nan_to_null(text: str) -> str:
    """Replace each unquoted NaN with null, leaving quoted strings and all other characters unchanged."""
    return f"if(contains({text}, 'NaN'), regexp_replace({text}, {_UP_TO_BARE_NAN}, '$1null'), {text})"


def to_json_string(text: str) -> str:
    """Serialize a string to JSON without escaping non-ASCII characters. Null becomes JSON null."""
    return f"btrim(to_json(array({text})), '[]')"


def to_json_number(value: str) -> str:
    """Serialize a double as a canonical JSON number, returning null if it is null or not finite."""
    # Adding 0 turns -0.0 into 0.0.
    return f"transform(array({value} + 0D), amount -> if(abs(amount) < double('inf'), string(amount), NULL))[0]"


def content_hash(text: str) -> str:
    """Return the lowercase hex SHA-256 digest of a UTF-8 string."""
    return f"sha2({text}, 256)"
