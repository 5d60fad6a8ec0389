"""SQL expression builders for cleaning codes, place names and delimited lists."""

# Space, tab, line feed, vertical tab, form feed and carriage return.
_ASCII_WHITESPACE = r"' \t\n\u000B\u000C\r'"


def null_if_empty(text: str) -> str:
    """Convert an empty string to null."""
    return f"nullif({text}, '')"


def extract_digits(text: str) -> str:
    """Keep only the digits 0-9."""
    return f"regexp_replace({text}, '[^0-9]+', '')"


def clean_code(text: str) -> str:
    """Strip the trailing '.0' from a code that was stored as a float; null if the result is empty."""
    return null_if_empty(rf"regexp_replace({text}, r'\.0\z', '')")


def label(text: str) -> str:
    """Trim ASCII whitespace, preserving case; null if the result is empty."""
    return null_if_empty(f"btrim({text}, {_ASCII_WHITESPACE})")


def place(text: str) -> str:
    """Normalise a region or island name: trim, lowercase and replace null with ''."""
    return f"lower(btrim(coalesce({text}, ''), {_ASCII_WHITESPACE}))"


def county_of(text: str) -> str:
    """Extract the county from 'County ( Municipality )'."""
    return null_if_empty(f"trim(substring_index({text}, '(', 1))")


def municipality_of(text: str, strict: bool = False) -> str:
    """Extract the last parenthesised value, falling back to the whole string, or to null if `strict`."""
    last_parentheses = r"r'(?s)^.*\(([^)]*)\).*'"
    if strict:
        return null_if_empty(f"trim(regexp_extract({text}, {last_parentheses}))")
    return null_if_empty(f"trim(regexp_replace({text}, {last_parentheses}, '$1'))")


def list_items(text: str) -> str:
    """Split on commas, semicolons and line breaks into an array of trimmed, non-empty items."""
    return rf"regexp_extract_all({text}, r'[^,;\n\r ](?:[^,;\n\r]*[^,;\n\r ])?', 0)"
