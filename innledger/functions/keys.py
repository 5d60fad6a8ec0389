"""Business keys and surrogate keys."""

from innledger.functions.text import extract_digits, null_if_empty


def company_key(code: str) -> str:
    """Build the company key from the digits of its registry code, or null if there are none."""
    return null_if_empty(extract_digits(code))


def listing_key(code: str = "property_bk", name: str = "name") -> str:
    """Build a case-sensitive 'code|name' composite key, since accommodations have no source ID."""
    return f"concat({code}, '|', coalesce({name}, ''))"


def accommodation_key(code: str = "property_bk", name: str = "name") -> str:
    """Build the case-insensitive business key for an accommodation."""
    return f"lower({listing_key(code, name)})"


def surrogate_key(*parts: str) -> str:
    """Derive a signed 64-bit surrogate key from the first eight bytes of a business key's MD5 hash.

    The key needs no lookup or sequence, so it is the same in every table, run and SQL engine.
    All parts but the last are length-prefixed, so ('a|b', 'c') does not collide with ('a', 'b|c').
    """
    concat_args = [f"length({part}), '|', {part}" for part in parts[:-1]] + [parts[-1]]
    return (
        f"bigint(conv(substr(md5(concat({', '.join(concat_args)})), 1, 16), 16, -10))"
    )
