"""Lenient numeric parsing: invalid input returns null instead of raising an error."""

_NUMERIC_END_CODES = ", ".join(str(ord(character)) for character in "0123456789.")


def number(text: str) -> str:
    """Parse a decimal string as a finite double.

    A plain cast also accepts 'NaN', 'inf', '2F' and '0x1p3', and is slow to reject non-numeric strings.
    Requiring a trailing digit or decimal point and no 'x' rules these out far more cheaply than a regex.
    """
    is_hex = f"contains({text}, 'x') OR contains({text}, 'X')"
    is_decimal = (
        f"ascii(substr(rtrim({text}), -1)) IN ({_NUMERIC_END_CODES}) AND NOT ({is_hex})"
    )
    # Modulo infinity leaves finite values unchanged and returns NaN if the cast overflowed.
    return f"if({is_decimal}, nanvl(try_cast({text} AS DOUBLE) % double('inf'), NULL), NULL)"


def to_exact_int(value: str) -> str:
    """Cast a double to a 32-bit integer, returning null unless the cast is lossless."""
    return f"if({value} = rint({value}), try_cast({value} AS INT), NULL)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null if the denominator is 0."""
    return f"try_divide(double({numerator}), {denominator})"
