"""Date expressions for months, quarters and their keys. All are independent of the session time zone."""

# Year range covered by the warehouse calendar.
FIRST_YEAR = 2000
LAST_YEAR = 2035

# A register load covers the previous month, and tax data lags that month by a quarter.
DESCRIBED_LAG_MONTHS = 1
TAX_LAG_MONTHS = 3

_SECONDS_PER_DAY = 86400


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {_SECONDS_PER_DAY})))"


def utc_midnight(date_expr: str) -> str:
    """Return the timestamp at 00:00 UTC on the given date."""
    return f"timestamp_seconds(bigint(unix_date({date_expr})) * {_SECONDS_PER_DAY})"


def month_start(date_expr: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({date_expr}, 'month')"


def reporting_quarter_start(
    load_day: str, lag_months: int = DESCRIBED_LAG_MONTHS + TAX_LAG_MONTHS
) -> str:
    """Return the first day of the tax quarter that a register load maps to."""
    return f"trunc(add_months({load_day}, {-lag_months}), 'quarter')"


def quarter_key(year: str, quarter: str) -> str:
    """Return year * 10 + quarter, or null on integer overflow. A null year is treated as 0."""
    return f"try_cast(bigint(coalesce({year}, 0)) * 10 + ({quarter}) AS INT)"


def quarter_key_from_date(date_expr: str) -> str:
    """Return the quarter key for a date."""
    return f"(year({date_expr}) * 10 + quarter({date_expr}))"


def quarter_start(year: str, quarter: str) -> str:
    """Return the first day of a quarter, or null unless the year is between 1 and 9999."""
    return f"make_date(if({year} BETWEEN 1 AND 9999, {year}, NULL), ({quarter}) * 3 - 2, 1)"


def quarter_last_day(key: str) -> str:
    """Return the last day of the quarter with this key."""
    return f"last_day(make_date(int(({key}) DIV 10), ({key}) % 10 * 3, 1))"


def quarter_index(key: str) -> str:
    """Convert a quarter key to a sequential index, so adjacent quarters differ by 1 across year boundaries."""
    return f"int(({key}) DIV 10 * 4 + ({key}) % 10 - 1)"


def quarter_key_from_index(index: str) -> str:
    """Convert a `quarter_index` value back to a quarter key."""
    return f"int(({index}) DIV 4 * 10 + ({index}) % 4 + 1)"


def is_calendar_year(year: str) -> str:
    """Check whether a year is within the calendar range, returning null for a null year."""
    return f"({year} >= {FIRST_YEAR} AND {year} <= {LAST_YEAR})"


def is_calendar_quarter(key: str) -> str:
    """Check whether a quarter key is within the calendar range."""
    return is_calendar_year(f"({key}) DIV 10")
