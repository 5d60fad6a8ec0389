"""Parse tax payloads into typed rows. A filing covers one company and year in one quarterly publication."""

from pyspark.sql import DataFrame, SparkSession

from innledger.functions.keys import company_key
from innledger.functions.numbers import to_exact_int
from innledger.functions.periods import is_calendar_year, quarter_start
from innledger.functions.sql import projection
from innledger.functions.text import clean_code, county_of, municipality_of
from innledger.operators.fields import with_json_fields
from innledger.sources.vocabulary import (
    MEASURE_KEYS,
    MEASURE_TITLES,
    QUARTER_NUMERALS,
    TAX_TEXT_KEYS,
    YEAR_KEY,
)
from innledger.sources.warehouse import read_input

MEASURES = tuple(MEASURE_TITLES)
ATTRIBUTES = ("company_name", "activity", "county", "municipality")

# Filing columns required by `build_staged_quarters`.
STAGED_INPUTS = ("registry_code", "year", *MEASURES, *ATTRIBUTES, "ingested_at")

# Ordering columns for filings of the same company and year; higher values are more recent.
FILING_ORDER = ("period_quarter", "ingested_at", "record_hash")
# Filing columns required by `filter_company_filings`.
IDENTITY_INPUTS = ("registry_code", "year", *FILING_ORDER)


def _quarterly_array_expr(measure: str, template: str = "{}") -> str:
    return f"array({', '.join(template.format(f'{measure}_{quarter}') for quarter in QUARTER_NUMERALS)})"


_COLUMN_EXPRS = {
    "registry_code": clean_code("registry_code"),
    "year": to_exact_int("year"),
    "county": county_of("county"),
    "municipality": municipality_of("municipality"),
    "stated_municipality": municipality_of("county", strict=True),
    **{measure: _quarterly_array_expr(measure) for measure in MEASURES},
    "employees_cnt": _quarterly_array_expr("employees_cnt", "try_cast({} AS INT)"),
}


def parse_filings(tax_raw_df: DataFrame, *columns: str) -> DataFrame:
    """Return the requested columns for every bronze row, parsing only the payload keys they need.

    Each column in `MEASURES` is an array of four quarterly values, with null for unreported quarters.
    Bronze columns and `parsable` can also be requested. `stated_municipality` must be requested with
    `county`, and is null if the county field does not include a municipality.
    """
    columns = tuple(dict.fromkeys(columns))
    text_fields = {
        column: key for column, key in TAX_TEXT_KEYS.items() if column in columns
    }
    numeric_fields = {
        f"{measure}_{quarter}": key
        for (measure, quarter), key in MEASURE_KEYS.items()
        if measure in columns
    }
    return with_json_fields(
        tax_raw_df, text_fields, {"year": YEAR_KEY, **numeric_fields}
    ).selectExpr(*projection(columns, _COLUMN_EXPRS))


def read_filings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the bronze tax table from `data_dir` and parse it with `parse_filings`."""
    return parse_filings(read_input(spark, data_dir, "tax_raw"), *columns)


def filter_company_filings(filings_df: DataFrame) -> DataFrame:
    """Keep filings with a company key and a year in the calendar range, replacing `registry_code` with `company_id`."""
    keyed_df = filings_df.selectExpr(
        f"{company_key('registry_code')} AS company_id", "* EXCEPT (registry_code)"
    )
    return keyed_df.where(f"company_id IS NOT NULL AND {is_calendar_year('year')}")


def explode_quarters(filings_df: DataFrame) -> DataFrame:
    """Explode each filing into four rows with a `quarter` column and scalar measures, in a single pass."""
    measure_exprs = {measure: f"{measure}[quarter - 1]" for measure in MEASURES}
    return filings_df.selectExpr(
        "*", "explode(array(1, 2, 3, 4)) AS quarter"
    ).selectExpr(*projection(filings_df.columns, measure_exprs), "quarter")


def build_staged_quarters(filings_df: DataFrame) -> DataFrame:
    """Build the silver table `stg_tax_company_quarter`, filling null measures with 0."""
    return explode_quarters(filings_df).selectExpr(
        "registry_code",
        "year",
        "quarter",
        f"{quarter_start('year', 'quarter')} AS quarter_start",
        *(f"coalesce({measure}, 0) AS {measure}" for measure in MEASURES),
        *ATTRIBUTES,
        "ingested_at",
    )
