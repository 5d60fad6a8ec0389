"""Parse register payloads into typed rows. A listing is one accommodation in one monthly load."""

from pyspark.sql import DataFrame, SparkSession

from innledger.functions.keys import accommodation_key, company_key
from innledger.functions.numbers import to_exact_int
from innledger.functions.periods import (
    DESCRIBED_LAG_MONTHS,
    month_start,
    quarter_key_from_date,
    reporting_quarter_start,
)
from innledger.functions.sql import projection
from innledger.functions.text import clean_code, list_items
from innledger.operators.fields import with_json_fields
from innledger.operators.grouping import aggregate
from innledger.sources.vocabulary import (
    CAPACITY_KEYS,
    CODE_KEYS,
    HOUSING_NUMBER_KEYS,
    HOUSING_TEXT_KEYS,
)
from innledger.sources.warehouse import read_input

CAPACITIES = tuple(CAPACITY_KEYS)

# Columns of the silver table `stg_housing_accommodation`.
STAGED_COLUMNS = (
    *("period_date", "ingested_at", "property_bk", "registry_code"),
    *("name", "category", "type", "stars", "booking_link"),
    *CAPACITIES,
    *("seasonal_flag_raw", "season_period", "opening_hours_type", "opening_times"),
    *("address", "region", "island"),
    *(
        "company_name",
        "company_website",
        "company_email",
        "company_phone",
        "company_address",
    ),
    *("facebook", "instagram", "tiktok"),
    *(
        "observed_month",
        "reference_month",
        "reporting_quarter_start",
        "reporting_quarter_sk",
    ),
)

# Listing columns required by `build_staged_features` and `own_features`.
FEATURE_INPUTS = ("period_date", "primary_code", "name", "amenities", "tags")

_CODE_FIELDS = {f"code_{rank}": key for rank, key in enumerate(CODE_KEYS)}
_CODE_EXPR = f"coalesce({', '.join(_CODE_FIELDS)})"
_COLUMN_EXPRS = {
    "property_bk": clean_code(_CODE_EXPR),
    "registry_code": company_key(clean_code(_CODE_EXPR)),
    "primary_code": clean_code("code_0"),
    "stars": to_exact_int("stars"),
    **{capacity: f"coalesce({to_exact_int(capacity)}, 0)" for capacity in CAPACITIES},
    "observed_month": month_start("period_date"),
    "reference_month": f"add_months({month_start('period_date')}, {-DESCRIBED_LAG_MONTHS})",
    "reporting_quarter_start": reporting_quarter_start("period_date"),
    "reporting_quarter_sk": quarter_key_from_date(
        reporting_quarter_start("period_date")
    ),
}


def parse_listings(
    housing_raw_df: DataFrame, *columns: str, keep_anonymous: bool = False
) -> DataFrame:
    """Return the requested columns (default: `STAGED_COLUMNS`) for each row that has a name or a code.

    Only the required payload keys are parsed. Besides the staged columns, callers can request bronze
    columns, `parsable`, `amenities`, `tags` and `primary_code` (the code from the preferred payload key).
    """
    columns = tuple(dict.fromkeys(columns or STAGED_COLUMNS))
    text_fields = {
        column: key
        for column, key in HOUSING_TEXT_KEYS.items()
        if column in (*columns, "name")
    }
    numeric_fields = {
        column: key for column, key in HOUSING_NUMBER_KEYS.items() if column in columns
    }
    parsed_df = with_json_fields(
        housing_raw_df, {**_CODE_FIELDS, **text_fields}, numeric_fields
    )
    if not keep_anonymous:
        parsed_df = parsed_df.where(f"name IS NOT NULL OR {_CODE_EXPR} IS NOT NULL")
    return parsed_df.selectExpr(*projection(columns, _COLUMN_EXPRS))


def read_listings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the bronze housing table from `data_dir` and parse it with `parse_listings`."""
    return parse_listings(read_input(spark, data_dir, "housing_raw"), *columns)


def build_staged_features(listings_df: DataFrame) -> DataFrame:
    """Explode amenities and tags into one row per distinct code, accommodation name and feature."""
    return (
        _explode_feature_lists(listings_df)
        .selectExpr("property_bk", "name AS accommodation_name", "feature_name")
        .distinct()
    )


def own_features(listings_df: DataFrame) -> DataFrame:
    """Return the features in each accommodation's own listings, with the first and last month each appeared."""
    return aggregate(
        _explode_feature_lists(listings_df),
        ["accommodation_bk", "lower(feature_name) AS feature"],
        "min(first_period) AS first_period",
        "max(last_period) AS last_period",
    )


def build_feature_sets(features_df: DataFrame) -> DataFrame:
    """Collect `own_features` into one sorted array per accommodation, bounded in size by its own feature lists."""
    return aggregate(
        features_df,
        ["accommodation_bk"],
        "sort_array(collect_list(feature)) AS features",
    )


def _explode_feature_lists(listings_df: DataFrame) -> DataFrame:
    """Deduplicate feature lists, then explode them; lists rarely change, so most monthly rows are duplicates."""
    distinct_lists_df = aggregate(
        listings_df.where("primary_code IS NOT NULL AND name IS NOT NULL"),
        [
            "primary_code AS property_bk",
            "name",
            "concat_ws(',', amenities, tags) AS items",
        ],
        "min(period_date) AS first_period",
        "max(period_date) AS last_period",
    )
    keyed_df = distinct_lists_df.selectExpr(
        "*", f"{accommodation_key()} AS accommodation_bk"
    )
    return keyed_df.selectExpr("*", f"explode({list_items('items')}) AS feature_name")
