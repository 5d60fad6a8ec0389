"""Quarterly figures from the latest load only, to avoid double counting restated quarters and months.

Most reports start from the three tables defined here. `build_latest` writes them to a warehouse; the
`read_` functions use the stored tables if they are up to date with bronze, and otherwise parse bronze directly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from innledger.functions.keys import accommodation_key
from innledger.functions.periods import quarter_key
from innledger.functions.sql import projection
from innledger.functions.text import label, place
from innledger.operators.grouping import newest
from innledger.plans.filings import (
    FILING_ORDER,
    IDENTITY_INPUTS,
    MEASURES,
    explode_quarters,
    filter_company_filings,
    parse_filings,
    read_filings,
)
from innledger.plans.listings import (
    CAPACITIES,
    FEATURE_INPUTS,
    parse_listings,
    own_features,
    read_listings,
)
from innledger.plans.silver import parsed_filings, read_parsed_listings
from innledger.scratch import materialize
from innledger.sources.warehouse import Release, Warehouse

COMPANY_QUARTER_VALUES = (*MEASURES, "activity", "county", "period_quarter")
ACCOMMODATION_QUARTER_VALUES = (
    "type",
    "stars",
    "region",
    "island",
    *CAPACITIES,
    "period_date",
)

# Ordering columns for listings of the same accommodation; higher values are more recent.
LISTING_ORDER = ("period_date", "ingested_at", "record_hash")
# Listing columns required by `accommodation_quarters`, in addition to the requested value columns.
QUARTER_INPUTS = (
    "property_bk",
    "registry_code",
    "name",
    "reporting_quarter_sk",
    *LISTING_ORDER,
)

_CLEANING_EXPRS = {
    "type": label("type"),
    "region": place("region"),
    "island": place("island"),
    **{capacity: f"greatest({capacity}, 0)" for capacity in CAPACITIES},
}


def get_latest_filings(
    filings_df: DataFrame, *value_cols: str, per: Sequence[str] = ()
) -> DataFrame:
    """Return the latest filing per company and calendar year, with `value_cols`. Supports streaming input."""
    projected_df = filings_df.selectExpr(
        *dict.fromkeys([*IDENTITY_INPUTS, *value_cols, *per])
    )
    return newest(
        filter_company_filings(projected_df), ["company_id", "year", *per], FILING_ORDER
    )


def explode_filing_quarters(
    latest_filings_df: DataFrame, *value_cols: str
) -> DataFrame:
    """Explode `get_latest_filings` output into one row per quarter; `reported` flags rows with any non-null measure."""
    return explode_quarters(latest_filings_df).selectExpr(
        "company_id",
        f"{quarter_key('year', 'quarter')} AS quarter_sk",
        *value_cols,
        f"{_any_measure_expr(value_cols)} AS reported",
    )


def company_quarters(
    filings_df: DataFrame,
    *value_cols: str,
    per: Sequence[str] = (),
    keep_unreported: bool = False,
) -> DataFrame:
    """Return `value_cols` per company and quarter from the year's latest filing.

    Unless `keep_unreported` is set, a quarter is dropped if all its measures in `value_cols` are null in that
    filing. Gaps are never filled from older publications. `per` adds columns to the deduplication key.
    """
    quarters_df = explode_filing_quarters(
        get_latest_filings(filings_df, *value_cols, per=per), *value_cols, *per
    )
    return (quarters_df if keep_unreported else quarters_df.where("reported")).drop(
        "reported"
    )


def accommodation_quarters(
    listings_df: DataFrame, *value_cols: str, per: Sequence[str] = ()
) -> DataFrame:
    """Return `company_id` and cleaned `value_cols` from the latest listing per accommodation and quarter.

    `per` adds columns to the deduplication key. Supports streaming input.
    """
    keyed_df = listings_df.where("property_bk IS NOT NULL").selectExpr(
        f"{accommodation_key()} AS accommodation_bk",
        "reporting_quarter_sk AS quarter_sk",
        "registry_code AS company_id",
        *dict.fromkeys([*LISTING_ORDER, *value_cols, *per]),
    )
    return newest(
        keyed_df, ["accommodation_bk", "quarter_sk", *per], LISTING_ORDER
    ).selectExpr(
        "accommodation_bk",
        "quarter_sk",
        "company_id",
        *projection(value_cols, _CLEANING_EXPRS),
        *per,
    )


def build_latest(warehouse: Warehouse) -> Release:
    """Write the latest quarterly figures and `own_features`, unless they are already up to date with bronze."""
    versions = warehouse.bronze_versions()
    if warehouse.latest.is_built_from(versions):
        return warehouse.latest.ready()
    housing_raw_df, tax_raw_df = warehouse.read_bronze(versions)
    listings_df = read_parsed_listings(warehouse, versions)
    if listings_df is None:
        listings_df = materialize(
            parse_listings(
                housing_raw_df,
                *QUARTER_INPUTS,
                *ACCOMMODATION_QUARTER_VALUES,
                *FEATURE_INPUTS,
            )
        )
    filings_df = parsed_filings(warehouse, versions)
    if filings_df is None:
        filings_df = parse_filings(
            tax_raw_df, *IDENTITY_INPUTS, *COMPANY_QUARTER_VALUES
        )
    tables = warehouse.latest.store(
        company_quarters=lambda: company_quarters(filings_df, *COMPANY_QUARTER_VALUES),
        accommodation_quarters=lambda: accommodation_quarters(
            listings_df, *ACCOMMODATION_QUARTER_VALUES
        ),
        own_features=lambda: own_features(listings_df),
    )
    return warehouse.latest.release(list(tables), versions)


def read_company_quarters(
    spark: SparkSession, data_dir: str, *value_cols: str
) -> DataFrame:
    """Return `company_quarters` for a data directory or warehouse."""
    if tables := _read_release_if_fresh(spark, data_dir):
        return (
            tables["company_quarters"]
            .select("company_id", "quarter_sk", *value_cols)
            .where(_any_measure_expr(value_cols))
        )
    return company_quarters(
        read_filings(spark, data_dir, *IDENTITY_INPUTS, *value_cols), *value_cols
    )


def read_accommodation_quarters(
    spark: SparkSession, data_dir: str, *value_cols: str
) -> DataFrame:
    """Return `accommodation_quarters` for a data directory or warehouse."""
    if tables := _read_release_if_fresh(spark, data_dir):
        return tables["accommodation_quarters"].select(
            "accommodation_bk", "quarter_sk", "company_id", *value_cols
        )
    return accommodation_quarters(
        read_listings(spark, data_dir, *QUARTER_INPUTS, *value_cols), *value_cols
    )


def read_own_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `own_features` for a data directory or warehouse."""
    if tables := _read_release_if_fresh(spark, data_dir):
        return tables["own_features"]
    return own_features(read_listings(spark, data_dir, *FEATURE_INPUTS))


def read_quarters_and_features(
    spark: SparkSession, data_dir: str, *value_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Return both `accommodation_quarters` and `own_features`, parsing bronze at most once."""
    if _read_release_if_fresh(spark, data_dir):
        return read_accommodation_quarters(
            spark, data_dir, *value_cols
        ), read_own_features(spark, data_dir)
    listings_df = materialize(
        read_listings(spark, data_dir, *QUARTER_INPUTS, *value_cols, *FEATURE_INPUTS)
    )
    return accommodation_quarters(listings_df, *value_cols), own_features(listings_df)


def company_quarter_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published quarterly figures for each company."""
    return read_company_quarters(spark, data_dir, *COMPANY_QUARTER_VALUES)


def accommodation_quarter_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest listed capacity for each accommodation and reporting quarter."""
    return read_accommodation_quarters(spark, data_dir, *ACCOMMODATION_QUARTER_VALUES)


def accommodation_own_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only each accommodation's own features, unlike the bridge table, which includes all of its company's."""
    return read_own_features(spark, data_dir)


def _any_measure_expr(columns: Sequence[str]) -> str:
    return " OR ".join(
        f"{column} IS NOT NULL" for column in columns if column in MEASURES
    )


def _read_release_if_fresh(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    warehouse = Warehouse(spark, data_dir)
    release = warehouse.latest.last_release()
    return (
        warehouse.latest.read(release)
        if release and release.inputs == warehouse.bronze_versions()
        else {}
    )
