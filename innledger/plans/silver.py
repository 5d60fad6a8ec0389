"""The silver layer: four typed staging tables, fully rebuilt from bronze."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from innledger.functions.sql import literal
from innledger.operators.grouping import aggregate, last_non_null, union_all
from innledger.parallelism import run_in_parallel
from innledger.plans.filings import (
    ATTRIBUTES,
    FILING_ORDER,
    STAGED_INPUTS,
    parse_filings,
    read_filings,
    build_staged_quarters,
)
from innledger.plans.listings import (
    FEATURE_INPUTS,
    STAGED_COLUMNS,
    parse_listings,
    read_listings,
    build_staged_features,
)
from innledger.sources.warehouse import Layer, Release, Warehouse, read_input

# Each feed is parsed and written once per build. Filings go to an intermediate table outside the release.
# Listings go directly to their staging table, which hides the few columns used only by other steps.
_FILINGS = "parsed_filings"
_LISTINGS = "stg_housing_accommodation"
_FILING_COLUMNS = (*STAGED_INPUTS, *FILING_ORDER)
_LISTING_COLUMNS = (*STAGED_COLUMNS, *FEATURE_INPUTS, "record_hash")

CONTACTS = ("website", "email", "phone", "address")

# The columns that `build_latest_companies` reads from tax filings and from register listings.
ATTRIBUTE_INPUTS = ("registry_code", "ingested_at", "year", *ATTRIBUTES)
CONTACT_INPUTS = (
    "property_bk",
    "period_date",
    "ingested_at",
    *(f"company_{contact}" for contact in CONTACTS),
)

# Silver table -> its business key column and the measure to sum in the summary.
_SUMMARY_COLUMNS = {
    "stg_tax_company_quarter": ("registry_code", "turnover_eur"),
    "stg_housing_accommodation": ("property_bk", "beds_total"),
    "stg_housing_features": ("property_bk", None),
    "stg_company_latest": ("registry_code", None),
}


def build_latest_companies(filings_df: DataFrame, listings_df: DataFrame) -> DataFrame:
    """Return the latest tax attributes per registry code, with contact details from the register ('' if missing).

    Each column takes its latest non-null value independently, so a newer null does not overwrite an older value.
    """
    attributes_df = aggregate(
        filings_df,
        ["registry_code"],
        *(
            f"{last_non_null(column, ['ingested_at', 'year'])} AS {column}"
            for column in ATTRIBUTES
        ),
    )
    contacts_df = aggregate(
        listings_df,
        ["property_bk AS registry_code"],
        *(
            f"{last_non_null(f'company_{column}', ['period_date', 'ingested_at'])} AS {column}"
            for column in CONTACTS
        ),
    )
    return attributes_df.join(contacts_df, "registry_code", "left").selectExpr(
        "registry_code",
        "company_name AS name",
        "activity",
        *(f"coalesce({column}, '') AS {column}" for column in CONTACTS),
        "municipality",
        "county",
    )


def read_latest_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `build_latest_companies` on the bronze tables in a data directory."""
    filings_df = read_filings(spark, data_dir, *ATTRIBUTE_INPUTS)
    return build_latest_companies(
        filings_df, read_listings(spark, data_dir, *CONTACT_INPUTS)
    )


def write_silver(
    silver: Layer, housing_raw_df: DataFrame, tax_raw_df: DataFrame, inputs: dict
) -> Release:
    """Overwrite the four tables in dependency order, and release them only once all are written."""
    filings_table = silver.table(_FILINGS)
    listings_table = silver.table(_LISTINGS)
    filings_version, listings_version = run_in_parallel(
        silver.spark,
        lambda: filings_table.replace(
            parse_filings(tax_raw_df, *_FILING_COLUMNS), inputs=inputs
        ),
        lambda: listings_table.replace_showing(
            parse_listings(housing_raw_df, *_LISTING_COLUMNS),
            STAGED_COLUMNS,
            inputs=inputs,
        ),
    )
    filings_df = filings_table.read(filings_version)
    listings_df = listings_table.read_with_hidden(listings_version)
    silver.store(
        stg_tax_company_quarter=lambda: build_staged_quarters(filings_df),
        stg_housing_features=lambda: build_staged_features(listings_df),
        stg_company_latest=lambda: build_latest_companies(filings_df, listings_df),
    )
    return silver.release(list(_SUMMARY_COLUMNS), inputs)


def read_parsed_listings(
    warehouse: Warehouse, bronze_versions: dict[str, int]
) -> DataFrame | None:
    """Return silver's parsed register listings if they were built from `bronze_versions`, else None."""
    return _read_parsed_if_fresh(warehouse, _LISTINGS, bronze_versions)


def parsed_filings(
    warehouse: Warehouse, bronze_versions: dict[str, int]
) -> DataFrame | None:
    """Return silver's parsed tax filings if they were built from `bronze_versions`, else None."""
    return _read_parsed_if_fresh(warehouse, _FILINGS, bronze_versions)


def build_silver(warehouse: Warehouse, force: bool = False) -> Release:
    """Rebuild silver from the warehouse's bronze tables, unless it is already up to date and `force` is false."""
    bronze_versions = warehouse.bronze_versions()
    if warehouse.silver.is_built_from(bronze_versions) and not force:
        return warehouse.silver.ready()
    return write_silver(
        warehouse.silver, *warehouse.read_bronze(bronze_versions), bronze_versions
    )


def build_silver_from(warehouse: Warehouse, data_dir: str) -> Release:
    """Rebuild silver from the bronze tables in a data directory."""
    read = partial(read_input, warehouse.spark, data_dir)
    return write_silver(
        warehouse.silver,
        read("housing_raw"),
        read("tax_raw"),
        {"data_dir": str(data_dir)},
    )


def summarise_silver(silver: Layer) -> DataFrame:
    """Count the rows, distinct keys and null keys of each released table, and sum its main measure."""
    tables, summary_dfs = silver.read(), []
    for name, (key_column, measure) in _SUMMARY_COLUMNS.items():
        total_expr = f"coalesce(sum({measure}), 0)" if measure else "NULL"
        summary_dfs.append(
            tables[name].selectExpr(
                f"{literal(name)} AS table_name",
                "count(*) AS row_cnt",
                f"count(DISTINCT {key_column}) AS code_cnt",
                f"count_if({key_column} IS NULL) AS null_code_cnt",
                f"double({total_expr}) AS total",
            )
        )
    return union_all(summary_dfs)


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the full silver layer, and return a summary of its tables."""
    warehouse = Warehouse.scratch(spark)
    build_silver_from(warehouse, data_dir)
    return summarise_silver(warehouse.silver)


def stg_tax_company_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return typed tax figures, with each yearly payload unpivoted into four quarterly rows."""
    return _write_scratch_silver(
        "stg_tax_company_quarter",
        build_staged_quarters(read_filings(spark, data_dir, *STAGED_INPUTS)),
    )


def stg_housing_accommodation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return typed register listings, each aligned to the tax quarter it is compared with."""
    return _write_scratch_silver(
        "stg_housing_accommodation", read_listings(spark, data_dir)
    )


def stg_housing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the amenities and tags of each accommodation, one per row."""
    return _write_scratch_silver(
        "stg_housing_features",
        build_staged_features(read_listings(spark, data_dir, *FEATURE_INPUTS)),
    )


def stg_company_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the latest attributes of each company, the source for the company history."""
    return _write_scratch_silver(
        "stg_company_latest", read_latest_companies(spark, data_dir)
    )


def _read_parsed_if_fresh(
    warehouse: Warehouse, name: str, bronze_versions: dict[str, int]
) -> DataFrame | None:
    table = warehouse.silver.table(name)
    version = table.version()
    return (
        table.read_with_hidden(version)
        if version.notes.get("inputs") == bronze_versions
        else None
    )


def _write_scratch_silver(name: str, df: DataFrame) -> DataFrame:
    return Warehouse.scratch(df.sparkSession).silver.table(name).rebuilt(df)
