"""On-demand gold tables, read from a built warehouse or derived from bronze and the SCD2 history tables."""

from collections.abc import Callable, Collection, Sequence
from functools import cached_property, partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from innledger.functions.sql import is_in
from innledger.functions.text import extract_digits
from innledger.operators.grouping import union_all
from innledger.parallelism import run_in_parallel
from innledger.plans.dimensions import (
    accommodation_dimension,
    calendar_dimension,
    company_dimension,
    feature_bridge,
    feature_dimension,
    geography_dimension,
)
from innledger.plans.facts import (
    CAPACITY_INPUTS,
    capacity_fact,
    resolve_company_versions,
    financial_fact,
    with_fact_keys,
)
from innledger.plans.filings import MEASURES, explode_quarters, read_filings
from innledger.plans.listings import (
    FEATURE_INPUTS,
    read_listings,
    build_staged_features,
)
from innledger.plans.silver import (
    ATTRIBUTE_INPUTS,
    CONTACT_INPUTS,
    build_latest_companies,
)
from innledger.plans.snapshots import (
    ACCOMMODATION_SNAPSHOT,
    COMPANY_SNAPSHOT,
    TRACKED_INPUTS,
    build_accommodation_source,
    build_company_source,
    has_mismatched_keys,
)
from innledger.scratch import materialize
from innledger.sources.schemas import FEEDS
from innledger.sources.warehouse import Warehouse, read_input

ColumnSets = Sequence[tuple[str, ...]]

# Table name -> (listing column sets, filing column sets) required to derive it.
_REQUIRED_COLUMNS: dict[str, tuple[ColumnSets, ColumnSets]] = {
    "stg_housing_features": ([FEATURE_INPUTS], []),
    "dim_company": ([CONTACT_INPUTS], [ATTRIBUTE_INPUTS]),
    "dim_accommodation": ([TRACKED_INPUTS], []),
    "dim_feature": ([FEATURE_INPUTS], []),
    "dim_geography": ([("region", "island")], []),
    "dim_calendar_quarter": ([], []),
    "bridge_accommodation_feature": ([TRACKED_INPUTS, FEATURE_INPUTS], []),
    "fact_company_quarter": ([], [("registry_code", "year", *MEASURES)]),
    "fact_accommodation_snapshot": ([CAPACITY_INPUTS], [("registry_code",)]),
}


class DerivedStar:
    """Derives the named gold tables as a gold build would, without writing silver, history or gold tables.

    Each bronze table is parsed once, pruned to the required columns, and materialized if several steps
    read it. `listed` and `filed` hold the parsed listings and filings; the `more_` arguments add columns.
    If `company_ids` is given, other companies are filtered out right after parsing, so the tables
    are only valid for the selected companies.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        table_names: Sequence[str],
        more_listed: ColumnSets = (),
        more_filed: ColumnSets = (),
        company_ids: Collection[str] | None = None,
    ):
        self._spark = spark
        self._read = partial(read_input, spark, data_dir)
        self._read_listings = partial(read_listings, spark, data_dir)
        listing_column_sets = [
            *chain.from_iterable(_REQUIRED_COLUMNS[name][0] for name in table_names),
            *more_listed,
        ]
        filing_column_sets = [
            *chain.from_iterable(_REQUIRED_COLUMNS[name][1] for name in table_names),
            *more_filed,
        ]
        self.listed, self.filed = run_in_parallel(
            spark,
            partial(
                _parse_once,
                self._read_listings,
                listing_column_sets,
                "property_bk",
                company_ids,
            ),
            partial(
                _parse_once,
                partial(read_filings, spark, data_dir),
                filing_column_sets,
                "registry_code",
                company_ids,
            ),
        )

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def stg_housing_features(self) -> DataFrame:
        return build_staged_features(self.listed)

    @cached_property
    def dim_company(self) -> DataFrame:
        source_df = build_company_source(
            build_latest_companies(self.filed, self.listed)
        )
        return company_dimension(
            COMPANY_SNAPSHOT.merged(self._read(COMPANY_SNAPSHOT.table), source_df)
        )

    @cached_property
    def dim_accommodation(self) -> DataFrame:
        return self._merged_accommodations(self.listed)

    @cached_property
    def dim_feature(self) -> DataFrame:
        return feature_dimension(self.stg_housing_features)

    @cached_property
    def dim_geography(self) -> DataFrame:
        return geography_dimension(self.listed)

    @cached_property
    def dim_calendar_quarter(self) -> DataFrame:
        return calendar_dimension(self._spark)

    @cached_property
    def bridge_accommodation_feature(self) -> DataFrame:
        return feature_bridge(self.dim_accommodation, self.stg_housing_features)

    @cached_property
    def fact_company_quarter(self) -> DataFrame:
        return financial_fact(explode_quarters(self.filed))

    @cached_property
    def fact_accommodation_snapshot(self) -> DataFrame:
        # A merge keeps every registry code in the history and adds every code in the filings, so the
        # company dimension's keys can be computed without running the merge.
        registry_codes_df = union_all(
            df.select("registry_code")
            for df in (self._read(COMPANY_SNAPSHOT.table), self.filed)
        )
        company_ids_df = registry_codes_df.selectExpr(
            f"{extract_digits('registry_code')} AS company_id"
        )
        # Likewise, every listed accommodation has a version after a merge, unless the history has mismatched keys.
        accommodations_df = None
        if has_mismatched_keys(self._read(ACCOMMODATION_SNAPSHOT.table)):
            accommodations_df = self._merged_accommodations(
                self._read_listings(*TRACKED_INPUTS)
            )
        return capacity_fact(self.listed, accommodations_df, company_ids_df)

    def _merged_accommodations(self, listings_df: DataFrame) -> DataFrame:
        history_df = self._read(ACCOMMODATION_SNAPSHOT.table)
        return accommodation_dimension(
            ACCOMMODATION_SNAPSHOT.merged(
                history_df, build_accommodation_source(listings_df)
            )
        )


def read_released_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> dict[str, DataFrame]:
    """Read the named tables from the latest gold release, or from the silver release it was built from.

    Returns an empty dict if `data_dir` is not a built warehouse.
    """
    warehouse = Warehouse(spark, data_dir)
    gold_release = warehouse.gold.last_release()
    if gold_release is None:
        return {}
    silver_release = warehouse.silver.release_no(gold_release.inputs["silver"])
    return warehouse.silver.read(silver_release, table_names) | warehouse.gold.read(
        gold_release, table_names
    )


def read_released_bronze(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the bronze register and tax tables at the versions used to build the current gold release."""
    warehouse = Warehouse(spark, data_dir)
    inputs = warehouse.silver.release_no(warehouse.gold.ready().inputs["silver"]).inputs
    if "data_dir" in inputs:
        return [read_input(spark, inputs["data_dir"], feed.table) for feed in FEEDS]
    return warehouse.read_bronze(inputs)


def open_star(
    spark: SparkSession,
    data_dir: str,
    *table_names: str,
    reread: bool = False,
    company_ids: Collection[str] | None = None,
) -> dict[str, DataFrame]:
    """Read the named gold tables from the latest release, or derive them if `data_dir` is not a built warehouse.

    Set `reread` to materialize derived tables that will be read more than once. Pass `company_ids`
    if only those companies' rows are needed, to skip deriving the rest.
    """
    if released_tables := read_released_tables(spark, data_dir, *table_names):
        return released_tables
    star = DerivedStar(spark, data_dir, table_names, company_ids=company_ids)
    tables = [star[name] for name in table_names]
    if reread:
        tables = run_in_parallel(spark, *(partial(materialize, df) for df in tables))
    return dict(zip(table_names, tables, strict=True))


def dim_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all company versions, after merging bronze into the history."""
    return _write_scratch_gold(spark, data_dir, "dim_company")


def dim_accommodation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all accommodation versions, after merging bronze into the history."""
    return _write_scratch_gold(spark, data_dir, "dim_accommodation")


def dim_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the distinct accommodation features."""
    return _write_scratch_gold(spark, data_dir, "dim_feature")


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the distinct accommodation locations (region and island)."""
    return _write_scratch_gold(spark, data_dir, "dim_geography")


def bridge_accommodation_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the bridge table from current accommodations to the features listed under their company."""
    return _write_scratch_gold(spark, data_dir, "bridge_accommodation_feature")


def fact_company_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return turnover, taxes and employees per company and quarter, summed over all loads."""
    return _write_scratch_gold(spark, data_dir, "fact_company_quarter")


def fact_accommodation_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return capacity per accommodation, company, quarter and location, summed over all loads."""
    return _write_scratch_gold(spark, data_dir, "fact_accommodation_snapshot")


def company_version_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's name, activity and county as of the end of each quarter it reported."""
    if released_tables := read_released_tables(
        spark, data_dir, "fact_company_quarter", "dim_company"
    ):
        return resolve_company_versions(
            released_tables["fact_company_quarter"], released_tables["dim_company"]
        )
    star = DerivedStar(
        spark, data_dir, ["dim_company"], more_filed=[("registry_code", "year")]
    )
    reported_quarters_df = (
        with_fact_keys(explode_quarters(star.filed))
        .select("company_id", "quarter_sk")
        .distinct()
    )
    return resolve_company_versions(reported_quarters_df, star.dim_company)


def _parse_once(
    read: Callable[..., DataFrame],
    reads: ColumnSets,
    code: str,
    company_ids: Collection[str] | None,
) -> DataFrame | None:
    if not reads:
        return None
    columns = chain.from_iterable(reads)
    df = (
        read(*columns)
        if company_ids is None
        else read(*columns, code).where(is_in(extract_digits(code), company_ids))
    )
    return materialize(df) if len(reads) > 1 else df


def _write_scratch_gold(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return (
        Warehouse.scratch(spark)
        .gold.table(name)
        .rebuilt(open_star(spark, data_dir, name)[name])
    )
