"""A second star schema with a surrogate key per dimension version, for point-in-time joins without fan-out."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from innledger.functions.keys import surrogate_key
from innledger.functions.periods import quarter_last_day, utc_midnight
from innledger.operators.checks import not_null, relationships, unique
from innledger.operators.grouping import newest
from innledger.operators.history import version_as_of
from innledger.operators.joins import skew_join
from innledger.plans.gold import enforce_checks
from innledger.plans.star import open_star
from innledger.sources.warehouse import Release, Warehouse

_CAPACITY_FACT = "fact_accommodation_snapshot"
_FINANCIAL_FACT = "fact_company_quarter"


@dataclass(frozen=True)
class _Dimension:
    table: str
    business_key: str
    version_key: str


_COMPANY = _Dimension("dim_company", "company_id", "company_version_sk")
_ACCOMMODATION = _Dimension(
    "dim_accommodation", "accommodation_bk", "accommodation_version_sk"
)
_FACT_DIMENSIONS = {
    _CAPACITY_FACT: (_ACCOMMODATION, _COMPANY),
    _FINANCIAL_FACT: (_COMPANY,),
}


def keyed_versions(dimension: DataFrame, business_key: str) -> DataFrame:
    """Keep the longest version per business key and `effective_from`, and derive `version_sk` from that pair alone."""
    effective_from_expr = "coalesce(string(unix_micros(effective_from)), '')"
    versions_df = newest(dimension, [business_key, "effective_from"], ["effective_to"])
    return versions_df.selectExpr(
        f"{surrogate_key(business_key, effective_from_expr)} AS version_sk", "*"
    )


def build_versioned(
    warehouse: Warehouse, star: Mapping[str, DataFrame] | None = None
) -> Release:
    """Build the versioned layer from `star` (default: the gold release) and release it if its key checks pass."""
    inputs = {} if star else {"gold": warehouse.gold.ready().number}
    star, layer = star or warehouse.gold.read(), warehouse.versioned
    dimensions = (_COMPANY, _ACCOMMODATION)
    models = {
        dim.table: partial(keyed_versions, star[dim.table], dim.business_key)
        for dim in dimensions
    }
    tables = layer.store(**models)

    def add_version_keys(fact: str) -> DataFrame:
        fact_df = star[fact]
        for dimension in _FACT_DIMENSIONS[fact]:
            version_keys_df = _resolve_version_keys(
                star[fact], tables[dimension.table], dimension
            )
            fact_df = skew_join(
                fact_df, version_keys_df, [dimension.business_key, "quarter_sk"], "left"
            )
        return fact_df

    tables |= layer.store(
        **{fact: partial(add_version_keys, fact) for fact in _FACT_DIMENSIONS}
    )
    checks = [
        check(dim.table, dim.version_key, "error")
        for dim in dimensions
        for check in (not_null, unique)
    ]
    checks += [
        relationships(fact, dim.version_key, dim.table, "error")
        for fact in _FACT_DIMENSIONS
        for dim in _FACT_DIMENSIONS[fact]
    ]
    parent_tables = {
        dim.table: tables[dim.table].withColumnRenamed("version_sk", dim.version_key)
        for dim in dimensions
    }
    enforce_checks(checks, tables | parent_tables)
    return layer.release(list(tables), inputs)


def versioned_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the versioned star and return each capacity row with its point-in-time dimension versions and turnover."""
    warehouse = Warehouse.scratch(spark)
    build_versioned(
        warehouse,
        open_star(
            spark,
            data_dir,
            _COMPANY.table,
            _ACCOMMODATION.table,
            *_FACT_DIMENSIONS,
            reread=True,
        ),
    )
    tables = warehouse.versioned.read()
    accommodations_df = tables[_ACCOMMODATION.table].selectExpr(
        "version_sk AS accommodation_version_sk",
        "effective_from AS accommodation_from",
        "type",
        "stars",
    )
    companies_df = tables[_COMPANY.table].selectExpr(
        "version_sk AS company_version_sk",
        "effective_from AS company_from",
        "activity",
        "county",
    )
    turnover_df = tables[_FINANCIAL_FACT].select(
        "company_version_sk", "quarter_sk", "turnover_eur"
    )
    joined_df = skew_join(
        tables[_CAPACITY_FACT], accommodations_df, ["accommodation_version_sk"], "left"
    )
    joined_df = skew_join(joined_df, companies_df, ["company_version_sk"], "left")
    return skew_join(
        joined_df, turnover_df, ["company_version_sk", "quarter_sk"], "left"
    ).select(
        *(
            "accommodation_bk",
            "company_id",
            "quarter_sk",
            "region",
            "island",
            "beds_total",
        ),
        *accommodations_df.columns,
        *companies_df.columns,
        "turnover_eur",
    )


def _resolve_version_keys(
    fact_df: DataFrame, versions_df: DataFrame, dimension: _Dimension
) -> DataFrame:
    key = dimension.business_key
    quarters_df = (
        fact_df.where(f"{key} IS NOT NULL").select(key, "quarter_sk").distinct()
    )
    quarter_ends_df = quarters_df.selectExpr(
        "*", f"{utc_midnight(quarter_last_day('quarter_sk'))} AS quarter_end"
    )
    resolved_df = version_as_of(
        quarter_ends_df, versions_df, key, "quarter_end", ["version_sk"]
    )
    return resolved_df.selectExpr(
        key, "quarter_sk", f"version_sk AS {dimension.version_key}"
    )
