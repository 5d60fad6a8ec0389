"""The star schema's two fact tables. Both sum over all loads; see `latest` for figures without double counting.

A fact row maps to the dimension version effective at quarter end, falling back to the earliest version.
All versions of an entity share one surrogate key, derived from its business key. The facts therefore
only check that a key exists in the dimension, and multiple versions never cause join fan-out.
Use `resolve_company_versions` to look up the specific version.
"""

from pyspark.sql import DataFrame

from innledger.functions.keys import accommodation_key, surrogate_key
from innledger.functions.periods import (
    is_calendar_quarter,
    quarter_key,
    quarter_last_day,
    utc_midnight,
)
from innledger.functions.text import extract_digits, place
from innledger.operators.grouping import aggregate, sum_exprs
from innledger.operators.history import version_as_of
from innledger.operators.joins import skew_join
from innledger.plans.filings import MEASURES

FACT_CAPACITIES = ("rooms_cnt", "beds_total", "caravan_spots", "tent_spots")

# Listing columns required by `capacity_fact`.
CAPACITY_INPUTS = (
    "property_bk",
    "registry_code",
    "name",
    "reporting_quarter_sk",
    "region",
    "island",
    *FACT_CAPACITIES,
)


def with_fact_keys(quarters: DataFrame) -> DataFrame:
    """Add `quarter_sk` and `company_id` (null outside the calendar range) to staged tax rows with a registry code."""
    quarter_sk = quarter_key("year", "quarter")
    return quarters.where("registry_code IS NOT NULL").selectExpr(
        f"if({is_calendar_quarter(quarter_sk)}, {extract_digits('registry_code')}, NULL) AS company_id",
        f"{quarter_sk} AS quarter_sk",
        "*",
    )


def aggregate_financials(keyed_df: DataFrame) -> DataFrame:
    """Add up `keyed_quarters`, or subtotals of them, into rows of `fact_company_quarter`."""
    measure_exprs = (
        f"coalesce(sum({measure}), 0) AS {measure}" for measure in MEASURES
    )
    totals_df = aggregate(keyed_df, ["company_id", "quarter_sk"], *measure_exprs)
    return totals_df.selectExpr(f"{surrogate_key('company_id')} AS company_sk", "*")


def financial_fact(quarters: DataFrame) -> DataFrame:
    """Build `fact_company_quarter` from staged tax rows.

    The company history is merged from these same rows, so `dim_company` has every code among them
    and no join is needed.
    """
    return aggregate_financials(with_fact_keys(quarters))


def capacity_fact(
    listed: DataFrame, dim_accommodation: DataFrame | None, dim_company: DataFrame
) -> DataFrame:
    """Build `fact_accommodation_snapshot`, reading only the business keys of the two dimensions.

    A key is set to null if it is missing from its dimension (e.g. a company with no tax filings) or
    the quarter is outside the calendar range. Monthly rows are aggregated before the lookups. Pass None
    for `dim_accommodation` to skip its lookup when it is known to contain every listing's key.
    """
    totals_df = aggregate(
        listed.where("property_bk IS NOT NULL"),
        [
            f"{accommodation_key()} AS accommodation_bk",
            "registry_code AS company_id",
            "reporting_quarter_sk AS quarter_sk",
            f"{place('region')} AS region",
            f"{place('island')} AS island",
        ],
        *sum_exprs(*FACT_CAPACITIES),
    )
    key_exprs = []
    for join_key, dim_df in {
        "accommodation_bk": dim_accommodation,
        "company_id": dim_company,
    }.items():
        is_valid_key = is_calendar_quarter("quarter_sk")
        if dim_df is not None:
            totals_df = skew_join(
                totals_df,
                dim_df.selectExpr(join_key, f"true AS has_{join_key}").distinct(),
                [join_key],
                "left",
            )
            is_valid_key += f" AND has_{join_key}"
        key_exprs.append(f"if({is_valid_key}, {join_key}, NULL) AS {join_key}")
    return aggregate(
        totals_df,
        [*key_exprs, "quarter_sk", "region", "island"],
        *sum_exprs(*FACT_CAPACITIES),
    ).selectExpr(
        f"{surrogate_key('accommodation_bk')} AS accommodation_sk",
        f"{surrogate_key('company_id')} AS company_sk",
        f"{surrogate_key('region', 'island')} AS geo_sk",
        "*",
    )


def resolve_company_versions(
    company_quarters_df: DataFrame, dim_company: DataFrame
) -> DataFrame:
    """Look up the company version as of each quarter end, falling back to the earliest version."""
    quarter_ends_df = company_quarters_df.where("company_id IS NOT NULL").selectExpr(
        "company_id",
        "quarter_sk",
        f"{utc_midnight(quarter_last_day('quarter_sk'))} AS quarter_end",
    )
    attribute_cols = ("name", "activity", "county")
    return version_as_of(
        quarter_ends_df, dim_company, "company_id", "quarter_end", attribute_cols
    ).selectExpr(
        *quarter_ends_df.columns,
        "if(in_force, 'valid', 'earliest') AS match_kind",
        "effective_from",
        *attribute_cols,
    )
