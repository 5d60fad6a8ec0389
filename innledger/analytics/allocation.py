"""Allocation of company turnover to accommodations by bed share, and the reports built on it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.functions.numbers import safe_divide
from innledger.functions.periods import quarter_last_day, utc_midnight
from innledger.operators.grouping import aggregate, sum_exprs, union_all
from innledger.operators.history import version_as_of
from innledger.operators.joins import skew_join
from innledger.plans.latest import (
    QUARTER_INPUTS,
    accommodation_quarters,
    read_accommodation_quarters,
    read_company_quarters,
)
from innledger.plans.star import DerivedStar, read_released_tables
from innledger.scratch import materialize

# The relative rank error of approx_percentile is below 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

_COMPANY_QUARTER_KEYS = ("company_id", "quarter_sk")
_DASHBOARD_FILTERS = ("type", "region", "stars")


def with_allocation(
    accommodations: DataFrame, companies: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Add `company_beds`, `bed_share` and `allocated_eur` to all rows of `accommodation_quarters`.

    The new columns are null unless the company has beds and a turnover in `companies` for the quarter.
    Bed totals are aggregated and joined back, because a window would send a large chain to a single task.
    Turnover is allocated separately for each combination of `extra_keys` values.
    """
    keys = [*_COMPANY_QUARTER_KEYS, *extra_keys]
    union_inputs = [
        accommodations.selectExpr(*keys, "beds_total"),
        companies.selectExpr(*keys, "turnover_eur"),
    ]
    totals = aggregate(
        union_all(union_inputs),
        keys,
        "sum(beds_total) AS company_beds",
        *sum_exprs("turnover_eur"),
    )
    allocatable = totals.where("company_beds > 0 AND turnover_eur IS NOT NULL")
    # A null company_id never has turnover, so a null-safe join gives the same result. It stops Spark from
    # inferring different filters for the two reads of `accommodations`, letting them share one bronze scan.
    return skew_join(
        accommodations, allocatable, keys, "left", match_nulls=True
    ).selectExpr(
        *accommodations.columns,
        "company_beds",
        "beds_total / company_beds AS bed_share",
        "turnover_eur * (beds_total / company_beds) AS allocated_eur",
    )


def allocate_turnover(accommodations: DataFrame, companies: DataFrame) -> DataFrame:
    """Apply `with_allocation` and return only the rows with allocated turnover."""
    return with_allocation(accommodations, companies).where("company_beds IS NOT NULL")


def aggregate_by_type_as_of(
    allocated: DataFrame, dim_accommodation: DataFrame
) -> DataFrame:
    """Aggregate allocated rows by accommodation type as of quarter end, falling back to the earliest recorded type."""
    quarter_end_facts = allocated.selectExpr(
        "accommodation_bk",
        "quarter_sk",
        "beds_total",
        "allocated_eur",
        f"{utc_midnight(quarter_last_day('quarter_sk'))} AS quarter_end",
    )
    return aggregate(
        version_as_of(
            materialize(quarter_end_facts),
            dim_accommodation,
            "accommodation_bk",
            "quarter_end",
            ["type"],
        ),
        ["type", "quarter_sk"],
        "count(*) AS accommodations_cnt",
        "count_if(NOT in_force) AS fallback_cnt",
        "sum(beds_total) AS beds_total",
        "sum(allocated_eur) AS turnover_eur",
        f"{safe_divide('sum(allocated_eur)', 'sum(beds_total)')} AS turnover_per_bed",
    )


def build_dashboard_cube(df: DataFrame) -> DataFrame:
    """Aggregate the output of `with_allocation` by quarter and every subset of type, region and stars.

    `rolled_up` is a bitmask of the omitted dimensions: type (4), region (2) and stars (1). Rows are
    pre-aggregated per company, quarter and filter combination to shrink the input to the eight grouping sets.
    """
    measures = ("accommodations_cnt", "beds_total", "covered_beds", "turnover_eur")
    per_company = aggregate(
        df,
        [*_COMPANY_QUARTER_KEYS, *_DASHBOARD_FILTERS],
        "count(*) AS accommodations_cnt",
        "sum(beds_total) AS beds_total",
        "sum(if(allocated_eur IS NULL, 0, beds_total)) AS covered_beds",
        "sum(coalesce(allocated_eur, 0)) AS turnover_eur",
    )
    subsets = [
        [name for bit, name in enumerate(_DASHBOARD_FILTERS) if mask >> bit & 1]
        for mask in range(8)
    ]
    cube = per_company.groupingSets(
        [["quarter_sk", *subset] for subset in subsets],
        "quarter_sk",
        *_DASHBOARD_FILTERS,
    )
    agg_exprs = [
        "int(grouping_id()) AS rolled_up",
        "count(DISTINCT company_id) AS companies_cnt",
        *sum_exprs(*measures),
    ]
    return cube.agg(*map(F.expr, agg_exprs)).selectExpr(
        "quarter_sk",
        "rolled_up",
        *_DASHBOARD_FILTERS,
        "accommodations_cnt",
        "companies_cnt",
        "beds_total",
        "covered_beds",
        "turnover_eur",
        f"{safe_divide('turnover_eur', 'covered_beds')} AS turnover_per_bed",
    )


def estimate_per_bed_quantiles(allocated: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of allocated turnover per bed by type and quarter."""
    percentile_expr = f"approx_percentile(allocated_eur / beds_total, array(0.1, 0.5, 0.9), {QUANTILE_ACCURACY})"
    quantiles = aggregate(
        allocated.where("beds_total > 0"),
        ["type", "quarter_sk"],
        "count(*) AS accommodations_cnt",
        f"{percentile_expr} AS cuts",
    )
    return quantiles.selectExpr(
        "* EXCEPT (cuts)", "cuts[0] AS p10", "cuts[1] AS p50", "cuts[2] AS p90"
    )


def turnover_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each accommodation's quarterly turnover by allocating company turnover in proportion to beds."""
    accommodations = read_accommodation_quarters(
        spark, data_dir, "type", "region", "beds_total"
    )
    return allocate_turnover(
        accommodations, read_company_quarters(spark, data_dir, "turnover_eur")
    )


def turnover_per_bed_by_type_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return turnover per bed by point-in-time accommodation type, without double-counting turnover."""
    if star := read_released_tables(spark, data_dir, "dim_accommodation"):
        accommodations = read_accommodation_quarters(spark, data_dir, "beds_total")
    else:
        star = DerivedStar(
            spark,
            data_dir,
            ["dim_accommodation"],
            more_listed=[(*QUARTER_INPUTS, "beds_total")],
        )
        accommodations = accommodation_quarters(star.listed, "beds_total")
    allocated = allocate_turnover(
        accommodations, read_company_quarters(spark, data_dir, "turnover_eur")
    )
    return aggregate_by_type_as_of(allocated, star["dim_accommodation"])


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute capacity and allocated turnover for every combination of dashboard filters."""
    accommodations = read_accommodation_quarters(
        spark, data_dir, *_DASHBOARD_FILTERS, "beds_total"
    )
    return build_dashboard_cube(
        with_allocation(
            accommodations, read_company_quarters(spark, data_dir, "turnover_eur")
        )
    )


def approx_turnover_per_bed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate p10, p50 and p90 turnover-per-bed benchmarks by accommodation type and quarter."""
    accommodations = read_accommodation_quarters(spark, data_dir, "type", "beds_total")
    return estimate_per_bed_quantiles(
        allocate_turnover(
            accommodations, read_company_quarters(spark, data_dir, "turnover_eur")
        )
    )
