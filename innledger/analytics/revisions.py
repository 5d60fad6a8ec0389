"""Allocated turnover analytics: quarter-over-quarter changes, late-arriving data revisions and flows to registered offices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from innledger.analytics.allocation import allocate_turnover, with_allocation
from innledger.functions.numbers import safe_divide
from innledger.functions.periods import (
    month_start,
    quarter_index,
    quarter_key_from_index,
    utc_date,
)
from innledger.functions.sql import is_in, literal, projection
from innledger.operators.grouping import aggregate, sum_exprs, union_all
from innledger.operators.joins import skew_join
from innledger.parallelism import run_in_parallel
from innledger.plans.filings import IDENTITY_INPUTS, read_filings
from innledger.plans.latest import (
    QUARTER_INPUTS,
    accommodation_quarters,
    company_quarters,
    read_accommodation_quarters,
    read_company_quarters,
)
from innledger.plans.listings import parse_listings
from innledger.scratch import materialize
from innledger.sources.warehouse import read_input

_INTERVAL_COLUMNS = ("month_no", "until_no")


def decompose_turnover_change(allocated: DataFrame) -> DataFrame:
    """Decompose each region's quarter-over-quarter turnover change into entry, exit, capacity and rate effects."""
    with_beds = allocated.where("beds_total > 0")
    facts = materialize(
        with_beds.selectExpr("*", f"{quarter_index('quarter_sk')} AS quarter_no")
    )
    quarters = {
        quarter for (quarter,) in facts.select("quarter_no").distinct().collect()
    }
    keys = ["accommodation_bk", "region"]
    union_inputs = [
        facts.selectExpr(
            *keys, "quarter_no", "beds_total AS beds", "allocated_eur AS eur"
        ),
        facts.selectExpr(
            *keys,
            "quarter_no + 1 AS quarter_no",
            "beds_total AS old_beds",
            "allocated_eur AS old_eur",
        ),
    ]
    comparable = union_all(union_inputs).where(
        is_in(
            "quarter_no", (quarter for quarter in quarters if quarter - 1 in quarters)
        )
    )
    quarter_pairs = aggregate(
        comparable,
        [*keys, "quarter_no"],
        *sum_exprs("beds", "eur", "old_beds", "old_eur"),
    )
    measure_exprs = {
        "previous_eur": "old_eur",
        "entered_eur": "if(old_beds IS NULL, eur, 0)",
        "left_eur": "if(beds IS NULL, old_eur, 0)",
        "capacity_eur": "(beds - old_beds) * old_eur / old_beds",
        "rate_eur": "(eur / beds - old_eur / old_beds) * beds",
        "turnover_eur": "eur",
    }
    return aggregate(
        quarter_pairs,
        ["region", f"{quarter_key_from_index('quarter_no')} AS quarter_sk"],
        "count(beds - old_beds) AS continuing_cnt",
        *(
            f"coalesce(sum({expr}), 0) AS {name}"
            for name, expr in measure_exprs.items()
        ),
    )


def aggregate_by_registered_office(
    accommodations: DataFrame, companies: DataFrame
) -> DataFrame:
    """Aggregate each region's beds, turnover and labour taxes by registered office county and municipality."""
    keys = ["company_id", "quarter_sk"]
    regional_beds = aggregate(
        accommodations, [*keys, "region"], *sum_exprs("beds_total")
    )
    with_offices = skew_join(
        allocate_turnover(regional_beds, companies),
        companies.drop("turnover_eur"),
        keys,
    )
    flows = aggregate(
        with_offices,
        ["quarter_sk", "region", "county", "stated_municipality AS municipality"],
        "count(*) AS companies_cnt",
        *sum_exprs("beds_total"),
        "sum(allocated_eur) AS turnover_eur",
        "sum(bed_share * coalesce(labour_taxes_eur, 0)) AS labour_taxes_eur",
    )
    bed_share_expr = safe_divide(
        "beds_total", "sum(beds_total) OVER (PARTITION BY quarter_sk, region)"
    )
    return flows.selectExpr("*", f"{bed_share_expr} AS region_bed_share")


def compute_monthly_vintages(listings: DataFrame, filings: DataFrame) -> DataFrame:
    """Compute turnover per bed by type and quarter as of the end of each ingestion month.

    Rows carry a validity interval [`month_no`, `until_no`), and a company-quarter is reallocated only
    when its data changes. Intervals are exploded into months in the same tasks that aggregate them,
    which avoids shuffling each row once per month. Both inputs are read twice.
    """
    ingestion_month_expr = f"{month_start(utc_date('ingested_at'))} AS month"
    listings, filings = (
        df.selectExpr("*", ingestion_month_expr).where("month IS NOT NULL")
        for df in (listings, filings)
    )
    periods = (
        union_all(
            [listings.select("month", "reporting_quarter_sk"), filings.select("month")]
        )
        .distinct()
        .collect()
    )
    months = sorted({month for month, _ in periods})
    quarters = sorted({quarter for _, quarter in periods if quarter is not None})
    months_array = f"CAST(array({', '.join(map(literal, months))}) AS ARRAY<DATE>)"
    month_index_expr = f"int(array_position({months_array}, month)) - 1 AS month_no"
    intervals = [
        _build_bed_intervals(listings.selectExpr("*", month_index_expr), len(months)),
        _build_turnover_intervals(
            filings.selectExpr("*", month_index_expr), quarters, len(months)
        ),
    ]
    aligned = materialize(_align_intervals(union_all(intervals)))
    bed_intervals = aligned.where("accommodations_cnt IS NOT NULL").drop("turnover_eur")
    allocated = with_allocation(
        bed_intervals, aligned.where("turnover_eur IS NOT NULL"), _INTERVAL_COLUMNS
    )
    monthly = allocated.where("company_beds IS NOT NULL").selectExpr(
        "* EXCEPT (month_no)", "explode(sequence(month_no, until_no - 1)) AS month_no"
    )
    totals = aggregate(
        monthly,
        ["month_no", "type", "quarter_sk"],
        *sum_exprs("accommodations_cnt", "beds_total"),
        "sum(allocated_eur) AS turnover_eur",
        f"{safe_divide('sum(allocated_eur)', 'sum(beds_total)')} AS turnover_per_bed",
    )
    previous_month_window = "PARTITION BY type, quarter_sk ORDER BY month_no RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    return totals.selectExpr(
        f"{months_array}[month_no] AS known_month",
        "* EXCEPT (month_no)",
        f"max(turnover_per_bed) OVER ({previous_month_window}) AS previous_per_bed",
    )


def turnover_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each region's turnover change into openings, closures, capacity changes and per-bed rate changes."""
    accommodations = read_accommodation_quarters(
        spark, data_dir, "region", "beds_total"
    )
    return decompose_turnover_change(
        allocate_turnover(
            accommodations, read_company_quarters(spark, data_dir, "turnover_eur")
        )
    )


def region_seat_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's accommodation turnover and labour taxes by the operator's registered office location."""
    value_cols = ("turnover_eur", "labour_taxes_eur", "county", "stated_municipality")
    companies = materialize(
        company_quarters(
            read_filings(spark, data_dir, *IDENTITY_INPUTS, *value_cols), *value_cols
        )
    )
    return aggregate_by_registered_office(
        read_accommodation_quarters(spark, data_dir, "region", "beds_total"), companies
    )


def report_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly point-in-time turnover per bed, showing revisions from late-arriving data and restatements."""
    housing_raw = read_input(spark, data_dir, "housing_raw")
    listings, filings = run_in_parallel(
        spark,
        lambda: materialize(
            parse_listings(
                housing_raw, *QUARTER_INPUTS, "type", "beds_total", keep_anonymous=True
            )
        ),
        lambda: materialize(
            read_filings(spark, data_dir, *IDENTITY_INPUTS, "turnover_eur")
        ),
    )
    return compute_monthly_vintages(listings, filings)


def _build_bed_intervals(listings: DataFrame, num_months: int) -> DataFrame:
    """Count accommodations and beds per company, quarter, type and validity interval, reducing large chains to a few rows."""
    monthly_versions = accommodation_quarters(
        listings, "type", "beds_total", "period_date", per=["month_no"]
    )
    intervals = _build_validity_intervals(
        monthly_versions, ["accommodation_bk", "quarter_sk"], "period_date", num_months
    )
    return aggregate(
        intervals.where("company_id IS NOT NULL"),
        ["company_id", "quarter_sk", "type", *_INTERVAL_COLUMNS],
        "count(*) AS accommodations_cnt",
        *sum_exprs("beds_total"),
    )


def _build_turnover_intervals(
    filings: DataFrame, quarters: Sequence[int], num_months: int
) -> DataFrame:
    """Build validity intervals for company turnover in `quarters`. A newer filing with null turnover also closes an interval."""
    filings_in_years = filings.where(
        is_in("year", sorted({quarter // 10 for quarter in quarters}))
    )
    monthly_versions = company_quarters(
        filings_in_years,
        "turnover_eur",
        "period_quarter",
        per=["month_no"],
        keep_unreported=True,
    )
    versions_in_quarters = monthly_versions.where(is_in("quarter_sk", quarters))
    intervals = _build_validity_intervals(
        versions_in_quarters, ["company_id", "quarter_sk"], "period_quarter", num_months
    )
    return intervals.where("turnover_eur IS NOT NULL")


def _build_validity_intervals(
    monthly_versions: DataFrame, keys: Sequence[str], period_col: str, num_months: int
) -> DataFrame:
    """Convert the latest record per key and ingestion month into validity intervals.

    A record supersedes the previous one unless an earlier month has a greater `period_col`. A record with unchanged
    values extends the current interval. Each key has at most one row per month, which bounds window partition size.
    """
    value_cols = [
        column
        for column in monthly_versions.columns
        if column not in (*keys, period_col, "month_no")
    ]
    value_struct = f"struct({', '.join(value_cols)})"
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY month_no)"
    effective_versions = monthly_versions.selectExpr(
        "*", f"{period_col} <=> max({period_col}) {window} AS wins"
    ).where("wins")
    changes = effective_versions.selectExpr(
        "*", f"{value_struct} <=> lag({value_struct}) {window} AS repeats"
    ).where("NOT repeats")
    return changes.selectExpr(
        *keys,
        *value_cols,
        "month_no",
        f"lead(month_no, 1, {num_months}) {window} AS until_no",
    )


def _align_intervals(intervals: DataFrame) -> DataFrame:
    """Split each company-quarter's intervals at every boundary, so any two are either identical or disjoint.

    Company-quarters that never have beds or never have a turnover are dropped.
    """
    window = "OVER (PARTITION BY company_id, quarter_sk)"
    with_boundaries = intervals.selectExpr(
        "*",
        f"sort_array(array_union(collect_set(month_no) {window}, collect_set(until_no) {window})) AS cuts",
        f"max(beds_total) {window} > 0 AND count(turnover_eur) {window} > 0 AS spreadable",
    )
    exploded = with_boundaries.where("spreadable").selectExpr(
        "*", "posexplode(cuts) AS (cut_no, cut)"
    )
    return exploded.where("month_no <= cut AND cut < until_no").selectExpr(
        *projection(
            intervals.columns, {"month_no": "cut", "until_no": "cuts[cut_no + 1]"}
        )
    )
