"""Audits of the tax data: coverage gaps, restatements and outliers.

Each window partition holds one company's quarters or publications, so its size is bounded by the calendar.
"""

from pyspark.sql import DataFrame, SparkSession

from innledger.functions.periods import quarter_key, quarter_last_day
from innledger.functions.sql import literal
from innledger.operators.grouping import aggregate, newest, sum_exprs, union_all
from innledger.plans.filings import (
    IDENTITY_INPUTS,
    MEASURES,
    filter_company_filings,
    read_filings,
)
from innledger.plans.latest import read_accommodation_quarters, read_company_quarters

_COMPANY_WINDOW = "OVER (PARTITION BY company_id)"


def find_coverage_gaps(accommodations: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the company quarters that have accommodations but no turnover, with a reason for each."""
    quarters = aggregate(
        union_all([accommodations, companies.selectExpr("*", "true AS filed")]),
        ["company_id", "quarter_sk"],
        "count(accommodation_bk) AS accommodations_cnt",
        "count(filed) > 0 AS filed",
        *sum_exprs("beds_total", "turnover_eur"),
    )
    reported_quarter = "if(turnover_eur IS NULL, NULL, quarter_sk)"
    with_reason = quarters.selectExpr(
        "*",
        f"""CASE WHEN company_id IS NULL THEN 'no_code'
            WHEN NOT any(filed) {_COMPANY_WINDOW} THEN 'unknown_company'
            WHEN NOT filed THEN 'no_quarter'
            ELSE 'no_turnover' END AS reason""",
        f"max({reported_quarter}) OVER (PARTITION BY company_id ORDER BY quarter_sk) AS last_reported_sk",
    )
    return with_reason.where("accommodations_cnt > 0 AND turnover_eur IS NULL").drop(
        "filed", "turnover_eur"
    )


def find_restatements(filings: DataFrame) -> DataFrame:
    """Find values that changed between consecutive publications for the same company and year.

    Only quarters that had closed before the earlier publication are compared.
    """
    keys = ["company_id", "year", "period_quarter"]
    publications = newest(
        filter_company_filings(filings), keys, ["ingested_at", "record_hash"]
    )
    publication_window = "OVER (PARTITION BY company_id, year ORDER BY period_quarter)"
    previous_publication = (
        f"lag(struct(period_quarter, {', '.join(MEASURES)})) {publication_window}"
    )
    changed_publications = publications.selectExpr(
        "*", f"{previous_publication} AS earlier"
    ).where(" OR ".join(f"earlier.{measure} <> {measure}" for measure in MEASURES))
    stack_args = ", ".join(
        f"{literal(measure)}, double(earlier.{measure}[quarter - 1]), double({measure}[quarter - 1])"
        for measure in MEASURES
    )
    unpivoted = changed_publications.selectExpr(
        "*", "explode(array(1, 2, 3, 4)) AS quarter"
    ).selectExpr(
        "company_id",
        f"{quarter_key('year', 'quarter')} AS quarter_sk",
        "period_quarter",
        "earlier.period_quarter AS previous_period",
        f"stack({len(MEASURES)}, {stack_args}) AS (measure, old_value, new_value)",
    )
    was_closed = f"{quarter_last_day('quarter_sk')} < previous_period"
    restatements = unpivoted.where(
        f"old_value IS DISTINCT FROM new_value AND {was_closed}"
    )
    return restatements.selectExpr(
        *(
            "company_id",
            "quarter_sk",
            "period_quarter",
            "measure",
            "previous_period",
            "old_value",
            "new_value",
        ),
        "CASE WHEN old_value IS NULL THEN 'filled' WHEN new_value IS NULL THEN 'withdrawn' ELSE 'revised' END AS kind",
    )


def find_turnover_outliers(
    companies: DataFrame, factor: float = 10.0, min_quarters: int = 5
) -> DataFrame:
    """Flag turnover that is negative or more than `factor` times above or below the company's median.

    The median uses positive values only. Companies with fewer than `min_quarters` positive values are skipped.
    """
    positive_turnover = "if(turnover_eur > 0, turnover_eur, NULL)"
    with_median = companies.selectExpr(
        "company_id",
        "quarter_sk",
        "turnover_eur",
        f"median({positive_turnover}) {_COMPANY_WINDOW} AS median_eur",
        f"count({positive_turnover}) {_COMPANY_WINDOW} AS positive_cnt",
    )
    kind_expr = f"""CASE WHEN turnover_eur < 0 THEN 'negative'
        WHEN turnover_eur > {literal(factor)} * median_eur THEN 'high'
        WHEN {literal(factor)} * turnover_eur < median_eur THEN 'low' END"""
    return with_median.selectExpr("*", f"{kind_expr} AS kind").where(
        f"positive_cnt >= {min_quarters} AND kind IS NOT NULL"
    )


def tax_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the operators excluded from per-bed ratios because of missing turnover, with the reason."""
    accommodations = read_accommodation_quarters(spark, data_dir, "beds_total")
    return find_coverage_gaps(
        accommodations, read_company_quarters(spark, data_dir, *MEASURES)
    )


def tax_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List values for closed quarters that a later publication revised, filled in or withdrew."""
    return find_restatements(read_filings(spark, data_dir, *IDENTITY_INPUTS, *MEASURES))


def turnover_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag quarterly turnover outliers that would distort the per-bed ratios."""
    return find_turnover_outliers(
        read_company_quarters(spark, data_dir, "turnover_eur")
    )
