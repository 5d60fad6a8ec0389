"""Company analytics: turnover growth, sector totals and capacity-turnover correlation."""

from pyspark.sql import DataFrame, SparkSession

from innledger.functions.numbers import safe_divide
from innledger.functions.periods import quarter_index
from innledger.operators.grouping import aggregate, union_all
from innledger.operators.joins import skew_join
from innledger.operators.running import compute_average_ranks
from innledger.plans.filings import MEASURES
from innledger.plans.latest import read_accommodation_quarters, read_company_quarters
from innledger.scratch import materialize

# Number of range buckets per unit of ln(value) used when ranking values.
_RANK_RANGES = 1024


def compute_turnover_growth(companies: DataFrame) -> DataFrame:
    """Compute quarter-over-quarter and year-over-year turnover ratios and the trailing four-quarter total.

    The windows use range frames over calendar quarters, so an older row never stands in for a missing
    quarter. Each window partition is bounded by the number of calendar quarters.
    """

    def lookback_window(start_offset: int, end_offset: int) -> str:
        frame = f"RANGE BETWEEN {start_offset} PRECEDING AND {end_offset} PRECEDING"
        return f"OVER (PARTITION BY company_id ORDER BY quarter_no {frame})"

    def growth_ratio_expr(lag: int) -> str:
        return f"turnover_eur / max(if(turnover_eur > 0, turnover_eur, NULL)) {lookback_window(lag, lag)}"

    reported = companies.where("turnover_eur IS NOT NULL")
    indexed = reported.selectExpr("*", f"{quarter_index('quarter_sk')} AS quarter_no")
    return indexed.selectExpr(
        "company_id",
        "quarter_sk",
        "turnover_eur",
        f"{growth_ratio_expr(1)} AS quarter_ratio",
        f"{growth_ratio_expr(4)} AS year_ratio",
        f"sum(turnover_eur) {lookback_window(3, 0)} AS trailing_eur",
        f"int(count(*) {lookback_window(3, 0)}) AS trailing_cnt",
    )


def aggregate_by_sector(companies: DataFrame, accommodations: DataFrame) -> DataFrame:
    """Aggregate company measures by county, activity and quarter, with accommodation operators' count and turnover share."""
    operators = accommodations.selectExpr(
        "company_id", "true AS is_operator"
    ).distinct()
    operator_turnover = "coalesce(sum(turnover_eur) FILTER (WHERE is_operator), 0)"
    return aggregate(
        companies.join(operators, "company_id", "left"),
        ["county", "activity", "quarter_sk"],
        "count(*) AS companies_cnt",
        *(f"coalesce(sum({measure}), 0) AS {measure}" for measure in MEASURES),
        "count(is_operator) AS operators_cnt",
        f"{safe_divide(operator_turnover, 'sum(turnover_eur)')} AS operator_share",
    )


def compute_capacity_correlation(
    accommodations: DataFrame, companies: DataFrame
) -> DataFrame:
    """Compute the log-scale Pearson correlation, Spearman correlation and elasticity of turnover against beds per quarter."""
    company_totals = aggregate(
        union_all([accommodations, companies]),
        ["company_id", "quarter_sk"],
        "double(sum(beds_total)) AS beds",
        "max(turnover_eur) AS turnover",
    )
    company_totals = materialize(
        company_totals.where("beds > 0 AND turnover > 0").drop("company_id")
    )
    unpivoted = company_totals.unpivot(
        "quarter_sk", ["beds", "turnover"], "axis", "amount"
    )
    ranks = materialize(
        compute_average_ranks(
            unpivoted,
            ["quarter_sk", "axis"],
            "amount",
            f"floor(ln(amount) * {_RANK_RANGES})",
        )
    )
    for axis in ("beds", "turnover"):
        axis_ranks = (
            ranks.where(f"axis = '{axis}'")
            .drop("axis")
            .toDF("quarter_sk", axis, f"{axis}_rank")
        )
        company_totals = skew_join(company_totals, axis_ranks, ["quarter_sk", axis])

    def safe_covariance_ratio(x: str, y: str, denominator: str) -> str:
        has_variance = "min(beds) < max(beds) AND min(turnover) < max(turnover)"
        return f"if({has_variance}, {safe_divide(f'covar_pop({x}, {y})', denominator)}, NULL)"

    def correlation_expr(x: str, y: str) -> str:
        return safe_covariance_ratio(x, y, f"stddev_pop({x}) * stddev_pop({y})")

    return aggregate(
        company_totals,
        ["quarter_sk"],
        "count(*) AS companies_cnt",
        f"{correlation_expr('ln(beds)', 'ln(turnover)')} AS pearson",
        f"{correlation_expr('beds_rank', 'turnover_rank')} AS spearman",
        f"{safe_covariance_ratio('ln(beds)', 'ln(turnover)', 'var_pop(ln(beds))')} AS elasticity",
    )


def company_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's quarter-over-quarter and year-over-year turnover growth and trailing four-quarter total."""
    return compute_turnover_growth(
        read_company_quarters(spark, data_dir, "turnover_eur")
    )


def sector_county_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return turnover, tax and employment totals by activity and county, with accommodation operators' turnover share."""
    companies = read_company_quarters(spark, data_dir, *MEASURES, "activity", "county")
    return aggregate_by_sector(companies, read_accommodation_quarters(spark, data_dir))


def capacity_turnover_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation and elasticity of company turnover with respect to bed count."""
    accommodations = read_accommodation_quarters(spark, data_dir, "beds_total")
    return compute_capacity_correlation(
        accommodations, read_company_quarters(spark, data_dir, "turnover_eur")
    )
