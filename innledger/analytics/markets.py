"""Regional market analytics: operator concentration, seasonal capacity and location attractiveness."""

from pyspark.sql import DataFrame, SparkSession

from innledger.analytics.allocation import allocate_turnover
from innledger.functions.numbers import safe_divide
from innledger.operators.grouping import aggregate, sum_exprs
from innledger.operators.joins import skew_join
from innledger.plans.facts import FACT_CAPACITIES
from innledger.plans.latest import read_accommodation_quarters, read_company_quarters
from innledger.plans.listings import CAPACITIES

_MARKET_KEYS = ["region", "quarter_sk"]


def rank_top_operators(accommodations: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each market's top companies by beds. `concentration` is the Herfindahl index over the whole market.

    Spark applies the `top_n` limit within each task before the window shuffle, and market totals are
    aggregated separately, so a large market is never processed by a single task.
    """
    operators = aggregate(
        accommodations.where("company_id IS NOT NULL AND beds_total > 0"),
        [*_MARKET_KEYS, "company_id"],
        "count(*) AS accommodations_cnt",
        *sum_exprs("beds_total"),
    )
    market_totals = aggregate(
        operators,
        _MARKET_KEYS,
        "sum(beds_total) AS market_beds",
        "sum(pow(beds_total, 2)) / pow(sum(beds_total), 2) AS concentration",
    )
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(_MARKET_KEYS)} ORDER BY beds_total DESC, company_id)"
    top_operators = operators.selectExpr("*", f"{rank_expr} AS rank_no").where(
        f"rank_no <= {top_n}"
    )
    return top_operators.join(market_totals, _MARKET_KEYS).selectExpr(
        *_MARKET_KEYS,
        "rank_no",
        "company_id",
        "accommodations_cnt",
        "beds_total",
        "beds_total / market_beds AS market_share",
        "concentration",
    )


def aggregate_seasonal_capacity(accommodations: DataFrame) -> DataFrame:
    """Aggregate capacity by region, island and quarter. Seasonal totals include only rows that report high-season beds."""
    has_seasonal_data = "beds_high_season > 0"
    high_season_sum = "sum(beds_high_season)"
    low_season_sum = f"sum(if({has_seasonal_data}, beds_low_season, 0))"
    return aggregate(
        accommodations,
        ["region", "island", "quarter_sk"],
        "count(*) AS accommodations_cnt",
        *sum_exprs(*FACT_CAPACITIES),
        f"count_if({has_seasonal_data}) AS reporting_cnt",
        f"count_if({has_seasonal_data} AND beds_low_season = 0) AS closed_low_cnt",
        f"{high_season_sum} AS beds_high_season",
        f"{low_season_sum} AS beds_low_season",
        f"{safe_divide(low_season_sum, high_season_sum)} AS low_to_high",
    )


def compute_regional_attractiveness(allocated: DataFrame) -> DataFrame:
    """Compare each region's turnover with the turnover expected for its mix of accommodation types.

    Raw turnover per bed is biased towards regions with many hotels. `expected_eur` values a region's
    beds at each type's overall rate for the quarter, and `location_index` is actual divided by expected.
    """
    segments = aggregate(
        allocated.where("beds_total > 0"),
        [*_MARKET_KEYS, "type"],
        *sum_exprs("beds_total", "allocated_eur"),
    )
    type_rates = aggregate(
        segments,
        ["type", "quarter_sk"],
        "sum(allocated_eur) / sum(beds_total) AS type_rate",
    )
    market_totals = aggregate(
        skew_join(segments, type_rates, ["type", "quarter_sk"], match_nulls=True),
        _MARKET_KEYS,
        "sum(beds_total) AS beds_total",
        "sum(allocated_eur) AS turnover_eur",
        "sum(beds_total * type_rate) AS expected_eur",
    )
    return market_totals.selectExpr(
        "*", "if(expected_eur > 0, turnover_eur / expected_eur, NULL) AS location_index"
    )


def top_operators_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest operators per region and quarter, with the market concentration."""
    return rank_top_operators(
        read_accommodation_quarters(spark, data_dir, "region", "beds_total")
    )


def seasonal_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each location's high-season capacity that remains open in the low season."""
    return aggregate_seasonal_capacity(
        read_accommodation_quarters(spark, data_dir, "region", "island", *CAPACITIES)
    )


def region_attractiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a regional turnover index adjusted for accommodation type mix, for use in site selection."""
    accommodations = read_accommodation_quarters(
        spark, data_dir, "type", "region", "beds_total"
    )
    return compute_regional_attractiveness(
        allocate_turnover(
            accommodations, read_company_quarters(spark, data_dir, "turnover_eur")
        )
    )
