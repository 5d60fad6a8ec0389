"""Estimate the effects of location, type, size, season and features on turnover per bed."""

from pyspark.sql import DataFrame, SparkSession

from innledger.analytics.allocation import allocate_turnover
from innledger.models.ridge import fit_ridge
from innledger.plans.latest import read_company_quarters, read_quarters_and_features
from innledger.plans.listings import build_feature_sets

L2_PENALTY = 0.01


def estimate_turnover_effects(
    allocations: DataFrame, feature_sets: DataFrame
) -> DataFrame:
    """Regress log allocated turnover per bed on all terms jointly and return their coefficients."""
    terms_expr = """concat(
        array(concat('type=', coalesce(type, '')), concat('region=', region), concat('season=', quarter_sk % 10)),
        transform(coalesce(features, array()), feature -> concat('feature=', feature)))"""
    positive_turnover = allocations.where("allocated_eur > 0").join(
        feature_sets, "accommodation_bk", "left"
    )
    examples = positive_turnover.selectExpr(
        "ln(allocated_eur / beds_total) AS target",
        "ln(beds_total) AS ln_beds",
        f"{terms_expr} AS terms",
    )
    return fit_ridge(examples, ["ln_beds"], L2_PENALTY)


def turnover_driver_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each accommodation attribute on turnover per bed, controlling for the others."""
    accommodations, features = read_quarters_and_features(
        spark, data_dir, "type", "region", "beds_total"
    )
    companies = read_company_quarters(spark, data_dir, "turnover_eur")
    return estimate_turnover_effects(
        allocate_turnover(accommodations, companies), build_feature_sets(features)
    )
