"""Predict star ratings with ridge regression."""

from pyspark.sql import DataFrame, SparkSession

from innledger.functions.payload import content_hash
from innledger.models.ridge import fit_ridge, predict_ridge
from innledger.operators.grouping import newest
from innledger.plans.latest import read_quarters_and_features
from innledger.plans.listings import CAPACITIES, build_feature_sets
from innledger.scratch import materialize

# Prior strength, as a number of examples. The L2 penalty decays to its minimum as the training set grows.
PRIOR_WEIGHT = 10.0
MIN_L2_PENALTY = 1e-4


def predict_ratings(accommodations: DataFrame, feature_sets: DataFrame) -> DataFrame:
    """Predict each accommodation's star rating from its features and its latest type, region and capacities.

    25% of rated accommodations, selected by key hash, are held out as the 'test' split and excluded from training.
    """
    split_expr = f"""CASE WHEN (stars BETWEEN 1 AND 5) IS NOT TRUE THEN 'unrated'
        WHEN {content_hash("accommodation_bk")} < '4' THEN 'test' ELSE 'train' END"""
    terms_expr = """concat(
        array(concat('type=', lower(coalesce(type, ''))), concat('region=', region)),
        transform(coalesce(features, array()), feature -> concat('feature=', feature)))"""
    latest = newest(accommodations, ["accommodation_bk"], ["quarter_sk"]).join(
        feature_sets, "accommodation_bk", "left"
    )
    examples = materialize(
        latest.selectExpr(
            "accommodation_bk",
            "stars",
            f"{split_expr} AS split_name",
            f"{terms_expr} AS terms",
            *(f"log1p({capacity}) AS {capacity}" for capacity in CAPACITIES),
        )
    )
    train = examples.where("split_name = 'train'").selectExpr(
        "*", "double(stars) AS target"
    )
    coefficients = fit_ridge(
        train, CAPACITIES, max(PRIOR_WEIGHT / max(train.count(), 1), MIN_L2_PENALTY)
    )
    output_cols = ["accommodation_bk", "stars", "split_name"]
    # Round to six decimals to remove the coefficients' noise from floating-point summation order.
    stars_expr = (
        "if(prediction IS NULL, NULL, bround(least(greatest(prediction, 1), 5), 6))"
    )
    return predict_ridge(examples, output_cols, CAPACITIES, coefficients).selectExpr(
        *output_cols, f"{stars_expr} AS predicted_stars"
    )


def star_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate star ratings for all accommodations, so the many unrated ones can also be compared by class."""
    accommodations, features = read_quarters_and_features(
        spark, data_dir, "type", "stars", "region", *CAPACITIES
    )
    return predict_ratings(accommodations, build_feature_sets(features))
