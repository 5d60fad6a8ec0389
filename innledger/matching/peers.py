"""Find each accommodation's closest competitors by feature similarity."""

from pyspark.sql import DataFrame, SparkSession

from innledger.operators.neighbours import find_nearest_sets
from innledger.plans.latest import read_own_features
from innledger.plans.listings import build_feature_sets


def find_comparable_accommodations(
    feature_sets: DataFrame, peers: int = 5
) -> DataFrame:
    """For each row from `build_feature_sets`, rank the most similar accommodations with a different owner."""
    owner_expr = "substring_index(accommodation_bk, '|', 1)"
    item_sets = feature_sets.selectExpr(
        "accommodation_bk AS id", f"{owner_expr} AS owner", "features AS items"
    )
    return find_nearest_sets(item_sets, peers).toDF(
        "accommodation_bk", "rank_no", "peer_bk", "similarity"
    )


def approx_comparable_accommodations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five competitors with similar features to benchmark each accommodation against."""
    return find_comparable_accommodations(
        build_feature_sets(read_own_features(spark, data_dir))
    )
