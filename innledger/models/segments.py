"""Market segmentation of accommodations by feature set."""

import logging
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.errors import NotConvergedError
from innledger.functions.sql import literal
from innledger.operators.grouping import aggregate, sum_exprs
from innledger.operators.joins import skew_join
from innledger.plans.latest import read_own_features
from innledger.plans.listings import build_feature_sets
from innledger.scratch import materialize, materialize_to_parquet

log = logging.getLogger(__name__)

# Clustering has converged once this fraction of rows is already assigned to the nearest centroid.
CONVERGENCE_RATIO = 0.95
# Maximum acceptable ratio of the within-cluster sum of squares to the total sum of squares.
TARGET_SPREAD_RATIO = 0.9
_SEEDS = (20, 21, 22, 23)
_SKETCH_WIDTH = 2**14
_MAX_ITERATIONS = 100


@dataclass(frozen=True)
class _Clustering:
    """Cluster assignments (`segment_no`, `squared_distance`, `nearest` segment) and their summary metrics."""

    rows: DataFrame
    spread: float
    settled_share: float
    unused: list[int]


def cluster_market_segments(feature_sets: DataFrame, k: int = 8) -> DataFrame:
    """Cluster the output of `build_feature_sets` with k-means, treating each row as a binary feature vector.

    Initial assignments come from hashed vectors. They are then refined on the exact vectors until
    convergence, with the centroids stored in a table. If the result exceeds `TARGET_SPREAD_RATIO`, other
    seeds are tried. Returns the best clustering, with each row's exact squared distance to its centroid.
    """
    feature_sets = materialize(
        feature_sets.selectExpr(
            "accommodation_bk", "features", "xxhash64(features) AS offer"
        )
    )
    columns = ("accommodation_bk", "features_cnt", "segment_no", "squared_distance")
    if feature_sets.isEmpty():
        return feature_sets.selectExpr("accommodation_bk", "0", "1", "0D").toDF(
            *columns
        )
    hashed = HashingTF(
        inputCol="features", outputCol="sketch", numFeatures=_SKETCH_WIDTH
    ).transform(feature_sets)
    clusterings = []
    for seed in _SEEDS:
        kmeans = KMeans(
            featuresCol="sketch",
            predictionCol="segment_no",
            k=k,
            seed=seed,
            maxIter=100,
            tol=0.02,
        )
        clusterings.append(
            _iterate_until_converged(
                materialize(kmeans.fit(hashed).transform(hashed).drop("sketch")), k
            )
        )
        if clusterings[-1].spread <= TARGET_SPREAD_RATIO:
            break
    best = min(clusterings, key=lambda clustering: clustering.spread)
    if best.spread > TARGET_SPREAD_RATIO:
        log.warning(
            "the best segments found leave %.0f%% of the spread", 100 * best.spread
        )
    return best.rows.select(*columns)


def _iterate_until_converged(assignments: DataFrame, k: int) -> _Clustering:
    for _ in range(_MAX_ITERATIONS):
        clustering = _evaluate_clustering(assignments, k)
        # Reseed an empty cluster with the feature set farthest from its centroid.
        by_distance = clustering.rows.where("squared_distance > 1e-9").orderBy(
            F.desc("squared_distance"), "offer"
        )
        farthest = by_distance.first() if clustering.unused else None
        if clustering.settled_share >= CONVERGENCE_RATIO and farthest is None:
            return clustering
        target = (
            "nearest"
            if farthest is None
            else f"if(offer = {farthest.offer}L, {clustering.unused[0]}, nearest)"
        )
        reassignments = clustering.rows.selectExpr(
            "accommodation_bk", f"{target} AS segment_no"
        )
        assignments = materialize_to_parquet(
            assignments.drop("segment_no").join(reassignments, "accommodation_bk")
        )
    raise NotConvergedError(
        f"the segments have not settled after {_MAX_ITERATIONS} passes"
    )


def _evaluate_clustering(assignments: DataFrame, k: int) -> _Clustering:
    """Compute centroid distances and summary metrics for the current assignments.

    For a binary vector x and centroid m, the squared distance is |x| - 2 x.m + m.m, which needs only x's features.
    """
    count_cols = [f"holders_{segment}" for segment in range(k)]
    exploded = assignments.selectExpr(
        "accommodation_bk", "offer", "segment_no", "explode(features) AS feature"
    )
    count_exprs = (
        f"count_if(segment_no = {segment}) AS {name}"
        for segment, name in enumerate(count_cols)
    )
    feature_counts = materialize_to_parquet(
        aggregate(exploded, ["feature"], *count_exprs, "count(*) AS holders")
    )
    totals = feature_counts.selectExpr(
        *(f"sum(pow({name}, 2))" for name in (*count_cols, "holders")), "sum(holders)"
    )
    *sum_sq, overall_sum_sq, total_occurrences = totals.first()
    sizes = dict(aggregate(assignments, ["segment_no"], "count(*)").collect())

    def build_distance_expr(segment: int) -> str:
        if segment not in sizes:
            return "double('inf')"
        size = sizes[segment]
        return f"greatest(features_cnt - 2 * {count_cols[segment]} / {size} + {literal(sum_sq[segment] / size**2)}, 0)"

    overlaps = aggregate(
        skew_join(exploded, feature_counts, ["feature"]),
        ["accommodation_bk", "offer", "segment_no"],
        "int(count(*)) AS features_cnt",
        *sum_exprs(*count_cols),
    )
    with_distances = overlaps.selectExpr(
        f"* EXCEPT ({', '.join(count_cols)})",
        f"array({', '.join(map(build_distance_expr, range(k)))}) AS distances",
        "distances[segment_no] AS squared_distance",
        "int(array_position(distances, array_min(distances))) - 1 AS nearest",
        "squared_distance = array_min(distances) AS is_settled",
    )
    scored = materialize_to_parquet(with_distances.drop("distances"))
    within_ss, stable_ratio = scored.selectExpr(
        "sum(squared_distance)", "avg(int(is_settled))"
    ).first()
    total_ss = total_occurrences - overall_sum_sq / sum(sizes.values())
    empty_segments = [segment for segment in range(k) if segment not in sizes]
    return _Clustering(
        scored,
        within_ss / total_ss if total_ss > 0 else 0,
        stable_ratio,
        empty_segments,
    )


def accommodation_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accommodations into eight segments by feature set, with each one's squared distance to its centroid."""
    return cluster_market_segments(
        build_feature_sets(read_own_features(spark, data_dir))
    )
