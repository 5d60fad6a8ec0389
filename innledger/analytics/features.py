"""Turnover uplift and frequent itemset analysis for accommodation features."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innledger.analytics.allocation import allocate_turnover
from innledger.functions.numbers import safe_divide
from innledger.functions.sql import is_in, literal
from innledger.operators.grouping import aggregate, sum_exprs
from innledger.operators.itemsets import frequent_itemsets
from innledger.operators.joins import skew_join
from innledger.plans.latest import (
    read_company_quarters,
    read_own_features,
    read_quarters_and_features,
)
from innledger.plans.listings import build_feature_sets
from innledger.scratch import materialize

_MEASURE_COLUMNS = ("allocated_eur", "beds_total", "earning_rows")


def compute_feature_uplift(
    allocated: DataFrame, features: DataFrame, num_quarters: int = 4
) -> DataFrame:
    """Compare allocated turnover per bed with and without each feature over the latest `num_quarters` quarters.

    Totals without a feature are the grand totals minus the feature's totals, which avoids enumerating those rows.
    """
    facts = materialize(
        allocated.selectExpr("*", "int(allocated_eur <> 0) AS earning_rows")
    )
    recent_totals = (
        aggregate(facts, ["quarter_sk"], *sum_exprs(*_MEASURE_COLUMNS))
        .orderBy(F.desc("quarter_sk"))
        .take(num_quarters)
    )
    complement_exprs = {
        name: f"({literal(sum(row[name] for row in recent_totals))} - {name})"
        for name in _MEASURE_COLUMNS
    }
    # If all rows without the feature have zero turnover, subtraction would leave a floating-point error instead of 0.
    complement_turnover = f"if({complement_exprs['earning_rows']} = 0, 0, {complement_exprs['allocated_eur']})"

    recent_facts = facts.where(
        is_in("quarter_sk", (row.quarter_sk for row in recent_totals))
    )
    accommodations = aggregate(
        recent_facts, ["accommodation_bk"], *sum_exprs(*_MEASURE_COLUMNS)
    )
    with_features = features.join(accommodations, "accommodation_bk")
    return aggregate(
        with_features,
        ["feature"],
        "count(*) AS accommodations_cnt",
        *sum_exprs(*_MEASURE_COLUMNS),
    ).selectExpr(
        "feature",
        "accommodations_cnt",
        f"{safe_divide('allocated_eur', 'beds_total')} AS with_per_bed",
        f"{safe_divide(complement_turnover, complement_exprs['beds_total'])} AS without_per_bed",
        f"{safe_divide('with_per_bed', 'without_per_bed')} AS uplift",
    )


def find_frequent_itemsets(
    baskets: DataFrame, min_count: int = 15, support_divisor: int = 20
) -> DataFrame:
    """Find itemsets of two or more `features` with count >= `min_count` and support >= 1 / `support_divisor`."""
    baskets = materialize(baskets.selectExpr("features AS items"))
    num_baskets = baskets.count()
    itemsets = frequent_itemsets(
        baskets, max(min_count, ceil(num_baskets / support_divisor))
    )
    item_support = itemsets.where("size(items) = 1").selectExpr(
        "items[0] AS feature", f"freq / {num_baskets} AS single_support"
    )
    bundle_items = itemsets.where("size(items) > 1").selectExpr(
        "array_join(sort_array(items), ',') AS bundle",
        "freq AS accommodations_cnt",
        "explode(items) AS feature",
    )
    expected_support = (
        skew_join(bundle_items, item_support, ["feature"])
        .groupBy("bundle", "accommodations_cnt")
        .agg(
            F.expr("int(count(*)) AS features_cnt"),
            F.product("single_support").alias("chance_support"),
        )
    )
    return expected_support.selectExpr(
        "bundle",
        "features_cnt",
        "accommodations_cnt",
        f"accommodations_cnt / {num_baskets} AS support",
        "support / chance_support AS lift",
    )


def feature_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return turnover per bed with and without each feature, and their ratio, over the latest four quarters."""
    accommodations, features = read_quarters_and_features(spark, data_dir, "beds_total")
    return compute_feature_uplift(
        allocate_turnover(
            accommodations, read_company_quarters(spark, data_dir, "turnover_eur")
        ),
        features,
    )


def feature_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sets of frequently co-occurring features with their support and lift."""
    return find_frequent_itemsets(
        build_feature_sets(read_own_features(spark, data_dir))
    )
