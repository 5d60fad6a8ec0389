"""Detect accommodations that are likely duplicated under different business keys."""

from pyspark.sql import DataFrame, SparkSession

from innledger.functions.keys import accommodation_key
from innledger.operators.grouping import aggregate, newest, union_all
from innledger.operators.joins import salted_join, skew_join
from innledger.operators.minhash import find_similar_texts
from innledger.plans.listings import read_listings
from innledger.scratch import materialize


def find_duplicate_listings(listings: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Return key pairs whose latest name and address have similarity >= `threshold` (see `find_similar_texts`).

    The similarity search runs on distinct texts only. Keys with identical texts are matched exactly, and text
    pairs are expanded to key pairs at the end, so exact duplicates grow the output but not the search cost.
    """
    valid_listings = listings.where(
        "property_bk IS NOT NULL AND name IS NOT NULL AND address IS NOT NULL"
    ).selectExpr(
        f"{accommodation_key()} AS bk", "period_date", "ingested_at", "address", "name"
    )
    latest_listings = newest(
        valid_listings, ["bk"], ["period_date", "ingested_at", "address"]
    )
    keys = materialize(
        latest_listings.selectExpr("bk", "lower(concat(name, ' ', address)) AS text")
    )
    texts = materialize(
        aggregate(keys, ["text"], "count(*) AS keys_cnt").selectExpr(
            "*", "monotonically_increasing_id() AS text_id"
        )
    )
    fuzzy_matches = find_similar_texts(texts.select("text_id", "text"), threshold)
    exact_matches = texts.where("keys_cnt > 1").selectExpr(
        "text AS left_text", "text AS right_text", "1D AS similarity"
    )

    with_left_keys = skew_join(
        keys.selectExpr("bk AS one", "text AS left_text"),
        union_all([fuzzy_matches, exact_matches]),
        ["left_text"],
    )
    pairs = salted_join(
        materialize(with_left_keys),
        keys.selectExpr("bk AS other", "text AS right_text"),
        ["right_text"],
    )
    return pairs.where("left_text <> right_text OR one < other").selectExpr(
        "least(one, other) AS left_bk", "greatest(one, other) AS right_bk", "similarity"
    )


def approx_duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accommodations whose beds are likely double-counted, by fuzzy matching on name and address."""
    columns = ("property_bk", "name", "address", "period_date", "ingested_at")
    return find_duplicate_listings(read_listings(spark, data_dir, *columns))
