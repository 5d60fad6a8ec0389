"""Level-wise frequent itemset mining on block-partitioned basket bitmaps.

Based on Zaki, "Scalable algorithms for association mining" (2000): two frequent itemsets that differ only
in their last item form a candidate, whose baskets are the intersection of theirs. Each block of baskets
has its own bitmaps, so an item present in every basket is distributed across all blocks. Candidates are
counted locally and only their counts are shuffled. Itemsets are never collected to the driver.
"""

from pyspark.sql import DataFrame

from innledger.operators.grouping import aggregate, union_all
from innledger.operators.joins import skew_join
from innledger.scratch import materialize_to_parquet

# Number of 64-bit words per block, with one bit per basket.
_BLOCK_WORDS = 32


def frequent_itemsets(
    baskets: DataFrame, min_count: int, block_words: int = _BLOCK_WORDS
) -> DataFrame:
    """Return every itemset (`items`) found in at least `min_count` baskets, with its support count as `freq`.

    Items within a basket must be distinct. Each returned itemset is sorted in ascending order.
    """
    with_ids = materialize_to_parquet(
        baskets.selectExpr("monotonically_increasing_id() AS basket", "items")
    )
    exploded = with_ids.selectExpr("basket", "explode(items) AS item")
    singletons = aggregate(exploded, ["item"], "count(*) AS freq").selectExpr(
        "CAST(array() AS ARRAY<STRING>) AS prefix", "*"
    )
    levels = [materialize_to_parquet(singletons.where(f"freq >= {min_count}"))]
    item_bitmaps = materialize_to_parquet(
        _build_item_bitmaps(
            skew_join(exploded, levels[0], ["item"], "left_semi"), block_words
        )
    )
    bitmaps = item_bitmaps.selectExpr("CAST(array() AS ARRAY<STRING>) AS prefix", "*")
    while True:
        frequent = materialize_to_parquet(
            _count_extensions(bitmaps).where(f"freq >= {min_count}")
        )
        if frequent.isEmpty():
            return union_all(levels).selectExpr(
                "array_append(prefix, item) AS items", "freq"
            )
        levels.append(frequent)
        parents = bitmaps.selectExpr(
            "array_append(prefix, item) AS prefix", "block", "words AS parent_words"
        )
        extended = skew_join(
            skew_join(parents, frequent, ["prefix"]), item_bitmaps, ["block", "item"]
        )
        intersection_expr = "zip_with(parent_words, words, (a, b) -> a & b) AS words"
        bitmaps = materialize_to_parquet(
            extended.selectExpr("prefix", "item", "block", intersection_expr)
        )


def _build_item_bitmaps(df: DataFrame, block_words: int) -> DataFrame:
    """Build a bitmap (`words`) per `item` and `block`, with a bit set for each basket containing the item."""
    words = aggregate(
        df,
        ["item", "basket DIV 64 AS word_no"],
        "bit_or(shiftleft(1L, int(basket % 64))) AS word",
    )
    word_map_expr = f"map_from_entries(collect_list(struct(word_no % {block_words}, word))) AS filled"
    return aggregate(
        words, ["item", f"word_no DIV {block_words} AS block"], word_map_expr
    ).selectExpr(
        "item",
        "block",
        f"transform(sequence(0L, {block_words - 1}L), at -> coalesce(filled[at], 0L)) AS words",
    )


def _count_extensions(bitmaps: DataFrame) -> DataFrame:
    """Count the support of each candidate formed by joining two itemsets with the same `prefix`."""
    siblings = bitmaps.selectExpr(
        "prefix", "block", "item AS added", "words AS added_words"
    )
    pairs = skew_join(bitmaps, siblings, ["block", "prefix"]).where("item < added")
    support = "aggregate(zip_with(words, added_words, (a, b) -> bit_count(a & b)), 0, (total, bits) -> total + bits)"
    candidates = pairs.selectExpr(
        "array_append(prefix, item) AS prefix", "added AS item", f"{support} AS baskets"
    )
    return aggregate(candidates, ["prefix", "item"], "sum(baskets) AS freq")
