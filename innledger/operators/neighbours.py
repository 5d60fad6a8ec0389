"""Approximate nearest neighbour search over sets, using sorted neighbourhoods under random item permutations.

As in Charikar, "Similarity estimation techniques from rounding algorithms" (2002), the sets are sorted
several times, each with a different random permutation of the items, and compared with nearby sets.
Items exclusive to one owner are excluded from the sort key, since they would cluster a hotel chain's own
sets together. Cost is linear in the number of sets, regardless of how frequent any item or set is.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from innledger.operators.grouping import aggregate, union_all
from innledger.operators.joins import skew_join
from innledger.operators.unpacking import register_module_by_value
from innledger.scratch import materialize

register_module_by_value(__name__)

_MATCH_SCHEMA = "profile BINARY, peer STRING, similarity DOUBLE"
# Every second permutation also excludes items for which one owner has more than this share of occurrences.
_DOMINANT_SHARE = 0.8


def find_nearest_sets(
    sets: DataFrame, peers: int, orders: int = 6, block_size: int = 1024
) -> DataFrame:
    """Rank up to `peers` similar sets from other owners for each row of `id`, `owner` and sorted, distinct `items`.

    Returns `id`, `rank_no`, `peer` and their exact Jaccard `similarity`, which is always positive. A peer may be
    less similar than the true neighbour at that rank, but a row gets fewer than `peers` only if no more exist.

    Identical sets with the same owner form a profile and share their peers. No row needs more than `peers`
    sets from a profile, so only that many are searched, which keeps duplicates from displacing other owners.
    """
    with_profiles = materialize(
        sets.selectExpr("*", "unhex(md5(to_json(struct(owner, items)))) AS profile")
    )
    candidates = materialize(_top_n_per_group(with_profiles, "profile", "id", peers))
    search = partial(_find_top_peers_in_blocks, peers=peers, block_size=block_size)
    matches = materialize(
        _rank_top_peers(
            _sort_by_random_hashes(candidates, orders).mapInArrow(
                search, _MATCH_SCHEMA
            ),
            peers,
        )
    )
    incomplete = materialize(
        candidates.join(matches.where(f"rank_no = {peers}"), "profile", "left_anti")
    )
    if not incomplete.isEmpty():
        matches = _rank_top_peers(
            union_all(
                [
                    matches.drop("rank_no"),
                    _match_by_shared_items(incomplete, candidates, peers),
                ]
            ),
            peers,
        )
    return skew_join(with_profiles.select("id", "profile"), matches, ["profile"]).drop(
        "profile"
    )


def _top_n_per_group(
    df: DataFrame, partition_by: str, order_by: str, n: int
) -> DataFrame:
    """Keep the first `n` rows of each group; Spark applies the limit before the shuffle."""
    row_number_expr = (
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})"
    )
    return (
        df.selectExpr("*", f"{row_number_expr} AS place")
        .where(f"place <= {n}")
        .drop("place")
    )


def _sort_by_random_hashes(sets: DataFrame, orders: int) -> DataFrame:
    """Sort the sets by their shared items' hashes once per permutation, breaking ties randomly to mix owners."""
    exploded = sets.selectExpr("id", "owner", "profile", "explode(items) AS item")
    owner_counts = aggregate(exploded, ["item", "owner"], "count(*) AS holders")
    top_shares = aggregate(
        owner_counts, ["item"], "max(holders) / sum(holders) AS top_share"
    )
    with_shared_items = aggregate(
        skew_join(exploded, top_shares, ["item"]),
        ["id", "owner", "profile"],
        "int(count(*)) AS size",
        "collect_list(struct(item, top_share)) FILTER (WHERE top_share < 1) AS shared",
    )
    hash_template = "sort_array(transform({}, one -> xxhash64(order_no, one.item)))"
    sort_items_expr = (
        f"filter(shared, one -> order_no % 2 = 1 OR one.top_share <= {_DOMINANT_SHARE})"
    )
    signatures = with_shared_items.selectExpr(
        "*", f"explode(sequence(1, {orders})) AS order_no"
    ).selectExpr(
        "* EXCEPT (shared)",
        f"{hash_template.format('shared')} AS signature",
        f"{hash_template.format(sort_items_expr)} AS sort_key",
        "xxhash64(order_no, id) AS lot",
    )
    sort_cols = ["order_no", "sort_key", "lot"]
    return (
        signatures.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop(*sort_cols)
    )


def _rank_top_peers(matches: DataFrame, peers: int) -> DataFrame:
    """Rank each profile's top distinct peers. Matches per profile are bounded, so partitions are not skewed."""
    deduped = aggregate(
        matches.repartition("profile"),
        ["profile", "peer"],
        "max(similarity) AS similarity",
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY profile ORDER BY similarity DESC, peer)"
    )
    return deduped.selectExpr(
        "profile", f"{rank_expr} AS rank_no", "peer", "similarity"
    ).where(f"rank_no <= {peers}")


def _match_by_shared_items(
    queries: DataFrame, sets: DataFrame, peers: int
) -> DataFrame:
    """Match rows that have too few peers against the smallest sets containing each of their items.

    Each item keeps up to 2 * `peers` candidate sets, at most `peers` per owner. After excluding the query
    row's owner, this leaves at least `peers` candidates, or all that exist.
    """
    query_items = queries.selectExpr("*", "explode(items) AS item")
    item_index = sets.selectExpr(
        "id AS peer",
        "owner AS peer_owner",
        "items AS peer_items",
        "explode(items) AS item",
    )
    order_by = "size(peer_items), peer"
    candidates = _top_n_per_group(
        _top_n_per_group(item_index, "item, peer_owner", order_by, peers),
        "item",
        order_by,
        2 * peers,
    )
    jaccard = "size(array_intersect(items, peer_items)) / size(array_union(items, peer_items))"
    pairs = skew_join(query_items, candidates, ["item"]).where("owner <> peer_owner")
    return pairs.selectExpr("profile", "peer", f"{jaccard} AS similarity")


def _find_top_peers_in_blocks(
    batches: Iterator[pa.RecordBatch], peers: int, block_size: int
) -> Iterator[pa.RecordBatch]:
    """Find each row's top peers within overlapping blocks, using each block's middle rows as the queries."""
    step = max(block_size // 4, 1)
    for batch in batches:
        for start in range(0, len(batch), step):
            offset = max(
                min(start - (block_size - step) // 2, len(batch) - block_size), 0
            )
            block = batch.slice(offset, block_size)
            query_slice = slice(start - offset, start - offset + step)
            overlaps = _count_shared_items(block["signature"], query_slice)
            sizes = block["size"].to_numpy()
            owners = block["owner"].dictionary_encode().indices.to_numpy()
            overlaps[owners[query_slice, None] == owners] = 0
            similarity = overlaps / (sizes[query_slice, None] + sizes - overlaps)
            row_indices = np.arange(len(overlaps))
            profiles = block["profile"][query_slice]
            matches = []
            for _ in range(peers):
                best_indices = similarity.argmax(axis=1)
                peer = block["id"].take(best_indices)
                score = similarity[row_indices, best_indices]
                matches.append(
                    pa.record_batch(
                        {"profile": profiles, "peer": peer, "similarity": score}
                    )
                )
                similarity[row_indices, best_indices] = 0
            candidates = pa.concat_batches(matches)
            yield candidates.filter(pc.greater(candidates["similarity"], 0))


def _count_shared_items(signatures: pa.ListArray, query_slice: slice) -> np.ndarray:
    """Compute the intersection size of each query set with every set, using one binary matrix product."""
    row_indices = np.repeat(
        np.arange(len(signatures)), pc.list_value_length(signatures).to_numpy()
    )
    query_items = signatures[query_slice].flatten().unique()
    # Items that appear in no query set map to the extra last column.
    membership = np.zeros((len(signatures), len(query_items) + 1), np.float32)
    membership[
        row_indices,
        pc.index_in(signatures.flatten(), query_items)
        .fill_null(len(query_items))
        .to_numpy(),
    ] = 1
    return (membership[query_slice] @ membership.T).astype(np.int32)
