"""Find near-duplicate embeddings using learned binary codes.

Identical vectors are deduplicated into one node. Iterative quantisation assigns each node a code, whose
substrings are the keys for multi-index hashing (Norouzi, Punjani and Fleet, 2012). The hash tables hold only
integer ids. Codes are joined in for nodes that share a bucket, vectors are joined in for candidates within
the Hamming radius, and candidates are verified by exact cosine similarity. A pair is counted only in the
first table in which it collides, so links are counted without materialising the pairs.

A large bucket is split into blocks, and each pair of blocks forms a tile. Counting the links in a group
of distinct near-duplicates takes quadratic time, but the work is spread over tasks of bounded size.
"""

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innledger.llm import arrays
from innledger.llm.parcels import Batches
from innledger.llm.quantisation import Quantiser, fit_quantiser
from innledger.operators.components import connected_components, find_component_roots
from innledger.operators.grouping import aggregate
from innledger.operators.joins import skew_join
from innledger.parallelism import get_partition_count
from innledger.scratch import materialize_to_parquet, materialize_and_free_shuffle

_LINK_COUNTS_SCHEMA = "node BIGINT, links BIGINT, root BIGINT"
_IS_VALID_VECTOR = "exists(vector, x -> x <> 0) AND forall(vector, x -> coalesce(abs(x) < double('inf'), false))"


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    miss_rate: float = 1e-3,
    sample_size: int = 8192,
    block_size: int = 512,
) -> DataFrame:
    """Link rows with the same non-null `label` whose `embedding`s have a cosine similarity of at least `threshold`.

    Returns `vec_id`, `n_links` (number of directly linked rows), `component_id` (smallest vec_id in the
    connected component) and `kept` (whether vec_id equals component_id) for each row; other columns are
    ignored. Pairs below the threshold are never linked, and a pair exactly at the threshold is missed
    with a probability of about `miss_rate`.

    Vectors that are null, empty, all zero or contain a null or non-finite element are never linked, nor are
    vectors of different lengths. Duplicate rows are counted separately and link to each other. A null
    vec_id sorts last. The quantiser is fitted on at most `sample_size` vectors, but all vectors
    are indexed. `block_size` bounds the tile size and does not affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    df = vectors.selectExpr(
        "vec_id", "label", "CAST(embedding AS ARRAY<DOUBLE>) AS vector", "embedding"
    )
    digest_expr = f"if(label IS NOT NULL AND {_IS_VALID_VECTOR}, struct(xxhash64(label, vector), xxhash64(vector, label)), NULL)"
    df = df.selectExpr(
        "vec_id",
        "embedding",
        "xxhash64(label, size(vector)) AS family",
        f"{digest_expr} AS digest",
    )
    agg_exprs = (
        "count(*) AS copies",
        "min(vec_id) AS first_id",
        "any_value(embedding) AS embedding",
    )
    nodes = aggregate(df.where("digest IS NOT NULL"), ["digest", "family"], *agg_exprs)
    nodes = materialize_and_free_shuffle(
        nodes.withColumn("node", F.monotonically_increasing_id())
    )

    if num_nodes := nodes.count():
        quantiser = _fit_quantiser_on_sample(
            nodes, num_nodes, sample_size, threshold, miss_rate
        )
        node_codes = _with_binary_codes(nodes, quantiser)
        tile_entries = _assign_tiles(
            _assign_buckets(node_codes, quantiser.tables), block_size
        ).join(node_codes.select("node", "code"), "node")
        tile_entries = _map_tiles(
            tile_entries, partial(_filter_candidates, radius=quantiser.radius)
        )
        candidates = tile_entries.join(
            nodes.select("node", "copies", "embedding"), "node"
        )
        link_counts = _map_tiles(
            candidates,
            partial(_rerank, radius=quantiser.radius, threshold=threshold),
            _LINK_COUNTS_SCHEMA,
        )
        link_counts = materialize_and_free_shuffle(link_counts)
    else:
        link_counts = vectors.sparkSession.createDataFrame([], _LINK_COUNTS_SCHEMA)

    components = connected_components(link_counts.selectExpr("node AS a", "root AS b"))
    node_results = nodes.join(
        aggregate(link_counts, ["node"], "sum(links) AS links"), "node", "left"
    )
    node_results = node_results.join(components, "node", "left").selectExpr(
        "digest",
        "first_id",
        "coalesce(links, 0) + copies - 1 AS links",
        "coalesce(component, node) AS component",
    )
    node_results = materialize_to_parquet(node_results)
    node_results = skew_join(
        node_results,
        aggregate(node_results, ["component"], "min(first_id) AS leader"),
        ["component"],
    )
    return skew_join(
        df.select("vec_id", "digest"), node_results, ["digest"], "left"
    ).selectExpr(
        "vec_id",
        "coalesce(links, 0L) AS n_links",
        "coalesce(leader, vec_id) AS component_id",
        "vec_id <=> coalesce(leader, vec_id) AS kept",
    )


def _fit_quantiser_on_sample(
    nodes: DataFrame,
    num_nodes: int,
    sample_size: int,
    threshold: float,
    miss_rate: float,
) -> Quantiser:
    """Fit a quantiser with substrings of about log2(`num_nodes`) bits, so unrelated vectors rarely share a bucket."""
    sampled_nodes = nodes.where(
        f"pmod(digest.col1, {max(num_nodes // (2 * sample_size), 1)}) = 0"
    )
    sample = (
        sampled_nodes.orderBy("digest")
        .limit(sample_size)
        .select("embedding")
        .toArrow()["embedding"]
        .combine_chunks()
    )
    width = int(np.median(pc.list_value_length(sample).to_numpy()))
    substring_bits = min(max(ceil(log2(num_nodes)), 16), 32)
    return fit_quantiser(
        _l2_normalise(_to_scaled_matrix(sample, max(width, 2))),
        substring_bits,
        threshold,
        miss_rate,
    )


def _to_scaled_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Stack vectors into a matrix, scaling each row by a power of two to avoid overflow or underflow when squared.

    Vectors shorter than `width` are zero-padded, and longer ones wrap around.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    values = vectors.flatten().cast(pa.float64()).to_numpy()
    exponents = np.frexp(
        np.maximum.reduceat(np.abs(values), arrays.sizes_to_offsets(lengths)[:-1])
    )[1]
    flat_indices = (
        np.repeat(np.arange(len(lengths)) * width, lengths)
        + arrays.concat_ranges(np.zeros_like(lengths), lengths) % width
    )
    return np.bincount(
        flat_indices,
        np.ldexp(values, -np.repeat(exponents, lengths)),
        len(lengths) * width,
    ).reshape(-1, width)


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def _with_binary_codes(nodes: DataFrame, quantiser: Quantiser) -> DataFrame:
    """Compute each node's binary `code`, stored as four bytes per substring."""

    def encode(vectors: pa.Array) -> pa.Array:
        return arrays.matrix_to_binary(
            quantiser.substrings(
                _l2_normalise(_to_scaled_matrix(vectors, len(quantiser.centre)))
            )
        )

    return materialize_to_parquet(
        nodes.select(
            "node", "family", F.arrow_udf(encode, "BINARY")("embedding").alias("code")
        )
    )


def _assign_buckets(node_codes: DataFrame, num_tables: int) -> DataFrame:
    """Assign each node a `bucket` in every hash table, based on its `family` and code substring."""
    entries = node_codes.selectExpr(
        "*", f"explode(sequence(0, {num_tables - 1})) AS table_no"
    )
    bucket_expr = (
        "xxhash64(family, table_no, substring(code, 4 * table_no + 1, 4)) AS bucket"
    )
    return entries.selectExpr("node", "table_no", bucket_expr)


def _assign_tiles(entries: DataFrame, block_size: int) -> DataFrame:
    """Assign entries that share a bucket to tiles. `side` is 0 for a block paired with itself, otherwise -1 or 1."""
    shared_buckets = aggregate(entries, ["bucket"], "count(*) AS size").where(
        "size > 1"
    )
    shared_entries = skew_join(
        entries,
        shared_buckets.selectExpr("bucket", f"ceil(size / {block_size}) AS blocks"),
        ["bucket"],
    )
    block_pairs = shared_entries.selectExpr(
        "*",
        "pmod(xxhash64(node), blocks) AS own",
        "explode(sequence(0, blocks - 1)) AS other",
    )
    tile_expr = "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile"
    return block_pairs.selectExpr(
        tile_expr, "int(sign(own - other)) AS side", "table_no", "node"
    )


def _map_tiles(
    seats: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str = "",
) -> DataFrame:
    def process_partition(batches: Batches) -> Batches:
        return map(batch_fn, arrays.rebatch_by_group(batches, "tile"))

    tiles = seats.repartition(
        get_partition_count(seats.sparkSession), "tile"
    ).sortWithinPartitions("tile", "node")
    return tiles.mapInArrow(process_partition, schema or seats.schema)


def _find_candidate_pairs(
    seats: pa.RecordBatch, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of rows in the same tile that are within Hamming distance `radius`, one diagonal at a time.

    `seats` holds the tile entries, one row per tile and node. Pairs that collided in an earlier table are skipped.
    """
    tiles, sides, table_indices = (
        seats[name].to_numpy() for name in ("tile", "side", "table_no")
    )
    codes = arrays.binary_to_matrix(seats["code"], np.uint32)
    row_indices, offset = np.arange(len(seats)), 0
    while len(row_indices):
        offset += 1
        row_indices = row_indices[row_indices + offset < len(seats)]
        row_indices = row_indices[tiles[row_indices] == tiles[row_indices + offset]]
        left = row_indices[sides[row_indices] + sides[row_indices + offset] == 0]
        diff_bits = codes[left] ^ codes[left + offset]
        is_first_collision = (diff_bits == 0).argmax(axis=1) == table_indices[left]
        left = left[is_first_collision][
            np.bitwise_count(diff_bits[is_first_collision]).sum(axis=1) <= radius
        ]
        if len(left):
            yield left, left + offset


def _filter_candidates(seats: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    is_candidate = np.zeros(len(seats), bool)
    for left, right in _find_candidate_pairs(seats, radius):
        is_candidate[left] = is_candidate[right] = True
    return seats.filter(is_candidate)


def _rerank(seats: pa.RecordBatch, radius: int, threshold: float) -> pa.RecordBatch:
    """Verify candidates by cosine similarity and return each linked node's link count and component root per tile."""
    nodes = seats["node"].to_numpy()
    copy_counts = seats["copies"].to_numpy()
    link_counts = np.zeros(len(seats), np.int64)
    roots = np.arange(len(seats))
    lengths = pc.list_value_length(seats["embedding"]).to_numpy()
    for length in np.unique(lengths):
        row_indices = np.flatnonzero(lengths == length)
        same_length_entries = seats.take(row_indices)
        vectors = _to_scaled_matrix(same_length_entries["embedding"], length)
        norms = np.linalg.norm(vectors, axis=1)
        for left, right in _find_candidate_pairs(same_length_entries, radius):
            is_match = (
                np.einsum("ij,ij->i", vectors[left], vectors[right])
                / (norms[left] * norms[right])
                >= threshold
            )
            left = row_indices[left[is_match]]
            right = row_indices[right[is_match]]
            link_counts[left] += copy_counts[right]
            link_counts[right] += copy_counts[left]
            if (roots[left] != roots[right]).any():
                roots = find_component_roots(len(seats), roots[left], roots[right])[
                    roots
                ]
    return pa.record_batch(
        {"node": nodes, "links": link_counts, "root": nodes[roots]}
    ).filter(link_counts > 0)
