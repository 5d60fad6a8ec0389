"""Near-duplicate document detection using tensored MinHash banding.

1. Documents with identical shingle sets are collapsed into one node, however many there are.
2. Nodes that share an LSH key are candidates. Each connected component of candidates is a neighbourhood,
   computed from one edge per node and key without enumerating the pairs in a bucket.
3. A neighbourhood's texts are shuffled to tiles of bounded size, where candidates are verified against
   their full shingle sets. Nearly every neighbourhood fits in one tile. Larger ones are split into blocks,
   each compared with the next, which connects a near-duplicate group of any size at linear cost.
4. If nodes that share a key are still in different components, their blocks are compared too. A candidate
   pair is therefore skipped only if its two nodes are already connected.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innledger.llm import arrays, documents
from innledger.llm.banding import TensoredBands, build_shingle_sets, find_spanning_edges
from innledger.llm.parcels import Batches, bucketed
from innledger.operators.components import connected_components
from innledger.operators.grouping import aggregate
from innledger.operators.joins import skew_join
from innledger.parallelism import get_partition_count
from innledger.scratch import materialize_to_parquet, materialize_and_free_shuffle

_KEYS_PER_BUCKET = 2**19
# Per-node overhead added to the shingle count, which bounds the number of very short texts in a block.
_NODE_WEIGHT = 100


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for linking documents whose word shingle sets have a Jaccard similarity of at least `threshold`.

    Pairs below the threshold are never linked. A pair exactly at the threshold is missed with probability
    `miss_rate`, and more similar pairs far less often. A tile holds up to two blocks of about
    `block_shingles` shingles, which bounds task memory without affecting the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 5e-5
    block_shingles: int = 2**20

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "shingle_words must be positive, and threshold and miss_rate shares above 0"
            )

    @property
    def bands(self) -> TensoredBands:
        """The banding scheme that achieves `miss_rate` at `threshold`."""
        return TensoredBands.reaching(self.threshold, self.miss_rate)


def find_near_duplicate_groups(
    docs_df: DataFrame, rule: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row; other columns are ignored.

    `component_id` is the smallest doc_id in the row's connected component, and `kept` is true if it is the row's own.
    Null texts and texts without words are never linked. Duplicate rows get the same result. A null
    doc_id sorts last, so `component_id` is null only if no row in the component has a doc_id.
    """
    return _with_representatives(docs_df, rule).selectExpr(
        "doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "id = leader.id AS kept",
    )


def drop_near_duplicates(
    docs_df: DataFrame, rule: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest doc_id, with all its columns.

    Ties, including duplicate rows, are broken by a hash of the row. Texts without words are
    deduplicated only on doc_id and text.
    """
    duplicates_df = _with_representatives(docs_df, rule).where(
        "id <> leader.id OR variant <> leader.variant"
    )
    duplicates_df = materialize_to_parquet(
        duplicates_df.select(*documents.KEY_COLUMNS).distinct()
    )
    row_number_col = documents.temp_column_name()
    key_window = Window.partitionBy(
        F.expr(documents.ID_EXPR), F.expr(documents.VARIANT_EXPR)
    )
    ranked_df = docs_df.withColumn(
        row_number_col,
        F.row_number().over(
            key_window.orderBy(F.xxhash64(F.struct("*").cast("string")))
        ),
    )
    return documents.exclude_documents(
        ranked_df.where(f"{row_number_col} = 1").drop(row_number_col), duplicates_df
    )


def _with_representatives(docs_df: DataFrame, rule: MinHashConfig) -> DataFrame:
    """Return each row's signature with its group representative in `leader`, a struct of `id`, `variant` and `doc_id`."""
    texts_df = documents.keyed(docs_df, "CAST(doc_id AS BIGINT) AS doc_id")
    schema = "id BIGINT, variant INT, doc_id BIGINT, n_shingles BIGINT, digest BINARY, halves BINARY"
    signatures_df = materialize_to_parquet(
        texts_df.mapInArrow(partial(_compute_signatures, rule=rule), schema)
    )
    first_row_expr = "min(struct(id, variant, doc_id, n_shingles, halves)) AS first"
    nodes_df = aggregate(
        signatures_df.where("n_shingles > 0"), ["digest"], first_row_expr
    )
    nodes_df = materialize_to_parquet(
        nodes_df.selectExpr(
            "monotonically_increasing_id() AS node", "digest", "first.*"
        )
    )

    components_df = nodes_df.join(
        _find_components(nodes_df, texts_df.drop("doc_id"), rule), "node", "left"
    ).selectExpr(
        "digest",
        "coalesce(component, node) AS component",
        "struct(id, variant, doc_id) AS own",
    )
    representatives_df = skew_join(
        components_df,
        aggregate(components_df, ["component"], "min(own) AS leader"),
        ["component"],
    )
    return skew_join(
        signatures_df.drop("halves"),
        representatives_df.select("digest", "leader"),
        ["digest"],
        "left",
    ).withColumn("leader", F.expr("coalesce(leader, struct(id, variant, doc_id))"))


def _compute_signatures(batches: Batches, rule: MinHashConfig) -> Batches:
    for chunk in arrays.chunk_text_batches(batches):
        shingle_sets = build_shingle_sets(chunk["text"], rule.shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        halves = arrays.matrix_to_binary(
            rule.bands.halves([shingles for shingles in shingle_sets if len(shingles)])
        )
        signature = {
            "n_shingles": sizes,
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            "halves": halves.take(pa.array(np.cumsum(sizes > 0) - 1, mask=sizes == 0)),
        }
        yield pa.record_batch(
            {name: chunk[name] for name in (*documents.KEY_COLUMNS, "doc_id")}
            | signature
        )


def _find_components(
    nodes_df: DataFrame, texts_df: DataFrame, rule: MinHashConfig
) -> DataFrame:
    """Return `node` and `component` for nodes with at least one verified edge."""
    neighbourhoods_df = connected_components(
        _find_candidate_edges(nodes_df, rule.bands)
    ).withColumnRenamed("component", "hood")
    candidates_df = nodes_df.join(neighbourhoods_df, "node").join(
        texts_df.dropDuplicates(documents.KEY_COLUMNS), documents.KEY_COLUMNS
    )
    weight_expr = f"n_shingles + {_NODE_WEIGHT} AS weight"
    candidates_df = materialize_and_free_shuffle(
        candidates_df.selectExpr("node", "hood", weight_expr, "halves", "text")
    )

    blocks_df = _assign_blocks(
        candidates_df.select("node", "hood", "weight"), "hood", rule
    )
    tiles_expr = (
        "sequence(greatest(block - 1, 0), least(block, greatest(blocks - 2, 0)))"
    )
    assignments_df = blocks_df.selectExpr(
        "node", "hood", f"explode({tiles_expr}) AS place"
    )
    edges_df = _verify_candidates(
        assignments_df.selectExpr("node", "xxhash64(hood, place) AS tile"),
        candidates_df,
        rule,
    )
    components_df = connected_components(edges_df)

    multi_tile_df = blocks_df.where("blocks > 2").select("node", "hood", "weight")
    if multi_tile_df.isEmpty():
        return components_df
    multi_tile_df = multi_tile_df.join(components_df, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    return connected_components(
        edges_df.union(
            _verify_candidates(
                _assign_unresolved_to_tiles(multi_tile_df, candidates_df, rule),
                candidates_df,
                rule,
            )
        )
    )


def _find_candidate_edges(nodes_df: DataFrame, bands: TensoredBands) -> DataFrame:
    """Return edges that connect the nodes sharing each LSH key."""
    n_buckets = max(
        ceil(nodes_df.count() * bands.tables / _KEYS_PER_BUCKET),
        get_partition_count(nodes_df.sparkSession),
    )

    def emit_keys(batches: Batches) -> Batches:
        """Emit one node per LSH key in each chunk, and link the other nodes to it through per-node synthetic keys."""
        chunk_size = ceil(_KEYS_PER_BUCKET / bands.tables)
        for chunk in (
            batch.slice(offset, chunk_size)
            for batch in batches
            for offset in range(0, len(batch), chunk_size)
        ):
            keys = bands.keys(
                arrays.binary_to_matrix(chunk["halves"], np.uint32)
            ).ravel()
            node_ids = np.repeat(chunk["node"].to_numpy(), bands.tables)
            is_root, leaves, roots = _build_star_edges(keys, node_ids)
            synthetic_keys = arrays.splitmix64(leaves.astype(np.uint64) + 1).view(
                np.int64
            )
            keys = np.hstack([keys[is_root], synthetic_keys, synthetic_keys])
            node_ids = np.hstack([node_ids[is_root], leaves, roots])
            yield pa.record_batch(
                {
                    "bucket": (keys % n_buckets).astype(np.int32),
                    "key": keys,
                    "node": node_ids,
                }
            )

    def emit_edges(_: int, batches: Batches) -> Batches:
        records = pa.concat_batches(list(batches))
        _, leaves, roots = _build_star_edges(
            records["key"].to_numpy(), records["node"].to_numpy()
        )
        yield pa.record_batch({"a": roots, "b": leaves})

    return materialize_and_free_shuffle(
        bucketed(
            nodes_df.select("node", "halves"),
            emit_keys,
            emit_edges,
            n_buckets,
            "a BIGINT, b BIGINT",
        )
    )


def _build_star_edges(
    keys: np.ndarray, node_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a mask marking each key's root (its smallest node ID), and the distinct leaf-root edges as two arrays."""
    min_ids = arrays.min_by_group(pd.factorize(keys)[0], node_ids)
    is_root = node_ids == min_ids
    edges = pd.DataFrame(
        {"follower": node_ids[~is_root], "leader": min_ids[~is_root]}
    ).drop_duplicates()
    return is_root, edges["follower"].to_numpy(), edges["leader"].to_numpy()


def _assign_blocks(
    nodes_df: DataFrame, group_col: str, rule: MinHashConfig
) -> DataFrame:
    """Hash-partition the nodes of each group into `blocks` blocks of bounded weight."""
    block_counts_df = aggregate(
        nodes_df,
        [group_col],
        f"least(ceil(sum(weight) / {rule.block_shingles}), count(*)) AS blocks",
    )
    return skew_join(nodes_df, block_counts_df, [group_col]).withColumn(
        "block", F.expr("pmod(xxhash64(node), blocks)")
    )


def _assign_unresolved_to_tiles(
    nodes_df: DataFrame, candidates_df: DataFrame, rule: MinHashConfig
) -> DataFrame:
    """Assign each node to a tile with every block that may contain a candidate it is not yet connected to.

    Each large component gets its own `team` ID, as its blocks need no comparison with each other. All small
    components in a neighbourhood share one negative `team` ID, and their blocks are compared with each other.
    """
    size_flags_df = aggregate(
        nodes_df, ["component"], f"2 * sum(weight) > {rule.block_shingles} AS large"
    )
    groups_df = skew_join(nodes_df, size_flags_df, ["component"]).withColumn(
        "team", F.expr("if(large, component, -1 - hood)")
    )
    blocks_df = _assign_blocks(materialize_to_parquet(groups_df), "team", rule).join(
        candidates_df.select("node", "halves"), "node"
    )
    blocks_df = materialize_to_parquet(
        blocks_df.selectExpr(
            "node", "component", "team", "xxhash64(team, block) AS block", "halves"
        )
    )

    def compute_lsh_keys(halves: pa.Array) -> pa.Array:
        keys = rule.bands.keys(arrays.binary_to_matrix(halves, np.uint32))
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1], keys.ravel()
        )

    node_keys_df = blocks_df.withColumn(
        "key", F.explode(F.arrow_udf(compute_lsh_keys, "ARRAY<BIGINT>")("halves"))
    ).drop("halves")
    component_range_exprs = ("min(component) AS low", "max(component) AS high")
    key_blocks_df = materialize_to_parquet(
        aggregate(node_keys_df, ["key", "team", "block"], *component_range_exprs)
    )
    unresolved_keys_df = aggregate(
        key_blocks_df, ["key"], "min(low) < max(high) AS open"
    ).where("open")
    key_blocks_df = skew_join(key_blocks_df, unresolved_keys_df, ["key"], "left_semi")
    other_blocks_df = key_blocks_df.selectExpr(
        "key", "team AS rival_team", "block AS rival"
    )
    comparisons_df = skew_join(
        key_blocks_df.select("key", "team").distinct(), other_blocks_df, ["key"]
    ).where("team <> rival_team OR team < 0")
    assignments_df = skew_join(node_keys_df, comparisons_df, ["key", "team"])
    return assignments_df.selectExpr(
        "node", "xxhash64(least(block, rival), greatest(block, rival)) AS tile"
    ).distinct()


def _verify_candidates(
    assignments_df: DataFrame, candidates_df: DataFrame, rule: MinHashConfig
) -> DataFrame:
    """Return spanning edges (`a`, `b`) for the candidate pairs in each tile that meet the Jaccard threshold."""
    threshold = Fraction(rule.threshold).limit_denominator(10**6)

    def verify_tiles(batches: Batches) -> Batches:
        for batch in arrays.rebatch_by_group(
            arrays.chunk_text_batches(batches), "tile"
        ):
            text_chunks = arrays.chunk_text_arrays([batch["text"]])
            shingle_sets = [
                shingles
                for texts in text_chunks
                for shingles in build_shingle_sets(texts, rule.shingle_words)
            ]
            halves = arrays.binary_to_matrix(batch["halves"], np.uint32)
            edges = []
            for start, end in pairwise(
                [*arrays.find_run_starts(batch["tile"].to_numpy()), len(batch)]
            ):
                tile_edges = find_spanning_edges(
                    shingle_sets[start:end], halves[start:end], rule.bands, threshold
                )
                edges += [(start + i, start + j) for i, j in tile_edges]
            endpoints = batch["node"].to_numpy()[
                np.array(edges, np.int64).reshape(-1, 2)
            ]
            yield pa.record_batch({"a": endpoints[:, 0], "b": endpoints[:, 1]})

    joined_df = assignments_df.join(
        candidates_df.select("node", "halves", "text"), "node"
    )
    tiles_df = joined_df.repartition(
        get_partition_count(assignments_df.sparkSession), "tile"
    ).sortWithinPartitions("tile", "node")
    return materialize_and_free_shuffle(
        tiles_df.mapInArrow(verify_tiles, "a BIGINT, b BIGINT")
    )
