"""Text similarity join using MinHash locality-sensitive hashing (LSH) with exact verification.

Based on Broder, "On the resemblance and containment of documents" (1997), with the prefix filter of
Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins in data cleaning" (2006).
Similarity is the Jaccard index of the texts' sets of code point trigrams.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from innledger.operators.grouping import aggregate, union_all
from innledger.operators.joins import salted_join, skew_join
from innledger.operators.unpacking import register_module_by_value
from innledger.scratch import materialize

register_module_by_value(__name__)

_TRIGRAMS_TEMPLATE = "array_distinct(regexp_extract_all({}, r'(?s)(?=(.{{3}})).', 1))"
_CODE_POINT_BITS = 21
_BITMAP_WORDS = 4


def compute_band_count(threshold: float, band_size: int, miss_rate: float) -> int:
    """Return the number of bands needed to keep the false negative rate at `threshold` below `miss_rate`."""
    return 1 if threshold >= 1 else ceil(log(miss_rate) / log(1 - threshold**band_size))


def choose_band_size(num_texts: int) -> int:
    """Scale the band size with the number of texts to limit random collisions per text.

    Unrelated texts match on a given hash about 10% of the time, so each additional hash per band
    offsets a tenfold increase in the number of texts.
    """
    return max(5, ceil(log(max(num_texts, 1), 10)) + 1)


def find_similar_texts(
    texts: DataFrame, threshold: float, miss_rate: float = 0.01, crowded_above: int = 64
) -> DataFrame:
    """Find the unique (`left_text`, `right_text`) pairs whose `similarity` is at least `threshold`.

    `texts` has a BIGINT `text_id` and a `text`, both unique, and is read several times. There are no false
    positives. The false negative rate is below `miss_rate` at the threshold and much lower for more similar
    pairs. Buckets are never truncated or dropped.
    """
    pairs = materialize(
        find_candidate_pairs(texts, threshold, miss_rate, crowded_above)
    )
    candidates = texts.join(
        pairs.selectExpr("explode(array(left_id, right_id)) AS text_id").distinct(),
        "text_id",
    )
    trigrams = materialize(
        candidates.selectExpr(
            "text_id", "text", f"{_TRIGRAMS_TEMPLATE.format('text')} AS trigrams"
        )
    )
    for side in ("left", "right"):
        pairs = skew_join(
            pairs,
            trigrams.toDF(f"{side}_id", f"{side}_text", f"{side}_set"),
            [f"{side}_id"],
        )
    return (
        # The generator blocks pushdown of the filter below, which would recompute the set intersection.
        pairs.selectExpr(
            "*", "explode(array(size(array_intersect(left_set, right_set)))) AS common"
        )
        .selectExpr(
            "left_text",
            "right_text",
            "common / (size(left_set) + size(right_set) - common) AS similarity",
        )
        .where(f"similarity >= {threshold}D")
    )


def find_candidate_pairs(
    texts: DataFrame, threshold: float, miss_rate: float = 0.01, crowded_above: int = 64
) -> DataFrame:
    """Return the (`left_id`, `right_id`) pairs for `find_similar_texts` to verify, directly from the join.

    Each bucket entry has its text's trigram count (`size`), an upper bound on the overlap (`room`), a
    `bitmap` of trigram hashes, and the buckets and trigrams preceding its own (`earlier`). The join uses
    these to prune pairs that cannot reach the threshold and to emit each remaining pair only at its
    first collision.
    """
    band_size = choose_band_size(texts.count())
    hash_bands = partial(
        _hash_band_buckets,
        bands=compute_band_count(threshold, band_size, miss_rate),
        band_size=band_size,
    )
    with_sizes = texts.where("length(text) >= 3").selectExpr(
        "text_id", "text", f"size({_TRIGRAMS_TEMPLATE.format('text')}) AS size"
    )
    signature_schema = (
        "text_id BIGINT, size INT, bitmap ARRAY<BIGINT>, buckets ARRAY<BIGINT>"
    )
    signatures = materialize(with_sizes.mapInArrow(hash_bands, signature_schema))
    entries = signatures.selectExpr("text_id", "posexplode(buckets) AS (band, bucket)")
    shared_buckets = aggregate(entries, ["bucket"], "count(*) AS members").where(
        "members > 1"
    )
    collisions = materialize(
        skew_join(entries, shared_buckets, ["bucket"])
        .join(signatures, "text_id")
        .selectExpr(
            "* EXCEPT (band, buckets)",
            "size AS room",
            "slice(buckets, 1, band) AS earlier",
        )
    )
    large_buckets = collisions.where(f"members > {crowded_above}")
    if not large_buckets.isEmpty():
        small_buckets = collisions.where(f"members <= {crowded_above}")
        collisions = materialize(
            union_all(
                [
                    small_buckets,
                    _split_by_rare_trigrams(large_buckets, texts, threshold),
                ]
            )
        )

    left, right = (
        collisions.selectExpr(
            "bucket",
            f"text_id AS {side}_id",
            f"struct(size, room, bitmap, earlier) AS {side}_entry",
        )
        for side in ("left", "right")
    )
    # Minimum overlap as a fraction of the pair's combined size, minus a rounding tolerance.
    min_overlap = f"{threshold / (1 + threshold) - 1e-9}D"
    # The Hamming distance between two bitmaps is a lower bound on the number of differing trigrams.
    bit_diffs = (
        f"bit_count(left_entry.bitmap[{i}] ^ right_entry.bitmap[{i}])"
        for i in range(_BITMAP_WORDS)
    )
    # The left text is the smaller one, so a larger fraction of its trigrams must overlap.
    pairs = salted_join(
        left.where(f"left_entry.room >= 2 * {min_overlap} * left_entry.size"),
        right,
        ["bucket"],
        200,
    )
    return pairs.where(
        f"""(left_entry.size < right_entry.size OR left_entry.size = right_entry.size AND left_id < right_id)
        AND least(left_entry.room, right_entry.room) >= {min_overlap} * (left_entry.size + right_entry.size)
        AND {" + ".join(bit_diffs)} <= (1 - 2 * {min_overlap}) * (left_entry.size + right_entry.size)
        AND NOT arrays_overlap(left_entry.earlier, right_entry.earlier)"""
    ).select("left_id", "right_id")


def _split_by_rare_trigrams(
    large_buckets: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    """Use prefix filtering to split buckets inflated by shared boilerplate, without losing any similar pair.

    At most a fraction 1 - `threshold` of a text's trigrams is missing from a similar text. With trigrams
    sorted by ascending frequency, their prefixes covering that fraction plus one trigram must overlap.
    """
    bucket_texts = texts.join(large_buckets.select("text_id"), "text_id", "left_semi")
    trigrams = materialize(
        bucket_texts.selectExpr(
            "text_id", f"explode({_TRIGRAMS_TEMPLATE.format('text')}) AS trigram"
        )
    )
    with_counts = skew_join(
        trigrams, aggregate(trigrams, ["trigram"], "count(*) AS holders"), ["trigram"]
    )
    sorted_hashes_expr = "sort_array(collect_list(struct(holders, xxhash64(trigram) AS code))).code AS codes"
    prefixes = aggregate(with_counts, ["text_id"], sorted_hashes_expr).selectExpr(
        "text_id",
        f"filter(codes, (code, rarer) -> (size(codes) - rarer) / size(codes) >= {threshold}D) AS codes",
    )
    return (
        large_buckets.join(prefixes, "text_id")
        .selectExpr("*", "posexplode(codes) AS (rarer, code)")
        .selectExpr(
            "text_id",
            "xxhash64(bucket, code) AS bucket",
            "size",
            "bitmap",
            "size - rarer AS room",
            "slice(codes, 1, rarer) || earlier AS earlier",
        )
    )


def _hash_band_buckets(
    batches: Iterator[pa.RecordBatch], bands: int, band_size: int
) -> Iterator[pa.RecordBatch]:
    """Hash each text into one bucket per band, processing a batch's trigrams as a single flat array."""
    multipliers = (
        _splitmix64_finalize(
            np.arange(1, bands * band_size + 1, dtype=np.uint64)
        ).reshape(bands, band_size)
        | 1
    )
    for batch in filter(len, batches):
        texts = batch["text"].to_pylist()
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        trigrams = (
            code_points[:-2] << 2 * _CODE_POINT_BITS
            | code_points[1:-1] << _CODE_POINT_BITS
            | code_points[2:]
        )
        boundaries = np.cumsum([len(text) for text in texts[:-1]], dtype=np.int64)
        trigrams = _splitmix64_finalize(
            np.delete(trigrams, np.concatenate([boundaries - 2, boundaries - 1]))
        )
        offsets = np.concatenate([[0], boundaries]) - 2 * np.arange(len(texts))

        buckets = np.zeros((bands, len(texts)), np.uint64)
        for band, band_multipliers in enumerate(multipliers):
            for multiplier in band_multipliers:
                buckets[band] = _splitmix64_finalize(
                    buckets[band] ^ np.minimum.reduceat(trigrams * multiplier, offsets)
                )
        word_indices, bit_masks = trigrams % _BITMAP_WORDS, np.uint64(1) << (
            trigrams >> 58
        )
        bitmap = [
            np.bitwise_or.reduceat(bit_masks * (word_indices == i), offsets)
            for i in range(_BITMAP_WORDS)
        ]
        signature = {
            "bitmap": _columns_as_lists(np.array(bitmap)),
            "buckets": _columns_as_lists(buckets),
        }
        yield pa.record_batch(
            {"text_id": batch["text_id"], "size": batch["size"]} | signature
        )


def _columns_as_lists(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(matrix.shape[1] + 1, dtype=np.int32) * len(matrix)
    return pa.ListArray.from_arrays(offsets, matrix.T.ravel().view(np.int64))


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
