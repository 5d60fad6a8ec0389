"""Detect benchmark contamination in documents using spaced seeds, which tolerate word substitutions.

A mask selects which positions of a short token sequence are hashed. The masks are chosen so that
every overlap within the tolerance contains a seed unaffected by substitutions. Document seeds are
joined to benchmark seeds, and each hit is verified by comparing the surrounding tokens. A fixed-size
bitmap filters out nearly all seeds before the shuffle; the benchmark itself can be any size.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innledger.llm import arrays, documents
from innledger.llm.parcels import Batches
from innledger.llm.words import ROLLING_HASH_BASE, hash_values, split_words
from innledger.operators.grouping import aggregate
from innledger.operators.joins import skew_join
from innledger.scratch import materialize_to_parquet, materialize_and_free_shuffle

log = logging.getLogger(__name__)

_FILTER_BITS = 26
_SEED_BATCH_SIZE = 2**15
_VALID_TEXT = "CAST(make_valid_utf8(CAST(text AS STRING)) AS BINARY)"


@dataclass(frozen=True)
class OverlapConfig:
    """An overlap is `window` consecutive tokens of a benchmark item with up to `substitutions` of them changed.

    A shorter item must match in full, at the same substitution rate, rounded down. A one-word item
    therefore flags every text containing that word; raise `min_tokens` to exclude such items. In
    `masks`, 1 marks a hashed position. Masks that could miss an overlap raise a ValueError.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("101110111", "1110010111", "1101111001")
    min_tokens: int = 1

    def __post_init__(self):
        seed_positions = [
            {shift + i for i, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(substituted) for seed in seed_positions):
                raise ValueError(f"no mask survives substitutions at {substituted}")
        if not 1 <= self.min_tokens <= self.window:
            raise ValueError("min_tokens must lie between 1 and window")

    def allowance(self, length: int | np.ndarray) -> int | np.ndarray:
        """Return the maximum number of substitutions for an item shorter than the window."""
        return length * self.substitutions // self.window

    def short_masks(self, length: int) -> Iterator[str]:
        """Yield full-length masks for a short item, so that at least one matches under any allowed substitutions."""
        period = min(self.allowance(length) + 2, length)
        for ignored in combinations(range(period), self.allowance(length)):
            yield "".join("0" if i % period in ignored else "1" for i in range(length))


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    filter_bits: int = _FILTER_BITS,
) -> DataFrame:
    """Return one row per contaminated document: its key, `item_ids` and `n_overlap_tokens`.

    Tokens are lowercased words stripped of everything except letters, marks and digits; empty tokens are
    dropped. Every overlapping item is listed, including items with identical text. The broadcast
    bitmap has 2 ** `filter_bits` bits; an undersized bitmap only increases the shuffle size.
    The number of items skipped for having too few tokens is logged as a warning.
    """
    matches, group_items = _find_overlapping_groups(
        docs, benchmark, overlap, filter_bits
    )
    matched_items = skew_join(
        matches.selectExpr("* EXCEPT (groups)", "explode(groups) AS item_group"),
        group_items,
        ["item_group"],
    )
    item_ids_expr = (
        "sort_array(array_distinct(flatten(collect_list(item_ids)))) AS item_ids"
    )
    return materialize_and_free_shuffle(
        aggregate(
            matched_items,
            documents.KEY_COLUMNS,
            item_ids_expr,
            "max(n_overlap_tokens) AS n_overlap_tokens",
        )
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add `contaminated`, `item_ids` and `n_overlap_tokens` to every row, replacing columns with these names.

    Null and empty texts never match, on either side, and duplicate rows get the same result. An item with
    a null item_id still flags documents but is omitted from `item_ids`. An empty benchmark flags nothing.
    """
    return documents.with_findings(
        docs,
        find_overlaps(docs, benchmark, overlap),
        lambda finding: {
            "contaminated": finding.isNotNull(),
            "item_ids": F.coalesce(finding["item_ids"], F.array()),
            "n_overlap_tokens": F.coalesce(finding["n_overlap_tokens"], F.lit(0)),
        },
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag, leaving the rest unchanged."""
    matches, _ = _find_overlapping_groups(docs, benchmark, overlap, _FILTER_BITS)
    return documents.exclude_documents(docs, matches)


def _find_overlapping_groups(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig, filter_bits: int
) -> tuple[DataFrame, DataFrame]:
    """Return the contaminated documents with their matching `groups`, and an `item_group` to `item_ids` lookup.

    Items with the same seed and surrounding tokens are grouped, so each hit is verified once per group.
    """
    items = benchmark.selectExpr(
        "CAST(item_id AS BIGINT) AS item_id", f"coalesce({_VALID_TEXT}, X'') AS text"
    )
    seed_schema = "place INT, seed BIGINT, around BINARY"
    generate_seeds = partial(
        _generate_seeds, overlap=overlap, short_masks=_build_short_masks(items, overlap)
    )
    item_seeds = items.mapInArrow(generate_seeds, f"item_id BIGINT, {seed_schema}")
    groups = aggregate(
        item_seeds,
        ["seed", "around AS item_around"],
        "sort_array(collect_set(item_id)) AS item_ids",
    )
    groups = materialize_to_parquet(
        groups.selectExpr("*", "xxhash64(item_ids) AS item_group")
    )
    item_seeds = groups.drop("item_ids")
    group_items = groups.select("item_group", "item_ids").distinct()
    bitmap = docs.sparkSession.sparkContext.broadcast(
        _build_seed_bitmap(item_seeds, filter_bits)
    )

    texts = documents.keyed(docs).withColumn("text", F.expr(_VALID_TEXT))
    doc_seeds = texts.mapInArrow(
        partial(generate_seeds, bitmap=bitmap), f"id BIGINT, variant INT, {seed_schema}"
    )
    spans = skew_join(doc_seeds, item_seeds, ["seed"]).mapInArrow(
        partial(_verify_matches, overlap=overlap),
        "id BIGINT, variant INT, item_group BIGINT, begin INT, end INT",
    )
    overlap_tokens_expr = """aggregate(
        sort_array(collect_set(struct(begin, end))),
        struct(0L AS tokens, 0 AS reached),
        (so_far, span) -> struct(
            so_far.tokens + greatest(span.end - greatest(span.begin, so_far.reached), 0) AS tokens,
            greatest(so_far.reached, span.end) AS reached)).tokens AS n_overlap_tokens"""
    return (
        materialize_and_free_shuffle(
            aggregate(
                spans,
                documents.KEY_COLUMNS,
                "collect_set(item_group) AS groups",
                overlap_tokens_expr,
            )
        ),
        group_items,
    )


def _build_short_masks(items: DataFrame, overlap: OverlapConfig) -> tuple[str, ...]:
    """Return masks for each item length shorter than the window, and warn about items below `min_tokens`."""

    def count_tokens(batches: Batches) -> Batches:
        for chunk in arrays.chunk_text_batches(batches):
            yield pa.record_batch({"tokens": np.diff(_hash_tokens(chunk["text"])[1])})

    short_items = items.mapInArrow(count_tokens, "tokens BIGINT").where(
        f"tokens < {overlap.window}"
    )
    length_counts = sorted(aggregate(short_items, ["tokens"], "count(*)").collect())
    if num_skipped := sum(
        count for length, count in length_counts if length < overlap.min_tokens
    ):
        log.warning(
            "%d benchmark items have fewer than %d tokens and are not searched",
            num_skipped,
            overlap.min_tokens,
        )
    return tuple(
        mask
        for length, _ in length_counts
        if length >= overlap.min_tokens
        for mask in overlap.short_masks(length)
    )


def _build_seed_bitmap(item_seeds: DataFrame, filter_bits: int) -> np.ndarray:
    """Build a bitmap indexed by each seed's leading bits, aggregating in Spark to collect one row per 64-bit word."""
    slots = item_seeds.selectExpr(
        f"shiftrightunsigned(seed, {64 - filter_bits}) AS slot"
    )
    words = aggregate(
        slots, ["slot DIV 64 AS at"], "bit_or(shiftleft(1L, int(slot % 64))) AS word"
    ).toArrow()
    bitmap = np.zeros(2**filter_bits // 64, np.uint64)
    bitmap[words["at"].to_numpy()] = words["word"].to_numpy().astype(np.uint64)
    return bitmap


def _probe_bitmap(seeds: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    slots = seeds >> (65 - (64 * len(bitmap)).bit_length())
    return np.flatnonzero((bitmap[(slots >> 6).view(np.int64)] >> (slots & 63)) & 1)


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a nonzero hash for every token, and the offsets of the text boundaries."""
    words = split_words(texts)
    vocabulary, codes = words.coded()
    tokens = pc.replace_substring_regex(
        pc.utf8_lower(vocabulary.view(pa.string())), r"[^\pL\pM\pN]+", ""
    )
    is_nonempty = (arrays.byte_lengths(tokens) > 0)[codes]
    return (hash_values(tokens.view(pa.binary())) | 1)[
        codes[is_nonempty]
    ], arrays.sizes_to_offsets(is_nonempty)[words.offsets]


def _masked_hashes(
    tokens: np.ndarray, masks: tuple[str, ...]
) -> Iterator[tuple[int, np.ndarray]]:
    for mask_idx, mask in enumerate(masks):
        seeds = np.full(max(len(tokens) - len(mask) + 1, 0), mask_idx, np.uint64)
        for offset in (i for i, bit in enumerate(mask) if bit == "1"):
            seeds += tokens[offset : offset + len(seeds)]
            seeds *= ROLLING_HASH_BASE
        yield len(mask), seeds


def _generate_seeds(
    batches: Batches,
    overlap: OverlapConfig,
    short_masks: tuple[str, ...],
    bitmap: Broadcast | None = None,
) -> Batches:
    """Yield each seed with the tokens of all windows that can contain it, zero-padded at text boundaries."""
    context_offsets = np.arange(
        min(map(len, overlap.masks)) - overlap.window, overlap.window
    )
    for chunk in arrays.chunk_text_batches(batches):
        tokens, offsets = _hash_tokens(chunk["text"])
        keys = chunk.drop_columns(["text"])
        starts, lengths = offsets[:-1], np.diff(offsets)
        for mask_idx, (mask_len, seeds) in enumerate(
            _masked_hashes(tokens, (*overlap.masks, *short_masks))
        ):
            if bitmap is not None:
                candidates = _probe_bitmap(seeds, bitmap.value)
            elif mask_idx < len(overlap.masks):
                candidates = arrays.concat_ranges(
                    starts,
                    np.maximum(lengths - mask_len + 1, 0) * (lengths >= overlap.window),
                )
            else:
                candidates = starts[lengths == mask_len]
            for batch_start in range(0, len(candidates), _SEED_BATCH_SIZE):
                positions = candidates[batch_start : batch_start + _SEED_BATCH_SIZE]
                row_indices = np.searchsorted(offsets, positions, "right") - 1
                seed_in_bounds = positions + mask_len <= offsets[row_indices + 1]
                positions = positions[seed_in_bounds]
                row_indices = row_indices[seed_in_bounds]
                context_positions = positions[:, None] + context_offsets
                in_text = (context_positions >= offsets[row_indices, None]) & (
                    context_positions < offsets[row_indices + 1, None]
                )
                context = arrays.matrix_to_binary(
                    tokens.take(context_positions, mode="clip").astype(np.uint32)
                    * in_text
                )
                seed_columns = [
                    (positions - offsets[row_indices]).astype(np.int32),
                    seeds[positions].view(np.int64),
                    context,
                ]
                column_names = [*keys.column_names, "place", "seed", "around"]
                yield pa.record_batch(
                    [*keys.take(row_indices).columns, *seed_columns], column_names
                )


def _verify_matches(batches: Batches, overlap: OverlapConfig) -> Batches:
    """Verify each seed hit and yield the token spans of matching windows and fully matched short items."""
    window = overlap.window
    left_context_len = overlap.window - min(map(len, overlap.masks))

    def count_per_window(flags: np.ndarray) -> np.ndarray:
        return np.lib.stride_tricks.sliding_window_view(flags, window, axis=1).sum(
            axis=2
        )

    for hits in filter(len, batches):
        doc_tokens, item_tokens = (
            arrays.binary_to_matrix(hits[name], np.uint32)
            for name in ("around", "item_around")
        )
        in_item = item_tokens != 0
        token_matches = in_item & (doc_tokens == item_tokens)
        window_matches = (count_per_window(in_item & (doc_tokens != 0)) == window) & (
            count_per_window(token_matches) >= window - overlap.substitutions
        )
        # If a seed's context has fewer tokens than the window, it contains the entire item.
        num_item_tokens = in_item.sum(axis=1)
        is_short_match = (num_item_tokens < window) & (
            (in_item & (doc_tokens != 0)).sum(axis=1) == num_item_tokens
        )
        is_short_match &= token_matches.sum(
            axis=1
        ) >= num_item_tokens - overlap.allowance(num_item_tokens)
        begins = np.where(
            is_short_match, in_item.argmax(axis=1), window_matches.argmax(axis=1)
        )
        ends = np.where(
            is_short_match,
            begins + num_item_tokens,
            left_context_len - window_matches[:, ::-1].argmax(axis=1) + window,
        )
        context_starts = hits["place"].to_numpy() - left_context_len
        spans = {
            "begin": (context_starts + begins).astype(np.int32),
            "end": (context_starts + ends).astype(np.int32),
        }
        keys = {name: hits[name] for name in (*documents.KEY_COLUMNS, "item_group")}
        yield pa.record_batch(keys | spans).filter(
            is_short_match | window_matches.any(axis=1)
        )
