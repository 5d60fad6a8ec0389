"""Byte-level substring deduplication using a range-partitioned, sparse suffix array.

A window is `length` consecutive bytes of a document. Its anchor is the start of its 16-byte substring
with the minimum hash, so identical windows have their anchors at the same offset. Only suffixes that
start at anchors are sorted (about one in 43 for 100-byte windows), without missing any duplicates.

1. Splitters (range boundaries) are chosen from a sample of the suffixes.
2. Suffixes are range-partitioned by their leading bytes, along with the preceding bytes that their
   windows need. A tie-breaker appended to the key spreads a hot suffix over several ranges.
3. Each bucket sorts its suffixes and, separately, their reversed preceding bytes with multikey quicksort.
   Windows match if their anchors share a run in both orders, so hash collisions cannot cause false matches.
4. A window can have duplicates in another bucket only if its bytes from the anchor onwards are a prefix
   of a splitter. The earliest occurrences of these windows in each bucket are compared across buckets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innledger.llm import arrays, documents
from innledger.llm.parcels import Batches, bucketed
from innledger.llm.string_sort import SortedStrings, common_prefix_lengths
from innledger.llm.words import ROLLING_HASH_BASE
from innledger.operators.grouping import aggregate
from innledger.operators.joins import skew_join
from innledger.parallelism import get_partition_count
from innledger.scratch import materialize_to_parquet, materialize_and_free_shuffle

ANCHOR_BYTES = 16
_SAMPLES_PER_BUCKET = 64
_SCAN_BYTES = 2**16
_SUFFIX_BATCH_SIZE = 2**17
_FINDINGS_SCHEMA = "id BIGINT, variant INT, begin INT, end INT, boundary_window BINARY"


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 100,
    bucket_suffixes: int = 2**17,
    max_buckets: int = 2**20,
) -> DataFrame:
    """Remove every substring of `length` bytes that also starts at an earlier position in the input.

    Earlier means a smaller doc_id, or the same doc_id and a smaller offset. Every row is returned,
    with `kept` (the remaining UTF-8 bytes; a removal may split a character) and `removed_spans`
    (maximal byte ranges, end exclusive). Existing columns with these names are replaced.

    Null text is treated as empty and a null doc_id sorts last. Identical rows are not deduplicated
    against each other. A bucket holds about `bucket_suffixes` suffixes and needs 1.5 KB of memory per
    suffix. `max_buckets` caps the number of broadcast splitters; past that limit, buckets grow larger.
    Neither setting affects the result.
    """
    if not ANCHOR_BYTES <= length < 2**15:
        raise ValueError(f"length must be at least {ANCHOR_BYTES} and below {2**15}")
    texts = documents.keyed(docs)
    splitters = _compute_range_bounds(texts, length, bucket_suffixes, max_buckets)
    shared_kwargs = {
        "length": length,
        "splitters": docs.sparkSession.sparkContext.broadcast(splitters),
    }
    findings = materialize_and_free_shuffle(
        bucketed(
            texts,
            partial(_partition_suffixes, **shared_kwargs),
            partial(_find_duplicate_spans, **shared_kwargs),
            len(splitters) + 1,
            _FINDINGS_SCHEMA,
        )
    )
    duplicate_spans = findings.where("boundary_window IS NULL").unionByName(
        _find_cross_bucket_duplicates(findings)
    )
    remove_spans_udf = F.arrow_udf(
        _remove_spans, f"kept BINARY, removed_spans {documents.SPANS_TYPE}"
    )
    return documents.with_findings(
        docs,
        documents.collect_spans_by_document(duplicate_spans),
        lambda doc_findings: documents.fields(
            remove_spans_udf(F.expr(documents.TEXT_BYTES_EXPR), doc_findings["spans"]),
            "kept",
            "removed_spans",
        ),
    )


@dataclass(frozen=True)
class _Suffixes:
    """Suffixes of `data` at `anchors`, whose windows start between `near` and `far` bytes before the anchor."""

    data: np.ndarray
    anchors: np.ndarray
    far: np.ndarray
    near: np.ndarray
    length: int

    def __getitem__(self, rows) -> "_Suffixes":
        return _Suffixes(
            self.data, self.anchors[rows], self.far[rows], self.near[rows], self.length
        )

    def leading(self) -> np.ndarray:
        """Return the bytes from each anchor to the end of its last window."""
        return _padded_rows(
            self.data, self.anchors, self.length - self.near, self.length
        )

    def preceding(self) -> np.ndarray:
        """Return the bytes between the start of each anchor's first window and the anchor, reversed."""
        return _padded_rows(
            self.data[::-1], len(self.data) - self.anchors, self.far, self.length
        )

    def contexts(self) -> pa.Array:
        """Return the bytes that each anchor's windows cover."""
        data = self.data.tobytes()
        bounds = zip(
            (self.anchors - self.far).tolist(),
            (self.anchors - self.near + self.length).tolist(),
            strict=True,
        )
        return pa.array([data[begin:end] for begin, end in bounds], pa.binary())


def _padded_width(length: int) -> int:
    return 8 * ceil(length / 8)


def _padded_rows(
    data: np.ndarray, begins: np.ndarray, sizes: np.ndarray, length: int
) -> np.ndarray:
    width = _padded_width(length)
    rows = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[begins]
    rows *= np.arange(width, dtype=np.int16) < sizes.astype(np.int16)[:, None]
    return rows


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> Iterator[np.ndarray]:
    """Yield three-row arrays with the anchor, first start and last start of each run of windows sharing an anchor."""
    n_windows = np.maximum(np.diff(offsets) - length + 1, 0)
    is_start = np.repeat(
        np.tile([True, False], len(n_windows)),
        np.column_stack([n_windows, np.diff(offsets) - n_windows]).ravel(),
    )
    for block_start in range(0, len(data) - length + 1, _SCAN_BYTES):
        block = data[block_start : block_start + _SCAN_BYTES + length - 1]
        packed_bytes = np.ndarray(len(block) - 7, "<u8", block, strides=(1,)).copy()
        hashes = packed_bytes[:-8] * ROLLING_HASH_BASE
        hashes = ((hashes ^ (hashes >> 29)) + packed_bytes[8:]) * ROLLING_HASH_BASE
        # Pack the position into the low bits so that the minimum identifies the leftmost smallest hash.
        min_hashes = arrays.sliding_min(
            hashes >> 20 << 20 | np.arange(len(hashes), dtype=np.uint64), length - 15
        )
        starts = np.flatnonzero(is_start[block_start : block_start + len(min_hashes)])
        if len(starts):
            anchors = (min_hashes[starts] & (2**20 - 1)).astype(np.int64)
            run_starts = arrays.find_run_starts(anchors)
            yield block_start + np.stack(
                [
                    anchors[run_starts],
                    starts[run_starts],
                    starts[np.roll(run_starts, -1) - 1],
                ]
            )


def _extract_suffixes(
    batches: Batches, length: int
) -> Iterator[tuple[pa.RecordBatch, _Suffixes]]:
    """Yield anchored suffixes in bounded batches, with the `id`, `variant` and `anchor` of each."""
    for chunk in arrays.chunk_text_batches(batches):
        data, offsets = arrays.flatten_to_bytes(chunk["text"])
        for anchors, first_starts, last_starts in _batch_runs(
            _find_anchor_runs(data, offsets, length)
        ):
            doc_indices = np.searchsorted(offsets, anchors, "right") - 1
            metadata = chunk.select(documents.KEY_COLUMNS).take(doc_indices)
            metadata = metadata.append_column(
                "anchor", pa.array((anchors - offsets[doc_indices]).astype(np.int32))
            )
            yield metadata, _Suffixes(
                data, anchors, anchors - first_starts, anchors - last_starts, length
            )


def _batch_runs(runs: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for run in runs:
        buffer.append(run)
        size += run.shape[1]
        if size >= _SUFFIX_BATCH_SIZE:
            yield np.hstack(buffer)
            buffer, size = [], 0
    if buffer:
        yield np.hstack(buffer)


def _tie_breakers(metadata: pa.RecordBatch) -> np.ndarray:
    ids = metadata["id"].to_numpy().astype(np.uint64)
    return arrays.splitmix64(
        arrays.splitmix64(ids) + metadata["anchor"].to_numpy().astype(np.uint64)
    )


def _range_keys(suffixes: _Suffixes, tie_breakers: np.ndarray) -> np.ndarray:
    return np.hstack(
        [suffixes.leading(), tie_breakers.astype(">u8").view(np.uint8).reshape(-1, 8)]
    )


def _compute_range_bounds(
    texts: DataFrame, length: int, bucket_suffixes: int, max_buckets: int
) -> np.ndarray:
    """Sort a sample of the range keys in Spark and return evenly spaced splitters as a byte matrix."""
    sample_modulus = max(bucket_suffixes // _SAMPLES_PER_BUCKET, 1)

    def sample_keys(batches: Batches) -> Batches:
        for metadata, suffixes in _extract_suffixes(batches, length):
            tie_breakers = _tie_breakers(metadata)
            is_sampled = tie_breakers % sample_modulus == 0
            yield pa.record_batch(
                {
                    "key": arrays.matrix_to_binary(
                        _range_keys(suffixes[is_sampled], tie_breakers[is_sampled])
                    )
                }
            )

    sample = materialize_to_parquet(texts.mapInArrow(sample_keys, "key BINARY"))
    sample_size = sample.count()
    n_buckets = min(
        max(
            ceil(sample_size * sample_modulus / bucket_suffixes),
            get_partition_count(texts.sparkSession),
        ),
        max_buckets,
    )
    step = max(ceil(sample_size / n_buckets), 1)
    ranked = sample.orderBy("key").selectExpr(
        "key", f"monotonically_increasing_id() % {2**33} AS place"
    )
    keys = [row.key for row in ranked.where(f"place % {step} = {step // 2}").collect()]
    return np.frombuffer(b"".join(sorted(keys)), np.uint8).reshape(
        -1, _padded_width(length) + 8
    )


def _partition_suffixes(batches: Batches, length: int, splitters: Broadcast) -> Batches:
    key_dtype = f"S{splitters.value.shape[1]}"
    for metadata, suffixes in _extract_suffixes(batches, length):
        keys = _range_keys(suffixes, _tie_breakers(metadata))
        bucket_ids = np.searchsorted(
            splitters.value.view(key_dtype).ravel(), keys.view(key_dtype).ravel()
        )
        new_columns = {
            "bucket": bucket_ids.astype(np.int32),
            "far": suffixes.far.astype(np.int16),
            "text": suffixes.contexts(),
        }
        yield pa.record_batch(
            {name: metadata[name] for name in metadata.column_names} | new_columns
        )


def _find_duplicate_spans(
    bucket: int, arrivals: Batches, length: int, splitters: Broadcast
) -> Batches:
    """Yield the duplicate spans within a bucket, and the boundary windows to compare across buckets."""
    records = pa.concat_batches(list(arrivals))
    data, offsets = arrays.flatten_to_bytes(records["text"])
    far = records["far"].to_numpy().astype(np.int64)
    near = far + length - np.diff(offsets)
    suffixes = _Suffixes(data, offsets[:-1] + far, far, near, length)
    leading_bytes = suffixes.leading()
    splitter_lcp = np.zeros(len(far), np.int64)
    for splitter in splitters.value[
        max(bucket - 1, 0) : bucket + 1, : leading_bytes.shape[1]
    ]:
        splitter_lcp = np.maximum(
            splitter_lcp, common_prefix_lengths(leading_bytes, splitter)
        )
    forward = SortedStrings(leading_bytes)
    backward = SortedStrings(suffixes.preceding())

    anchors = records["anchor"].to_numpy()
    order_keys = (
        np.unique(records["id"].to_numpy(), return_inverse=True)[1] << 32 | anchors
    )
    # A window starting `lookback` bytes before its anchor can have a duplicate only if `lookback` is in this range.
    min_lookback = np.maximum(near, length - forward.longest_shared())
    max_lookback = np.minimum(far, backward.longest_shared())
    nearest_duplicate = np.full(len(far), length)
    farthest_duplicate = np.full(len(far), -1)

    def build_findings(
        rows: np.ndarray, begins: np.ndarray, ends: np.ndarray, windows: pa.Array
    ) -> pa.RecordBatch:
        spans = {
            "begin": begins.astype(np.int32),
            "end": ends.astype(np.int32),
            "boundary_window": windows,
        }
        return pa.record_batch(
            {name: records[name].take(rows) for name in documents.KEY_COLUMNS} | spans
        )

    boundary_rows = np.flatnonzero(splitter_lcp >= ANCHOR_BYTES)
    for lookback in range(length - ANCHOR_BYTES + 1):
        rows = np.flatnonzero((min_lookback <= lookback) & (lookback <= max_lookback))
        groups = pd.factorize(
            forward.classes(rows, length - lookback) << 32
            | backward.classes(rows, lookback)
        )[0]
        duplicate_rows = rows[
            order_keys[rows] > arrays.min_by_group(groups, order_keys[rows])
        ]
        nearest_duplicate[duplicate_rows] = np.minimum(
            nearest_duplicate[duplicate_rows], lookback
        )
        farthest_duplicate[duplicate_rows] = lookback

        rows = boundary_rows[
            (near[boundary_rows] <= lookback) & (lookback <= far[boundary_rows])
        ]
        rows = rows[
            (splitter_lcp[rows] >= length - lookback)
            & (farthest_duplicate[rows] != lookback)
        ]
        if len(rows):
            windows = sliding_window_view(data, length)[
                suffixes.anchors[rows] - lookback
            ]
            yield build_findings(
                rows,
                anchors[rows] - lookback,
                anchors[rows] - lookback + length,
                arrays.matrix_to_binary(windows),
            )

    # An anchor's windows all overlap at the anchor, so its duplicate windows merge into a single span.
    rows = np.flatnonzero(farthest_duplicate >= 0)
    begins = anchors[rows] - farthest_duplicate[rows]
    ends = anchors[rows] - nearest_duplicate[rows] + length
    yield build_findings(rows, begins, ends, pa.nulls(len(rows), pa.binary()))


def _find_cross_bucket_duplicates(findings: DataFrame) -> DataFrame:
    """Return the boundary windows that are the earliest occurrence in their bucket but not globally."""
    windows = findings.where("boundary_window IS NOT NULL")
    earliest = aggregate(
        windows,
        ["boundary_window"],
        "min(struct(id, begin)) AS first",
        "count(*) AS copies",
    )
    candidates = skew_join(windows, earliest.where("copies > 1"), ["boundary_window"])
    return candidates.where("struct(id, begin) > first").select(*findings.columns)


def _remove_spans(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for chunk in arrays.chunk_text_batches(
        pa.record_batch(list(pair), ["text", "spans"]) for pair in columns
    ):
        data, offsets = arrays.flatten_to_bytes(chunk["text"])
        doc_indices, begins, ends = documents.merge_span_column(chunk["spans"])
        deduped_bytes = documents.remove_byte_ranges(
            data, offsets, offsets[doc_indices] + begins, offsets[doc_indices] + ends
        )
        removed_spans = documents.build_span_column(
            len(chunk), doc_indices, begins, ends
        )
        yield pa.StructArray.from_arrays(
            [deduped_bytes, removed_spans], ["kept", "removed_spans"]
        )
