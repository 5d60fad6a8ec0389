"""Cross-document passage deduplication using super-k-mer partitioning.

A window's minimiser is the minimum hash of its word n-grams. Identical windows share a minimiser,
as do most adjacent windows. Consecutive windows with the same minimiser form a super-k-mer, which is
shuffled to the minimiser's bucket as one string. Each word is therefore shuffled about three times
instead of once per window. Buckets sort windows by their words, so hash collisions cannot cause false matches.

Three measures limit bucket skew. Frequent n-grams rank last as minimisers (as in Deorowicz et
al., KMC 2, 2015). A window with only frequent n-grams is partitioned by a hash of all its words.
Identical strings are deduplicated to the earliest document, both before and after the shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innledger.llm import arrays, documents
from innledger.llm.parcels import Batches, bucketed, coalesce_batches
from innledger.llm.words import hash_ngrams, split_words, find_word_starts
from innledger.operators.grouping import aggregate
from innledger.parallelism import get_partition_count
from innledger.scratch import materialize_to_parquet, materialize_and_free_shuffle

# Maximum number of demoted n-grams. Caps the broadcast at 8 MB and does not affect the result.
MAX_DEMOTED = 2**20
_SAMPLES_PER_BUCKET = 512
_FREQUENT_RUN_MIN_SAMPLES = 8
_DEMOTED_BIT = np.uint64(2**63)
_STRING_BATCH_SIZE = 2**14
_RECEIVE_BUFFER_BYTES = 16 * 2**20
_SPAN_COLUMNS = [*documents.KEY_COLUMNS, "begin", "end"]


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, minimiser: int = 5, bucket_words: int = 2**19
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also occurs in a document with a smaller doc_id.

    Windows are matched against the original input. Every row is returned, with `n_words`, `n_removed`,
    `removed_spans` (maximal ranges of word positions, end exclusive) and `kept_text`, which omits the
    removed passages and their trailing whitespace and is otherwise unchanged. Existing columns with
    these names are replaced.

    Null text is treated as empty and a null doc_id sorts last. Rows with the same doc_id are not
    deduplicated against each other. `bucket_words` is the approximate number of input words per bucket
    and `minimiser` is the minimiser length in words; neither affects the result.
    """
    if not 1 <= minimiser <= window:
        raise ValueError("minimiser must lie between 1 and window")
    texts = documents.keyed(docs)
    layout = _plan_partitions(texts, window, minimiser, bucket_words)
    # Which duplicate is kept depends on chunk boundaries, so a retried task must see the same row order.
    sorted_texts = texts.sortWithinPartitions(*documents.KEY_COLUMNS)
    schema = "id BIGINT, variant INT, begin INT, end INT"
    duplicate_spans = bucketed(
        sorted_texts,
        partial(_partition_super_kmers, layout=layout),
        partial(_find_duplicate_spans, window=window),
        layout.buckets,
        schema,
    )
    remove_spans_udf = F.arrow_udf(
        _remove_spans,
        f"n_words BIGINT, n_removed BIGINT, removed_spans {documents.SPANS_TYPE}, kept_text STRING",
    )
    output_columns = ("n_words", "n_removed", "removed_spans", "kept_text")
    return documents.with_findings(
        docs,
        materialize_and_free_shuffle(
            documents.collect_spans_by_document(duplicate_spans)
        ),
        lambda doc_findings: documents.fields(
            remove_spans_udf(F.expr(documents.TEXT_BYTES_EXPR), doc_findings["spans"]),
            *output_columns,
        ),
    )


@dataclass(frozen=True)
class _PartitionPlan:
    window: int
    minimiser: int
    buckets: int
    frequent: Broadcast


def _plan_partitions(
    texts: DataFrame, window: int, minimiser: int, bucket_words: int
) -> _PartitionPlan:
    """Estimate the corpus size and its frequent n-grams from a uniform sample of word positions."""
    sample_rate = min(_SAMPLES_PER_BUCKET / bucket_words, 1)

    def sample_ngrams(batches: Batches) -> Batches:
        for chunk in arrays.chunk_text_batches(batches):
            ngram_hashes = _hash_word_ngrams(
                split_words(chunk["text"]).hashes(), minimiser
            )
            is_sampled = (
                np.random.default_rng(len(ngram_hashes)).random(len(ngram_hashes))
                < sample_rate
            )
            yield pa.record_batch({"run": ngram_hashes[is_sampled].astype(np.int64)})

    spark = texts.sparkSession
    counts = materialize_to_parquet(
        aggregate(
            texts.mapInArrow(sample_ngrams, "run BIGINT"), ["run"], "count(*) AS n"
        )
    )
    estimated_words = (counts.selectExpr("sum(n)").first()[0] or 0) / sample_rate
    frequent_ngrams = (
        counts.where(f"n >= {_FREQUENT_RUN_MIN_SAMPLES}")
        .orderBy(F.desc("n"), "run")
        .limit(MAX_DEMOTED)
    )
    frequent_hashes = (
        frequent_ngrams.select("run").toArrow()["run"].to_numpy().astype(np.uint64)
    )
    n_buckets = max(ceil(estimated_words / bucket_words), get_partition_count(spark))
    return _PartitionPlan(
        window, minimiser, n_buckets, spark.sparkContext.broadcast(frequent_hashes)
    )


def _hash_word_ngrams(word_hashes: np.ndarray, minimiser: int) -> np.ndarray:
    """Hash word n-grams to 63 bits, reserving the top bit for the demotion flag."""
    return hash_ngrams(word_hashes, minimiser) >> 1


def _extract_super_kmers(
    chunk: pa.RecordBatch, layout: _PartitionPlan, frequent_hashes: pd.Index
) -> Batches:
    words = split_words(chunk["text"])
    starts = words.window_starts(layout.window)
    if not len(starts):
        return
    ngram_hashes = _hash_word_ngrams(words.hashes(), layout.minimiser)
    ngram_hashes[frequent_hashes.get_indexer(ngram_hashes) >= 0] |= _DEMOTED_BIT
    width = layout.window - layout.minimiser + 1
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(ngram_hashes)])
    min_hashes = arrays.sliding_min(ngram_hashes, width)[starts]
    keys = np.where(
        min_hashes < _DEMOTED_BIT,
        min_hashes,
        prefix_sums[starts + width] - prefix_sums[starts],
    )
    doc_indices = words.owners(starts)
    run_starts = arrays.find_run_starts(keys, doc_indices)
    begins = starts[run_starts]
    ends = starts[np.roll(run_starts, -1) - 1] + layout.window
    keys, doc_indices = keys[run_starts], doc_indices[run_starts]

    joined_text = pc.binary_join(
        pa.ListArray.from_arrays([0, len(words.values)], words.values), b" "
    )[0].as_py()
    byte_offsets = arrays.sizes_to_offsets(arrays.byte_lengths(words.values) + 1)
    for batch_start in range(0, len(keys), _STRING_BATCH_SIZE):
        batch_slice = slice(batch_start, batch_start + _STRING_BATCH_SIZE)
        bounds = zip(
            byte_offsets[begins[batch_slice]].tolist(),
            byte_offsets[ends[batch_slice]].tolist(),
            strict=True,
        )
        columns = {
            "begin": (
                begins[batch_slice] - words.offsets[doc_indices[batch_slice]]
            ).astype(np.int32),
            "end": (ends[batch_slice] - words.offsets[doc_indices[batch_slice]]).astype(
                np.int32
            ),
            "bucket": (arrays.splitmix64(keys[batch_slice]) % layout.buckets).astype(
                np.int32
            ),
            "minimiser": keys[batch_slice].astype(np.uint32),
            "text": pa.array(
                [joined_text[begin : end - 1] for begin, end in bounds], pa.binary()
            ),
        }
        yield pa.record_batch(
            {
                name: chunk[name].take(doc_indices[batch_slice])
                for name in documents.KEY_COLUMNS
            }
            | columns
        )


def _split_duplicates(
    super_kmers: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return each super-k-mer's distinct rows from its earliest document, and its spans in later documents."""
    ids = super_kmers["id"].to_numpy()
    is_later_copy = ids > arrays.min_by_group(
        super_kmers["text"].dictionary_encode().indices.to_numpy(), ids
    )
    is_duplicate_row = (
        super_kmers.select(_SPAN_COLUMNS).to_pandas().duplicated().to_numpy()
    )
    return super_kmers.filter(
        ~is_later_copy & ~is_duplicate_row
    ), _merge_document_spans(super_kmers.select(_SPAN_COLUMNS).filter(is_later_copy))


def _merge_document_spans(spans: pa.RecordBatch) -> pa.RecordBatch:
    """Merge overlapping spans across consecutive rows of the same document."""
    run_starts = arrays.find_run_starts(
        *(spans[name].to_numpy() for name in documents.KEY_COLUMNS)
    )
    row_indices = np.repeat(run_starts, np.diff(run_starts, append=len(spans)))
    row_indices, begins, ends = arrays.merge_spans(
        row_indices, spans["begin"].to_numpy(), spans["end"].to_numpy()
    )
    return pa.record_batch(
        [*spans.select(documents.KEY_COLUMNS).take(row_indices).columns, begins, ends],
        _SPAN_COLUMNS,
    )


def _partition_super_kmers(batches: Batches, layout: _PartitionPlan) -> Batches:
    """Yield bucketed super-k-mers, plus known duplicate spans as rows with null text."""
    frequent_hashes = pd.Index(layout.frequent.value)
    for chunk in arrays.chunk_text_batches(batches):
        for super_kmers in _extract_super_kmers(chunk, layout, frequent_hashes):
            earliest, duplicate_spans = _split_duplicates(super_kmers)
            bucket_ids = (
                arrays.splitmix64(duplicate_spans["id"].to_numpy().astype(np.uint64))
                % layout.buckets
            )
            null_columns = [
                pa.nulls(len(duplicate_spans), super_kmers[name].type)
                for name in ("minimiser", "text")
            ]
            known_duplicates = pa.record_batch(
                [*duplicate_spans.columns, bucket_ids.astype(np.int32), *null_columns],
                schema=super_kmers.schema,
            )
            yield pa.concat_batches([earliest, known_duplicates])


def _find_duplicate_spans(_: int, arrivals: Batches, window: int) -> Batches:
    buffer = []
    for records in coalesce_batches(arrivals, _RECEIVE_BUFFER_BYTES):
        yield records.select(_SPAN_COLUMNS).filter(records["text"].is_null())
        super_kmers, duplicate_spans = _split_duplicates(
            pa.concat_batches([*buffer, records.filter(records["text"].is_valid())])
        )
        buffer = [super_kmers]
        yield duplicate_spans

    # A super-k-mer can contain a duplicate window only if its minimiser occurs in multiple documents.
    groups = pd.factorize(buffer[0]["minimiser"].to_numpy())[0]
    ids = buffer[0]["id"].to_numpy()
    rows = np.flatnonzero(
        np.isin(groups, groups[ids > arrays.min_by_group(groups, ids)])
    )
    candidates = buffer[0].take(rows[np.argsort(groups[rows], kind="stable")])
    for super_kmers in arrays.rebatch_by_group(
        arrays.chunk_text_batches([candidates]), "minimiser"
    ):
        yield _find_repeated_windows(super_kmers, window)


def _find_repeated_windows(super_kmers: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = split_words(super_kmers["text"])
    starts = words.window_starts(window)
    row_indices = words.owners(starts)
    ids = super_kmers["id"].to_numpy()[row_indices]
    is_duplicate = ids > arrays.min_by_group(
        _rank_windows(words.coded()[1], window)[starts], ids
    )
    row_indices = row_indices[is_duplicate]
    begins = (
        starts[is_duplicate]
        - words.offsets[row_indices]
        + super_kmers["begin"].to_numpy()[row_indices]
    )
    row_indices, begins, ends = arrays.merge_spans(row_indices, begins, begins + window)
    return pa.record_batch(
        [
            *super_kmers.select(documents.KEY_COLUMNS).take(row_indices).columns,
            begins,
            ends,
        ],
        _SPAN_COLUMNS,
    )


def _rank_windows(word_codes: np.ndarray, window: int) -> np.ndarray:
    """Compute exact ranks for all windows of word codes using prefix doubling."""
    ranks = word_codes.astype(np.int64)
    prefix_length = 1
    while prefix_length < window:
        step = min(prefix_length, window - prefix_length)
        ranks = np.unique(ranks[:-step] << 32 | ranks[step:], return_inverse=True)[1]
        prefix_length += step
    return ranks


def _remove_spans(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for chunk in arrays.chunk_text_batches(
        pa.record_batch(list(pair), ["text", "spans"]) for pair in columns
    ):
        data, offsets = arrays.flatten_to_bytes(chunk["text"])
        word_starts = np.append(find_word_starts(data, offsets), len(data))
        doc_word_offsets = np.searchsorted(word_starts, offsets)
        doc_indices, begins, ends = documents.merge_span_column(chunk["spans"])
        byte_ends = np.minimum(
            word_starts[doc_word_offsets[doc_indices] + ends], offsets[doc_indices + 1]
        )
        deduped_text = documents.remove_byte_ranges(
            data,
            offsets,
            word_starts[doc_word_offsets[doc_indices] + begins],
            byte_ends,
        )
        result = {
            "n_words": np.diff(doc_word_offsets),
            "n_removed": np.bincount(doc_indices, ends - begins, len(chunk)).astype(
                np.int64
            ),
            "removed_spans": documents.build_span_column(
                len(chunk), doc_indices, begins, ends
            ),
            "kept_text": deduped_text.view(pa.string()),
        }
        yield pa.record_batch(result).to_struct_array()
