"""Training and document scoring for a class-based bigram language model (Brown et al., 1992).

P(word | previous word) = P(word's class | previous word's class) * P(word | its class)

Tokens are words with A-Z lowercased, plus one end token per text. Every training word has its own count,
so the vocabulary table grows with the corpus. Classes are learned by exchange clustering of units. Each word
that meets a fixed minimum count is its own unit, while rarer words, which have too few contexts to cluster
reliably, share a unit by suffix. Suffixes also provide a class for out-of-vocabulary words.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innledger.llm import arrays, documents
from innledger.llm.exchange import exchange_clusters, aggregate_context_counts
from innledger.llm.parcels import Batches, coalesce_batches
from innledger.llm.words import split_words
from innledger.operators.grouping import aggregate, union_all
from innledger.operators.joins import skew_join
from innledger.scratch import materialize_to_parquet, materialize_and_free_shuffle

END = b""
SUFFIX_BYTES = 3
# Pseudocount added to every word, including each class's out-of-vocabulary word.
SMOOTHING = 0.5
# Words with at least this share of tokens (at most 2**20) are broadcast; the rest are joined. Does not affect results.
_BROADCAST_SHARE = 2**-20
# Each token has an entry in about a dozen arrays, so chunks are smaller than for other operators.
_CHUNK_BYTES = 2 * 2**20
_COMBINE_BYTES = 12 * 2**20


@dataclass(frozen=True)
class SuffixUnits:
    """Suffixes used as clustering units, with IDs starting at `first`."""

    values: pa.Array
    first: int

    def of(self, words: pa.Array) -> pa.Array:
        """Return each word's suffix-based unit ID, the fallback for words without their own unit."""
        unit_ids = pc.add(
            pc.index_in(pc.binary_slice(words, -SUFFIX_BYTES, 2**31), self.values),
            self.first,
        )
        return pc.if_else(pc.equal(words, END), 0, pc.coalesce(unit_ids, 1)).cast(
            pa.int32()
        )


@dataclass(frozen=True)
class UnitVocabulary:
    """Unit IDs: 0 for the end token, 1 for words with rare suffixes, followed by `words` and then `endings`.

    `words` has the columns `word`, `n` and `unit`.
    """

    words: DataFrame
    endings: SuffixUnits

    def __len__(self) -> int:
        return self.endings.first + len(self.endings.values)

    def of(self, words: pa.Array) -> np.ndarray:
        """Look up the unit ID of each word. Triggers a Spark job."""
        lookup_keys = self.words.sparkSession.createDataFrame(pa.table({"word": words}))
        matches = self.words.join(lookup_keys, "word", "left_semi").toArrow()
        word_units = matches["unit"].take(
            pc.index_in(words, matches["word"].combine_chunks())
        )
        return pc.coalesce(word_units, self.endings.of(words)).to_numpy()


@dataclass(frozen=True)
class _Chunk:
    """A batch of documents with their lengths in tokens, and each token's unit ID and vocabulary count."""

    doc_ids: pa.Array
    sizes: np.ndarray
    units: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class ClassModel:
    """A fitted model. `vocabulary` has `word`, `n` and `unit` (null for the end token and words grouped by suffix).

    The arrays hold each unit's class, the class bigram counts and the number of distinct words per class.
    """

    vocabulary: DataFrame
    units: UnitVocabulary
    classes: np.ndarray
    transitions: np.ndarray
    class_types: np.ndarray

    @property
    def tokens(self) -> int:
        """The number of training tokens."""
        return int(self.transitions.sum())

    def transition_probabilities(self) -> np.ndarray:
        """Return P(column's class | row's class), Witten-Bell interpolated with the class unigram distribution."""
        class_counts = self.transitions.sum(axis=0) + SMOOTHING
        n_successors = np.maximum((self.transitions > 0).sum(axis=1, keepdims=True), 1)
        smoothed = self.transitions + n_successors * class_counts / class_counts.sum()
        return smoothed / smoothed.sum(axis=1, keepdims=True)

    def emission_totals(self) -> np.ndarray:
        """Return each class's emission denominator. The end token's class has no out-of-vocabulary word."""
        n_outcomes = np.concatenate([[1], self.class_types[1:] + 1])
        return self.transitions.sum(axis=0) + SMOOTHING * n_outcomes


def fit_class_model(
    docs: DataFrame, n_classes: int = 64, sweeps: int = 6, min_count: int = 20
) -> ClassModel:
    """Fit a model on the `text` column. Null text is treated as empty, and rows are not deduplicated.

    A word or suffix becomes a unit if it occurs at least `min_count` times, regardless of corpus size.
    Empty input produces a model with an empty vocabulary.
    """
    if n_classes < 2:
        raise ValueError("n_classes must be at least 2")
    texts = documents.limit_arrow_batch_size(docs).selectExpr(
        "bigint(NULL) AS doc_id", f"{documents.TEXT_BYTES_EXPR} AS text"
    )
    partial_counts = texts.mapInArrow(_count_words, "word BINARY, n BIGINT")
    counts = materialize_and_free_shuffle(
        aggregate(partial_counts, ["word"], "sum(n) AS n")
    )
    n_tokens = counts.selectExpr("sum(n)").first()[0] or 0
    is_unit = f"n >= {min_count} AND length(word) > 0"
    unit_words = _assign_unit_ids(counts.where(is_unit), first=2)
    other_words = counts.where(f"NOT ({is_unit})")
    suffix_expr = (
        f"substring(word, greatest(length(word) - {SUFFIX_BYTES - 1}, 1)) AS word"
    )
    suffix_counts = aggregate(
        other_words.where("length(word) > 0"), [suffix_expr], "sum(n) AS n"
    ).where(is_unit)
    suffixes = SuffixUnits(
        _collect_by_frequency(suffix_counts)["word"], 2 + unit_words.count()
    )
    units = UnitVocabulary(unit_words, suffixes)
    vocabulary = union_all([unit_words, other_words])

    chunks, decode = _lookup_tokens(texts, unit_words, suffixes, n_tokens)
    contexts = aggregate_context_counts(
        chunks,
        lambda batches: (chunk.units for chunk in decode(batches)),
        len(units),
        n_tokens,
    )
    classes, transitions = exchange_clusters(contexts, len(units), n_classes, sweeps)
    classes_bc = docs.sparkSession.sparkContext.broadcast(classes)

    def count_words_per_class(batches: Batches) -> Batches:
        for batch in coalesce_batches(batches, _CHUNK_BYTES):
            unit_ids = pc.coalesce(batch["unit"], suffixes.of(batch["word"])).to_numpy()
            sizes = np.bincount(classes_bc.value[unit_ids])
            yield pa.record_batch({"class": np.arange(len(sizes)), "n": sizes})

    type_counts = vocabulary.select("word", "unit").mapInArrow(
        count_words_per_class, "class BIGINT, n BIGINT"
    )
    type_counts = aggregate(type_counts, ["class"], "sum(n) AS n").toArrow()
    class_types = np.bincount(
        type_counts["class"].to_numpy(), type_counts["n"].to_numpy(), n_classes
    )
    return ClassModel(vocabulary, units, classes, transitions, class_types)


def score_documents(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` for each row.

    `score` is the model's log10 probability of the full text, including the end token. `base_score` is that of
    a unigram model with the same counts and smoothing. Null text is treated as empty and has only the end token.
    Rows are scored independently, regardless of doc_id; other columns are ignored.
    """
    log_weights = np.log10(model.transition_probabilities() / model.emission_totals())
    log_total = log10(model.tokens + SMOOTHING * (model.class_types.sum() + 1))
    classes_bc = docs.sparkSession.sparkContext.broadcast(model.classes)
    texts = documents.limit_arrow_batch_size(docs).selectExpr(
        "bigint(doc_id) AS doc_id", f"{documents.TEXT_BYTES_EXPR} AS text"
    )
    chunks, decode = _lookup_tokens(
        texts, model.vocabulary, model.units.endings, model.tokens
    )

    def score(batches: Batches) -> Batches:
        for chunk in decode(batches):
            starts = arrays.sizes_to_offsets(chunk.sizes)[:-1]
            class_ids = classes_bc.value[chunk.units]
            log_counts = np.add.reduceat(np.log10(chunk.counts + SMOOTHING), starts)
            yield pa.record_batch(
                {
                    "doc_id": chunk.doc_ids,
                    "n_tokens": chunk.sizes,
                    "n_known": np.add.reduceat(
                        chunk.counts > 0, starts, dtype=np.int64
                    ),
                    "base_score": log_counts - chunk.sizes * log_total,
                    "score": log_counts
                    + np.add.reduceat(
                        log_weights[np.roll(class_ids, 1), class_ids], starts
                    ),
                }
            )

    scores = chunks.mapInArrow(
        score,
        "doc_id BIGINT, n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, score DOUBLE",
    )
    return scores.selectExpr("*", "pow(10, -score / n_tokens) AS perplexity")


def _assign_unit_ids(words: DataFrame, first: int) -> DataFrame:
    """Add consecutive `unit` IDs from `first` in descending frequency order, avoiding a single-partition sort."""
    id_exprs = (
        "spark_partition_id() AS part",
        "monotonically_increasing_id() AS place",
    )
    indexed = materialize_and_free_shuffle(
        words.orderBy(F.desc("n"), "word").selectExpr("*", *id_exprs)
    )
    partitions = (
        aggregate(indexed, ["part"], "count(*) AS size", "min(place) AS least")
        .toArrow()
        .sort_by("part")
    )
    offsets = (
        first
        + arrays.sizes_to_offsets(partitions["size"].to_numpy())[:-1]
        - partitions["least"].to_numpy()
    )
    offsets = words.sparkSession.createDataFrame(
        pa.table({"part": partitions["part"], "shift": offsets})
    )
    return materialize_to_parquet(
        indexed.join(F.broadcast(offsets), "part").selectExpr(
            "word", "n", "int(place + shift) AS unit"
        )
    )


def _collect_by_frequency(words: DataFrame) -> dict[str, pa.Array]:
    table = words.toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    return {name: table[name].combine_chunks() for name in table.column_names}


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, each token's index into them, and each text's token count."""
    words = split_words(texts, lower=True)
    distinct, codes = words.coded()
    codes = np.insert(codes, words.offsets[1:], len(distinct))
    return pa.concat_arrays([distinct, pa.array([END])]), codes, words.counts + 1


def _combine_counts(counts: Iterator[pa.RecordBatch], key: str) -> Batches:
    """Pre-aggregate counts across chunks (a map-side combine) to reduce the rows Spark has to process."""
    for batch in coalesce_batches(counts, _COMBINE_BYTES):
        totals = (
            pa.table(batch).group_by(key, use_threads=False).aggregate([("n", "sum")])
        )
        yield from totals.select([key, "n_sum"]).rename_columns([key, "n"]).to_batches()


def _count_words(batches: Batches) -> Batches:
    def count_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        distinct, codes, _ = _tokenize(chunk["text"])
        return pa.record_batch({"word": distinct, "n": np.bincount(codes)})

    return _combine_counts(
        map(count_chunk, arrays.chunk_text_batches(batches, _CHUNK_BYTES)), "word"
    )


def _lookup_tokens(
    texts: DataFrame, vocabulary: DataFrame, suffixes: SuffixUnits, tokens: int
) -> tuple[DataFrame, Callable[[Batches], Iterator[_Chunk]]]:
    """Look up every token in `vocabulary`. Return one row per chunk of texts and a function that decodes the rows."""
    is_frequent = f"n >= {tokens * _BROADCAST_SHARE}"
    frequent = _collect_by_frequency(vocabulary.where(is_frequent))
    frequent["unit"] = pc.coalesce(frequent["unit"], suffixes.of(frequent["word"]))
    lookup_bc = texts.sparkSession.sparkContext.broadcast((frequent, suffixes))
    schema = "doc_ids ARRAY<BIGINT>, sizes ARRAY<BIGINT>, codes BINARY, rare ARRAY<BINARY>, by_ending BINARY"
    encoded = texts.mapInArrow(partial(_encode, shared=lookup_bc), schema)
    encoded = materialize_to_parquet(
        encoded.selectExpr("monotonically_increasing_id() AS chunk_id", "*")
    )

    rare_words = encoded.selectExpr("chunk_id", "posexplode(rare) AS (place, word)")
    matches = skew_join(rare_words, vocabulary.where(f"NOT ({is_frequent})"), ["word"])
    matches = aggregate(
        matches, ["chunk_id"], "collect_list(struct(place, unit, n)) AS found"
    )
    return encoded.drop("rare").join(
        matches.hint("merge"), "chunk_id", "left"
    ), partial(_decode, shared=lookup_bc)


def _encode(batches: Batches, shared: Broadcast) -> Batches:
    """Dictionary-encode tokens as indices into the broadcast words followed by the chunk's `rare` words."""
    frequent, suffixes = shared.value
    for chunk in arrays.chunk_text_batches(batches, _CHUNK_BYTES):
        distinct, codes, sizes = _tokenize(chunk["text"])
        indices = (
            pc.index_in(distinct, frequent["word"]).fill_null(-1).to_numpy().copy()
        )
        rare = distinct.filter(indices < 0)
        indices[indices < 0] = len(frequent["word"]) + np.arange(len(rare))
        yield pa.record_batch(
            {
                "doc_ids": _to_single_row_list(chunk["doc_id"]),
                "sizes": _to_single_row_list(pa.array(sizes)),
                "codes": [arrays.compress_integers(indices[codes])],
                "rare": _to_single_row_list(rare),
                "by_ending": [arrays.compress_integers(suffixes.of(rare).to_numpy())],
            }
        )


def _to_single_row_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _decode(batches: Batches, shared: Broadcast) -> Iterator[_Chunk]:
    """Decode chunks from `_encode`. Rare words default to count 0 and their suffix unit unless the join found values."""
    frequent, _ = shared.value
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        doc_ids, sizes, matches = (
            row[name].flatten() for name in ("doc_ids", "sizes", "found")
        )
        codes, units = (
            arrays.inflated(row[name][0].as_py()) for name in ("codes", "by_ending")
        )
        counts = np.zeros(len(units), np.int64)
        counts[matches.field("place").to_numpy()] = matches.field("n").to_numpy()
        unit_matches = matches.filter(matches.field("unit").is_valid())
        units[unit_matches.field("place").to_numpy()] = unit_matches.field(
            "unit"
        ).to_numpy()
        units = np.append(frequent["unit"].to_numpy(), units)
        counts = np.append(frequent["n"].to_numpy(), counts)
        yield _Chunk(doc_ids, sizes.to_numpy(), units[codes], counts[codes])
