"""Shuffle-free encoding and decoding of text columns with a BPE vocabulary.

Texts are split into segments at boundaries that no word or normalisation can cross. Each task processes
one chunk at a time and runs each distinct word in it through the streaming transducer once.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innledger.llm import arrays
from innledger.llm.documents import fields, limit_arrow_batch_size
from innledger.llm.transducer import TextDecoder
from innledger.llm.vocabulary import Vocabulary

_TEXT_EXPR = "make_valid_utf8(coalesce(CAST(text AS STRING), ''))"
_ID_BATCH_SIZE = 2**19


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or replace the `ids` column with the token IDs of each row's full `text`.

    The output matches the `tokenizers` library with no added special tokens, truncation or padding.
    Null text is treated as empty and produces no tokens; invalid UTF-8 is replaced with U+FFFD.
    Only the driver needs read access to `tokenizer_path`.
    """
    tokenizer_bc = _broadcast_tokenizer(docs, tokenizer_path)

    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(tokenizer_bc.value)
        return (
            _encode_texts(texts, vocabulary)
            for texts in arrays.chunk_text_arrays(batches)
        )

    return limit_arrow_batch_size(docs).withColumn(
        "ids", F.arrow_udf(encode_texts, "ARRAY<INT>")(F.expr(_TEXT_EXPR))
    )


def decode(df: DataFrame, tokenizer_path: str, readable: bool = False) -> DataFrame:
    """Add or replace the `decoded` column with the text decoded from `ids`, keeping special tokens.

    If the tokenizer file has no decoder, token strings are joined with spaces, as in the `tokenizers`
    library; set `readable` to reconstruct the words instead. Null arrays are treated as empty, null and
    unknown IDs are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    tokenizer_bc = _broadcast_tokenizer(df, tokenizer_path)

    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode_batch = _make_decoder(Vocabulary(tokenizer_bc.value), readable)
        for id_lists in batches:
            sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
            yield from (
                decode_batch(id_lists[rows])
                for rows in arrays.slice_by_size(sizes + 1, _ID_BATCH_SIZE)
            )

    return limit_arrow_batch_size(df).withColumn(
        "decoded", F.arrow_udf(decode_ids, "STRING")("ids")
    )


def round_trip(
    docs: DataFrame, tokenizer_path: str, readable: bool = False
) -> DataFrame:
    """Encode and decode in a single Python worker; chaining `encode` and `decode` would use two per task."""
    tokenizer_bc = _broadcast_tokenizer(docs, tokenizer_path)

    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(tokenizer_bc.value)
        decode_batch = _make_decoder(vocabulary, readable)
        for texts in arrays.chunk_text_arrays(batches):
            ids = _encode_texts(texts, vocabulary)
            yield pa.StructArray.from_arrays(
                [ids, decode_batch(ids)], ["ids", "decoded"]
            )

    result = F.arrow_udf(encode_and_decode, "ids ARRAY<INT>, decoded STRING")(
        F.expr(_TEXT_EXPR)
    )
    return limit_arrow_batch_size(docs).withColumns(fields(result, "ids", "decoded"))


def _encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    segments, text_offsets = _split_segments(texts)
    dict_encoded = segments.dictionary_encode()
    ids = vocabulary.encode(dict_encoded.dictionary).take(dict_encoded.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)


def _make_decoder(
    vocabulary: Vocabulary, readable: bool
) -> Callable[[pa.Array], pa.Array]:
    pieces, separator = vocabulary.decoding(readable)
    table = pa.array([separator + piece for piece in pieces], pa.large_binary())
    decoder = TextDecoder()

    def decode_sequence(ids: np.ndarray) -> str:
        ids = ids[(ids >= 0) & (ids < len(table))]
        batches = (
            ids[start : start + _ID_BATCH_SIZE]
            for start in range(0, len(ids), _ID_BATCH_SIZE)
        )
        parts = [
            decoder.feed(arrays.flatten_to_bytes(table.take(batch))[0].tobytes())
            for batch in batches
        ]
        return "".join([*parts, decoder.feed(b"", ends_text=True)])[len(separator) :]

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        bounds = pairwise(
            arrays.sizes_to_offsets(
                pc.list_value_length(id_lists).fill_null(0).to_numpy()
            )
        )
        return pa.array(
            [decode_sequence(ids[start:end]) for start, end in bounds], pa.string()
        )

    return decode_batch


def _broadcast_tokenizer(df: DataFrame, tokenizer_path: str) -> Broadcast:
    """Validate the tokenizer file on the driver, then broadcast its contents."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    Vocabulary(tokenizer_json)
    return df.sparkSession.sparkContext.broadcast(tokenizer_json)


def _split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each space not followed by whitespace; return the segments and each text's offset into them."""
    data, offsets = arrays.flatten_to_bytes(texts)
    # In UTF-8, non-ASCII whitespace starts with one of these four lead bytes.
    is_non_whitespace = (np.arange(256) > 32) & ~np.isin(
        np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == 32)
    is_boundary[spaces] = is_non_whitespace[data[spaces + 1]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return arrays.to_binary_array(data, np.diff(boundaries)).view(
        pa.string()
    ), np.searchsorted(boundaries, offsets)
