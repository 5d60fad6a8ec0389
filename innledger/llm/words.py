"""Split batches of texts into words stored as flat arrays. A word is a run of bytes other than ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from innledger.llm.arrays import (
    byte_lengths,
    sizes_to_offsets,
    concat_ranges,
    splitmix64,
)

# Odd multiplier (2**64 divided by the golden ratio) for combining a sequence of hashes.
ROLLING_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Words:
    """Flattened words of a batch of texts. The words of text i are `values[offsets[i]:offsets[i + 1]]`."""

    values: pa.Array
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start position of every window of `width` words that fits within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def coded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words and return the dictionary and indices."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        dictionary, indices = self.coded()
        return hash_values(dictionary)[indices]

    def where(self, mask: np.ndarray) -> "Words":
        """Filter the words by a boolean mask."""
        return Words(self.values.filter(mask), sizes_to_offsets(mask)[self.offsets])


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split non-null binary texts, which need not be valid UTF-8. `lower` affects A-Z only."""
    texts = texts.cast(pa.binary()).view(pa.string())
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    words = Words(
        word_lists.values.view(pa.binary()),
        word_lists.offsets.to_numpy().astype(np.int64),
    )
    non_empty = byte_lengths(words.values) > 0
    return words if non_empty.all() else words.where(non_empty)


def find_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offset of each word in a buffer of concatenated texts."""
    is_whitespace = (data == 32) | ((data >= 9) & (data <= 13))
    follows_boundary = np.concatenate([[True], is_whitespace])
    follows_boundary[offsets] = True
    return np.flatnonzero(~is_whitespace & follows_boundary[:-1])


def hash_values(values: pa.Array) -> np.ndarray:
    """Hash binary values to 64 bits, deterministically across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


def hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of `width` words, including those that cross text boundaries."""
    ngram_hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for shift in range(width):
        ngram_hashes *= ROLLING_HASH_BASE
        ngram_hashes += word_hashes[shift : shift + len(ngram_hashes)]
    return splitmix64(ngram_hashes)
