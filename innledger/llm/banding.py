"""Word shingling, tensored MinHash LSH keys, and candidate verification against the full shingle sets.

Standard banding needs a separate band of minhashes for every hash table. Here a table's key is a pair of
half bands, one from each of two small collections, so n * n tables need 2 * n half bands. Misses are correlated
across tables that share a half band, so the structure is repeated a few times independently (Christiani, "Fast
locality-sensitive hashing frameworks for approximate near neighbor search", 2019).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from math import ceil, log

import numpy as np
import pyarrow as pa

from innledger.llm import arrays
from innledger.llm.words import ROLLING_HASH_BASE, hash_ngrams, split_words

_SHINGLE_BATCH_SIZE = 2**16
_BITMAP_BITS_PER_SHINGLE = 4


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `width` words as sorted 64-bit hashes, after lowercasing A-Z.

    A shorter text produces a single shingle of all its words, and a text with no words produces none.
    """
    words = split_words(texts, lower=True)
    word_hashes = words.hashes()
    ngram_hashes = hash_ngrams(word_hashes, width)
    sets = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= width:
            shingles = np.sort(ngram_hashes[start : end - width + 1])
            sets.append(shingles[np.append(True, shingles[1:] != shingles[:-1])])
        else:
            sets.append(hash_ngrams(word_hashes[start:end], max(end - start, 1)))
    return sets


@dataclass(frozen=True)
class TensoredBands:
    """LSH scheme with `repetitions` pairs of collections, each with `collection` half bands of `half_band` minhashes."""

    repetitions: int
    collection: int = 6
    half_band: int = 5

    @classmethod
    def reaching(cls, similarity: float, miss_rate: float) -> "TensoredBands":
        """Return the scheme with the fewest repetitions whose miss rate at `similarity` is at most `miss_rate`."""
        single_miss_rate = cls(1).miss_rate(similarity)
        return cls(
            max(ceil(log(miss_rate) / log(single_miss_rate)), 1)
            if single_miss_rate
            else 1
        )

    @property
    def tables(self) -> int:
        """The number of hash tables, and therefore of keys per set."""
        return self.repetitions * self.collection**2

    @property
    def minhashes(self) -> int:
        """The number of minhashes computed per set."""
        return self.repetitions * 2 * self.collection * self.half_band

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no key."""
        side_match_prob = 1 - (1 - similarity**self.half_band) ** self.collection
        return (1 - side_match_prob**2) ** self.repetitions

    def halves(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return a row of 32-bit half-band hashes for each non-empty set."""
        multipliers = (
            arrays.splitmix64(np.arange(1, self.minhashes + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        sizes = np.array([len(shingles) for shingles in sets], np.int64)
        signatures = np.empty((self.minhashes, len(sets)), np.uint32)
        for batch_slice in arrays.slice_by_size(sizes, _SHINGLE_BATCH_SIZE):
            shingles = np.concatenate(sets[batch_slice]).astype(np.uint32) | 1
            starts = arrays.sizes_to_offsets(sizes[batch_slice])[:-1]
            permuted = np.empty_like(shingles)
            for multiplier, row in zip(
                multipliers, signatures[:, batch_slice], strict=True
            ):
                np.minimum.reduceat(
                    np.multiply(shingles, multiplier, out=permuted), starts, out=row
                )
        half_bands = np.zeros((self.minhashes // self.half_band, len(sets)), np.uint64)
        for minhashes in np.split(signatures, self.half_band):
            half_bands = arrays.splitmix64(half_bands * ROLLING_HASH_BASE + minhashes)
        return half_bands.T.astype(np.uint32, order="C")

    def keys(self, half_bands: np.ndarray) -> np.ndarray:
        """Combine each row of `half_bands` into its 64-bit table keys."""
        left, right = self._sides(half_bands.astype(np.uint64))
        pairs = (left[..., :, None] << 32 | right[..., None, :]).reshape(
            len(half_bands), self.tables
        )
        return arrays.splitmix64(
            arrays.splitmix64(pairs) + np.arange(self.tables, dtype=np.uint64)
        ).view(np.int64)

    def share_a_key(self, half_bands: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the rows in `candidates` that share a table key with the single row `half_bands`."""
        left, right = self._sides(candidates == half_bands)
        return (left.any(axis=2) & right.any(axis=2)).any(axis=1)

    def _sides(self, half_bands: np.ndarray) -> np.ndarray:
        return half_bands.reshape(
            len(half_bands), 2, self.repetitions, self.collection
        ).swapaxes(0, 1)


def find_spanning_edges(
    sets: list[np.ndarray],
    half_bands: np.ndarray,
    bands: TensoredBands,
    threshold: Fraction,
) -> Iterator[tuple[int, int]]:
    """Yield the edges of a spanning forest over candidate pairs that meet the Jaccard `threshold`.

    Visited sets are never rechecked, so each near duplicate needs only one verification. Parity
    bitmaps prune most dissimilar candidates: their Hamming distance is a lower bound on the size
    of the symmetric difference between the sets.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    n_bits = 64 * ceil(_BITMAP_BITS_PER_SHINGLE * sizes.mean() / 64)
    parities = (
        np.bincount((shingles % n_bits).astype(np.int64), minlength=n_bits) & 1
        for shingles in sets
    )
    bitmaps = np.stack([np.packbits(parity) for parity in parities]).view(np.uint64)
    diff_weight = threshold.denominator + threshold.numerator
    size_weight = threshold.denominator - threshold.numerator

    def meets_threshold(diff_size, total_size):
        return diff_size * diff_weight <= total_size * size_weight

    unvisited, frontier = np.arange(len(sets)), []
    while len(unvisited):
        if not frontier:
            frontier = [unvisited[0]]
            unvisited = unvisited[1:]
        node = frontier.pop()
        lower_bounds = np.bitwise_count(bitmaps[unvisited] ^ bitmaps[node]).sum(
            axis=1, dtype=np.int64
        )
        candidates = np.flatnonzero(
            meets_threshold(lower_bounds, sizes[unvisited] + sizes[node])
        )
        matched = []
        for idx in candidates[
            bands.share_a_key(half_bands[node], half_bands[unvisited[candidates]])
        ]:
            other = unvisited[idx]
            if meets_threshold(
                len(np.setxor1d(sets[node], sets[other], assume_unique=True)),
                sizes[node] + sizes[other],
            ):
                matched.append(idx)
                frontier.append(other)
                yield node, other
        unvisited = np.delete(unvisited, matched) if matched else unvisited
