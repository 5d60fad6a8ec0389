"""Binary codes for unit vectors using iterative quantisation (Gong and Lazebnik, 2011)."""

from dataclasses import dataclass
from itertools import count

import numpy as np

_ITERATIONS = 20
# Number of perturbed vector pairs sampled to estimate the miss rate of the hash tables.
_PROBES = 20_000


@dataclass(frozen=True)
class Quantiser:
    """Encodes a vector as the signs of `(vector - centre) @ projection`, split into substrings of `substring_bits` bits."""

    centre: np.ndarray
    projection: np.ndarray
    substring_bits: int
    radius: int = 0

    @property
    def tables(self) -> int:
        """The number of hash tables, one per substring."""
        return self.projection.shape[1] // self.substring_bits

    def substrings(self, vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's code as a row of substrings."""
        bits = ((vectors - self.centre) @ self.projection > 0).reshape(
            len(vectors), self.tables, self.substring_bits
        )
        return (bits @ (1 << np.arange(self.substring_bits, dtype=np.uint32))).astype(
            np.uint32
        )


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn a rotation that aligns centred points with hypercube vertices, alternating binarisation and Procrustes steps."""
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2))[0]
    for _ in range(_ITERATIONS):
        # Regularise slightly towards the previous rotation to stabilise directions with zero variance.
        u, _, vt = np.linalg.svd(
            points.T @ np.sign(points @ rotation) + 1e-6 * rotation
        )
        rotation = u @ vt
    return rotation


def fit_quantiser(
    sample: np.ndarray, substring_bits: int, cosine: float, miss_rate: float
) -> Quantiser:
    """Extend the code until at most `miss_rate` of sampled pairs with similarity `cosine` share no substring.

    Each code segment has its own learned rotation of the leading principal components. `radius`
    is the largest Hamming distance observed among those pairs, plus a safety margin.
    """
    rng = np.random.default_rng(0)
    # Shrink the mean towards the origin so that no vector in a tiny sample coincides with the centre.
    centre = sample.sum(axis=0) / (len(sample) + 8)
    centred = sample - centre
    components = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][
        :, : 4 * substring_bits
    ]
    anchors, perturbed = _sample_perturbed_pairs(sample, cosine, rng)
    segments = []
    missed = np.ones(len(anchors), bool)
    distances = np.zeros(len(anchors), np.int64)
    unused_planes = np.empty((sample.shape[1], 0))
    for attempt in count():
        if missed.mean() <= miss_rate:
            return Quantiser(
                centre,
                np.hstack(segments),
                substring_bits,
                int(1.25 * distances.max()) + 2,
            )
        if attempt == 256:
            raise ValueError(
                f"a cosine of {cosine} is too low to be found through substrings of {substring_bits} bits"
            )
        planes = np.hstack(
            [unused_planes, components @ learn_rotation(centred @ components, rng)]
        )
        segment, unused_planes = np.hsplit(
            planes, [planes.shape[1] // substring_bits * substring_bits]
        )
        segment_quantiser = Quantiser(centre, segment, substring_bits)
        flipped_bits = segment_quantiser.substrings(
            anchors
        ) ^ segment_quantiser.substrings(perturbed)
        missed &= flipped_bits.all(axis=1)
        distances += np.bitwise_count(flipped_bits).sum(axis=1, dtype=np.int64)
        segments.append(segment)


def _sample_perturbed_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample vectors and pair each with a copy perturbed to similarity `cosine`, in a direction in which the data varies."""
    anchors, a, b = (
        sample[rng.integers(len(sample), size=_PROBES)].astype(np.float32)
        for _ in range(3)
    )
    directions = (
        a
        - b
        + rng.standard_normal(anchors.shape, np.float32)
        * (0.1 / sample.shape[1] ** 0.5)
    )
    directions -= anchors * np.einsum("ij,ij->i", directions, anchors)[:, None]
    directions /= np.maximum(np.linalg.norm(directions, axis=1, keepdims=True), 1e-6)
    return anchors, cosine * anchors + (1 - cosine**2) ** 0.5 * directions
