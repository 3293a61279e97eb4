"""Binary codes for unit vectors, learned by iterative quantisation (Gong and Lazebnik, 2011)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_BITS_PER_ROTATION = 64
_ITERATIONS = 30
_RADIUS_SIGMAS = 5

# Centring balances the bits but widens the angle between similar vectors, so clip the mean's norm.
_MAX_CENTRE_NORM = 0.5

# Shuffling one hash table row costs about as much as comparing this many pairs of codes.
_PAIRS_PER_ROW = 32


@dataclass(frozen=True)
class Codebook:
    """Encodes centred, rotated vectors as sign bits. The leading bits form the hash table keys.

    Two vectors are a candidate pair if they match on any of their ``tables`` substrings of
    ``key_bits`` bits and the Hamming distance between their full codes is at most ``radius``.
    """

    centre: np.ndarray
    rotations: np.ndarray
    key_bits: int
    tables: int
    radius: float

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as a row of 64-bit words."""
        signs = (unit_vectors - self.centre) @ self.rotations > 0
        padded = np.pad(signs, ((0, 0), (0, -signs.shape[1] % 64)))
        return np.packbits(padded, axis=1).view(np.uint64)

    def keys(self, codes: np.ndarray) -> np.ndarray:
        """Return each code's bucket key in each hash table."""
        bits = np.unpackbits(
            codes.view(np.uint8), axis=1, count=self.tables * self.key_bits
        )
        substrings = bits.reshape(len(codes), self.tables, self.key_bits)
        return substrings @ (1 << np.arange(self.key_bits))

    def within_radius(self, codes: np.ndarray, other_codes: np.ndarray) -> np.ndarray:
        return np.bitwise_count(codes ^ other_codes).sum(axis=1) <= self.radius


def learn_codebook(
    sample: np.ndarray, num_rows: int, cosine: float, recall: float
) -> Codebook:
    """Learn a codebook from a ``sample`` of unit vectors, for an index of ``num_rows`` vectors.

    Key length grows with the index to keep buckets small, and the number of tables is chosen to
    reach ``recall`` for pairs with similarity exactly ``cosine``. In low dimensions all rotations
    may converge to the same optimum and miss the same pairs; they are then retrained with fewer
    iterations.
    """
    mean = sample.mean(axis=0)
    centre = mean * _MAX_CENTRE_NORM / max(np.linalg.norm(mean), _MAX_CENTRE_NORM)
    half_chord = math.sqrt((1 - cosine) / 2) / (1 - np.linalg.norm(centre))
    flip_prob = min(max(2 * math.asin(min(half_chord, 1)) / math.pi, 0.01), 0.5)

    def count_required_tables(bits: int) -> int:
        return math.ceil(math.log1p(-recall) / math.log1p(-((1 - flip_prob) ** bits)))

    def estimate_cost(bits: int) -> float:
        return count_required_tables(bits) * (
            _PAIRS_PER_ROW + num_rows / 2 ** (bits + 1)
        )

    key_bits = min(range(6, 49), key=estimate_cost)
    num_tables = count_required_tables(key_bits)
    rotation_bits = min(sample.shape[1], _BITS_PER_ROTATION)
    num_rotations = math.ceil(num_tables * key_bits / rotation_bits)
    bits = num_rotations * rotation_bits
    radius = bits * flip_prob + _RADIUS_SIGMAS * math.sqrt(
        bits * flip_prob * (1 - flip_prob)
    )

    rng = np.random.default_rng(0)
    neighbours = _sample_at_cosine(sample, cosine, rng)
    for iterations in (_ITERATIONS, _ITERATIONS // 10, 0):
        rotations = [
            _fit_rotation(sample - centre, rotation_bits, iterations, rng)
            for _ in range(num_rotations)
        ]
        codebook = Codebook(centre, np.hstack(rotations), key_bits, num_tables, radius)
        codes = codebook.encode(sample)
        neighbour_codes = codebook.encode(neighbours)
        shares_bucket = (codebook.keys(codes) == codebook.keys(neighbour_codes)).any(
            axis=1
        )
        if (
            shares_bucket & codebook.within_radius(codes, neighbour_codes)
        ).mean() >= 1 - 10 * (1 - recall):
            break
    return codebook


def _fit_rotation(
    points: np.ndarray, rotation_bits: int, iterations: int, rng: np.random.Generator
) -> np.ndarray:
    """Alternately quantise points to the nearest hypercube vertices and refit the rotation."""
    rotation = _orthonormalize(rng.standard_normal((points.shape[1], rotation_bits)))
    for _ in range(iterations):
        vertices = np.sign(points @ rotation)
        # The previous rotation determines any directions that the points leave unconstrained.
        rotation = _orthonormalize(points.T @ vertices + 1e-6 * rotation)
    return rotation


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    left, _, right = np.linalg.svd(matrix, full_matrices=False)
    return left @ right


def _sample_at_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample a random unit vector at the given cosine similarity to each input vector."""
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal
