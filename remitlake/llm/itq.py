"""Binary codes from iterative quantisation (Gong and Lazebnik, 2011), indexed by hash tables for Hamming search."""

from dataclasses import dataclass, replace
from math import comb
from typing import Self

import numpy as np

CODE_BITS = 256

_ITERATIONS = 30
_CODES_PER_BUCKET = 128
_MIN_KEY_BITS = 4
_MAX_TABLES = 256
_CALIBRATION_PAIRS = 4096
_RADIUS_MARGIN = 4
# Centring balances the bits, but a centre too close to the vectors would give near neighbours very different codes.
_MAX_CENTRE_NORM = 0.5


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row, leaving zero rows unchanged."""
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(float).tiny
    )


def learn_rotation(
    projected: np.ndarray, rng: np.random.Generator, iterations: int = _ITERATIONS
) -> np.ndarray:
    """Learn a rotation that reduces quantisation error by alternating binarisation and orthogonal Procrustes steps."""
    rotation, _ = np.linalg.qr(rng.standard_normal((projected.shape[1],) * 2))
    for _ in range(iterations):
        u, _, vt = np.linalg.svd(
            projected.T @ np.where(projected @ rotation > 0, 1.0, -1.0)
        )
        rotation = u @ vt
    return rotation


@dataclass(frozen=True)
class CodeIndex:
    """Encodes unit vectors as `CODE_BITS`-bit codes. Each row of `tables` lists the key bits of one hash table.

    Two codes are a candidate pair if they share a key in any table and their Hamming distance is at most `radius`.
    """

    centre: np.ndarray
    projection: np.ndarray
    tables: np.ndarray
    radius: int

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        population_size: int,
        threshold: float,
        recall: float,
        seed: int = 0,
    ) -> Self:
        """Fit the index to a sample of unit vectors, targeting `recall` for pairs at cosine similarity `threshold`.

        Vectors with fewer than `CODE_BITS` dimensions use several rotations. Key length grows with `population_size`
        to keep bucket sizes stable, and tables are added to compensate for the lost recall.
        """
        rng = np.random.default_rng(seed)
        centre = sample.mean(axis=0)
        centre *= _MAX_CENTRE_NORM / max(np.linalg.norm(centre), _MAX_CENTRE_NORM)
        centred = sample - centre
        axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -CODE_BITS:]
        rotations = [
            axes @ learn_rotation(centred @ axes, rng)
            for _ in range(-(-CODE_BITS // axes.shape[1]))
        ]
        encoder = cls(
            centre,
            np.hstack(rotations)[:, :CODE_BITS],
            np.empty((0, 0), int),
            CODE_BITS,
        )

        # Calibrate on perturbed vectors, because the rotations keep the training sample away from the bit boundaries.
        anchors = _rotate_to_cosine(
            sample[rng.integers(len(sample), size=_CALIBRATION_PAIRS)],
            min(threshold, 0.9),
            sample,
            rng,
        )
        neighbours = _rotate_to_cosine(anchors, threshold, sample, rng)
        distances = np.bitwise_count(
            encoder.codes(anchors) ^ encoder.codes(neighbours)
        ).sum(axis=1)
        key_bits, n_tables = _choose_table_shape(distances, population_size, recall)
        # Keys are disjoint slices of a permutation of the code's bits, with a new permutation whenever one runs out.
        usable_bits = CODE_BITS - CODE_BITS % max(key_bits, 1)
        bits = np.concatenate(
            [
                rng.permutation(CODE_BITS)[:usable_bits]
                for _ in range(n_tables * key_bits // usable_bits + 1)
            ]
        )
        tables = bits[: n_tables * key_bits].reshape(n_tables, key_bits)
        return replace(
            encoder, tables=tables, radius=int(distances.max()) + _RADIUS_MARGIN
        )

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as a row of 64-bit words."""
        return np.packbits((vectors - self.centre) @ self.projection > 0, axis=1).view(
            np.uint64
        )

    def keys(self, codes: np.ndarray, table_index: int) -> np.ndarray:
        """Return each code's bucket key in the given hash table."""
        bits = self.tables[table_index]
        return ((codes.view(np.uint8)[:, bits // 8] >> bits % 8) & 1) @ (
            1 << np.arange(len(bits))
        )


def _rotate_to_cosine(
    vectors: np.ndarray, cosine: float, sample: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each vector to the given cosine similarity with the original, in a direction in which the sample varies."""
    sample_a, sample_b = sample[rng.integers(len(sample), size=(2, len(vectors)))]
    direction = sample_a - sample_b + 1e-3 * rng.standard_normal(vectors.shape)
    orthogonal = normalise_rows(
        direction - vectors * (direction * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def _choose_table_shape(
    distances: np.ndarray, population_size: int, recall: float
) -> tuple[int, int]:
    """Return the bits per key and the minimum table count that achieve `recall` for pairs at these Hamming distances."""
    distance_probs = np.bincount(distances.astype(int), minlength=CODE_BITS + 1) / len(
        distances
    )
    table_counts = np.arange(1, _MAX_TABLES + 1)
    for key_bits in range(
        max(_MIN_KEY_BITS, round(np.log2(population_size / _CODES_PER_BUCKET))), 0, -1
    ):
        collision_probs = np.array(
            [
                comb(CODE_BITS - distance, key_bits) / comb(CODE_BITS, key_bits)
                for distance in range(CODE_BITS + 1)
            ]
        )
        expected_recall = (
            1 - (1 - collision_probs) ** table_counts[:, None]
        ) @ distance_probs
        if expected_recall[-1] >= recall:
            return key_bits, int(table_counts[expected_recall >= recall][0])
    return 0, 1
