"""Cross-polytope hashing with multiprobe (Andoni et al., "Practical and Optimal LSH for Angular
Distance", 2015).

A unit vector is pseudo-randomly rotated and hashed to the nearest signed axis. Several such hashes
are concatenated into a bucket ID, and each vector gets one bucket per hash table.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# A polytope has at most 64 axes, and therefore 2 ** 7 vertices.
POLYTOPE_BITS = 7


def hadamard(vectors: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform along axis 0 (length must be a power of 2)."""
    result = np.array(vectors, order="C")
    buffer = np.empty(vectors.shape, vectors.dtype)
    num_groups = 1
    while num_groups < len(vectors):
        halves = result.reshape(num_groups, 2, -1)
        merged = buffer.reshape(num_groups, 2, -1)
        np.add(halves[:, 0], halves[:, 1], out=merged[:, 0])
        np.subtract(halves[:, 0], halves[:, 1], out=merged[:, 1])
        result, buffer, num_groups = buffer, result, 2 * num_groups
    return result / len(vectors) ** 0.5


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH with `tables` hash functions of 2 ** `bits` buckets each, for vectors around `centre`.

    Vectors are first mapped to the unit sphere by inverse stereographic projection, with those at
    the typical `radius` on the equator. Unlike L2 normalization, this keeps Euclidean neighbours
    close and other vectors apart, even when their norms differ.
    """

    centre: np.ndarray
    radius: float
    tables: int
    bits: int
    seed: int = 0

    def buckets(self, vectors: np.ndarray, probes: int = 1) -> np.ndarray:
        """Return the `probes` buckets per table most likely to contain each vector's neighbours.

        Each table's first probe is the vector's own bucket. Bucket IDs are unique across tables.
        """
        points = self._on_sphere(vectors)
        table_codes = [
            self._probe(points, table, probes) for table in range(self.tables)
        ]
        return np.hstack(
            [codes * self.tables + table for table, codes in enumerate(table_codes)]
        )

    def _on_sphere(self, vectors: np.ndarray) -> np.ndarray:
        """Project onto the unit sphere, returning column vectors zero-padded to a power of two."""
        scaled = (vectors - self.centre) / self.radius
        projection_factor = 2 / (1 + np.square(scaled).sum(axis=1))
        points = np.zeros(
            (max(64, 1 << len(self.centre).bit_length()), len(vectors)), np.float32
        )
        points[: len(self.centre)] = scaled.T * projection_factor
        points[len(self.centre)] = 1 - projection_factor
        return points

    def _probe(self, points: np.ndarray, table: int, probes: int) -> np.ndarray:
        """Return hash codes of the top vertex combinations, by descending sum of inner products."""
        rng = np.random.default_rng([self.seed, table])
        num_points = points.shape[1]
        codes = np.zeros((num_points, 1), np.int64)
        scores = np.zeros((num_points, 1), np.float32)
        for bit_offset in range(0, self.bits, POLYTOPE_BITS):
            num_vertices = 1 << min(POLYTOPE_BITS, self.bits - bit_offset)
            rotated = points
            for signs in rng.choice(np.float32([-1, 1]), (3, len(points), 1)):
                rotated = hadamard(rotated * signs)
            coords = rotated[: num_vertices // 2].T
            scores = (
                scores[:, :, None] + np.hstack([coords, -coords])[:, None, :]
            ).reshape(num_points, -1)
            top_idx = _top_k_indices(scores, probes)
            codes = (
                np.take_along_axis(codes, top_idx // num_vertices, 1) * num_vertices
                + top_idx % num_vertices
            )
            scores = np.take_along_axis(scores, top_idx, 1)
        return codes


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    if k == 1:
        return values.argmax(axis=1)[:, None]
    return np.argsort(-values, axis=1, kind="stable")[:, :k]
