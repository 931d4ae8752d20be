"""Locality-sensitive hashing for Euclidean distance (Datar et al., 2004), on unit vectors.

Each hash is ``floor((a . v + b) / width)`` with Gaussian ``a`` and uniform ``b``. Two vectors share
a bucket in a table if all of that table's hashes match. For unit vectors, Euclidean distance is a
function of cosine similarity.
"""

import math
from dataclasses import dataclass, field
from typing import Self

import numpy as np

# Ratio of cell width to target distance. A value near 4 minimizes false positives at a given recall.
WIDTH_RATIO = 4.0
MIN_PROJECTIONS = 4

# Quantizing to this grid makes all products and sums exact, so bucketing is deterministic across machines.
_GRID_SCALE = 2.0**20


@dataclass(frozen=True)
class LSHTables:
    tables: int
    projections: int
    width: float
    seed: int = 0
    _drawn: dict = field(default_factory=dict, repr=False, compare=False)

    @classmethod
    def sized_for(
        cls,
        num_vectors: int,
        min_cosine: float,
        recall: float,
        bucket_size: int,
        seed: int = 0,
    ) -> Self:
        """Size the tables so that ``num_vectors`` unrelated vectors average at most ``bucket_size`` per
        bucket, while a pair with similarity ``min_cosine`` collides with probability ``recall``.
        """
        max_distance = max(cosine_to_euclidean(min_cosine), 1e-3)
        width = WIDTH_RATIO * max_distance
        p_unrelated = collision_probability(cosine_to_euclidean(0), width)
        required_projections = math.log(bucket_size / max(num_vectors, 1)) / math.log(
            p_unrelated
        )
        projections = max(MIN_PROJECTIONS, math.ceil(required_projections))
        table_recall = collision_probability(max_distance, width) ** projections
        return cls(
            math.ceil(math.log1p(-recall) / math.log1p(-table_recall)),
            projections,
            width,
            seed,
        )

    def buckets(
        self, unit_vectors: np.ndarray, tables: range | None = None
    ) -> np.ndarray:
        """Return each unit vector's bucket id in each of ``tables`` (all tables by default)."""
        tables = range(self.tables) if tables is None else tables
        hash_slice = slice(
            tables.start * self.projections, tables.stop * self.projections
        )
        directions, offsets, multipliers = (
            param[..., hash_slice] for param in self._functions(unit_vectors.shape[1])
        )
        projected = np.rint(unit_vectors * _GRID_SCALE) @ directions / _GRID_SCALE**2
        cells = np.floor(projected / self.width + offsets).astype(np.int64)
        return (
            (cells * multipliers)
            .reshape(len(unit_vectors), len(tables), self.projections)
            .sum(axis=2)
        )

    def _functions(self, dim: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each hash's ``a`` and ``b``, and the odd multiplier that mixes its cell into the bucket id."""
        if dim not in self._drawn:
            num_hashes = self.tables * self.projections
            rng = np.random.default_rng([self.seed, num_hashes])
            directions = np.rint(rng.standard_normal((dim, num_hashes)) * _GRID_SCALE)
            self._drawn[dim] = (
                directions,
                rng.random(num_hashes),
                rng.integers(2**63, size=num_hashes) | 1,
            )
        return self._drawn[dim]


def cosine_to_euclidean(cosine: float) -> float:
    return math.sqrt(2 - 2 * cosine)


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that two points ``distance`` apart collide under a single hash."""
    ratio = width / distance
    return math.erf(ratio / math.sqrt(2)) + math.sqrt(2 / math.pi) / ratio * math.expm1(
        -(ratio**2) / 2
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale finite, non-zero rows to unit length in double precision, avoiding overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
