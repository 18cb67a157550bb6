"""Locality-sensitive hashing (LSH) of unit vectors onto the E8 lattice.

E8 consists of the points whose eight coordinates are all integers or all half-integers and have an even sum. Its
Voronoi cells are more spherical than cubes, so they separate fewer close pairs. Decoding follows Conway and Sloane,
"Fast Quantizing and Decoding Algorithms for Lattice Quantizers and Codes", IEEE Transactions on Information Theory,
1982.
"""

import math
from dataclasses import dataclass, replace
from itertools import product

import numpy as np

from clickloom.llm.batches import mix_hashes

# E8 root vectors: the offsets from a lattice point to its 240 nearest neighbours.
ROOTS = np.array(
    [
        offset
        for offset in product((-1, 0, 1), repeat=8)
        if np.count_nonzero(offset) == 2
    ]
    + [offset for offset in product((-0.5, 0.5), repeat=8) if sum(offset) % 2 == 0]
)
# Projections are scaled so that a pair at the threshold differs by this much per coordinate.
SPREAD = 0.2
# Blocks are added until the expected number of unrelated vectors in a vector's cell is at most this value.
EXPECTED_RANDOM_COLLISIONS = 0.25
TRIALS = 5_000


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each vector along the last axis."""
    ints = _nearest_with_even_sum(points)
    half_ints = _nearest_with_even_sum(points - 0.5) + 0.5
    use_ints = ((points - ints) ** 2).sum(-1, keepdims=True) <= (
        (points - half_ints) ** 2
    ).sum(-1, keepdims=True)
    return np.where(use_ints, ints, half_ints)


def _nearest_with_even_sum(points: np.ndarray) -> np.ndarray:
    """Round to integers. If the sum is odd, round the coordinate with the largest error the other way."""
    rounded = np.rint(points)
    error = points - rounded
    is_max_error = np.abs(error).argmax(-1)[..., None] == np.arange(8)
    return rounded + is_max_error * (rounded.sum(-1, keepdims=True) % 2) * np.where(
        error < 0, -1, 1
    )


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH on the E8 lattice.

    Each of the ``tables`` randomly projects a vector to ``blocks`` blocks of eight coordinates and quantises each block
    to E8. The vector is assigned to the resulting cell and to the ``probes`` nearest neighbouring cells.
    """

    scale: float
    blocks: int
    probes: int
    tables: int
    seed: int = 0

    @classmethod
    def for_recall(
        cls, cosine: float, recall: float, num_vectors: int, seed: int = 0
    ) -> "LatticeHash":
        """Tune a hash for ``num_vectors`` so that pairs at similarity ``cosine`` collide with probability ``recall``."""
        if not (0 < cosine < 1 and 0 < recall < 1):
            raise ValueError("cosine and recall must lie between 0 and 1")
        single_block = cls(
            SPREAD / math.sqrt(2 - 2 * cosine), blocks=1, probes=0, tables=1, seed=seed
        )
        random_collision_prob = min(
            max(single_block.collision_chance(0), 1 / TRIALS), 0.5
        )
        blocks = max(
            1,
            math.ceil(
                math.log(
                    EXPECTED_RANDOM_COLLISIONS / max(num_vectors, 1),
                    random_collision_prob,
                )
            ),
        )
        single_table = replace(single_block, blocks=blocks, probes=2 * blocks)
        collision_prob = min(
            max(single_table.collision_chance(cosine), 1 / TRIALS), recall
        )
        return replace(
            single_table,
            tables=math.ceil(math.log1p(-recall) / math.log1p(-collision_prob)),
        )

    def collision_chance(self, cosine: float) -> float:
        """Estimate by Monte Carlo the per-table collision probability of two unit vectors at similarity ``cosine``."""
        left, orthogonal = np.random.default_rng(0).normal(
            0, self.scale, (2, TRIALS, self.blocks, 8)
        )
        right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
        shift = np.random.default_rng(1).uniform(0, 2, left.shape)
        left_keys, right_keys = (
            self._probe(points + shift, np.random.default_rng(2))
            for points in (left, right)
        )
        return float(
            (left_keys[:, :, None] == right_keys[:, None, :]).any((1, 2)).mean()
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the 64-bit keys of the cells assigned to each unit vector."""
        keys = []
        for table_index in range(self.tables):
            rng = np.random.default_rng([self.seed, table_index, vectors.shape[1]])
            projection = rng.normal(0, self.scale, (vectors.shape[1], self.blocks * 8))
            points = vectors @ projection + rng.uniform(0, 2, self.blocks * 8)
            keys.append(self._probe(points.reshape(-1, self.blocks, 8), rng))
        return np.hstack(keys)

    def _probe(self, points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Return the keys of each point's cell and its ``probes`` nearest neighbouring cells.

        Before mixing, keys are linear in the doubled coordinates, so a neighbour's key is the cell's plus the offset's.
        """
        weights = rng.integers(-(2**63), 2**63, (self.blocks, 8)) | 1
        centres = nearest_points(points)
        cell_keys = ((2 * centres).astype(np.int64) * weights).sum((1, 2))
        offset_keys = (weights @ (2 * ROOTS).astype(np.int64).T).ravel()
        probe_scores = ((points - centres).reshape(-1, 8) @ ROOTS.T).reshape(
            len(points), -1
        )
        keys = [cell_keys]
        for _ in range(self.probes):
            nearest = probe_scores.argmax(1)
            probe_scores[np.arange(len(points)), nearest] = -np.inf
            keys.append(cell_keys + offset_keys[nearest])
        return mix_hashes(np.column_stack(keys).view(np.uint64)).view(np.int64)
