"""P-stable locality-sensitive hashing (Datar et al., 2004) with query-directed probing (Lv et al., 2007).

Each table quantizes several Gaussian projections into fixed-width slots; a point's slots together
identify its bucket. A near neighbour outside the query's bucket is most likely just across the slot
boundaries closest to the query, so those buckets are probed next.
"""

import heapq
from bisect import bisect_left
from dataclasses import dataclass, replace
from functools import cache

import numpy as np

# Number of candidate perturbations to rank for each bucket that a query probes.
_SHORTLIST_FACTOR = 3


@cache
def _likely_perturbations(hashes: int, count: int) -> np.ndarray:
    """Return perturbation masks sorted by expected distance, with one column per slot boundary, nearest first.

    Boundaries ``j`` and ``2 * hashes - 1 - j`` share a slot, so no row sets both. The first row is all zeros.
    """
    num_boundaries = 2 * hashes
    expected_scores = ((np.arange(num_boundaries) + 1) / (num_boundaries + 1)) ** 2
    perturbations = [()]
    heap = [(expected_scores[0], (0,))]
    while heap and len(perturbations) < count:
        _, perturbation = heapq.heappop(heap)
        if not any(num_boundaries - 1 - j in perturbation for j in perturbation):
            perturbations.append(perturbation)
        if (next_boundary := perturbation[-1] + 1) < num_boundaries:
            for successor in (
                (*perturbation[:-1], next_boundary),
                (*perturbation, next_boundary),
            ):
                heapq.heappush(
                    heap, (expected_scores[list(successor)].sum(), successor)
                )
    return np.array(
        [
            [j in perturbation for j in range(num_boundaries)]
            for perturbation in perturbations
        ],
        np.int64,
    )


@dataclass(frozen=True)
class HashTables:
    """LSH parameters indexed by table, then hash. A bucket id is the dot product of its slots and ``multipliers``."""

    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    width: float = 1.0

    @classmethod
    def draw(cls, dimensions: int, tables: int, hashes: int, seed: int) -> "HashTables":
        """Generate random hash tables for points with the given number of dimensions."""
        rng = np.random.default_rng(seed)
        return cls(
            rng.normal(size=(tables, hashes, dimensions)),
            rng.random((tables, hashes)),
            rng.integers(-(2**63), 2**63, (tables, hashes)),
        )

    def groups(self, size: int) -> list["HashTables"]:
        """Split the tables into groups of at most ``size``."""
        slices = (
            slice(start, start + size) for start in range(0, len(self.shifts), size)
        )
        return [
            HashTables(
                self.directions[s], self.shifts[s], self.multipliers[s], self.width
            )
            for s in slices
        ]

    def _places(self, points: np.ndarray) -> np.ndarray:
        return np.tensordot(points, self.directions, (1, 2)) / self.width + self.shifts

    def buckets(self, points: np.ndarray) -> np.ndarray:
        """Return the bucket id of each point in each table."""
        return (np.floor(self._places(points)).astype(np.int64) * self.multipliers).sum(
            axis=2
        )

    def probes(self, queries: np.ndarray, count: int) -> np.ndarray:
        """Return up to ``count`` buckets per query and table, by decreasing likelihood of containing a neighbour."""
        slot_offsets = self._places(queries) % 1
        distances = np.concatenate([slot_offsets, 1 - slot_offsets], axis=2)
        steps = np.broadcast_to(
            np.concatenate([-self.multipliers, self.multipliers], axis=1),
            distances.shape,
        )
        boundary_order = np.argsort(distances, axis=2)
        perturbations = _likely_perturbations(
            self.shifts.shape[1], _SHORTLIST_FACTOR * count
        ).T
        scores = np.take_along_axis(
            distances, boundary_order, 2
        ) ** 2 @ perturbations.astype(float)
        bucket_deltas = np.take_along_axis(steps, boundary_order, 2) @ perturbations
        best_idx = np.argsort(scores, axis=2, kind="stable")[:, :, :count]
        return self.buckets(queries)[:, :, None] + np.take_along_axis(
            bucket_deltas, best_idx, 2
        )

    def tuned(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        neighbours: np.ndarray,
        probes: int,
        recall: float,
    ) -> tuple["HashTables", float]:
        """Find the smallest slot width at which ``queries[query_idx]`` retrieve their ``neighbours`` at ``recall``.

        Returns the tuned tables and the achieved recall. Points lie on the unit sphere, so wide slots contain them all.
        """

        def measure_recall(width: float) -> float:
            tables = replace(self, width=width)
            probed_buckets = tables.probes(queries, probes)[query_idx]
            return float(
                (probed_buckets == tables.buckets(neighbours)[:, :, None])
                .any(axis=(1, 2))
                .mean()
            )

        widths = np.geomspace(0.05, 1000, 256).tolist()
        width = widths[
            bisect_left(widths, recall, hi=len(widths) - 1, key=measure_recall)
        ]
        return replace(self, width=width), measure_recall(width)
