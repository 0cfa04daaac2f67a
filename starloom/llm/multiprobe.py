"""P-stable locality-sensitive hashing with multi-probe lookups (Datar et al., 2004; Lv et al., 2007).

Each hash quantizes a random Gaussian projection into slots, and a table's bucket combines one slot
from each of its hashes. A query probes its own bucket and those that differ by one slot in a few
hashes, starting with the nearest slot boundaries.

An extra coordinate maps all vectors onto a sphere, which reduces maximum inner product search to
nearest neighbour search.
"""

import heapq
from dataclasses import dataclass, replace
from typing import Self

import numpy as np

from starloom.llm.arrays import mix64

MAX_PROBES = 256

_HASH_COUNTS = (1, 2, 4, 6, 8, 10, 12, 16, 20, 24)
_SLOT_WIDTH_IN_DISTANCES = 2.5
# Cost of probing one bucket, relative to scoring one vector.
_PROBE_COST = 2


@dataclass(frozen=True)
class HashTables:
    """LSH tables for vectors with norm at most ``radius``, and the number of probes per table.

    A bucket's key is linear in its slots, so the keys of nearby buckets are computed by addition.
    """

    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    radius: float
    probes: int = MAX_PROBES

    @classmethod
    def draw(
        cls,
        shape: tuple[int, int],
        dimensions: int,
        radius: float,
        width: float,
        seed: int,
    ) -> Self:
        """Generate random hashes with the given slot ``width``; ``shape`` is (tables, hashes per table)."""
        rng = np.random.default_rng(seed)
        directions = rng.normal(size=(dimensions + 1, *shape)) / width
        multipliers = rng.integers(-(2**63), 2**63 - 1, shape)
        # Shift far from zero, because all-zero slots would produce the same key in every table.
        return cls(directions, 2**20 + rng.random(shape), multipliers, radius)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table."""
        slots = np.floor(self._project(lift_to_sphere(vectors, self.radius))).astype(
            np.int64
        )
        return _hash_keys((slots * self.multipliers).sum(-1))

    def probe_sequence(self, queries: np.ndarray) -> np.ndarray:
        """Return bucket keys by (query, table, probe), with those most likely to hold a neighbour first."""
        slots, slot_offsets = np.divmod(self._project(lift_queries(queries)), 1)
        boundary_order = np.argsort(
            np.concatenate([slot_offsets, 1 - slot_offsets], axis=-1), axis=-1
        )
        key_deltas = np.concatenate([-self.multipliers, self.multipliers], axis=-1)
        key_deltas = np.take_along_axis(key_deltas[None], boundary_order, axis=-1)
        base_keys = (slots.astype(np.int64) * self.multipliers).sum(-1)
        perturbations = generate_perturbations(self.multipliers.shape[1], self.probes)
        return _hash_keys(
            np.stack(
                [
                    base_keys + key_deltas[..., indices].sum(-1)
                    for indices in perturbations
                ],
                axis=-1,
            )
        )

    def _project(self, points: np.ndarray) -> np.ndarray:
        return np.einsum("nd,dth->nth", points, self.directions) + self.shifts


def lift_to_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Scale vectors into the unit ball and append a coordinate that puts them on the unit sphere."""
    scaled = vectors / radius
    extra_coordinate = np.sqrt(np.maximum(1 - (scaled**2).sum(-1, keepdims=True), 0))
    return np.concatenate([scaled, extra_coordinate], axis=-1)


def lift_queries(queries: np.ndarray) -> np.ndarray:
    """Normalize queries and append a zero coordinate, so distance decreases as inner product increases."""
    scaled = queries / np.abs(queries).max(-1, keepdims=True)
    return np.pad(
        scaled / np.linalg.norm(scaled, axis=-1, keepdims=True), [(0, 0), (0, 1)]
    )


def generate_perturbations(num_hashes: int, limit: int) -> list[list[int]]:
    """Return up to ``limit`` perturbation sets, ordered by expected squared distance.

    Each set lists the slot boundaries to cross, indexed from the nearest. The first set is empty,
    and no set crosses both boundaries of one slot.
    """
    ranks = np.arange(1, num_hashes + 1)
    near_costs = ranks * (ranks + 1) / (4 * (num_hashes + 1) * (num_hashes + 2))
    costs = np.concatenate(
        [near_costs, (1 - ranks / (num_hashes + 1) + near_costs)[::-1]]
    ).tolist()
    perturbations = [[]]
    heap = [(costs[0], [0])]
    max_index = 2 * num_hashes - 1
    while heap and len(perturbations) < limit:
        _, candidate = heapq.heappop(heap)
        successors = [[*candidate[:-1], candidate[-1] + 1]]
        if max_index - candidate[-1] not in candidate:
            perturbations.append(candidate)
            successors.append([*candidate, candidate[-1] + 1])
        for successor in successors if candidate[-1] < max_index else ():
            heapq.heappush(heap, (sum(costs[i] for i in successor), successor))
    return perturbations


@dataclass(frozen=True)
class TuningSample:
    """Data for tuning hash tables: sampled queries, their true neighbours and other sampled vectors.

    ``asked_by`` holds each neighbour's query index. Each vector in ``others`` represents ``weight`` rows.
    """

    queries: np.ndarray
    neighbours: np.ndarray
    asked_by: np.ndarray
    others: np.ndarray
    weight: float

    def cheapest(
        self, num_tables: int, radius: float, target_recall: float, seed: int
    ) -> tuple[HashTables, float]:
        """Return the lowest-cost tables that reach ``target_recall`` (or come closest) and their recall."""
        differences = (
            lift_to_sphere(self.neighbours, radius)
            - lift_queries(self.queries)[self.asked_by]
        )
        distances = (
            np.linalg.norm(differences, axis=1) if len(differences) else np.ones(1)
        )
        width = _SLOT_WIDTH_IN_DISTANCES * max(np.quantile(distances, 0.99), 1e-3)
        candidates = []
        for num_hashes in _HASH_COUNTS:
            tables = HashTables.draw(
                (num_tables, num_hashes), self.others.shape[1], radius, width, seed
            )
            recalls, costs = self._by_turn(tables)
            probe_index = min(np.searchsorted(recalls, target_recall), len(recalls) - 1)
            sort_key = max(target_recall - recalls[probe_index], 0), costs[probe_index]
            candidates.append(
                (
                    sort_key,
                    replace(tables, probes=int(probe_index) + 1),
                    float(recalls[probe_index]),
                )
            )
        return min(candidates, key=lambda candidate: candidate[0])[1:]

    def _by_turn(self, tables: HashTables) -> tuple[np.ndarray, np.ndarray]:
        """Return the cumulative recall and cost over all queries after each probe."""
        probe_keys = tables.probe_sequence(self.queries)
        neighbour_keys = tables.buckets(self.neighbours)
        hits = np.zeros((len(neighbour_keys), probe_keys.shape[-1]), bool)
        for table in range(probe_keys.shape[1]):
            hits |= probe_keys[self.asked_by, table] == neighbour_keys[:, table, None]
        miss_rates = (~np.logical_or.accumulate(hits, axis=1)).sum(0) / max(
            len(hits), 1
        )
        other_keys = np.sort(tables.buckets(self.others).ravel())
        bucket_sizes = np.searchsorted(
            other_keys, probe_keys, "right"
        ) - np.searchsorted(other_keys, probe_keys)
        return (
            1 - miss_rates,
            (bucket_sizes * self.weight + _PROBE_COST).sum((0, 1)).cumsum(),
        )


def _hash_keys(keys: np.ndarray) -> np.ndarray:
    return mix64(keys.view(np.uint64)).view(np.int64)
