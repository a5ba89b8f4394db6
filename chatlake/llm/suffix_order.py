"""Constant-time comparison of suffixes by their leading symbols, using a difference cover.

The sample consists of the suffixes at positions 1 and 2 modulo 3. For any two positions, a shift of at
most two moves both into the sample, so they can be compared by that many symbols and then by the ranks
of the sample suffixes. Symbols are fixed-width byte strings, and all sort keys are byte strings too.
"""

from dataclasses import dataclass
from itertools import combinations, product

import numpy as np

# For each phase (position modulo 3), the two shifts that land on a sample position.
_SHIFTS = np.array([(1, 2), (0, 1), (0, 2)])
RANK_DTYPE = np.dtype(">u8")


def sample_positions(size: int) -> np.ndarray:
    """Return the sample positions, ordered so that positions three apart are adjacent."""
    return np.concatenate([np.arange(1, size, 3), np.arange(2, size, 3)])


def grams(symbols: np.ndarray, length: int) -> np.ndarray:
    """Return the n-gram of ``length`` symbols at each position as a byte string, zero-padded past the end."""
    padded = np.concatenate([symbols, np.zeros(length, symbols.dtype)])
    return np.ndarray(
        len(symbols), f"S{length * symbols.itemsize}", padded, strides=padded.strides
    )


def _argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort byte strings, presorting them as integers built from their first varying bytes.

    Integers sort several times faster, and the final exact sort is adaptive, so it is cheap on presorted input.
    """
    key_bytes = keys.view(np.uint8).reshape(len(keys), keys.itemsize)
    varying_columns = np.flatnonzero((key_bytes[::61] != key_bytes[:1]).any(axis=0))[:8]
    prefixes = np.zeros((len(keys), 8), np.uint8)
    for i, column in enumerate(varying_columns):
        prefixes[:, 7 - i] = key_bytes[:, column]
    approx_order = np.argsort(prefixes.view("<u8").ravel())
    return approx_order[np.argsort(keys.take(approx_order), kind="stable")]


def _find_range_indices(splitters: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Sum each key's left and right insertion points in the sorted splitters. An 8-byte prefix usually suffices."""
    splitter_prefixes, key_prefixes = (
        strings.astype("S8").view(">u8").astype(np.uint64)
        for strings in (splitters, keys)
    )
    num_below = np.searchsorted(splitter_prefixes, key_prefixes)
    range_indices = 2 * num_below
    ties = np.flatnonzero(
        splitter_prefixes.take(num_below, mode="clip") == key_prefixes
    )
    range_indices[ties] = sum(
        np.searchsorted(splitters, keys[ties], side) for side in ("left", "right")
    )
    return range_indices


@dataclass(frozen=True)
class SuffixOrder:
    """Orders suffixes by their first ``depth`` symbols of ``width`` bytes each.

    Each suffix is a record with a ``position`` field, plus an ``owner`` field if ``owned`` is set.
    """

    width: int
    depth: int
    owned: bool = False

    @property
    def sample_depth(self) -> int:
        """Number of symbol triples to rank the sample by. If zero, the raw symbols are the sort key."""
        return max(self.depth - 2, 0) // 3

    @property
    def dtype(self) -> np.dtype:
        """Record layout: two leading symbols, two sample ranks, and the trailing symbols they may not cover."""
        fields = [
            ("position", "<u4"),
            ("tail", f"S{(self.depth - 3 * self.sample_depth) * self.width}"),
        ]
        if self.sample_depth:
            fields += [
                ("head", f"S{2 * self.width}"),
                ("near", RANK_DTYPE),
                ("far", RANK_DTYPE),
            ]
        return np.dtype(fields + [("owner", "<i8")] * self.owned)

    def records(
        self, positions: np.ndarray, symbols: np.ndarray, ranks: np.ndarray | None
    ) -> np.ndarray:
        """Build the suffix records at ``positions``, given ``ranks`` in :func:`sample_positions` order."""
        records = np.zeros(len(positions), self.dtype)
        ranked_length = 3 * self.sample_depth
        records["position"] = positions
        records["tail"] = grams(symbols, self.depth - ranked_length)[
            positions + ranked_length
        ]
        if self.sample_depth:
            rank_by_position = np.zeros(len(symbols), RANK_DTYPE)
            rank_by_position[sample_positions(len(symbols))] = ranks
            phases = positions % 3
            records["head"] = grams(symbols, 2)[positions]
            records["near"] = rank_by_position[positions + _SHIFTS[:, 0][phases]]
            records["far"] = rank_by_position[positions + _SHIFTS[:, 1][phases]]
        return records

    def _by_phase(self, records: np.ndarray) -> list[np.ndarray]:
        if not self.sample_depth:
            return [np.arange(len(records))]
        phases = records["position"] % 3
        return [np.flatnonzero(phases == phase) for phase in range(3)]

    def _keys(self, records: np.ndarray, phase: int) -> list[np.ndarray]:
        """Build the sort keys for comparing records of ``phase`` against the records of each phase."""
        if not self.sample_depth:
            return [np.ascontiguousarray(records["tail"])]
        keys_by_shift = {}
        for shift, rank_field in zip(_SHIFTS[phase], ("near", "far")):
            head_fields = [("head", f"S{shift * self.width}")] if shift else []
            key = np.empty(
                len(records),
                [*head_fields, (rank_field, RANK_DTYPE), ("tail", self.dtype["tail"])],
            )
            for name in key.dtype.names:
                key[name] = records[name]
            keys_by_shift[shift] = key.view(f"S{key.itemsize}")
        return [
            keys_by_shift[min(set(keys_by_shift) & set(other_shifts))]
            for other_shifts in _SHIFTS
        ]

    def sort(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that sort the records, and a mask of where the prefix differs from the previous one.

        Sorts each phase separately, merges the phases, then compares adjacent records.
        """
        indices_by_phase = self._by_phase(records)
        keys = []
        for phase, indices in enumerate(indices_by_phase):
            phase_keys = self._keys(records.take(indices), phase)
            order = _argsort(phase_keys[phase])
            indices_by_phase[phase] = indices[order]
            keys.append([key.take(order) for key in phase_keys])

        phases = range(len(indices_by_phase))
        merged_positions = [np.arange(len(indices)) for indices in indices_by_phase]
        for left, right in combinations(phases, 2):
            insertion_points = np.searchsorted(keys[right][left], keys[left][right])
            merged_positions[left] += insertion_points
            merged_positions[right] += np.cumsum(
                np.bincount(
                    insertion_points, minlength=len(indices_by_phase[right]) + 1
                )
            )[:-1]

        sorted_indices, index_in_phase = np.empty((2, len(records)), np.int64)
        phase_at = np.empty(len(records), np.int8)
        for phase, positions in enumerate(merged_positions):
            (
                sorted_indices[positions],
                index_in_phase[positions],
                phase_at[positions],
            ) = (indices_by_phase[phase], np.arange(len(positions)), phase)
        differs = np.ones(len(records), bool)
        for left, right in product(phases, phases):
            pair_starts = np.flatnonzero(
                (phase_at[:-1] == left) & (phase_at[1:] == right)
            )
            differs[pair_starts + 1] = keys[left][right].take(
                index_in_phase[pair_starts]
            ) != keys[right][left].take(index_in_phase[pair_starts + 1])
        return sorted_indices, differs

    def ranges(self, records: np.ndarray, splitters: np.ndarray) -> np.ndarray:
        """Range-partition records by sorted, distinct splitters: ``2i`` just below splitter ``i``, ``2i + 1`` if equal."""
        splitter_keys_by_phase = [
            self._keys(splitters.take(indices), phase)
            for phase, indices in enumerate(self._by_phase(splitters))
        ]
        range_indices = np.zeros(len(records), np.int32)
        for phase, indices in enumerate(self._by_phase(records)):
            key_pairs = zip(
                splitter_keys_by_phase, self._keys(records.take(indices), phase)
            )
            range_indices[indices] = sum(
                _find_range_indices(splitter_keys[phase], keys)
                for splitter_keys, keys in key_pairs
                if len(splitter_keys[phase])
            )
        return range_indices
