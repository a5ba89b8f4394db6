"""Optimal splitting of a token stream into windows, using dynamic programming with a monotonic queue."""

from collections import deque
from dataclasses import dataclass

import numpy as np

from chatlake.llm.arrays import ragged_arange


@dataclass(frozen=True)
class CutCosts:
    """Cost model for choosing cut points, measured in padding tokens.

    Each window is padded to ``length``. A cut at a document boundary is free, and one at a sentence
    boundary costs ``sentence_penalty``. A sentence longer than an eighth of a window may be split at a
    cost of ``truncation_penalty``, which ensures that every stream can be packed.
    """

    length: int = 1024
    sentence_penalty: int = 24
    truncation_penalty: int = 96

    def __post_init__(self):
        if self.length < 1:
            raise ValueError("a window holds at least one token")

    def candidates(
        self, document_bounds: np.ndarray, sentence_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted candidate cut positions and their penalties."""
        boundaries = np.sort(np.concatenate([document_bounds, sentence_ends]))
        gaps = np.diff(boundaries)
        stride = max(self.length // 64, 1)
        cuts_per_gap = np.where(gaps > self.length // 8, (gaps - 1) // stride, 0)
        mid_sentence_cuts = (
            np.repeat(boundaries[:-1], cuts_per_gap)
            + (ragged_arange(cuts_per_gap) + 1) * stride
        )

        cuts_by_type = document_bounds, sentence_ends, mid_sentence_cuts
        penalties = np.repeat(
            [0, self.sentence_penalty, self.truncation_penalty],
            list(map(len, cuts_by_type)),
        )
        positions, first_indices = np.unique(
            np.concatenate(cuts_by_type), return_index=True
        )
        return positions, penalties[first_indices]

    def best_cuts(self, positions: np.ndarray, penalties: np.ndarray) -> np.ndarray:
        """Return the minimum-cost cuts, including the first and last positions, in linear time.

        Each cut's cumulative cost is stored with its position added. A padded window then adds ``length``
        wherever it starts, so the best start is the lowest-cost one in range: the front of the queue.
        """
        position_list = positions.tolist()
        penalty_list = penalties.tolist()
        costs = [0] * len(position_list)
        predecessors = [0] * len(position_list)
        queue = deque([0])
        for end in range(1, len(position_list)):
            while position_list[end] - position_list[queue[0]] > self.length:
                queue.popleft()
            predecessors[end] = queue[0]
            costs[end] = min_cost = costs[queue[0]] + self.length + penalty_list[end]
            while queue and costs[queue[-1]] >= min_cost:
                queue.pop()
            queue.append(end)

        cut_indices = [len(position_list) - 1]
        while cut_indices[-1]:
            cut_indices.append(predecessors[cut_indices[-1]])
        return positions[cut_indices[::-1]]
