"""Recompression (Jeż, 2016): a locally consistent parse, where equal substrings share interior symbols.

Each round first replaces every run of a repeated symbol with a new symbol (block compression). It then
partitions the symbols into left and right sets and replaces each left-right pair (pair compression).
Symbol ids and sides are hashed from a symbol's content and the round number, so they are consistent
across tasks without a shared dictionary or a shuffle between rounds.

Each window is tracked through the rounds. A boundary symbol that could merge with one outside the
window is popped first. Which symbols are popped, and when, depends only on the window's own words,
so the popped symbols encode the window identically wherever it occurs.
"""

from itertools import count
from typing import NamedTuple

import numpy as np

from chatlake.llm.arrays import GOLDEN_RATIO_64, run_start_mask, mix

# The top byte stores a symbol's length in words, capped at 255, so the maximum symbol is also a longest one.
_LENGTH_SHIFT = np.uint64(56)


class WindowSignatures(NamedTuple):
    """Each window's longest symbol and an order-sensitive hash of all its symbols."""

    longest: np.ndarray
    signature: np.ndarray


def _encode_symbols(hashes: np.ndarray, words: np.ndarray | int) -> np.ndarray:
    return (np.minimum(words, 255).astype(np.uint64) << _LENGTH_SHIFT) | (
        mix(hashes) >> np.uint64(8)
    )


def _encode_runs(symbols: np.ndarray, run_lengths: np.ndarray) -> np.ndarray:
    """Encode each symbol and its run length as one symbol. Runs of length one keep the original symbol."""
    encoded = symbols.copy()
    repeated_idx = np.flatnonzero(run_lengths > 1)
    symbols = symbols[repeated_idx]
    run_lengths = run_lengths[repeated_idx].astype(np.uint64)
    encoded[repeated_idx] = _encode_symbols(
        symbols + run_lengths * GOLDEN_RATIO_64,
        (symbols >> _LENGTH_SHIFT) * run_lengths,
    )
    return encoded


class _ParseState:
    """A text's current symbols and the range ``first .. last`` not yet popped from each open window."""

    def __init__(self, words: np.ndarray, length: int, signed: bool):
        self.words, self.signed = words, signed
        self.symbols = _encode_symbols(words, 1)
        self.bounds = np.arange(len(words) + 1)
        self.open = self.first = np.arange(max(len(words) - length + 1, 0))
        self.last = self.first + length - 1
        self.longest, self.signature = np.zeros((2, len(self.open)), np.uint64)
        self.result = WindowSignatures(self.longest.copy(), self.signature.copy())

    def _shed(
        self, symbols: np.ndarray, windows: np.ndarray | slice = slice(None)
    ) -> None:
        """Update each window's longest symbol and signature with a popped symbol; zero means no symbol."""
        self.longest[windows] = np.maximum(self.longest[windows], symbols)
        if self.signed:
            self.signature[windows] = mix(self.signature[windows] + symbols)

    def _close(self, is_done: np.ndarray) -> None:
        closed = np.flatnonzero(is_done)
        remaining = np.flatnonzero(~is_done)
        if len(closed):
            self.result.longest[self.open[closed]] = self.longest[closed]
            self.result.signature[self.open[closed]] = self.signature[closed]
            self.open, self.first, self.last = (
                self.open[remaining],
                self.first[remaining],
                self.last[remaining],
            )
            self.longest, self.signature = (
                self.longest[remaining],
                self.signature[remaining],
            )

    def name_runs(self, at_edges: bool) -> None:
        """Compress runs of a repeated symbol. ``at_edges`` means no window has popped any symbols yet."""
        symbols, bounds = self.symbols, self.bounds
        is_run_start = run_start_mask(symbols)
        run_ids = np.cumsum(is_run_start) - 1
        run_offsets = np.append(np.flatnonzero(is_run_start), len(symbols))

        in_one_run = run_ids[self.first] == run_ids[self.last]
        first = self.first[in_one_run]
        last = self.last[in_one_run]
        self._shed(
            _encode_runs(symbols[first], last - first + 1), np.flatnonzero(in_one_run)
        )
        self._close(in_one_run)

        # Only a neighbour's adjacent word is known to be in the window. If that word differs, so does the symbol.
        prev_word = self.words[bounds[:-1] - 1]
        next_word = self.words.take(bounds[1:], mode="clip")
        may_extend_left = at_edges | (prev_word == self.words[bounds[1:] - 1])
        may_extend_right = at_edges | (next_word == self.words[bounds[:-1]])
        index = np.arange(len(symbols))
        self._shed(
            (_encode_runs(symbols, run_offsets[run_ids + 1] - index) * may_extend_left)[
                self.first
            ]
        )
        self._shed(
            (
                _encode_runs(symbols, index - run_offsets[run_ids] + 1)
                * may_extend_right
            )[self.last]
        )
        self.first, self.last = (run_ids + may_extend_left)[self.first], (
            run_ids - may_extend_right
        )[self.last]
        self.symbols, self.bounds = (
            _encode_runs(symbols[run_offsets[:-1]], np.diff(run_offsets)),
            bounds[run_offsets],
        )
        self._close(self.first > self.last)

    def name_pairs(self, round_number: int) -> None:
        """Compress left-right symbol pairs, using ``round_number`` to seed the side assignment."""
        symbols = self.symbols
        hashes = mix(symbols + np.uint64(round_number))
        is_right = hashes.view(np.int64) < 0
        is_start = np.ones(len(symbols) + 1, bool)
        is_start[1:-1] = is_right[:-1] | ~is_right[1:]
        pair_ids = np.cumsum(is_start[:-1]) - 1
        pair_offsets = np.flatnonzero(is_start)
        right_idx = np.flatnonzero(~is_start)

        self._shed((symbols * is_right)[self.first])
        self._shed((symbols * ~is_right)[self.last])
        self.first, self.last = (pair_ids + is_right)[self.first], (
            pair_ids - ~is_right
        )[self.last]
        word_counts = self.bounds[right_idx + 1] - self.bounds[right_idx - 1]
        self.symbols, self.bounds = (
            symbols[pair_offsets[:-1]],
            self.bounds[pair_offsets],
        )
        self.symbols[pair_ids[right_idx]] = _encode_symbols(
            hashes[right_idx - 1] + symbols[right_idx], word_counts
        )
        self._close(self.first > self.last)


def compute_window_signatures(
    words: np.ndarray, length: int, signed: bool = True
) -> WindowSignatures:
    """Parse every window of ``length`` hashed words. Signatures are left at zero unless ``signed`` is set."""
    state = _ParseState(words, length, signed)
    for round_number in count():
        if not len(state.open):
            return state.result
        state.name_runs(at_edges=round_number == 0)
        state.name_pairs(round_number)


def longest_symbols(words: np.ndarray, length: int) -> np.ndarray:
    """Return, for each window, the longest symbol guaranteed to appear in all of its occurrences."""
    return compute_window_signatures(words, length, signed=False).longest
