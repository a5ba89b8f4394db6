"""Small NumPy and Arrow helpers for code that runs inside tasks."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# An odd number near 2**64 / golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Where items of these lengths start when laid end to end, followed by where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_arange(lengths: np.ndarray) -> np.ndarray:
    """``0 .. length - 1`` for each length in turn."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def batch_slices(length: int, size: int) -> list[slice]:
    """``0 .. length - 1`` in parts of ``size``. The last may be shorter."""
    return [slice(start, min(start + size, length)) for start in range(0, length, size)]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before; the first does."""
    flags = np.ones(len(values), bool)
    flags[1:] = values[1:] != values[:-1]
    return flags


def stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal stretches of true flags."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def flatten_binary_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a binary column without nulls as one byte array, and their offsets in it."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column whose values are the bytes of ``items[offsets[i]:offsets[i + 1]]``."""
    bounds = (offsets * items.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(items.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each byte, the eight bytes from it on as one number. Zeros follow the last byte."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that a part holds about ``size`` bytes of a binary column."""
    for batch in batches:
        _, offsets = flatten_binary_column(batch[column])
        starts = np.flatnonzero(run_start_mask(offsets[:-1] // size)).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Like :func:`chunks`, but parts reach across batches, so that only the last is short of ``size``."""
    held, missing = [], size
    for batch in batches:
        offsets = flatten_binary_column(batch[column])[1]
        start = 0
        while (end := int(np.searchsorted(offsets, offsets[start] + missing))) <= len(
            batch
        ):
            yield pa.concat_batches([*held, batch.slice(start, end - start)])
            held, missing, start = [], size, end
        if start < len(batch):
            held.append(batch.slice(start))
            missing -= offsets[-1] - offsets[start]
    if held:
        yield pa.concat_batches(held)


class HashedWords(NamedTuple):
    """The words of several texts. Those of text ``i`` are ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def hash_words(data: np.ndarray, offsets: np.ndarray) -> HashedWords:
    """Split texts, as :func:`bytes_of` gives them, at ASCII white space and hash each word."""
    inside = (data != 32) & (data - np.uint8(9) > 4)
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[offsets] = False
    starts = np.flatnonzero(inside & ~joined[:-1])
    ends = np.flatnonzero(inside & ~joined[1:]) + 1
    loaded = sliding_uint64(data)

    def lane(at: np.ndarray, left: np.ndarray) -> np.ndarray:
        """Up to eight bytes, mixed with how many bytes of the word are left from there."""
        beyond = (np.maximum(8 - left, 0) * 8).astype(np.uint64)
        return mix((loaded[at] << beyond) + left.astype(np.uint64) * GOLDEN_RATIO_64)

    lengths = ends - starts
    hashes = lane(starts, lengths)
    long = np.flatnonzero(lengths > 8)
    lanes = (lengths[long] - 1) // 8
    at = np.repeat(starts[long], lanes) + 8 * (ragged_arange(lanes) + 1)
    hashes[long] += np.add.reduceat(
        lane(at, np.repeat(ends[long], lanes) - at), lengths_to_offsets(lanes)[:-1]
    )
    return HashedWords(hashes, np.searchsorted(starts, offsets), starts, ends)
