"""A prefilter for duplicate text windows, with no false negatives.

An anchor is a hash of part of a window, selected from the window's content alone, so equal windows
have equal anchors. Adjacent windows usually select the same part, so a run of them needs only one
record. If a run's anchor is unique in the corpus, none of its windows occurs outside that run. All
other runs are duplicate candidates, which this module does not verify.
"""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_binary_column,
    run_start_mask,
    rechunk_batches,
    hash_words,
    mix,
    lengths_to_offsets,
)
from chatlake.llm.parcels import (
    PACKET_SCHEMA,
    partition_scale_factor,
    decode_packets,
    encode_packets,
)
from chatlake.session import get_shuffle_partitions

_ANCHOR_DTYPE = np.dtype([("anchor", "<u8"), ("run", "<u4")])
_CHUNK_BYTES = 4 << 20
_TEXT_BYTES_PER_BUCKET = 12 << 20
_WINDOWS_PER_BATCH = 1 << 15
# On average, one in this many anchors starts a new passage of candidate text. Boundaries are
# content-defined, so duplicates are split the same way regardless of the surrounding text.
_RUNS_PER_PASSAGE = 8


@dataclass(frozen=True)
class SlidingWindowSpec:
    """Sliding windows of ``length`` words or bytes. ``anchors(units, length)`` returns one anchor per window.

    ``inside_documents`` controls whether repeats within the same document count as duplicates.
    """

    length: int
    of_words: bool
    inside_documents: bool
    anchors: Callable[[np.ndarray, int], np.ndarray]

    def __post_init__(self):
        if self.length < 1:
            raise ValueError("a window holds at least one unit")

    def split(self, text: bytes) -> list[bytes] | bytes:
        """Split text into units (words or bytes)."""
        return text.split() if self.of_words else text

    def join(self, units: list[bytes] | bytes) -> bytes:
        """Join units back into text."""
        return b" ".join(units) if self.of_words else units


@dataclass
class _Runs:
    """Ordered, non-overlapping runs that cover all windows of a chunk's documents."""

    docs: np.ndarray
    tags: np.ndarray
    runs_per_doc: np.ndarray
    lengths: np.ndarray
    seams: np.ndarray
    suspect: np.ndarray


def _may_be_periodic(
    units: np.ndarray, is_run_start: np.ndarray, length: int
) -> np.ndarray:
    """Return the indices of runs in which two windows share their first, middle and last units."""
    first, middle, last = (
        units[offset : offset + len(is_run_start)]
        for offset in (0, length // 2, length - 1)
    )
    fingerprints = (first * GOLDEN_RATIO_64 + middle) * GOLDEN_RATIO_64 + last
    keys = np.sort(np.cumsum(is_run_start) << 32 | fingerprints.astype(np.uint32))
    return (keys[~run_start_mask(keys)] >> 32) - 1


def _build_anchored_runs(
    chunk: pa.RecordBatch, windows: SlidingWindowSpec
) -> tuple[np.ndarray, _Runs]:
    units, offsets = flatten_binary_column(chunk["text"])
    if windows.of_words:
        units, offsets, _, _ = hash_words(units, offsets)
    num_windows = max(len(units) - windows.length + 1, 0)
    is_run_start = np.zeros(len(units) + 1, bool)
    is_run_start[offsets] = is_run_start[
        np.maximum(offsets[1:] - windows.length + 1, offsets[:-1])
    ] = True
    run_anchors = [np.empty(0, np.uint64)]
    previous_anchor = None
    for start in range(0, num_windows, _WINDOWS_PER_BATCH):
        batch_anchors = windows.anchors(
            units[start : start + _WINDOWS_PER_BATCH + windows.length - 1],
            windows.length,
        )
        changed = run_start_mask(batch_anchors)
        changed[0], previous_anchor = (
            batch_anchors[0] != previous_anchor,
            batch_anchors[-1],
        )
        is_run_start[start : start + len(batch_anchors)] |= changed
        run_anchors.append(
            batch_anchors[is_run_start[start : start + len(batch_anchors)]]
        )

    run_starts = np.flatnonzero(is_run_start[:num_windows])
    doc_indices = np.searchsorted(offsets, run_starts, "right") - 1
    fits_in_doc = run_starts + windows.length <= offsets[doc_indices + 1]
    anchors = mix(np.concatenate(run_anchors)[fits_in_doc])
    is_candidate = np.zeros(len(run_starts), bool)
    if windows.inside_documents:
        is_candidate[
            _may_be_periodic(units, is_run_start[:num_windows], windows.length)
        ] = True
    return anchors, _Runs(
        docs=chunk["doc"].to_numpy(),
        tags=chunk["tag"].to_numpy(),
        runs_per_doc=np.bincount(doc_indices[fits_in_doc], minlength=len(chunk)),
        lengths=np.diff(run_starts, append=num_windows)[fits_in_doc].astype(np.int32),
        seams=anchors % np.uint64(_RUNS_PER_PASSAGE) == 0,
        suspect=is_candidate[fits_in_doc],
    )


def _find_duplicate_anchors(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all duplicated anchors, and one index per distinct anchor."""
    order = np.argsort(anchors)
    is_first = run_start_mask(anchors[order])
    return order[~(is_first & np.roll(is_first, -1))], order[is_first]


def _emit_anchor_packets(
    chunk: pa.RecordBatch, windows: SlidingWindowSpec, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield packets of a chunk's anchors, then a run metadata packet addressed to the chunk itself.

    Anchors are deduplicated per chunk, so even a hot anchor is sent only once. Chunk ids are negative
    and bucket ids are not, so the metadata passes through the bucket stage unchanged.
    """
    anchors, runs = _build_anchored_runs(chunk, windows)
    duplicate_indices, distinct_indices = _find_duplicate_anchors(anchors)
    runs.suspect[duplicate_indices] = True
    chunk_id = -1 - (
        xxhash.xxh3_64_intdigest(runs.docs.tobytes() + runs.tags.tobytes()) >> 1
    )
    records = np.empty(len(distinct_indices), _ANCHOR_DTYPE)
    records["anchor"], records["run"] = anchors[distinct_indices], distinct_indices
    yield encode_packets(
        records,
        ((records["anchor"] >> np.uint64(32)) * np.uint64(num_buckets))
        >> np.uint64(32),
        chunk_id,
    )
    metadata = zstandard.compress(pickle.dumps(runs), 1)
    yield pa.record_batch(
        {
            "destination": [chunk_id],
            "origin": [chunk_id],
            "packed": [False],
            "records": [metadata],
        }
    )


def _find_shared_anchors(key: tuple, parcels: pa.Table) -> pa.Table:
    """Find anchors in this bucket that occur in multiple chunks, and send each chunk its matching run indices."""
    bucket_id = key[0].as_py()
    if bucket_id < 0:
        return parcels
    records, chunk_ids = decode_packets(parcels, _ANCHOR_DTYPE)
    duplicate_indices, _ = _find_duplicate_anchors(
        np.ascontiguousarray(records["anchor"])
    )
    return pa.table(
        encode_packets(
            records["run"][duplicate_indices], chunk_ids[duplicate_indices], bucket_id
        )
    )


def _merge_candidate_runs(parcels: pa.Table) -> pa.Table:
    """Merge a chunk's adjacent candidate runs into spans, splitting at passage boundaries."""
    is_metadata = pc.less(parcels["origin"], 0)
    runs: _Runs = pickle.loads(
        zstandard.decompress(parcels.filter(is_metadata)["records"][0].as_py())
    )
    is_candidate = runs.suspect
    is_candidate[decode_packets(parcels.filter(pc.invert(is_metadata)), "<u4")[0]] = (
        True
    )

    doc_indices = np.repeat(np.arange(len(runs.docs)), runs.runs_per_doc)
    is_span_start = (
        run_start_mask(doc_indices) | run_start_mask(is_candidate) | runs.seams
    )
    first_runs = np.flatnonzero(is_candidate & is_span_start)
    last_runs = np.flatnonzero(is_candidate & np.roll(is_span_start, -1))
    run_offsets = lengths_to_offsets(runs.lengths)
    doc_offsets = run_offsets[
        lengths_to_offsets(runs.runs_per_doc)[doc_indices[first_runs]]
    ]
    first_spans = np.flatnonzero(run_start_mask(doc_indices[first_runs]))
    list_offsets = np.append(first_spans, len(first_runs)).astype(np.int32)
    return pa.table(
        {
            "doc": runs.docs[doc_indices[first_runs[first_spans]]],
            "tag": runs.tags[doc_indices[first_runs[first_spans]]],
            "starts": pa.ListArray.from_arrays(
                list_offsets, run_offsets[first_runs] - doc_offsets
            ),
            "ends": pa.ListArray.from_arrays(
                list_offsets, run_offsets[last_runs + 1] - doc_offsets
            ),
        }
    )


def find_candidate_windows(
    texts_df: DataFrame, windows: SlidingWindowSpec
) -> DataFrame:
    """Return the ranges ``starts[i]:ends[i]`` where a duplicate window may start, per ``doc`` and ``tag``.

    The number of buckets scales with the corpus to keep bucket size bounded.
    """
    total_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    scale_factor = partition_scale_factor(total_bytes / _CHUNK_BYTES)
    num_buckets = max(
        total_bytes // int(_TEXT_BYTES_PER_BUCKET * scale_factor),
        min(get_shuffle_partitions(texts_df.sparkSession), total_bytes >> 16),
        1,
    )

    def emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, "text", int(_CHUNK_BYTES * scale_factor)):
            yield from _emit_anchor_packets(chunk, windows, num_buckets)

    # Sort so that chunking is deterministic across task retries.
    sorted_df = texts_df.select("doc", "tag", "text").sortWithinPartitions("doc", "tag")
    matches_df = (
        sorted_df.mapInArrow(emit_anchors, PACKET_SCHEMA)
        .groupBy("destination")
        .applyInArrow(_find_shared_anchors, PACKET_SCHEMA)
    )
    schema = "doc long, tag long, starts array<long>, ends array<long>"
    return (
        matches_df.groupBy("destination")
        .applyInArrow(_merge_candidate_runs, schema)
        .distinct()
    )
