"""Cross-document substring deduplication at the byte level, using a distributed suffix array.

Equal substrings are prefixes of adjacent sorted suffixes. Suffixes are sorted by
:mod:`chatlake.llm.difference_cover`, and within each run of equal prefixes, all except those with the
smallest document id are marked as duplicates. Only candidate duplicates are sorted, and a passage
with many copies is sorted once; see :mod:`chatlake.llm.repeats`.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlake.llm.anchors import SlidingWindowSpec
from chatlake.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_binary_column,
    run_start_mask,
    rechunk_batches,
    mix,
    sliding_uint64,
)
from chatlake.llm.difference_cover import SortedRange, SuffixSorter
from chatlake.llm.parcels import (
    PACKET_SCHEMA,
    partition_scale_factor,
    pack,
    unpack,
    decode_packets,
    encode_packets,
)
from chatlake.llm.repeats import SPAN_SCHEMA, remove_repeats, with_candidate_filter
from chatlake.llm.suffix_order import SuffixOrder
from chatlake.llm.workspace import Workspace

_BLOCK_BYTES = 1 << 20
_PASSAGE_BLOCK_SCHEMA = "symbols binary, wanted binary, count long, owners binary, offsets binary, docs binary, tags binary"
# Prefilter the full corpus with a few short anchors, then filter the remaining passages with many long ones.
_COARSE_PARTS, _FINE_PARTS = 2, 6


def minimizers(data: np.ndarray, length: int, parts: int) -> np.ndarray:
    """Hash a content-defined substring of each byte window, covering all but about ``1 / parts`` of it.

    Implements the mod-minimizer (Groot Koerkamp and Pibiri, 2024): the substring's offset is the position
    of the window's lowest-hashing 8-gram, modulo the number of candidate offsets.
    """
    num_windows = len(data) - length + 1
    packed_grams = sliding_uint64(data)
    if length <= 8:
        return packed_grams[:num_windows] << np.uint64(64 - 8 * length)
    num_candidates = max((length - 7) // parts, 1)
    rolling_min = (packed_grams * GOLDEN_RATIO_64) & np.uint64(
        0xFFFFFFFF << 32
    ) | np.arange(len(data), dtype=np.uint64)
    width = 1
    while step := min(width, (length - 7) // num_candidates * num_candidates - width):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    positions = rolling_min[:num_windows].astype(np.int32)
    positions -= (
        (positions - np.arange(num_windows, dtype=np.int32))
        // num_candidates
        * num_candidates
    )

    run_starts = np.flatnonzero(run_start_mask(positions))
    anchor_starts = positions[run_starts].astype(np.int64)
    last_offset = length - num_candidates - 7
    hashes = np.zeros(len(anchor_starts), np.uint64)
    for offset in (*range(0, last_offset, 8), last_offset):
        hashes = mix(hashes + packed_grams[anchor_starts + offset])
    return np.repeat(hashes, np.diff(run_starts, append=num_windows))


def _build_blocks(
    batches: Iterator[pa.RecordBatch], length: int, size: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate passages into blocks. ``wanted`` flags suffixes with at least ``length`` bytes in their passage."""
    for chunk in rechunk_batches(batches, "text", size):
        data, offsets = flatten_binary_column(chunk["text"])
        has_full_window = np.arange(len(data)) + length <= np.repeat(
            offsets[1:], np.diff(offsets)
        )
        block = {
            "symbols": pack(data),
            "wanted": pack(has_full_window),
            "count": int(has_full_window.sum()),
            "owners": pack(np.repeat(chunk["doc"].to_numpy(), np.diff(offsets))),
            "offsets": pack(offsets),
            "docs": pack(chunk["doc"].to_numpy()),
            "tags": pack(chunk["tag"].to_numpy()),
        }
        yield pa.RecordBatch.from_pylist([block])


def _mark_duplicate_suffixes(found: SortedRange) -> pa.Table:
    """Return packets with the positions of suffixes whose prefix also occurs under a smaller owner id.

    A partition of a split range cannot tell whether its minimum owner is the global minimum. It also
    emits that owner's suffixes, with the owner in ``least``, to be resolved downstream.
    """
    owners = found.suffixes["owner"]
    positions = found.suffixes["position"]
    run_starts = np.flatnonzero(found.differs)
    min_owners = np.minimum.reduceat(owners, run_starts)
    is_duplicate = owners > np.repeat(
        min_owners, np.diff(run_starts, append=len(owners))
    )

    def build_packets(mask: np.ndarray, min_owner: int | None) -> pa.RecordBatch:
        packets = encode_packets(positions[mask], found.blocks[mask], found.number)
        return packets.append_column(
            "least", pa.array([min_owner] * len(packets), pa.int64())
        )

    unresolved = (
        [build_packets(~is_duplicate, min_owners[0])] if found.number % 2 else []
    )
    return pa.Table.from_batches([build_packets(is_duplicate, None), *unresolved])


def _find_duplicate_spans(
    passages: DataFrame, work: Workspace, length: int, range_suffixes: int
) -> DataFrame:
    """Return the byte spans of each passage covered by a substring that also occurs under a smaller owner id."""
    scale_factor = partition_scale_factor(
        (passages.agg(F.sum("units")).first()[0] or 0) / _BLOCK_BYTES
    )
    build_blocks = partial(
        _build_blocks, length=length, size=int(_BLOCK_BYTES * scale_factor)
    )
    raw_blocks = passages.select("doc", "tag", "text").mapInArrow(
        build_blocks, _PASSAGE_BLOCK_SCHEMA
    )
    blocks = work.store(
        raw_blocks.withColumn("block", F.monotonically_increasing_id()), large_rows=True
    )
    order = SuffixOrder(width=1, depth=length, owned=True)
    sorter = SuffixSorter(work, int(range_suffixes * scale_factor))
    candidates = sorter.visit_sorted(
        blocks.drop("offsets", "docs", "tags"),
        order,
        _mark_duplicate_suffixes,
        f"{PACKET_SCHEMA}, least long",
    )
    unresolved = candidates.filter("least IS NOT NULL")
    with_global_min = unresolved.withColumn(
        "best", F.min("least").over(Window.partitionBy("origin"))
    )
    duplicates = candidates.filter("least IS NULL").union(
        with_global_min.filter("least > best").drop("best")
    )

    def merge_into_spans(block: pa.Table, packets: pa.Table) -> pa.Table:
        offsets, docs, tags = (
            unpack(block[name][0].as_py(), np.int64)
            for name in ("offsets", "docs", "tags")
        )
        positions = np.sort(decode_packets(packets, "<u4")[0]).astype(np.int64)
        passage_indices = np.searchsorted(offsets, positions, "right") - 1
        is_span_start = run_start_mask(passage_indices) | (
            np.diff(positions, prepend=0) > length
        )
        passage_starts = offsets[passage_indices[is_span_start]]
        return pa.table(
            {
                "doc": docs[passage_indices[is_span_start]],
                "tag": tags[passage_indices[is_span_start]],
                "start": positions[is_span_start] - passage_starts,
                "end": positions[np.roll(is_span_start, -1)] + length - passage_starts,
            }
        )

    grouped_blocks = blocks.select("block", "offsets", "docs", "tags").groupBy("block")
    return grouped_blocks.cogroup(duplicates.groupBy("destination")).applyInArrow(
        merge_into_spans, SPAN_SCHEMA
    )


def deduplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    range_suffixes: int = SuffixSorter.range_suffixes,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that also occurs in a document with a smaller id.

    Texts are compared as UTF-8 against the original input, and matches never cross document boundaries.
    Returns one row per input row with ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans``
    as ``[start, end)`` byte offsets, and the remaining bytes in ``kept``. That column is binary because a
    span may end inside a multi-byte character. Each task sorts about ``range_suffixes`` suffixes at a
    time, or up to four times as many for a large corpus.

    Nothing is removed from texts that are null, empty or too short. Rows that share an id are never
    deduplicated against each other, even if identical, and null ids sort last.
    """
    find_spans = partial(
        _find_duplicate_spans, length=min_bytes, range_suffixes=range_suffixes
    )
    for parts in (_FINE_PARTS, _COARSE_PARTS):
        window_spec = SlidingWindowSpec(
            min_bytes,
            of_words=False,
            inside_documents=False,
            anchors=partial(minimizers, parts=parts),
        )
        find_spans = with_candidate_filter(
            find_spans, window_spec, goes_whole=F.col("doc") > F.col("owner")
        )
    return remove_repeats(docs, window_spec, find_spans).withColumnRenamed(
        "n_units", "n_bytes"
    )
