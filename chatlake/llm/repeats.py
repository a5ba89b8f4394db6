"""Removal of repeated windows, shared by substring and suffix-array deduplication.

Text that passes the :mod:`chatlake.llm.anchors` prefilter is split into passages that overlap by the
window length minus one, so each candidate window falls in exactly one passage. Identical passages are
deduplicated to reduce skew from boilerplate and heavily copied text. The chosen method finds repeats
among the distinct passages, and its results are joined back to every occurrence of each passage.
"""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.llm.anchors import SlidingWindowSpec, find_candidate_windows
from chatlake.llm.arrays import split_batches
from chatlake.llm.documents import document_id, row_key, text_bytes
from chatlake.llm.workspace import Workspace
from chatlake.operators.skew import salted_join
from chatlake.sources.shipping import ship_library

SPAN_SCHEMA = "doc long, tag long, start long, end long"
# Maps a DataFrame of ``doc``, ``tag`` and ``text`` to the spans of units to remove (SPAN_SCHEMA).
SpanFinder = Callable[[DataFrame, Workspace], DataFrame]

_CHUNK_BYTES = 1 << 20
_WINDOWS_PER_PASSAGE = 4096
_OCCURRENCE_SCHEMA = "doc long, tag long, place long, units long, text binary"
_RESULT_SCHEMA = "doc_id long, n_units long, n_removed long, spans array<struct<start:long,end:long>>, kept binary"
_SPAN_LIST_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _extract_passages(
    batches: Iterator[pa.RecordBatch], windows: SlidingWindowSpec
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, "text", _CHUNK_BYTES):
        occurrences = []
        columns = (
            chunk[name].to_numpy(False).tolist()
            for name in ("doc", "tag", "text", "starts", "ends")
        )
        for doc, tag, text, starts, ends in zip(*columns):
            units = windows.split(text)
            for start, end in zip(starts.tolist(), ends.tolist()):
                for offset in range(start, end, _WINDOWS_PER_PASSAGE):
                    passage = units[
                        offset : min(offset + _WINDOWS_PER_PASSAGE, end)
                        + windows.length
                        - 1
                    ]
                    occurrences.append(
                        (doc, tag, offset, len(passage), windows.join(passage))
                    )
        if occurrences:
            yield pa.record_batch(
                dict(zip(("doc", "tag", "place", "units", "text"), zip(*occurrences)))
            )


def _merge_spans(starts: list[int], ends: list[int]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start offset."""
    merged: list[tuple[int, int]] = []
    for start, end in zip(starts, ends):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _remove_spans(
    batches: Iterator[pa.RecordBatch], windows: SlidingWindowSpec
) -> Iterator[pa.RecordBatch]:
    separator = b" " if windows.of_words else b""
    for chunk in split_batches(batches, "text", _CHUNK_BYTES):
        unit_counts, removed_spans, cleaned_texts = [], [], []
        for text, starts, ends in zip(
            *(chunk[name].to_pylist() for name in ("text", "starts", "ends"))
        ):
            units, spans = windows.split(text), _merge_spans(starts or [], ends or [])
            boundaries = [0, *(offset for span in spans for offset in span), len(units)]
            retained_segments = (
                units[start:end]
                for start, end in zip(boundaries[::2], boundaries[1::2])
                if start < end
            )
            unit_counts.append(len(units))
            removed_spans.append(spans)
            cleaned_texts.append(separator.join(map(windows.join, retained_segments)))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_units": unit_counts,
                "n_removed": [
                    sum(end - start for start, end in spans) for spans in removed_spans
                ],
                "spans": pa.array(removed_spans, _SPAN_LIST_TYPE),
                "kept": pa.array(cleaned_texts, pa.binary()),
            }
        )


def _collect_spans(spans: DataFrame) -> DataFrame:
    return spans.groupBy("doc", "tag").agg(
        F.expr("sort_array(collect_set(struct(start, end))) AS spans")
    )


def _find_candidate_passages(
    texts: DataFrame, windows: SlidingWindowSpec, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return all candidate passage occurrences and the distinct passages, with ``digest`` as the join key."""
    candidates = texts.select("doc", "tag", "text").join(
        workspace.store(find_candidate_windows(texts, windows)), ["doc", "tag"]
    )
    passages = candidates.mapInArrow(
        partial(_extract_passages, windows=windows), _OCCURRENCE_SCHEMA
    )
    occurrences = workspace.store(
        passages.withColumn("digest", F.expr("unhex(left(sha2(text, 256), 32))"))
    )
    distinct = occurrences.groupBy("digest", "text", "units").agg(
        F.min("doc").alias("doc"), F.count("*").alias("copies")
    )
    stored = workspace.store(occurrences.drop("text")), workspace.store(
        distinct.withColumn("tag", F.xxhash64("digest"))
    )
    workspace.release(occurrences)
    return stored


def with_candidate_filter(
    find_spans: SpanFinder, windows: SlidingWindowSpec, goes_whole: Column
) -> SpanFinder:
    """Wrap ``find_spans`` so that it runs only on the distinct candidate passages.

    Each passage has ``units`` and ``copies`` counts, and its ``doc`` is its ``owner``: the smallest id of
    any document containing it. ``goes_whole`` is the condition for removing an entire passage as a duplicate.
    """

    def find_in_passages(texts: DataFrame, workspace: Workspace) -> DataFrame:
        occurrences, passages = _find_candidate_passages(texts, windows, workspace)
        passage_spans = passages.join(
            _collect_spans(find_spans(passages, workspace)), ["doc", "tag"], "left"
        )
        repeats = passage_spans.filter("copies > 1 OR spans IS NOT NULL")
        repeats = workspace.store(
            repeats.selectExpr("digest", "doc AS owner", "copies", "spans")
        )

        spans = F.when(
            goes_whole, F.expr("array(struct(0L AS start, units AS end))")
        ).otherwise(F.col("spans"))
        return (
            salted_join(occurrences, repeats, ["digest"], fact_count="copies")
            .select("doc", "tag", "place", F.inline(spans))
            .selectExpr("doc", "tag", "place + start AS start", "place + end AS end")
        )

    return find_in_passages


def remove_repeats(
    docs: DataFrame, windows: SlidingWindowSpec, find_spans: SpanFinder
) -> DataFrame:
    """Remove repeats, returning ``doc_id``, ``n_units``, ``n_removed``, removed ``spans`` and ``kept`` bytes per document."""
    ship_library(docs.sparkSession)
    workspace = Workspace(docs.sparkSession, "repeats")
    texts = docs.select(document_id(), *row_key(), text_bytes().alias("text"))
    removals = _collect_spans(find_spans(texts, workspace)).selectExpr(
        "doc", "tag", "spans.start AS starts", "spans.end AS ends"
    )
    removals = workspace.store(removals)
    workspace.release_all_but(removals)
    return texts.join(removals, ["doc", "tag"], "left").mapInArrow(
        partial(_remove_spans, windows=windows), _RESULT_SCHEMA
    )
