"""Exact substring deduplication at the word level, based on recompression.

Repeats are found in two passes over the symbols from :mod:`chatlake.llm.recompression`. The first counts
each window's longest symbol across the corpus, which takes about one record per seven words; a shared
symbol marks a candidate repeat. The second verifies the candidates by grouping only those windows by
their full signature.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.llm.anchors import SlidingWindowSpec
from chatlake.llm.arrays import (
    flatten_binary_column,
    split_batches,
    ragged_arange,
    hash_words,
)
from chatlake.llm.recompression import longest_symbols, compute_window_signatures
from chatlake.llm.repeats import remove_repeats, with_candidate_filter
from chatlake.llm.workspace import Workspace

_CHUNK_BYTES = 1 << 18
_SIGNATURE_SCHEMA = (
    "longest long, signature long, copies long, doc long, tag long, start long"
)


def _emit_window_signatures(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, "text", _CHUNK_BYTES):
        words = hash_words(*flatten_binary_column(chunk["text"]))
        signatures = compute_window_signatures(words.hashes, length)
        window_counts = np.diff(words.offsets) - length + 1
        starts = ragged_arange(window_counts)
        window_indices = np.repeat(words.offsets[:-1], window_counts) + starts
        yield pa.record_batch(
            {
                "longest": signatures.longest[window_indices].view(np.int64),
                "signature": signatures.signature[window_indices].view(np.int64),
                **{
                    name: np.repeat(chunk[name].to_numpy(), window_counts)
                    for name in ("copies", "doc", "tag")
                },
                "start": starts,
            }
        )


def _find_repeated_spans(
    passages: DataFrame, work: Workspace, length: int
) -> DataFrame:
    """Return the word spans of each passage that are covered by a duplicated window.

    A unique window is the only row in its group, so the aggregate already carries its position. This
    avoids a join back to the windows, and hot signatures are partially aggregated before the shuffle.
    """
    unique_windows = (
        passages.select("text", "copies", "doc", "tag")
        .mapInArrow(partial(_emit_window_signatures, length=length), _SIGNATURE_SCHEMA)
        .groupBy("longest", "signature")
        .agg(
            F.sum("copies").alias("seen"),
            *(F.min(name).alias(name) for name in ("doc", "tag", "start")),
        )
        .filter("seen = 1")
        .groupBy("doc", "tag")
        .agg(F.sort_array(F.collect_list("start")).alias("lone"))
    )
    boundaries_expr = f"concat(array(-1L), coalesce(lone, array()), array(units - {length} + 1)) AS fences"
    adjacent_pairs_expr = (
        "inline(arrays_zip(fences, slice(fences, 2, size(fences)))) AS (previous, next)"
    )
    return (
        passages.join(unique_windows, ["doc", "tag"], "left")
        .selectExpr("doc", "tag", boundaries_expr)
        .selectExpr("doc", "tag", adjacent_pairs_expr)
        .filter("next > previous + 1")
        .selectExpr(
            "doc", "tag", "previous + 1 AS start", f"next + {length} - 1 AS end"
        )
    )


def remove_repeated_passages(docs: DataFrame, window_words: int = 35) -> DataFrame:
    """Remove every word covered by a window that occurs more than once, even within one document.

    All occurrences are removed, including the first, and windows are matched against the original input.
    Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as
    ``[start, end)`` word offsets, and ``text``, the remaining words joined by single spaces.

    Nothing is removed from texts that are null, empty or shorter than a window. Ids are ignored, so
    duplicate rows match each other like any two documents. Windows are compared by a 120-bit hash.
    """
    window_spec = SlidingWindowSpec(
        window_words, of_words=True, inside_documents=True, anchors=longest_symbols
    )
    find_spans = with_candidate_filter(
        partial(_find_repeated_spans, length=window_words),
        window_spec,
        goes_whole=F.col("copies") > 1,
    )
    return remove_repeats(docs, window_spec, find_spans).selectExpr(
        "doc_id",
        "n_units AS n_words",
        "n_removed",
        "spans",
        "cast(kept AS string) AS text",
    )
