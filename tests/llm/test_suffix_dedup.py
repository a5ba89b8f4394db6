"""Tests for difference-cover suffix sorting and substring deduplication against a brute-force reference."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chatlake.llm.arrays import rechunk_batches
from chatlake.llm.difference_cover import BLOCK_SCHEMA, SuffixSorter
from chatlake.llm.parcels import partition_scale_factor, pack
from chatlake.llm.suffix_dedup import minimizers, deduplicate_substrings
from chatlake.llm.suffix_order import SuffixOrder
from chatlake.llm.workspace import Workspace
from chatlake.sources.shipping import ship_library
from tests.llm.corpora import (
    documents,
    last_if_null,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def brute_force_dedup(rows: list[tuple], length: int) -> Counter:
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    first_seen = {}
    expected = Counter()
    for doc_id, text in sorted(texts, key=lambda pair: last_if_null(pair[0])):
        sort_key, removed = last_if_null(doc_id), set()
        for pos in range(len(text) - length + 1):
            if first_seen.setdefault(text[pos : pos + length], sort_key) < sort_key:
                removed.update(range(pos, pos + length))
        deduped_text = bytes(
            byte for pos, byte in enumerate(text) if pos not in removed
        )
        expected[
            doc_id,
            len(text),
            len(removed),
            sum(pos - 1 not in removed for pos in removed),
            deduped_text,
        ] += 1
    return expected


def found(result) -> Counter:
    return Counter(
        (r.doc_id, r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept))
        for r in result.collect()
    )


@pytest.mark.parametrize("parts", [2, 6])
@settings(database=None, deadline=None)
@given(
    st.binary(min_size=1, max_size=70), st.binary(max_size=40), st.binary(max_size=40)
)
def test_window_minimizer_is_independent_of_surrounding_bytes(
    parts, window, prefix, suffix
):
    isolated, padded = (
        np.frombuffer(text, np.uint8) for text in (window, prefix + window + suffix)
    )
    assert minimizers(isolated, len(window), parts).tolist() == [
        minimizers(padded, len(window), parts)[len(prefix)]
    ]


def test_sorts_suffixes_and_splits_skewed_prefix_across_tasks(spark):
    ship_library(spark)
    depth, rng = 61, random.Random(0)
    fragments = [b"ab" * 40, b"abc" * 30, b"\x00" * 150, b"\xff", b"a", b"\x00"]
    texts = [b"".join(rng.choices(fragments, k=60)) for _ in range(12)]
    blocks = [
        (
            n,
            pack(np.frombuffer(text, np.uint8)),
            pack(np.arange(len(text)) + depth <= len(text)),
            len(text),
        )
        for n, text in enumerate(texts)
    ]

    def to_arrow_table(partition):
        columns = {
            "blocks": partition.blocks,
            "positions": partition.suffixes["position"],
            "differs": partition.differs,
        }
        return pa.table(
            {"number": [partition.number]}
            | {k: [v.astype(np.int64)] for k, v in columns.items()}
        )

    schema = (
        "number long, blocks array<long>, positions array<long>, differs array<long>"
    )
    sorter = SuffixSorter(Workspace(spark, "test"), range_suffixes=1500)
    ranges = sorter.visit_sorted(
        spark.createDataFrame(blocks, BLOCK_SCHEMA),
        SuffixOrder(1, depth),
        to_arrow_table,
        schema,
    )
    actual = []
    expected = sorted(
        t[pos : pos + depth] for t in texts for pos in range(len(t) - depth + 1)
    )
    assert expected.count(b"\x00" * depth) > len(expected) / 4
    for partition in sorted(ranges.collect()):
        prefixes = [
            texts[block][pos : pos + depth]
            for block, pos in zip(partition.blocks, partition.positions)
        ]
        assert partition.differs == [
            a != b for a, b in zip([None, *prefixes], prefixes)
        ]
        assert len(prefixes) < len(expected) / 8
        actual += prefixes
    assert actual == expected


def test_prefix_shared_across_blocks_is_sorted_once_if_it_fits_one_range(spark):
    ship_library(spark)
    text = np.frombuffer(random.Random(0).randbytes(500), np.uint8)
    blocks = [(n, pack(text), pack(np.arange(500) < 497), 497) for n in range(40)]

    def count_suffixes(partition):
        return pa.table(
            {"number": [partition.number], "size": [len(partition.suffixes)]}
        )

    sorter = SuffixSorter(Workspace(spark, "test"), range_suffixes=1000)
    schema = "number long, size long"
    ranges = sorter.visit_sorted(
        spark.createDataFrame(blocks, BLOCK_SCHEMA),
        SuffixOrder(1, 4),
        count_suffixes,
        schema,
    )
    range_ids, sizes = zip(*ranges.collect())
    assert len(range_ids) == len(set(range_ids)) > 20 and sum(sizes) == 40 * 497


def test_shuffle_record_count_scales_linearly_with_input():
    smaller, larger = (
        (num_partitions / partition_scale_factor(num_partitions)) ** 2
        for num_partitions in (200, 2400)
    )
    assert larger == pytest.approx(12 * smaller)


@settings(database=None, deadline=None)
@given(st.lists(st.lists(st.binary(max_size=9), min_size=1)), st.integers(1, 30))
def test_rechunk_fills_chunks_across_batch_boundaries(batches, target_bytes):
    chunks = rechunk_batches(
        [pa.record_batch({"text": texts}) for texts in batches], "text", target_bytes
    )
    chunk_texts = [chunk["text"].to_pylist() for chunk in chunks]
    assert sum(chunk_texts, []) == sum(batches, [])
    assert all(len(b"".join(texts)) >= target_bytes for texts in chunk_texts[:-1])
    assert all(len(b"".join(texts[:-1])) < target_bytes for texts in chunk_texts)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    result = deduplicate_substrings(
        with_clashing_columns(documents(spark, make_edge_case_rows()))
    )
    assert found(result) == brute_force_dedup(make_edge_case_rows(), 50)


@pytest.mark.parametrize("length", [7, 50])
def test_deduplicates_overlapping_and_high_frequency_substrings(spark, length):
    rng = random.Random(length)
    source = generate_text(0, 1_500, "cc")
    frequent_text = generate_text(1, 12)

    def sample_excerpt() -> str:
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(15, 200)]

    doc_ids = rng.sample(range(-50, 1000), 300)
    rows = [
        (
            n,
            f"{sample_excerpt()}{generate_text(n, n % 9, 'bb')}{frequent_text * (n % 3 == 0)}{sample_excerpt()}",
        )
        for n in doc_ids
    ]
    result = deduplicate_substrings(documents(spark, rows), length, range_suffixes=1000)
    assert found(result) == brute_force_dedup(rows, length)


def test_empty_table(spark):
    assert found(deduplicate_substrings(documents(spark, []))) == Counter()
