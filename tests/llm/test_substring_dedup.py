"""Tests for recompression and repeated passage removal against a brute-force reference."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chatlake.llm.recompression import compute_window_signatures
from chatlake.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    count_row_values,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

COLUMNS = ("doc_id", "n_words", "n_removed", "text")


def brute_force_dedup(rows: list[tuple], length: int) -> Counter:
    texts = [(row[1] or "").encode().split() for row in rows]
    windows_by_doc = [
        [tuple(words[pos : pos + length]) for pos in range(len(words) - length + 1)]
        for words in texts
    ]
    window_counts = Counter(window for windows in windows_by_doc for window in windows)
    expected = Counter()
    for row, words, windows in zip(rows, texts, windows_by_doc):
        removed = {
            pos + i
            for pos, window in enumerate(windows)
            if window_counts[window] > 1
            for i in range(length)
        }
        deduped_text = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        expected[row[0], len(words), len(removed), deduped_text.decode()] += 1
    return expected


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.lists(st.integers(0, 2), min_size=1, max_size=5), st.integers(1, 30)
        ),
        max_size=12,
    ),
    st.integers(1, 40),
)
def test_signatures_match_iff_windows_are_equal(patterns, length):
    words = [word for pattern, repeats in patterns for word in pattern * repeats]
    words += [7, *words[3:], 8, *words[:-2]]
    signatures = compute_window_signatures(np.array(words, np.uint64), length)
    window_keys = list(zip(signatures.longest.tolist(), signatures.signature.tolist()))
    windows = [
        tuple(words[pos : pos + length]) for pos in range(len(words) - length + 1)
    ]
    assert len(window_keys) == len(windows)
    assert (
        len(set(zip(windows, window_keys)))
        == len(set(windows))
        == len(set(window_keys))
    )


def test_longest_symbols_have_low_cardinality():
    longest_symbols = compute_window_signatures(
        np.arange(20_000, dtype=np.uint64), 35
    ).longest
    assert len(set(longest_symbols.tolist())) < len(longest_symbols) / 7


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    result = remove_repeated_passages(
        with_clashing_columns(documents(spark, make_edge_case_rows()))
    )
    assert count_row_values(result, *COLUMNS) == brute_force_dedup(
        make_edge_case_rows(), 35
    )


def test_duplicate_requires_full_window_within_one_document(spark):
    words = [f"w{n}" for n in range(200)]
    passages = [
        words[:34],
        words[:34],
        words[50:85],
        ["a", *words[50:85], "b"],
        words[100:120],
        words[120:140],
    ]
    rows = list(enumerate(map(" ".join, [*passages, words[100:140]])))
    spans_by_doc = {
        row.doc_id: row.spans
        for row in remove_repeated_passages(documents(spark, rows)).collect()
    }
    assert {doc_id: spans for doc_id, spans in spans_by_doc.items() if spans} == {
        2: [(0, 35)],
        3: [(1, 36)],
    }


@pytest.mark.parametrize("length", [3, 35])
def test_removes_overlapping_and_high_frequency_passages(spark, length):
    rng = random.Random(length)
    source = generate_text(0, 6_000).split()

    def sample_excerpt() -> str:
        start = rng.randrange(len(source))
        return " ".join(source[start : start + rng.randint(20, 90)])

    frequent_text = generate_text(1, 50)
    rows = [
        (
            n,
            f"{sample_excerpt()} {generate_text(n + 2, n % 40)} {frequent_text * (n % 3 == 0)} {sample_excerpt()}",
        )
        for n in range(300)
    ]
    assert count_row_values(
        remove_repeated_passages(documents(spark, rows), length), *COLUMNS
    ) == brute_force_dedup(rows, length)


def test_empty_table(spark):
    assert (
        remove_repeated_passages(documents(spark, [])).select(*COLUMNS).collect() == []
    )
