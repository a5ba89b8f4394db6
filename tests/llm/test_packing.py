"""Tests for tokenization, cut point selection and reconstructing documents from packed sequences."""

import os
from collections import Counter
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chatlake.llm.cutting import CutCosts
from chatlake.llm.packing import pack_documents
from chatlake.llm.queries import SEQUENCE_COSTS, TOKENIZER_FILENAME
from chatlake.llm.tokenizing import Encoder
from tests.llm.corpora import (
    documents,
    last_if_null,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u180e\u200b\u2028\u3000\ufeffaé1.'😀",
    "  ",
    "'s",
    " the",
    "<|endoftext|>",
]
FRAGMENTS += [" internationalisation", *"\x00\u1680\u205f"]


@pytest.fixture(scope="module")
def tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file))


@pytest.fixture(scope="module")
def encoder(tokenizer_file) -> Encoder:
    return Encoder(tokenizer_file.read_text(encoding="utf-8"))


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=4)
)
def test_cached_encoding_matches_tokenizer_ids(encoder, tokenizer, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))
    ] == expected


def test_other_tokenizer_types_fall_back_to_full_text_encoding(tokenizer_file):
    tokenizer_json = tokenizer_file.with_name("word_bpe_49k.json").read_text(
        encoding="utf-8"
    )
    text = "It's  A test."
    expected = (
        Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
    )
    assert Encoder(tokenizer_json).encode(pa.array([text]))[0].tolist() == expected


def test_sentences_end_at_newline_or_terminal_punctuation_before_space(
    encoder, tokenizer
):
    (ids,) = encoder.encode(pa.array(["Pi is 3.14. Really? Yes.\nThe end"]))
    sentences = [
        tokenizer.decode(sentence_ids.tolist())
        for sentence_ids in np.split(ids, encoder.sentence_ends(ids))
    ]
    assert sentences == ["Pi is 3.14.", " Really?", " Yes.\n", "The end"]


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 90), st.booleans()), min_size=1, max_size=25))
def test_best_cuts_minimize_total_cost(sentences):
    costs = CutCosts(64, sentence_penalty=3, truncation_penalty=20)
    sentence_ends = np.cumsum([length for length, _ in sentences])
    doc_bounds = np.unique(
        [0, *sentence_ends[[is_last for _, is_last in sentences]], sentence_ends[-1]]
    )
    positions, penalties = costs.candidates(doc_bounds, sentence_ends)
    penalty_by_position = dict(zip(positions.tolist(), penalties.tolist()))

    def cost(start: int, end: int) -> int:
        return 64 - (end - start) + penalty_by_position[end]

    min_cost = {0: 0}
    for end in positions[1:].tolist():
        min_cost[end] = min(
            min_cost[start] + cost(start, end)
            for start in range(end - 64, end)
            if start in min_cost
        )
    cuts = costs.best_cuts(positions, penalties).tolist()
    assert (cuts[0], cuts[-1]) == (0, sentence_ends[-1]) and max(np.diff(cuts)) <= 64
    assert sum(map(cost, cuts, cuts[1:])) == min_cost[sentence_ends[-1]]


def test_prefers_document_boundary_over_nearby_sentence_end():
    costs = CutCosts(1024)
    sentence_ends = np.arange(20, 2000, 20)
    assert costs.best_cuts(
        *costs.candidates(np.array([0, 990, 2000]), sentence_ends)
    ).tolist() == [0, 990, 2000]


def test_packing_round_trips_documents_in_order_with_little_padding(
    spark, tokenizer_file, tokenizer
):
    rows = [
        *make_edge_case_rows(),
        *((n if n % 3 else None, generate_text(n, n)) for n in range(20, 500)),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    packed_df = pack_documents(
        docs, tokenizer_file, SEQUENCE_COSTS, shard_bytes=200_000
    )
    segments = packed_df.orderBy("sequence_id", "offset").collect()

    sequence_lengths = []
    for _, sequence_segments in groupby(segments, lambda segment: segment.sequence_id):
        sequence_lengths.append(0)
        for segment in sequence_segments:
            assert (segment.offset, len(segment.ids)) == (
                sequence_lengths[-1],
                4 * segment.length,
            )
            sequence_lengths[-1] += segment.length
    assert max(sequence_lengths) <= 1024 and sum(sequence_lengths) > 0.94 * 1024 * len(
        sequence_lengths
    )
    assert len({segment.sequence_id >> 32 for segment in segments}) > 2

    unpacked = []
    for segment in segments:
        if segment.start == 0:
            unpacked.append((segment.doc_id, segment.doc_tokens, []))
        assert (segment.doc_id, segment.start) == (
            unpacked[-1][0],
            len(unpacked[-1][2]),
        )
        unpacked[-1][2].extend(np.frombuffer(segment.ids, "<u4").tolist())
    expected = [
        (row[0], (*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 0))
        for row in rows
    ]
    assert Counter((i, n, tuple(ids)) for i, n, ids in unpacked) == Counter(
        (i, len(ids), ids) for i, ids in expected
    )
    assert [doc_id for doc_id, _, _ in unpacked] == sorted(
        (row[0] for row in rows), key=last_if_null
    )

    repacked_df = pack_documents(
        docs.repartition(3), tokenizer_file, SEQUENCE_COSTS, shard_bytes=200_000
    )
    assert repacked_df.orderBy("sequence_id", "offset").collect() == segments


def test_empty_table(spark, tokenizer_file):
    assert pack_documents(documents(spark, []), tokenizer_file).collect() == []
