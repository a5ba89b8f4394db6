"""Tests for the named corpus queries on the sample tables."""

import hashlib
import os
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from chatlake.llm import queries
from tests.llm import test_neighbours, test_suffix_dedup
from tests.llm.corpora import count_row_values


@pytest.fixture(scope="module")
def corpus(sample_dir) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize("query", [queries.exact_copies, queries.repeated_passages])
def test_query_matches_equivalent_sql(spark, sample_dir, query):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
    )
    expected = connection.sql(queries.equivalent_sql(query.__name__))
    assert count_row_values(query(spark, sample_dir), *expected.columns) == Counter(
        expected.fetchall()
    )


def test_earlier_strings_matches_brute_force(spark, sample_dir, corpus):
    expected = test_suffix_dedup.brute_force_dedup(
        [(doc_id, row["text"]) for doc_id, row in corpus.items()], 50
    )
    expected_hashed = Counter(
        (*row[:-1], hashlib.sha256(row[-1]).hexdigest()) for row in expected
    )
    assert (
        count_row_values(queries.earlier_strings(spark, sample_dir), "*")
        == expected_hashed
    )


def test_language_identification_on_held_out_documents(spark, sample_dir, corpus):
    rows = queries.languages(spark, sample_dir).collect()
    assert {r.doc_id: r.held_out for r in rows} == {
        i: zlib.crc32(str(i).encode()) % 4 == 2 for i in corpus
    }
    assert (
        np.mean(
            [
                row.lang_pred == corpus[row.doc_id]["lang"]
                for row in rows
                if row.held_out
            ]
        )
        > 0.97
    )
    assert np.mean([row.rejected for row in rows]) < 0.01


def test_low_quality_documents_concentrate_in_both_perplexity_tails(spark, sample_dir):
    """Noisy text has high perplexity, while repeated lines have unusually low perplexity."""
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    scores = (
        queries.pseudo_likelihoods(spark, sample_dir)
        .join(labels, "doc_id")
        .orderBy("perplexity")
    )
    lowest_bin, *middle_bins, highest_bin = np.array_split(
        [row.quality for row in scores.collect()], 20
    )
    assert min(1 - lowest_bin.mean(), 1 - highest_bin.mean()) > 2 * (
        1 - np.concatenate(middle_bins).mean()
    )


def test_similar_vectors_meets_recall_target(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").sort_by("vec_id")
    expected = test_neighbours.brute_force_knn(
        np.array(table["embedding"].to_pylist()), range(0, len(table), 20), 20
    )
    actual = test_neighbours.collect_neighbours(
        queries.similar_vectors(spark, str(data_root / "sf0.1"))
    )
    assert len(actual) == len(expected) and len(
        actual.keys() & expected.keys()
    ) >= 0.9 * len(expected)


def test_packed_segment_checksums_match_tokenizer_output(spark, sample_dir, corpus):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILENAME))
    )
    token_ids = {
        i: [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 0]
        for i, row in corpus.items()
    }
    segments = queries.packed_sequences(spark, sample_dir).collect()
    assert sum(segment.length for segment in segments) == sum(
        map(len, token_ids.values())
    )
    for segment in segments:
        expected_ids = np.array(
            token_ids[segment.doc_id][segment.start : segment.start + segment.length],
            "<u4",
        )
        assert (segment.ids_crc32, segment.doc_tokens) == (
            zlib.crc32(expected_ids),
            len(token_ids[segment.doc_id]),
        )


def test_source_mix_meets_every_target(spark, sample_dir, corpus):
    source_totals = (
        queries.source_mix(spark, sample_dir)
        .groupBy("source", "target")
        .sum("taken")
        .collect()
    )
    assert all(abs(actual - target) <= 0.5 for _, target, actual in source_totals)
    total_words = sum(len(row["text"].encode().split()) for row in corpus.values())
    assert sum(target for _, target, _ in source_totals) == pytest.approx(total_words)
