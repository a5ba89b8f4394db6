"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

from pyspark.sql import DataFrame

import corpus_pipeline
from chatlake.sources.scratch import materialize
from tests.llm.corpora import (
    count_row_values,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def run_pipeline_stages(spark, docs: DataFrame) -> list[DataFrame]:
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], "")))
    return results[1:]


def test_each_stage_handles_edge_case_rows_and_column_name_collisions(spark):
    clean_rows = [
        (n, generate_text(n, 200, "bb" if n % 2 else "aa"), "bb" if n % 2 else "aa")
        for n in range(100, 140)
    ]
    long_text = generate_text(30, 3000)
    docs = with_clashing_columns(
        documents(
            spark,
            [
                *make_edge_case_rows(),
                *clean_rows,
                (200, long_text),
                (201, f"{long_text} pata"),
            ],
        )
    )
    *filtered_dfs, mixed_df, packed_df = run_pipeline_stages(spark, docs)
    assert all(df.dtypes == docs.dtypes for df in (*filtered_dfs, mixed_df))

    lang_filtered, exact_deduped, near_deduped = (
        Counter(row.doc_id for row in df.collect()) for df in filtered_dfs
    )
    assert not lang_filtered.keys() & {3, 4, 5} and lang_filtered[8] == 2
    assert lang_filtered - exact_deduped == Counter([1, 8, 14, None])
    assert (
        exact_deduped - near_deduped <= Counter([15, 201]) and 201 not in near_deduped
    )
    assert near_deduped.keys() >= {row[0] for row in clean_rows}
    assert count_row_values(mixed_df, "doc_id")[8,] == 3
    assert count_row_values(
        packed_df.filter("start = 0"), "doc_id"
    ) == count_row_values(mixed_df, "doc_id")


def test_unlabelled_corpus_keeps_all_texts_containing_letters(spark, caplog):
    texts = [generate_text(1, 50), "日本語の文章です", "² 12_3 !?", "", None]
    docs = with_clashing_columns(
        documents(spark, [(n, text, None) for n, text in enumerate(texts)])
    )
    filtered_df = corpus_pipeline.identify_languages(spark, docs, "")
    assert filtered_df.dtypes == docs.dtypes and sorted(
        row.doc_id for row in filtered_df.collect()
    ) == [0, 1]
    assert "no text is judged" in caplog.text


def test_all_stages_handle_empty_table(spark):
    assert [
        result.count() for result in run_pipeline_stages(spark, documents(spark, []))
    ] == [0] * 5


def test_run_packs_sample_corpus(spark, sample_dir):
    lengths = [
        row[1]
        for row in corpus_pipeline.run(spark, sample_dir)
        .groupBy("sequence_id")
        .sum("length")
        .collect()
    ]
    assert max(lengths) <= 1024 and sum(lengths) > 0.95 * 1024 * len(lengths) > 500_000
