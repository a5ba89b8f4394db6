"""Tests for language identification: held-out accuracy, rejection and edge cases."""

import pytest

from chatlake.llm.language_id import LanguageModel
from tests.llm.corpora import (
    ALPHABETS,
    count_row_values,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

LANGUAGES = list(ALPHABETS)
LABELLED = [
    (n, generate_text(1000 + n, 60, LANGUAGES[n % 3]), LANGUAGES[n % 3])
    for n in range(150)
]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    invalid_rows = [
        (900, None, "zz"),
        (901, "12 34", "zz"),
        (902, generate_text(1, 30), None),
    ]
    return LanguageModel.fit(
        with_clashing_columns(documents(spark, LABELLED + invalid_rows))
    )


def test_identifies_unseen_texts_of_any_length(spark, model):
    rows = [
        (n, generate_text(n, 10 + n**2, LANGUAGES[n % 3]), "misleading")
        for n in range(60)
    ]
    predictions = model.predict(documents(spark, rows)).collect()
    assert {
        (r.lang_pred == LANGUAGES[r.doc_id % 3], r.rejected, 0 < r.score <= 1)
        for r in predictions
    } == {(True, False, True)}


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(1, 2_000, 'aa')} {generate_text(2, 30_000, 'bb')}"
    assert model.predict(documents(spark, [(1, text)])).first().lang_pred == "bb"


def test_rejects_texts_without_letters_or_score_margin(spark, model):
    docs = with_clashing_columns(
        documents(
            spark, [*make_edge_case_rows(), (50, "² 12_3 !?"), (51, "日本語の文章です")]
        )
    )
    rejected = count_row_values(
        model.predict(docs).filter("rejected"), "doc_id", "lang_pred", "score"
    )
    assert {(doc_id, "und", 0.0) for doc_id in (3, 4, 5, None, 50)} | {
        (51, "aa", 0.0)
    } <= set(rejected)
    identified_df = model.keep_identified(docs)
    assert identified_df.dtypes == docs.dtypes
    assert count_row_values(identified_df, "doc_id") == count_row_values(
        model.predict(docs).filter("NOT rejected"), "doc_id"
    )
    assert count_row_values(identified_df, "doc_id")[8,] == 2


def test_training_sample_is_bounded_and_ignores_duplicates_and_partitioning(spark):
    baseline_model = LanguageModel.fit(
        documents(spark, LABELLED), excerpts=5, excerpt_chars=100
    )
    model_with_duplicates = LanguageModel.fit(
        documents(spark, LABELLED * 3).repartition(5), excerpts=5, excerpt_chars=100
    )
    assert baseline_model == model_with_duplicates
    assert {
        name: len(text.decode()) for name, text in baseline_model.dictionaries.items()
    } == dict.fromkeys(LANGUAGES, 504)
    with pytest.raises(ValueError, match="more than 2 languages"):
        LanguageModel.fit(documents(spark, LABELLED), max_languages=2)


def test_handles_single_language_and_empty_inputs(spark, model):
    docs = documents(spark, [(1, generate_text(1, 50))])
    assert (
        not LanguageModel({"aa": model.dictionaries["aa"]})
        .predict(docs)
        .first()
        .rejected
    )
    assert LanguageModel.fit(documents(spark, [])).predict(docs).collect() == [
        (1, "und", 0.0, True)
    ]
    assert model.predict(documents(spark, [])).collect() == []
