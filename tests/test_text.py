"""Tests for text cleaning, word segmentation and sentiment scoring. All chat messages are synthetic."""

import pytest

from chatlake.operators import cleaning, sentiment, terms
from chatlake.operators.wordlists import MAX_INLINE_TERMS, Compounds, Lexicon, Stopwords
from chatlake.plans.dataset import Dataset
from tests.builders import compounds, make_df, lexicon, message, stopwords
from tests.comparison import assert_same_table


@pytest.fixture(params=[MAX_INLINE_TERMS, 0], ids=["inline", "joined"])
def limit(request):
    return request.param


def make_message_df(spark, content):
    return make_df(spark, [message(content=content)])


def test_cleaning_preserves_order_duplicates_and_emoticons(spark, limit):
    stopword_list = stopwords(spark, " THE ", "!!", "it's", inline_limit=limit)
    row = cleaning.clean(
        make_message_df(spark, "OK the k 5 its ok!! 𝐚 www.a.example"), stopword_list
    ).first()
    assert (row.tokens, row.clean_text, row.token_count) == (
        ["ok", "its", "ok", "!!"],
        "ok its ok !!",
        4,
    )


@pytest.mark.parametrize(
    ("content", "segmented", "compound_count"),
    [
        ("học sinh học", "học_sinh học", 1),
        ("Học sinh giỏi sinh học", "học_sinh_giỏi sinh_học", 2),
        ("học sinhh chọc sinh", "học sinhh chọc sinh", 0),
        ("học =)) sinh, học", "học =)) sinh_học", 1),
        ("có thể có ích có", "có_ích", 1),
        ("học_sinh", "học_sinh", 0),
        (None, "", 0),
    ],
)
def test_segmentation_uses_leftmost_longest_match(
    spark, limit, content, segmented, compound_count
):
    entries = "học sinh", "HỌC_sinh giỏi", "sinh học", "có thể", "có ích", "học =))"
    compound_list = compounds(spark, *entries, inline_limit=limit)
    stopword_list = stopwords(spark, "có", "có_thể", inline_limit=limit)
    row = cleaning.segment(
        make_message_df(spark, content), compound_list, stopword_list
    ).first()
    assert (row.segmented, row.compound_count) == (segmented, compound_count)


def test_scoring_counts_every_match_using_max_term_score(spark, limit):
    scores = (
        ("Good ", 1),
        ("good", 2),
        (":(", -3),
        ("meh", 0),
        ("the", 3),
        ("not good", -3),
        ("bad", None),
    )
    sentiment_lexicon = lexicon(spark, *scores, inline_limit=limit)
    stopword_list = stopwords(spark, "the")
    row = sentiment.score_messages(
        make_message_df(spark, "not GOOD, the good bad meh:("),
        stopword_list,
        sentiment_lexicon,
    ).first()
    assert (row.hits, row.score, row.sentiment) == (4, 1, "positive")


def test_empty_word_lists_match_no_tokens(spark):
    messages_df = make_message_df(spark, "just two")
    assert (
        cleaning.segment(messages_df, compounds(spark), stopwords(spark))
        .first()
        .segmented
        == "just two"
    )
    assert (
        sentiment.score_messages(messages_df, stopwords(spark), lexicon(spark))
        .first()
        .hits
        == 0
    )


@pytest.mark.parametrize(
    "query",
    [
        lambda df, stopword_list, compound_list, sentiment_lexicon: cleaning.effects(
            df, stopword_list
        ),
        lambda df, stopword_list, compound_list, sentiment_lexicon: cleaning.segment(
            df, compound_list, stopword_list
        ).drop("words"),
        lambda df, stopword_list, compound_list, sentiment_lexicon: terms.vocabulary(
            df, stopword_list
        ),
        lambda df, stopword_list, compound_list, sentiment_lexicon: terms.word_cloud(
            df, compound_list, stopword_list, 200
        ),
        lambda df, stopword_list, compound_list, sentiment_lexicon: sentiment.score_messages(
            df, stopword_list, sentiment_lexicon
        ),
    ],
    ids=["effects", "segment", "vocabulary", "word_cloud", "sentiment"],
)
def test_joined_and_inline_word_lists_give_same_results(spark, awkward_dir, query):
    dataset = Dataset(spark, awkward_dir)
    joined_word_lists = (
        Stopwords(dataset.stopword_lines(), inline_limit=1),
        Compounds(dataset.compound_entries(), inline_limit=1),
        Lexicon(dataset.lexicon().table, inline_limit=1),
    )
    assert all(word_list.inline is None for word_list in joined_word_lists)
    expected_df = query(
        dataset.bucketed(), dataset.stopwords(), dataset.compounds(), dataset.lexicon()
    )
    assert_same_table(query(dataset.bucketed(), *joined_word_lists), expected_df)


def test_larger_sample_contains_smaller_sample_with_same_seed(spark, awkward_dir):
    messages_df = Dataset(spark, awkward_dir).bucketed()
    small_df, large_df, other_seed_df = (
        cleaning.sample_per_stratum(messages_df, ["msg_type"], size, seed)
        for size, seed in ((2, "a"), (5, "a"), (5, "b"))
    )
    assert small_df.exceptAll(large_df).isEmpty()
    assert not small_df.exceptAll(other_seed_df).isEmpty()
