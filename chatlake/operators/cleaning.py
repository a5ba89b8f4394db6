"""Tokenization, word segmentation and cleaning statistics for message text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.functions.text import is_emoticon, raw_tokens, urls
from chatlake.operators.ranking import get_top_n_per_group
from chatlake.operators.wordlists import Compounds, Stopwords
from chatlake.sources.schemas import ROW_KEY


def _word_count(words: Column | str) -> Column:
    return F.size(words).cast("long")


def with_tokens(
    messages: DataFrame, stopwords: Stopwords, key: Sequence[str] = ROW_KEY
) -> DataFrame:
    """Add ``tokens``: the words and emoticons left after cleaning, preserving order and duplicates."""
    return stopwords.drop_from(
        messages.withColumn("tokens", raw_tokens("content")), "tokens", key
    )


def clean(
    messages: DataFrame, stopwords: Stopwords, key: Sequence[str] = ROW_KEY
) -> DataFrame:
    """Add ``tokens``, ``token_count`` and ``clean_text`` (the tokens joined with spaces)."""
    return with_tokens(messages, stopwords, key).withColumns(
        {
            "clean_text": F.array_join("tokens", " "),
            "token_count": _word_count("tokens"),
        }
    )


def postprocess_words(
    segmented: DataFrame, stopwords: Stopwords, key: Sequence[str] = ROW_KEY
) -> DataFrame:
    """Remove stopwords from the segmented ``words`` and replace spaces in compounds with ``_``."""
    compounds = F.filter("words", lambda word: word.contains(" "))
    return (
        stopwords.drop_from(segmented, "words", key)
        .withColumns(
            {
                "word_count": _word_count("words"),
                "compound_count": _word_count(compounds),
            }
        )
        .withColumn(
            "words",
            F.transform("words", lambda word: F.replace(word, F.lit(" "), F.lit("_"))),
        )
        .withColumn("segmented", F.array_join("words", " "))
        .select(*key, "words", "segmented", "word_count", "compound_count")
    )


def with_words(
    messages: DataFrame, compounds: Compounds, key: Sequence[str] = ROW_KEY
) -> DataFrame:
    """Add ``words``: all tokens, with the syllables of dictionary words joined by spaces."""
    return compounds.join_in(
        messages.withColumn("words", raw_tokens("content")), "words", key
    )


def segment(
    messages: DataFrame,
    compounds: Compounds,
    stopwords: Stopwords,
    key: Sequence[str] = ROW_KEY,
) -> DataFrame:
    """Segment and clean text, preserving compound words even if one of their syllables is a stopword."""
    return postprocess_words(with_words(messages, compounds, key), stopwords, key)


def effects(
    messages: DataFrame, stopwords: Stopwords, key: Sequence[str] = ROW_KEY
) -> DataFrame:
    """Count the URLs and tokens removed by cleaning, by reason, and the tokens kept, per message type."""
    tokenized = messages.withColumn("raw", raw_tokens("content"))
    filtered = stopwords.drop_from(
        tokenized.withColumn("rest", F.col("raw")), "rest", key, min_length=1
    )
    counts = filtered.select(
        "msg_type",
        _word_count(urls("content")).alias("urls"),
        _word_count("raw").alias("raw"),
        _word_count("rest").alias("rest"),
        _word_count(F.filter("rest", lambda token: F.length(token) > 1)).alias("kept"),
        _word_count(F.filter("rest", lambda token: is_emoticon(token))).alias(
            "emoticons"
        ),
    )
    return counts.groupBy("msg_type").agg(
        F.count("*").alias("message_rows"),
        F.count_if(F.col("kept") == 0).alias("empty_rows"),
        F.sum("urls").alias("urls"),
        F.sum("raw").alias("raw_tokens"),
        F.sum("emoticons").alias("emoticons"),
        (F.sum("raw") - F.sum("rest")).alias("stopword_tokens"),
        (F.sum("rest") - F.sum("kept")).alias("short_tokens"),
        (F.sum("kept") - F.sum("emoticons")).alias("kept_words"),
    )


def sample_per_stratum(
    messages: DataFrame, strata: Sequence[str], size: int, seed: str
) -> DataFrame:
    """Sample up to ``size`` messages per stratum, ordered by hash so the result is deterministic per seed."""
    sample_hash = F.md5(F.concat_ws(":", F.lit(seed), "room_id", "message_id"))
    return get_top_n_per_group(
        messages, strata, [sample_hash, "room_id", "message_id"], size
    ).drop("place")
