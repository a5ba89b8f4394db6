"""Frequency counts for terms, emoticons and URL hosts, and term rankings for reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlake.functions.numbers import zero_if_null
from chatlake.functions.text import (
    emoticons,
    is_emoticon,
    build_bigrams,
    raw_tokens,
    split_syllables,
    extract_url_host,
    urls,
)
from chatlake.functions.times import week_of
from chatlake.operators.cleaning import with_words
from chatlake.operators.ranking import top, get_top_n_per_group
from chatlake.operators.skew import salted_join
from chatlake.operators.wordlists import Compounds, Stopwords
from chatlake.sources.schemas import PARTITION_KEY
from chatlake.sources.scratch import materialize

BIGRAM_COLUMNS = ("first_token", "second_token")


def _explode_occurrences(
    messages: DataFrame, items: Column, item_col: str
) -> DataFrame:
    """Emit one row per item in each message, plus one row flagged ``per_message`` per distinct item.

    Deduplicating within each message avoids shuffling message keys to count messages.
    """
    item_arrays = messages.select("room_id", items.alias("items"))
    combined = item_arrays.select(
        "room_id",
        F.size("items").alias("size"),
        F.concat("items", F.array_distinct("items")).alias("items"),
    )
    return (
        combined.select(
            "room_id", "size", F.posexplode_outer("items").alias("at", item_col)
        )
        .filter(F.col(item_col) != "")
        .select(
            "room_id", item_col, (F.col("at") >= F.col("size")).alias("per_message")
        )
    )


def _aggregate_usage(occurrences: DataFrame, item_col: str) -> DataFrame:
    return occurrences.groupBy(item_col).agg(
        F.count_if(~F.col("per_message")).alias("occurrences"),
        F.count_if("per_message").alias("message_rows"),
        F.count_distinct("room_id").alias("rooms"),
    )


def vocabulary(messages: DataFrame, stopwords: Stopwords) -> DataFrame:
    """Count occurrences, messages and rooms per token, excluding stopwords and short tokens."""
    return _aggregate_usage(
        stopwords.drop_rows(
            _explode_occurrences(messages, raw_tokens("content"), "term")
        ),
        "term",
    )


def count_emoticon_usage(messages: DataFrame) -> DataFrame:
    """Count occurrences, messages and rooms per emoticon."""
    return _aggregate_usage(
        _explode_occurrences(messages, emoticons("content"), "emoticon"), "emoticon"
    )


def count_host_usage(messages: DataFrame) -> DataFrame:
    """Count links, messages and rooms per URL host."""
    hosts = F.transform(urls("content"), lambda url: extract_url_host(url))
    return _aggregate_usage(
        _explode_occurrences(messages, hosts, "host"), "host"
    ).withColumnRenamed("occurrences", "links")


def explode_terms(
    messages: DataFrame,
    stopwords: Stopwords,
    *keep_cols: Column | str,
    once_per_message: bool = False,
) -> DataFrame:
    """Return ``keep_cols`` and a ``term`` per token, excluding stopwords, short tokens and emoticons."""
    tokens = raw_tokens("content")
    terms = F.explode(F.array_distinct(tokens) if once_per_message else tokens).alias(
        "term"
    )
    exploded = (
        messages.select(*keep_cols, "content").withColumn("term", terms).drop("content")
    )
    return stopwords.drop_rows(exploded).filter(~is_emoticon("term"))


def word_cloud(
    bucketed: DataFrame, compounds: Compounds, stopwords: Stopwords, size: int
) -> DataFrame:
    """Return the most frequent words, weighted relative to the top count. Compounds count as one word."""
    words = with_words(bucketed, compounds).select(
        F.explode_outer("words").alias("term")
    )
    counts = (
        stopwords.drop_rows(words)
        .filter(~is_emoticon("term"))
        .groupBy(F.replace("term", F.lit(" "), F.lit("_")).alias("term"))
        .agg(F.count("*").alias("occurrences"))
    )
    weight = F.col("occurrences") / F.first("occurrences").over(Window.orderBy("place"))
    top_terms = top(counts, [F.desc("occurrences"), "term"], size)
    return top_terms.select("term", "place", "occurrences", weight.alias("weight"))


def build_partition_word_clouds(
    bucketed: DataFrame, stopwords: Stopwords, size: int
) -> DataFrame:
    """Return the most frequent words per room and month, with their share of the partition's word count."""
    counts = (
        explode_terms(bucketed, stopwords, *PARTITION_KEY)
        .groupBy(*PARTITION_KEY, "term")
        .agg(F.count("*").alias("occurrences"))
    )
    totals = counts.groupBy(*PARTITION_KEY).agg(F.sum("occurrences").alias("all"))
    share = (F.col("occurrences") / F.col("all")).alias("share")
    return (
        get_top_n_per_group(
            counts, PARTITION_KEY, [F.desc("occurrences"), "term"], size
        )
        .join(totals, list(PARTITION_KEY))
        .select(*PARTITION_KEY, "term", "place", "occurrences", share)
    )


def extract_room_keywords(
    messages: DataFrame, stopwords: Stopwords, size: int
) -> DataFrame:
    """Return the top terms per room by TF-IDF, treating each room as one document."""
    term_freq = materialize(
        explode_terms(messages, stopwords, "room_id")
        .groupBy("room_id", "term")
        .agg(F.count("*").alias("occurrences"))
    )
    doc_freq = term_freq.groupBy("term").agg(F.count("*").alias("rooms_with_term"))
    num_rooms = term_freq.agg(F.count_distinct("room_id")).scalar()
    idf = materialize(
        doc_freq.withColumn(
            "rarity", F.ln(num_rooms / F.col("rooms_with_term"))
        ).filter("rarity > 0")
    )
    joined = salted_join(term_freq, idf, ["term"], fact_count="rooms_with_term")
    scored = joined.withColumn("score", F.col("occurrences") * F.col("rarity"))
    # Round to six decimals so that mathematically equal scores tie despite floating-point error.
    top_terms = get_top_n_per_group(
        scored, ["room_id"], [F.round("score", 6).desc(), "term"], size
    )
    return top_terms.select(
        "room_id", "term", "place", "occurrences", "rooms_with_term", "score"
    )


def find_trending_terms(
    messages: DataFrame, stopwords: Stopwords, size: int, min_rows: int = 3
) -> DataFrame:
    """Return each week's top terms by week-over-week growth in the number of messages containing them."""
    timestamped = messages.filter(F.col("sent_at").isNotNull())
    prev_week_window = (
        Window.partitionBy("term")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    current_count = F.col("message_rows")
    prev_count = F.col("previous_rows")
    trending = (
        explode_terms(
            timestamped,
            stopwords,
            week_of("sent_at").alias("week_start"),
            once_per_message=True,
        )
        .groupBy("week_start", "term")
        .agg(F.count("*").alias("message_rows"))
        .withColumn(
            "previous_rows", zero_if_null(F.sum(current_count).over(prev_week_window))
        )
        .filter((current_count >= min_rows) & (current_count > prev_count))
        .withColumn("growth", (current_count + 1) / (prev_count + 1))
    )
    top_terms = get_top_n_per_group(
        trending, ["week_start"], [F.desc("growth"), current_count.desc(), "term"], size
    )
    return top_terms.select(
        "week_start", "term", "place", "message_rows", "previous_rows", "growth"
    )


def find_compound_candidates(
    messages: DataFrame,
    entries: DataFrame,
    min_occurrences: int = 5,
    min_lift: int = 20,
) -> DataFrame:
    """Find syllable bigrams with high lift, the ratio of observed to expected co-occurrences."""
    is_alphabetic = F.concat(*BIGRAM_COLUMNS).rlike(r"\A\p{L}+\z")
    bigram_counts = materialize(
        messages.select(raw_tokens("content").alias("tokens"))
        .select(F.inline(build_bigrams("tokens")))
        .filter(is_alphabetic)
        .groupBy(*BIGRAM_COLUMNS)
        .agg(F.count("*").alias("occurrences"))
    )
    is_frequent = F.col("occurrences") >= min_occurrences
    candidates = bigram_counts.filter(is_frequent).withColumn(
        "all", bigram_counts.agg(F.sum("occurrences")).scalar()
    )
    for token_col in BIGRAM_COLUMNS:
        totals = bigram_counts.groupBy(token_col).agg(
            F.sum("occurrences").alias(f"with_{token_col}"),
            F.count_if(is_frequent).alias("partners"),
        )
        candidates = salted_join(
            candidates, totals, [token_col], fact_count="partners"
        ).drop("partners")

    # Use decimals: products of counts can overflow 64 bits, and the threshold check must be exact.
    observed = F.col("occurrences").cast("decimal(17,0)") * F.col("all")
    expected = F.col("with_first_token").cast("decimal(17,0)") * F.col(
        "with_second_token"
    )
    known_bigrams = entries.select(
        F.inline(build_bigrams(split_syllables("entry")))
    ).distinct()
    return (
        candidates.filter(observed >= expected * min_lift)
        .join(
            known_bigrams.withColumn("known", F.lit(True)), list(BIGRAM_COLUMNS), "left"
        )
        .select(
            *BIGRAM_COLUMNS,
            "occurrences",
            (observed.cast("double") / expected.cast("double")).alias("lift"),
            F.col("known").isNotNull().alias("in_dictionary"),
        )
    )
