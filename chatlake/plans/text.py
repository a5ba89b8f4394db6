"""Queries for text cleaning, term frequencies and sentiment scoring."""

from pyspark.sql import DataFrame, SparkSession

from chatlake.jobs.reporting import write_cleaned
from chatlake.operators import cleaning, sentiment, terms
from chatlake.operators.wordlists import parse_stopword_terms
from chatlake.plans.dataset import Dataset
from chatlake.sources.readers import read_lines
from chatlake.sources.results import save
from chatlake.sources.schemas import ROW_KEY
from chatlake.sources.scratch import new_scratch_path


def load_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the manually maintained stopword list through a text file and parse it into terms."""
    path = new_scratch_path(spark, "stopwords")
    # Escape embedded newlines so that each row stays on a single line in the file.
    escape_expr = r"replace(replace(raw_line, '%', '%25'), '\n', '%0A')"
    unescape_expr = r"replace(replace(line, '%0A', '\n'), '%25', '%') AS raw_line"
    Dataset(spark, data_dir).stopword_lines().selectExpr(escape_expr).write.text(path)
    return parse_stopword_terms(
        read_lines(spark, path, "line").selectExpr(unescape_expr)
    )


def clean_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove links, punctuation and stopwords from message text, preserving emoticons."""
    data = Dataset(spark, data_dir)
    cleaned_df = write_cleaned(
        data.texts(), data.stopwords(), new_scratch_path(spark, "cleaned")
    )
    return cleaned_df.drop("tokens")


def segment_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and segment message text, using a dictionary to keep multi-syllable words intact."""
    data = Dataset(spark, data_dir)
    segmented_df = cleaning.segment(data.texts(), data.compounds(), data.stopwords())
    return save(segmented_df, new_scratch_path(spark, "segmented")).drop("words")


def cleaning_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize what cleaning removes and retains per message type, for tuning rules and stopwords."""
    data = Dataset(spark, data_dir)
    return cleaning.effects(data.texts(), data.stopwords())


def sample_messages_for_review(
    spark: SparkSession, data_dir: str, size: int = 5, seed: str = "42"
) -> DataFrame:
    """Deterministically sample raw and cleaned text for manual review, stratified by month and type."""
    data = Dataset(spark, data_dir)
    sample_df = cleaning.sample_per_stratum(
        data.bucketed(), ["bucket_id", "msg_type"], size, seed
    )
    cleaned_df = cleaning.clean(sample_df, data.stopwords())
    return cleaned_df.select(*ROW_KEY, "msg_type", "user_id", "content", "clean_text")


def emoticon_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences, messages and rooms for each emoticon."""
    return terms.count_emoticon_usage(Dataset(spark, data_dir).texts())


def link_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the links that cleaning removes, grouped by host."""
    return terms.count_host_usage(Dataset(spark, data_dir).texts())


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full vocabulary of the cleaned text with term frequencies."""
    data = Dataset(spark, data_dir)
    return terms.vocabulary(data.texts(), data.stopwords())


def word_cloud_terms(spark: SparkSession, data_dir: str, size: int = 200) -> DataFrame:
    """Return terms and weights for the overall word cloud, keeping compound words intact."""
    data = Dataset(spark, data_dir)
    return terms.word_cloud(data.texts(), data.compounds(), data.stopwords(), size)


def room_word_clouds(spark: SparkSession, data_dir: str, size: int = 20) -> DataFrame:
    """Build a word cloud per room and month to show how topics change over time."""
    data = Dataset(spark, data_dir)
    return terms.build_partition_word_clouds(data.texts(), data.stopwords(), size)


def room_keywords(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Extract the most distinctive terms for each room."""
    data = Dataset(spark, data_dir)
    return terms.extract_room_keywords(data.texts(), data.stopwords(), size)


def trending_terms(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Find each week's fastest-rising terms across all rooms."""
    data = Dataset(spark, data_dir)
    return terms.find_trending_terms(data.texts(), data.stopwords(), size)


def compound_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find two-syllable collocations that are candidates for the compound dictionary."""
    data = Dataset(spark, data_dir)
    return terms.find_compound_candidates(data.texts(), data.compound_entries())


def message_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each message as positive, neutral or negative using the sentiment lexicon."""
    data = Dataset(spark, data_dir)
    scored_df = sentiment.score_messages(data.texts(), data.stopwords(), data.lexicon())
    return save(
        scored_df.select(*ROW_KEY, "hits", "score", "sentiment"),
        new_scratch_path(spark, "scored"),
    )


def room_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly sentiment trend for each room."""
    data = Dataset(spark, data_dir)
    scored_df = sentiment.score_messages(data.texts(), data.stopwords(), data.lexicon())
    return sentiment.compute_monthly_trend(scored_df)


def lexicon_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate lexicon-based sentiment against human labels, per class."""
    data = Dataset(spark, data_dir)
    return sentiment.evaluate_lexicon(
        data.bucketed(), data.labels(), data.stopwords(), data.lexicon()
    )


def expand_lexicon(
    spark: SparkSession, data_dir: str, iterations: int = 5
) -> DataFrame:
    """Suggest a polarity for terms missing from the sentiment lexicon."""
    data = Dataset(spark, data_dir)
    return sentiment.propagate_polarity(
        data.texts(), data.stopwords(), data.lexicon(), iterations=iterations
    )
