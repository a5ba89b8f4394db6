"""Lexicon-based sentiment analysis: message scoring, evaluation and lexicon expansion."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlake.functions.numbers import zero_if_null
from chatlake.functions.text import raw_tokens
from chatlake.functions.times import month_bucket, month_index, month_of
from chatlake.operators.cleaning import with_tokens
from chatlake.operators.skew import salted_join
from chatlake.operators.wordlists import Lexicon, Stopwords
from chatlake.sources.schemas import ROW_KEY, SENTIMENTS
from chatlake.sources.scratch import materialize

POLARITIES = ("positivity", "negativity")


def score_messages(
    messages: DataFrame,
    stopwords: Stopwords,
    lexicon: Lexicon,
    key_cols: Sequence[str] = ROW_KEY,
) -> DataFrame:
    """Add ``hits``, ``score`` and a ``sentiment`` label based on the sign of the score."""
    score = F.col("score")
    sentiment = (
        F.when(score > 0, "positive").when(score < 0, "negative").otherwise("neutral")
    )
    scored = lexicon.score(
        with_tokens(messages, stopwords, key_cols), "tokens", key_cols
    )
    return scored.drop("tokens").withColumn("sentiment", sentiment)


def compute_monthly_trend(scored: DataFrame) -> DataFrame:
    """Aggregate sentiment by room and month sent, with the previous calendar month's mean score."""
    score = F.col("score")
    prev_month_window = (
        Window.partitionBy("room_id").orderBy(month_index("month")).rangeBetween(-1, -1)
    )
    return (
        scored.filter(F.col("sent_at").isNotNull())
        .groupBy("room_id", month_of("sent_at").alias("month"))
        .agg(
            F.count("*").alias("message_rows"),
            F.count_if(score > 0).alias("positive_rows"),
            F.count_if(score < 0).alias("negative_rows"),
            F.count_if(score == 0).alias("neutral_rows"),
            F.avg(score).alias("mean_score"),
        )
        .withColumn("previous_mean", F.max("mean_score").over(prev_month_window))
        .withColumn("month", month_bucket("month"))
        .withColumnRenamed("month", "sent_month")
    )


def get_latest_valid_labels(labels: DataFrame) -> DataFrame:
    """Return the latest valid sentiment label for each row key, as ``judged``."""
    valid_labels = labels.filter(F.col("sentiment").isin(*SENTIMENTS))
    return valid_labels.groupBy(*ROW_KEY).agg(
        F.max_by("sentiment", "label_id").alias("judged")
    )


def build_confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count all nine (``judged``, ``predicted``) pairs, with their share of each class total."""
    classes = F.explode(F.lit(list(SENTIMENTS)))
    label_classes = predictions.sparkSession.range(1, numPartitions=1).select(
        classes.alias("judged")
    )
    counts = predictions.groupBy("judged", "predicted").count()

    def normalize_by(class_col: str) -> Column:
        class_total = F.sum("count").over(Window.partitionBy(class_col))
        return F.try_divide(zero_if_null("count"), class_total).alias(
            f"share_of_{class_col}"
        )

    return (
        label_classes.withColumn("predicted", classes)
        .join(counts, ["judged", "predicted"], "left")
        .withColumn("message_rows", zero_if_null("count"))
        .select(
            "judged",
            "predicted",
            "message_rows",
            normalize_by("judged"),
            normalize_by("predicted"),
        )
    )


def evaluate_lexicon(
    bucketed: DataFrame, labels: DataFrame, stopwords: Stopwords, lexicon: Lexicon
) -> DataFrame:
    """Compare lexicon predictions with human labels. Only labeled rows are scored."""
    labeled = bucketed.select(*ROW_KEY, "content").join(
        get_latest_valid_labels(labels), list(ROW_KEY)
    )
    scored = score_messages(labeled, stopwords, lexicon)
    return build_confusion_matrix(scored.withColumnRenamed("sentiment", "predicted"))


def propagate_polarity(
    messages: DataFrame,
    stopwords: Stopwords,
    lexicon: Lexicon,
    min_rows: int = 5,
    iterations: int = 5,
) -> DataFrame:
    """Infer the polarity of out-of-lexicon terms by label propagation from co-occurring seed terms.

    Each iteration averages polarity over each message's terms, then over each non-seed term's
    messages. Cost scales with the number of (message, term) pairs; term-term pairs are never built.
    """
    messages_with_id = messages.select(
        F.monotonically_increasing_id().alias("message"), "content"
    )
    terms = F.explode(F.array_distinct(raw_tokens("content"))).alias("term")
    message_terms = materialize(
        stopwords.drop_rows(messages_with_id.select("message", terms))
    )
    initial_scores = materialize(
        message_terms.groupBy("term")
        .count()
        .filter(F.col("count") >= min_rows)
        .join(lexicon.table, "term", "left")
        .select(
            "term",
            F.col("score").isNotNull().alias("is_seed"),
            F.col("count").alias("message_rows"),
            (zero_if_null("score") > 0).cast("double").alias("positivity"),
            (zero_if_null("score") < 0).cast("double").alias("negativity"),
        )
    )
    seeds = initial_scores.filter("is_seed")
    inferred = initial_scores.filter("NOT is_seed")
    message_means = {
        name: F.avg(name).over(Window.partitionBy("message")) for name in POLARITIES
    }
    for _ in range(iterations):
        inferred = materialize(
            salted_join(
                message_terms,
                seeds.unionByName(inferred),
                ["term"],
                fact_count="message_rows",
            )
            .withColumns(message_means)
            .filter("NOT is_seed")
            .groupBy("term", "is_seed")
            .agg(
                F.count("*").alias("message_rows"),
                *(F.avg(name).alias(name) for name in POLARITIES),
            )
        )
    return inferred.drop("is_seed")
