"""Streaming jobs for word clouds and sentiment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.functions.ids import id_time
from chatlake.functions.numbers import is_true
from chatlake.functions.times import day_of, hour_of
from chatlake.operators.migration import (
    filter_matching_keys,
    newest_versions,
    get_latest_writes,
)
from chatlake.operators.ranking import get_top_n_per_group
from chatlake.operators.sentiment import score_messages
from chatlake.operators.terms import explode_terms
from chatlake.operators.wordlists import Lexicon, Stopwords
from chatlake.sources.schemas import DAY, LONG, MESSAGE_KEY, TEXT, TIME, build_schema
from chatlake.sources.scratch import cached
from chatlake.sources.tables import Layout
from chatlake.streaming.monitors import ROOM_WINDOW_KEY
from chatlake.streaming.runner import (
    StreamJob,
    deduplicate_writes,
    is_batch_applied,
    get_or_create_output_table,
    week_number,
)

TOP_TERMS = Layout(build_schema(write_day=DAY, term=TEXT, place=LONG, occurrences=LONG))
_SENTIMENT_METRICS = build_schema(
    messages=LONG, positives=LONG, negatives=LONG, score_sum=LONG
)
ROOM_SENTIMENT = Layout(
    build_schema(
        build_schema(room_id=TEXT, window_start=TIME), _SENTIMENT_METRICS, week=LONG
    ),
    ("week", *ROOM_WINDOW_KEY),
    ("week",),
)
# Versions are partitioned by the week of the message id's timestamp, which is stable across edits.
SCORED_VERSIONS = Layout(
    build_schema(
        room_id=TEXT,
        message_id=TEXT,
        written_at=TIME,
        write_id=LONG,
        window_start=TIME,
        score=LONG,
        week=LONG,
    ),
    (*MESSAGE_KEY, "write_id"),
    ("week",),
)


def top_terms(
    writes: DataFrame, folder: str, stopwords: Stopwords, size: int = 20
) -> StreamJob:
    """Build a job that tracks each day's most frequent terms in new messages, with exact counts.

    Counts only increase, so only the previous top terms and the terms updated in a batch need ranking.
    """
    top_terms_table = get_or_create_output_table(writes, folder, TOP_TERMS)
    inserts_df = writes.filter(~is_true("is_edited")).select(
        "write_id", "written_at", "content"
    )
    counts_df = (
        explode_terms(
            deduplicate_writes(inserts_df),
            stopwords,
            day_of("written_at").alias("write_day"),
        )
        .groupBy("write_day", "term")
        .agg(F.count("*").alias("occurrences"))
    )

    def process_batch(updated_counts_df: DataFrame, batch_id: int) -> None:
        candidates_df = (
            top_terms_table.read()
            .drop("place")
            .unionByName(updated_counts_df)
            .groupBy("write_day", "term")
            .agg(F.max("occurrences").alias("occurrences"))
        )
        top_terms_table.replace(
            get_top_n_per_group(
                candidates_df, ["write_day"], [F.desc("occurrences"), "term"], size
            )
        )

    return StreamJob(counts_df, folder, (top_terms_table,), process_batch, "update")


def _compute_signed_deltas(versions_df: DataFrame, sign: int) -> DataFrame:
    score = F.col("score")
    metrics = {
        "messages": F.lit(1),
        "positives": score > 0,
        "negatives": score < 0,
        "score_sum": score,
    }
    delta_cols = (
        (metric.cast("long") * sign).alias(name) for name, metric in metrics.items()
    )
    return versions_df.select(
        week_number("window_start").alias("week"), *ROOM_WINDOW_KEY, *delta_cols
    )


def room_moods(
    writes: DataFrame, folder: str, stopwords: Stopwords, lexicon: Lexicon
) -> StreamJob:
    """Build a job that aggregates sentiment by room and hour sent, using each message's latest version.

    The ``versions`` table records each version's contribution, without its text, so an edit can retract it.
    """
    sentiment_table = get_or_create_output_table(writes, folder, ROOM_SENTIMENT)
    versions_table = get_or_create_output_table(
        writes, folder, SCORED_VERSIONS, "versions"
    )

    def apply_deltas(deltas_df: DataFrame, batch_id: int) -> None:
        affected_df = filter_matching_keys(
            sentiment_table.read_partitions_of(deltas_df), deltas_df, ROOM_WINDOW_KEY
        )
        sums = (F.sum(name).alias(name) for name in _SENTIMENT_METRICS.names)
        totals_df = (
            affected_df.unionByName(deltas_df).groupBy(*ROOM_SENTIMENT.key).agg(*sums)
        )
        sentiment_table.upsert(
            totals_df.filter(F.col("messages") > 0),
            also_remove=deltas_df,
            batch=batch_id,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_applied(versions_table, batch_id):
            return
        with cached(
            filter_matching_keys(
                versions_table.read_partitions_of(batch_df), batch_df, MESSAGE_KEY
            )
        ) as stored_df:
            latest_df = get_latest_writes(stored_df, batch_df, MESSAGE_KEY)
            staged_paths = versions_table.stage(
                score_messages(latest_df, stopwords, lexicon, MESSAGE_KEY)
            )
            new_df = versions_table.read_paths(staged_paths)
            superseded_df = newest_versions(stored_df, MESSAGE_KEY).join(
                new_df, list(MESSAGE_KEY), "left_semi"
            )
            if not is_batch_applied(sentiment_table, batch_id):
                with cached(
                    _compute_signed_deltas(new_df, 1).union(
                        _compute_signed_deltas(superseded_df, -1)
                    )
                ) as deltas_df:
                    apply_deltas(deltas_df, batch_id)
        versions_table.publish(staged_paths, batch=batch_id)

    windowed_df = writes.filter(F.col("sent_at").isNotNull()).select(
        *MESSAGE_KEY,
        "written_at",
        "write_id",
        hour_of("sent_at").alias("window_start"),
        "content"
    )
    return StreamJob(
        windowed_df.withColumn("week", week_number(id_time())),
        folder,
        (sentiment_table, versions_table),
        process_batch,
    )
