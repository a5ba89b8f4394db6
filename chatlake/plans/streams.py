"""Queries that replay a stored log through a streaming job, with a restart, and return its output table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chatlake.plans.dataset import Dataset
from chatlake.sources.scratch import new_scratch_path
from chatlake.streaming import ingest, monitors, sessions, text
from chatlake.streaming.runner import StreamJob, replay


def _replay_writes(
    data: Dataset, job: Callable[..., StreamJob], **options
) -> DataFrame:
    return replay(
        data.writes(),
        "write_id",
        partial(job, **options),
        new_scratch_path(data.spark, "stream"),
    )


def stream_ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream valid broker records into a bucketed table."""
    feed_df = Dataset(spark, data_dir).feed()
    return replay(
        feed_df, "record_id", ingest.ingest_feed, new_scratch_path(spark, "stream")
    )


def stream_cutover_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate without downtime by loading a source snapshot and upserting its write stream."""
    data = Dataset(spark, data_dir)
    return _replay_writes(data, ingest.cutover, snapshot=data.source())


def stream_latest_messages(
    spark: SparkSession, data_dir: str, size: int = 50
) -> DataFrame:
    """Maintain the latest messages per room as inserts and edits arrive."""
    return _replay_writes(Dataset(spark, data_dir), ingest.first_pages, size=size)


def stream_room_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly counts of new messages, edits and active users per room."""
    return _replay_writes(Dataset(spark, data_dir), monitors.room_counts)


def stream_hot_room_alerts(
    spark: SparkSession, data_dir: str, threshold: int = 20
) -> DataFrame:
    """Emit an alert for each ten-minute window in which a room receives a burst of writes."""
    return _replay_writes(
        Dataset(spark, data_dir), monitors.hot_room_alerts, threshold=threshold
    )


def stream_late_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track late messages, clock skew and writes to past buckets per day and device."""
    return _replay_writes(Dataset(spark, data_dir), monitors.late_writes)


def stream_edit_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match edits to their original messages to measure edit delay."""
    return _replay_writes(Dataset(spark, data_dir), monitors.edit_delays)


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize user activity, merging two sessions when a late message closes the gap between them."""
    return _replay_writes(Dataset(spark, data_dir), sessions.user_sessions)


def stream_top_terms(spark: SparkSession, data_dir: str, size: int = 20) -> DataFrame:
    """Maintain the top terms per day for a live word cloud."""
    data = Dataset(spark, data_dir)
    return _replay_writes(data, text.top_terms, stopwords=data.stopwords(), size=size)


def stream_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly sentiment per room, updating it when messages are edited."""
    data = Dataset(spark, data_dir)
    return _replay_writes(
        data, text.room_moods, stopwords=data.stopwords(), lexicon=data.lexicon()
    )
