"""Queries that implement client read patterns for messages."""

from pyspark.sql import DataFrame, SparkSession

from chatlake.operators import serving
from chatlake.operators.serving import PAGE_SIZE
from chatlake.plans.dataset import Dataset
from chatlake.sources.results import save
from chatlake.sources.schemas import HOT_ROOM
from chatlake.sources.scratch import new_scratch_path


def latest_room_messages(
    spark: SparkSession,
    data_dir: str,
    room: str = "room_1",
    bucket: str = "2026-07",
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the latest messages for one room and month bucket."""
    return serving.page(Dataset(spark, data_dir).bucketed(), room, bucket, size=size)


def page_before_cursor(
    spark: SparkSession,
    data_dir: str,
    room: str = "room_1",
    bucket: str = "2026-07",
    cursor: str = "6ff1b35a-8405-11f1-8e64-af4db1424c6c",
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the page of messages preceding the ``cursor`` message ID in one room and bucket."""
    return serving.page(Dataset(spark, data_dir).bucketed(), room, bucket, cursor, size)


def page_across_buckets(
    spark: SparkSession,
    data_dir: str,
    room: str = HOT_ROOM,
    cursor: str | None = None,
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Return a page for one room, reading older buckets to avoid a partial page early in a month."""
    return serving.page(
        Dataset(spark, data_dir).bucketed(), room, before=cursor, size=size
    )


def latest_messages_per_room(
    spark: SparkSession, data_dir: str, size: int = PAGE_SIZE
) -> DataFrame:
    """Return the first page of messages for every room, across all buckets."""
    return serving.first_pages(Dataset(spark, data_dir).bucketed(), size)


def serve_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page of messages for each logged history request."""
    data = Dataset(spark, data_dir)
    return serving.serve_requests(data.requests(), data.bucketed())


def page_cursor_index(
    spark: SparkSession, data_dir: str, size: int = PAGE_SIZE
) -> DataFrame:
    """Build an index of page cursors so clients can jump to any page of a room's history."""
    return serving.build_cursor_index(Dataset(spark, data_dir).bucketed(), size)


def messages_by_type_and_device(
    spark: SparkSession,
    data_dir: str,
    types: tuple[str, ...] = ("image", "file"),
    devices: tuple[str, ...] = ("web", "desktop"),
) -> DataFrame:
    """Filter messages in all rooms by type and device, a query that key lookups cannot serve."""
    return serving.filter_by_type_and_device(
        Dataset(spark, data_dir).bucketed(), types, devices
    )


def history_across_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each room's full, ordered history from the live table and the archive."""
    data = Dataset(spark, data_dir)
    history_df = serving.build_full_history(data.bucketed(), data.archived())
    return save(history_df, new_scratch_path(spark, "history"))
