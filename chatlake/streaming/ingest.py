"""Streaming ingestion into message tables. Batch processing is idempotent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.functions.ids import newest_first
from chatlake.jobs.migrate import quarantine_missing_timestamps
from chatlake.operators import feed
from chatlake.operators.migration import (
    filter_matching_keys,
    newest_versions,
    get_unbucketable_messages,
    with_bucket,
)
from chatlake.operators.ranking import get_top_n_per_group
from chatlake.operators.serving import PAGE_SIZE
from chatlake.sources import layouts
from chatlake.sources.schemas import LONG, MESSAGE_KEY, MESSAGES, build_schema
from chatlake.sources.tables import Layout, Table
from chatlake.streaming.runner import (
    StreamJob,
    is_batch_applied,
    get_or_create_output_table,
)

FIRST_PAGES = Layout(
    build_schema(MESSAGES, place=LONG, write_id=LONG, shard=LONG),
    MESSAGE_KEY,
    ("shard",),
    newest_first=True,
)


def _upsert_batch(writes: DataFrame, target: Table, batch_id: int) -> None:
    """Upsert the batch's latest write for each key without scanning the target table."""
    if not is_batch_applied(target, batch_id):
        target.append_versions(
            newest_versions(with_bucket(writes), target.layout.key), batch=batch_id
        )


def ingest_feed(records: DataFrame, folder: str) -> StreamJob:
    """Validate broker records, upsert valid ones into a bucketed table and write the rest to ``rejected``."""
    target = get_or_create_output_table(records, folder, layouts.STREAM_TARGET)
    rejected_table = get_or_create_output_table(
        records, folder, layouts.REJECTED_RECORDS, "rejected"
    )

    def process_batch(validated_df: DataFrame, batch_id: int) -> None:
        rejected_table.append_missing(feed.get_rejected_records(validated_df))
        _upsert_batch(feed.get_valid_writes(validated_df), target, batch_id)

    return StreamJob(
        feed.validate_records(records), folder, (target, rejected_table), process_batch
    )


def cutover(writes: DataFrame, folder: str, snapshot: DataFrame) -> StreamJob:
    """Load an initial snapshot of the source once, then apply its write stream, keeping one row per message.

    The stream may start well before the snapshot was taken, because conflicts are resolved by last-write-wins.
    """
    target = get_or_create_output_table(writes, folder, layouts.CUTOVER)
    quarantine_table = get_or_create_output_table(
        writes, folder, layouts.QUARANTINED_WRITES, "quarantine"
    )
    if not target.notes.get("snapshot_loaded"):
        initial_load_df = snapshot.withColumn("write_id", F.lit(None).cast("long"))
        quarantine_missing_timestamps(initial_load_df, quarantine_table)
        target.replace(with_bucket(initial_load_df), snapshot_loaded=True)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_applied(quarantine_table, batch_id):
            quarantine_table.append_versions(
                get_unbucketable_messages(batch_df), batch=batch_id
            )
        _upsert_batch(batch_df, target, batch_id)

    return StreamJob(writes, folder, (target, quarantine_table), process_batch)


def first_pages(
    writes: DataFrame, folder: str, size: int = PAGE_SIZE, shards: int = 16
) -> StreamJob:
    """Maintain the latest versions of each room's ``size`` newest messages.

    Newer ids are never deleted, so a message evicted from the page cannot return and no other state
    is needed. Rooms are hash-partitioned into ``shards`` partitions; the first batch fixes that count.
    """
    pages = get_or_create_output_table(writes, folder, FIRST_PAGES)
    shards = pages.notes.get("shards", shards)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        df = batch_df.withColumn("shard", F.pmod(F.xxhash64("room_id"), F.lit(shards)))
        versions_df = (
            filter_matching_keys(pages.read_partitions_of(df), df, ["room_id"])
            .drop("place")
            .unionByName(df)
        )
        latest_df = get_top_n_per_group(
            newest_versions(versions_df, MESSAGE_KEY), ["room_id"], newest_first(), size
        )
        pages.upsert(latest_df, on=["shard", "room_id"], shards=shards)

    return StreamJob(writes, folder, (pages,), process_batch)
