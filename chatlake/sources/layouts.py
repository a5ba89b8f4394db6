"""Keys, partitioning and on-disk layout of the message tables.

Tables are partitioned by month only, since partitioning by room and month would create millions of
small files. Each file covers a range of rooms, sorted newest message first, so queries for one room
can use Parquet statistics for data skipping.
"""

from dataclasses import replace

from chatlake.sources import schemas
from chatlake.sources.schemas import DAY, LONG, MESSAGE_KEY, ROW_KEY, TEXT, build_schema
from chatlake.sources.tables import Layout

# A live row expires 30 days after it was written; a message can be archived 6 months after it was sent.
TTL_SECONDS = 2_592_000
ARCHIVE_AFTER_MONTHS = 6

ROOM_KEYED = Layout(schemas.MESSAGES, MESSAGE_KEY, newest_first=True)
BUCKETED = Layout(
    schemas.BUCKETED_MESSAGES,
    ROW_KEY,
    ("bucket_id",),
    newest_first=True,
    ttl_seconds=TTL_SECONDS,
)
ARCHIVE = Layout(
    schemas.ARCHIVED_MESSAGES, ROW_KEY, ("year", "month"), newest_first=True
)

# Streaming targets store each row's log offset (write_id) as a tiebreaker across micro-batches.
STREAM_TARGET = replace(
    BUCKETED,
    schema=build_schema(BUCKETED.schema, write_id=LONG),
    optional=("write_id",),
    latest_by=("written_at", "write_id"),
)
# During cutover, keep one row per message, even if its latest version is in a different month bucket.
CUTOVER = replace(STREAM_TARGET, key=MESSAGE_KEY)

QUARANTINED_MESSAGES = Layout(schemas.MESSAGES)
QUARANTINED_WRITES = Layout(schemas.WRITES)
REMOVED_ROWS = Layout(schemas.BUCKETED_MESSAGES)
REJECTED_RECORDS = Layout(
    build_schema(schemas.FEED, reject_reason=TEXT, received_day=DAY),
    ("record_id",),
    ("received_day",),
)
