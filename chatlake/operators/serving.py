"""Client read patterns for room history: cursor-based pagination, newest first."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.functions.ids import (
    TICKS_LIMIT,
    TIME_UUID_PATTERN,
    is_id_before,
    id_ticks,
    is_time_uuid,
    newest_first,
)
from chatlake.functions.numbers import integer_divide
from chatlake.operators.ordering import (
    SlicedOrder,
    with_row_number_by_id,
    get_slice_ticks,
)
from chatlake.operators.ranking import get_latest_per_key, top, get_top_n_per_group
from chatlake.operators.skew import salted_join
from chatlake.sources.schemas import MESSAGE_KEY, PARTITION_KEY, ROW_KEY
from chatlake.sources.scratch import materialize

PAGE_SIZE = 50

_BLOCK_ROWS = 64
_MAX_BROADCAST_SCOPES = 2_000_000


def page(
    bucketed: DataFrame,
    room: str,
    bucket: str | None = None,
    before: str | None = None,
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Return a room's latest messages, or those immediately preceding the message ID ``before``.

    Passing ``bucket`` prunes the scan to that month's partition; otherwise the page spans all months.
    """
    messages = bucketed.filter(F.col("room_id") == room)
    if bucket is not None:
        messages = messages.filter(F.col("bucket_id") == bucket)
    if before is not None:
        if not re.fullmatch(TIME_UUID_PATTERN, before.lower()):
            raise ValueError(f"the cursor {before!r} is not a version 1 UUID")
        messages = messages.filter(is_id_before("message_id", F.lit(before.lower())))
    return top(messages, [*newest_first(), F.desc("bucket_id")], size)


def first_pages(bucketed: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Return the latest ``size`` messages for each room, across all buckets."""
    return get_top_n_per_group(
        bucketed, ["room_id"], [*newest_first(), F.desc("bucket_id")], size
    )


def filter_by_type_and_device(
    messages: DataFrame, types: Sequence[str], devices: Sequence[str]
) -> DataFrame:
    """Filter on the non-key type and device columns; both predicates are pushed down to Parquet."""
    return messages.filter(
        F.col("msg_type").isin(*types) & F.col("device").isin(*devices)
    )


def build_cursor_index(bucketed: DataFrame, size: int = PAGE_SIZE) -> DataFrame:
    """Return one row per page of each partition, with its first and last ID and the cursor to fetch it."""
    numbered = with_row_number_by_id(
        bucketed.select(*ROW_KEY), PARTITION_KEY, "place", newest_first=True
    )
    row_page_no = integer_divide(F.col("place") - 1, size) + 1
    # The last row of a full page is also assigned to the next page, as its cursor.
    page_numbers = F.array_distinct(
        F.array(row_page_no, integer_divide("place", size) + 1)
    )
    is_on_page = F.col("page_no") == row_page_no
    row_position = F.when(is_on_page, F.col("place"))
    return (
        numbered.withColumn("page_no", F.explode(page_numbers))
        .groupBy(*PARTITION_KEY, "page_no")
        .agg(
            F.count_if(is_on_page).alias("message_rows"),
            F.min_by("message_id", row_position).alias("newest_id"),
            F.max_by("message_id", row_position).alias("oldest_id"),
            F.max(F.when(~is_on_page, F.col("message_id"))).alias("before_id"),
        )
        .filter(F.col("message_rows") > 0)
    )


def _scope_join_key(bucket: Column) -> Column:
    """Encode a pagination scope as a join key: one bucket, or the whole room if ``bucket`` is null."""
    return F.coalesce(F.concat(F.lit("="), bucket), F.lit("*"))


def _filter_valid_requests(requests: DataFrame, default_size: int) -> DataFrame:
    cursor = F.col("before_id")
    return (
        requests.filter(
            F.col("room_id").isNotNull() & (cursor.isNull() | is_time_uuid(cursor))
        )
        .select(
            "request_id",
            "room_id",
            _scope_join_key(F.col("bucket_id")).alias("scope"),
            F.coalesce(id_ticks(cursor), F.lit(TICKS_LIMIT)).alias("ticks"),
            F.lower(cursor).alias("message_id"),
            F.coalesce("page_size", F.lit(default_size)).alias("page_size"),
        )
        .filter(F.col("page_size") >= 1)
        .distinct()
    )


def _prune_unrequested_scopes(messages: DataFrame, cursors: DataFrame) -> DataFrame:
    """Filter out unrequested scopes if the set of requested scopes is small enough to broadcast."""
    scope_hash = F.xxhash64("room_id", "scope")
    requested_scopes = cursors.select(scope_hash.alias("requested")).distinct()
    if requested_scopes.count() > _MAX_BROADCAST_SCOPES:
        return messages
    return messages.join(
        F.broadcast(requested_scopes), scope_hash == F.col("requested"), "left_semi"
    )


def serve_requests(
    requests: DataFrame, bucketed: DataFrame, default_size: int = PAGE_SIZE
) -> DataFrame:
    """Serve a batch of logged page requests, each with its own room, bucket, cursor and page size.

    Joining on room alone would pair every request for a hot room with all of its messages.
    Instead, cursors and messages are unioned and sorted together. A running count assigns each
    message a row number and each cursor the number of preceding messages, so a page becomes a
    row number range. The range is fetched by joining on the few fixed-size blocks it overlaps.
    """
    cursors = materialize(_filter_valid_requests(requests, default_size))
    scopes = F.array(_scope_join_key(F.col("bucket_id")), _scope_join_key(F.lit(None)))
    scoped_messages = bucketed.select(
        *ROW_KEY, "user_id", "content", F.explode(scopes).alias("scope")
    )
    messages = _prune_unrequested_scopes(scoped_messages, cursors).withColumn(
        "ticks", id_ticks()
    )
    # A cursor has a null bucket_id, so it sorts before messages with the same ID.
    slice_id = integer_divide("ticks", get_slice_ticks(messages))
    order = SlicedOrder(
        ["room_id", "scope"],
        slice_id,
        ["ticks", "message_id", "bucket_id", "request_id"],
    )
    is_message = F.col("request_id").isNull()
    combined = messages.unionByName(cursors, allowMissingColumns=True)
    numbered = materialize(
        order.with_running_sum(combined, "number", is_message.cast("int"))
    )

    blocks = F.sequence(
        integer_divide("oldest", _BLOCK_ROWS), integer_divide("newest", _BLOCK_ROWS)
    )
    requested_blocks = (
        numbered.filter(~is_message & (F.col("number") > 0))
        .select(
            "request_id",
            "room_id",
            "scope",
            F.col("number").alias("newest"),
            F.greatest(F.col("number") - F.col("page_size") + 1, F.lit(1)).alias(
                "oldest"
            ),
        )
        .withColumn("block", F.explode(blocks))
    )
    indexed_messages = numbered.filter(is_message).select(
        *ROW_KEY,
        "user_id",
        "content",
        "scope",
        "number",
        integer_divide("number", _BLOCK_ROWS).alias("block"),
    )
    return (
        salted_join(requested_blocks, indexed_messages, ["room_id", "scope", "block"])
        .filter(F.col("number").between(F.col("oldest"), F.col("newest")))
        .select(
            "request_id",
            (F.col("newest") - F.col("number") + 1).alias("place"),
            *ROW_KEY,
            "user_id",
            "content",
            (F.col("oldest") > 1).alias("has_more"),
        )
    )


def build_full_history(live: DataFrame, archive: DataFrame) -> DataFrame:
    """Union and deduplicate live and archived messages, numbering them per room from oldest to newest.

    Deduplication prefers the live tier, then the latest ``written_at``, then the highest ``bucket_id``.
    """
    combined = live.withColumn("tier", F.lit("live")).union(
        archive.select(*live.columns, F.lit("archive"))
    )
    deduplicated = get_latest_per_key(
        combined, MESSAGE_KEY, [F.col("tier") == "live", "written_at", "bucket_id"]
    )
    return with_row_number_by_id(deduplicated, ["room_id"], "seq")
