"""Derive sessions, replies and client retries from the time gaps between messages.

Messages in a time bin as wide as the gap threshold always belong to the same session. Sessionization
therefore pre-aggregates by bin (the ``cell`` column) and sorts only the bins, regardless of room volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlake.functions.ids import id_ticks
from chatlake.functions.numbers import floor_to_multiple
from chatlake.functions.text import digest
from chatlake.functions.times import (
    MICROS_PER_SECOND,
    window_start_micros,
    micros_between,
    seconds,
    to_micros,
)
from chatlake.operators.ordering import (
    SlicedOrder,
    compute_exact_percentiles,
    get_slice_seconds,
)
from chatlake.operators.skew import salted_join
from chatlake.sources.scratch import checkpoint, materialize

SESSION_GAP_SECONDS = 30 * 60
RETRY_GAP_SECONDS = 10


def time_span_aggregates(time_col: str) -> list[Column]:
    """Return the min and max aggregates of ``time_col`` as ``started_at`` and ``ended_at``."""
    return [F.min(time_col).alias("started_at"), F.max(time_col).alias("ended_at")]


def assign_session_numbers(
    spans: DataFrame, group_keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Add ``session_no``, shared by spans that overlap or are at most ``gap_seconds`` apart."""
    window = Window.partitionBy(*group_keys).orderBy("started_at")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = prev_max_end.isNull() | (
        F.col("started_at") > prev_max_end + seconds(gap_seconds)
    )
    flagged = spans.withColumn("_opens", is_new_session)
    return flagged.withColumn("session_no", F.count_if("_opens").over(window)).drop(
        "_opens"
    )


def room_sessions(
    messages: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize each room's messages, splitting on inactivity longer than ``gap_seconds``."""
    timestamped = messages.filter(F.col("sent_at").isNotNull()).select(
        "room_id",
        "user_id",
        "sent_at",
        window_start_micros("sent_at", gap_seconds).alias("cell"),
    )
    bins = timestamped.groupBy("room_id", "cell").agg(
        *time_span_aggregates("sent_at"), F.count("*").alias("count")
    )
    sessions = materialize(
        assign_session_numbers(bins, ["room_id"], gap_seconds).drop(
            "started_at", "ended_at"
        )
    )
    return (
        salted_join(timestamped, sessions, ["room_id", "cell"], fact_count="count")
        .groupBy("room_id", "session_no")
        .agg(
            *time_span_aggregates("sent_at"),
            F.count("*").alias("message_rows"),
            F.count_distinct("user_id").alias("users"),
        )
    )


def replies(bucketed: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Find messages that directly follow another user's message within ``gap_seconds``.

    Returns ``room_id``, ``user_id``, ``replied_to`` and ``wait_us``.
    """
    messages = bucketed.dropna(subset=["sent_at", "user_id"]).select(
        "room_id",
        "user_id",
        to_micros("sent_at").alias("sent_us"),
        id_ticks().alias("ticks"),
        "message_id",
        "bucket_id",
    )
    slice_start = floor_to_multiple(
        "sent_us", get_slice_seconds(messages) * MICROS_PER_SECOND
    )
    order = SlicedOrder(
        ["room_id"], slice_start, ["sent_us", "ticks", "message_id", "bucket_id"]
    )
    return (
        order.neighbours(messages, ["user_id", "sent_us"])
        .select(
            "room_id",
            "current.user_id",
            F.col("previous.user_id").alias("replied_to"),
            (F.col("current.sent_us") - F.col("previous.sent_us")).alias("wait_us"),
        )
        .filter(F.col("user_id") != F.col("replied_to"))
        .filter(F.col("wait_us") <= gap_seconds * MICROS_PER_SECOND)
    )


def reply_times(
    bucketed: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return each room's reply count and mean, median and 90th percentile reply time in seconds."""
    wait_counts = checkpoint(
        replies(bucketed, gap_seconds).groupBy("room_id", "wait_us").count()
    )
    wait_seconds = F.col("wait_us") / MICROS_PER_SECOND
    means = wait_counts.groupBy("room_id").agg(
        F.sum("count").alias("replies"),
        (F.sum(wait_seconds * F.col("count")) / F.sum("count")).alias("mean_wait"),
    )
    percents = {"p50_wait": 50, "p90_wait": 90}
    percentiles = compute_exact_percentiles(
        wait_counts, ["room_id"], "wait_us", percents, MICROS_PER_SECOND
    )
    percentile_seconds = {name: F.col(name) / MICROS_PER_SECOND for name in percents}
    return means.join(percentiles.withColumns(percentile_seconds), "room_id")


def find_resends(
    messages: DataFrame, gap_seconds: int = RETRY_GAP_SECONDS
) -> DataFrame:
    """Find messages resent by the same user within ``gap_seconds``, with each retry chain's original ID."""
    group_keys = ["digest", "room_id", "user_id"]
    join_keys = [*group_keys, "cell"]
    candidates = (
        messages.dropna(subset=["user_id", "content", "sent_at"])
        .withColumns(
            {
                "digest": digest("content"),
                "cell": window_start_micros("sent_at", gap_seconds),
            }
        )
        .select(*join_keys, "message_id", "sent_at")
    )
    bins = candidates.groupBy(*join_keys).agg(
        *time_span_aggregates("sent_at"), F.count("*").alias("count")
    )
    chain_window = Window.partitionBy(*group_keys, "session_no")
    chain_bins = materialize(
        assign_session_numbers(bins, group_keys, gap_seconds)
        .withColumn("chain_start", F.min("started_at").over(chain_window))
        .withColumn("chain_rows", F.sum("count").over(chain_window))
        .filter(F.col("chain_rows") > 1)
        .select(*join_keys, "count", "chain_start")
    )
    chain_keys = [*group_keys, "chain_start"]
    joined = salted_join(candidates, chain_bins, join_keys, fact_count="count")
    chain_messages = materialize(joined.select(*chain_keys, "message_id", "sent_at"))
    originals = materialize(
        chain_messages.filter(F.col("sent_at") == F.col("chain_start"))
        .groupBy(*chain_keys)
        .agg(
            F.min_by("message_id", F.struct(id_ticks(), "message_id")).alias(
                "original_id"
            )
        )
    )
    return (
        salted_join(chain_messages, originals, chain_keys)
        .filter(F.col("message_id") != F.col("original_id"))
        .withColumn("delay_us", micros_between("chain_start", "sent_at"))
        .select("room_id", "message_id", "user_id", "original_id", "delay_us")
    )
