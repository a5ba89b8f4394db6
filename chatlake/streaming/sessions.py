"""Streaming sessionization in which late messages can extend or merge user sessions.

Spark's ``session_window`` emits a session only after the watermark closes it, then drops late data.
This job instead persists the current sessions and merges each batch into the ones it affects.
Sessions are partitioned by first and last week, so only partitions overlapping the batch's weeks are read.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlake.functions.numbers import is_true
from chatlake.functions.times import window_start_micros, seconds
from chatlake.operators.conversations import (
    SESSION_GAP_SECONDS,
    assign_session_numbers,
    time_span_aggregates,
)
from chatlake.operators.skew import salted_join
from chatlake.sources.schemas import LONG, TEXT, TIME, build_schema
from chatlake.sources.scratch import cached
from chatlake.sources.tables import Layout, Table
from chatlake.streaming.runner import (
    StreamJob,
    deduplicate_writes,
    is_batch_applied,
    get_or_create_output_table,
    week_number,
)

_WEEK_COLUMNS = ("week", "last_week")
_SESSION_KEY = (*_WEEK_COLUMNS, "user_id", "started_at")
_SPAN_COLUMNS = ("user_id", "started_at", "ended_at")
_SPAN_SCHEMA = build_schema(
    week=LONG, last_week=LONG, user_id=TEXT, started_at=TIME, ended_at=TIME
)

SESSIONS = Layout(
    build_schema(_SPAN_SCHEMA, writes=LONG, rooms=LONG), _SESSION_KEY, _WEEK_COLUMNS
)
# One row per session and room, so merged sessions can count distinct rooms without storing a set.
VISITS = Layout(
    build_schema(_SPAN_SCHEMA, room_id=TEXT, writes=LONG),
    (*_SESSION_KEY, "room_id"),
    _WEEK_COLUMNS,
)


def _build_provisional_visits(writes: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate writes into visits, with one provisional session per user and gap-sized tumbling window."""
    windowed_df = writes.withColumn("cell", window_start_micros("sent_at", gap_seconds))
    spans_df = windowed_df.groupBy("user_id", "cell").agg(
        *time_span_aggregates("sent_at")
    )
    visits_df = windowed_df.groupBy("user_id", "cell", "room_id").agg(
        F.count("*").alias("writes")
    )
    return visits_df.join(spans_df, ["user_id", "cell"]).drop("cell")


def _find_affected_visits(
    visits_table: Table, writes: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return stored visits that overlap the time range of their user's new writes, padded by the gap."""
    gap = seconds(gap_seconds)
    sent_at = F.col("sent_at")
    affected_week = F.explode(
        F.sequence(week_number(sent_at - gap), week_number(sent_at + gap))
    )
    weeks = [week for (week,) in writes.select(affected_week).distinct().collect()]

    def overlaps_batch(path: str) -> bool:
        first_week, last_week = map(int, visits_table.partition_of(path))
        return any(first_week <= week <= last_week for week in weeks)

    stored_df = visits_table.read_paths(
        list(filter(overlaps_batch, visits_table.paths))
    )
    bounds_df = writes.groupBy("user_id").agg(
        (F.min("sent_at") - gap).alias("since"), (F.max("sent_at") + gap).alias("until")
    )
    affected_df = salted_join(stored_df, bounds_df, ["user_id"]).filter(
        "ended_at >= since AND started_at <= until"
    )
    return affected_df.select(*stored_df.columns)


def _merge_sessions(visits_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge sessions that fall within the gap of each other and return their re-aggregated visits."""
    session_window = Window.partitionBy("user_id", "session_no")
    merged_spans_df = assign_session_numbers(
        visits_df.select(*_SPAN_COLUMNS).distinct(), ["user_id"], gap_seconds
    ).select(
        *_SPAN_COLUMNS,
        F.min("started_at").over(session_window).alias("start"),
        F.max("ended_at").over(session_window).alias("end"),
    )
    return (
        visits_df.join(merged_spans_df, list(_SPAN_COLUMNS))
        .withColumns({"started_at": F.col("start"), "ended_at": F.col("end")})
        .groupBy(*_SPAN_COLUMNS, "room_id")
        .agg(F.sum("writes").alias("writes"))
        .withColumns(
            {"week": week_number("started_at"), "last_week": week_number("ended_at")}
        )
    )


def user_sessions(
    writes: DataFrame, folder: str, gap_seconds: int = SESSION_GAP_SECONDS
) -> StreamJob:
    """Build a job that sessionizes each user's new messages across rooms, including open sessions."""
    sessions_table = get_or_create_output_table(writes, folder, SESSIONS)
    visits_table = get_or_create_output_table(writes, folder, VISITS, "visits")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Sessions are derived from visits, so they are written first and are safe to rewrite on retry.
        if is_batch_applied(visits_table, batch_id):
            return
        with cached(
            _find_affected_visits(visits_table, batch_df, gap_seconds)
        ) as affected_df:
            combined_df = affected_df.drop(*_WEEK_COLUMNS).unionByName(
                _build_provisional_visits(batch_df, gap_seconds)
            )
            with cached(_merge_sessions(combined_df, gap_seconds)) as merged_df:
                totals_df = merged_df.groupBy(*_WEEK_COLUMNS, *_SPAN_COLUMNS).agg(
                    F.sum("writes").alias("writes"), F.count("*").alias("rooms")
                )
                sessions_table.upsert(totals_df, also_remove=affected_df)
                visits_table.upsert(
                    merged_df, on=_SESSION_KEY, also_remove=affected_df, batch=batch_id
                )

    inserts_df = writes.filter(~is_true("is_edited")).select(
        "write_id", "user_id", "room_id", "sent_at"
    )
    return StreamJob(
        deduplicate_writes(inserts_df.dropna()),
        folder,
        (sessions_table, visits_table),
        process_batch,
    )
