"""Streaming metrics for message writes: traffic, bursts, timestamp anomalies and edit delays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.functions.numbers import is_true
from chatlake.functions.text import digest
from chatlake.functions.times import (
    MICROS_PER_SECOND,
    window_start_micros,
    day_of,
    hour_of,
    micros_between,
    month_of,
)
from chatlake.sources.schemas import (
    DAY,
    FLAG,
    LONG,
    MESSAGE_KEY,
    TEXT,
    TIME,
    WRITES,
    build_schema,
)
from chatlake.sources.tables import Layout
from chatlake.streaming.runner import (
    StreamJob,
    deduplicate_writes,
    is_batch_applied,
    get_or_create_output_table,
)

HOUR_SECONDS = 3600
ROOM_WINDOW_KEY = ("room_id", "window_start")

# Counts increase monotonically, so the row with the highest counts is a window's latest version.
ROOM_COUNTS = Layout(
    build_schema(room_id=TEXT, window_start=TIME, inserts=LONG, edits=LONG, users=LONG),
    ROOM_WINDOW_KEY,
    latest_by=("inserts", "edits", "users"),
)
ALERTS = Layout(
    build_schema(room_id=TEXT, window_start=TIME, window_end=TIME, writes=LONG),
    ROOM_WINDOW_KEY,
    latest_by=("writes",),
)
CLOCK_REPORT = Layout(
    build_schema(
        write_day=DAY,
        device=TEXT,
        writes=LONG,
        untimed=LONG,
        ahead=LONG,
        late=LONG,
        past_bucket=LONG,
        max_lag_us=LONG,
    )
)
EDIT_DELAYS = Layout(
    build_schema(
        edit_write_id=LONG,
        original_write_id=LONG,
        room_id=TEXT,
        message_id=TEXT,
        delay_us=LONG,
        content_changed=FLAG,
    ),
    ("edit_write_id", "original_write_id"),
)


def _build_aggregate_upsert_job(
    agg_df: DataFrame, folder: str, layout: Layout
) -> StreamJob:
    """Build a job that upserts each batch's updated groups. Values are running totals, so replays are idempotent."""
    target = get_or_create_output_table(agg_df, folder, layout)
    return StreamJob(
        agg_df,
        folder,
        (target,),
        lambda batch_df, _: target.append_versions(batch_df),
        "update",
    )


def room_counts(writes: DataFrame, folder: str) -> StreamJob:
    """Count inserts, edits and exact distinct users per room and ``sent_at`` hour.

    Writes and (room, hour, user) tuples are deduplicated separately and then counted. This avoids
    keeping a set of users per hour in the aggregation state, which would grow too large for a hot room.
    """
    write_type = F.when(is_true("is_edited"), "edits").otherwise("inserts")
    hourly_df = writes.filter(F.col("sent_at").isNotNull()).withColumn(
        "window_start", hour_of("sent_at")
    )
    events_df = deduplicate_writes(
        hourly_df.select("write_id", *ROOM_WINDOW_KEY, write_type.alias("kind"))
    ).drop("write_id")
    users_df = (
        hourly_df.filter(F.col("user_id").isNotNull())
        .select(*ROOM_WINDOW_KEY, "user_id")
        .dropDuplicates()
    )
    counts_df = (
        events_df.union(users_df.select(*ROOM_WINDOW_KEY, F.lit("users")))
        .groupBy(*ROOM_WINDOW_KEY)
        .agg(
            *(
                F.count_if(F.col("kind") == name).alias(name)
                for name in ("inserts", "edits", "users")
            )
        )
    )
    return _build_aggregate_upsert_job(counts_df, folder, ROOM_COUNTS)


def hot_room_alerts(writes: DataFrame, folder: str, threshold: int = 20) -> StreamJob:
    """Flag rooms with at least ``threshold`` writes in a 10-minute window that slides every 5 minutes."""
    bursts_df = (
        deduplicate_writes(writes.select("write_id", "room_id", "written_at"))
        .groupBy("room_id", F.window("written_at", "10 minutes", "5 minutes"))
        .agg(F.count("*").alias("writes"))
        .filter(F.col("writes") >= threshold)
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
    )
    return _build_aggregate_upsert_job(bursts_df, folder, ALERTS)


def late_writes(
    writes: DataFrame, folder: str, late_seconds: int = HOUR_SECONDS
) -> StreamJob:
    """Count inserts with missing, future or late timestamps per day and device, and append late ones to ``late``."""
    report_table = get_or_create_output_table(writes, folder, CLOCK_REPORT)
    late_table = get_or_create_output_table(
        writes, folder, Layout(WRITES, ("write_id",)), "late"
    )
    lag_micros = micros_between("sent_at", "written_at")
    conditions = {
        "writes": F.lit(True),
        "untimed": F.col("sent_at").isNull(),
        "ahead": lag_micros < 0,
        "late": lag_micros > late_seconds * MICROS_PER_SECOND,
        "past_bucket": month_of("sent_at") < month_of("written_at"),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_applied(late_table, batch_id):
            late_table.append(batch_df.filter(conditions["late"]), batch=batch_id)
        if not is_batch_applied(report_table, batch_id):
            flags = (
                is_true(condition).cast("long") for condition in conditions.values()
            )
            totals_df = (
                report_table.read()
                .union(
                    batch_df.select(day_of("written_at"), "device", *flags, lag_micros)
                )
                .groupBy("write_day", "device")
                .agg(
                    *(F.sum(name).alias(name) for name in conditions),
                    F.max("max_lag_us").alias("max_lag_us"),
                )
            )
            report_table.replace(totals_df, batch=batch_id)

    inserts_df = deduplicate_writes(writes.filter(~is_true("is_edited")))
    return StreamJob(inserts_df, folder, (report_table, late_table), process_batch)


def edit_delays(
    writes: DataFrame, folder: str, within_seconds: int = HOUR_SECONDS
) -> StreamJob:
    """Join edits to originals written up to ``within_seconds`` earlier, regardless of arrival order.

    The join key includes a time bucket, so a frequently edited message is spread across keys and
    compared only with versions close in time. The state store holds a content hash instead of the full text.
    """
    within_micros = within_seconds * MICROS_PER_SECOND

    def build_join_side(alias: str, is_edited: bool) -> DataFrame:
        filtered_df = writes.filter(is_true("is_edited") == is_edited).select(
            "write_id", *MESSAGE_KEY, "written_at", digest("content").alias("digest")
        )
        return deduplicate_writes(filtered_df).select(
            *MESSAGE_KEY,
            window_start_micros("written_at", within_seconds).alias("cell"),
            F.struct("write_id", "written_at", "digest").alias(alias),
        )

    candidate_buckets = F.explode(F.array("cell", F.col("cell") - within_micros))
    joined_df = (
        build_join_side("edit", is_edited=True)
        .withColumn("cell", candidate_buckets)
        .join(build_join_side("original", is_edited=False), [*MESSAGE_KEY, "cell"])
        .select(
            F.col("edit.write_id").alias("edit_write_id"),
            F.col("original.write_id").alias("original_write_id"),
            *MESSAGE_KEY,
            micros_between("original.written_at", "edit.written_at").alias("delay_us"),
            (~F.col("edit.digest").eqNullSafe(F.col("original.digest"))).alias(
                "content_changed"
            ),
        )
        .filter(F.col("delay_us").between(0, within_micros))
    )
    target = get_or_create_output_table(writes, folder, EDIT_DELAYS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_applied(target, batch_id):
            target.append(batch_df, batch=batch_id)

    return StreamJob(joined_df, folder, (target,), process_batch)
