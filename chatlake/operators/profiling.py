"""Data profiling and quality checks for the source table before migration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.functions.ids import id_ticks, ticks_to_time
from chatlake.functions.numbers import zero_if_null
from chatlake.functions.text import is_blank
from chatlake.functions.times import micros_between
from chatlake.operators.ordering import with_row_number_by_id
from chatlake.operators.ranking import most_frequent
from chatlake.operators.skew import salted_join
from chatlake.sources.schemas import DEVICES, MESSAGE_TYPES
from chatlake.sources.scratch import materialize


def _build_profile_entry(
    section: str, item, count=None, at_time=None, place=None
) -> Column:
    return F.struct(
        F.lit(section).alias("section"),
        F.lit(item).alias("item"),
        F.lit(count).cast("long").alias("n"),
        F.lit(at_time).cast("timestamp_ntz").alias("at_time"),
        F.lit(place).cast("long").alias("place"),
    )


def profile(messages: DataFrame, num_top_rooms: int = 10) -> DataFrame:
    """Compute the row count, null counts and time range in one pass, then append the top rooms by row count."""
    null_counts = [
        _build_profile_entry("nulls", name, F.count("*") - F.count(name))
        for name in messages.columns
    ]
    entries = F.array(
        _build_profile_entry("total", "rows", F.count("*")),
        *null_counts,
        _build_profile_entry("time_range", "min", at_time=F.min("sent_at")),
        _build_profile_entry("time_range", "max", at_time=F.max("sent_at")),
    )
    table_stats = (
        messages.agg(entries.alias("findings"))
        .select(F.inline("findings"))
        .filter((F.col("section") != "nulls") | (F.col("n") > 0))
    )
    room_entry = _build_profile_entry(
        "top_room", F.col("room_id"), F.col("count"), place=F.col("place")
    )
    top_rooms = most_frequent(messages, "room_id", num_top_rooms).select(
        room_entry.alias("finding")
    )
    return table_stats.unionByName(top_rooms.select("finding.*"))


def find_cross_room_duplicate_ids(messages: DataFrame) -> DataFrame:
    """Return the keys of messages whose id also occurs in another room."""
    keys = messages.select("room_id", "message_id")
    duplicate_ids = materialize(
        keys.groupBy("message_id").count().filter(F.col("count") > 1)
    )
    return salted_join(keys, duplicate_ids, ["message_id"], fact_count="count").select(
        *keys.columns
    )


def run_quality_checks(messages: DataFrame) -> DataFrame:
    """Count the rows and rooms that fail each data quality check. Checks with no failures report zeros."""

    def is_null_or_not_in(column: str, allowed: tuple[str, ...]) -> Column:
        return F.col(column).isNull() | ~F.col(column).isin(*allowed)

    row_checks = {
        "missing_sent_at": F.col("sent_at").isNull(),
        "missing_user": F.col("user_id").isNull(),
        "blank_text": (F.col("msg_type") == "text") & is_blank("content"),
        "unknown_msg_type": is_null_or_not_in("msg_type", MESSAGE_TYPES),
        "unknown_device": is_null_or_not_in("device", DEVICES),
        "sent_after_write": F.col("sent_at") > F.col("written_at"),
    }
    table_check = "id_in_several_rooms"
    failed_checks = F.array(
        *(F.when(condition, name) for name, condition in row_checks.items())
    )
    failures = (
        messages.select("room_id", F.explode(failed_checks).alias("check_name"))
        .filter(F.col("check_name").isNotNull())
        .union(
            find_cross_room_duplicate_ids(messages).select(
                "room_id", F.lit(table_check)
            )
        )
    )
    failure_counts = failures.groupBy("check_name").agg(
        F.count("*").alias("bad_rows"), F.count_distinct("room_id").alias("rooms")
    )
    check_names = F.explode(F.lit([*row_checks, table_check])).alias("check_name")
    checks = messages.sparkSession.range(1).select(check_names)
    total_rows = messages.agg(F.count("*")).scalar()
    return checks.join(failure_counts, "check_name", "left").select(
        "check_name",
        zero_if_null("bad_rows").alias("bad_rows"),
        zero_if_null("rooms").alias("rooms"),
        F.try_divide(zero_if_null("bad_rows"), total_rows).alias("share"),
    )


def decode_ids(messages: DataFrame) -> DataFrame:
    """Decode each id's insert time, with its lag behind ``sent_at`` and its newest-first row number per room."""
    keys = messages.select("room_id", "message_id", "sent_at")
    return (
        with_row_number_by_id(keys, ["room_id"], "place", newest_first=True)
        .withColumn("id_ticks", id_ticks())
        .withColumn("id_time", ticks_to_time("id_ticks"))
        .withColumn("lag_us", micros_between("sent_at", "id_time"))
        .select("room_id", "message_id", "id_ticks", "id_time", "lag_us", "place")
    )
