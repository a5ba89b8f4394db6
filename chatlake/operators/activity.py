"""Dashboard tables of activity by day, room and user.

All window functions run on aggregated data, over either one user's days or months or the calendar
itself, so window size does not depend on message volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlake.functions.numbers import is_true, zero_if_null
from chatlake.functions.times import month_bucket, day_of, month_index, month_of
from chatlake.operators.ranking import leader, most_frequent, with_rank

DAYS_PER_WEEK = 7


def daily(messages: DataFrame) -> DataFrame:
    """Count messages, edits, rooms, active users and new users per sent day, with rolling 7-day metrics.

    Each active day is expanded over up to 7 days, stopping before the user's next active day,
    so rolling distinct users can be computed with a plain count.
    """
    timestamped = messages.filter(F.col("sent_at").isNotNull()).withColumn(
        "sent_day", day_of("sent_at")
    )
    rolling_window = Window.orderBy(F.unix_date("sent_day")).rangeBetween(
        1 - DAYS_PER_WEEK, 0
    )
    volume = (
        timestamped.groupBy("sent_day")
        .agg(
            F.count("*").alias("message_rows"),
            F.count_if(is_true("is_edited")).alias("edited_rows"),
            F.count_distinct("room_id").alias("rooms"),
        )
        .withColumn(
            "mean_rows_7d", F.sum("message_rows").over(rolling_window) / DAYS_PER_WEEK
        )
    )

    user_window = Window.partitionBy("user_id").orderBy("sent_day")
    covered_days = F.least(
        F.datediff(F.lead("sent_day").over(user_window), "sent_day"),
        F.lit(DAYS_PER_WEEK),
    )
    is_active_day = F.col("days_later") == 0
    daily_users = (
        timestamped.filter(F.col("user_id").isNotNull())
        .select("user_id", "sent_day")
        .distinct()
        .withColumns(
            {"covered": covered_days, "is_first": F.row_number().over(user_window) == 1}
        )
        .withColumn("days_later", F.explode(F.sequence(F.lit(0), F.col("covered") - 1)))
        .groupBy(F.date_add("sent_day", "days_later").alias("sent_day"))
        .agg(
            F.count_if(is_active_day).alias("users"),
            F.count_if(is_active_day & F.col("is_first")).alias("new_users"),
            F.count("*").alias("users_7d"),
        )
    )
    user_counts = [
        zero_if_null(name).alias(name) for name in ("users", "new_users", "users_7d")
    ]
    return volume.join(daily_users, "sent_day", "left").select(
        "sent_day", "message_rows", "edited_rows", "rooms", *user_counts, "mean_rows_7d"
    )


def weekly_heatmap(messages: DataFrame, num_users: int = 15) -> DataFrame:
    """Count the most active users' messages in each of the week's 168 hours. Monday is weekday 1."""
    top_users = most_frequent(
        messages.filter(F.col("user_id").isNotNull()), "user_id", num_users
    )
    counts = (
        messages.join(F.broadcast(top_users), "user_id", "left_semi")
        .groupBy(
            "user_id",
            (F.weekday("sent_at") + 1).alias("weekday"),
            F.hour("sent_at").alias("hour_of_day"),
        )
        .agg(F.count("*").alias("cnt"))
    )
    grid = top_users.withColumn(
        "weekday", F.explode(F.expr("sequence(1L, 7L)"))
    ).withColumn("hour_of_day", F.explode(F.expr("sequence(0L, 23L)")))
    join_keys = ["user_id", "weekday", "hour_of_day"]
    return grid.join(counts, join_keys, "left").select(
        *join_keys, "place", zero_if_null("cnt").alias("cnt")
    )


def rooms(bucketed: DataFrame) -> DataFrame:
    """Summarize each room's message volume, user count, lifetime, edits and most active user."""
    lifetime_stats = (
        bucketed.groupBy("room_id", "bucket_id", day_of("sent_at").alias("sent_day"))
        .agg(F.min("sent_at").alias("first"), F.max("sent_at").alias("last"))
        .groupBy("room_id")
        .agg(
            F.count_distinct("bucket_id").alias("bucket_count"),
            F.count_distinct("sent_day").alias("active_days"),
            F.min("first").alias("first_sent_at"),
            F.max("last").alias("last_sent_at"),
        )
    )
    member_stats = (
        bucketed.groupBy("room_id", "user_id")
        .agg(
            F.count("*").alias("rows"), F.count_if(is_true("is_edited")).alias("edits")
        )
        .groupBy("room_id")
        .agg(
            F.sum("rows").alias("message_rows"),
            F.count("user_id").alias("users"),
            F.sum("edits").alias("edited_rows"),
            leader("rows", "user_id").alias("top"),
        )
    )
    return lifetime_stats.join(member_stats, "room_id").select(
        "room_id",
        "message_rows",
        "bucket_count",
        "users",
        "edited_rows",
        "active_days",
        "first_sent_at",
        "last_sent_at",
        F.col("top.user_id").alias("top_user"),
        zero_if_null("top.rows").alias("top_user_rows"),
    )


def _find_streaks(user_messages: DataFrame) -> DataFrame:
    """Return each user's active day count and longest streak.

    Uses gaps and islands: date minus row number is constant across consecutive days.
    """
    row_number = F.row_number().over(Window.partitionBy("user_id").orderBy("sent_day"))
    return (
        user_messages.filter(F.col("sent_at").isNotNull())
        .select("user_id", day_of("sent_at").alias("sent_day"))
        .distinct()
        .withColumn("streak", F.unix_date("sent_day") - row_number)
        .groupBy("user_id", "streak")
        .count()
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("active_days"), F.max("count").alias("longest_streak")
        )
    )


def users(messages: DataFrame) -> DataFrame:
    """Summarize each user's message volume, room count, main device, active days, longest streak and rank."""
    user_messages = messages.filter(F.col("user_id").isNotNull())
    volume = (
        user_messages.groupBy("user_id", "device")
        .agg(F.count("*").alias("rows"), F.max("sent_at").alias("last"))
        .groupBy("user_id")
        .agg(
            F.sum("rows").alias("message_rows"),
            leader("rows", "device")["device"].alias("main_device"),
            F.max("last").alias("last_sent_at"),
        )
    )
    room_counts = user_messages.groupBy("user_id").agg(
        F.count_distinct("room_id").alias("rooms")
    )
    user_stats = (
        volume.join(room_counts, "user_id")
        .join(_find_streaks(user_messages), "user_id", "left")
        .select(
            "user_id",
            "message_rows",
            "rooms",
            "main_device",
            zero_if_null("active_days").alias("active_days"),
            zero_if_null("longest_streak").alias("longest_streak"),
            "last_sent_at",
        )
    )
    return with_rank(user_stats, "message_rows")


def retention_cohorts(messages: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts of users grouped by their first active month."""
    cohort_month = F.min("month").over(Window.partitionBy("user_id"))
    cohort_activity = (
        messages.select("user_id", month_of("sent_at").alias("month"))
        .dropna()
        .distinct()
        .withColumn("cohort", cohort_month)
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_users", F.max("active_users").over(Window.partitionBy("cohort"))
        )
    )
    return cohort_activity.select(
        month_bucket("cohort").alias("cohort"),
        (month_index("month") - month_index("cohort"))
        .cast("long")
        .alias("months_later"),
        "cohort_users",
        "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"),
    )
