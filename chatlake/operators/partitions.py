"""Partition size and write load metrics for a keyed store, under the old and new partition keys.

Rows are first counted per room and period. Spark partially aggregates these counts before the
shuffle, so a hot room does not cause skew. Window functions then run over the counts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlake.functions.ids import TICKS_PER_SECOND, id_ticks, id_time, ticks_to_time
from chatlake.functions.numbers import byte_size, floor_to_multiple, zero_if_null
from chatlake.functions.times import (
    month_bucket,
    day_of,
    hour_of,
    month_index,
    month_of,
    week_of,
    year_of,
)
from chatlake.operators.ordering import SlicedOrder, get_slice_ticks
from chatlake.operators.ranking import leader, top, with_rank

TIME_GRAINS = {
    "year": year_of,
    "month": month_of,
    "week": week_of,
    "day": day_of,
    "hour": hour_of,
}
TEXT_COLUMNS = ("user_id", "content", "msg_type", "device")


def _count_by_room_month(messages: DataFrame) -> DataFrame:
    return messages.groupBy("room_id", month_of("sent_at").alias("month")).agg(
        F.count("*").alias("message_rows")
    )


def compare_partition_skew(messages: DataFrame) -> DataFrame:
    """Compare partition size statistics when partitioning by room versus by room and month.

    Percentiles are exact. They are computed from a histogram of partition sizes, which has fewer
    than sqrt(2N) entries for N rows.
    """
    by_month = _count_by_room_month(messages)
    by_room = by_month.groupBy("room_id").agg(
        F.sum("message_rows").alias("message_rows")
    )
    sizes = by_room.select(F.lit("room").alias("layout"), "message_rows").union(
        by_month.select(F.lit("room_month"), "message_rows")
    )
    layout_window = Window.partitionBy("layout")
    histogram = (
        sizes.groupBy("layout", "message_rows")
        .count()
        .withColumn("up_to", F.sum("count").over(layout_window.orderBy("message_rows")))
        .withColumn("all", F.sum("count").over(layout_window))
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(
                F.col("up_to") * 100 >= F.col("all") * percent, F.col("message_rows")
            )
        )

    total_rows = F.sum(F.col("message_rows") * F.col("count"))
    metrics = histogram.groupBy("layout").agg(
        F.sum("count").alias("partition_count"),
        F.min("message_rows").alias("min_rows"),
        F.max("message_rows").alias("max_rows"),
        percentile(50).alias("p50_rows"),
        percentile(99).alias("p99_rows"),
        (F.max("message_rows") / (total_rows / F.sum("count"))).alias("max_over_avg"),
        (F.max("message_rows") / total_rows).alias("max_share"),
    )
    layout_names = F.explode(F.lit(["room", "room_month"])).alias("layout")
    comparison = (
        messages.sparkSession.range(1)
        .select(layout_names)
        .join(metrics, "layout", "left")
    )
    return comparison.withColumn("partition_count", zero_if_null("partition_count"))


def find_hot_rooms(messages: DataFrame, hot_percent: int = 1) -> DataFrame:
    """Return rooms with at least ``hot_percent`` of all rows, flagging those whose largest month also qualifies."""
    room_stats = (
        _count_by_room_month(messages)
        .groupBy("room_id")
        .agg(
            F.sum("message_rows").alias("message_rows"),
            F.count("month").alias("bucket_count"),
            leader("message_rows", "month").alias("largest"),
        )
        .withColumn("all_rows", messages.agg(F.count("*")).scalar())
    )

    def is_hot(row_count: Column) -> Column:
        return row_count * 100 >= F.col("all_rows") * hot_percent

    return room_stats.filter(is_hot(F.col("message_rows"))).select(
        "room_id",
        "message_rows",
        (F.col("message_rows") / F.col("all_rows")).alias("share"),
        "bucket_count",
        month_bucket("largest.month").alias("largest_bucket"),
        zero_if_null("largest.rows").alias("largest_bucket_rows"),
        is_hot(zero_if_null("largest.rows")).alias("still_hot"),
    )


def compare_grains(messages: DataFrame, page_size: int = 50) -> DataFrame:
    """Compare time grains by partition size and the number of partitions read for a room's first page.

    Every grain rolls up from hours, so the table is aggregated only once, by room and hour.
    """
    hourly_counts = (
        messages.filter(F.col("sent_at").isNotNull())
        .groupBy("room_id", hour_of("sent_at").alias("hour"))
        .count()
    )
    running_count = F.sum("count").over(
        Window.partitionBy("room_id").orderBy(F.desc("hour"))
    )
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            truncate("hour").cast("timestamp_ntz").alias("period"),
        )
        for grain, truncate in TIME_GRAINS.items()
    ]
    partition_stats = (
        hourly_counts.withColumn(
            "on_first_page", running_count - F.col("count") < page_size
        )
        .select("room_id", "count", "on_first_page", F.inline(F.array(*periods)))
        .groupBy("grain", "room_id", "period")
        .agg(F.sum("count").alias("rows"), F.bool_or("on_first_page").alias("is_read"))
    )
    room_stats = partition_stats.groupBy("grain", "room_id").agg(
        F.count("*").alias("partitions"),
        F.max("rows").alias("max_rows"),
        F.count_if(F.col("rows") == 1).alias("singles"),
        F.count_if("is_read").alias("buckets_read"),
    )
    return room_stats.groupBy("grain").agg(
        F.sum("partitions").alias("partition_count"),
        F.max("max_rows").alias("max_rows"),
        F.sum("singles").alias("single_row_partitions"),
        F.avg("buckets_read").alias("mean_buckets_read"),
        F.max("buckets_read").alias("max_buckets_read"),
    )


def largest(bucketed: DataFrame, size: int = 100) -> DataFrame:
    """Return the top ``size`` partitions by text bytes, with their cumulative share of the table total."""
    row_bytes = sum(byte_size(name) for name in TEXT_COLUMNS)
    partition_stats = bucketed.groupBy("room_id", "bucket_id").agg(
        F.count("*").alias("message_rows"),
        F.sum(row_bytes).alias("text_bytes"),
        F.max(row_bytes).alias("largest_row_bytes"),
    )
    cumulative_bytes = F.sum("text_bytes").over(Window.orderBy("place"))
    return top(
        partition_stats, [F.desc("text_bytes"), "room_id", "bucket_id"], size
    ).select(
        "room_id",
        "bucket_id",
        "place",
        "message_rows",
        "text_bytes",
        "largest_row_bytes",
        F.try_divide(cumulative_bytes, bucketed.agg(F.sum(row_bytes)).scalar()).alias(
            "cumulative_share"
        ),
    )


def find_daily_hottest_partitions(bucketed: DataFrame) -> DataFrame:
    """Return the partition with the most inserts on each day, with its share of that day's inserts."""
    insert_counts = bucketed.groupBy(
        day_of(id_time()).alias("insert_day"), "room_id", "bucket_id"
    ).count()
    daily_stats = insert_counts.groupBy("insert_day").agg(
        F.sum("count").alias("day_rows"),
        F.count("*").alias("active_partitions"),
        leader("count", "room_id", "bucket_id").alias("hottest"),
    )
    return daily_stats.select(
        "insert_day",
        "day_rows",
        "active_partitions",
        "hottest.room_id",
        "hottest.bucket_id",
        F.col("hottest.rows").alias("hottest_rows"),
        (F.col("hottest.rows") / F.col("day_rows")).alias("share"),
    )


def compute_peak_insert_rate(
    messages: DataFrame, window_seconds: int = 60
) -> DataFrame:
    """Compute each room's peak insert count in a sliding window of ``window_seconds`` starting at any insert.

    Uses a sweep line: each insert emits one event on entering the window and one on leaving it. The
    running sum just before an insert leaves is the count for the window that starts at that insert.
    """
    events_expr = f"stack(2, ticks - {window_seconds * TICKS_PER_SECOND - 1}, false, ticks, true) AS (ticks, leaves)"
    inserts = messages.select(
        "room_id", id_ticks().alias("ticks"), F.hash("message_id").alias("tie")
    )
    order = SlicedOrder(
        ["room_id"],
        floor_to_multiple("ticks", get_slice_ticks(messages)),
        ["ticks", "leaves", "tie"],
    )
    room_stats = (
        order.with_running_sum(
            inserts.selectExpr("room_id", "tie", events_expr),
            "inside",
            F.expr("if(leaves, -1, 1)"),
        )
        .filter("leaves")
        .withColumn("in_span", F.col("inside") + 1)
        .groupBy("room_id")
        .agg(
            F.count("*").alias("message_rows"), leader("in_span", "ticks").alias("peak")
        )
    )
    return room_stats.select(
        "room_id",
        "message_rows",
        F.col("peak.rows").alias("peak_rows"),
        ticks_to_time("peak.ticks").alias("peak_start"),
    )


def compute_bucket_growth(messages: DataFrame) -> DataFrame:
    """Compute each room's monthly row count, month-over-month growth, running total and rank in the month."""
    room_window = Window.partitionBy("room_id").orderBy(month_index("month"))
    monthly_counts = _count_by_room_month(
        messages.filter(F.col("sent_at").isNotNull())
    ).withColumns(
        {
            "previous_rows": zero_if_null(
                F.sum("message_rows").over(room_window.rangeBetween(-1, -1))
            ),
            "cumulative_rows": F.sum("message_rows").over(room_window),
        }
    )
    growth = monthly_counts.select(
        "room_id",
        month_bucket("month").alias("bucket_id"),
        "message_rows",
        "previous_rows",
        F.try_divide("message_rows", "previous_rows").alias("growth"),
        "cumulative_rows",
    )
    return with_rank(growth, "message_rows", within=["bucket_id"])


def compute_bucket_totals(bucketed: DataFrame) -> DataFrame:
    """Compute the row count, distinct room count and ``sent_at`` range of each stored bucket."""
    return bucketed.groupBy("bucket_id").agg(
        F.count("*").alias("message_rows"),
        F.count_distinct("room_id").alias("rooms"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
    )
