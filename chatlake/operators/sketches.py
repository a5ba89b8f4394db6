"""Low-cost approximate aggregations using mergeable sketches of bounded size."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlake.functions.numbers import byte_size, total
from chatlake.functions.times import day_of

# 2**14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB.
_REGISTER_BITS = 14


def _merge_group_id() -> Column:
    """Return a group ID for two-stage aggregation, so one task does not merge every scan task's sketch."""
    return F.pmod(F.spark_partition_id(), F.lit(256))


def _distinct_sketch(*cols: str) -> Column:
    """Build a HyperLogLog sketch, hashing values first because the sketch ignores empty strings."""
    value_hash = F.when(F.col(cols[0]).isNotNull(), F.xxhash64(*cols))
    return F.hll_sketch_agg(value_hash, _REGISTER_BITS)


def estimate_distinct_counts(bucketed: DataFrame) -> DataFrame:
    """Estimate distinct rooms, users and messages per bucket, plus an overall row with a null bucket."""
    metrics = {
        "rooms": ["room_id"],
        "users": ["user_id"],
        "messages": ["room_id", "message_id"],
    }
    partial_sketches = bucketed.groupBy("bucket_id", _merge_group_id()).agg(
        F.count("*").alias("message_rows"),
        *(_distinct_sketch(*cols).alias(metric) for metric, cols in metrics.items()),
    )
    merge_exprs = [total("message_rows").alias("message_rows")]
    merge_exprs += [F.hll_union_agg(metric).alias(metric) for metric in metrics]
    per_bucket = partial_sketches.groupBy("bucket_id").agg(*merge_exprs)
    overall = per_bucket.agg(F.lit(None), *merge_exprs)
    estimates = {metric: F.hll_sketch_estimate(metric) for metric in metrics}
    return per_bucket.union(overall).withColumns(estimates)


def build_daily_user_sketches(messages: DataFrame) -> DataFrame:
    """Compute the row count and a distinct-user sketch by room and day sent."""
    return (
        messages.dropna(subset=["user_id", "sent_at"])
        .groupBy("room_id", day_of("sent_at").alias("sent_day"))
        .agg(
            F.count("*").alias("message_rows"),
            _distinct_sketch("user_id").alias("user_sketch"),
        )
    )


def estimate_rolling_users(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Estimate distinct users per room over a trailing window, using only the daily sketches."""
    trailing_window = (
        Window.partitionBy("room_id")
        .orderBy(F.unix_date("sent_day"))
        .rangeBetween(1 - days, 0)
    )
    user_count = F.hll_sketch_estimate(
        F.hll_union_agg("user_sketch").over(trailing_window)
    )
    return sketches.select(
        "room_id", "sent_day", "message_rows", user_count.alias(f"users_{days}d")
    )


def compute_size_quantiles(
    messages: DataFrame, per_milles: tuple[int, ...] = (500, 900, 990, 999)
) -> DataFrame:
    """Compute quantiles of content size in bytes for each message type.

    Sizes are small integers, so a histogram is no larger than a quantile sketch and gives exact
    results.
    """
    type_window = Window.partitionBy("msg_type")
    return (
        messages.filter(F.col("content").isNotNull())
        .groupBy("msg_type", byte_size("content").alias("size"))
        .count()
        .withColumn("up_to", F.sum("count").over(type_window.orderBy("size")))
        .withColumn("message_rows", F.sum("count").over(type_window))
        .withColumn("per_mille", F.explode(F.lit(list(per_milles)).cast("array<long>")))
        .filter(F.col("up_to") * 1000 >= F.col("message_rows") * F.col("per_mille"))
        .groupBy("msg_type", "per_mille", "message_rows")
        .agg(F.min("size").alias("size_bytes"))
    )


def find_frequent_keys(messages: DataFrame, hot_share: float = 0.01) -> DataFrame:
    """Find all rooms and users with at least ``hot_share`` of the rows, and none with under half that.

    A frequent-items sketch with k counters has an error of at most 3.5 N / k for any row order.
    k is sized to keep the error under 5% of the share, and the threshold is midway between the bounds.
    """
    threshold = 0.75 * hot_share
    num_candidates = math.ceil(2 / hot_share)
    num_counters = math.ceil(70 / hot_share)
    dimensions = {"room": "room_id", "user": "user_id"}
    partial_sketches = messages.groupBy(_merge_group_id()).agg(
        F.count("*").alias("rows"),
        *(
            F.expr(f"approx_top_k_accumulate({col_name}, {num_counters})").alias(
                dimension
            )
            for dimension, col_name in dimensions.items()
        ),
    )
    top_items = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {num_candidates})"
    )
    return (
        partial_sketches.unpivot("rows", list(dimensions), "dimension", "sketch")
        .groupBy("dimension")
        .agg(top_items.alias("items"), F.sum("rows").alias("total_rows"))
        .select("dimension", F.inline("items"), "total_rows")
        .filter(
            F.col("item").isNotNull()
            & (F.col("count") >= threshold * F.col("total_rows"))
        )
        .withColumnRenamed("count", "estimated_rows")
    )
