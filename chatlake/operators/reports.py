"""Aggregations for report charts and summaries."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlake.functions.numbers import (
    byte_size,
    is_true,
    zero_if_null,
    percentage,
    total,
)
from chatlake.functions.times import month_bucket, month_of
from chatlake.sources.scratch import materialize


def _build_chart_table(counts: DataFrame, pct=None, is_max=None) -> DataFrame:
    return counts.select(
        F.col("value").alias("label"),
        zero_if_null("count").alias("cnt"),
        F.lit(pct).cast("double").alias("pct"),
        F.lit(is_max).cast("boolean").alias("is_max"),
    )


def build_edited_chart(messages: DataFrame) -> DataFrame:
    """Count edited and unedited rows, treating a null flag as unedited."""
    counts = messages.agg(
        F.count("*").alias("all"),
        F.count_if(is_true("is_edited")).alias("edited"),
        F.count_if(~is_true("is_edited")).alias("not_edited"),
    ).unpivot("all", ["edited", "not_edited"], "value", "count")
    return _build_chart_table(counts, pct=percentage("count", "all"))


def union_named_tables(tables: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Union tables with matching schemas, adding the table name as the first column."""
    named_dfs = (
        df.select(F.lit(name).alias(name_column), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.union, named_dfs)


def aggregate_metrics(df: DataFrame, **metrics: Column) -> DataFrame:
    """Compute global aggregates in one pass, returning one (``metric``, ``n``) row for each."""
    aggregated = df.agg(*(agg_expr.alias(name) for name, agg_expr in metrics.items()))
    return aggregated.unpivot([], list(metrics), "metric", "n")


def count_dimension_values(bucketed: DataFrame, hot_room: str) -> DataFrame:
    """Return the ``count`` of each ``value`` in every report ``dimension``, using a single scan."""
    values = bucketed.select(
        "room_id",
        "user_id",
        "device",
        "msg_type",
        F.hour("sent_at").cast("string").alias("hour"),
        F.when(F.col("room_id") == hot_room, F.col("bucket_id")).alias("hot_bucket"),
    )
    return (
        values.unpivot([], values.columns, "dimension", "value")
        .groupBy("dimension", "value")
        .count()
    )


@dataclass(frozen=True)
class Tally:
    """Materialized :func:`count_dimension_values` for the charts and summary. Null counts as a value."""

    counts: DataFrame

    @classmethod
    def of(cls, bucketed: DataFrame, hot_room: str) -> "Tally":
        """Compute and materialize the dimension counts of a bucketed table."""
        return cls(materialize(count_dimension_values(bucketed, hot_room)))

    def _by(self, dimension: str) -> DataFrame:
        return self.counts.filter(F.col("dimension") == dimension).drop("dimension")

    def _top(self, dimension: str, size: int) -> DataFrame:
        return (
            self._by(dimension)
            .orderBy(F.desc("count"), F.asc_nulls_last("value"))
            .limit(size)
        )

    def charts(self) -> dict[str, DataFrame]:
        """Return the chart data for the bucketed table, keyed by chart name."""
        devices = self._by("device")
        is_max = F.rank().over(Window.orderBy(F.desc("count"))) == 1
        hours = self.counts.sparkSession.range(24, numPartitions=1).selectExpr(
            "string(id) AS value"
        )
        return {
            "top_rooms": _build_chart_table(self._top("room_id", 10), is_max=is_max),
            "top_users": _build_chart_table(self._top("user_id", 15)),
            "device": _build_chart_table(
                devices, pct=percentage("count", devices.agg(F.sum("count")).scalar())
            ),
            "msg_type": _build_chart_table(self._by("msg_type")),
            "hour": _build_chart_table(hours.join(self._by("hour"), "value", "left")),
            "hot_room_buckets": _build_chart_table(self._by("hot_bucket").dropna()),
        }

    def summary(self) -> DataFrame:
        """Summarize totals, the largest room, devices, message types, hot room buckets and top users."""
        is_room = F.col("dimension") == "room_id"
        totals = aggregate_metrics(
            self.counts,
            total_rows=total(F.when(is_room, F.col("count"))),
            rooms=F.count_if(is_room),
            hot_room_buckets=F.count(
                F.when(F.col("dimension") == "hot_bucket", F.col("value"))
            ),
        )
        counts = {
            "largest_room": self._top("room_id", 1),
            "device": self._by("device"),
            "msg_type": self._by("msg_type"),
            "top_user": self._top("user_id", 5),
        }
        return totals.select("metric", F.lit("all").alias("item"), "n").union(
            union_named_tables(counts, "metric")
        )


def build_device_type_cube(bucketed: DataFrame) -> DataFrame:
    """Build a cube of row count, distinct users and edit rate over bucket, device and message type.

    Rows are pre-aggregated per user, so the cube expands those aggregates instead of every message.
    """
    dimensions = ("bucket_id", "device", "msg_type")
    per_user = bucketed.groupBy(*dimensions, "user_id").agg(
        F.count("*").alias("rows"), F.count_if(is_true("is_edited")).alias("edits")
    )
    grouped_by = F.concat_ws(
        ",", *(F.when(F.grouping(name) == 0, name) for name in dimensions)
    )
    cube = per_user.cube(*dimensions).agg(
        grouped_by.alias("grouped_by"),
        F.sum("rows").alias("message_rows"),
        F.count_distinct("user_id").alias("users"),
        F.sum("edits").alias("edited_rows"),
    )
    return cube.replace("", "all", "grouped_by").select(
        "grouped_by",
        *dimensions,
        "message_rows",
        "users",
        "edited_rows",
        (F.col("edited_rows") / F.col("message_rows")).alias("edited_share"),
    )


def build_monthly_rollup(archive: DataFrame) -> DataFrame:
    """Roll up volume, rooms and users by month sent, with yearly subtotals and a grand total."""
    monthly_stats = (
        archive.groupBy(month_of("sent_at").alias("month"), "room_id", "user_id")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(is_true("is_edited")).alias("edits"),
            F.sum(byte_size("content")).alias("bytes"),
        )
        .withColumn("month", month_bucket("month"))
    )
    periods = F.array("month", F.substring_index("month", "-", 1), F.lit("all"))
    grand_total = archive.sparkSession.range(1, numPartitions=1).select(
        F.lit("all").alias("period")
    )
    return (
        monthly_stats.withColumn("period", F.explode(periods))
        .unionByName(grand_total, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            total("rows").alias("message_rows"),
            F.count_distinct("room_id").alias("rooms"),
            F.count_distinct("user_id").alias("users"),
            total("edits").alias("edited_rows"),
            total("bytes").alias("content_bytes"),
        )
    )
