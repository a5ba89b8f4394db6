"""Exact and approximate queries for charts and dashboards."""

from pyspark.sql import DataFrame, SparkSession

from chatlake.jobs.reporting import write_charts
from chatlake.operators import activity, conversations, graph, reports, sketches
from chatlake.plans.dataset import Dataset
from chatlake.sources.results import save
from chatlake.sources.schemas import HOT_ROOM
from chatlake.sources.scratch import new_scratch_path


def chart_report_tables(
    spark: SparkSession, data_dir: str, hot_room: str = HOT_ROOM
) -> DataFrame:
    """Write the chart tables for rooms, users, devices, types, hours, buckets and edits."""
    data = Dataset(spark, data_dir)
    return write_charts(
        reports.Tally.of(data.bucketed(), hot_room),
        data.source,
        new_scratch_path(spark, "charts"),
    )


def dataset_summary(
    spark: SparkSession, data_dir: str, hot_room: str = HOT_ROOM
) -> DataFrame:
    """Summarize the migrated table: totals, largest room, devices, types and top users."""
    summary_df = reports.Tally.of(
        Dataset(spark, data_dir).bucketed(), hot_room
    ).summary()
    return save(summary_df, new_scratch_path(spark, "summary"))


def device_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate messages, users and edit rate by bucket, device and type, with all subtotals."""
    return reports.build_device_type_cube(Dataset(spark, data_dir).bucketed())


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, rooms, active users and new users per day, with rolling seven-day metrics."""
    return activity.daily(Dataset(spark, data_dir).bucketed())


def user_activity_heatmap(
    spark: SparkSession, data_dir: str, users: int = 15
) -> DataFrame:
    """Build a weekday-by-hour activity heatmap for the most active users."""
    return activity.weekly_heatmap(Dataset(spark, data_dir).bucketed(), users)


def room_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard metrics per room: size, members, lifetime, edits and most active user."""
    return activity.rooms(Dataset(spark, data_dir).bucketed())


def user_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard metrics per user: volume, rooms, primary device, active days and streak."""
    return activity.users(Dataset(spark, data_dir).bucketed())


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cohort retention across live and archived messages."""
    data = Dataset(spark, data_dir)
    return activity.retention_cohorts(data.bucketed().unionByName(data.archived()))


def chat_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each room's messages, splitting on inactivity gaps of more than 30 minutes."""
    return conversations.room_sessions(Dataset(spark, data_dir).bucketed())


def reply_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the time from a message to another user's reply, per room."""
    return conversations.reply_times(Dataset(spark, data_dir).bucketed())


def user_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign users to communities, defined as connected components of the mutual-reply graph."""
    return graph.find_communities(Dataset(spark, data_dir).bucketed())


def user_influence(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Score users by replies received, weighting each reply by its sender's influence."""
    return graph.influence(Dataset(spark, data_dir).bucketed(), iterations)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct rooms, users and messages per bucket and overall in a single pass."""
    return sketches.estimate_distinct_counts(Dataset(spark, data_dir).bucketed())


def approx_rolling_active_users(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Estimate active users per room over a rolling window from compact, persisted daily sketches."""
    daily_sketches_df = sketches.build_daily_user_sketches(
        Dataset(spark, data_dir).bucketed()
    )
    return sketches.estimate_rolling_users(
        save(daily_sketches_df, new_scratch_path(spark, "sketches")), days
    )


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate message size percentiles per type in a single pass, for tuning write batch sizes."""
    return sketches.compute_size_quantiles(Dataset(spark, data_dir).bucketed())


def approx_hot_keys(
    spark: SparkSession, data_dir: str, hot_share: float = 0.01
) -> DataFrame:
    """Detect hot rooms and users in the source without counting every key."""
    return sketches.find_frequent_keys(Dataset(spark, data_dir).source(), hot_share)
