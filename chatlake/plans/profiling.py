"""Queries that profile source data quality and hot partitions."""

from pyspark.sql import DataFrame, SparkSession

from chatlake.jobs.reporting import write_profile
from chatlake.operators import conversations, partitions, profiling
from chatlake.plans.dataset import Dataset
from chatlake.sources.scratch import new_scratch_path


def profile_source_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the source table before migration: size, null counts, time range and busiest rooms."""
    return write_profile(
        Dataset(spark, data_dir).source(), new_scratch_path(spark, "profile")
    )


def source_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source rows and rooms that fail each data quality check."""
    return profiling.run_quality_checks(Dataset(spark, data_dir).source())


def resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match client retries to their originals. Retries have new IDs, so deduplication by key misses them."""
    return conversations.find_resends(Dataset(spark, data_dir).source())


def message_id_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the insert time from each message ID and rank messages per room, newest first."""
    return profiling.decode_ids(Dataset(spark, data_dir).source())


def partition_skew_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare partition sizes when partitioning by room versus by room and month."""
    return partitions.compare_partition_skew(Dataset(spark, data_dir).source())


def hot_room_verdicts(
    spark: SparkSession, data_dir: str, hot_percent: int = 1
) -> DataFrame:
    """Find hot rooms and report whether monthly bucketing resolves the skew for each."""
    return partitions.find_hot_rooms(Dataset(spark, data_dir).source(), hot_percent)


def bucket_grain_comparison(
    spark: SparkSession, data_dir: str, page_size: int = 50
) -> DataFrame:
    """Compare bucket granularities from year to hour by partition size and buckets read per first page."""
    return partitions.compare_grains(Dataset(spark, data_dir).source(), page_size)


def largest_partitions(
    spark: SparkSession, data_dir: str, size: int = 100
) -> DataFrame:
    """Return the largest target partitions by text size, with their share of the table."""
    return partitions.largest(Dataset(spark, data_dir).bucketed(), size)


def daily_hottest_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the partition with the most inserts each day, since bucketing does not spread current writes."""
    return partitions.find_daily_hottest_partitions(Dataset(spark, data_dir).bucketed())


def room_peak_insert_rate(
    spark: SparkSession, data_dir: str, span_seconds: int = 60
) -> DataFrame:
    """Compute each room's peak inserts per ``span_seconds`` window to size the store for bursts."""
    return partitions.compute_peak_insert_rate(
        Dataset(spark, data_dir).source(), span_seconds
    )


def room_bucket_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each room's monthly volume with its cumulative partition size when keyed by room only."""
    return partitions.compute_bucket_growth(Dataset(spark, data_dir).source())
