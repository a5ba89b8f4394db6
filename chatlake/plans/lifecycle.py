"""Archival and TTL expiry queries. Queries that modify a table run on a scratch copy."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.functions.times import archive_cutoff
from chatlake.jobs import lifecycle as jobs
from chatlake.jobs.full_run import run_all
from chatlake.operators import lifecycle, migration, reports
from chatlake.plans.dataset import RUN_TIME, Dataset, create_scratch_table
from chatlake.sources import layouts
from chatlake.sources.layouts import ARCHIVE_AFTER_MONTHS, TTL_SECONDS
from chatlake.sources.schemas import ROW_KEY
from chatlake.sources.scratch import new_scratch_path
from chatlake.sources.tables import Layout, Table


def _copy_to_scratch(rows: DataFrame, layout: Layout) -> Table:
    """Copy rows to a scratch table without a shuffle. Jobs reorganize the files they merge into."""
    table = create_scratch_table(rows.sparkSession, layout)
    table.publish(table.stage(rows, shuffle=False))
    return table


def _copy_live_table(data: Dataset) -> Table:
    return _copy_to_scratch(data.bucketed(), layouts.BUCKETED)


def _copy_archive_table(data: Dataset) -> Table:
    return _copy_to_scratch(
        lifecycle.with_archive_partitions(data.archived()), layouts.ARCHIVE
    )


def archive_cold_messages(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    months_old: int = ARCHIVE_AFTER_MONTHS,
) -> DataFrame:
    """Export messages older than ``months_old`` months to Parquet, partitioned by year and month."""
    bucketed_df = Dataset(spark, data_dir).bucketed()
    return jobs.export_cold(
        bucketed_df, new_scratch_path(spark, "archive"), run_time, months_old
    )


def merge_into_archive(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    months_old: int = ARCHIVE_AFTER_MONTHS,
) -> DataFrame:
    """Merge newly cold messages into the archive, retaining rows no longer in the live table."""
    data = Dataset(spark, data_dir)
    archive = _copy_archive_table(data)
    outcomes_df = jobs.merge_cold(
        data.bucketed(), archive, archive_cutoff(run_time, months_old)
    )
    return migration.with_outcome(archive.read(), outcomes_df)


def move_cold_messages(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    months_old: int = ARCHIVE_AFTER_MONTHS,
) -> DataFrame:
    """Simulate an archive move interrupted before its delete step, rerun it and return both tiers."""
    live = _copy_live_table(Dataset(spark, data_dir))
    cutoff = archive_cutoff(run_time, months_old)
    interrupted_archive = create_scratch_table(spark, layouts.ARCHIVE)
    jobs.merge_cold(live.read(), interrupted_archive, cutoff)

    archive = Table(spark, interrupted_archive.path)
    jobs.move_cold(live, archive, cutoff)
    hot_df = live.read().withColumn("tier", F.lit("hot"))
    return hot_df.unionByName(
        archive.read().withColumn("tier", F.lit("cold")), allowMissingColumns=True
    )


def purge_expired_messages(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    ttl_seconds: int = TTL_SECONDS,
) -> DataFrame:
    """Move expired rows out of the live table and return the remaining rows with their expiry times."""
    live = _copy_live_table(Dataset(spark, data_dir))
    jobs.purge(
        live, create_scratch_table(spark, layouts.REMOVED_ROWS), run_time, ttl_seconds
    )
    return live.read().withColumn("expires_at", lifecycle.expires_at(ttl_seconds))


def expired_messages(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    ttl_seconds: int = TTL_SECONDS,
) -> DataFrame:
    """Preview the rows a purge would remove, with their expiry times."""
    expired_df = (
        Dataset(spark, data_dir)
        .bucketed()
        .filter(lifecycle.is_expired(run_time, ttl_seconds))
    )
    return expired_df.withColumn("expired_at", lifecycle.expires_at(ttl_seconds))


def restore_from_archive(
    spark: SparkSession,
    data_dir: str,
    first_month: str = "2025-10",
    last_month: str = "2025-12",
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Restore a range of archived months without overwriting live rows and return the restored rows."""
    data = Dataset(spark, data_dir)
    live = _copy_live_table(data)
    restored_df = jobs.restore(
        _copy_archive_table(data).read(), live, first_month, last_month, run_time
    )
    return live.read_partitions_of(restored_df).join(
        restored_df.select(*ROW_KEY, "outcome"), list(ROW_KEY)
    )


def nightly_lifecycle_run(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    months_old: int = ARCHIVE_AFTER_MONTHS,
    ttl_seconds: int = TTL_SECONDS,
) -> DataFrame:
    """Run the nightly upsert, archive and purge steps and return a per-bucket reconciliation."""
    data = Dataset(spark, data_dir)
    return jobs.nightly(
        data.writes(),
        live=_copy_live_table(data),
        archive=_copy_archive_table(data),
        expired=create_scratch_table(spark, layouts.REMOVED_ROWS),
        quarantine=create_scratch_table(spark, layouts.QUARANTINED_WRITES),
        run_time=run_time,
        months_old=months_old,
        ttl_seconds=ttl_seconds,
    )


def full_run(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    months_old: int = ARCHIVE_AFTER_MONTHS,
) -> DataFrame:
    """Run profiling, migration, archival, reporting and cleaning end to end and summarize the output."""
    data = Dataset(spark, data_dir)
    return run_all(
        data.source(),
        data.stopwords(),
        new_scratch_path(spark, "run"),
        run_time,
        months_old,
    )


def expiry_forecast(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    ttl_seconds: int = TTL_SECONDS,
    days: int = 31,
) -> DataFrame:
    """Forecast the rows, bytes and whole partitions that TTL expiry will remove each day."""
    return lifecycle.expiry_forecast(
        Dataset(spark, data_dir).bucketed(), run_time, ttl_seconds, days
    )


def archive_backlog_by_run_date(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = RUN_TIME,
    runs: int = 182,
    months_old: int = ARCHIVE_AFTER_MONTHS,
) -> DataFrame:
    """Compute the cutoff and backlog of each upcoming daily archive run, based on the current table."""
    return lifecycle.archive_backlog(
        Dataset(spark, data_dir).bucketed(), first_run, runs, months_old
    )


def expiring_unarchived(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    ttl_seconds: int = TTL_SECONDS,
    months_old: int = ARCHIVE_AFTER_MONTHS,
) -> DataFrame:
    """Find partitions with messages that will expire before they are old enough to be archived."""
    data = Dataset(spark, data_dir)
    return lifecycle.expiring_unarchived(
        data.bucketed(), data.archived(), run_time, ttl_seconds, months_old
    )


def archive_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the archive by month, with yearly subtotals and a grand total."""
    return reports.build_monthly_rollup(
        _copy_archive_table(Dataset(spark, data_dir)).read()
    )
