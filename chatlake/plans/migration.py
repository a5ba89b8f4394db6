"""Load, migration, repair and reconciliation queries. Queries that modify a table run on a scratch copy."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.functions.numbers import zero_if_null
from chatlake.jobs import load, migrate
from chatlake.operators import migration, partitions, reconciliation
from chatlake.plans.dataset import RUN_TIME, Dataset, create_scratch_table
from chatlake.sources import layouts
from chatlake.sources.results import save
from chatlake.sources.schemas import MESSAGE_KEY
from chatlake.sources.scratch import new_scratch_path
from chatlake.sources.tables import Table


def validate_message_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and validate every broker record, adding a reject reason to invalid ones."""
    rejected = create_scratch_table(spark, layouts.REJECTED_RECORDS)
    validated_df = load.validate(
        Dataset(spark, data_dir).feed(), new_scratch_path(spark, "valid"), rejected
    )
    return validated_df.drop("received_at", "payload")


def load_message_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid broker records into a room-keyed table and verify the row count."""
    table = create_scratch_table(spark, layouts.ROOM_KEYED)
    load.load(
        Dataset(spark, data_dir).feed(),
        table,
        create_scratch_table(spark, layouts.REJECTED_RECORDS),
    )
    return table.read()


def migrate_messages(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    write_mode: str = "optimized",
) -> DataFrame:
    """Migrate the source into a new table keyed by room and month."""
    target = create_scratch_table(spark, layouts.BUCKETED, write_mode=write_mode)
    quarantine = create_scratch_table(spark, layouts.QUARANTINED_MESSAGES)
    migrate.migrate(Dataset(spark, data_dir).source(), target, quarantine, run_time)
    return target.read()


def unbucketable_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source rows a migration would quarantine, with a bucket inferred from the message ID."""
    return migration.suggest_buckets(Dataset(spark, data_dir).source())


def migrate_into_live_target(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Migrate into a non-empty target and return its rows with their upsert outcomes."""
    data = Dataset(spark, data_dir)
    source_df = data.source()
    existing_df = data.bucketed()
    target = create_scratch_table(spark, layouts.BUCKETED, existing_df)
    migrate.migrate(
        source_df,
        target,
        create_scratch_table(spark, layouts.QUARANTINED_MESSAGES),
        run_time,
    )
    outcomes_df = migration.classify_upsert_outcomes(
        existing_df, migration.with_bucket(source_df)
    )
    return migration.with_outcome(target.read(), outcomes_df)


def migrate_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    stop_at: str = "2026-04",
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Simulate a migration interrupted at ``stop_at``, resume it and return per-bucket totals."""
    source_df = Dataset(spark, data_dir).source()
    output_dir = new_scratch_path(spark, "migration")

    def start_run() -> migrate.ResumableMigration:
        target = Table(spark, f"{output_dir}/messages", layouts.BUCKETED)
        quarantine = Table(
            spark, f"{output_dir}/quarantine", layouts.QUARANTINED_MESSAGES
        )
        return migrate.ResumableMigration(source_df, target, quarantine, run_time)

    # Interrupt the first run at the worst point: a bucket's files are staged but not yet committed.
    interrupted_run = start_run()
    buckets = interrupted_run.pending()
    buckets_before_stop = [bucket for bucket in buckets if bucket < stop_at]
    interrupted_run.copy(buckets_before_stop)
    interrupted_run.target.stage(
        interrupted_run.rows_of(buckets[len(buckets_before_stop) :][:1])
    )

    resumed_run = start_run()
    resumed_run.complete()
    run_by_bucket = F.map_from_arrays(
        F.lit(list(resumed_run.finished)), F.lit(list(resumed_run.finished.values()))
    )
    totals_df = partitions.compute_bucket_totals(resumed_run.target.read())
    finished_in_run = run_by_bucket.cast("map<string,long>")[F.col("bucket_id")].alias(
        "finished_in_run"
    )
    return totals_df.select("bucket_id", finished_in_run, *totals_df.columns[1:])


def migrate_changes_since(
    spark: SparkSession, data_dir: str, mark: datetime = datetime(2026, 10, 1)
) -> DataFrame:
    """Migrate source rows written after the watermark ``mark`` and return the action taken for each."""
    data = Dataset(spark, data_dir)
    target = create_scratch_table(spark, layouts.BUCKETED, data.bucketed())
    migrate.set_watermark(target, mark)
    quarantine = create_scratch_table(spark, layouts.QUARANTINED_MESSAGES)
    changes_df = migrate.catch_up(data.source(), target, quarantine)
    copy_counts_df = target.read().groupBy(*MESSAGE_KEY).count()
    return changes_df.join(copy_counts_df, list(MESSAGE_KEY), "left").select(
        *MESSAGE_KEY,
        "bucket_id",
        "action",
        "copies_before",
        zero_if_null("count").alias("copies_after"),
    )


def upsert_message_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log of inserts and edits into the bucketed table with last-write-wins semantics."""
    data = Dataset(spark, data_dir)
    target = create_scratch_table(spark, layouts.BUCKETED, data.bucketed())
    migrate.merge_write_log(
        data.writes(), target, create_scratch_table(spark, layouts.QUARANTINED_WRITES)
    )
    return target.read()


def repair_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages and move each to its correct month bucket, reporting its previous bucket."""
    target = create_scratch_table(
        spark, layouts.BUCKETED, Dataset(spark, data_dir).bucketed()
    )
    repairs_df = migrate.repair(
        target, create_scratch_table(spark, layouts.REMOVED_ROWS)
    )
    target_df = target.read()
    return target_df.join(repairs_df, list(MESSAGE_KEY), "left").select(
        *target_df.columns,
        F.coalesce("old_bucket_id", "bucket_id").alias("old_bucket_id"),
        F.coalesce("copies", F.lit(1)).alias("copies"),
    )


def reconcile_source_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that differ between source and target so they can be resolved before cutover."""
    data = Dataset(spark, data_dir)
    differences_df = reconciliation.differences(data.source(), data.bucketed())
    return save(differences_df, new_scratch_path(spark, "differences"))


def reconcile_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report migration progress per room and month, showing which partitions must be copied again."""
    data = Dataset(spark, data_dir)
    return reconciliation.compute_partition_progress(data.source(), data.bucketed())
