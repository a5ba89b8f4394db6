"""Jobs that migrate the room-keyed source to the bucketed table, then sync and repair it."""

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.functions.times import as_utc, to_micros
from chatlake.jobs.timing import timed
from chatlake.operators import migration
from chatlake.sources.connectors import append_to_store
from chatlake.sources.schemas import MESSAGE_KEY, ROW_KEY
from chatlake.sources.scratch import materialize
from chatlake.sources.tables import Table

log = logging.getLogger(__name__)


def quarantine_missing_timestamps(df: DataFrame, quarantine: Table) -> None:
    """Quarantine rows that have no ``sent_at`` to bucket by, skipping those already quarantined."""
    with timed("quarantining rows without sent_at"):
        quarantine.append_missing(migration.get_unbucketable_messages(df))


def migrate(
    source: DataFrame, target: Table, quarantine: Table, run_time: datetime
) -> None:
    """Upsert the source into the target, bucketed by month.

    Rows without a bucket are staged in a separate partition that is quarantined instead of
    published, which avoids an extra scan of the source to find them.
    """
    with timed(f"writing {target.path} in {target.write_mode} mode"):
        staged_paths = target.stage(migration.rekey_by_bucket(source, run_time))
    unbucketed_paths = [
        path for path in staged_paths if target.partition_of(path) == ("",)
    ]
    quarantine_missing_timestamps(target.read_paths(unbucketed_paths), quarantine)
    with timed(f"publishing {target.path}"):
        target.upsert_staged(
            [path for path in staged_paths if path not in unbucketed_paths]
        )


def to_keyed_store_rows(source: DataFrame, time_column: str) -> DataFrame:
    """Convert source rows for a keyed store, which stores instants and tracks write times itself."""
    bucketed_df = migration.with_bucket(source).withColumn(
        "sent_at", F.timestamp_micros(to_micros("sent_at"))
    )
    return bucketed_df.drop("written_at").withColumnRenamed("sent_at", time_column)


def migrate_to_store(
    source: DataFrame,
    quarantine: Table,
    format: str,
    options: Mapping[str, str],
    write_mode: str = "optimized",
    time_column: str = "sent_at",
) -> None:
    """Like :func:`migrate`, but write to a keyed store, which upserts rows by key."""
    quarantine_missing_timestamps(source, quarantine)
    with timed(f"writing to {format} in {write_mode} mode"):
        append_to_store(
            to_keyed_store_rows(source, time_column), format, options, write_mode
        )


class ResumableMigration:
    """A migration run that copies buckets in batches and can be interrupted at any point.

    Buckets are marked finished in the same table version that publishes their rows, so files from
    an interrupted batch are never read and the batch is rerun on resume.
    """

    def __init__(
        self, source: DataFrame, target: Table, quarantine: Table, run_time: datetime
    ):
        self.target = target
        self.run = target.notes.get("runs", 0) + 1
        self._rows = migration.rekey_by_bucket(source, run_time)
        if self.run == 1:
            quarantine_missing_timestamps(source, quarantine)
        target.publish(runs=self.run)

    @property
    def finished(self) -> dict[str, int]:
        """Mapping of each finished bucket to the number of the run that finished it."""
        return self.target.notes.get("finished_buckets", {})

    def pending(self) -> list[str]:
        """Return the unfinished source buckets, oldest first."""
        return [
            bucket
            for bucket in migration.list_buckets(self._rows)
            if bucket not in self.finished
        ]

    def rows_of(self, buckets: Sequence[str]) -> DataFrame:
        """Return the rows in the given buckets. The time range filter enables data skipping in the scan."""
        months = F.lit(list(buckets)).cast("array<date>")
        start = F.array_min(months)
        end = F.add_months(F.array_max(months), 1)
        return self._rows.filter(
            F.col("sent_at").between(
                start.cast("timestamp_ntz"), end.cast("timestamp_ntz")
            )
            & F.col("bucket_id").isin(*buckets)
        )

    def copy(self, buckets: Sequence[str]) -> None:
        """Upsert the given buckets and mark them as finished."""
        finished = self.finished | dict.fromkeys(buckets, self.run)
        with timed(f"copying buckets {', '.join(buckets)}"):
            self.target.upsert(self.rows_of(buckets), finished_buckets=finished)

    def complete(self, buckets_per_step: int = 12) -> None:
        """Copy all pending buckets. Smaller steps lose less work if interrupted, but each scans the source."""
        pending = self.pending()
        for start in range(0, len(pending), buckets_per_step):
            self.copy(pending[start : start + buckets_per_step])


def set_watermark(target: Table, watermark: datetime) -> None:
    """Record that the target contains all source writes up to ``watermark``."""
    target.publish(mark=as_utc(watermark).isoformat())


def catch_up(source: DataFrame, target: Table, quarantine: Table) -> DataFrame:
    """Apply source rows written since the target's watermark and return them with their ``action``.

    A message whose month changed is removed from its old bucket. The watermark is committed in the
    same version as the rows, so a failed run restarts from the previous watermark.
    """
    watermark = target.notes.get("mark")
    log.info("catching up with writes after %s", watermark or "the beginning")
    changes_df = migration.filter_changed_since(
        source, watermark and datetime.fromisoformat(watermark)
    )
    plan_df = materialize(
        migration.plan_changes(materialize(changes_df), target.read())
    )
    quarantine_missing_timestamps(plan_df, quarantine)
    max_written_at = plan_df.agg(F.max("written_at").cast("string")).first()[0]
    upserts_df = plan_df.filter(F.col("action").isin("inserted", "moved", "updated"))
    with timed(f"applying changes to {target.path}"):
        target.upsert(upserts_df, on=MESSAGE_KEY, mark=max_written_at or watermark)
    return plan_df


def merge_write_log(
    writes_df: DataFrame, target: Table, quarantine: Table, **metadata
) -> None:
    """Merge a log of inserts and edits (last write wins). Only files with superseded rows are rewritten."""
    quarantine_missing_timestamps(writes_df, quarantine)
    with timed(f"applying writes to {target.path}"):
        existing_df = target.read_partitions_of(migration.with_bucket(writes_df))
        target.merge(
            migration.filter_effective_writes(existing_df, writes_df),
            on=ROW_KEY,
            **metadata,
        )


def repair(target: Table, archive: Table) -> DataFrame:
    """Deduplicate messages, move each to the month it was sent, and return the applied repairs.

    Duplicates are written to ``archive`` before they are removed from the target.
    """
    repairs_df = materialize(migration.plan_repairs(target.read()))
    affected_df = target.read().join(repairs_df, list(MESSAGE_KEY))
    is_retained = F.col("bucket_id") == F.col("old_bucket_id")
    with timed(f"repairing {target.path}"):
        archive.receive(affected_df.filter(~is_retained), leaving=target)
        retained_df = affected_df.filter(is_retained).withColumn(
            "bucket_id", F.col("new_bucket_id")
        )
        target.upsert(retained_df, on=MESSAGE_KEY)
    return repairs_df
