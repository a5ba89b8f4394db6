"""Data lifecycle jobs: archive cold rows, restore archived rows and purge expired rows.

Rows are always committed to the destination before they are deleted from the source.
"""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.errors import VerificationError
from chatlake.functions.times import archive_cutoff, as_utc
from chatlake.jobs.migrate import merge_write_log
from chatlake.jobs.timing import timed
from chatlake.operators import lifecycle
from chatlake.operators.migration import list_buckets, filter_matching_keys, with_bucket
from chatlake.operators.reports import union_named_tables
from chatlake.sources.layouts import ARCHIVE, ARCHIVE_AFTER_MONTHS
from chatlake.sources.results import save
from chatlake.sources.schemas import ROW_KEY
from chatlake.sources.scratch import materialize
from chatlake.sources.tables import Table

log = logging.getLogger(__name__)

_RECONCILIATION_COLUMNS = [
    "opening_rows",
    "added_rows",
    "moved_rows",
    "purged_rows",
    "closing_rows",
    "archive_rows",
]


def _resolve_ttl(live: Table, ttl_override: int | None) -> int:
    """Return the TTL override if given, otherwise the TTL recorded when the table was created."""
    ttl_seconds = live.layout.ttl_seconds if ttl_override is None else ttl_override
    if ttl_seconds is None:
        raise ValueError(f"{live.path} records no time to live, so one must be given")
    return ttl_seconds


def warn_if_rows_expire_first(
    run_time: datetime, months_old: int, ttl_seconds: int
) -> None:
    """Warn if new messages will expire before they are old enough to be archived."""
    archive_age = as_utc(run_time) - archive_cutoff(run_time, months_old)
    if timedelta(seconds=ttl_seconds) < archive_age:
        log.warning(
            "the time to live of %d s is shorter than the archive age of %d months: "
            "messages can expire without ever being archived",
            ttl_seconds,
            months_old,
        )


def export_cold(
    bucketed: DataFrame,
    path: str,
    run_time: datetime,
    months_old: int = ARCHIVE_AFTER_MONTHS,
) -> DataFrame:
    """Write cold rows as plain Parquet partitioned by year and month, and read them back.

    Overwrites any previous export. Use :func:`merge_cold` to keep previously archived rows.
    """
    cutoff = archive_cutoff(run_time, months_old)
    partition_cols = ARCHIVE.partition_by
    with timed(f"archiving messages sent before {cutoff}"):
        return save(
            lifecycle.cold_rows(bucketed, cutoff).orderBy(*partition_cols, *ROW_KEY),
            path,
            partition_cols,
        )


def merge_cold(bucketed: DataFrame, archive: Table, cutoff: datetime) -> DataFrame:
    """Upsert cold rows into the archive and return the accepted rows with their ``outcome``.

    An older version of a row can be in any month partition, but always has the same bucket. Filtering
    on ``bucket_id`` lets Spark use Parquet statistics to skip the rest of the archive.
    """
    with timed(f"merging messages sent before {cutoff} into {archive.path}"):
        cold_rows = lifecycle.cold_rows(bucketed, cutoff)
        bucket_filter = F.col("bucket_id").isin(list_buckets(cold_rows))
        upserts = materialize(
            lifecycle.get_archive_upserts(
                archive.read().filter(bucket_filter), cold_rows
            )
        )
        archive.upsert(upserts.filter(~F.col("is_stored")), within=bucket_filter)
    return upserts


def verify_archived(bucketed: DataFrame, archive: Table, cutoff: datetime) -> None:
    """Re-read the archive and raise unless it contains every cold row or a newer version of it."""
    cold_rows = lifecycle.cold_rows(bucketed, cutoff)
    archived_rows = archive.read().filter(
        F.col("bucket_id").isin(list_buckets(cold_rows))
    )
    missing_count = lifecycle.find_unarchived_keys(archived_rows, cold_rows).count()
    if missing_count:
        raise VerificationError(f"{missing_count} cold rows are not in {archive.path}")


def move_cold(live: Table, archive: Table, cutoff: datetime) -> list[str]:
    """Archive cold rows, verify the archive, and only then delete them from the live table.

    Returns the live table's superseded files.
    """
    merge_cold(live.read(), archive, cutoff)
    verify_archived(live.read(), archive, cutoff)
    with timed(f"removing cold rows from {live.path}"):
        return live.remove_where(lifecycle.is_cold(cutoff))


def purge(
    live: Table, expired: Table, run_time: datetime, ttl_seconds: int | None = None
) -> list[str]:
    """Move rows past their TTL to ``expired`` and return the live table's superseded files."""
    is_expired = lifecycle.is_expired(run_time, _resolve_ttl(live, ttl_seconds))
    with timed(f"purging {live.path}"):
        expired.receive(live.read().filter(is_expired), leaving=live)
        return live.remove_where(is_expired)


def restore(
    archive: DataFrame,
    live: Table,
    first_month: str,
    last_month: str,
    run_time: datetime,
    ttl_seconds: int | None = None,
) -> DataFrame:
    """Restore a range of archived months without overwriting live rows, and return the restored rows."""
    ttl_seconds = _resolve_ttl(live, ttl_seconds)
    with timed(f"restoring {first_month} through {last_month}"):
        archived_rows = lifecycle.filter_archive_months(
            archive, first_month, last_month
        )
        live_rows = live.read_partitions_of(archived_rows)
        restored_rows = materialize(
            lifecycle.get_restorable_rows(
                archived_rows, live_rows, run_time, ttl_seconds
            )
        )
        live.upsert(restored_rows, on=ROW_KEY)
    return restored_rows


def _count_rows_by_bucket(**named_dfs: DataFrame) -> list[list]:
    """Return ``[bucket_id, name, row_count]`` for each bucket of each named DataFrame."""
    tagged_rows = union_named_tables(
        {name: df.select("bucket_id") for name, df in named_dfs.items()}, "entry"
    )
    return [
        list(row) for row in tagged_rows.groupBy("bucket_id", "entry").count().collect()
    ]


def nightly(
    writes: DataFrame,
    live: Table,
    archive: Table,
    expired: Table,
    quarantine: Table,
    run_time: datetime,
    months_old: int = ARCHIVE_AFTER_MONTHS,
    ttl_seconds: int | None = None,
) -> DataFrame:
    """Apply writes, archive cold rows, purge expired rows and return reconciled row counts per bucket.

    ``run_time`` serves as the run id. A retry with the same id skips writes that were already applied;
    otherwise a stale write could reinsert a row that has since been archived or purged.
    """
    ttl_seconds = _resolve_ttl(live, ttl_seconds)
    warn_if_rows_expire_first(run_time, months_old, ttl_seconds)
    run_id = as_utc(run_time).isoformat()
    if live.notes.get("nightly_run") != run_id:
        write_keys = with_bucket(writes).select(*ROW_KEY)
        existing_keys = filter_matching_keys(
            live.read_partitions_of(write_keys), write_keys, ROW_KEY
        ).select(*ROW_KEY)
        initial_counts = _count_rows_by_bucket(
            opening_rows=live.read(), added_rows=write_keys.subtract(existing_keys)
        )
        merge_write_log(
            writes, live, quarantine, nightly_run=run_id, ledger=initial_counts
        )

    cutoff = archive_cutoff(run_time, months_old)
    is_cold = lifecycle.is_cold(cutoff)
    is_cold_or_expired = is_cold | lifecycle.is_expired(run_time, ttl_seconds)
    rows_to_remove = materialize(live.read().filter(is_cold_or_expired))
    audit_counts = live.notes["ledger"] + _count_rows_by_bucket(
        moved_rows=rows_to_remove.filter(is_cold),
        purged_rows=rows_to_remove.filter(~is_cold),
    )
    merge_cold(rows_to_remove, archive, cutoff)
    verify_archived(rows_to_remove, archive, cutoff)
    with timed(f"removing cold and expired rows from {live.path}"):
        expired.receive(rows_to_remove.filter(~is_cold), leaving=live)
        live.remove_where(is_cold_or_expired, ledger=audit_counts)

    all_counts = audit_counts + _count_rows_by_bucket(
        closing_rows=live.read(), archive_rows=archive.read()
    )
    counts_df = live.spark.createDataFrame(
        all_counts, "bucket_id string, entry string, rows long"
    )
    bucket_counts = (
        counts_df.groupBy("bucket_id")
        .pivot("entry", _RECONCILIATION_COLUMNS)
        .sum("rows")
        .fillna(0)
    )
    mismatches = bucket_counts.filter(
        "opening_rows + added_rows != moved_rows + purged_rows + closing_rows"
    )
    if first_mismatch := mismatches.first():
        raise VerificationError(f"row counts do not balance: {first_mismatch.asDict()}")
    return bucket_counts
