"""Re-keying of messages by month, and last-write-wins conflict resolution for keyed tables.

All join and grouping keys include ``message_id``, so a hot room or month does not cause skew.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.functions.ids import id_time
from chatlake.functions.numbers import ColumnOrName, to_column, zero_if_null
from chatlake.functions.times import month_bucket, timestamp_literal
from chatlake.operators.ranking import get_latest_per_key
from chatlake.sources.schemas import BUCKETED_MESSAGES, MESSAGE_KEY, ROW_KEY
from chatlake.sources.scratch import materialize


def with_bucket(messages: DataFrame) -> DataFrame:
    """Add the month of ``sent_at`` as ``bucket_id``, dropping messages where it is null."""
    return messages.filter(F.col("sent_at").isNotNull()).withColumn(
        "bucket_id", month_bucket("sent_at")
    )


def get_unbucketable_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that :func:`with_bucket` drops because a key cannot contain a null month."""
    return messages.filter(F.col("sent_at").isNull())


def suggest_buckets(messages: DataFrame) -> DataFrame:
    """Suggest a bucket for each message without ``sent_at``, using the insert time encoded in its id."""
    with_insert_time = get_unbucketable_messages(messages).withColumn(
        "inserted_at", id_time()
    )
    return with_insert_time.withColumn(
        "suggested_bucket_id", month_bucket("inserted_at")
    )


def rekey_by_bucket(source: DataFrame, run_time: datetime) -> DataFrame:
    """Convert source rows to the target schema, setting ``written_at`` to ``run_time``, which resets the TTL.

    Rows without ``sent_at`` get a null bucket and are otherwise unchanged.
    """
    written_at = F.when(F.col("sent_at").isNull(), F.col("written_at")).otherwise(
        timestamp_literal(run_time)
    )
    rekeyed = source.withColumns(
        {"bucket_id": month_bucket("sent_at"), "written_at": written_at}
    )
    return rekeyed.select(*BUCKETED_MESSAGES.names)


def list_buckets(df: DataFrame) -> list[str]:
    """Return the distinct non-null bucket ids, oldest first. Each corresponds to a partition directory."""
    return sorted(
        row.bucket_id for row in df.select("bucket_id").dropna().distinct().collect()
    )


def filter_matching_keys(
    stored: DataFrame, changes: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key appears in ``changes``.

    The stored rows are not shuffled as long as the changes are under Spark's broadcast threshold.
    """
    return stored.join(
        changes.select(*key_columns).distinct(), list(key_columns), "left_semi"
    )


def is_later(timestamp: ColumnOrName, other: ColumnOrName) -> Column:
    """Return whether ``timestamp`` is strictly later than ``other``, treating null as the earliest value."""
    return to_column(timestamp).isNotNull() & (
        to_column(other).isNull() | (to_column(timestamp) > to_column(other))
    )


def newest_versions(versions: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the latest version of each key by ``written_at``, breaking ties by highest ``write_id``."""
    return get_latest_per_key(versions, key_columns, ["written_at", "write_id"])


def filter_effective_writes(stored: DataFrame, writes: DataFrame) -> DataFrame:
    """Return the writes that change the bucketed table, dropping stale and no-op writes.

    On equal write times, a write replaces the stored row unless that row has an equal or higher ``write_id``.
    Only keys and versions are compared, except on equal write times, where full rows are compared.
    """
    key_columns = list(ROW_KEY)
    bucketed = with_bucket(writes)
    stored_write_id = (
        F.col("write_id") if "write_id" in stored.columns else F.lit(None).cast("long")
    )
    stored_version = F.struct("written_at", stored_write_id.alias("write_id")).alias(
        "stored"
    )
    upserts = materialize(
        newest_versions(bucketed, key_columns)
        .join(
            filter_matching_keys(stored, bucketed, key_columns).select(
                *key_columns, stored_version
            ),
            key_columns,
            "left",
        )
        .filter(
            F.isnull("stored") | (F.struct("written_at", "write_id") > F.col("stored"))
        )
    )
    ties = upserts.filter("written_at = stored.written_at").select(
        *BUCKETED_MESSAGES.names
    )
    if not ties.isEmpty():
        unchanged = ties.intersect(
            filter_matching_keys(stored, materialize(ties), key_columns).select(
                *ties.columns
            )
        )
        upserts = upserts.join(
            materialize(unchanged.select(*key_columns)), key_columns, "left_anti"
        )
    return upserts.drop("stored")


def get_latest_writes(
    stored: DataFrame, writes: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the latest write for each key, unless the stored version is at least as recent."""
    stored_versions = filter_matching_keys(stored, writes, key_columns).select(
        *key_columns, "written_at", "write_id"
    )
    candidates = writes.withColumn("_stored", F.lit(False)).unionByName(
        stored_versions.withColumn("_stored", F.lit(True)), allowMissingColumns=True
    )
    latest_versions = get_latest_per_key(
        candidates, key_columns, ["written_at", "write_id", "_stored"]
    )
    return latest_versions.filter(~F.col("_stored")).drop("_stored")


def classify_upsert_outcomes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Label each incoming key as ``replaced`` if it already exists, or ``inserted`` otherwise."""
    existing_keys = existing.select(*ROW_KEY, F.lit("replaced").alias("outcome"))
    return (
        incoming.select(*ROW_KEY)
        .join(existing_keys, list(ROW_KEY), "left")
        .fillna("inserted", "outcome")
    )


def with_outcome(df: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add a job's ``outcome`` to each row, defaulting to ``kept`` for unaffected rows."""
    labelled = df.join(outcomes.select(*ROW_KEY, "outcome"), list(ROW_KEY), "left")
    return labelled.fillna("kept", "outcome")


def filter_changed_since(source: DataFrame, watermark: datetime | None) -> DataFrame:
    """Return rows written after the watermark, plus those with no write time, as they may have changed."""
    if watermark is None:
        return source
    return source.filter(
        F.col("written_at").isNull()
        | (F.col("written_at") > timestamp_literal(watermark))
    )


def plan_changes(changes: DataFrame, target: DataFrame) -> DataFrame:
    """Return each change with its bucket, its target row count (``copies_before``) and the ``action`` to apply."""
    affected = filter_matching_keys(target, changes, MESSAGE_KEY)
    target_stats = affected.groupBy(*MESSAGE_KEY).agg(
        F.count("*").alias("copies"),
        F.max("written_at").alias("last_written_at"),
        F.max("bucket_id").alias("stored_bucket"),
    )
    action = (
        F.when(F.col("sent_at").isNull(), "quarantined")
        .when(F.col("copies").isNull(), "inserted")
        .when(is_later("last_written_at", "written_at"), "skipped")
        .when(
            (F.col("copies") > 1) | (F.col("stored_bucket") != F.col("bucket_id")),
            "moved",
        )
        .otherwise("updated")
    )
    return (
        changes.withColumn("bucket_id", month_bucket("sent_at"))
        .join(target_stats, list(MESSAGE_KEY), "left")
        .select(
            *BUCKETED_MESSAGES.names,
            action.alias("action"),
            zero_if_null("copies").alias("copies_before"),
        )
    )


def plan_repairs(bucketed: DataFrame) -> DataFrame:
    """Return the messages that are duplicated or stored in the wrong bucket.

    ``old_bucket_id`` is the current bucket of the latest version, which is the one to keep, and
    ``new_bucket_id`` is its correct bucket. Only keys and timestamps are shuffled.
    """
    latest_version = F.max(F.struct("written_at", "bucket_id", "sent_at")).alias("kept")
    return (
        bucketed.groupBy(*MESSAGE_KEY)
        .agg(latest_version, F.count("*").alias("copies"))
        .select(
            *MESSAGE_KEY,
            F.col("kept.bucket_id").alias("old_bucket_id"),
            F.coalesce(month_bucket("kept.sent_at"), "kept.bucket_id").alias(
                "new_bucket_id"
            ),
            "copies",
        )
        .filter(
            (F.col("copies") > 1) | (F.col("old_bucket_id") != F.col("new_bucket_id"))
        )
    )
