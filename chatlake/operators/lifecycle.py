"""Archival and TTL expiry of rows, with forecasts of their effect on the table.

Archival eligibility (cold data) is based on ``sent_at``, whereas expiry is based on ``written_at``.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlake.functions.numbers import byte_size, zero_if_null, total
from chatlake.functions.times import (
    archive_cutoff,
    as_utc,
    day_of,
    timestamp_literal,
    subtract_months,
    seconds,
)
from chatlake.operators.migration import is_later
from chatlake.sources.schemas import (
    BUCKETED_MESSAGES,
    MESSAGE_KEY,
    PARTITION_KEY,
    ROW_KEY,
)


def is_cold(cutoff: datetime) -> Column:
    """Return whether the message was sent before the cutoff. The stored bucket may be wrong and is ignored."""
    return F.col("sent_at").isNotNull() & (F.col("sent_at") < timestamp_literal(cutoff))


def expires_at(ttl_seconds: int) -> Column:
    """Return the row's expiry time, or null (never expires) if ``written_at`` is null."""
    return F.col("written_at") + seconds(ttl_seconds)


def is_expired(run_time: datetime, ttl_seconds: int) -> Column:
    """Return whether the row's TTL has elapsed as of ``run_time``."""
    expiry_cutoff = timestamp_literal(run_time - timedelta(seconds=ttl_seconds))
    return F.col("written_at").isNotNull() & (F.col("written_at") <= expiry_cutoff)


def with_archive_partitions(df: DataFrame) -> DataFrame:
    """Add the archive's ``year`` and ``month`` partition columns."""
    return df.withColumns({"year": F.year("sent_at"), "month": F.month("sent_at")})


def cold_rows(bucketed: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the rows eligible for archival, with the archive's partition columns."""
    return with_archive_partitions(bucketed.filter(is_cold(cutoff)))


def get_archive_upserts(archive: DataFrame, cold: DataFrame) -> DataFrame:
    """Return the cold rows to upsert, excluding those with a newer version in the archive.

    ``outcome`` is ``added`` or ``replaced``; ``is_stored`` is true if an identical row is already archived.
    """
    values = F.struct(
        *(name for name in BUCKETED_MESSAGES.names if name not in ROW_KEY)
    )
    stored = F.col("stored")
    return (
        cold.join(
            archive.select(*ROW_KEY, values.alias("stored")), list(ROW_KEY), "left"
        )
        .filter(~is_later("stored.written_at", "written_at"))
        .withColumn("outcome", F.when(stored.isNull(), "added").otherwise("replaced"))
        .withColumn("is_stored", stored.eqNullSafe(values))
        .drop("stored")
    )


def find_unarchived_keys(archive: DataFrame, cold: DataFrame) -> DataFrame:
    """Return the keys of cold rows that have neither an identical row nor a newer version in the archive.

    Only keys, write times and a 64-bit checksum of each row are shuffled.
    """
    value_columns = [name for name in BUCKETED_MESSAGES.names if name not in ROW_KEY]
    # xxhash64 skips nulls, so include a null flag for each column.
    checksum = F.xxhash64(*value_columns, *map(F.isnull, value_columns))
    stored = archive.select(
        *ROW_KEY,
        F.col("written_at").alias("stored_at"),
        checksum.alias("stored_checksum")
    )
    return (
        cold.select(*ROW_KEY, "written_at", checksum.alias("checksum"))
        .join(stored, list(ROW_KEY), "left")
        .filter(
            ~is_later("stored_at", "written_at")
            & ~F.col("checksum").eqNullSafe(F.col("stored_checksum"))
        )
        .select(*ROW_KEY)
    )


def filter_archive_months(
    archive: DataFrame, first_month: str, last_month: str
) -> DataFrame:
    """Filter the archive to an inclusive ``yyyy-MM`` range, pruning all other partitions."""
    first, last = (
        datetime.strptime(month, "%Y-%m") for month in (first_month, last_month)
    )
    month_index = F.col("year") * 12 + F.col("month")
    return archive.filter(
        month_index.between(first.year * 12 + first.month, last.year * 12 + last.month)
    )


def get_restorable_rows(
    archived: DataFrame, live: DataFrame, run_time: datetime, ttl_seconds: int
) -> DataFrame:
    """Return the archived rows to restore, with ``written_at`` reset to ``run_time``.

    ``outcome`` is ``inserted`` if the key is missing from the live table, or ``revived`` if its row has expired.
    """
    existing_keys = live.select(
        *ROW_KEY, is_expired(run_time, ttl_seconds).alias("expired")
    )
    outcome = F.when(F.col("expired").isNull(), "inserted").when(
        F.col("expired"), "revived"
    )
    return (
        archived.withColumn("written_at", timestamp_literal(run_time))
        .join(existing_keys, list(ROW_KEY), "left")
        .select(*BUCKETED_MESSAGES.names, outcome.alias("outcome"))
        .filter(F.col("outcome").isNotNull())
    )


def expiry_forecast(
    bucketed: DataFrame, run_time: datetime, ttl_seconds: int, num_days: int
) -> DataFrame:
    """Forecast the rows, bytes and whole partitions that expire each day, and the rows remaining."""
    today = day_of(timestamp_literal(run_time))
    # Rows that expire beyond the forecast horizon, or never, are grouped into one overflow day.
    day_offset = F.least(
        F.datediff(day_of(expires_at(ttl_seconds)), today), F.lit(num_days)
    )
    last_day = F.max("day").over(Window.partitionBy(*PARTITION_KEY))
    daily_partition_totals = (
        bucketed.filter(~is_expired(run_time, ttl_seconds))
        .groupBy(*PARTITION_KEY, day_offset.alias("day"))
        .agg(F.count("*").alias("rows"), F.sum(byte_size("content")).alias("bytes"))
        .withColumn("is_last", F.col("day") == last_day)
    )
    calendar = bucketed.sparkSession.range(num_days, numPartitions=1).toDF("day")
    later_days_window = Window.orderBy(F.desc("day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        daily_partition_totals.unionByName(calendar, allowMissingColumns=True)
        .groupBy("day")
        .agg(
            total("rows").alias("expiring_rows"),
            total("bytes").alias("content_bytes"),
            F.count_if("is_last").alias("emptied_partitions"),
        )
        .withColumn(
            "rows_left", zero_if_null(F.sum("expiring_rows").over(later_days_window))
        )
        .filter(F.col("day") < num_days)
        .withColumn("day", F.date_add(today, F.col("day").cast("int")))
        .withColumnRenamed("day", "expiry_day")
    )


def archive_backlog(
    bucketed: DataFrame, first_run: datetime, num_runs: int, months_old: int
) -> DataFrame:
    """Forecast the cutoff of each daily archive run and how much of the current table it would archive.

    All cutoffs share the same time of day, so each row is counted once, on the first cutoff date
    that makes it eligible. A running total over those dates then gives the backlog for every run.
    """
    first_run = as_utc(first_run)
    cutoffs = [
        archive_cutoff(first_run + timedelta(days=offset), months_old)
        for offset in range(num_runs)
    ]
    time_of_day = timestamp_literal(first_run) - day_of(
        timestamp_literal(first_run)
    ).cast("timestamp_ntz")
    first_cold_day = F.date_add(day_of(F.col("sent_at") - time_of_day), 1)
    daily_room_totals = (
        bucketed.filter(is_cold(max(cutoffs)))
        .groupBy(
            "room_id",
            F.greatest(first_cold_day, day_of(timestamp_literal(min(cutoffs)))).alias(
                "day"
            ),
        )
        .agg(F.count("*").alias("rows"), F.sum(byte_size("content")).alias("bytes"))
        .withColumn(
            "is_first", F.col("day") == F.min("day").over(Window.partitionBy("room_id"))
        )
    )
    daily_totals = daily_room_totals.groupBy("day").agg(
        F.sum("rows").alias("cold_rows"),
        F.count_if("is_first").alias("cold_rooms"),
        F.sum("bytes").alias("content_bytes"),
    )
    run_time = timestamp_literal(first_run) + F.make_dt_interval(
        days=F.col("id").cast("int")
    )
    schedule = (
        bucketed.sparkSession.range(num_runs, numPartitions=1)
        .select(
            day_of(run_time).alias("run_date"),
            subtract_months(run_time, months_old).alias("cutoff"),
        )
        .withColumn("day", day_of("cutoff"))
    )
    running_totals = [
        zero_if_null(F.sum(name).over(Window.orderBy("day"))).alias(name)
        for name in ("cold_rows", "cold_rooms", "content_bytes")
    ]
    return (
        schedule.unionByName(daily_totals, allowMissingColumns=True)
        .select("run_date", "cutoff", *running_totals)
        .filter(F.col("run_date").isNotNull())
    )


def expiring_unarchived(
    bucketed: DataFrame,
    archive: DataFrame,
    run_time: datetime,
    ttl_seconds: int,
    months_old: int,
) -> DataFrame:
    """Return the partitions with unarchived rows that will expire before becoming eligible for archival."""
    archived_keys = archive.select(
        *MESSAGE_KEY, F.lit(True).alias("archived")
    ).distinct()
    expires_before_archival = F.col("sent_at").isNull() | (
        F.col("sent_at") >= subtract_months("expires_at", months_old)
    )
    loss_at = F.when(
        expires_before_archival & F.col("archived").isNull(), F.col("expires_at")
    )
    return (
        bucketed.withColumn("expires_at", expires_at(ttl_seconds))
        .filter(F.col("expires_at") > timestamp_literal(run_time))
        .join(archived_keys, list(MESSAGE_KEY), "left")
        .withColumn("loss_at", loss_at)
        .groupBy(*PARTITION_KEY)
        .agg(
            F.count("*").alias("expiring_rows"),
            F.count("loss_at").alias("at_risk_rows"),
            F.min("loss_at").alias("first_loss_at"),
        )
        .filter(F.col("at_risk_rows") > 0)
    )
