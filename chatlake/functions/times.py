"""Calendar arithmetic on UTC timestamps stored without a time zone (``timestamp_ntz``).

``date_trunc``, ``date_format`` and ``timestampdiff`` convert these values using the session time zone,
which shifts timestamps that fall in a daylight-saving gap. The functions in this module are
independent of both the session and system time zones.
"""

import calendar
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatlake.functions.numbers import ColumnOrName, to_column, floor_to_multiple

MICROS_PER_SECOND = 1_000_000
EPOCH = datetime(1970, 1, 1)

# Day of month used in month arithmetic when the original day does not exist in the target month.
FALLBACK_DAY = 28


def as_utc(value: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def timestamp_literal(value: datetime) -> Column:
    """Build a UTC ``timestamp_ntz`` literal. Plain ``lit`` would use the system time zone."""
    return F.lit(as_utc(value).isoformat()).cast("timestamp_ntz")


def seconds(count: int) -> Column:
    """Build an interval literal of ``count`` seconds."""
    return F.make_dt_interval(secs=F.lit(count))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    elapsed_seconds = (to_column(end) - to_column(start)).cast("decimal(19,6)")
    return (elapsed_seconds * MICROS_PER_SECOND).cast("long")


def to_micros(time: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(timestamp_literal(EPOCH), time)


def from_micros(micros: ColumnOrName) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return timestamp_literal(EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * to_column(
        micros
    )


def window_start_micros(time: ColumnOrName, window_seconds: int) -> Column:
    """Return the start of the tumbling window containing ``time``, in epoch microseconds."""
    return floor_to_multiple(to_micros(time), window_seconds * MICROS_PER_SECOND)


def day_of(time: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return to_column(time).cast("date")


def hour_of(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return day_of(time).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(time))


def week_of(time: ColumnOrName) -> Column:
    """Return the first day of the week (Monday)."""
    return F.trunc(day_of(time), "week")


def month_of(time: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return F.trunc(day_of(time), "month")


def month_index(time: ColumnOrName) -> Column:
    """Return an index in which consecutive months differ by 1, even across year boundaries."""
    return F.year(time) * 12 + F.month(time)


def year_of(time: ColumnOrName) -> Column:
    """Return the first day of the year."""
    return F.trunc(day_of(time), "year")


def month_bucket(time: ColumnOrName) -> Column:
    """Return the ``yyyy-MM`` month bucket of a timestamp or date."""
    return F.date_format(day_of(time), "yyyy-MM")


def subtract_months(time: ColumnOrName, months: int) -> Column:
    """Subtract months, preserving the day and time. Falls back to day 28 if the target month is too short."""
    source_date = day_of(time)
    shifted = F.add_months(source_date, -months)
    fallback = F.date_add(F.trunc(shifted, "month"), FALLBACK_DAY - 1)
    target_date = F.when(
        F.dayofmonth(shifted) == F.dayofmonth(source_date), shifted
    ).otherwise(fallback)
    return to_column(time) - F.make_dt_interval(
        days=F.datediff(source_date, target_date)
    )


def archive_cutoff(run_time: datetime, months_old: int) -> datetime:
    """Return the send time before which messages are cold, using the same rules as :func:`subtract_months`."""
    run_time = as_utc(run_time)
    year, month_offset = divmod(
        run_time.year * 12 + run_time.month - 1 - months_old, 12
    )
    month = month_offset + 1
    is_valid_day = run_time.day <= calendar.monthrange(year, month)[1]
    return run_time.replace(
        year=year, month=month, day=run_time.day if is_valid_day else FALLBACK_DAY
    )
