"""Helpers for message ids: version 1 UUIDs that encode when a message was first stored.

The timestamp is split across the UUID with its low-order field first, so lexicographic order is not
chronological. "Id order" sorts by that timestamp, then by the id string, with the newest message last.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatlake.functions.numbers import ColumnOrName, to_column, integer_divide
from chatlake.functions.times import from_micros

# A version 1 UUID counts 100 ns ticks since 1582-10-15 in 60 bits (RFC 9562).
TICKS_PER_MICRO = 10
TICKS_PER_SECOND = 10_000_000
UNIX_EPOCH_TICKS = 122_192_928_000_000_000
TICKS_LIMIT = 1 << 60
TIME_UUID_PATTERN = "[0-9a-f]{8}-[0-9a-f]{4}-1[0-9a-f]{3}-[0-9a-f]{4}-[0-9a-f]{12}"


def is_time_uuid(text: ColumnOrName) -> Column:
    """Check whether the string is a version 1 UUID, ignoring case. Null input returns null."""
    return to_column(text).rlike(rf"(?i)\A{TIME_UUID_PATTERN}\z")


def id_ticks(message_id: ColumnOrName = "message_id") -> Column:
    """Extract the 60-bit tick count from a message id."""
    id_col = to_column(message_id)
    hex_ticks = F.concat(
        id_col.substr(16, 3), id_col.substr(10, 4), id_col.substr(1, 8)
    )
    return F.conv(hex_ticks, 16, 10).cast("long")


def ticks_to_time(ticks: ColumnOrName) -> Column:
    """Convert a tick count to a UTC timestamp, truncated to microseconds."""
    return from_micros(
        integer_divide(ticks, TICKS_PER_MICRO) - UNIX_EPOCH_TICKS // TICKS_PER_MICRO
    )


def id_time(message_id: ColumnOrName = "message_id") -> Column:
    """Extract the id's timestamp, which records when the message was first stored."""
    return ticks_to_time(id_ticks(message_id))


def make_time_uuid(ticks: Column, entropy: Column) -> Column:
    """Build a version 1 UUID from a tick count. ``entropy`` must have at least 15 lowercase hex digits."""
    hex_ticks = F.format_string("%015x", ticks)
    return F.format_string(
        "%s-%s-1%s-8%s-%s",
        hex_ticks.substr(8, 8),
        hex_ticks.substr(4, 4),
        hex_ticks.substr(1, 3),
        entropy.substr(1, 3),
        entropy.substr(4, 12),
    )


def newest_first(message_id: ColumnOrName = "message_id") -> list[Column]:
    """Return sort expressions for descending id order."""
    return [id_ticks(message_id).desc(), to_column(message_id).desc()]


def is_id_before(message_id: ColumnOrName, other_id: ColumnOrName) -> Column:
    """Check whether ``message_id`` strictly precedes ``other_id`` in id order."""
    ticks = id_ticks(message_id)
    other_ticks = id_ticks(other_id)
    return (ticks < other_ticks) | (
        (ticks == other_ticks) & (to_column(message_id) < to_column(other_id))
    )
