"""Shared CLI options, defined as keyword arguments for ``argparse``."""

import argparse
import inspect
from collections.abc import Callable, Iterable
from datetime import UTC, datetime

from chatlake.functions.times import as_utc
from chatlake.plans import get_named_queries
from chatlake.sources.connectors import CASSANDRA_FORMAT
from chatlake.sources.layouts import ARCHIVE_AFTER_MONTHS
from chatlake.sources.schemas import HOT_ROOM
from chatlake.sources.tables import WRITE_MODES
from chatlake.streaming import ingest, monitors, sessions, text

STREAM_JOBS = {
    "ingest-feed": ingest.ingest_feed,
    "cutover": ingest.cutover,
    "first-pages": ingest.first_pages,
    "room-counts": monitors.room_counts,
    "hot-room-alerts": monitors.hot_room_alerts,
    "late-writes": monitors.late_writes,
    "edit-delays": monitors.edit_delays,
    "user-sessions": sessions.user_sessions,
    "top-terms": text.top_terms,
    "room-moods": text.room_moods,
}


def time(value: str) -> datetime:
    """Parse an ISO 8601 timestamp or ``now`` into a naive UTC datetime."""
    return as_utc(
        datetime.now(UTC) if value == "now" else datetime.fromisoformat(value)
    )


def positive(value: str) -> int:
    """Parse a positive integer."""
    if int(value) < 1:
        raise argparse.ArgumentTypeError(f"expected a number above 0, got {value}")
    return int(value)


def assignment(value: str) -> tuple[str, str]:
    """Parse a ``NAME=VALUE`` pair."""
    name, separator, option_value = value.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {value!r}")
    return name, option_value


def parse_typed_parameters(
    func: Callable, raw_params: Iterable[tuple[str, str]]
) -> dict:
    """Convert ``--param`` values according to the function's type annotations."""
    converters = {
        int: int,
        float: float,
        datetime: time,
        tuple[str, ...]: lambda v: tuple(v.split(",")),
    }
    declared_params = inspect.signature(func).parameters
    kwargs = {}
    for name, value in raw_params:
        if name not in declared_params:
            raise ValueError(f"{func.__name__} has no parameter {name!r}")
        kwargs[name] = converters.get(declared_params[name].annotation, str)(value)
    return kwargs


def _path_option(help_text: str, required: bool = True) -> dict:
    return {"metavar": "PATH", "required": required, "help": help_text}


def _value_option(default, help_text: str, **kwargs) -> dict:
    return {
        "type": type(default),
        "default": default,
        "help": f"{help_text} (default: {default})",
        **kwargs,
    }


def _key_value_option(help_text: str) -> dict:
    return {
        "type": assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": help_text,
    }


SOURCE_OPTIONS = ("--source", "--source-format", "--source-option", "--source-column")
TARGET_OPTIONS = ("--target?", "--target-format", "--target-option", "--target-column")
INBOX_OPTIONS = ("--inbox", "--inbox-format", "--inbox-option", "--inbox-column")

# A trailing "?" marks the optional variant of an option that other commands require.
OPTIONS = {
    "--source": _path_option(
        "the input: files or a stored table; left out for a connector", required=False
    ),
    "--source-format": _value_option("parquet", "Spark data source of the input"),
    "--source-option": _key_value_option(
        "reader option, such as a connector's host, keyspace or table"
    ),
    "--source-column": _key_value_option(
        "SQL for a column that the input lacks, such as sent_at=timestamp"
    ),
    "--target": _path_option("the message table"),
    "--target?": _path_option(
        "the message table; left out for a connector", required=False
    ),
    "--target-format": _value_option(
        "parquet", "Spark data source of the message table"
    ),
    "--target-option": _key_value_option("reader option for the message table"),
    "--target-column": _key_value_option(
        "SQL for a column that the message table lacks"
    ),
    "--store-format": _value_option(
        CASSANDRA_FORMAT, "Spark data source of the keyed store"
    ),
    "--store-option": _key_value_option(
        "writer option, such as the store's host, keyspace or table"
    ),
    "--store-time-column": _value_option("sent_at", "what the store calls sent_at"),
    "--quarantine": _path_option("table for rows that cannot be stored"),
    "--archive": _path_option("the cold archive"),
    "--output-dir": _path_option("where results are stored"),
    "--run-time": _value_option(
        "now", "the moment that the job acts as of, in ISO 8601", type=time
    ),
    "--mode": _value_option(
        "optimized", "whether to tune the write", choices=WRITE_MODES
    ),
    "--months-old": _value_option(
        ARCHIVE_AFTER_MONTHS, "age at which a message is cold"
    ),
    "--ttl-seconds": {
        "type": positive,
        "help": "a row's life (default: as the table records, 30 days)",
    },
    "--buckets-per-step": {
        "type": positive,
        "help": "record progress every so many buckets, and resume",
    },
    "--since": {
        "type": time,
        "help": "start from this time instead of the stored mark",
    },
    "--merge": {"action": "store_true", "help": "keep what the archive already holds"},
    "--first-month": {
        "required": True,
        "metavar": "YYYY-MM",
        "help": "first month to restore",
    },
    "--last-month": {
        "required": True,
        "metavar": "YYYY-MM",
        "help": "last month to restore",
    },
    "--hot-room": _value_option(HOT_ROOM, "the room whose buckets are reported"),
    "--stopwords": _path_option("UTF-8 text file with one stopword per line"),
    "--compounds": _path_option(
        "UTF-8 text file with one compound word per line", required=False
    ),
    "--segmenter": {"metavar": "MODULE:FUNCTION", "help": "pretrained word segmenter"},
    "--count": _value_option(20_000, "messages to invent"),
    "--inbox": _path_option(
        "folder in which files arrive; left out for a broker", required=False
    ),
    "--inbox-format": _value_option("parquet", "Spark streaming source"),
    "--inbox-option": _key_value_option("option of the streaming source"),
    "--inbox-column": _key_value_option(
        "SQL for a column that a broker's records lack, such as record_id=offset"
    ),
    "--rewrite": {
        "action": "store_true",
        "help": "first write the job's tables anew, in few files",
    },
    "--every-seconds": {
        "type": int,
        "help": "keep running at this interval instead of catching up once",
    },
    "--data-dir": _path_option("folder with one <table>.parquet per input table"),
    "--save-to": _path_option(
        "store the result instead of showing its first rows", required=False
    ),
    "--param": _key_value_option("a keyword parameter of the query or job"),
    "kind": {"choices": ("live", "archive")},
    "job": {"choices": STREAM_JOBS},
    "name": {
        "choices": get_named_queries(),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}
