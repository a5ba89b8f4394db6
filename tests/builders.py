"""Builders for small test inputs. All messages built with these helpers are synthetic."""

import uuid
from collections.abc import Iterable
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chatlake.operators.wordlists import MAX_INLINE_TERMS, Compounds, Lexicon, Stopwords
from chatlake.sources import schemas

NOON = datetime(2026, 7, 15, 12)
RUN_TIME = datetime(2026, 10, 31, 10, 11, 12)
CUTOFF = datetime(2026, 4, 28, 10, 11, 12)
MICROSECOND = timedelta(microseconds=1)


def id_at(time: datetime = NOON, node: int = 0, extra_ticks: int = 0) -> str:
    """Return a version 1 UUID for the given timestamp."""
    ticks = (time - datetime(1582, 10, 15)) // MICROSECOND * 10 + extra_ticks
    fields = (ticks & 0xFFFFFFFF, ticks >> 32 & 0xFFFF, ticks >> 48, 0x80, 0, node)
    return str(uuid.UUID(fields=fields, version=1))


def message(number: int = 0, sent_at: datetime | None = NOON, **values) -> dict:
    """Build a row for any message table. The same ``number`` yields the same message id."""
    return {
        "room_id": "room_1",
        "bucket_id": f"{sent_at or NOON:%Y-%m}",
        "message_id": id_at(NOON + timedelta(seconds=number)),
        "user_id": "user_1",
        "content": f"text {number}",
        "msg_type": "text",
        "device": "ios",
        "is_edited": False,
        "sent_at": sent_at,
        "written_at": datetime(2026, 10, 20),
    } | values


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession,
    rows: Iterable[dict],
    schema: StructType = schemas.BUCKETED_MESSAGES,
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def columns(spark: SparkSession, **values: list) -> DataFrame:
    """Build a DataFrame from string, numeric or array columns passed as keyword arguments."""
    return spark.createDataFrame(pa.table(values))


def collect_values(df: DataFrame, *cols) -> list:
    """Collect the given columns in a deterministic order, as tuples or as scalars for a single column."""
    values = [
        row[0] if len(cols) == 1 else tuple(row) for row in df.select(*cols).collect()
    ]
    return sorted(values, key=str)


def stopwords(
    spark: SparkSession, *lines: str, inline_limit: int = MAX_INLINE_TERMS
) -> Stopwords:
    rows = [{"raw_line": line} for line in lines]
    return Stopwords(make_df(spark, rows, schemas.STOPWORD_LINES), inline_limit)


def compounds(
    spark: SparkSession, *entries: str, inline_limit: int = MAX_INLINE_TERMS
) -> Compounds:
    rows = [{"entry": entry} for entry in entries]
    return Compounds(make_df(spark, rows, schemas.COMPOUND_ENTRIES), inline_limit)


def lexicon(
    spark: SparkSession, *scores: tuple, inline_limit: int = MAX_INLINE_TERMS
) -> Lexicon:
    rows = [{"term": term, "score": score} for term, score in scores]
    return Lexicon(make_df(spark, rows, schemas.LEXICON_ENTRIES), inline_limit)
