"""Strict parsing of raw broker records. Malformed payloads are rejected without raising an error."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.functions.ids import is_time_uuid
from chatlake.functions.numbers import is_true
from chatlake.functions.times import day_of, timestamp_literal
from chatlake.sources.schemas import FEED, MESSAGE_KEY, VALUE_COLUMNS

PAYLOAD_FIELDS = (*MESSAGE_KEY, *VALUE_COLUMNS)

_LOCAL_TIME_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"Z|[+-](?:[01]\d|2[0-3]):[0-5]\d"


def _with_json_object(records: DataFrame) -> DataFrame:
    """Add ``_object``: the payload fields as variants, or null unless the payload is exactly one JSON object.

    The parser ignores trailing content after the first value. To detect it, the payload is wrapped in
    an array with its hash as a sentinel, which is the second element only if the payload is one value.
    """
    sentinel = F.xxhash64("payload")
    wrapped_payload = F.concat(
        F.lit("["), "payload", F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    fields_ddl = ",".join(f"{name}:variant" for name in PAYLOAD_FIELDS)
    is_single_value = F.try_variant_get("_list", "$[1]", "long") == sentinel
    payload_struct = F.try_variant_get("_list", "$[0]", f"struct<{fields_ddl}>")
    parsed = records.withColumn("_list", F.try_parse_json(wrapped_payload))
    return parsed.withColumn("_object", F.when(is_single_value, payload_struct))


def _strict_cast(value: Column, data_type: str) -> Column:
    """Cast a variant if its type matches, else return null. A plain cast would turn 999 into ``'999'``."""
    return F.when(F.schema_of_variant(value) == data_type, value.try_cast(data_type))


def _parse_utc_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with an offset to UTC. Return null for other formats or invalid dates."""
    local_ts = F.regexp_extract(
        text, rf"\A({_LOCAL_TIME_PATTERN})(?:{_UTC_OFFSET_PATTERN})\z", 1
    ).try_cast("timestamp_ntz")
    offset = F.when(text.endswith("Z"), "+00:00").otherwise(F.right(text, F.lit(6)))
    hours, minutes = (offset.substr(start, 2).try_cast("int") for start in (2, 5))
    sign = F.when(offset.startswith("-"), -1).otherwise(1)
    return local_ts - F.make_dt_interval(mins=sign * (hours * 60 + minutes))


def validate_records(records: DataFrame) -> DataFrame:
    """Add each record's ``reject_reason`` and, for valid records, its decoded message fields."""
    fields = {
        name: _strict_cast(
            F.col("_object")[name], "BOOLEAN" if name == "is_edited" else "STRING"
        )
        for name in PAYLOAD_FIELDS
    }
    is_in_range = F.col("sent_at").between(
        timestamp_literal(datetime.min), timestamp_literal(datetime.max)
    )
    reject_reason = (
        F.when(F.col("_object").isNull(), "bad_json")
        .when(~is_true(F.col("room_id") != ""), "bad_room")
        .when(~is_true(is_time_uuid("message_id")), "bad_id")
        .when(~is_true(is_in_range), "bad_time")
    )
    decoded = (
        _with_json_object(records)
        .withColumns(fields)
        .withColumns(
            {
                "message_id": F.lower("message_id"),
                "sent_at": _parse_utc_timestamp(F.col("sent_at")),
            }
        )
    )
    # The explode blocks predicate pushdown. Otherwise the optimizer would inline the expression into
    # downstream filters and reparse each payload for every field it references.
    validated = decoded.withColumn("reject_reason", F.explode(F.array(reject_reason)))
    is_valid = F.col("reject_reason").isNull()
    payload_cols = (
        F.when(is_valid, F.col(name)).alias(name) for name in PAYLOAD_FIELDS
    )
    return validated.select(*records.columns, "reject_reason", *payload_cols)


def get_valid_writes(validated: DataFrame) -> DataFrame:
    """Return valid records in the write log schema, using the broker receive time as ``written_at``."""
    return validated.filter(F.col("reject_reason").isNull()).select(
        F.col("record_id").alias("write_id"),
        *PAYLOAD_FIELDS,
        F.col("received_at").alias("written_at"),
    )


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return invalid records with their raw payload and reject reason."""
    return validated.filter(F.col("reject_reason").isNotNull()).select(
        *FEED.names, "reject_reason", day_of("received_at").alias("received_day")
    )
