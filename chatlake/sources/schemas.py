"""Schemas and keys for every input, and the expected values of categorical columns."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()
DAY = DateType()
TIME = TimestampNTZType()

MESSAGE_KEY = ("room_id", "message_id")
PARTITION_KEY = ("room_id", "bucket_id")
ROW_KEY = ("room_id", "bucket_id", "message_id")

# Message payload columns, excluding keys and storage metadata.
VALUE_COLUMNS = ("user_id", "content", "msg_type", "device", "is_edited", "sent_at")

# Values expected from clients, and the sentiment labels used by annotators.
MESSAGE_TYPES = ("text", "image", "file", "link")
DEVICES = ("ios", "android", "web", "desktop")
SENTIMENTS = ("neutral", "positive", "negative")

# The room that reports highlight by default.
HOT_ROOM = "room_999"


def build_schema(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``parts`` followed by ``columns``."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


_MESSAGE_BODY = build_schema(
    user_id=TEXT,
    content=TEXT,
    msg_type=TEXT,
    device=TEXT,
    is_edited=FLAG,
    sent_at=TIME,
    written_at=TIME,
)

MESSAGES = build_schema(build_schema(room_id=TEXT, message_id=TEXT), _MESSAGE_BODY)
BUCKETED_MESSAGES = build_schema(
    build_schema(room_id=TEXT, bucket_id=TEXT, message_id=TEXT), _MESSAGE_BODY
)
ARCHIVED_MESSAGES = build_schema(BUCKETED_MESSAGES, year=INT, month=INT)
WRITES = build_schema(build_schema(write_id=LONG), MESSAGES)
FEED = build_schema(record_id=LONG, received_at=TIME, payload=TEXT)
PAGE_REQUESTS = build_schema(
    request_id=LONG,
    requested_at=TIME,
    room_id=TEXT,
    bucket_id=TEXT,
    before_id=TEXT,
    page_size=INT,
)
LABELS = build_schema(
    label_id=LONG, room_id=TEXT, bucket_id=TEXT, message_id=TEXT, sentiment=TEXT
)
STOPWORD_LINES = build_schema(raw_line=TEXT)
COMPOUND_ENTRIES = build_schema(entry=TEXT)
LEXICON_ENTRIES = build_schema(term=TEXT, score=INT)
MODEL_FILES = build_schema(model_name=TEXT, file_name=TEXT, file_bytes=BinaryType())
SEGMENTER_WEIGHTS = build_schema(
    model_name=TEXT, feature=TEXT, context=TEXT, weight=INT
)
