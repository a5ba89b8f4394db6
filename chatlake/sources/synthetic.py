"""Generate synthetic messages skewed towards one hot room, for testing migrations at any scale."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.functions.ids import UNIX_EPOCH_TICKS, TICKS_PER_MICRO, make_time_uuid
from chatlake.functions.times import day_of, timestamp_literal, to_micros
from chatlake.sources.schemas import HOT_ROOM, MESSAGE_TYPES

# Percentage of messages sent from each device, and percentage that are edited.
DEVICE_SHARES = {"ios": 60, "android": 30, "web": 5, "desktop": 5}
EDITED_SHARE = 5

# Relative traffic by hour of day: quiet nights, steady days and an evening peak.
HOUR_WEIGHTS = {
    hour: 1 if hour < 7 else 10 if 19 <= hour <= 21 else 6 for hour in range(24)
}

PHRASES = (
    "Chào cả nhà, hôm nay họp lúc mấy giờ??",
    "Tài liệu ở đây nhé https://docs.example/plan",
    "Ứng dụng chạy mượt lắm <3",
    "Vẫn chưa nhận được mã xác nhận =((",
    "See you at the station :)",
    "The upload failed again!!",
)


def synthetic_messages(
    spark: SparkSession,
    count: int,
    until: datetime,
    hot_share: float = 0.8,
    rooms: int = 20,
    users: int = 99,
    days: int = 150,
    seed: int = 42,
) -> DataFrame:
    """Generate ``count`` messages sent in the ``days`` days before ``until``.

    Values are derived by hashing the seed and the row number, so task retries produce identical rows.
    """

    def sample_int(salt: str, upper_bound: int) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(seed), F.lit(salt), "id"), F.lit(upper_bound)
        ).cast("int")

    def sample_weighted(salt: str, weights: Mapping) -> Column:
        population = [value for value, weight in weights.items() for _ in range(weight)]
        return F.get(F.lit(population), sample_int(salt, len(population)))

    midnight = F.date_sub(
        day_of(timestamp_literal(until)), sample_int("day", days) + 1
    ).cast("timestamp_ntz")
    sent_at = midnight + F.make_dt_interval(
        hours=sample_weighted("hour", HOUR_WEIGHTS), secs=sample_int("sec", 3600)
    )
    ticks = to_micros("sent_at") * TICKS_PER_MICRO + UNIX_EPOCH_TICKS
    is_hot = sample_int("hot", 1_000_000) < hot_share * 1_000_000
    other_room = F.format_string("room_%d", sample_int("room", rooms) + 1)
    return (
        spark.range(count)
        .withColumn("sent_at", sent_at)
        .select(
            F.when(is_hot, HOT_ROOM).otherwise(other_room).alias("room_id"),
            make_time_uuid(ticks, F.format_string("%015x", "id")).alias("message_id"),
            F.format_string("user_%d", sample_int("user", users) + 1).alias("user_id"),
            sample_weighted("content", dict.fromkeys(PHRASES, 1)).alias("content"),
            sample_weighted("type", dict.fromkeys(MESSAGE_TYPES, 1)).alias("msg_type"),
            sample_weighted("device", DEVICE_SHARES).alias("device"),
            (sample_int("edited", 100) < EDITED_SHARE).alias("is_edited"),
            "sent_at",
            timestamp_literal(until).alias("written_at"),
        )
    )
