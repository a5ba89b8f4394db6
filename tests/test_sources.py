"""Tests for readers, connector options, the scratch directory and the synthetic data generator."""

import json

import pytest
from pyspark.sql import functions as F

from chatlake.cli import main
from chatlake.errors import SchemaMismatchError, UnreadableInputError
from chatlake.functions.ids import id_time, is_time_uuid
from chatlake.operators.wordlists import parse_stopword_terms
from chatlake.plans.text import load_stopwords
from chatlake.session import overridden
from chatlake.sources import schemas
from chatlake.sources.connectors import (
    CASSANDRA_FORMAT,
    CASSANDRA_TUNING,
    build_write_options,
)
from chatlake.sources.readers import (
    repartition_small_input,
    conform_to_schema,
    read_dataset,
    read_lines,
)
from chatlake.sources.scratch import materialize, new_scratch_path
from chatlake.sources.synthetic import synthetic_messages
from chatlake.streaming.runner import read_stream
from tests.awkward_tables import write_tables
from tests.builders import NOON, make_df, message, collect_values
from tests.comparison import assert_same_table


@pytest.fixture
def messages(spark):
    return make_df(spark, [message()], schemas.MESSAGES)


def test_schema_error_names_missing_column(messages):
    with pytest.raises(SchemaMismatchError, match="device"):
        conform_to_schema(messages.drop("device"), schemas.MESSAGES)


def test_rejects_column_type_mismatch(messages):
    with pytest.raises(SchemaMismatchError, match="sent_at"):
        conform_to_schema(
            messages.withColumn("sent_at", F.lit("noon")), schemas.MESSAGES
        )


def test_reads_source_with_different_column_names_and_zoned_timestamps(
    spark, messages, tmp_path
):
    zoned_timestamp = F.lit("2026-07-15T12:00:00Z").cast("timestamp")
    messages.drop("sent_at", "written_at").withColumn(
        "timestamp", zoned_timestamp
    ).write.orc(f"{tmp_path}/t")
    derived = {"sent_at": "timestamp", "written_at": "null"}
    df = read_dataset(spark, tmp_path / "t", schemas.MESSAGES, "orc", derived=derived)
    assert df.dtypes == messages.dtypes
    assert collect_values(df, "sent_at", "written_at") == [(NOON, None)]


def test_json_is_read_with_declared_types(spark, tmp_path):
    record = {"record_id": 1, "received_at": "2026-07-15T12:00:00", "payload": "{}"}
    (tmp_path / "feed.json").write_text(json.dumps(record))
    assert tuple(read_dataset(spark, tmp_path, schemas.FEED, "json").first()) == (
        1,
        NOON,
        "{}",
    )


@pytest.mark.parametrize("format", ["json", "csv"])
def test_schema_validation_uses_actual_columns_of_text_files(
    spark, messages, tmp_path, format
):
    def write_source_and_build_args(name, df):
        df.write.format(format).option("header", "true").save(str(tmp_path / name))
        return [
            "migrate",
            "--source",
            str(tmp_path / name),
            "--source-format",
            format,
            "--target",
            f"{tmp_path}/out",
        ]

    renamed_args = write_source_and_build_args(
        "renamed",
        messages.select(messages.columns[::-1]).withColumnRenamed(
            "sent_at", "timestamp"
        ),
    )
    assert (
        main(write_source_and_build_args("short", messages.drop("content")), spark)
        == main(renamed_args, spark)
        == 1
    )
    assert not (tmp_path / "out").exists()
    derived = {"sent_at": "timestamp"}
    assert_same_table(
        read_dataset(
            spark, tmp_path / "renamed", schemas.MESSAGES, format, derived=derived
        ),
        messages,
    )


def test_text_file_timestamps_are_normalized_to_utc(spark, tmp_path):
    timestamps = [
        "2026-07-15 12:00:00",
        "2026-07-15T12:00:00Z",
        "2026-07-15T19:00:00.0+07:00",
        "2026-07-15 08:00:00-04",
    ]
    (tmp_path / "feed.csv").write_text(
        "\n".join(["record_id,received_at,payload", *(f"1,{t},x" for t in timestamps)])
    )
    assert (
        collect_values(
            read_dataset(spark, tmp_path, schemas.FEED, "csv"), "received_at"
        )
        == [NOON] * 4
    )


def test_non_file_stream_conforms_to_declared_schema(spark):
    derived = {
        "record_id": "value",
        "received_at": "timestamp",
        "payload": "string(value)",
    }
    stream = read_stream(spark, None, schemas.FEED, "rate", derived=derived)
    assert (
        stream.isStreaming
        and stream.schema.simpleString() == schemas.FEED.simpleString()
    )


def test_preserves_newline_inside_stopword(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        {"stopword_lines": [{"raw_line": line} for line in ("a\nb", "%0A", "c\n")]},
    )
    assert collect_values(load_stopwords(spark, data_dir), "term") == [
        "%0a",
        "a\nb",
        "c",
    ]


def test_missing_inputs_raise_descriptive_errors(spark, tmp_path):
    with pytest.raises(UnreadableInputError, match="nothing"):
        read_dataset(spark, tmp_path / "nothing", schemas.MESSAGES)
    with pytest.raises(UnreadableInputError, match="word list"):
        read_lines(spark, tmp_path / "nothing.txt", "raw_line")


def test_stopword_file_is_normalized_and_deduplicated(spark, tmp_path):
    path = tmp_path / "stopwords.txt"
    path.write_bytes("Và\r\n\n \xa0và\t\ncó_thể\nas  if".encode("utf-8-sig"))
    terms_df = parse_stopword_terms(read_lines(spark, path, "raw_line"))
    assert dict(terms_df.collect()) == {"và": 2, "có_thể": 1, "as  if": 1}


def test_only_small_inputs_are_repartitioned(spark, messages):
    repartitioned_df = repartition_small_input(messages, "message_id")
    assert (
        repartitioned_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    )
    large_df = synthetic_messages(spark, 10**10, NOON)
    assert repartition_small_input(large_df, "message_id") is large_df


def test_intermediate_results_use_shared_scratch_dir(spark, messages):
    scratch_root = new_scratch_path(spark, "test").rpartition("/")[0]
    assert scratch_root in spark.sparkContext.getCheckpointDir()
    assert all(
        scratch_root.removeprefix("file:") in path
        for path in materialize(messages).inputFiles()
    )


def test_overridden_settings_are_restored(spark):
    settings = {"spark.sql.shuffle.partitions": "3", "spark.sql.caseSensitive": "true"}
    with overridden(spark, settings):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert [spark.conf.get(name, None) for name in settings] == ["8", None]


def test_connector_tuning_applies_only_in_optimized_mode():
    user_options = {
        "table": "messages",
        "spark.cassandra.output.concurrent.writes": "3",
    }
    assert (
        build_write_options(CASSANDRA_FORMAT, user_options, "optimized")
        == CASSANDRA_TUNING | user_options
    )
    assert (
        build_write_options(CASSANDRA_FORMAT, user_options, "default") == user_options
    )
    assert build_write_options("jdbc", user_options, "optimized") == user_options


def test_synthetic_messages_are_skewed_valid_and_deterministic(spark):
    df = synthetic_messages(spark, 20_000, NOON)
    conditions = [
        "room_id = 'room_999'",
        "device = 'ios'",
        "device = 'web'",
        "is_edited",
    ]
    fractions = df.agg(
        *(F.avg(F.expr(condition).cast("int")) for condition in conditions)
    ).first()
    assert list(fractions) == pytest.approx([0.8, 0.6, 0.05, 0.05], abs=0.015)
    distinct_counts = df.agg(
        *map(F.count_distinct, ["message_id", "room_id", "user_id"])
    ).first()
    assert list(distinct_counts) == [20_000, 21, 99]
    is_valid = (
        is_time_uuid("message_id")
        & (id_time() == F.col("sent_at"))
        & F.expr("sent_at < written_at")
    )
    assert df.filter(is_valid).count() == 20_000
    assert_same_table(
        df, conform_to_schema(synthetic_messages(spark, 20_000, NOON), schemas.MESSAGES)
    )
