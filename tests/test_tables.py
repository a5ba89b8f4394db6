"""Table writes are atomic, rewrite only affected files, and never delete files from disk."""

from dataclasses import replace
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from chatlake.errors import (
    ConcurrentWriteError,
    SchemaMismatchError,
    UnreadableInputError,
)
from chatlake.session import overridden
from chatlake.sources import layouts
from chatlake.sources.schemas import MESSAGE_KEY, ROW_KEY
from chatlake.sources.synthetic import synthetic_messages
from chatlake.sources.tables import Table
from tests.builders import NOON, make_df, message, collect_values

MAY = datetime(2026, 5, 1)


@pytest.fixture
def table(spark, tmp_path):
    bucketed_table = Table(spark, tmp_path / "a table", layouts.BUCKETED)
    bucketed_table.append(make_df(spark, [message(1), message(2), message(3, MAY)]))
    return bucketed_table


def list_bucket_files(table, bucket=""):
    return {path for path in table.read().inputFiles() if f"bucket_id={bucket}" in path}


def test_reopened_table_preserves_layout_rows_and_notes(spark, table):
    table.publish(mark="2026-10-01")
    reopened = Table(spark, table.path)
    assert reopened.layout == layouts.BUCKETED
    assert (reopened.layout.ttl_seconds, reopened.notes) == (
        2_592_000,
        {"mark": "2026-10-01"},
    )
    assert collect_values(reopened.read(), "content") == ["text 1", "text 2", "text 3"]


def test_missing_table_requires_layout(spark, tmp_path):
    assert Table(spark, tmp_path, layouts.ARCHIVE).read().count() == 0
    with pytest.raises(UnreadableInputError):
        Table(spark, tmp_path)


def test_rejects_schema_or_key_mismatch(spark, table):
    for layout in (layouts.ARCHIVE, replace(layouts.BUCKETED, key=MESSAGE_KEY)):
        with pytest.raises(SchemaMismatchError):
            Table(spark, table.path, layout)
    with pytest.raises(SchemaMismatchError, match="is_edited"):
        table.append(table.read().withColumn("is_edited", F.lit("no")))


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = table.read().withColumn(
        "content", F.raise_error("disk full").cast("string")
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert Table(spark, table.path).read().count() == 3


def test_replace_accepts_rows_derived_from_same_table(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("content = 'text 1'"))
    assert (table.read().count(), snapshot_df.count()) == (1, 3)


def test_second_concurrent_writer_fails(spark, table):
    concurrent_writer = Table(spark, table.path)
    table.publish()
    with pytest.raises(ConcurrentWriteError):
        concurrent_writer.publish()


def test_upsert_rewrites_only_files_with_matched_rows(spark, table):
    may_files = list_bucket_files(table, "2026-05")
    table.upsert(make_df(spark, [message(1, content=None), message(4, MAY)]))
    assert collect_values(table.read(), "content") == [
        None,
        "text 2",
        "text 3",
        "text 4",
    ]
    assert may_files < list_bucket_files(table, "2026-05")


def test_upsert_on_message_key_removes_row_from_old_bucket(spark, table):
    table.upsert(make_df(spark, [message(3)]), on=MESSAGE_KEY)
    assert collect_values(table.read(), "bucket_id") == ["2026-07"] * 3


def test_remove_where_preserves_unaffected_files_in_partition(spark, tmp_path):
    table = Table(spark, tmp_path, layouts.BUCKETED, "default")
    table.append(make_df(spark, map(message, range(40))).repartition(4))
    files_before = list_bucket_files(table)
    table.remove_where(F.col("content") == "text 7")
    assert table.read().count() == 39
    assert len(files_before & list_bucket_files(table)) == len(files_before) - 1


@pytest.mark.parametrize("change", ["none", "remove", "upsert"])
def test_superseded_versions_are_never_read_or_resurrected(spark, tmp_path, change):
    def make_versions_df(*rows):
        return make_df(spark, rows, layouts.CUTOVER.schema)

    table = Table(spark, tmp_path, layouts.CUTOVER)
    table.append_versions(
        make_versions_df(message(1, write_id=2, content="new"), message(2, MAY))
    )
    table.append_versions(make_versions_df(message(1, MAY, write_id=1, content="old")))
    if change == "remove":
        table.remove_where(F.col("content") == "new")
    elif change == "upsert":
        table.upsert(
            make_versions_df(message(1, written_at=None, content="forced")), on=ROW_KEY
        )
    expected = {"none": ["new"], "remove": [], "upsert": ["forced"]}[change]
    assert collect_values(Table(spark, tmp_path).read(), "content") == [
        *expected,
        "text 2",
    ]
    assert (
        collect_values(
            table.read_partitions_of(make_versions_df(message(1, MAY))).filter(
                "content = 'old'"
            ),
            "content",
        )
        == []
    )


def test_receive_is_idempotent_per_source_version(spark, table, tmp_path):
    removed_table = Table(spark, tmp_path / "removed", layouts.REMOVED_ROWS)
    removed_table.receive(table.read(), leaving=table)
    removed_table.receive(table.read(), leaving=table)
    assert removed_table.read().count() == 3
    table.publish()
    removed_table.receive(table.read(), leaving=table)
    assert removed_table.read().count() == 6


def test_files_are_sorted_newest_first_within_room(table, tmp_path):
    (path,) = tmp_path.glob("**/bucket_id=2026-07/*.parquet")
    assert pq.ParquetFile(path).read()["content"].to_pylist() == ["text 2", "text 1"]


def test_small_room_spans_few_files_and_hot_room_spans_many(spark, tmp_path):
    table = Table(spark, tmp_path, layouts.BUCKETED)
    with overridden(
        spark,
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"},
    ):
        table.append(
            synthetic_messages(spark, 20_000, NOON).withColumn(
                "bucket_id", F.lit("2026-07")
            )
        )

    def list_room_files(room_id):
        return set(
            collect_values(
                table.read().filter(F.col("room_id") == room_id), F.input_file_name()
            )
        )

    files_before = list_bucket_files(table)
    small_room_files = list_room_files("room_3")
    assert (
        len(files_before) == 16
        and 1 <= len(small_room_files) <= 2
        and len(list_room_files("room_999")) > 10
    )
    table.upsert(
        table.read().filter("room_id = 'room_3'").withColumn("content", F.lit("edited"))
    )
    assert files_before - list_bucket_files(table) == small_room_files


def test_merge_colocates_new_rows_with_existing_rows(spark, table):
    files_before = list_bucket_files(table)
    table.merge(make_df(spark, [message(1, content="edited"), message(4)]), ROW_KEY)
    assert collect_values(table.read(), "content") == [
        "edited",
        "text 2",
        "text 3",
        "text 4",
    ]
    assert (
        len(list_bucket_files(table)) == len(files_before)
        and len(files_before - list_bucket_files(table)) == 1
    )


def test_merge_shuffles_once_and_does_not_match_null_keys(spark, table, monkeypatch):
    table.replace(
        make_df(spark, [message(1), message(1), message(2), message(5, room_id=None)])
    )
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        table.merge(
            make_df(spark, [message(1, content="edited"), message(5, room_id=None)]),
            ROW_KEY,
        )
    assert [plan.count("Exchange") for plan in plans] == [1]
    assert collect_values(table.read(), "content") == [
        "edited",
        "text 2",
        "text 5",
        "text 5",
    ]
