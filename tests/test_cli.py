"""End-to-end CLI tests covering the message lifecycle with synthetic data."""

import json
import subprocess
import sys
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chatlake.cli import build_parser, main
from chatlake.operators.lifecycle import with_archive_partitions
from chatlake.sources import schemas
from chatlake.sources.tables import Table, is_table
from tests.builders import make_arrow_table, make_df, message, collect_values
from tests.comparison import assert_same_table

RUN_TIME_ARG = "--run-time 2026-10-31T10:11:12"


@pytest.fixture
def run(spark, tmp_path, awkward_dir):
    """Return a CLI runner that expands ``~`` to the temp directory and ``@`` to the data directory."""
    (tmp_path / "stopwords.txt").write_text("the\n")

    def run_command(command: str, expected_exit_code: int = 0) -> None:
        argv = [
            arg.replace("~", str(tmp_path)).replace("@", awkward_dir)
            for arg in command.split()
        ]
        assert main(argv, spark) == expected_exit_code

    return run_command


@pytest.fixture
def stored(spark, tmp_path):
    def read_output(name: str):
        path = str(tmp_path / name)
        return (
            Table(spark, path).read()
            if is_table(spark, path)
            else spark.read.parquet(path)
        )

    return read_output


def test_parser_defaults():
    migrate_args = build_parser().parse_args("migrate --source a --target b".split())
    archive_args = build_parser().parse_args(
        "archive --source a --output-dir b".split()
    )
    assert (migrate_args.mode, archive_args.months_old) == ("optimized", 6)


@pytest.mark.parametrize(
    ("option", "recorded", "left"),
    [("", 2_592_000, 0), ("--ttl-seconds 9000000", 9_000_000, 5)],
)
def test_purge_uses_stored_ttl(spark, run, tmp_path, option, recorded, left):
    run(f"generate --target ~/source --count 5 --param days=1 {RUN_TIME_ARG}")
    run(f"migrate --source ~/source --target ~/live {option} {RUN_TIME_ARG}")
    run("purge --target ~/live --run-time 2026-12-01")
    live = Table(spark, tmp_path / "live")
    assert (live.layout.ttl_seconds, live.read().count()) == (recorded, left)


def test_failure_exits_with_nonzero_code(tmp_path):
    result = subprocess.run(
        [
            sys.executable,
            "-m",
            "chatlake",
            "migrate",
            "--source",
            tmp_path / "absent",
            "--target",
            tmp_path,
        ],
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 1
    assert "cannot read" in result.stderr


def test_lifecycle_from_generation_to_expiry(run, stored):
    run(f"generate --target ~/source --count 300 --param days=270 {RUN_TIME_ARG}")
    run("profile --source ~/source --output-dir ~/profile")
    run(
        f"migrate --source ~/source --target ~/live --buckets-per-step 6 {RUN_TIME_ARG}"
    )
    run("reconcile --source ~/source --target ~/live --output-dir ~/differences")
    assert (stored("live").count(), stored("differences").count()) == (300, 0)

    run(f"archive --source ~/live --output-dir ~/export {RUN_TIME_ARG}")
    run(f"move-cold --target ~/live --archive ~/archive {RUN_TIME_ARG}")
    assert (
        0
        < stored("archive").count()
        == stored("export").count()
        == 300 - stored("live").count()
    )

    run(
        f"restore --archive ~/export --target ~/live --first-month 2026-01 --last-month 2026-04 {RUN_TIME_ARG}"
    )
    run("purge --target ~/live --run-time 2026-12-01")
    assert (stored("live").count(), stored("live/expired").count()) == (0, 300)


def test_incremental_updates_keep_message_keys_unique(run, stored):
    run("load --source @/message_feed.parquet --target ~/source")
    run(f"migrate --source ~/source --target ~/live --mode default {RUN_TIME_ARG}")
    run("catch-up --source @/chat_messages.parquet --target ~/live --since 2026-10-15")
    run("apply-writes --source @/message_writes.parquet --target ~/live")
    run(
        f"nightly --source @/message_writes.parquet --target ~/live --archive ~/archive {RUN_TIME_ARG}"
    )
    run("repair --target ~/live")
    live_df = stored("live")
    assert (
        0 < live_df.count() == live_df.select(*schemas.MESSAGE_KEY).distinct().count()
    )


def test_full_run_and_standalone_stages(run, stored, tmp_path):
    run(
        f"full-run --source @/chat_messages.parquet --stopwords ~/stopwords.txt --output-dir ~/all {RUN_TIME_ARG}"
    )
    run("report --target ~/all/messages --output-dir ~/report")
    assert stored("report/charts/hour").count() == 24

    (tmp_path / "compounds.txt").write_text("an binh\n")
    clean_command = "clean --source ~/all/messages --stopwords ~/stopwords.txt"
    run(f"{clean_command} --output-dir ~/cleaned")
    run(f"{clean_command} --compounds ~/compounds.txt --output-dir ~/segmented")
    assert collect_values(stored("cleaned"), "clean_text") == collect_values(
        stored("all/cleaned"), "clean_text"
    )
    assert max(collect_values(stored("segmented"), "compound_count")) > 0


@pytest.mark.parametrize(
    "line",
    [
        "report --target ~/absent --output-dir ~/out",
        "clean --source @/bucketed_messages.parquet --stopwords ~/absent --output-dir ~/out",
        "migrate --source @/page_requests.parquet --target ~/out",
        "query term_counts --data-dir @ --param unknown=1 --save-to ~/out",
    ],
)
def test_invalid_input_fails_before_writing_output(run, tmp_path, line):
    run(line, expected_exit_code=1)
    assert not (tmp_path / "out").exists()


def test_plain_parquet_is_importable_and_not_treated_as_empty_table(
    spark, run, stored, tmp_path
):
    messages_df = make_df(spark, [message(1), message(2)])
    with_archive_partitions(messages_df).write.partitionBy("year", "month").parquet(
        str(tmp_path / "plain")
    )
    run(
        "archive --merge --source @/bucketed_messages.parquet --output-dir ~/plain",
        expected_exit_code=1,
    )
    for table_type in ("live", "archive"):
        run(f"import {table_type} --source ~/plain --target ~/{table_type}")
        assert_same_table(stored(table_type).select(*messages_df.columns), messages_df)


def test_migrates_to_external_store(spark, run, stored, tmp_path, awkward_dir):
    store_args = (
        "--store-format json --store-option path=~/store --store-time-column timestamp"
    )
    store_args += " --store-option timestampFormat=yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    run(
        f"migrate-to-store --source @/chat_messages.parquet {store_args} --quarantine ~/quarantine"
    )
    migrated_df = spark.read.json(str(tmp_path / "store"))
    assert {"bucket_id", "timestamp"} <= set(
        migrated_df.columns
    ) and "written_at" not in migrated_df.columns
    source_count = pq.read_metadata(f"{awkward_dir}/chat_messages.parquet").num_rows
    assert migrated_df.count() + stored("quarantine").count() == source_count

    target_args = "--target-format json --target-option path=~/store"
    target_args += " --target-column sent_at=timestamp --target-column written_at=null"
    run(
        f"reconcile --source @/chat_messages.parquet {target_args} --output-dir ~/differences"
    )
    run(f"report {target_args} --output-dir ~/report")
    assert stored("differences").isEmpty()
    assert collect_values(
        stored("report/summary").filter("metric = 'total_rows'"), "n"
    ) == [migrated_df.count()]


def test_query_accepts_typed_parameters(run, stored):
    run(
        "query latest_room_messages --data-dir @ --param room=room_999 --param size=3 --save-to ~/page"
    )
    assert collect_values(stored("page"), "room_id") == ["room_999"] * 3


def test_stream_processes_inbox_backlog(run, stored, tmp_path):
    (tmp_path / "inbox").mkdir()
    write_record = message(write_id=1, content="the tea the jam tea")
    (tmp_path / "inbox" / "1.json").write_text(
        json.dumps(write_record, default=datetime.isoformat)
    )
    param_args = "--param stopwords=~/stopwords.txt --param size=1"
    for option in ("", "--rewrite"):
        run(
            f"stream top-terms --inbox ~/inbox --inbox-format json --output-dir ~/job {param_args} {option}"
        )
    assert collect_values(stored("job/result"), "term", "occurrences") == [("tea", 2)]


def test_batch_jobs_can_update_table_after_cutover(run, stored, tmp_path):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        make_arrow_table([message(write_id=1)], schemas.WRITES),
        tmp_path / "inbox" / "1.parquet",
    )
    run(f"generate --target ~/source --count 5 --param days=1 {RUN_TIME_ARG}")
    run("stream cutover --inbox ~/inbox --output-dir ~/job --param snapshot=~/source")
    run("catch-up --source ~/source --target ~/job/result")
    run(
        f"nightly --source ~/inbox --target ~/job/result --archive ~/archive --months-old 1 {RUN_TIME_ARG}"
    )
    assert (
        stored("job/result").count(),
        collect_values(stored("archive"), "content"),
    ) == (5, ["text 0"])
