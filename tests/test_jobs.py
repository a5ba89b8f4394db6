"""Tests that batch jobs can be interrupted and rerun without losing or duplicating rows."""

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from chatlake.errors import UnreadableInputError, VerificationError
from chatlake.jobs import full_run, lifecycle, migrate, reporting
from chatlake.operators import reconciliation
from chatlake.operators.reports import Tally
from chatlake.session import overridden
from chatlake.sources import layouts, schemas
from chatlake.sources.readers import read_dataset
from chatlake.sources.tables import Table, is_table
from tests.builders import (
    CUTOFF,
    MICROSECOND,
    RUN_TIME,
    make_df,
    message,
    stopwords,
    collect_values,
)
from tests.comparison import assert_same_table
from tests.failures import SimulatedCrash, stopping_at

JANUARY = datetime(2026, 1, 10)
MARCH = datetime(2026, 3, 10)
TTL_CUTOFF = RUN_TIME - timedelta(days=30)


@pytest.fixture
def table(spark, tmp_path):
    """Return a factory that opens a table by name, as a new job would, and seeds it if rows are given."""

    def open_table(name, layout=layouts.BUCKETED, rows=None):
        handle = Table(spark, tmp_path / name, layout)
        if rows is not None:
            handle.replace(make_df(spark, rows, layout.schema))
        return handle

    return open_table


@pytest.fixture
def quarantine(table):
    return table("quarantine", layouts.QUARANTINED_MESSAGES)


@pytest.fixture
def source(spark):
    rows = [
        message(1, JANUARY),
        message(2, MARCH),
        message(3, content=None),
        message(4, None),
    ]
    return make_df(spark, rows, schemas.MESSAGES)


def archived(index, sent_at, **overrides):
    return message(index, sent_at, year=sent_at.year, month=sent_at.month, **overrides)


@pytest.mark.parametrize("mode", ["default", "optimized"])
def test_repeated_migration_matches_source_and_quarantines_once(
    spark, tmp_path, source, quarantine, mode
):
    target = Table(spark, tmp_path / "target", layouts.BUCKETED, mode)
    for _ in range(2):
        migrate.migrate(source, target, quarantine, RUN_TIME)
    assert reconciliation.differences(source, target.read()).isEmpty()
    assert collect_values(target.read(), "written_at") == [RUN_TIME] * 3
    assert_same_table(quarantine.read(), source.filter("sent_at IS NULL"))


def test_interrupted_migration_resumes_without_rewriting(source, table, quarantine):
    def create_migration():
        return migrate.ResumableMigration(source, table("target"), quarantine, RUN_TIME)

    first_attempt = create_migration()
    first_attempt.copy(["2026-01"])
    with stopping_at(first_attempt.target):
        first_attempt.complete(buckets_per_step=1)
    committed_paths = table("target").paths

    create_migration().complete()
    target = table("target")
    assert target.notes["finished_buckets"] == {
        "2026-01": 1,
        "2026-03": 2,
        "2026-07": 2,
    }
    assert set(committed_paths) < set(target.paths)
    assert collect_values(target.read(), "bucket_id") == [
        "2026-01",
        "2026-03",
        "2026-07",
    ]

    create_migration().complete()
    assert (table("target").paths, quarantine.read().count()) == (target.paths, 1)


def test_watermark_advances_only_when_rows_are_committed(source, table, quarantine):
    target = table("target", rows=[message(1), message(2, written_at=RUN_TIME)])
    migrate.set_watermark(target, MARCH)
    with stopping_at(target):
        migrate.catch_up(source, target, quarantine)
    assert datetime.fromisoformat(table("target").notes["mark"]) == MARCH

    changes_df = migrate.catch_up(source, target, quarantine)
    assert collect_values(changes_df, "action") == [
        "inserted",
        "moved",
        "quarantined",
        "skipped",
    ]
    assert datetime.fromisoformat(target.notes["mark"]) == message()["written_at"]
    assert collect_values(target.read(), "bucket_id") == [
        "2026-01",
        "2026-07",
        "2026-07",
    ]
    assert migrate.catch_up(source, target, quarantine).isEmpty()
    assert datetime.fromisoformat(target.notes["mark"]) == message()["written_at"]


def test_write_log_merge_is_idempotent_and_skips_unaffected_buckets(spark, table):
    target = table("target", rows=[message(1, JANUARY), message(2)])
    quarantine = table("quarantine", layouts.QUARANTINED_WRITES)
    january_path = target.paths[0]
    write_log = [message(2, write_id=1, content=None), message(3, None, write_id=2)]
    writes_df = make_df(spark, write_log, schemas.WRITES)
    for _ in range(2):
        migrate.merge_write_log(writes_df, target, quarantine)
    assert collect_values(target.read(), "content") == [None, "text 1"]
    assert january_path in target.paths
    assert collect_values(quarantine.read(), "write_id") == [2]


def test_single_update_rewrites_one_file_and_replay_rewrites_none(spark, table):
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        target = table("target", rows=map(message, range(80)))
    write_log = [
        message(7, write_id=1, content="edited"),
        message(70, write_id=2, written_at=JANUARY),
    ]
    file_sets = [set(target.read().inputFiles())]
    for _ in range(2):
        migrate.merge_write_log(
            make_df(spark, write_log, schemas.WRITES),
            target,
            table("aside", layouts.QUARANTINED_WRITES),
        )
        file_sets.append(set(target.read().inputFiles()))
    assert (len(file_sets[0]), len(file_sets[0] - file_sets[1]), file_sets[2]) == (
        8,
        1,
        file_sets[1],
    )
    assert (
        target.read().filter("content = 'edited' OR content = 'text 70'").count() == 2
    )


def test_keyed_store_timestamps_ignore_session_timezone(source):
    store_df = migrate.to_keyed_store_rows(source, "timestamp")
    assert (
        dict(store_df.dtypes)["timestamp"] == "timestamp"
        and "written_at" not in store_df.columns
    )
    assert (
        min(collect_values(store_df, F.unix_seconds("timestamp")))
        == JANUARY.replace(tzinfo=UTC).timestamp()
    )


def test_repair_moves_duplicates_to_removed_table_and_is_idempotent(table):
    wrong_bucket_row = message(
        1, bucket_id="2026-06", written_at=RUN_TIME, content="kept"
    )
    target = table("target", rows=[message(1), wrong_bucket_row])
    removed = table("removed", layouts.REMOVED_ROWS)
    with stopping_at(target):
        migrate.repair(target, removed)
    migrate.repair(target, removed)
    assert migrate.repair(target, removed).isEmpty()
    assert collect_values(target.read(), "bucket_id", "content") == [
        ("2026-07", "kept")
    ]
    assert collect_values(removed.read(), "content") == ["text 1"]


def test_export_overwrites_archive_even_when_result_is_empty(spark, tmp_path):
    path = str(tmp_path / "archive")
    messages_df = make_df(
        spark,
        [message(1, CUTOFF), message(2, CUTOFF - MICROSECOND, bucket_id="2026-09")],
    )
    for _ in range(2):
        assert collect_values(
            lifecycle.export_cold(messages_df, path, RUN_TIME), "content"
        ) == ["text 2"]
    assert collect_values(spark.read.parquet(path), "content", "year", "month") == [
        ("text 2", 2026, 4)
    ]
    assert (tmp_path / "archive/year=2026/month=4").is_dir()
    lifecycle.export_cold(messages_df, path, RUN_TIME, months_old=12)
    assert spark.read.parquet(path).isEmpty()


@pytest.mark.parametrize("job", ["move", "purge"])
def test_removal_reports_all_unreferenced_files(table, tmp_path, job):
    live = table(
        "live",
        rows=[
            message(1, JANUARY, written_at=TTL_CUTOFF),
            message(2, bucket_id="2026-01"),
            message(3),
        ],
    )
    if job == "move":
        obsolete_files = lifecycle.move_cold(
            live, table("archive", layouts.ARCHIVE), CUTOFF
        )
    else:
        obsolete_files = lifecycle.purge(
            live, table("expired", layouts.REMOVED_ROWS), RUN_TIME
        )
    active_files = [path.removeprefix("file://") for path in live.read().inputFiles()]
    assert len(obsolete_files) == 1 and sorted(obsolete_files + active_files) == sorted(
        map(str, tmp_path.glob("live/**/*.parquet"))
    )


def test_merge_moves_row_to_new_partition_and_preserves_other_partitions(spark, table):
    rows = [
        archived(1, JANUARY),
        archived(2, MARCH),
        archived(3, JANUARY, written_at=RUN_TIME),
    ]
    archive = table("archive", layouts.ARCHIVE, rows)
    january_path = archive.paths[0]
    live_df = make_df(
        spark,
        [message(2, datetime(2026, 4, 1), bucket_id="2026-03"), message(3, JANUARY)],
    )
    lifecycle.merge_cold(live_df, archive, CUTOFF)
    assert collect_values(archive.read(), "content", "month") == [
        ("text 1", 1),
        ("text 2", 4),
        ("text 3", 1),
    ]
    merged_paths = archive.paths
    lifecycle.merge_cold(live_df, archive, CUTOFF)
    assert january_path in merged_paths and archive.paths == merged_paths


def test_move_cold_deletes_nothing_if_archive_verification_fails(table, monkeypatch):
    live = table("live", rows=[message(1, JANUARY)])
    monkeypatch.setattr(lifecycle, "merge_cold", lambda *args: None)
    with pytest.raises(VerificationError):
        lifecycle.move_cold(live, table("archive", layouts.ARCHIVE), CUTOFF)
    assert table("live").read().count() == 1


def test_interrupted_purge_resumes_without_losing_or_duplicating_rows(table):
    write_times = [TTL_CUTOFF, TTL_CUTOFF + MICROSECOND, None]
    live = table(
        "live",
        rows=[
            message(index, written_at=written_at)
            for index, written_at in enumerate(write_times)
        ],
    )
    expired = table("expired", layouts.REMOVED_ROWS)
    with stopping_at(live):
        lifecycle.purge(live, expired, RUN_TIME)
    for _ in range(2):
        lifecycle.purge(live, expired, RUN_TIME)
        assert collect_values(live.read(), "content") == ["text 1", "text 2"]
        assert collect_values(expired.read(), "content") == ["text 0"]


def test_restore_preserves_unexpired_rows_and_is_idempotent(table):
    rows = [
        *(archived(index, JANUARY, content="old") for index in (1, 2, 3)),
        archived(4, MARCH),
    ]
    archive = table("archive", layouts.ARCHIVE, rows)
    live = table(
        "live", rows=[message(1, JANUARY), message(2, JANUARY, written_at=TTL_CUTOFF)]
    )
    restored_df = lifecycle.restore(
        archive.read(), live, "2025-12", "2026-02", RUN_TIME
    )
    assert collect_values(restored_df, "outcome") == ["inserted", "revived"]
    assert lifecycle.restore(
        archive.read(), live, "2025-12", "2026-02", RUN_TIME
    ).isEmpty()
    assert collect_values(live.read(), "content") == ["old", "old", "text 1"]


@pytest.fixture
def night(spark, table):
    """Return a nightly job runner. One write is superseded by an existing row that the job then archives."""
    cold_row = message(1, CUTOFF - MICROSECOND, written_at=RUN_TIME)
    table("live", rows=[cold_row, message(2, written_at=TTL_CUTOFF)])
    writes_df = make_df(
        spark, [message(1, CUTOFF, write_id=1), message(3, write_id=2)], schemas.WRITES
    )
    side_outputs = table("expired", layouts.REMOVED_ROWS), table(
        "quarantine", layouts.QUARANTINED_WRITES
    )
    return lambda archive: lifecycle.nightly(
        writes_df, table("live"), archive, *side_outputs, RUN_TIME
    )


def test_restarted_nightly_job_produces_same_tables_and_counts(table, night):
    archive = table("archive", layouts.ARCHIVE)
    with stopping_at(archive):
        night(archive)
    for _ in range(2):
        bucket_counts = sorted(map(tuple, night(archive).collect()))
        assert bucket_counts == [
            ("2026-04", 1, 0, 1, 0, 0, 1),
            ("2026-07", 1, 1, 0, 1, 1, 0),
        ]
        assert collect_values(table("live").read(), "content") == ["text 3"]
        assert collect_values(
            table("expired", layouts.REMOVED_ROWS).read(), "content"
        ) == ["text 2"]


def test_nightly_job_fails_if_row_counts_do_not_reconcile(table, night, monkeypatch):
    monkeypatch.setattr(Table, "remove_where", lambda *args, **kwargs: None)
    with pytest.raises(VerificationError, match="balance"):
        night(table("archive", layouts.ARCHIVE))


def test_only_edited_chart_requires_source(spark, tmp_path):
    def read_missing_source():
        return read_dataset(spark, tmp_path / "gone", schemas.MESSAGES)

    with pytest.raises(UnreadableInputError):
        read_missing_source()
    messages_df = make_df(spark, [message()])
    tally = Tally.of(messages_df, "room_1")
    chart_names = {
        "top_rooms",
        "top_users",
        "device",
        "msg_type",
        "hour",
        "hot_room_buckets",
    }
    charts_df = reporting.write_charts(tally, read_missing_source, tmp_path)
    assert (
        set(collect_values(charts_df, "chart"))
        == chart_names
        == {path.name for path in tmp_path.iterdir()}
    )

    assert set(
        collect_values(
            reporting.write_charts(tally, lambda: messages_df, tmp_path), "chart"
        )
    ) == {*chart_names, "edited"}
    assert (
        set(
            collect_values(
                reporting.write_charts(tally, read_missing_source, tmp_path), "chart"
            )
        )
        == chart_names
    )
    assert [
        spark.read.parquet(str(tmp_path / name)).count() for name in ("edited", "hour")
    ] == [0, 24]


def test_full_run_stops_at_failed_stage_and_completes_on_rerun(
    spark, tmp_path, source, caplog
):
    def simulate_crash(*args):
        raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(lifecycle, "export_cold", simulate_crash)
        full_run.run_all(source, stopwords(spark), tmp_path, RUN_TIME)
    assert is_table(spark, tmp_path / "messages") and not (tmp_path / "charts").exists()
    assert (
        "stage archive failed" in caplog.text
        and "shorter than the archive age" in caplog.text
    )

    counts = dict(
        collect_values(
            full_run.run_all(source, stopwords(spark), tmp_path, RUN_TIME),
            "metric",
            "n",
        )
    )
    expected = {
        "source_rows": 4,
        "migrated_rows": 3,
        "quarantined_rows": 1,
        "archived_rows": 2,
        "tokens": 2,
    }
    assert expected.items() <= counts.items()


def test_archive_verification_detects_missing_stale_and_mismatched_rows(spark, table):
    hour = timedelta(hours=1)
    written_at = message()["written_at"]
    valid_rows = [
        archived(1, JANUARY),
        archived(2, JANUARY, content="later", written_at=written_at + hour),
    ]
    invalid_rows = [
        archived(3, JANUARY, content="other"),
        archived(4, JANUARY, written_at=written_at - hour),
        archived(6, JANUARY, msg_type=None, device="text"),
    ]
    cold_df = make_df(
        spark,
        [
            *(message(index, JANUARY) for index in range(1, 6)),
            message(6, JANUARY, device=None),
        ],
    )
    with pytest.raises(VerificationError, match="^4 cold rows"):
        lifecycle.verify_archived(
            cold_df,
            table("archive", layouts.ARCHIVE, valid_rows + invalid_rows),
            CUTOFF,
        )
