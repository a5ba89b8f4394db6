"""Tests that streaming jobs match their batch results despite out-of-order data, duplicates and failures."""

import json
import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from chatlake.errors import SchemaMismatchError, VerificationError
from chatlake.plans import load_equivalent_sql
from chatlake.plans.dataset import Dataset
from chatlake.session import overridden
from chatlake.sources import schemas
from chatlake.sources.tables import Table
from chatlake.streaming import ingest, monitors, runner, sessions, text
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import (
    NOON,
    RUN_TIME,
    make_arrow_table,
    make_df,
    id_at,
    lexicon,
    message,
    stopwords,
    collect_values,
)
from tests.comparison import assert_same_table, run_sql
from tests.failures import SimulatedCrash, stopping_at

JOBS = {
    "stream_ingest_feed": lambda dataset: ingest.ingest_feed,
    "stream_cutover_upsert": lambda dataset: partial(
        ingest.cutover, snapshot=dataset.source()
    ),
    "stream_latest_messages": lambda dataset: ingest.first_pages,
    "stream_room_counts": lambda dataset: monitors.room_counts,
    "stream_hot_room_alerts": lambda dataset: monitors.hot_room_alerts,
    "stream_late_writes": lambda dataset: monitors.late_writes,
    "stream_edit_delays": lambda dataset: monitors.edit_delays,
    "stream_user_sessions": lambda dataset: sessions.user_sessions,
    "stream_top_terms": lambda dataset: partial(
        text.top_terms, stopwords=dataset.stopwords()
    ),
    "stream_sentiment": lambda dataset: partial(
        text.room_moods, stopwords=dataset.stopwords(), lexicon=dataset.lexicon()
    ),
}


class MicroBatchDriver:
    """Feeds micro-batches to a streaming job, rebuilding the job from persisted state for each batch."""

    def __init__(self, spark, folder, build_job, schema=schemas.WRITES):
        self.spark = spark
        self.folder = folder
        self.build = build_job
        self.schema = schema
        self.inbox = folder / "inbox"
        self.inbox.mkdir()

    def deliver(self, *rows) -> runner.StreamJob:
        file_index = len(list(self.inbox.iterdir()))
        pq.write_table(
            make_arrow_table(rows, self.schema), self.inbox / f"{file_index}.parquet"
        )
        return self.job()

    def job(self) -> runner.StreamJob:
        return self.build(
            runner.read_stream(self.spark, self.inbox, self.schema), str(self.folder)
        )


def run_roughly(spark, data_dir, folder, query):
    """Run a job on shuffled input, injecting one crash after a batch is published and one before its last table is."""
    is_feed = query == "stream_ingest_feed"
    records = generate_edge_case_tables()[
        "message_feed" if is_feed else "message_writes"
    ]
    random.Random(5).shuffle(records)
    build_job = JOBS[query](Dataset(spark, data_dir))
    driver = MicroBatchDriver(
        spark, folder, build_job, schemas.FEED if is_feed else schemas.WRITES
    )
    driver.deliver(*records[0::3]).catch_up()

    job = driver.deliver(*records[1::3])

    def handle_then_crash(batch_df, batch_id):
        job.handle(batch_df, batch_id)
        raise SimulatedCrash("stopped on purpose")

    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        replace(job, handle=handle_then_crash).catch_up()
    driver.job().catch_up()

    # Fail on the last table the batch writes, so the other tables are ahead of it on restart.
    job = driver.deliver(*records[2::3])
    has_state_table = query in ("stream_user_sessions", "stream_sentiment")
    with stopping_at(job.tables[-1 if has_state_table else 0]):
        job.catch_up()
    driver.job().catch_up()
    return folder


@pytest.fixture(scope="module")
def rough_runs(spark, awkward_dir, tmp_path_factory):
    pool = ThreadPoolExecutor(5)
    job_dirs = {query: tmp_path_factory.mktemp(query) for query in JOBS}
    yield {
        query: pool.submit(run_roughly, spark.newSession(), awkward_dir, folder, query)
        for query, folder in job_dirs.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", JOBS)
def test_arrival_order_duplicates_and_failures_do_not_change_result(
    spark, awkward_dir, rough_runs, query
):
    result_df = (
        Table(spark, rough_runs[query].result() / "result")
        .read()
        .drop(*runner.INTERNAL_COLUMNS)
    )
    expected = run_sql(awkward_dir, load_equivalent_sql(query))
    assert len(expected) > 0
    assert_same_table(result_df, expected)


@pytest.mark.parametrize(
    ("query", "output", "name", "statement"),
    [
        (
            "stream_late_writes",
            "late",
            "write_id",
            """SELECT DISTINCT write_id FROM message_writes
               WHERE is_edited IS NOT TRUE AND sent_at < written_at - INTERVAL 1 HOUR""",
        ),
        (
            "stream_cutover_upsert",
            "quarantine",
            "write_id",
            """SELECT DISTINCT write_id FROM message_writes WHERE sent_at IS NULL
               UNION ALL SELECT NULL FROM chat_messages WHERE sent_at IS NULL""",
        ),
        (
            "stream_ingest_feed",
            "rejected",
            "record_id",
            f"SELECT record_id FROM ({load_equivalent_sql('validate_message_feed')}) WHERE reject_reason NOTNULL",
        ),
    ],
    ids=["late", "quarantine", "rejected"],
)
def test_side_outputs_contain_each_row_exactly_once(
    spark, awkward_dir, rough_runs, query, output, name, statement
):
    stored_df = Table(spark, rough_runs[query].result() / output).read()
    assert_same_table(stored_df.select(name), run_sql(awkward_dir, statement))


def write(number, offset_minutes=0, **overrides):
    return message(
        number,
        NOON + timedelta(minutes=offset_minutes),
        **{"write_id": number} | overrides,
    )


def test_late_message_merges_two_sessions(spark, tmp_path):
    driver = MicroBatchDriver(spark, tmp_path, sessions.user_sessions)
    separate_df = driver.deliver(write(1), write(2, 60, room_id="room_2")).catch_up()
    assert collect_values(separate_df, "writes") == [1, 1]
    merged_df = driver.deliver(write(3, 30), write(1)).catch_up()
    assert [tuple(row) for row in merged_df.collect()] == [
        ("user_1", NOON, NOON + timedelta(hours=1), 3, 2)
    ]


def test_edit_moves_sentiment_score_to_new_hourly_window(spark, tmp_path):
    sentiment_lexicon = lexicon(spark, ("good", 2), ("bad", -1))
    driver = MicroBatchDriver(
        spark,
        tmp_path,
        partial(text.room_moods, stopwords=stopwords(spark), lexicon=sentiment_lexicon),
    )
    sentiment_df = driver.deliver(write(1, content="good")).catch_up()
    assert collect_values(sentiment_df, "window_start", "score_sum") == [(NOON, 2)]
    sentiment_df = driver.deliver(
        write(1, 61, write_id=2, content="bad", written_at=RUN_TIME)
    ).catch_up()
    assert collect_values(sentiment_df, "window_start", "score_sum") == [
        (NOON + timedelta(hours=1), -1)
    ]


def test_term_outside_top_n_retains_count_across_batches(spark, tmp_path):
    join_based_stopwords = stopwords(spark, "the", inline_limit=0)
    driver = MicroBatchDriver(
        spark, tmp_path, partial(text.top_terms, stopwords=join_based_stopwords, size=1)
    )
    top_terms_df = driver.deliver(
        write(1, content="the the the tea tea jam")
    ).catch_up()
    assert collect_values(top_terms_df, "term", "occurrences") == [("tea", 2)]
    top_terms_df = driver.deliver(write(2, content="jam jam")).catch_up()
    assert collect_values(top_terms_df, "term", "occurrences") == [("jam", 3)]


@pytest.mark.parametrize(
    "job",
    [partial(monitors.hot_room_alerts, threshold=2), monitors.edit_delays],
    ids=["alerts", "edits"],
)
def test_redelivery_horizon_drops_duplicates_but_keeps_late_writes(
    spark, tmp_path, job
):
    driver = MicroBatchDriver(spark, tmp_path, job)
    original = write(1, written_at=NOON)
    edit = write(1, write_id=2, written_at=NOON, is_edited=True)
    with overridden(spark, {runner.REDELIVERY_HORIZON_CONF: "1 hour"}):
        assert (
            driver.deliver(original, original, write(3, written_at=RUN_TIME))
            .catch_up()
            .isEmpty()
        )
        result_df = driver.deliver(original, edit).catch_up()
    if job is monitors.edit_delays:
        assert collect_values(result_df, "edit_write_id", "original_write_id") == [
            (2, 1)
        ]
    else:
        assert collect_values(result_df, "writes") == [2, 2]


def test_room_counts_deduplicate_write_ids_within_redelivery_horizon(spark, tmp_path):
    driver = MicroBatchDriver(spark, tmp_path, monitors.room_counts)
    with overridden(spark, {runner.REDELIVERY_HORIZON_CONF: "1 hour"}):
        query = driver.deliver(write(1), write(1), write(2, is_edited=True)).start()
        query.awaitTermination()
        counts_df = driver.deliver(
            write(1), write(3), write(4, user_id=None)
        ).catch_up()
    assert "dedupeWithinWatermark" in {
        state.operatorName for state in query.lastProgress.stateOperators
    }
    assert collect_values(counts_df, "inserts", "edits", "users") == [(3, 1, 1)]


@pytest.mark.parametrize("format", ["parquet", "json", "csv"])
def test_missing_column_raises_unless_derived(spark, tmp_path, format):
    renamed_df = make_df(spark, [write(1)], schemas.WRITES).withColumnRenamed(
        "sent_at", "timestamp"
    )
    renamed_df.coalesce(1).write.save(str(tmp_path / "inbox"), format, header=True)
    read = partial(
        runner.read_stream, spark, tmp_path / "inbox", schemas.WRITES, format
    )
    with pytest.raises(SchemaMismatchError, match="missing columns: sent_at$"):
        read()
    counts_df = monitors.room_counts(
        read(derived={"sent_at": "timestamp"}), str(tmp_path)
    ).catch_up()
    assert collect_values(counts_df, "window_start", "inserts") == [(NOON, 1)]


@pytest.mark.parametrize("format", ["parquet", "orc", "json", "csv"])
def test_read_stream_accepts_empty_dir(spark, tmp_path, format):
    assert (
        runner.read_stream(spark, tmp_path, schemas.WRITES, format).schema
        == schemas.WRITES
    )


def test_sparse_json_field_is_read_when_derived_from_itself(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    writes_df = make_df(spark, [write(1), write(2, is_edited=True)], schemas.WRITES)
    writes_df.filter("write_id = 1").drop("is_edited").write.json(input_dir)
    stream = runner.read_stream(
        spark, input_dir, schemas.WRITES, "json", derived={"is_edited": "is_edited"}
    )
    writes_df.filter("write_id = 2").write.json(input_dir, mode="append")
    assert collect_values(
        monitors.room_counts(stream, str(tmp_path)).catch_up(), "inserts", "edits"
    ) == [(1, 1)]


def test_reset_checkpoint_fails_instead_of_skipping_batches(spark, tmp_path):
    table = Table(spark, tmp_path, monitors.EDIT_DELAYS)
    table.publish(batch=5)
    assert runner.is_batch_applied(table, 5) and not runner.is_batch_applied(table, 6)
    with pytest.raises(VerificationError):
        runner.is_batch_applied(table, 0)


def test_restart_does_not_reload_snapshot(spark, tmp_path):
    def make_cutover_builder(*snapshot_rows):
        return partial(
            ingest.cutover, snapshot=make_df(spark, snapshot_rows, schemas.MESSAGES)
        )

    driver = MicroBatchDriver(spark, tmp_path, make_cutover_builder(message(1)))
    assert collect_values(driver.job().catch_up(), "content") == ["text 1"]
    driver.build = make_cutover_builder(message(2))
    assert collect_values(driver.deliver(write(3)).catch_up(), "content") == [
        "text 1",
        "text 3",
    ]


def test_job_runs_with_processing_time_trigger(spark, tmp_path):
    driver = MicroBatchDriver(spark, tmp_path, monitors.room_counts)
    driver.deliver(write(1)).catch_up()
    job = driver.deliver(write(2), write(3, 60))
    query = job.start(every_seconds=1)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_values(job.tables[0].read(), "inserts") == [1, 2]


def history_then_one_write(spark, data_dir, folder, query):
    """Process a batch while all unrelated history files are corrupted; return the results before and after."""

    def make_write(write_id, timestamp, **overrides):
        return (
            message(
                0,
                timestamp,
                write_id=write_id,
                message_id=id_at(timestamp, write_id),
                written_at=timestamp,
            )
            | overrides
        )

    history = [
        make_write(write_id, NOON - timedelta(weeks=write_id % 6))
        for write_id in range(150)
    ]
    history.append(make_write(150, NOON, sent_at=None))
    new_records = [
        make_write(151, RUN_TIME, room_id="room_2"),
        make_write(152, RUN_TIME, room_id="room_2", sent_at=None),
    ]
    schema = schemas.WRITES
    if query == "stream_ingest_feed":
        schema = schemas.FEED
        for record in history + new_records:
            payload = json.dumps(
                record, default=lambda timestamp: f"{timestamp.isoformat()}Z"
            )
            record.update(
                record_id=record["write_id"],
                received_at=record["written_at"],
                payload=payload,
            )

    driver = MicroBatchDriver(
        spark, folder, JOBS[query](Dataset(spark, data_dir)), schema
    )
    before_df = driver.deliver(*history).catch_up()
    file_backups = {
        path: path.read_bytes() for path in folder.glob("*/data/**/*.parquet")
    }
    for path in file_backups:
        path.write_bytes(b"spoiled on purpose")
    job = driver.deliver(*new_records)
    job.start().awaitTermination()
    for path, content in file_backups.items():
        path.write_bytes(content)
    return before_df, job.result()


def test_batch_does_not_read_or_rewrite_unrelated_history(
    spark, awkward_dir, tmp_path_factory
):
    # The two excluded jobs store a few rows per day, which every batch overwrites.
    queries = [
        query
        for query in JOBS
        if query not in ("stream_late_writes", "stream_top_terms")
    ]
    cases = [
        (spark.newSession(), awkward_dir, tmp_path_factory.mktemp(query), query)
        for query in queries
    ]
    with ThreadPoolExecutor(4) as pool:
        for query, (before_df, after_df) in zip(
            queries, pool.map(history_then_one_write, *zip(*cases))
        ):
            assert set(before_df.inputFiles()) <= set(after_df.inputFiles()), query
            assert before_df.exceptAll(after_df).isEmpty(), query
