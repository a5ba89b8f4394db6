"""Subcommand handlers. Each handler's docstring is used as its CLI help text."""

from argparse import Namespace
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chatlake.cli.options import (
    INBOX_OPTIONS,
    SOURCE_OPTIONS,
    STREAM_JOBS,
    TARGET_OPTIONS,
    parse_typed_parameters,
)
from chatlake.functions.times import archive_cutoff
from chatlake.jobs import lifecycle, load, migrate, reporting
from chatlake.jobs.full_run import run_all
from chatlake.models.pretrained import segment_with_pretrained
from chatlake.operators import cleaning, reconciliation, reports
from chatlake.operators.lifecycle import with_archive_partitions
from chatlake.operators.wordlists import Compounds, Lexicon, Stopwords
from chatlake.plans import get_named_queries
from chatlake.sources import layouts, schemas
from chatlake.sources.readers import repartition_small_input, read_dataset, read_lines
from chatlake.sources.results import save
from chatlake.sources.synthetic import synthetic_messages
from chatlake.sources.tables import Layout, Table, is_table
from chatlake.streaming.runner import read_stream

Command = Callable[[SparkSession, Namespace], None]
COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def command(name: str, *options: str) -> Callable[[Command], Command]:
    """Register the decorated function as a subcommand with the given options."""

    def register(handler: Command) -> Command:
        COMMANDS[name] = (handler, options)
        return handler

    return register


def _read_source(
    spark: SparkSession, args: Namespace, schema: StructType = schemas.MESSAGES
) -> DataFrame:
    options = dict(args.source_option)
    derived_columns = dict(args.source_column)
    return read_dataset(
        spark, args.source, schema, args.source_format, options, derived_columns
    )


def _read_target(spark: SparkSession, args: Namespace) -> DataFrame:
    options = dict(args.target_option)
    derived_columns = dict(args.target_column)
    return read_dataset(
        spark,
        args.target,
        schemas.BUCKETED_MESSAGES,
        args.target_format,
        options,
        derived_columns,
    )


def _open_target_table(
    spark: SparkSession, args: Namespace, write_mode: str = "optimized", **overrides
) -> Table:
    """Open a new or existing bucketed table, keeping its layout if a streaming job created it."""
    stored = Table(spark, args.target).layout if is_table(spark, args.target) else None
    layout = (
        stored
        if stored in (layouts.STREAM_TARGET, layouts.CUTOVER)
        else replace(layouts.BUCKETED, **overrides)
    )
    return Table(spark, args.target, layout, write_mode)


def _open_target_subtable(
    spark: SparkSession, args: Namespace, name: str, layout: Layout
) -> Table:
    return Table(spark, f"{args.target}/{name}", layout)


def _load_stopwords(spark: SparkSession, path: str) -> Stopwords:
    return Stopwords(read_lines(spark, path, "raw_line"))


def _show(df: DataFrame) -> None:
    df.show(100, truncate=60)


@command("generate", "--target", "--count", "--run-time", "--param")
def run_generate(spark: SparkSession, args: Namespace) -> None:
    """Populate a room-keyed table with synthetic messages, skewed towards one hot room."""
    options = parse_typed_parameters(synthetic_messages, args.param)
    messages = synthetic_messages(spark, args.count, args.run_time, **options)
    Table(spark, args.target, layouts.ROOM_KEYED).upsert(messages)


@command("load", *SOURCE_OPTIONS, "--target")
def run_load(spark: SparkSession, args: Namespace) -> None:
    """Load raw broker records into a room-keyed table; invalid ones go to TARGET/rejected."""
    rejected = _open_target_subtable(spark, args, "rejected", layouts.REJECTED_RECORDS)
    load.load(
        _read_source(spark, args, schemas.FEED),
        Table(spark, args.target, layouts.ROOM_KEYED),
        rejected,
    )


@command("import", "kind", *SOURCE_OPTIONS, "--target")
def run_import(spark: SparkSession, args: Namespace) -> None:
    """Upsert existing bucketed rows, unchanged, into a live table or an archive that jobs can update."""
    source = _read_source(spark, args, schemas.BUCKETED_MESSAGES)
    if args.kind == "archive":
        Table(spark, args.target, layouts.ARCHIVE).upsert(
            with_archive_partitions(source)
        )
    else:
        _open_target_table(spark, args).upsert(source)


@command("profile", *SOURCE_OPTIONS, "--output-dir")
def run_profile(spark: SparkSession, args: Namespace) -> None:
    """Report the source's schema, size, nulls, time range and busiest rooms."""
    _show(reporting.write_profile(_read_source(spark, args), args.output_dir))


@command(
    "migrate",
    *SOURCE_OPTIONS,
    "--target",
    "--run-time",
    "--mode",
    "--ttl-seconds",
    "--buckets-per-step",
)
def run_migrate(spark: SparkSession, args: Namespace) -> None:
    """Copy the source into a table keyed by room and month; rows without a timestamp go to TARGET/quarantine."""
    source = _read_source(spark, args)
    target = _open_target_table(
        spark, args, args.mode, ttl_seconds=args.ttl_seconds or layouts.TTL_SECONDS
    )
    quarantine = _open_target_subtable(
        spark, args, "quarantine", layouts.QUARANTINED_MESSAGES
    )
    if args.buckets_per_step:
        migration = migrate.ResumableMigration(
            source, target, quarantine, args.run_time
        )
        migration.complete(args.buckets_per_step)
    else:
        migrate.migrate(source, target, quarantine, args.run_time)
    print(
        f"{target.read().count()} rows in the target, {quarantine.read().count()} quarantined"
    )


@command(
    "migrate-to-store",
    *SOURCE_OPTIONS,
    "--store-format",
    "--store-option",
    "--store-time-column",
    "--quarantine",
    "--mode",
)
def run_migrate_to_store(spark: SparkSession, args: Namespace) -> None:
    """Copy the source, with month buckets, into a keyed store through its connector."""
    source = _read_source(spark, args)
    options = dict(args.store_option)
    quarantine = Table(spark, args.quarantine, layouts.QUARANTINED_MESSAGES)
    migrate.migrate_to_store(
        source,
        quarantine,
        args.store_format,
        options,
        args.mode,
        args.store_time_column,
    )


@command("catch-up", *SOURCE_OPTIONS, "--target", "--since")
def run_catch_up(spark: SparkSession, args: Namespace) -> None:
    """Apply the source rows written since the last run to the target."""
    target = _open_target_table(spark, args)
    if args.since:
        migrate.set_watermark(target, args.since)
    quarantine = _open_target_subtable(
        spark, args, "quarantine", layouts.QUARANTINED_MESSAGES
    )
    _show(
        migrate.catch_up(_read_source(spark, args), target, quarantine)
        .groupBy("action")
        .count()
    )


@command("apply-writes", *SOURCE_OPTIONS, "--target")
def run_apply_writes(spark: SparkSession, args: Namespace) -> None:
    """Merge a log of inserts and edits into the target using last-write-wins."""
    target = _open_target_table(spark, args)
    quarantine = _open_target_subtable(
        spark, args, "quarantined_writes", layouts.QUARANTINED_WRITES
    )
    migrate.merge_write_log(
        _read_source(spark, args, schemas.WRITES), target, quarantine
    )


@command("reconcile", *SOURCE_OPTIONS, *TARGET_OPTIONS, "--output-dir")
def run_reconcile(spark: SparkSession, args: Namespace) -> None:
    """Save every message that differs between source and target."""
    target = _read_target(spark, args)
    differences = save(
        reconciliation.differences(_read_source(spark, args), target), args.output_dir
    )
    _show(differences.groupBy("status").count())


@command("repair", "--target")
def run_repair(spark: SparkSession, args: Namespace) -> None:
    """Move rows to the month bucket of their send time; duplicates go to TARGET/removed."""
    migrate.repair(
        Table(spark, args.target),
        _open_target_subtable(spark, args, "removed", layouts.REMOVED_ROWS),
    )


@command(
    "archive", *SOURCE_OPTIONS, "--output-dir", "--months-old", "--run-time", "--merge"
)
def run_archive(spark: SparkSession, args: Namespace) -> None:
    """Export the cold messages of a bucketed table to Parquet, partitioned by year and month."""
    bucketed = _read_source(spark, args, schemas.BUCKETED_MESSAGES)
    if args.merge:
        archive = Table(spark, args.output_dir, layouts.ARCHIVE)
        lifecycle.merge_cold(
            bucketed, archive, archive_cutoff(args.run_time, args.months_old)
        )
        archived = archive.read()
    else:
        archived = lifecycle.export_cold(
            bucketed, args.output_dir, args.run_time, args.months_old
        )
    print(f"{archived.count()} rows in the archive")


@command("move-cold", "--target", "--archive", "--months-old", "--run-time")
def run_move_cold(spark: SparkSession, args: Namespace) -> None:
    """Archive cold messages, delete them from the target and list the superseded files."""
    cutoff = archive_cutoff(args.run_time, args.months_old)
    live = Table(spark, args.target)
    archive = Table(spark, args.archive, layouts.ARCHIVE)
    print(*lifecycle.move_cold(live, archive, cutoff), sep="\n")


@command("purge", "--target", "--run-time", "--ttl-seconds")
def run_purge(spark: SparkSession, args: Namespace) -> None:
    """Move rows past their TTL to TARGET/expired and list the superseded files."""
    expired = _open_target_subtable(spark, args, "expired", layouts.REMOVED_ROWS)
    print(
        *lifecycle.purge(
            Table(spark, args.target), expired, args.run_time, args.ttl_seconds
        ),
        sep="\n",
    )


@command(
    "restore",
    "--archive",
    "--target",
    "--first-month",
    "--last-month",
    "--run-time",
    "--ttl-seconds",
)
def run_restore(spark: SparkSession, args: Namespace) -> None:
    """Restore a range of archived months without overwriting live rows."""
    archive = read_dataset(spark, args.archive, schemas.ARCHIVED_MESSAGES)
    live = _open_target_table(spark, args)
    month_range = args.first_month, args.last_month
    restored = lifecycle.restore(
        archive, live, *month_range, args.run_time, args.ttl_seconds
    )
    _show(restored.groupBy("outcome").count())


@command(
    "nightly",
    *SOURCE_OPTIONS,
    "--target",
    "--archive",
    "--run-time",
    "--months-old",
    "--ttl-seconds",
)
def run_nightly(spark: SparkSession, args: Namespace) -> None:
    """Apply a write log, archive cold rows, purge expired rows and reconcile row counts."""
    bucket_counts = lifecycle.nightly(
        _read_source(spark, args, schemas.WRITES),
        live=_open_target_table(spark, args),
        archive=Table(spark, args.archive, layouts.ARCHIVE),
        expired=_open_target_subtable(spark, args, "expired", layouts.REMOVED_ROWS),
        quarantine=_open_target_subtable(
            spark, args, "quarantined_writes", layouts.QUARANTINED_WRITES
        ),
        run_time=args.run_time,
        months_old=args.months_old,
        ttl_seconds=args.ttl_seconds,
    )
    _show(bucket_counts.orderBy("bucket_id"))


@command("report", *TARGET_OPTIONS, *SOURCE_OPTIONS, "--output-dir", "--hot-room")
def run_report(spark: SparkSession, args: Namespace) -> None:
    """Save the chart tables and the summary of a bucketed table."""
    aggregates = reports.Tally.of(_read_target(spark, args), args.hot_room)
    reporting.write_charts(
        aggregates, lambda: _read_source(spark, args), f"{args.output_dir}/charts"
    )
    _show(save(aggregates.summary(), f"{args.output_dir}/summary"))


@command(
    "clean",
    *SOURCE_OPTIONS,
    "--stopwords",
    "--compounds",
    "--segmenter",
    "--output-dir",
)
def run_clean(spark: SparkSession, args: Namespace) -> None:
    """Clean the text of a bucketed table, preserving compound words if a list or segmenter is given."""
    stopwords = _load_stopwords(spark, args.stopwords)
    messages = repartition_small_input(
        _read_source(spark, args, schemas.BUCKETED_MESSAGES), *schemas.MESSAGE_KEY
    )
    if args.segmenter:
        save(
            segment_with_pretrained(messages, args.segmenter, stopwords),
            args.output_dir,
        )
    elif args.compounds:
        compounds = Compounds(read_lines(spark, args.compounds, "entry"))
        save(cleaning.segment(messages, compounds, stopwords), args.output_dir)
    else:
        reporting.write_cleaned(messages, stopwords, args.output_dir)


@command(
    "full-run",
    *SOURCE_OPTIONS,
    "--stopwords",
    "--output-dir",
    "--run-time",
    "--months-old",
    "--mode",
    "--hot-room",
)
def run_everything(spark: SparkSession, args: Namespace) -> None:
    """Profile, migrate, archive, report and clean, stopping at the first stage that fails."""
    inputs = _read_source(spark, args), _load_stopwords(spark, args.stopwords)
    _show(
        run_all(
            *inputs,
            args.output_dir,
            args.run_time,
            args.months_old,
            args.mode,
            args.hot_room,
        )
    )


@command(
    "stream",
    "job",
    *INBOX_OPTIONS,
    "--output-dir",
    "--every-seconds",
    "--rewrite",
    "--param",
)
def run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job; its snapshot, stopwords and lexicon parameters are given as paths."""
    build_job = STREAM_JOBS[args.job]
    readers = {
        "snapshot": lambda path: read_dataset(spark, path, schemas.MESSAGES),
        "stopwords": lambda path: _load_stopwords(spark, path),
        "lexicon": lambda path: Lexicon(
            read_dataset(spark, path, schemas.LEXICON_ENTRIES)
        ),
    }
    options = {
        name: readers[name](value) if name in readers else value
        for name, value in parse_typed_parameters(build_job, args.param).items()
    }
    schema = schemas.FEED if args.job == "ingest-feed" else schemas.WRITES
    source_args = args.inbox_format, dict(args.inbox_option), dict(args.inbox_column)
    job = build_job(
        read_stream(spark, args.inbox, schema, *source_args), args.output_dir, **options
    )
    if args.rewrite:
        for table in job.tables:
            table.replace(table.read())
    job.start(args.every_seconds).awaitTermination()


@command("query", "name", "--data-dir", "--param", "--save-to")
def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a directory of tables."""
    query = get_named_queries()[args.name]
    result = query(spark, args.data_dir, **parse_typed_parameters(query, args.param))
    if args.save_to:
        save(result, args.save_to)
    else:
        _show(result)
