"""End-to-end pipeline: profile, migrate, archive, report and clean."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.functions.numbers import total
from chatlake.jobs import lifecycle, migrate, reporting
from chatlake.jobs.timing import timed
from chatlake.operators.reports import Tally, aggregate_metrics, union_named_tables
from chatlake.operators.wordlists import Stopwords
from chatlake.sources import layouts
from chatlake.sources.schemas import HOT_ROOM, PARTITION_KEY
from chatlake.sources.tables import Table


def run_all(
    source: DataFrame,
    stopwords: Stopwords,
    output_dir: str,
    run_time: datetime,
    months_old: int = layouts.ARCHIVE_AFTER_MONTHS,
    write_mode: str = "optimized",
    hot_room: str = HOT_ROOM,
) -> DataFrame:
    """Run all stages, writing to subdirectories of ``output_dir``, and return metrics on their outputs.

    Stops at the first failure. Every stage is idempotent, so a rerun completes the work.
    """
    spark = source.sparkSession
    target = Table(spark, f"{output_dir}/messages", layouts.BUCKETED, write_mode)
    quarantine = Table(spark, f"{output_dir}/quarantine", layouts.QUARANTINED_MESSAGES)
    lifecycle.warn_if_rows_expire_first(run_time, months_old, target.layout.ttl_seconds)

    with timed("stage profile"):
        profile = reporting.write_profile(source, f"{output_dir}/profile")
    with timed("stage migrate"):
        migrate.migrate(source, target, quarantine, run_time)
    messages = target.read()
    with timed("stage archive"):
        archive = lifecycle.export_cold(
            messages, f"{output_dir}/archive", run_time, months_old
        )
    with timed("stage report"):
        charts = reporting.write_charts(
            Tally.of(messages, hot_room), lambda: source, f"{output_dir}/charts"
        )
    with timed("stage text"):
        cleaned = reporting.write_cleaned(messages, stopwords, f"{output_dir}/cleaned")

    row_count = F.count("*")
    migration_metrics = aggregate_metrics(
        messages, migrated_rows=row_count, partitions=F.count_distinct(*PARTITION_KEY)
    )
    stage_metrics = {
        "profile": aggregate_metrics(
            profile.filter(F.col("section") == "total"), source_rows=total("n")
        ),
        "migrate": migration_metrics.union(
            aggregate_metrics(quarantine.read(), quarantined_rows=row_count)
        ),
        "archive": aggregate_metrics(
            archive, archived_rows=row_count, months=F.count_distinct("year", "month")
        ),
        "report": aggregate_metrics(charts, chart_rows=row_count),
        "text": aggregate_metrics(
            cleaned,
            cleaned_rows=row_count,
            empty_rows=F.count_if(F.col("token_count") == 0),
            tokens=total("token_count"),
        ),
    }
    return union_named_tables(stage_metrics, "stage")
