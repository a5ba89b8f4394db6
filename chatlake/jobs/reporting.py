"""Jobs that write the data profile, the chart tables and the cleaned text."""

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from chatlake.errors import ChatlakeError
from chatlake.operators import cleaning, profiling, reports
from chatlake.operators.wordlists import Stopwords
from chatlake.sources.files import Folder
from chatlake.sources.results import save
from chatlake.sources.schemas import ROW_KEY

log = logging.getLogger(__name__)


def write_profile(source: DataFrame, path: str) -> DataFrame:
    """Log the source schema and write it alongside the data profile."""
    log.info("source schema:\n%s", source.schema.treeString())
    profile_df = save(profiling.profile(source), path)
    Folder(source.sparkSession, path).publish(
        "_source_schema.txt", source.schema.toDDL().encode()
    )
    return profile_df


def write_charts(
    aggregates: reports.Tally, read_source: Callable[[], DataFrame], output_dir: str
) -> DataFrame:
    """Write one table per chart under ``output_dir`` and return their union.

    The source may no longer exist after a migration. Only the edits chart needs it, so if the
    source is unreadable that chart is skipped and any previous output for it is emptied. The charts
    are independent and are written concurrently.
    """

    def write_chart(name: str, chart_df: DataFrame) -> DataFrame:
        return save(chart_df, f"{output_dir}/{name}")

    spark = aggregates.counts.sparkSession
    charts = aggregates.charts()
    with ThreadPoolExecutor(len(charts)) as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(spark)(write_chart), name, chart_df
            )
            for name, chart_df in charts.items()
        }
    saved_charts = {name: future.result() for name, future in futures.items()}
    try:
        saved_charts["edited"] = write_chart(
            "edited", reports.build_edited_chart(read_source())
        )
    except (ChatlakeError, PySparkException, Py4JJavaError) as error:
        log.warning("leaving out the chart of edits: %s", error)
        if Folder(spark, output_dir).exists("edited"):
            write_chart("edited", saved_charts["hour"].limit(0))
    return reports.union_named_tables(saved_charts, "chart")


def write_cleaned(bucketed_df: DataFrame, stopwords: Stopwords, path: str) -> DataFrame:
    """Write each message's key, author, tokens and cleaned text."""
    cleaned_df = cleaning.clean(bucketed_df, stopwords)
    return save(
        cleaned_df.select(*ROW_KEY, "user_id", "tokens", "clean_text", "token_count"),
        path,
    )
