"""Shared utilities for streaming jobs: sources, checkpointing and micro-batch processing.

No job sets a watermark on a message's event time. Client clocks can be off by years and old versions
are replayed months later, so a watermark would drop valid writes. State is stored off-heap in RocksDB.

A micro-batch never scans the full history. When rows only supersede each other, it appends the new
versions. When it needs earlier rows, their table is partitioned by week or shard and only the
relevant partitions are read.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from chatlake.errors import VerificationError
from chatlake.functions.numbers import ColumnOrName, integer_divide
from chatlake.functions.times import MICROS_PER_SECOND, window_start_micros
from chatlake.session import overridden, get_shuffle_partitions
from chatlake.sources.readers import UNTYPED_FORMATS, apply_schema, infer_columns
from chatlake.sources.schemas import TEXT, build_schema
from chatlake.sources.scratch import cached
from chatlake.sources.tables import Layout, Table

REDELIVERY_HORIZON_CONF = "spark.chatlake.redeliveryHorizon"
# Columns used only for ordering or partitioning; they are excluded from job results.
INTERNAL_COLUMNS = ("write_id", "shard", "week", "last_week")

_WEEK_SECONDS = 7 * 24 * 3600
_FILE_FORMATS = ("parquet", "orc", *UNTYPED_FORMATS)
_FILE_OPTIONS = {
    "recursiveFileLookup": "true",
    "header": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Default to RocksDB if no state store is set. In local mode, cap state partitions at the core count."""
    settings = {
        name: value
        for name, value in _ROCKSDB_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    if spark.sparkContext.master.startswith("local"):
        num_partitions = min(
            get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        settings["spark.sql.shuffle.partitions"] = str(num_partitions)
    return settings


def read_stream(
    spark: SparkSession,
    folder: str | None,
    schema: StructType,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
    derived: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a stream from a directory or any other streaming source and apply the declared schema.

    A message broker needs no ``folder``; pass its address in ``options``. ``derived`` maps declared
    columns to SQL expressions over the source columns.

    Source columns are inferred from the files present at startup, and a missing column is an error.
    To allow a sparse JSON key, derive it from itself. For an empty directory, the declared schema is assumed.
    """
    reader = spark.readStream.format(format)
    options = dict(options or {})
    if format in _FILE_FORMATS:
        options = _FILE_OPTIONS | options
        default_columns = {
            field.name: TEXT if format in UNTYPED_FORMATS else field.dataType
            for field in schema
        }
        columns = infer_columns(spark, str(folder), format, options) or default_columns
        if format == "json":
            columns |= dict.fromkeys(derived or (), TEXT)
        reader = reader.schema(build_schema(**columns))
    return apply_schema(
        reader.options(**options).load(folder and str(folder)), schema, format, derived
    )


def week_number(time: ColumnOrName) -> Column:
    """Return the number of whole weeks since the Unix epoch, used as a partition value."""
    return integer_divide(
        window_start_micros(time, _WEEK_SECONDS), _WEEK_SECONDS * MICROS_PER_SECOND
    )


def deduplicate_writes(writes: DataFrame) -> DataFrame:
    """Deduplicate writes by ``write_id``, no matter how late they are redelivered.

    If the broker bounds the redelivery delay, set ``spark.chatlake.redeliveryHorizon`` (e.g. ``7 days``)
    to evict older ids from state. The watermark uses arrival time, so no write is dropped as late data.
    """
    horizon = writes.sparkSession.conf.get(REDELIVERY_HORIZON_CONF, None)
    if horizon is None:
        return writes.dropDuplicates(["write_id"])
    watermarked_df = writes.withColumn("_arrived", F.current_timestamp()).withWatermark(
        "_arrived", horizon
    )
    return watermarked_df.dropDuplicatesWithinWatermark(["write_id"]).drop("_arrived")


def get_or_create_output_table(
    stream: DataFrame, folder: str, layout: Layout, name: str = "result"
) -> Table:
    """Return a job's table, creating it empty if missing so it can be read before the first batch."""
    table = Table(stream.sparkSession, f"{folder}/{name}", layout)
    if not table.version:
        table.publish()
    return table


def is_batch_applied(table: Table, batch_id: int) -> bool:
    """Return whether the table's ``batch`` note equals ``batch_id``; raise if it records a later batch.

    Spark replays the last batch after a failure, so non-idempotent writes must check this first.
    """
    last_batch_id = table.notes.get("batch", -1)
    if last_batch_id > batch_id:
        raise VerificationError(
            f"{table.path} is ahead of the checkpoint, which must have been reset"
        )
    return last_batch_id == batch_id


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and its micro-batch handler.

    ``folder`` contains the checkpoint and the job's ``tables``. The first table holds the result.
    """

    stream: DataFrame
    folder: str
    tables: tuple[Table, ...]
    handle: Callable[[DataFrame, int], None]
    output_mode: str = "append"

    def start(self, every_seconds: int | None = None) -> StreamingQuery:
        """Start the query with a processing-time trigger, or ``availableNow`` if no interval is given."""
        spark = self.stream.sparkSession
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._run_batch)
        )
        if every_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{every_seconds} seconds")
        with overridden(spark, _get_state_store_settings(spark)):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all input available since the last checkpoint, then stop and return the result."""
        self.start().awaitTermination()
        return self.result()

    def result(self) -> DataFrame:
        """Return the current result without internal columns."""
        return self.tables[0].read().drop(*INTERNAL_COLUMNS)

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # count() fully evaluates the stateful operators once, regardless of what the handler reads.
        with cached(batch_df):
            if batch_df.count():
                with overridden(
                    batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
                ):
                    self.handle(batch_df, batch_id)


def replay(
    log_df: DataFrame,
    offset_col: str,
    build_job: Callable[[DataFrame, str], StreamJob],
    folder: str,
) -> DataFrame:
    """Replay a stored log through a streaming job, with one restart, and return the result.

    The log is split into thirds by ``offset_col``. One job processes the first two and stops. A new
    job recovers solely from the state in ``folder`` and processes the last third.
    """
    spark = log_df.sparkSession
    input_dir = f"{folder}/inbox"
    boundaries = log_df.approxQuantile(offset_col, [1 / 3, 2 / 3], 0.01)
    delivery = sum(
        ((F.col(offset_col) > boundary).cast("int") for boundary in boundaries),
        F.lit(0),
    )
    split_df = log_df.withColumn("delivery", delivery)

    split_df.filter("delivery < 2").write.partitionBy("delivery").parquet(
        f"{input_dir}/early"
    )
    num_files = len(
        spark.read.schema(log_df.schema).parquet(f"{input_dir}/early").inputFiles()
    )
    read_options = {"maxFilesPerTrigger": str(max(math.ceil(num_files / 2), 1))}
    build_job(
        read_stream(spark, input_dir, log_df.schema, options=read_options), folder
    ).catch_up()

    split_df.filter("delivery = 2").write.partitionBy("delivery").parquet(
        f"{input_dir}/late"
    )
    return build_job(read_stream(spark, input_dir, log_df.schema), folder).catch_up()
