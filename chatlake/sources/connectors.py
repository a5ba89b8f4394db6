"""Spark connector writes to stores such as Cassandra, where an append is an upsert by key."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"

# Connector settings for the optimized write mode: larger batches, more concurrent writes, and
# a keep-alive long enough to reuse connections between tasks.
CASSANDRA_TUNING = {
    "spark.cassandra.output.batch.size.bytes": "65536",
    "spark.cassandra.output.concurrent.writes": "10",
    "spark.cassandra.connection.keepAliveMS": "10000",
}


def build_write_options(
    format: str, options: Mapping[str, str], write_mode: str
) -> dict[str, str]:
    """Return the connector defaults for ``write_mode``, overridden by the caller's options."""
    use_tuning = write_mode == "optimized" and format == CASSANDRA_FORMAT
    return {**(CASSANDRA_TUNING if use_tuning else {}), **options}


def append_to_store(
    df: DataFrame,
    format: str,
    options: Mapping[str, str],
    write_mode: str = "optimized",
) -> None:
    """Append rows to the store directly from each task, without a shuffle.

    Hosts are configured per write, so the source and target can be different clusters.
    """
    df.write.format(format).options(
        **build_write_options(format, options, write_mode)
    ).save(mode="append")
