"""Intermediate tables for one operator run, deleted as soon as they are no longer needed."""

from pyspark.sql import DataFrame, SparkSession

from chatlake.session import overridden
from chatlake.sources.scratch import new_scratch_path

_STEP_SETTINGS = {
    # Once a step is written, nothing reads its shuffle files again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Rows may hold whole documents or blocks of records, so limit Arrow batches by byte size.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
# By default Parquet first checks the row group size after 100 rows, and a reader may buffer a whole group.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


class Workspace:
    """A new scratch directory under ``spark.checkpoint.dir``, with one Parquet table per step."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self._folder = new_scratch_path(spark, purpose)
        self._steps: list[DataFrame] = []

    def store(self, df: DataFrame, large_rows: bool = False) -> DataFrame:
        """Write ``df`` and read it back to truncate its lineage. Set ``large_rows`` for megabyte-sized rows."""
        path = f"{self._folder}/{len(self._steps)}"
        with overridden(self.spark, _STEP_SETTINGS):
            df.write.options(
                **(_LARGE_ROW_PARQUET_OPTIONS if large_rows else {})
            ).parquet(path)
        self._steps.append(self.spark.read.schema(df.schema).parquet(path))
        return self._steps[-1]

    def release(self, *tables: DataFrame) -> None:
        """Delete tables written by :meth:`store`. They must not be read afterwards."""
        hadoop_path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")
        for table in tables:
            path = hadoop_path(f"{self._folder}/{self._steps.index(table)}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def release_all_but(self, *retained_tables: DataFrame) -> None:
        """Delete every table in this workspace except ``retained_tables``."""
        self.release(*(table for table in self._steps if table not in retained_tables))
