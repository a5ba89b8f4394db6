"""Store intermediate results under ``spark.checkpoint.dir`` so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chatlake.errors import ChatlakeError


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ChatlakeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="chatlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared scratch folder."""
    return f"{_get_scratch_root(spark)}/chatlake-{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage, for results that are read several times."""
    _get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, read_as: StructType | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, truncating its lineage like :func:`checkpoint`.

    This enables column pruning and gives joins accurate size statistics before any shuffle, so
    the data is broadcast only if it is below Spark's broadcast threshold.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(read_as or rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
