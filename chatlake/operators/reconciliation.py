"""Exact row-level reconciliation of the room-keyed source with the bucketed target."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.operators.migration import with_bucket
from chatlake.sources.schemas import PARTITION_KEY, ROW_KEY, VALUE_COLUMNS


def _compare_by_key(source: DataFrame, target: DataFrame) -> DataFrame:
    """Full outer join source and target on the row key, adding a ``status`` that is null for matching rows."""
    values = F.struct(*VALUE_COLUMNS)
    expected = with_bucket(source).select(*ROW_KEY, values.alias("source"))
    joined = expected.join(
        target.select(*ROW_KEY, values.alias("target")), list(ROW_KEY), "full"
    )
    source_values = F.col("source")
    target_values = F.col("target")
    differing_columns = (
        F.when(~source_values[name].eqNullSafe(target_values[name]), name)
        for name in VALUE_COLUMNS
    )
    status = (
        F.when(target_values.isNull(), "missing_in_target")
        .when(source_values.isNull(), "only_in_target")
        .when(F.col("differing") != "", "different")
    )
    return joined.withColumn(
        "differing", F.concat_ws(",", *differing_columns)
    ).withColumn("status", status)


def differences(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the keys where source and target differ. Write times are ignored, as a migration resets them."""
    differing_columns = F.when(
        F.col("status") == "different", F.col("differing")
    ).alias("differing_columns")
    mismatches = _compare_by_key(source, target).filter(F.col("status").isNotNull())
    return mismatches.select(*ROW_KEY, "status", differing_columns)


def compute_partition_progress(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compute source and target row counts per room and month, and whether the partition is in sync."""
    return (
        _compare_by_key(source, target)
        .groupBy(*PARTITION_KEY)
        .agg(
            F.count("source").alias("source_rows"),
            F.count("target").alias("target_rows"),
            (F.count("status") == 0).alias("in_sync"),
        )
    )
