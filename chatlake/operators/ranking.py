"""Top-N, ranking and deduplication operators that avoid sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlake.functions.numbers import ColumnOrName, to_column
from chatlake.operators.skew import salted_join
from chatlake.session import get_shuffle_partitions
from chatlake.sources.scratch import materialize


def top(df: DataFrame, order_by: Sequence[ColumnOrName], size: int) -> DataFrame:
    """Return the top ``size`` rows with their row number as ``place``. Each task emits only its local top N."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return df.orderBy(*order_by).limit(size).withColumn("place", row_number)


def get_top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnOrName], size: int
) -> DataFrame:
    """Return the top ``size`` rows of each group with their row number as ``place``.

    Spark's window group limit keeps only ``size`` rows per group in each task before the shuffle, which
    limits skew. For sizes above that optimisation's threshold, a salted pass pre-filters the rows instead.
    """

    def limit_per_group(
        candidates: DataFrame, *partition_by: ColumnOrName
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return candidates.withColumn("place", row_number).filter(F.col("place") <= size)

    spark = df.sparkSession
    if size > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        df = limit_per_group(
            df,
            *group_by,
            F.pmod(F.xxhash64(*df.columns), F.lit(get_shuffle_partitions(spark)))
        )
    return limit_per_group(df, *group_by).withColumn(
        "place", F.col("place").cast("long")
    )


def most_frequent(df: DataFrame, column: str, size: int) -> DataFrame:
    """Return a column's most frequent values with ``count`` and ``place``. Ties sort by value, nulls last."""
    return top(
        df.groupBy(column).count(), [F.desc("count"), F.asc_nulls_last(column)], size
    )


def leader(count_column: ColumnOrName, *columns: str) -> Column:
    """Build an argmax aggregate: a struct of ``columns`` and the count (``rows``) from the highest-count row.

    Ties are broken by the smallest values of ``columns``. Rows where the first of them is null are ignored.
    """
    candidate = F.struct(
        (-to_column(count_column)).alias("order"),
        *columns,
        to_column(count_column).alias("rows")
    )
    return F.min(F.when(F.col(columns[0]).isNotNull(), candidate))


def with_rank(
    df: DataFrame, count_column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add each row's rank by descending count as ``place``, handling ties like SQL ``RANK``.

    Ranks are computed over the distinct counts. Counts that sum to N have fewer than
    sqrt(2N) distinct values, about 1.4 million for a trillion messages.
    """
    df = materialize(df)
    join_keys = [*within, count_column]
    tie_counts = df.groupBy(*join_keys).agg(F.count("*").alias("_ties"))
    running_count = F.sum("_ties").over(
        Window.partitionBy(*within).orderBy(F.desc(count_column))
    )
    ranks = tie_counts.withColumn("place", running_count - F.col("_ties") + 1)
    return salted_join(df, ranks, join_keys, fact_count="_ties").select(
        *df.columns, "place"
    )


def get_latest_per_key(
    df: DataFrame, key_columns: Sequence[str], version_columns: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest version. Nulls rank below all other values."""
    order_by = [to_column(column).desc_nulls_last() for column in version_columns]
    return get_top_n_per_group(df, key_columns, order_by, 1).drop("place")
