"""Skew-resistant window operations for groups that are too large for one task.

A window partitioned by room sends the busiest room to a single task. To avoid this, each group is
split into consecutive slices of its sort order, usually ten minutes long. Window functions run within
each slice, and one aggregate row per slice propagates state across slices. Group-wide windows only
process those aggregates, whose count depends on the time range rather than the message volume. Slices
that are oversized because of a bulk load or a stuck clock are split further by row count.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chatlake.functions.ids import TICKS_PER_SECOND, id_ticks
from chatlake.functions.numbers import (
    ColumnOrName,
    to_column,
    floor_to_multiple,
    zero_if_null,
    integer_divide,
)
from chatlake.operators.skew import find_hot_keys
from chatlake.sources.scratch import materialize

SLICE_SECONDS_CONF = "spark.chatlake.sliceSeconds"
# Parts are hash-partitioned, so many small parts are needed to balance the load across tasks.
_PARTS_PER_TASK = 16


def get_slice_seconds(df: DataFrame) -> int:
    """Return the slice duration in seconds from the session config, defaulting to ten minutes."""
    return int(df.sparkSession.conf.get(SLICE_SECONDS_CONF, "600"))


def get_slice_ticks(df: DataFrame) -> int:
    """Return :func:`get_slice_seconds` converted to message ID ticks."""
    return get_slice_seconds(df) * TICKS_PER_SECOND


@dataclass(frozen=True)
class SlicedOrder:
    """A per-group sort order, split into slices that can be processed in parallel.

    ``slice_of`` must be non-decreasing in ``order``. Neither it nor the group columns may be null.
    """

    group: Sequence[str]
    slice_of: Column
    order: Sequence[ColumnOrName]
    descending: bool = False

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add a ``_slice`` struct with each row's slice and a part number that splits skewed slices.

        A slice is skewed if it exceeds the average partition size, so there are fewer skewed slices than
        partitions. Their rows go through a distributed sort, are split into parts by row count, and are
        materialized so that every consumer sees the same part numbers.
        """
        slice_keys = [*self.group, "_slice"]
        sliced_df = df.withColumn("_slice", self.slice_of)
        parts_df = sliced_df.withColumn("_part", F.lit(0))
        counts_df = sliced_df.groupBy(*slice_keys).count()
        hot_keys_df = find_hot_keys(counts_df, [*slice_keys, "count"])
        if hot_keys := hot_keys_df.collect():
            rows_per_task = max(row["count"] // row["_salts"] for row in hot_keys)
            hot_keys_df = F.broadcast(
                df.sparkSession.createDataFrame(hot_keys, hot_keys_df.schema).select(
                    *slice_keys
                )
            )
            skewed_df = sliced_df.join(hot_keys_df, slice_keys, "left_semi")
            part_id = integer_divide(
                F.monotonically_increasing_id(),
                max(rows_per_task // _PARTS_PER_TASK, 1),
            )
            skewed_df = materialize(
                skewed_df.orderBy(*self.group, *self.order).withColumn("_part", part_id)
            )
            parts_df = parts_df.join(hot_keys_df, slice_keys, "left_anti").unionByName(
                skewed_df
            )
        return parts_df.withColumn("_slice", F.struct("_slice", "_part")).drop("_part")

    def with_position(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        return self._carried(
            df, output_col, F.row_number().over(self._inside()), F.count("*")
        )

    def with_running_sum(
        self, df: DataFrame, output_col: str, value_col: ColumnOrName
    ) -> DataFrame:
        """Add a per-group running sum of an integer column, including the current row."""
        running_window = self._inside().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self._carried(
            df, output_col, F.sum(value_col).over(running_window), F.sum(value_col)
        )

    def neighbours(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return each pair of consecutive rows in a group as ``previous`` and ``current`` structs."""
        sliced_df = self.sliced(df).withColumn("current", F.struct(*columns))
        within_slice_df = sliced_df.select(
            *self.group,
            F.lag("current").over(self._inside()).alias("previous"),
            "current",
        )
        first_by, last_by = (
            (F.max_by, F.min_by) if self.descending else (F.min_by, F.max_by)
        )
        sort_key = F.struct(*self.order)
        boundaries_df = sliced_df.groupBy(*self.group, "_slice").agg(
            first_by("current", sort_key).alias("_first"),
            last_by("current", sort_key).alias("_last"),
        )
        cross_slice_df = boundaries_df.select(
            *self.group, F.lag("_last").over(self._across()), "_first"
        )
        return within_slice_df.union(cross_slice_df).filter(
            F.col("previous").isNotNull()
        )

    def _carried(
        self, df: DataFrame, output_col: str, window_expr: Column, subtotal: Column
    ) -> DataFrame:
        slice_keys = [*self.group, "_slice"]
        sliced_df = self.sliced(df)
        preceding_window = self._across().rowsBetween(Window.unboundedPreceding, -1)
        offsets_df = (
            sliced_df.groupBy(*slice_keys)
            .agg(subtotal.alias("_subtotal"))
            .select(
                *slice_keys,
                zero_if_null(F.sum("_subtotal").over(preceding_window)).alias(
                    "_offset"
                ),
            )
        )
        joined_df = sliced_df.withColumn(output_col, window_expr).join(
            offsets_df, slice_keys
        )
        return joined_df.select(
            *df.columns, (F.col(output_col) + F.col("_offset")).alias(output_col)
        )

    def _directed(self, parts: Sequence[ColumnOrName]) -> list[Column]:
        return [
            to_column(column).desc() if self.descending else to_column(column)
            for column in parts
        ]

    def _inside(self) -> WindowSpec:
        return Window.partitionBy(*self.group, "_slice").orderBy(
            *self._directed(self.order)
        )

    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy(*self._directed(["_slice"]))


def with_row_number_by_id(
    messages_df: DataFrame,
    group_cols: Sequence[str],
    output_col: str,
    newest_first: bool = False,
) -> DataFrame:
    """Add a 1-based row number per group, ordered by the timestamp in the message ID, then by ID."""
    slice_id = integer_divide("_ticks", get_slice_ticks(messages_df))
    order = SlicedOrder(group_cols, slice_id, ["_ticks", "message_id"], newest_first)
    return order.with_position(
        messages_df.withColumn("_ticks", id_ticks()), output_col
    ).drop("_ticks")


def compute_exact_percentiles(
    frequencies_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    band_width: int,
) -> DataFrame:
    """Compute exact nearest-rank percentiles for each group.

    ``frequencies_df`` has one row per group and integer value, with a ``count``. Counts are summed per
    band of values to locate the band containing each percentile. Only those bands are sorted, so no
    task sorts more than ``band_width`` values of a group.
    """
    band_keys = [*group_cols, "_band"]
    banded_df = frequencies_df.withColumn(
        "_band", floor_to_multiple(value_col, band_width)
    )
    group_window = Window.partitionBy(*group_cols)
    band_totals_df = (
        banded_df.groupBy(*band_keys)
        .agg(F.sum("count").alias("_rows"))
        .withColumn(
            "_before",
            F.sum("_rows").over(group_window.orderBy("_band")) - F.col("_rows"),
        )
        .withColumn("_all", F.sum("_rows").over(group_window))
    )

    def reaches_percentile(row_count: Column, percent: int | Column) -> Column:
        return (F.col("_before") + row_count) * 100 >= F.col("_all") * percent

    target_bands_df = band_totals_df.filter(
        F.exists(
            F.lit(list(percentiles.values())),
            lambda percent: reaches_percentile(F.col("_rows"), percent)
            & ~reaches_percentile(F.lit(0), percent),
        )
    )
    cum_count = F.sum("count").over(Window.partitionBy(*band_keys).orderBy(value_col))
    aggs = [
        F.min(
            F.when(reaches_percentile(F.col("_so_far"), percent), F.col(value_col))
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return (
        banded_df.join(target_bands_df, band_keys)
        .withColumn("_so_far", cum_count)
        .groupBy(*group_cols)
        .agg(*aggs)
    )
