"""Tests that skew-aware operators match their built-in equivalents and spread work across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from chatlake.functions.ids import UNIX_EPOCH_TICKS, make_time_uuid
from chatlake.functions.numbers import floor_to_multiple
from chatlake.operators.ordering import (
    SLICE_SECONDS_CONF,
    SlicedOrder,
    compute_exact_percentiles,
    with_row_number_by_id,
)
from chatlake.operators.ranking import get_top_n_per_group, with_rank
from chatlake.operators.skew import find_hot_keys, repeated_join, salted_join
from chatlake.plans import load_equivalent_sql, get_named_queries
from chatlake.session import overridden
from tests.builders import columns, collect_values
from tests.comparison import assert_same_table, run_sql

SHUFFLE_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture(scope="module")
def rows(spark):
    """Return 3,000 skewed rows, about half of them in one group, with many tied values."""
    rng = random.Random(3)
    groups = [rng.choice(["hot", f"cold {rng.randrange(200)}"]) for _ in range(3000)]
    values = [rng.randint(-300, 300) for _ in groups]
    return columns(spark, id=list(range(3000)), group=groups, value=values)


@pytest.fixture(params=[False, True], ids=["ascending", "descending"])
def orders(request):
    direction = F.desc if request.param else F.asc
    sliced_order = SlicedOrder(
        ["group"], floor_to_multiple("value", 50), ["value", "id"], request.param
    )
    return sliced_order, Window.partitionBy("group").orderBy(
        direction("value"), direction("id")
    )


def test_sliced_position_matches_row_number(rows, orders):
    sliced_order, window = orders
    expected_df = rows.withColumn("n", F.row_number().over(window).cast("long"))
    assert_same_table(sliced_order.with_position(rows, "n"), expected_df)


def test_sliced_running_sum_matches_window_sum(rows, orders):
    sliced_order, window = orders
    expected_df = rows.withColumn("n", F.sum("value").over(window))
    assert_same_table(sliced_order.with_running_sum(rows, "n", "value"), expected_df)


def test_sliced_neighbours_match_lag(rows, orders):
    sliced_order, window = orders
    actual_df = sliced_order.neighbours(rows, ["id"]).select(
        "current.id", F.col("previous.id").alias("before")
    )
    assert_same_table(
        actual_df, rows.select("id", F.lag("id").over(window).alias("before")).dropna()
    )


@pytest.mark.parametrize("ticks_apart", [3000, 0], ids=["one minute", "one instant"])
def test_bulk_loaded_room_is_sorted_across_multiple_tasks(spark, ticks_apart):
    message_id_col = make_time_uuid(
        UNIX_EPOCH_TICKS + F.col("id") * ticks_apart, F.format_string("%015x", "id")
    )
    messages_df = spark.range(200_000).select(
        "id", F.lit("room_1").alias("room_id"), message_id_col.alias("message_id")
    )
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered_df = with_row_number_by_id(messages_df, ["room_id"], "place")
        partition_counts_df = numbered_df.groupBy(F.spark_partition_id()).agg(
            F.count_if(F.expr("place = id + 1")).alias("right")
        )
        partition_sizes = collect_values(partition_counts_df, "right")
    assert sum(partition_sizes) == 200_000 and max(partition_sizes) <= 50_000


def test_exact_percentiles(rows):
    frequencies_df = rows.groupBy("group", "value").count()
    actual_df = compute_exact_percentiles(
        frequencies_df, ["group"], "value", {"p50": 50, "p75": 75}, band_width=40
    )
    percentile_exprs = [
        F.expr(
            f"bigint(percentile_disc({percent / 100}) WITHIN GROUP (ORDER BY value)) AS p{percent}"
        )
        for percent in (50, 75)
    ]
    assert_same_table(actual_df, rows.groupBy("group").agg(*percentile_exprs))


def test_rank_with_ties(rows):
    rank = (
        F.rank().over(Window.partitionBy("group").orderBy(F.desc("value"))).cast("long")
    )
    assert_same_table(
        with_rank(rows, "value", ["group"]), rows.withColumn("place", rank)
    )


@pytest.mark.parametrize("size", [3, 1200])
def test_top_n_per_group(rows, size):
    row_number = (
        F.row_number()
        .over(Window.partitionBy("group").orderBy("value", "id"))
        .cast("long")
    )
    expected_df = rows.withColumn("place", row_number).filter(F.col("place") <= size)
    assert_same_table(
        get_top_n_per_group(rows, ["group"], ["value", "id"], size), expected_df
    )


def test_only_keys_exceeding_partition_size_are_hot(rows):
    assert collect_values(
        find_hot_keys(rows.groupBy("group").count(), ["group"]), "group"
    ) == ["hot"]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    lookup_df = columns(
        spark, group=["hot", "hot", "cold 1", "absent"], extra=[1, 2, 3, 4]
    )
    with overridden(spark, SHUFFLE_JOIN_SETTINGS):
        assert_same_table(
            salted_join(rows, lookup_df, ["group"], how),
            rows.join(lookup_df, "group", how),
        )


def test_salted_join_spreads_hot_key_across_partitions(spark, rows):
    def get_max_partition_size(joined_df):
        return max(
            collect_values(joined_df.groupBy(F.spark_partition_id()).count(), "count")
        )

    group_sizes_df = rows.groupBy("group").agg(F.count("*").alias("size"))
    with overridden(spark, SHUFFLE_JOIN_SETTINGS):
        assert get_max_partition_size(rows.join(group_sizes_df, "group")) > 1400
        assert (
            get_max_partition_size(salted_join(rows, group_sizes_df, ["group"])) < 500
        )
        with repeated_join(
            rows, ["group"], find_hot_keys(group_sizes_df, ["group"], "size")
        ) as join:
            assert get_max_partition_size(join(group_sizes_df)) < 500
            assert_same_table(join(group_sizes_df), rows.join(group_sizes_df, "group"))


@pytest.mark.parametrize(
    "query",
    ["message_id_times", "room_peak_insert_rate", "serve_page_requests", "reply_times"],
)
def test_slice_width_does_not_change_result(spark, awkward_dir, query):
    with overridden(spark, {SLICE_SECONDS_CONF: "7"}):
        actual_df = get_named_queries()[query](spark, awkward_dir)
    assert_same_table(actual_df, run_sql(awkward_dir, load_equivalent_sql(query)))
