"""Tests that sketch estimates stay within their error bounds of the exact values."""

import pytest
from pyspark.sql import functions as F

from chatlake.operators import sketches
from chatlake.plans import reports
from tests.builders import make_df, message
from tests.comparison import run_sql


@pytest.fixture(params=["large", "awkward_dir", "empty_dir"])
def folder(request, data_root):
    return (
        str(data_root / "sf0.1")
        if request.param == "large"
        else request.getfixturevalue(request.param)
    )


def query_exact_rows(data_dir, statement) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in run_sql(data_dir, statement).columns))
    )


def test_distinct_counts(spark, folder):
    expected = query_exact_rows(
        folder,
        """SELECT bucket_id, count(*), count(DISTINCT room_id), count(DISTINCT user_id),
                  count(DISTINCT (room_id, message_id))
           FROM bucketed_messages GROUP BY ROLLUP (bucket_id)""",
    )
    actual = {
        row[0]: row[1:]
        for row in reports.approx_distinct_counts(spark, folder).collect()
    }
    assert len(actual) == len(expected)
    for bucket, row_count, *distinct_counts in expected:
        assert actual[bucket][0] == row_count
        for estimate, count in zip(actual[bucket][1:], distinct_counts):
            assert abs(estimate - count) <= (max(0.05 * count, 2) if count else 0)


def test_rolling_users(spark, folder):
    expected = query_exact_rows(
        folder,
        """SELECT DISTINCT room_id, sent_at::DATE AS day, count(*) OVER (PARTITION BY room_id, day),
                  count(DISTINCT user_id) OVER (PARTITION BY room_id ORDER BY day RANGE 29 PRECEDING)
           FROM bucketed_messages WHERE user_id IS NOT NULL AND sent_at IS NOT NULL""",
    )
    actual = {
        row[:2]: row[2:]
        for row in reports.approx_rolling_active_users(spark, folder).collect()
    }
    assert len(actual) == len(expected)
    for room_id, day, row_count, user_count in expected:
        assert actual[room_id, day] == (
            row_count,
            pytest.approx(user_count, rel=0.05, abs=1),
        )


def test_size_quantiles(spark, folder):
    statement = "SELECT msg_type, list(strlen(content)) FROM bucketed_messages WHERE content IS NOT NULL"
    sizes_by_type = dict(query_exact_rows(folder, f"{statement} GROUP BY 1"))
    actual = reports.approx_size_quantiles(spark, folder).collect()
    assert len(actual) == 4 * len(sizes_by_type)
    for msg_type, per_mille, row_count, estimate in actual:
        sizes = sizes_by_type[msg_type]
        assert row_count == len(sizes) and estimate in sizes
        assert (
            sum(size < estimate for size in sizes) * 1000 <= (per_mille + 1) * row_count
        )
        assert (
            sum(size <= estimate for size in sizes) * 1000
            >= (per_mille - 1) * row_count
        )


def assert_hot_keys(actual, exact_counts, total_rows):
    estimates = {(row.dimension, row.item): row.estimated_rows for row in actual}
    assert all(row.total_rows == total_rows for row in actual)
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * total_rows
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.005 * total_rows
        assert abs(estimate - exact_counts[key]) <= 0.0025 * total_rows


def test_hot_keys(spark, folder):
    expected = query_exact_rows(
        folder,
        """SELECT 'room', room_id, count(*) FROM chat_messages GROUP BY 2
           UNION ALL
           SELECT 'user', user_id, count(*) FROM chat_messages WHERE user_id IS NOT NULL GROUP BY 2""",
    )
    total_rows = sum(count for dimension, _, count in expected if dimension == "room")
    actual = reports.approx_hot_keys(spark, folder).collect()
    assert_hot_keys(actual, {row[:2]: row[2] for row in expected}, total_rows)


def test_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    room_col = F.expr(
        "CASE WHEN id < 5000 THEN 'early' WHEN id % 201 = 0 THEN 'lukewarm' ELSE string(id) END"
    )
    user_col = F.expr(
        "CASE WHEN id % 100 = 0 THEN 'steady' WHEN id % 2 = 0 THEN string(id) END"
    )
    df = spark.range(500_000).select(
        room_col.alias("room_id"), user_col.alias("user_id")
    )
    exact_counts = {("room", "early"): 5000, ("user", "steady"): 5000}
    assert_hot_keys(sketches.find_frequent_keys(df).collect(), exact_counts, 500_000)


def test_hot_keys_when_all_user_ids_are_null(spark):
    df = make_df(spark, [message(user_id=None)])
    assert [tuple(row) for row in sketches.find_frequent_keys(df).collect()] == [
        ("room", "room_1", 1, 1)
    ]
