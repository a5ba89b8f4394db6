"""Tests for the physical plan properties that let queries scale to large tables."""

import re

import pytest

from chatlake.operators import lifecycle, reports, serving
from chatlake.plans import get_named_queries
from chatlake.plans.dataset import Dataset, create_scratch_table
from chatlake.sources import layouts
from tests.builders import CUTOFF


@pytest.fixture
def explained(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plan_of(spark, data_root, explained):
    return lambda name: explained(
        get_named_queries()[name](spark, str(data_root / "sf0.001"))
    )


@pytest.fixture(scope="module")
def bucketed(spark, data_root):
    return Dataset(spark, str(data_root / "sf0.001")).bucketed()


def test_page_query_prunes_partitions_and_avoids_shuffle(spark, bucketed, explained):
    stored_df = create_scratch_table(spark, layouts.BUCKETED, bucketed).read()
    plan = explained(serving.page(stored_df, "room_1", "2026-07"))
    assert re.search(r"PartitionFilters: .*bucket_id.*2026-07", plan)
    assert "EqualTo(room_id,room_1)" in plan
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_restore_prunes_archive_partitions_by_month(spark, bucketed, explained):
    archive = create_scratch_table(
        spark, layouts.ARCHIVE, lifecycle.cold_rows(bucketed, CUTOFF)
    )
    plan = explained(
        lifecycle.filter_archive_months(archive.read(), "2025-10", "2025-12")
    )
    assert re.search(r"PartitionFilters: .*year.*month", plan)


def test_charts_and_summary_share_one_scan(bucketed, explained):
    assert (
        explained(reports.count_dimension_values(bucketed, "room_999")).count(
            "ReadSchema"
        )
        == 1
    )
    tally = reports.Tally.of(bucketed, "room_999")
    for report_df in (tally.summary(), *tally.charts().values()):
        assert not set(report_df.inputFiles()) & set(bucketed.inputFiles())


def test_cutoff_filter_is_pushed_down(bucketed, explained):
    assert "LessThan(sent_at," in explained(lifecycle.cold_rows(bucketed, CUTOFF))


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (
            "messages_by_type_and_device",
            "In(msg_type, [file,image]), In(device, [desktop,web])",
        ),
        ("expired_messages", "LessThanOrEqual(written_at,"),
    ],
)
def test_filters_are_pushed_down(plan_of, query, pushed):
    assert pushed in plan_of(query)


@pytest.mark.parametrize(
    "query",
    [
        "partition_skew_before_after",
        "message_id_times",
        "room_overview",
        "chat_sessions",
        "daily_activity",
    ],
)
def test_key_and_timestamp_queries_prune_content_column(plan_of, query):
    scans = re.findall("ReadSchema: .*", plan_of(query))
    assert scans and not any("content" in scan for scan in scans)


@pytest.mark.parametrize(
    "query",
    [
        "latest_messages_per_room",
        "sample_messages_for_review",
        "room_word_clouds",
        "trending_terms",
    ],
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, query):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(query))


@pytest.mark.parametrize(
    "query",
    [
        "term_counts",
        "word_cloud_terms",
        "room_sentiment_trend",
        "trending_terms",
        "cleaning_effects",
    ],
)
def test_text_is_tokenized_once_in_jvm(plan_of, query):
    plan = plan_of(query)
    assert plan.count(",  $1 ,") == 1
    assert "Python" not in plan and "Join" not in plan


@pytest.mark.parametrize(
    "query", ["message_id_times", "page_cursor_index", "room_peak_insert_rate"]
)
def test_room_windows_use_slices(plan_of, query):
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe", plan_of(query)
    )
    assert windows and all("slice" in window for window in windows)


@pytest.mark.parametrize(
    "query",
    [
        "serve_page_requests",
        "archive_backlog_by_run_date",
        "hot_room_verdicts",
        "user_activity_heatmap",
    ],
)
def test_queries_avoid_cartesian_and_nested_loop_joins(plan_of, query):
    assert not re.search("CartesianProduct|NestedLoopJoin", plan_of(query))
