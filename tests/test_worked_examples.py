"""Test named queries on small synthetic inputs against hand-calculated results."""

import math
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import count, pairwise

import pytest

from chatlake.plans import lifecycle, migration, profiling, reports, serving, text
from tests.awkward_tables import write_tables
from tests.builders import CUTOFF, MICROSECOND, NOON, RUN_TIME, id_at, message

JUNE = datetime(2026, 6, 1)
JULY = datetime(2026, 7, 1)
SEPTEMBER = datetime(2026, 9, 1)
MONDAY = datetime(2026, 7, 13)
DAY = timedelta(days=1)
ID_COUNTER = count()


def rows(
    num_rows: int = 1, room: str = "a", sent_at: datetime | None = NOON, **overrides
) -> list[dict]:
    """Build messages that differ only in their IDs."""
    return [
        message(
            next(ID_COUNTER), sent_at, room_id=room, **{"content": "hi"} | overrides
        )
        for _ in range(num_rows)
    ]


def texts(*contents: str | None, **overrides) -> list[dict]:
    return [row for content in contents for row in rows(content=content, **overrides)]


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a query on the given tables, with the stopword "the" and a two-term lexicon."""
    word_list_tables = {
        "stopword_lines": [{"raw_line": "the"}],
        "sentiment_lexicon": [
            {"term": "good", "score": 2},
            {"term": "bad", "score": -2},
        ],
    }

    def run_query(query, **tables) -> list[tuple]:
        result_rows = query(
            spark, write_tables(tmp_path, word_list_tables | tables)
        ).collect()
        return sorted(
            map(tuple, result_rows),
            key=lambda row: [(value is None, value) for value in row],
        )

    return run_query


def test_source_quality_checks(result):
    duplicate_id = id_at(JUNE)
    messages = [
        *rows(sent_at=None, user_id=None, content=" \t", message_id=duplicate_id),
        *rows(room="b", device="iOS", content=None, message_id=duplicate_id),
        *rows(msg_type=None, device=None, content="", written_at=NOON),
        *rows(written_at=NOON - MICROSECOND),
    ]
    assert result(profiling.source_quality_checks, chat_messages=messages) == [
        ("blank_text", 2, 2, 0.5),
        ("id_in_several_rooms", 2, 2, 0.5),
        ("missing_sent_at", 1, 1, 0.25),
        ("missing_user", 1, 1, 0.25),
        ("sent_after_write", 1, 1, 0.25),
        ("unknown_device", 2, 2, 0.5),
        ("unknown_msg_type", 1, 1, 0.25),
    ]


def test_bucketing_reduces_max_partition_size_but_may_increase_skew(result):
    messages = (
        rows(4, "a", JULY)
        + rows(1, "a", JULY - MICROSECOND)
        + rows(1, "a", None)
        + rows(2, "b")
    )
    assert result(profiling.partition_skew_before_after, chat_messages=messages) == [
        ("room", 2, 2, 6, 2, 6, 1.5, 0.75),
        ("room_month", 4, 1, 4, 1, 4, 2.0, 0.5),
    ]


def test_room_with_exactly_one_percent_of_rows_is_hot(result):
    messages = (
        rows(195, "a")
        + rows(1, "b", JULY)
        + rows(1, "b", JUNE)
        + rows(2, "c", None)
        + rows(1, "d")
    )
    assert result(profiling.hot_room_verdicts, chat_messages=messages) == [
        ("a", 195, 0.975, 1, "2026-07", 195, True),
        ("b", 2, 0.01, 2, "2026-06", 1, False),
        ("c", 2, 0.01, 0, None, 0, False),
    ]


def test_bucket_grain_comparison_handles_year_boundary_and_page_limit(result):
    new_year = datetime(2026, 1, 1)
    year_end = new_year - MICROSECOND
    messages = (
        rows(50, "a", new_year)
        + rows(1, "a", year_end)
        + rows(1, "b", new_year)
        + rows(1, "b", year_end)
    )
    assert result(
        profiling.bucket_grain_comparison, chat_messages=messages + rows(1, "c", None)
    ) == [
        ("day", 4, 50, 3, 1.5, 2),
        ("hour", 4, 50, 3, 1.5, 2),
        ("month", 4, 50, 3, 1.5, 2),
        ("week", 2, 51, 0, 1.0, 1),
        ("year", 4, 50, 3, 1.5, 2),
    ]


def test_largest_partitions_rank_by_bytes_and_break_ties_by_key(result):
    null_fields = {"user_id": None, "msg_type": None, "device": None}
    messages = texts("éé", "x", None, room="b", **null_fields) + texts(
        "abcde", **null_fields
    )
    messages += rows(room="c", user_id="u", content="hi")
    assert result(profiling.largest_partitions, bucketed_messages=messages) == [
        ("a", "2026-07", 2, 1, 5, 5, 0.75),
        ("b", "2026-07", 3, 3, 5, 4, 1.0),
        ("c", "2026-07", 1, 1, 10, 10, 0.5),
    ]


def test_daily_hottest_partition_uses_message_id_timestamp(result):
    inserts = [
        ("b", JULY),
        ("b", JULY),
        ("a", JULY),
        ("a", JULY),
        ("b", JULY - MICROSECOND),
    ]
    messages = [
        message(0, None, room_id=room, message_id=id_at(ts, n))
        for n, (room, ts) in enumerate(inserts)
    ]
    assert result(profiling.daily_hottest_partition, bucketed_messages=messages) == [
        (date(2026, 6, 30), 1, 1, "b", "2026-07", 1, 1.0),
        (date(2026, 7, 1), 4, 2, "a", "2026-07", 2, 0.5),
    ]


def test_peak_minute_window_includes_start_and_excludes_end(result):
    ticks_per_minute = 600_000_000
    ticks_by_room = {
        "a": [7, ticks_per_minute + 7, 2 * ticks_per_minute + 7],
        "b": [0, 15, 15, ticks_per_minute + 14, ticks_per_minute + 14],
    }
    messages = [
        message(0, None, room_id=room, message_id=id_at(NOON, node, tick))
        for room, room_ticks in ticks_by_room.items()
        for node, tick in enumerate(room_ticks)
    ]
    assert result(profiling.room_peak_insert_rate, chat_messages=messages) == [
        ("a", 3, 1, NOON),
        ("b", 5, 4, NOON + MICROSECOND),
    ]


def test_growth_compares_calendar_months_and_ties_share_rank(result):
    messages = (
        rows(2, "a", JULY - MICROSECOND)
        + rows(3, "a", JULY)
        + rows(1, "a", SEPTEMBER)
        + rows(1, "a", None)
    )
    assert result(
        profiling.room_bucket_growth,
        chat_messages=messages + rows(3, "b") + rows(1, "c"),
    ) == [
        ("a", "2026-06", 2, 0, None, 2, 1),
        ("a", "2026-07", 3, 2, 1.5, 5, 1),
        ("a", "2026-09", 1, 0, None, 6, 1),
        ("b", "2026-07", 3, 0, None, 3, 1),
        ("c", "2026-07", 1, 0, None, 1, 3),
    ]


def test_partitions_are_in_sync_only_if_values_match(result):
    (unchanged,), (changed,), (missing,) = (
        rows(room="a", user_id=None),
        rows(room="b", content=None),
        rows(room="c"),
    )
    source = [unchanged, changed, missing, *rows(room="d", sent_at=None)]
    target = [
        unchanged | {"written_at": None},
        changed | {"content": ""},
        missing | {"bucket_id": "2026-06"},
    ]
    assert result(
        migration.reconcile_partitions, chat_messages=source, bucketed_messages=target
    ) == [
        ("a", "2026-07", 1, 1, True),
        ("b", "2026-07", 1, 1, False),
        ("c", "2026-06", 0, 1, False),
        ("c", "2026-07", 1, 0, False),
    ]


def test_suggests_bucket_from_message_id_when_sent_at_is_null(result):
    unbucketable_rows = rows(
        sent_at=None, message_id=id_at(JULY - MICROSECOND, extra_ticks=9)
    )
    (actual,) = result(
        migration.unbucketable_messages, chat_messages=unbucketable_rows + rows()
    )
    assert (actual[1], *actual[-2:]) == (
        unbucketable_rows[0]["message_id"],
        JULY - MICROSECOND,
        "2026-06",
    )


def test_expiry_forecast(result):
    ttl_cutoff = RUN_TIME - 30 * DAY
    messages = [
        *rows(room="gone", written_at=ttl_cutoff),
        *rows(room="a", written_at=ttl_cutoff + MICROSECOND, content="é"),
        *rows(room="a", written_at=datetime(2026, 10, 2), content=None),
        *rows(room="b", written_at=datetime(2026, 10, 2), content="abc"),
        *rows(room="b", written_at=None),
    ]
    assert result(lifecycle.expiry_forecast, bucketed_messages=messages) == [
        (date(2026, 10, 31), 1, 2, 0, 3),
        (date(2026, 11, 1), 2, 3, 1, 1),
        *((date(2026, 11, day), 0, 0, 0, 1) for day in range(2, 31)),
    ]


def test_archive_backlog_handles_non_monotonic_cutoff(result):
    messages = rows(1, "a", CUTOFF, content="é") + rows(
        1, "b", datetime(2026, 6, 29), content=None
    )
    runs = result(
        lifecycle.archive_backlog_by_run_date,
        bucketed_messages=messages + rows(1, "c", None),
    )
    assert len(runs) == 182
    assert [runs[day] for day in (0, 1, 60, 61)] == [
        (date(2026, 10, 31), CUTOFF, 0, 0, 0),
        (date(2026, 11, 1), datetime(2026, 5, 1, 10, 11, 12), 1, 1, 2),
        (date(2026, 12, 30), datetime(2026, 6, 30, 10, 11, 12), 2, 2, 2),
        (date(2026, 12, 31), datetime(2026, 6, 28, 10, 11, 12), 1, 1, 2),
    ]
    assert all(
        earlier[1] <= later[1]
        for earlier, later in pairwise(sorted(run[1:] for run in runs))
    )


def test_reports_rows_that_expire_before_becoming_archivable(result):
    overrides = {"written_at": datetime(2026, 10, 16)}
    last_cutoff = datetime(2026, 5, 15)
    (archived,) = rows(1, "b", **overrides)
    messages = [
        *rows(1, "a", last_cutoff, **overrides),
        *rows(1, "a", last_cutoff - MICROSECOND, **overrides),
        *rows(1, "a", None, bucket_id="2026-05"),
        *rows(1, "a", last_cutoff, written_at=None),
        *rows(1, "a", last_cutoff, written_at=RUN_TIME - 30 * DAY),
        archived,
    ]
    tables = {
        "bucketed_messages": messages,
        "archived_messages": [archived | {"bucket_id": "2020-01"}],
    }
    assert result(lifecycle.expiring_unarchived, **tables) == [
        ("a", "2026-05", 3, 2, datetime(2026, 11, 15))
    ]


def test_archive_totals_are_additive_but_distinct_counts_are_not(result):
    messages = [
        *rows(
            1,
            "a",
            datetime(2026, 1, 1) - MICROSECOND,
            bucket_id="2026-01",
            content="é",
            is_edited=True,
        ),
        *rows(1, "a", JUNE, content=None, is_edited=None),
        *rows(1, "b", JULY, content="abc", user_id=None),
    ]
    assert result(lifecycle.archive_monthly_report, archived_messages=messages) == [
        ("2025", 1, 1, 1, 1, 2),
        ("2025-12", 1, 1, 1, 1, 2),
        ("2026", 2, 2, 1, 0, 3),
        ("2026-06", 1, 1, 1, 0, 0),
        ("2026-07", 1, 1, 0, 0, 3),
        ("all", 3, 2, 1, 1, 5),
    ]


def test_history_deduplicates_by_live_tier_then_latest_write_then_latest_bucket(result):
    live_rows = [
        message(1, content=None, written_at=None),
        message(2, JUNE, content="dated"),
        message(2, JULY, written_at=None),
        message(3, JUNE),
        message(3, JULY, content="later bucket"),
    ]
    archived_rows = [
        message(0),
        message(1, written_at=RUN_TIME),
        message(1, room_id="room_2"),
    ]
    actual = result(
        serving.history_across_tiers,
        bucketed_messages=live_rows,
        archived_messages=archived_rows,
    )
    assert sorted((row[0], row[-1], row[-2], row[4]) for row in actual) == [
        ("room_1", 1, "archive", "text 0"),
        ("room_1", 2, "live", None),
        ("room_1", 3, "live", "dated"),
        ("room_1", 4, "live", "later bucket"),
        ("room_2", 1, "archive", "text 1"),
    ]


def test_dataset_summary_breaks_ties_by_item_ascending_nulls_last(result):
    messages = [
        row for user in ("u1", "u2", "u3") for row in rows(room="b", user_id=user)
    ]
    messages += rows(room="room_999", user_id="u4", device="iOS") + rows(
        room="room_999", user_id="u5"
    )
    messages += rows(1, "room_999", JUNE, user_id=None, device=None, msg_type=None)
    assert result(reports.dataset_summary, bucketed_messages=messages) == [
        ("device", "iOS", 1),
        ("device", "ios", 4),
        ("device", None, 1),
        ("hot_room_buckets", "all", 2),
        ("largest_room", "b", 3),
        ("msg_type", "text", 5),
        ("msg_type", None, 1),
        ("rooms", "all", 2),
        *(("top_user", f"u{number}", 1) for number in range(1, 6)),
        ("total_rows", "all", 6),
    ]


def test_breakdown_distinguishes_null_values_from_subtotals(result):
    messages = rows(3, is_edited=None) + rows(device=None, user_id=None, is_edited=True)
    actual = result(reports.device_type_breakdown, bucketed_messages=messages)
    assert [row for row in actual if row[0] in ("all", "bucket_id,device")] == [
        ("all", None, None, None, 4, 1, 1, 0.25),
        ("bucket_id,device", "2026-07", "ios", None, 3, 1, 0, 0.0),
        ("bucket_id,device", "2026-07", None, None, 1, 0, 1, 1.0),
    ]
    assert (
        list(sum((Counter({row[0]: row[4]}) for row in actual), Counter()).values())
        == [4] * 8
    )


def test_trailing_week_covers_current_and_six_preceding_days(result):
    messages = [
        *rows(2, "a", JULY, user_id="u1", is_edited=True),
        *rows(1, "a", JULY + 7 * DAY - MICROSECOND, user_id="u2"),
        *rows(1, "a", JULY + 7 * DAY, user_id="u2"),
        *rows(1, "b", JULY + 7 * DAY, user_id=None),
        *rows(1, "b", None, user_id="u3"),
    ]
    assert result(reports.daily_activity, bucketed_messages=messages) == [
        (date(2026, 7, 1), 2, 2, 1, 1, 1, 1, 2 / 7),
        (date(2026, 7, 7), 1, 0, 1, 1, 1, 2, 3 / 7),
        (date(2026, 7, 8), 2, 0, 2, 1, 0, 1, 3 / 7),
    ]


def test_null_sent_at_rows_count_toward_user_rank_but_not_heatmap_cells(result):
    messages = rows(1, "a", MONDAY, user_id="u2") + rows(
        1, "a", MONDAY - MICROSECOND, user_id="u2"
    )
    messages += rows(2, "a", None, user_id="u1") + rows(5, user_id=None)
    actual = result(reports.user_activity_heatmap, bucketed_messages=messages)
    assert Counter((row[0], row[3]) for row in actual) == {
        ("u1", 1): 168,
        ("u2", 2): 168,
    }
    assert [row for row in actual if row[4]] == [
        ("u2", 1, 0, 2, 1),
        ("u2", 7, 23, 2, 1),
    ]


def test_room_overview(result):
    messages = rows(1, "a", JULY, user_id="u2", is_edited=True) + rows(
        1, "a", JULY - MICROSECOND, user_id="u1"
    )
    messages += rows(2, "a", None, user_id=None) + rows(
        1, "b", None, user_id=None, is_edited=None
    )
    assert result(reports.room_overview, bucketed_messages=messages) == [
        ("a", 4, 2, 2, 1, 2, JULY - MICROSECOND, JULY, "u1", 1),
        ("b", 1, 1, 0, 0, 0, None, None, None, 0),
    ]


def test_user_overview(result):
    events = [(JULY - MICROSECOND, "web"), (JULY, "ios"), (JULY + 2 * DAY, None)]
    messages = [
        row
        for sent_at, device in events
        for row in rows(1, "a", sent_at, user_id="u1", device=device)
    ]
    messages += [
        row for room in "aab" for row in rows(1, room, None, user_id="u2", device=None)
    ]
    assert result(
        reports.user_overview,
        bucketed_messages=messages + rows(user_id="u3") + rows(4, user_id=None),
    ) == [
        ("u1", 3, 1, "ios", 3, 2, JULY + 2 * DAY, 1),
        ("u2", 3, 2, None, 0, 0, None, 1),
        ("u3", 1, 1, "ios", 1, 1, NOON, 3),
    ]


def test_retention_cohorts_span_both_tiers_and_count_returning_users(result):
    archived_rows = rows(1, "a", JUNE, user_id="u1") + rows(
        1, "a", JULY - MICROSECOND, user_id="u2"
    )
    live_rows = rows(2, "a", SEPTEMBER, user_id="u1") + rows(1, "a", JULY, user_id="u3")
    live_rows += rows(user_id=None) + rows(1, "a", None, user_id="u4")
    assert result(
        reports.user_retention_cohorts,
        bucketed_messages=live_rows,
        archived_messages=archived_rows,
    ) == [
        ("2026-06", 0, 2, 2, 1.0),
        ("2026-06", 3, 2, 1, 0.5),
        ("2026-07", 0, 1, 1, 1.0),
    ]


def test_word_cloud_share_is_relative_to_all_tokens_not_just_top_terms(result):
    words = [f"w{number:02d}" for number in range(22)]
    messages = texts("Tea tea the TEA :)", " ".join(words), None) + texts(
        "the :)", room="b"
    )
    assert result(text.room_word_clouds, bucketed_messages=messages) == [
        ("a", "2026-07", "tea", 1, 3, 0.12),
        *(
            ("a", "2026-07", word, rank, 1, 0.04)
            for rank, word in enumerate(words[:19], 2)
        ),
    ]


def test_keywords_exclude_terms_common_to_all_rooms(result):
    messages = (
        texts("all Tea tea zip jam")
        + texts("all", room="b")
        + texts(None, "the :)", room="c")
    )
    assert result(text.room_keywords, bucketed_messages=messages) == [
        ("a", "jam", 2, 1, 1, pytest.approx(math.log(2))),
        ("a", "tea", 1, 2, 1, pytest.approx(2 * math.log(2))),
        ("a", "zip", 3, 1, 1, pytest.approx(math.log(2))),
    ]


def test_trending_terms_count_once_per_message_and_break_ties_by_message_count(result):
    sunday = MONDAY - MICROSECOND
    messages = texts("tea flat", "flat", "flat", sent_at=sunday) + texts(
        "rare", sent_at=None
    )
    messages += texts(
        *["Jam jam flat tea"] * 3, *["TEA"] * 4, "rare", "rare", sent_at=MONDAY
    )
    assert result(text.trending_terms, bucketed_messages=messages) == [
        (date(2026, 7, 6), "flat", 1, 3, 0, 4.0),
        (date(2026, 7, 13), "jam", 2, 3, 0, 4.0),
        (date(2026, 7, 13), "tea", 1, 7, 1, 4.0),
    ]


def test_compound_candidates_require_five_occurrences_and_lift_of_twenty(result):
    messages = texts(
        *["Học sinh"] * 5,
        *["the end"] * 5,
        *["too few"] * 4,
        *["la la la"] * 43,
        "a1 b2 :) x",
        None,
    )
    entries = [{"entry": "em_HỌC  sinh"}, {"entry": "end the"}]
    assert result(
        text.compound_word_candidates,
        bucketed_messages=messages,
        compound_words=entries,
    ) == [
        ("học", "sinh", 5, 20.0, True),
        ("the", "end", 5, 20.0, False),
    ]


def test_room_sentiment_trend_compares_with_previous_calendar_month(result):
    messages = texts("good good", "good bad", None, "bad", sent_at=JULY - MICROSECOND)
    messages += texts("BAD", sent_at=JULY, bucket_id="2026-06") + texts(
        "good", sent_at=SEPTEMBER
    )
    assert result(
        text.room_sentiment_trend,
        bucketed_messages=messages + texts("good", sent_at=None),
    ) == [
        ("a", "2026-06", 4, 1, 1, 2, 0.5, None),
        ("a", "2026-07", 1, 0, 1, 0, -2.0, 0.5),
        ("a", "2026-09", 1, 1, 0, 0, 2.0, None),
    ]


def test_lexicon_accuracy_uses_latest_valid_label_per_stored_message(result):
    positive_row, null_content_row, unlabeled_row, missing_row = texts(
        "good", None, "bad", "bad"
    )
    annotations = [
        (positive_row, "negative"),
        (positive_row, "positive"),
        (positive_row, "unsure"),
        (null_content_row, "positive"),
        (missing_row, "neutral"),
    ]
    labels = [
        row | {"label_id": label_id, "sentiment": label}
        for label_id, (row, label) in enumerate(annotations)
    ]
    assert result(
        text.lexicon_accuracy,
        bucketed_messages=[positive_row, null_content_row, unlabeled_row],
        sentiment_labels=labels,
    ) == [
        ("negative", "negative", 0, None, None),
        ("negative", "neutral", 0, None, 0.0),
        ("negative", "positive", 0, None, 0.0),
        ("neutral", "negative", 0, None, None),
        ("neutral", "neutral", 0, None, 0.0),
        ("neutral", "positive", 0, None, 0.0),
        ("positive", "negative", 0, 0.0, None),
        ("positive", "neutral", 1, 0.5, 1.0),
        ("positive", "positive", 1, 0.5, 1.0),
    ]


def test_polarity_propagation_halves_residual_in_each_of_five_iterations(result):
    messages = texts(
        *["good tea tea"] * 4,
        "good tea rare",
        *["bad mud"] * 5,
        *["alone"] * 5,
        *["good few"] * 4,
        None,
    )
    assert result(text.expand_lexicon, bucketed_messages=messages) == [
        ("alone", 5, 0.0, 0.0),
        ("mud", 5, 0.0, 31 / 32),
        ("tea", 5, 31 / 32, 0.0),
    ]
