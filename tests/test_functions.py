"""Tests for column functions against hand-computed values. All chat text is synthetic."""

import sys
import uuid
from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from chatlake.functions import ids, numbers, text, times
from tests.builders import MICROSECOND, NOON, columns, id_at


def evaluate(spark, expression):
    return spark.range(1).select(expression).first()[0]


@pytest.mark.parametrize(
    ("content", "tokens"),
    [
        (None, []),
        (" \t", []),
        ("See https://a.example/c?x=1!! Now", ["see", "now"]),
        ("seeWWW.a.example,then x", ["see", "x"]),
        ("http:// x", ["http", "x"]),
        ("Great=))day <3 <33", ["great", "=))", "day", "<3", "<3", "3"]),
        ("a.b e-mail don't x_y", ["ab", "email", "dont", "x_y"]),
        ("what? really?? no! ?!?", ["what", "really", "??", "no"]),
        ("??.?? <.3 :))", ["??", "??", "3", ":)"]),
        ("!! " * 12, ["!!"] * 12),
        ("Đa\N{COMBINING ACUTE ACCENT} ĐÁ", ["đa", "đá"]),
        ("a\xa0b\x1fc\N{ZERO WIDTH SPACE}d", ["a", "b", "cd"]),
        ("𝐚𝐛\N{THUMBS UP SIGN}½", ["𝐚𝐛½"]),
    ],
)
def test_raw_tokens(spark, content, tokens):
    assert evaluate(spark, text.raw_tokens(F.lit(content))) == tokens


def test_whitespace_characters_match_python_isspace(spark):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    whitespace_only = F.regexp_replace("text", f"[^{text.WHITESPACE_CHARACTERS}]", "")
    actual = (
        columns(spark, text=["".join(characters)]).select(whitespace_only).first()[0]
    )
    assert actual == "".join(filter(str.isspace, characters))


def test_long_text_is_not_truncated(spark):
    text_df = columns(
        spark, text=["word =) " * 200_000 + " " * 500_000 + "!" * 500_000]
    )
    metrics = F.size(text.raw_tokens("text")), F.length(text.trim_whitespace("text"))
    assert tuple(text_df.select(*metrics).first()) == (400_001, 2_600_000)


def test_emoticons_inside_urls_are_ignored(spark):
    assert evaluate(spark, text.emoticons(F.lit("=) HTTP://a.example/=)?? hi:(("))) == [
        "=)",
        ":(",
    ]


@pytest.mark.parametrize(
    ("url", "host"),
    [
        ("https://www.a-b.example:80/x", "a-b.example"),
        ("www.www.a.example...", "www.a.example"),
        ("http:///path", ""),
    ],
)
def test_extract_url_host(spark, url, host):
    assert evaluate(spark, text.extract_url_host(F.lit(url))) == host


@pytest.mark.parametrize(
    ("run_time", "months", "cutoff"),
    [
        ("2026-08-15 10:11:12", 6, "2026-02-15 10:11:12"),
        ("2026-10-31 10:11:12", 6, "2026-04-28 10:11:12"),
        ("2026-12-30 23:59:59.999999", 6, "2026-06-30 23:59:59.999999"),
        ("2024-08-29", 6, "2024-02-29"),
        ("2024-08-30", 6, "2024-02-28"),
        ("2026-02-10", 2, "2025-12-10"),
        ("2026-03-05", 14, "2025-01-05"),
        ("2026-09-08 02:30", 6, "2026-03-08 02:30"),
    ],
)
def test_month_subtraction_falls_back_to_28th_for_invalid_day(
    spark, run_time, months, cutoff
):
    run_time = datetime.fromisoformat(run_time)
    cutoff = datetime.fromisoformat(cutoff)
    assert times.archive_cutoff(run_time, months) == cutoff
    assert (
        evaluate(
            spark, times.subtract_months(times.timestamp_literal(run_time), months)
        )
        == cutoff
    )


def test_timezone_aware_run_time_is_converted_to_utc():
    run_time = datetime(2026, 11, 1, 3, tzinfo=timezone(timedelta(hours=7)))
    assert times.archive_cutoff(run_time, 6) == datetime(2026, 4, 28, 20)


@pytest.mark.parametrize(
    "time",
    [datetime(2026, 3, 8, 2, 30, 1, 5), datetime(1969, 12, 31, 23, 59, 59, 999_999)],
)
def test_calendar_functions_ignore_session_timezone(spark, time):
    timestamp_col = times.timestamp_literal(time)
    micros = (time.replace(tzinfo=UTC) - datetime.fromtimestamp(0, UTC)) // MICROSECOND
    assert evaluate(spark, times.to_micros(timestamp_col)) == micros
    assert evaluate(spark, times.from_micros(F.lit(micros))) == time
    assert evaluate(spark, times.hour_of(timestamp_col)) == time.replace(
        minute=0, second=0, microsecond=0
    )
    assert (
        evaluate(spark, times.window_start_micros(timestamp_col, 10))
        == micros - micros % 10_000_000
    )
    assert evaluate(spark, times.month_bucket(timestamp_col)) == f"{time:%Y-%m}"


def test_week_spans_year_boundary(spark):
    assert evaluate(
        spark, times.week_of(times.timestamp_literal(datetime(2026, 1, 4)))
    ) == date(2025, 12, 29)


def test_id_order_is_chronological_not_lexicographic(spark):
    earlier_id = F.lit("ffffffff-0000-11f1-8000-000000000000")
    later_id = F.lit("00000001-0001-11f1-8000-000000000000")
    assert evaluate(spark, ids.id_ticks(earlier_id)) == 139893067720163327
    assert evaluate(spark, ids.is_id_before(earlier_id, later_id))
    assert not evaluate(spark, ids.is_id_before(later_id, later_id))


def test_id_time_is_truncated_to_microseconds(spark):
    assert evaluate(spark, ids.id_time(F.lit(id_at(NOON, extra_ticks=9)))) == NOON


def test_generated_ids_are_valid_version_1_uuids(spark):
    generated_id = uuid.UUID(
        evaluate(spark, ids.make_time_uuid(F.lit(139893067720163327), F.lit("a" * 15)))
    )
    assert (generated_id.version, generated_id.time) == (1, 139893067720163327)


def test_only_well_formed_version_1_uuids_are_accepted(spark):
    candidates = [
        id_at(),
        id_at().upper(),
        id_at() + "\n",
        id_at()[:-1],
        str(uuid.UUID(int=0, version=4)),
    ]
    actual = evaluate(
        spark, F.transform(F.lit(candidates), lambda value: ids.is_time_uuid(value))
    )
    assert actual == [True, True, False, False, False]


@pytest.mark.parametrize(
    ("part", "whole", "percent"), [(1, 16, 6.3), (23, 80, 28.8), (0, 0, None)]
)
def test_percentage_rounds_half_up(spark, part, whole, percent):
    assert evaluate(spark, numbers.percentage(F.lit(part), F.lit(whole))) == percent
