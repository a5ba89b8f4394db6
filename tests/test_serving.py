"""Tests that pagination returns every message exactly once, however the pages are fetched."""

from datetime import timedelta

import pytest

from chatlake.operators import serving
from chatlake.sources import schemas
from tests.builders import NOON, make_df, id_at, message, collect_values
from tests.comparison import assert_same_table

# Newest first. Pairs of adjacent IDs share a timestamp, and the IDs span several time slices.
IDS = [id_at(NOON + timedelta(minutes=7 * (i // 2)), node=i) for i in range(10, -1, -1)]


@pytest.fixture(scope="module")
def room(spark):
    other_messages = [message(room_id="room_2"), message(-5, bucket_id="2026-06")]
    return make_df(
        spark,
        [message(message_id=message_id) for message_id in sorted(IDS)] + other_messages,
    )


def collect_page_ids(page_df):
    return [
        row.message_id for row in sorted(page_df.collect(), key=lambda row: row.place)
    ]


def test_cursor_pagination_returns_every_message_once(room):
    seen_ids = []
    while page_ids := collect_page_ids(
        serving.page(
            room, "room_1", "2026-07", seen_ids[-1].upper() if seen_ids else None, 3
        )
    ):
        seen_ids += page_ids
    assert seen_ids == IDS


def test_page_includes_older_months_only_when_bucket_is_omitted(room):
    assert len(collect_page_ids(serving.page(room, "room_1", "2026-07"))) == 11
    assert len(collect_page_ids(serving.page(room, "room_1"))) == 12


def test_cursor_must_be_time_uuid(room):
    with pytest.raises(ValueError, match="undefined"):
        serving.page(room, "room_1", before="undefined")


def test_cursor_index_covers_every_page(room):
    index_df = serving.build_cursor_index(room, 4).filter(
        "room_id = 'room_1' AND bucket_id = '2026-07'"
    )
    assert collect_values(
        index_df, "page_no", "message_rows", "before_id", "newest_id", "oldest_id"
    ) == [
        (1, 4, None, IDS[0], IDS[3]),
        (2, 4, IDS[3], IDS[4], IDS[7]),
        (3, 3, IDS[7], IDS[8], IDS[10]),
    ]


def test_serve_requests_returns_same_pages_with_or_without_broadcast(
    spark, room, monkeypatch
):
    request_log = [
        {
            "request_id": i,
            "room_id": "room_1",
            "bucket_id": "2026-07",
            "before_id": cursor,
            "page_size": 3,
        }
        for i, cursor in enumerate([None, *IDS])
    ]
    requests_df = make_df(spark, request_log, schemas.PAGE_REQUESTS)
    pages_df = serving.serve_requests(requests_df, room)
    expected = [
        (i, position, message_id, i + 3 < len(IDS))
        for i in range(len(request_log))
        for position, message_id in enumerate(IDS[i : i + 3], 1)
    ]
    assert (
        sorted(
            collect_values(pages_df, "request_id", "place", "message_id", "has_more")
        )
        == expected
    )
    monkeypatch.setattr(serving, "_MAX_BROADCAST_SCOPES", 0)
    assert_same_table(serving.serve_requests(requests_df, room), pages_df)
