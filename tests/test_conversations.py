"""Tests for sessionization, resend detection, replies and the reply graph."""

import random
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest

from chatlake.operators import conversations, graph
from tests.builders import MICROSECOND, NOON, columns, make_df, message, collect_values


def make_messages_at_offsets(spark, *offsets, users=None, **overrides):
    """Build a DataFrame of messages sent at the given offsets (seconds after noon), numbered in input order."""
    users = users or ["user_1"] * len(offsets)
    rows = [
        message(index, NOON + timedelta(seconds=offset), user_id=user, **overrides)
        for index, (offset, user) in enumerate(zip(offsets, users, strict=True))
    ]
    return make_df(spark, rows)


def test_gap_of_exactly_thirty_minutes_continues_session(spark):
    sessions_df = conversations.room_sessions(
        make_messages_at_offsets(spark, 0, 0, 1800, 3600, 5400.000001)
    )
    assert collect_values(sessions_df, "session_no", "message_rows") == [(1, 4), (2, 1)]


def test_chained_resends_resolve_to_original_message(spark):
    resends_df = conversations.find_resends(
        make_messages_at_offsets(spark, 0, 0, 10, 20, 30.000001, 31, content="")
    )
    first_id, fifth_id = (message(index)["message_id"] for index in (0, 4))
    actual = dict(collect_values(resends_df, "delay_us", "original_id"))
    assert actual == {
        0: first_id,
        10_000_000: first_id,
        20_000_000: first_id,
        999_999: fifth_id,
    }


def test_reply_requires_different_user_within_max_gap(spark):
    messages_df = make_messages_at_offsets(
        spark, 0, 0, 1, 2, 1801, 3602, users=["a", "b", "b", None, "c", "a"]
    )
    replies = collect_values(
        conversations.replies(messages_df), "user_id", "replied_to", "wait_us"
    )
    assert replies == [("b", "a", 0), ("c", "b", 1_800_000_000)]
    assert tuple(conversations.reply_times(messages_df).first()) == (
        "room_1",
        2,
        900.0,
        0.0,
        1800.0,
    )


def test_replies_break_timestamp_ties_by_message_id(spark):
    tied_timestamp = NOON + timedelta(seconds=7)
    timestamps = [
        tied_timestamp - MICROSECOND,
        *[tied_timestamp] * 3000,
        tied_timestamp + MICROSECOND,
    ]
    rows = [
        message(index, sent_at, user_id=str(index))
        for index, sent_at in enumerate(timestamps)
    ]
    replies_df = conversations.replies(make_df(spark, reversed(rows)))
    pairs = sorted(
        (int(row.replied_to), int(row.user_id)) for row in replies_df.collect()
    )
    assert pairs == list(pairwise(range(len(timestamps))))


def test_connected_components_of_chain_star_and_pair(spark):
    chain = [f"chain {index}" for index in random.Random(1).sample(range(300), 300)]
    edges = [
        *pairwise(chain),
        *(("star", f"star {n}") for n in range(300)),
        ("pair 1", "pair 2"),
    ]
    src_nodes, dst_nodes = map(list, zip(*edges))
    components_df = graph.connected_components(
        columns(spark, node=src_nodes + dst_nodes, other=dst_nodes + src_nodes)
    )
    shapes_df = components_df.selectExpr(
        "component", "substring_index(node, ' ', 1) AS shape"
    )
    sizes_df = shapes_df.groupBy("component", "shape").count()
    assert collect_values(sizes_df, "shape", "count") == [
        ("chain", 300),
        ("pair", 2),
        ("star", 301),
    ]
    assert len(set(collect_values(sizes_df, "component"))) == 3


def test_influence_matches_pagerank_power_iteration(spark):
    messages_df = make_messages_at_offsets(
        spark, 0, 1, 2, 3, 4, 5, 9000, users=list("abcbabd")
    )
    transition_matrix = np.array(
        [[0, 1, 0, 0], [2 / 3, 0, 1 / 3, 0], [0, 1, 0, 0], [1 / 4] * 4]
    )
    expected = np.full(4, 1 / 4)
    for _ in range(3):
        expected = 0.15 / 4 + 0.85 * expected @ transition_matrix
    actual = dict(
        collect_values(
            graph.influence(messages_df, iterations=3), "user_id", "influence"
        )
    )
    assert actual == pytest.approx(dict(zip("abcd", expected)))
