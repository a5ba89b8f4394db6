"""Tests for strict parsing of broker records. All payloads, including malformed ones, are synthetic."""

import json
from datetime import datetime

import pytest

from chatlake.errors import VerificationError
from chatlake.jobs import load
from chatlake.operators.feed import validate_records
from chatlake.sources import layouts, schemas
from chatlake.sources.tables import Table
from tests.builders import NOON, RUN_TIME, make_df, id_at, collect_values


def payload(**overrides) -> str:
    required_fields = {
        "room_id": "room_1",
        "message_id": id_at(),
        "sent_at": "2026-07-15T12:00:00Z",
    }
    return json.dumps(required_fields | overrides)


def records(spark, *payloads, received_at=NOON):
    rows = [
        {"record_id": n, "received_at": received_at, "payload": text}
        for n, text in enumerate(payloads)
    ]
    return make_df(spark, rows, schemas.FEED)


INVALID_TIMESTAMPS = [
    *[
        None,
        1793000000,
        "2026-07-15T12:00:00",
        "2026-07-15 12:00:00Z",
        "2026-07-15T12:00Z",
    ],
    *[
        "2026-02-30T12:00:00Z",
        "2026-07-15T24:00:00Z",
        "2026-07-15T23:59:60Z",
        "0000-01-01T00:00:00Z",
    ],
    *["2026-07-15T12:00:00.Z", "2026-07-15T12:00:00.1234567Z", "2026-07-15T12:00:00z"],
    *[
        "2026-07-15T12:00:00+0700",
        "2026-07-15T12:00:00+07:60",
        "2026-07-15T12:00:00Z\n",
    ],
]
PAYLOADS = {
    None: [
        payload(),
        f"\n {payload()}\t",
        payload(extra={"room_id": [1e300]}),
        payload(ROOM_ID=5),
    ],
    "bad_json": [
        *[
            None,
            "",
            "null",
            "7",
            '"text"',
            f"[{payload()}]",
            "[" * 100_000,
            json.dumps(payload()),
        ],
        *(payload() + suffix for suffix in (" x", "}", "]", ",1", ",1]", payload())),
        *(
            payload()[:-1] + suffix
            for suffix in ("", ",}", ',"n":NaN}', ',"n":01}', ',"t":"\t"}', "/**/}")
        ),
        payload().replace('"', "'"),
    ],
    "bad_room": [
        "{}",
        payload(room_id=""),
        payload(room_id=999),
        payload(room_id=None, message_id="x"),
    ],
    "bad_id": [
        payload(message_id=value)
        for value in (None, 5, id_at()[1:], id_at().replace("-1", "-4"))
    ],
    "bad_time": [payload(sent_at=value) for value in INVALID_TIMESTAMPS],
}


@pytest.mark.parametrize("reason", PAYLOADS)
def test_reject_reasons(spark, reason):
    validated_df = validate_records(records(spark, *PAYLOADS[reason]))
    assert [
        (row.payload, row.reject_reason)
        for row in validated_df.collect()
        if row.reject_reason != reason
    ] == []


def test_valid_records_are_decoded(spark):
    raw_payload = payload(
        message_id=id_at().upper(),
        user_id=4711,
        content=' "Đẹp"\n\N{THUMBS UP SIGN} ',
        device={"name": "ios"},
        is_edited="true",
        sent_at="2026-08-01T00:15:00.5+00:30",
    )
    row = validate_records(records(spark, raw_payload)).first()
    assert (row.message_id, row.content) == (id_at(), ' "Đẹp"\n\N{THUMBS UP SIGN} ')
    assert (row.user_id, row.msg_type, row.device, row.is_edited) == (
        None,
        None,
        None,
        None,
    )
    assert row.sent_at == datetime(2026, 7, 31, 23, 45, 0, 500_000)


@pytest.fixture
def tables(spark, tmp_path):
    target = Table(spark, tmp_path / "messages", layouts.ROOM_KEYED)
    return target, Table(spark, tmp_path / "rejected", layouts.REJECTED_RECORDS)


def test_load_is_idempotent_and_ignores_stale_records(spark, tables):
    target, rejected = tables
    feed_df = records(
        spark,
        payload(content="first"),
        payload(content="second"),
        "{",
        received_at=RUN_TIME,
    )
    for batch_df in (
        feed_df,
        feed_df.union(feed_df),
        records(spark, payload(content="older")),
    ):
        load.load(batch_df, target, rejected)
        assert collect_values(target.read(), "content", "written_at") == [
            ("second", RUN_TIME)
        ]
        assert collect_values(rejected.read(), "payload", "reject_reason") == [
            ("{", "bad_json")
        ]


def test_load_with_missing_rows_is_not_committed(spark, tables, monkeypatch):
    monkeypatch.setattr(
        load, "newest_versions", lambda versions, key: versions.limit(0)
    )
    with pytest.raises(VerificationError):
        load.load(records(spark, payload()), *tables)
    assert tables[0].version == 0


def test_validation_writes_valid_and_rejected_records_separately(
    spark, tables, tmp_path
):
    load.validate(records(spark, "[]", payload()), tmp_path / "valid", tables[1])
    assert collect_values(spark.read.parquet(f"{tmp_path}/valid"), "write_id") == [1]
    assert collect_values(tables[1].read(), "record_id") == [0]
