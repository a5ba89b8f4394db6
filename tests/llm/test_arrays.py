"""Tests for word hashing, batch splitting and packet encoding."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chatlake.llm.arrays import flatten_binary_column, split_batches, hash_words
from chatlake.llm.parcels import decode_packets, encode_packets


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.text("aaaaaab\x00 \t\x0b\x08\x0eé", max_size=60), min_size=1, max_size=6
    )
)
def test_hashes_match_iff_words_match(texts):
    expected = [text.encode().split() for text in texts]
    actual = hash_words(*flatten_binary_column(pa.array(["cut off", *texts])[1:]))
    assert np.diff(actual.offsets).tolist() == list(map(len, expected))
    words = sum(expected, [])
    hashes = actual.hashes.tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_split_batches_preserves_rows_and_stays_near_target_size():
    texts = [b"x" * size for size in (0, 5, 5, 40, 0, 3, 3, 3, 3)]
    batches = [
        pa.record_batch({"text": pa.array(values, pa.binary())})
        for values in (texts, [])
    ]
    chunks = [chunk["text"].to_pylist() for chunk in split_batches(batches, "text", 10)]
    assert sum(chunks, []) == texts
    assert all(sum(map(len, chunk[:-1])) < 10 for chunk in chunks)


@pytest.mark.parametrize("count, destinations", [(0, 1), (30, 20), (5000, 3)])
def test_packets_round_trip_with_and_without_compression(count, destinations):
    records = np.zeros(count, [("value", "<u8"), ("name", "S3")])
    records["value"], records["name"] = np.arange(count), b"a\x00b"
    packets = pa.table(
        encode_packets(records, np.arange(count) % destinations, origin=7)
    )
    for index, destination in enumerate(packets["destination"].to_pylist()):
        decoded, origins = decode_packets(packets.slice(index, 1), records.dtype)
        assert decoded.tobytes() == records[destination::destinations].tobytes()
        assert set(origins) == {7}
    assert len(decode_packets(packets, records.dtype)[0]) == count
