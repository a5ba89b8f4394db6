"""Batching of small fixed-size records into packets for efficient shuffles.

When an operator emits a record for every few bytes of text, Spark's per-row overhead far exceeds
the record size. All records from one input block (the origin) to one destination are therefore encoded
as a single row, called a packet. Spark still handles partitioning, shuffling and grouping.
"""

import numpy as np
import pyarrow as pa
import zstandard

from chatlake.llm.arrays import to_binary_column, run_start_mask

PACKET_SCHEMA = "destination long, origin long, packed boolean, records binary"
_COMPRESSION_THRESHOLD = 64
_FEW_ORIGINS, _MOST_ENLARGEMENT = 160, 4


def partition_scale_factor(num_origins: float) -> float:
    """Return the size multiplier for origin and destination partitions, given the origin count at default size.

    There is one packet per origin-destination pair. Scaling both with the square root of the input size
    keeps packet size constant and packet count linear in the input. The factor is capped to fit task memory.
    """
    return min(max(num_origins / _FEW_ORIGINS, 1) ** 0.5, _MOST_ENLARGEMENT)


def pack(records: np.ndarray) -> bytes:
    """Byte-shuffle and compress fixed-size records, so unused high bytes take almost no space."""
    byte_planes = (
        np.ascontiguousarray(records)
        .view(np.uint8)
        .reshape(len(records), records.itemsize)
        .T
    )
    return zstandard.compress(byte_planes.flatten(), 1)


def unpack(payload: bytes, dtype: np.dtype | str | type) -> np.ndarray:
    """Decompress records serialized by :func:`pack`."""
    byte_planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return byte_planes.T.flatten().view(dtype)


def encode_packets(
    records: np.ndarray, destinations: np.ndarray, origin: int
) -> pa.RecordBatch:
    """Encode one packet per distinct destination. Compression is skipped if packets average very few records."""
    int16_keys = destinations.astype(np.int16)
    order = np.argsort(
        int16_keys if (int16_keys == destinations).all() else destinations,
        kind="stable",
    )
    records, destinations = records.take(order), destinations[order]
    starts = np.flatnonzero(run_start_mask(destinations))
    offsets = np.append(starts, len(records))
    should_compress = len(records) >= _COMPRESSION_THRESHOLD * len(starts)
    if should_compress:
        payloads = pa.array(
            [pack(records[start:end]) for start, end in zip(offsets, offsets[1:])],
            pa.binary(),
        )
    else:
        payloads = to_binary_column(records, offsets)
    return pa.record_batch(
        {
            "destination": destinations[starts].astype(np.int64),
            "origin": np.full(len(starts), origin, np.int64),
            "packed": np.full(len(starts), should_compress),
            "records": payloads,
        }
    )


def decode_packets(
    packets: pa.Table, dtype: np.dtype | str | type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode packets into parallel arrays of records and their origins."""
    buffers = [
        unpack(payload, dtype).tobytes() if is_compressed else payload
        for is_compressed, payload in zip(
            packets["packed"].to_pylist(), packets["records"].to_pylist()
        )
    ]
    counts = np.fromiter(map(len, buffers), np.int64) // np.dtype(dtype).itemsize
    return np.frombuffer(b"".join(buffers), dtype), np.repeat(
        packets["origin"].to_numpy(), counts
    )
