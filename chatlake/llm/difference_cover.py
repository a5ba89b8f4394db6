"""Distributed suffix sorting by difference cover modulo 3 (Kärkkäinen, Sanders and Burkhardt, 2006).

The triples at sample positions are sorted and replaced with lexicographic names, the suffixes of this
reduced text are ranked recursively, and the remaining suffixes are merged in. Suffixes are ordered by
their first ``depth`` symbols, so recursion ends after ``log3(depth)`` levels even on repetitive text.

The input is a table of text blocks, each with a ``block`` id, packed ``symbols``, a packed ``wanted``
mask selecting the suffixes to sort, and their ``count``. A selected suffix must have ``depth`` symbols
within its block. Every sort is a sample sort: Spark shuffles the suffixes of all blocks into ranges of
bounded size between splitters.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from chatlake.llm.parcels import (
    PACKET_SCHEMA,
    pack,
    unpack,
    decode_packets,
    encode_packets,
)
from chatlake.llm.suffix_order import RANK_DTYPE, SuffixOrder, grams, sample_positions
from chatlake.llm.workspace import Workspace
from chatlake.session import get_shuffle_partitions

BLOCK_SCHEMA = "block long, symbols binary, wanted binary, count long"
_POSITION_RANK_DTYPE = np.dtype([("position", "<u4"), ("rank", "<u4")])
_SAMPLES_PER_RANGE = 24
_MIN_RANGE_SIZE = 4096
# A frequent prefix is unevenly distributed across blocks, so its salted parts target less than a full range.
_PARTS_PER_RANGE = 4


@dataclass(frozen=True)
class SortedRange:
    """A range of the suffix array, with each suffix's block id and a mask of where the prefix changes.

    An odd-numbered range contains only suffixes with the same prefix as a splitter. Every frequent
    prefix becomes a splitter, and an oversized range of this kind is split into parts, salted by block.
    """

    number: int
    suffixes: np.ndarray
    blocks: np.ndarray
    differs: np.ndarray


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for index in range(len(batch)):
            yield from batch.slice(index, 1).to_pylist()


def _dilate_mask(mask: np.ndarray, width: int) -> np.ndarray:
    """Extend each true value forward to cover ``width`` positions, including its own."""
    dilated = mask.copy()
    for shift in range(1, width):
        dilated[shift:] |= mask[:-shift]
    return dilated


def _select_suffixes(
    block: dict, order: SuffixOrder, fraction: float = 1.0
) -> np.ndarray:
    """Return records for a block's selected suffixes, or for a seeded random sample of them."""
    positions = np.flatnonzero(unpack(block["wanted"], bool))
    if fraction < 1:
        positions = positions[
            np.random.default_rng(block["block"]).random(len(positions)) < fraction
        ]
    ranks = unpack(block["ranks"], RANK_DTYPE) if order.sample_depth else None
    records = order.records(
        positions, unpack(block["symbols"], f"S{order.width}"), ranks
    )
    if order.owned:
        records["owner"] = unpack(block["owners"], np.int64)[positions]
    return records


def _sample_triples(blocks_df: DataFrame, order: SuffixOrder) -> DataFrame:
    """Build blocks whose symbols are the sampled triples. ``read`` marks those covered by a selected suffix."""

    def extract_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rows(batches):
            symbols = unpack(block["symbols"], f"S{order.width}")
            positions = sample_positions(len(symbols))
            suffix_mask = _dilate_mask(unpack(block["wanted"], bool), 3)[positions]
            read_mask = _dilate_mask(suffix_mask, order.sample_depth)
            reduced_block = {
                "block": block["block"],
                "symbols": pack(grams(symbols, 3)[positions]),
                "wanted": pack(suffix_mask),
                "count": int(suffix_mask.sum()),
                "read": pack(read_mask),
                "read_count": int(read_mask.sum()),
            }
            yield pa.RecordBatch.from_pylist([reduced_block])

    projected_df = blocks_df.select("block", "symbols", "wanted")
    return projected_df.mapInArrow(
        extract_triples, f"{BLOCK_SCHEMA}, read binary, read_count long"
    )


def _build_rank_packets(found: SortedRange) -> pa.Table:
    records = np.empty(len(found.suffixes), _POSITION_RANK_DTYPE)
    records["position"], records["rank"] = found.suffixes["position"], np.cumsum(
        found.differs
    )
    return pa.table(encode_packets(records, found.blocks, found.number))


@dataclass(frozen=True)
class SuffixSorter:
    """Sorts suffixes in ranges of about ``range_suffixes``, which grow only once ``max_ranges`` is reached.

    ``max_ranges`` also bounds the number of broadcast splitters and the sample used to choose them.
    """

    work: Workspace
    range_suffixes: int = 300_000
    max_ranges: int = 500_000

    def _splitters(
        self, blocks_df: DataFrame, order: SuffixOrder
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct splitters and the number of parts in each resulting range."""
        num_suffixes = blocks_df.agg(F.sum("count")).first()[0] or 0
        min_ranges = min(
            get_shuffle_partitions(blocks_df.sparkSession),
            num_suffixes // _MIN_RANGE_SIZE,
        )
        num_ranges = min(
            max(-(-num_suffixes // self.range_suffixes), min_ranges), self.max_ranges
        )
        if num_ranges < 2:
            return np.empty(0, order.dtype), np.ones(1, np.int64)

        def sample_suffixes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _rows(batches):
                if len(
                    block_sample := _select_suffixes(
                        block, order, num_ranges * _SAMPLES_PER_RANGE / num_suffixes
                    )
                ):
                    yield pa.record_batch({"drawn": [block_sample.tobytes()]})

        sample_bytes = b"".join(
            row.drawn
            for row in blocks_df.mapInArrow(sample_suffixes, "drawn binary").collect()
        )
        sample = np.frombuffer(sample_bytes, order.dtype)
        sort_indices, is_new_prefix = order.sort(sample)
        prefix_ids = np.cumsum(is_new_prefix) - 1
        stride = max(len(sample) // num_ranges, 1)
        splitter_ids = np.unique(prefix_ids[::stride])
        frequencies = np.bincount(prefix_ids)[splitter_ids]
        part_counts = np.ones(2 * len(splitter_ids) + 1, np.int64)
        part_counts[1::2] = np.where(
            frequencies > stride, _PARTS_PER_RANGE * frequencies // stride, 1
        )
        return sample.take(sort_indices[is_new_prefix][splitter_ids]), part_counts

    def _sort(
        self,
        blocks_df: DataFrame,
        order: SuffixOrder,
        visitor: Callable[[SortedRange], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Checkpoint the output of ``visitor`` for each sorted range. Blocks must have any ``ranks`` the order needs."""
        splitters_broadcast = blocks_df.sparkSession.sparkContext.broadcast(
            self._splitters(blocks_df, order)
        )

        def partition_suffixes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            splitters, part_counts = splitters_broadcast.value
            for block in _rows(batches):
                suffixes = _select_suffixes(block, order)
                packets = encode_packets(
                    suffixes, order.ranges(suffixes, splitters), block["block"]
                )
                yield packets.append_column(
                    "parts", pa.array(part_counts[packets["destination"].to_numpy()])
                )

        def sort_range(key: tuple, packets: pa.Table) -> pa.Table:
            suffixes, block_ids = decode_packets(packets, order.dtype)
            sort_indices, is_new_prefix = order.sort(suffixes)
            return visitor(
                SortedRange(
                    key[0].as_py(),
                    suffixes.take(sort_indices),
                    block_ids[sort_indices],
                    is_new_prefix,
                )
            )

        packets_df = blocks_df.mapInArrow(
            partition_suffixes, f"{PACKET_SCHEMA}, parts long"
        )
        packets_df = packets_df.withColumn(
            "part", F.pmod(F.xxhash64("origin"), "parts")
        ).drop("parts")
        # Ranges are similar in size, so round-robin assignment balances tasks better than hash partitioning.
        num_partitions = get_shuffle_partitions(blocks_df.sparkSession)
        packets_df = packets_df.withColumn(
            "task",
            F.expr(f"int(pmod(destination div 2 + hash(part), {num_partitions}))"),
        )
        groups = packets_df.repartitionById(num_partitions, "task").groupBy(
            "destination", "part", "task"
        )
        return self.work.store(groups.applyInArrow(sort_range, schema))

    def _deliver(
        self, blocks_df: DataFrame, ranks_df: DataFrame, of_sample: bool
    ) -> DataFrame:
        """Join the computed ``ranks`` back to their blocks, for all positions or only the sample positions."""

        def attach_ranks(block: pa.Table, packets: pa.Table) -> pa.Table:
            block_size = len(unpack(block["wanted"][0].as_py(), bool))
            ranks = np.zeros(
                2 * block_size // 3 if of_sample else block_size, RANK_DTYPE
            )
            records, range_ids = decode_packets(packets, _POSITION_RANK_DTYPE)
            ranks[records["position"]] = (range_ids << 32) | records["rank"]
            return block.append_column("ranks", pa.array([pack(ranks)]))

        schema = StructType([*blocks_df.schema, StructField("ranks", BinaryType())])
        return (
            blocks_df.groupBy("block")
            .cogroup(ranks_df.groupBy("destination"))
            .applyInArrow(attach_ranks, schema)
        )

    def _text_of_names(
        self, blocks_df: DataFrame, order: SuffixOrder
    ) -> tuple[DataFrame, int]:
        """Build the reduced text by ranking the sampled triples. Triples no wider than a rank are used as is."""
        triples_df = self.work.store(_sample_triples(blocks_df, order), large_rows=True)
        width = 3 * order.width
        if width <= RANK_DTYPE.itemsize:
            return triples_df, width
        covered_df = triples_df.selectExpr(
            "block", "symbols", "read AS wanted", "read_count AS count"
        )
        ranks_df = self._sort(
            covered_df, SuffixOrder(width, 1), _build_rank_packets, PACKET_SCHEMA
        )
        ranked_blocks_df = self._deliver(
            triples_df.select("block", "wanted", "count"), ranks_df, of_sample=False
        )
        reduced_df = self.work.store(
            ranked_blocks_df.withColumnRenamed("ranks", "symbols"), large_rows=True
        )
        self.work.release(triples_df, ranks_df)
        return reduced_df, RANK_DTYPE.itemsize

    def visit_sorted(
        self,
        blocks_df: DataFrame,
        order: SuffixOrder,
        visitor: Callable[[SortedRange], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Sort the selected suffixes of all blocks, apply ``visitor`` to each range and checkpoint the result."""
        if not order.sample_depth:
            return self._sort(blocks_df, order, visitor, schema)
        reduced_df, width = self._text_of_names(blocks_df, order)
        ranks_df = self.visit_sorted(
            reduced_df,
            SuffixOrder(width, order.sample_depth),
            _build_rank_packets,
            PACKET_SCHEMA,
        )
        self.work.release(reduced_df)
        ranked_blocks_df = self.work.store(
            self._deliver(blocks_df, ranks_df, of_sample=True), large_rows=True
        )
        self.work.release(ranks_df)
        result_df = self._sort(ranked_blocks_df, order, visitor, schema)
        self.work.release(ranked_blocks_df)
        return result_df
