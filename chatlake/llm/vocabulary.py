"""Build a corpus vocabulary with exact word counts, and encode texts as lists of word ids.

Words are keyed by their full 64-bit hash in a materialized table that grows with the corpus. Ids of frequent
words are broadcast and the rest are resolved by a join. Ids are ordered by shape, then by descending count,
so tasks can look up the count of any word or id range from run-length encoded counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_binary_column,
    run_start_mask,
    split_batches,
    hash_words,
    lengths_to_offsets,
)
from chatlake.llm.documents import document_id, text_bytes
from chatlake.llm.parcels import pack, unpack
from chatlake.llm.workspace import Workspace

# A word's shape is a hash of its last two bytes and whether it starts with a capital letter.
_SHAPE_BITS = 6
NUM_SHAPES = 1 << _SHAPE_BITS
_SMOOTHING = 0.01
_CHUNK_BYTES, _CHUNK_WORDS = 1 << 22, 1 << 18
# monotonically_increasing_id puts the row's position in this many low bits, and its partition id above them.
_POSITION_BITS = 33


def _extract_word_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and shape of every word in ``texts``, and the word offsets of each text."""
    data, offsets = flatten_binary_column(texts)
    words = hash_words(data, offsets)
    is_capitalized = data[words.starts] - np.uint8(ord("A")) < 26
    suffixes = (
        data[np.maximum(words.ends - 2, words.starts)].astype(np.uint64) * 256
        + data[words.ends - 1]
    )
    shapes = ((2 * suffixes + is_capitalized) * GOLDEN_RATIO_64) >> np.uint64(
        64 - _SHAPE_BITS
    )
    return words.hashes.view(np.int64), shapes.astype(np.int32), words.offsets


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, "text", _CHUNK_BYTES):
        hashes, shapes, _ = _extract_word_features(chunk["text"])
        codes, unique_hashes = pd.factorize(hashes)
        shape_by_code = np.empty(len(unique_hashes), np.int32)
        shape_by_code[codes] = shapes
        yield pa.record_batch(
            {"word": unique_hashes, "shape": shape_by_code, "count": np.bincount(codes)}
        )


def _encode_with_head_vocabulary(
    batches: Iterator[pa.RecordBatch], head: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Encode texts as ids. Words not in ``head`` get a negative placeholder packing their shape and index in ``rare``."""
    head_index, head_ids = head.value
    for chunk in split_batches(batches, "text", _CHUNK_BYTES):
        hashes, shapes, offsets = _extract_word_features(chunk["text"])
        ids = head_index.get_indexer(hashes).astype(np.int64)
        is_rare = ids < 0
        ids[~is_rare] = head_ids[ids[~is_rare]]
        text_indices = np.repeat(np.arange(len(chunk)), np.diff(offsets))[is_rare]
        word_codes, unique_hashes = pd.factorize(hashes[is_rare])
        pair_codes, unique_pairs = pd.factorize(text_indices << 32 | word_codes)
        rare_offsets = np.searchsorted(unique_pairs >> 32, np.arange(len(chunk) + 1))
        ids[is_rare] = ~(
            (pair_codes - rare_offsets[text_indices]) * NUM_SHAPES + shapes[is_rare]
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "tag": chunk["tag"],
                "n_words": np.diff(offsets),
                "ids": pa.array(map(pack, np.split(ids, offsets[1:-1])), pa.binary()),
                "rare": pa.ListArray.from_arrays(
                    rare_offsets.astype(np.int32),
                    unique_hashes[unique_pairs & 0xFFFFFFFF],
                ),
            }
        )


@dataclass(frozen=True)
class WordFrequencies:
    """Smoothed word counts. Shape ``s`` has ids ``bounds[s]:bounds[s + 1]``; the last represents its ``unseen`` words."""

    bounds: np.ndarray
    unseen: float
    run_starts: np.ndarray
    run_masses: np.ndarray

    def mass_below(self, ids: np.ndarray) -> np.ndarray:
        """Return, for each id, the cumulative smoothed count of all smaller ids."""
        return np.interp(ids, self.run_starts, self.run_masses)

    def id_at(self, masses: np.ndarray) -> np.ndarray:
        """Invert :meth:`mass_below`, rounding to the nearest id."""
        return np.rint(np.interp(masses, self.run_masses, self.run_starts))

    def decode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Yield chunks of :meth:`Vocabulary.encode` output, each with a flat array of its word ids."""
        for batch in batches:
            offsets = lengths_to_offsets(batch["n_words"].to_numpy())
            starts = np.flatnonzero(
                run_start_mask(offsets[:-1] // _CHUNK_WORDS)
            ).tolist()
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                chunk = batch.slice(start, end - start)
                yield chunk, self._ids(chunk)

    def _ids(self, chunk: pa.RecordBatch) -> np.ndarray:
        ids = np.concatenate(
            [unpack(packed_ids, np.int64) for packed_ids in chunk["ids"].to_pylist()]
        )
        rare_positions = np.flatnonzero(ids < 0)
        text_keys = np.arange(len(chunk)) << 32
        rare_indices, shapes = np.divmod(~ids[rare_positions], NUM_SHAPES)
        matched_indices, matched_ids = (
            field.to_numpy() for field in chunk["found"].flatten().flatten()
        )
        lookup = pd.Index(
            np.repeat(text_keys, chunk["found"].value_lengths().fill_null(0).to_numpy())
            | matched_indices
        )
        indexer = lookup.get_indexer(
            np.repeat(text_keys, chunk["n_words"].to_numpy())[rare_positions]
            | rare_indices
        )
        ids[rare_positions] = self.bounds[shapes + 1] - 1
        ids[rare_positions[indexer >= 0]] = matched_ids[indexer[indexer >= 0]]
        return ids


@dataclass(frozen=True)
class Vocabulary:
    """The ``id``, ``shape`` and ``count`` of every ``word``, plus the lookup tables used on executors."""

    words: DataFrame
    head: Broadcast
    frequencies: WordFrequencies

    @classmethod
    def of(
        cls, docs: DataFrame, num_unseen_words: int, max_broadcast_words: int
    ) -> "Vocabulary":
        """Count all words and assign ids, broadcasting up to ``max_broadcast_words`` of the most frequent."""
        workspace = Workspace(docs.sparkSession, "vocabulary")
        counts = docs.select(text_bytes().alias("text")).mapInArrow(
            _count_words, "word long, shape int, count long"
        )
        total_counts = counts.groupBy("word").agg(
            F.min("shape").alias("shape"), F.sum("count").alias("count")
        )
        counts = workspace.store(total_counts)
        sorted_counts = counts.orderBy("shape", F.desc("count"), "word")
        words = workspace.store(
            sorted_counts.withColumn("id", F.monotonically_increasing_id())
        )
        workspace.release(counts)

        partition_id = F.shiftright("id", _POSITION_BITS).cast("int")
        runs = (
            words.groupBy(partition_id.alias("part"), "shape", "count")
            .agg(F.count("*").alias("size"))
            .toArrow()
        )
        partition_ids, shapes, word_counts, run_lengths = (
            column.to_numpy() for column in runs.columns
        )
        partition_offsets = F.lit(
            lengths_to_offsets(
                np.bincount(partition_ids, run_lengths).astype(np.int64)
            ).tolist()
        )
        words = words.withColumn(
            "id",
            partition_offsets[partition_id]
            + F.col("id") % (1 << _POSITION_BITS)
            + F.col("shape"),
        )
        descending_order = np.argsort(-word_counts)
        count_cutoff = word_counts[descending_order][
            run_lengths[descending_order].cumsum() > max_broadcast_words
        ].max(initial=0)
        head = (
            words.where(F.col("count") > int(count_cutoff))
            .select("word", "id")
            .toArrow()
        )
        head = docs.sparkSession.sparkContext.broadcast(
            (pd.Index(head["word"].to_numpy()), head["id"].to_numpy())
        )

        unseen_per_shape = num_unseen_words / NUM_SHAPES
        masses = np.append(
            run_lengths * (word_counts + _SMOOTHING),
            np.full(NUM_SHAPES, unseen_per_shape * _SMOOTHING),
        )
        shapes = np.append(shapes, np.arange(NUM_SHAPES))
        run_lengths = np.append(run_lengths, np.ones(NUM_SHAPES, np.int64))
        order = np.lexsort((-np.append(word_counts, np.zeros(NUM_SHAPES)), shapes))
        bounds = lengths_to_offsets(np.bincount(shapes, run_lengths).astype(np.int64))
        run_starts = lengths_to_offsets(run_lengths[order]).astype(np.float64)
        masses = np.append(0, np.cumsum(masses[order]))
        return cls(
            words, head, WordFrequencies(bounds, unseen_per_shape, run_starts, masses)
        )

    def most_frequent(self, n: int) -> np.ndarray:
        """Return the ids of the top ``n`` words, most frequent first."""
        return np.array(
            [row.id for row in self.words.orderBy(F.desc("count"), "word").take(n)],
            np.int64,
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Materialize encoded rows for :meth:`WordFrequencies.decode`, with an increasing ``row`` id and a text hash ``tag``."""
        workspace = Workspace(docs.sparkSession, "word-ids")
        texts = docs.select(document_id(), text_bytes().alias("text")).withColumn(
            "tag", F.xxhash64("text")
        )
        schema = "doc_id long, tag long, n_words long, ids binary, rare array<long>"
        head_encoded = texts.mapInArrow(
            partial(_encode_with_head_vocabulary, head=self.head), schema
        )
        # Materialize the row ids so both downstream branches see the same values, even after a retry.
        head_encoded = workspace.store(
            head_encoded.withColumn("row", F.monotonically_increasing_id())
        )
        num_partitions = max(len(head_encoded.inputFiles()), 1)
        rare_words = head_encoded.select(
            "row", F.posexplode("rare").alias("place", "word")
        ).join(self.words, "word")
        rare_ids_agg = F.sort_array(F.collect_list(F.struct("place", "id"))).alias(
            "found"
        )
        rare_ids_by_row = (
            rare_words.select("row", "place", "id")
            .repartition(num_partitions, "row")
            .groupBy("row")
            .agg(rare_ids_agg)
        )
        joined = (
            head_encoded.drop("rare")
            .repartition(num_partitions, "row")
            .join(rare_ids_by_row, "row", "left")
        )
        encoded = workspace.store(joined.sortWithinPartitions("row"))
        workspace.release(head_encoded)
        return encoded
