"""Order-preserving packing of documents into training sequences.

The corpus is range-partitioned by id into shards of roughly equal byte size. Each task streams and
tokenizes its shards, then uses :mod:`chatlake.llm.cutting` to choose cut points for one bounded group
of whole documents at a time. Text is shuffled once; tokens are never shuffled.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.llm.arrays import to_binary_column, split_batches, lengths_to_offsets
from chatlake.llm.cutting import CutCosts
from chatlake.llm.documents import document_id, row_key, text_or_empty
from chatlake.llm.tokenizing import TOKEN_ID_DTYPE, Encoder, shared_encoder
from chatlake.session import get_shuffle_partitions
from chatlake.sources.shipping import ship_library

_CHUNK_BYTES = 1 << 19
_TOKENS_PER_GROUP = 1 << 21
_SAMPLES_PER_SHARD = 8
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def _shard_number(texts: DataFrame, shard_bytes: int, max_shards: int) -> Column:
    """Return a shard id that increases with ``doc``. Hash-based sampling keeps boundaries stable on reruns and retries."""
    hash_fraction = F.pmod(F.xxhash64("doc", "tag"), F.lit(1 << 53)) / (1 << 53)
    sample = (
        texts.select(
            "doc", (hash_fraction / (F.octet_length("text") + 1)).alias("priority")
        )
        .filter(F.col("priority") < _SAMPLES_PER_SHARD / shard_bytes)
        .orderBy("priority", "doc")
        .limit(max_shards * _SAMPLES_PER_SHARD)
        .toArrow()
    )
    boundaries = np.sort(sample["doc"].to_numpy())[
        _SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD
    ]
    boundaries_bc = texts.sparkSession.sparkContext.broadcast(boundaries.copy())

    @F.arrow_udf("int")
    def assign_shard(doc_ids: pa.Array, tags: pa.Array) -> pa.Array:
        """Look up each row's shard. Ids that span several shards, as the null id may, are distributed by tag."""
        first, last = (
            np.searchsorted(boundaries_bc.value, doc_ids.to_numpy(), side)
            for side in ("left", "right")
        )
        return pa.array(first + tags.to_numpy() % (last - first + 1), pa.int32())

    return assign_shard("doc", "tag")


def _tokenize_document_groups(
    batches: Iterator[pa.RecordBatch], encoder: Encoder
) -> Iterator[tuple[int, list, list]]:
    """Yield ``(shard, doc_ids, tokens)`` for each group of consecutive documents within a shard."""
    current_shard = None
    doc_ids = []
    tokens = []
    token_count = 0
    for chunk in split_batches(batches, "text", _CHUNK_BYTES):
        encoded = encoder.encode(chunk["text"])
        for shard, doc_id, doc_tokens in zip(
            chunk["shard"].to_pylist(), chunk["doc_id"].to_pylist(), encoded
        ):
            if doc_ids and (shard != current_shard or token_count >= _TOKENS_PER_GROUP):
                yield current_shard, doc_ids, tokens
                doc_ids, tokens, token_count = [], [], 0
            current_shard = shard
            token_count = token_count + len(doc_tokens) + 1
            doc_ids.append(doc_id)
            tokens.append(doc_tokens)
    if doc_ids:
        yield current_shard, doc_ids, tokens


def _pieces(
    doc_ids: list,
    token_ids: np.ndarray,
    doc_offsets: np.ndarray,
    cuts: np.ndarray,
    first_sequence_id: int,
) -> pa.RecordBatch:
    """Split tokens at document boundaries and cut points, numbering sequences from ``first_sequence_id``."""
    piece_offsets = np.union1d(doc_offsets, cuts)
    starts = piece_offsets[:-1]
    doc_idx, sequence_idx = (
        np.searchsorted(offsets, starts, "right") - 1 for offsets in (doc_offsets, cuts)
    )
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()).take(doc_idx),
            "start": starts - doc_offsets[doc_idx],
            "length": np.diff(piece_offsets),
            "doc_tokens": np.diff(doc_offsets)[doc_idx],
            "sequence_id": first_sequence_id + sequence_idx,
            "offset": starts - cuts[sequence_idx],
            "ids": to_binary_column(token_ids, piece_offsets),
        }
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    costs: CutCosts = CutCosts(),
    end_id: int = 0,
    shard_bytes: int = 1 << 20,
    max_shards: int = 200_000,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and pack the tokens into sequences in ``doc_id`` order.

    Returns one row per document piece in a sequence: ``doc_id``, its ``start`` and ``length`` in the
    document, ``doc_tokens``, ``sequence_id``, its ``offset`` in the sequence, and the token ``ids`` as
    little-endian 32-bit integers. Sequence ids increase in corpus order, with gaps between shards.
    Each shard holds about ``shard_bytes`` of text, or more once ``max_shards`` is reached.

    Null or empty text produces only ``end_id``; long text spans as many sequences as needed. Rows are
    not deduplicated. Rows with the same id are ordered by a hash of the text, and null ids sort last.
    """
    spark = docs.sparkSession
    ship_library(spark)
    tokenizer_bc = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    texts = docs.select(document_id(), *row_key(), text_or_empty().alias("text"))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_bc.value)
        end_token = np.array([end_id], TOKEN_ID_DTYPE)
        sequence_id = 0
        for shard, doc_ids, tokens in _tokenize_document_groups(batches, encoder):
            token_ids = np.concatenate(
                [part for doc_tokens in tokens for part in (doc_tokens, end_token)]
            )
            doc_offsets = lengths_to_offsets(
                [len(doc_tokens) + 1 for doc_tokens in tokens]
            )
            cuts = costs.best_cuts(
                *costs.candidates(doc_offsets, encoder.sentence_ends(token_ids))
            )
            sequence_id = max(sequence_id, shard << 32)
            yield _pieces(doc_ids, token_ids, doc_offsets, cuts, sequence_id)
            sequence_id += len(cuts) - 1

    return (
        texts.withColumn("shard", _shard_number(texts, shard_bytes, max_shards))
        .repartitionById(get_shuffle_partitions(spark), "shard")
        .sortWithinPartitions("shard", "doc", "tag")
        .mapInArrow(pack_partition, _PIECE_SCHEMA)
    )
