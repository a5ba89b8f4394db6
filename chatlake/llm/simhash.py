"""Near-duplicate grouping with SimHash (Charikar, 2002), with no missed fingerprint matches.

If two fingerprints are within Hamming distance ``d``, at least one of ``d // 2 + 1`` segments differs in
at most one bit. Each fingerprint is therefore indexed under 64 signatures, one per bit: that bit's segment
with the bit as a wildcard. Matching fingerprints always share a signature, and candidates are then verified.

Identical fingerprints are indexed once. Skewed signatures are split into tiles, and each task emits a
spanning forest of its matches rather than all matching pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from chatlake.llm.documents import (
    MAX_DOC_ID,
    deduplicate_by_row_key,
    document_id,
    row_key,
    text_bytes,
)
from chatlake.llm.workspace import Workspace
from chatlake.operators.graph import connected_components
from chatlake.operators.skew import salted_join
from chatlake.session import get_shuffle_partitions
from chatlake.sources.shipping import ship_library

_SEED = 42
_SHINGLES_PER_BATCH = 60_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash as a bitwise strict majority of the XXH64 shingle hashes. Only A-Z is lowercased."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    shingle_hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(
        hashes := np.fromiter(islice(shingle_hashes, _SHINGLES_PER_BATCH), "<u8")
    ):
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )


def _compute_fingerprints(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in batch["text"]],
            pa.int64(),
        )
        yield batch.drop_columns("text").append_column("node", fingerprints)


def _build_segment_masks(max_distance: int) -> list[tuple[int, int]]:
    """Return two signed 64-bit masks per bit: its segment's mask, and the same mask with that bit cleared."""
    num_segments = max_distance // 2 + 1
    weights = [1 << bit for bit in range(63)] + [-(1 << 63)]
    masks = [
        sum(w for bit, w in enumerate(weights) if bit * num_segments // 64 == s)
        for s in range(num_segments)
    ]
    return [
        (masks[bit * num_segments // 64], masks[bit * num_segments // 64] - w)
        for bit, w in enumerate(weights)
    ]


def _find_skewed_signatures(
    nodes: DataFrame, max_distance: int, rows_per_part: int
) -> DataFrame:
    """Return each skewed signature and the number of ``parts`` to split it into.

    A signature covers two values of a segment, so counting segment values is sufficient.
    """
    masks = _build_segment_masks(max_distance)
    segments = F.array(
        *(
            F.lit(mask).cast("long")
            for mask in sorted({segment_mask for segment_mask, _ in masks})
        )
    )
    variants = ", ".join(
        f"struct({segment_mask}L AS whole, {mask}L AS mask)"
        for segment_mask, mask in masks
    )
    return (
        nodes.select("node", F.explode(segments).alias("segment"))
        .groupBy("segment", F.expr("node & segment").alias("bits"))
        .count()
        .filter(F.col("count") > rows_per_part)
        .selectExpr("*", f"posexplode(array({variants})) AS (wildcard, variant)")
        .filter("variant.whole = segment")
        .groupBy(F.expr("xxhash64(wildcard, bits & variant.mask)").alias("signature"))
        .agg(F.ceil(F.sum("count") / rows_per_part).alias("parts"))
    )


def _build_spanning_forest(
    tiles: np.ndarray, nodes: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Run union-find on the matches within each tile and return node-to-root edges. Rows must be sorted by tile."""
    bits = nodes.view(np.uint64)
    roots = np.arange(len(nodes))
    left = np.arange(len(nodes))
    offset = 0
    while len(left):
        offset += 1
        left = left[: np.searchsorted(left, len(nodes) - offset)]
        left = left[tiles[left] == tiles[left + offset]]
        matches = left[
            np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
        ]
        while len(matches := matches[roots[matches] != roots[matches + offset]]):
            endpoint_roots = roots[matches], roots[matches + offset]
            roots[np.maximum(*endpoint_roots)] = np.minimum(*endpoint_roots)
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
    is_non_root = nodes != nodes[roots]
    return pa.record_batch(
        {"node": nodes[is_non_root], "other": nodes[roots[is_non_root]]}
    )


def _build_partition_forests(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Run :func:`_build_spanning_forest` over a sorted partition, buffering any tile that may span batches."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [pending, [batch["tile"].to_numpy(), batch["node"].to_numpy()]]
        )
        complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield _build_spanning_forest(*complete, max_distance)
    yield _build_spanning_forest(*pending, max_distance)


def find_spanning_edges(
    nodes: DataFrame, workspace: Workspace, max_distance: int, rows_per_part: int = 1024
) -> DataFrame:
    """Return edges (``node``, ``other``) that give distinct fingerprints the same components as all matching pairs.

    A signature with more than about ``rows_per_part`` fingerprints is split into parts, and each pair
    of parts is compared in its own tile.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the distance is a number of bits below 64")
    skewed_signatures = workspace.store(
        _find_skewed_signatures(nodes, max_distance, rows_per_part)
    )
    masks = F.array(
        *(F.lit(mask).cast("long") for _, mask in _build_segment_masks(max_distance))
    )
    # The explode multiplies rows by 64, so use the shuffle partition count rather than partitioning by input size.
    repartitioned = nodes.select("node").repartition(
        get_shuffle_partitions(nodes.sparkSession), "node"
    )
    variants = repartitioned.select(
        "node", F.posexplode(masks).alias("wildcard", "mask")
    )
    signatures = variants.selectExpr(
        "node", "xxhash64(wildcard, node & mask) AS signature"
    )
    return (
        salted_join(signatures, skewed_signatures, ["signature"], "left")
        .fillna({"parts": 1})
        .withColumn("own", F.expr("pmod(xxhash64(node), parts)"))
        .withColumn("step", F.expr("explode(sequence(1, greatest(parts - 1, 1)))"))
        .withColumn("met", F.expr("(own + step) % parts"))
        .selectExpr(
            "xxhash64(signature, least(own, met), greatest(own, met)) AS tile", "node"
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "node")
        .mapInArrow(
            partial(_build_partition_forests, max_distance=max_distance),
            "node long, other long",
        )
        .distinct()
    )


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint (``node``), and each node's ``rows`` count, ``first`` row key and group ``leader``."""
    ship_library(docs.sparkSession)
    workspace = Workspace(docs.sparkSession, "simhash")
    texts = docs.select(document_id(), *row_key(), text_bytes().alias("text"))
    schema = "doc_id long, doc long, tag long, node long"
    fingerprints = workspace.store(
        texts.mapInArrow(
            partial(_compute_fingerprints, shingle_words=shingle_words), schema
        )
    )
    nodes = workspace.store(
        fingerprints.groupBy("node").agg(
            F.min(F.struct("doc", "tag")).alias("first"), F.count("*").alias("rows")
        )
    )
    spanning_edges = find_spanning_edges(nodes, workspace, max_distance)
    edges = workspace.store(
        spanning_edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")
    )
    members = workspace.store(nodes.join(connected_components(edges), "node", "left"))
    connected_nodes = members.filter("component IS NOT NULL")
    leaders = connected_nodes.groupBy("component").agg(
        F.min("first").alias("leader"), F.count("*").alias("nodes")
    )
    nodes_with_leader = salted_join(
        connected_nodes, workspace.store(leaders), ["component"], fact_count="nodes"
    )
    isolated_nodes = members.filter("component IS NULL").withColumn(
        "leader", F.col("first")
    )
    return fingerprints, isolated_nodes.unionByName(nodes_with_leader.drop("nodes"))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id``, the smallest id in its group.

    Groups are connected components of fingerprints within Hamming distance ``max_distance``. Text shorter
    than a shingle is treated as one shingle. Null, empty and blank texts have fingerprint zero and match
    like any other. Duplicate rows each get a result; ``component_id`` is null if all ids in the group are null.
    """
    fingerprints, nodes = _group_by_fingerprint(docs, shingle_words, max_distance)
    groups = nodes.select(
        "node", "rows", F.nullif("leader.doc", F.lit(MAX_DOC_ID)).alias("component_id")
    )
    return salted_join(fingerprints, groups, ["node"], fact_count="rows").select(
        "doc_id",
        F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with the smallest id, from each group found by :func:`find_near_duplicate_groups`."""
    _, nodes = _group_by_fingerprint(docs, shingle_words, max_distance)
    leaders = nodes.filter("first = leader").select("leader.*")
    return (
        deduplicate_by_row_key(docs)
        .join(leaders, ["doc", "tag"], "semi")
        .select("row.*")
    )
