"""Exact inner-product reranking of the vectors in each query's probed buckets.

Buckets are grouped into cells. A cell with too many vectors or probes is split into tiles, each pairing
a part of its vectors with a block of its probes, so a hot bucket is searched exhaustively across many
tasks. Each tile returns only the top ``k`` results per query.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from chatlake.llm.arrays import flatten_binary_column, run_start_mask, ragged_arange
from chatlake.llm.workspace import Workspace
from chatlake.operators.skew import salted_join

_SCORES_PER_BATCH = 1 << 20
# Rounding error allowed in matrix products, relative to the vector norms. They only shortlist candidates.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class VectorFormat:
    """Binary encoding of vectors. Spark copies raw bytes much faster than array columns."""

    dtype: str
    dimensions: int

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Decode a vector column into a float64 matrix with one row per vector, zero-padding short vectors."""
        data, offsets = flatten_binary_column(
            vectors.combine_chunks()
            if isinstance(vectors, pa.ChunkedArray)
            else vectors
        )
        sizes = np.diff(offsets) // np.dtype(self.dtype).itemsize
        matrix = np.zeros((len(vectors), self.dimensions))
        matrix[np.arange(self.dimensions) < sizes[:, None]] = data.view(self.dtype)
        return matrix


class _Tile:
    """A subset of index entries and query probes. Pair ids are ``probe_idx * len(entries) + entry_idx``."""

    def __init__(
        self, entries: pa.Table, probes: pa.Table, format: VectorFormat, k: int
    ):
        self.k = k
        self.entries = entries.sort_by("bucket")
        self.visits = probes
        self.vectors = format.matrix(self.entries["vector"])
        self.queries = format.matrix(probes["vector"])
        self.vec_ids = self.entries["vec_id"].to_numpy()
        self.query_ids = probes["query_id"].to_numpy()

    def _meetings(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each bucket's slice of entries with the indices of its probes, in bounded batches."""
        bucket_lists = self.visits["buckets"].combine_chunks()
        probe_buckets, entry_buckets = (
            bucket_lists.flatten().to_numpy(),
            self.entries["bucket"].to_numpy(),
        )
        order = np.argsort(probe_buckets)
        probe_buckets, probe_idx = (
            probe_buckets[order],
            bucket_lists.value_parent_indices().to_numpy()[order],
        )
        starts = np.flatnonzero(run_start_mask(entry_buckets))
        probe_starts, probe_ends = (
            np.searchsorted(probe_buckets, entry_buckets[starts], side)
            for side in ("left", "right")
        )
        for start, end, low, high in zip(
            starts, [*starts[1:], len(entry_buckets)], probe_starts, probe_ends
        ):
            batch_size = max(_SCORES_PER_BATCH // (end - start), 1)
            for offset in range(low, high, batch_size):
                yield slice(start, end), probe_idx[
                    offset : min(offset + batch_size, high)
                ]

    def _best(self, shortlists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return each probe's top ``k`` pairs and their scores, summed in a fixed order so that ties are exact."""
        pairs = np.concatenate(shortlists)
        probe_idx, entry_idx = np.divmod(pairs, len(self.vectors))
        scores = np.zeros(len(pairs))
        for query_component, entry_component in zip(
            self.queries.T.copy(), self.vectors.T.copy()
        ):
            scores += query_component[probe_idx] * entry_component[entry_idx]
        order = np.lexsort((self.vec_ids[entry_idx], -scores, probe_idx))
        top_k = order[ragged_arange(np.bincount(probe_idx)) < self.k]
        return pairs[top_k], scores[top_k]

    def search(self) -> pa.Table:
        min_scores = self.visits["floor"].to_numpy()
        tolerance = (
            _ROUNDING_TOLERANCE
            * np.linalg.norm(self.queries, axis=1)
            * np.linalg.norm(self.vectors, axis=1).max()
        )
        shortlists = [np.empty(0, np.int64)]
        num_pending = 0
        for entry_slice, probe_batch in self._meetings():
            scores = self.queries[probe_batch] @ self.vectors[entry_slice].T
            not_self = self.query_ids[probe_batch, None] != self.vec_ids[entry_slice]
            threshold = min_scores[probe_batch]
            if scores.shape[1] > self.k:
                threshold = np.maximum(
                    threshold,
                    np.partition(np.where(not_self, scores, -np.inf), -self.k)[
                        :, -self.k
                    ],
                )
            rows, columns = np.nonzero(
                not_self & (scores >= (threshold - tolerance[probe_batch])[:, None])
            )
            shortlists.append(
                probe_batch[rows] * len(self.vectors) + entry_slice.start + columns
            )
            if (num_pending := num_pending + len(rows)) > _SCORES_PER_BATCH:
                shortlists = [self._best(shortlists)[0]]
                num_pending = 0
        pairs, scores = self._best(shortlists)
        probe_idx, entry_idx = np.divmod(pairs, len(self.vectors))
        return pa.table(
            {
                "query_id": self.query_ids[probe_idx],
                "vec_id": self.vec_ids[entry_idx],
                "score": scores,
            }
        )


def rerank(
    entries: DataFrame,
    probes: DataFrame,
    workspace: Workspace,
    format: VectorFormat,
    k: int,
    tile_rows: int,
) -> DataFrame:
    """Return candidates (``query_id``, ``vec_id``, ``score``) that include each query's top ``k`` probed vectors.

    ``entries`` has columns ``cell``, ``bucket``, ``vec_id`` and ``vector``. ``probes`` has ``cell``, the
    ``buckets`` to search in that cell, ``query_id``, ``vector``, and ``floor``, the minimum score to consider.
    """

    def count_splits(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / tile_rows).alias(output_col)
        )

    def group_by_tile(
        df: DataFrame, key: str, split_col: str, replica_col: str
    ) -> GroupedData:
        tiled = salted_join(df, cell_splits, ["cell"]).selectExpr(
            *(f"{name} AS {name}" for name in df.columns),
            f"pmod(xxhash64({key}), {split_col}s) AS {split_col}",
            f"explode(sequence(0, {replica_col}s - 1)) AS {replica_col}",
        )
        return tiled.groupBy("cell", "part", "block")

    def search_tile(tile_entries: pa.Table, tile_probes: pa.Table) -> pa.Table:
        if not len(tile_entries) or not len(tile_probes):
            return pa.schema(
                {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
            ).empty_table()
        return _Tile(tile_entries, tile_probes, format, k).search()

    cell_splits = workspace.store(
        count_splits(entries, "parts").join(count_splits(probes, "blocks"), "cell")
    )
    tiles = group_by_tile(entries, "vec_id", "part", "block").cogroup(
        group_by_tile(probes, "query_id", "block", "part")
    )
    return tiles.applyInArrow(search_tile, "query_id long, vec_id long, score double")


def select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Deduplicate candidates and return the top ``k`` per query with their ``rank``."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    distinct = (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    return distinct.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
