"""Approximate nearest neighbours by inner product, with multiprobe p-stable hashing.

Vectors are scaled and given one more coordinate that puts them on the unit sphere, where the largest
inner product is the smallest distance (Neyshabur and Srebro, 2015). They are hashed there, and scored
as they came. Both sides have ``vec_id`` and ``embedding``, and:

- A row takes no part if its id is null, or its vector is null, zero, or not finite throughout.
- A short vector is filled up with zeros.
- Repeated rows count once. An id with several vectors counts once too, with its best score.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlake.llm.arrays import binary_column, changes, mix, offsets_of
from chatlake.llm.reranking import VectorFormat, rerank, top_ranked
from chatlake.llm.stable_hashing import HashTables
from chatlake.llm.workspace import Workspace
from chatlake.sources.shipping import ship_library

log = logging.getLogger(__name__)

_ROWS_AT_ONCE = 512


def _usable(rows: DataFrame, dtype: str) -> DataFrame:
    """The distinct rows that take part: ``vec_id``, the ``vector`` as bytes, and its ``length``."""

    def as_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["embedding"]
            components = lists.flatten().to_numpy().astype(dtype)
            sizes = lists.value_lengths().to_numpy()
            yield batch.set_column(
                1, "vector", binary_column(components, offsets_of(sizes))
            )

    length = (
        "sqrt(aggregate(embedding, 0D, (total, x) -> total + double(x) * x)) AS length"
    )
    measured = rows.selectExpr("cast(vec_id AS long)", "embedding", length)
    usable = measured.filter(
        "vec_id IS NOT NULL AND length > 0 AND length < double('inf')"
    )
    return usable.mapInArrow(
        as_bytes, "vec_id long, vector binary, length double"
    ).distinct()


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, _ROWS_AT_ONCE)
            for start in range(0, len(batch), _ROWS_AT_ONCE)
        )


@dataclass(frozen=True)
class _Space:
    """The map to the unit sphere."""

    format: VectorFormat
    longest: float

    def points(self, vectors: pa.Array) -> np.ndarray:
        scaled = self.format.matrix(vectors) / self.longest
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))]
        )

    def queries(self, vectors: pa.Array) -> np.ndarray:
        matrix = np.pad(self.format.matrix(vectors), [(0, 0), (0, 1)])
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@dataclass(frozen=True)
class _Hashing:
    """Sends vectors and queries to buckets. Each table's buckets are dealt over its own ``cells``."""

    space: _Space
    tables: HashTables
    cells: int

    def _cells(self, buckets: np.ndarray) -> np.ndarray:
        """The cells of buckets that are arranged by row, table and probe."""
        dealt = (mix(buckets.astype(np.uint64)) % np.uint64(self.cells)).astype(
            np.int64
        )
        return dealt + np.arange(buckets.shape[1])[:, None] * self.cells

    def entries(self, vectors: DataFrame) -> DataFrame:
        def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in _slices(batches):
                buckets = self.tables.buckets(self.space.points(rows["vector"]))
                copies = rows.take(np.repeat(np.arange(len(rows)), buckets.shape[1]))
                cells = self._cells(buckets[:, :, None])
                yield copies.append_column("cell", cells.ravel()).append_column(
                    "bucket", buckets.ravel()
                )

        return vectors.mapInArrow(
            hashed, "vec_id long, vector binary, cell long, bucket long"
        )

    def visits(self, queries: DataFrame, probes: int) -> DataFrame:
        def probed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in _slices(batches):
                buckets = self.tables.probes(self.space.queries(rows["vector"]), probes)
                askers = np.repeat(np.arange(len(rows)), buckets[0].size)
                cells = self._cells(buckets).ravel()
                order = np.lexsort((cells, askers))
                starts = np.flatnonzero(changes(askers) | changes(cells[order]))
                lists = pa.ListArray.from_arrays(
                    np.append(starts, len(order)), buckets.ravel()[order]
                )
                copies = rows.take(askers[starts])
                yield copies.append_column("cell", cells[order[starts]]).append_column(
                    "buckets", lists
                )

        return queries.mapInArrow(
            probed, f"{queries.schema.toDDL()}, cell long, buckets array<long>"
        )


class _Search:
    """The usable vectors and queries of one search, stored."""

    def __init__(self, vectors: DataFrame, queries: DataFrame, k: int, tile_rows: int):
        ship_library(vectors.sparkSession)
        self.work = Workspace(vectors.sparkSession, "neighbours")
        self.k = k
        self.tile_rows = tile_rows
        single = all(
            dict(rows.dtypes)["embedding"] == "array<float>"
            for rows in (vectors, queries)
        )
        dtype = "<f4" if single else "<f8"
        # Equal vectors tie, and ties go to small ids: beyond the first k + 1, none can be a result.
        place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
        contenders = (
            _usable(vectors, dtype)
            .withColumn("place", place)
            .filter(F.col("place") <= k + 1)
        )
        contenders = self.work.store(contenders.drop("place"))
        self.vectors = contenders.drop("length")
        asked = _usable(queries, dtype).selectExpr(
            "vec_id AS query_id", "vector", "double('-inf') AS floor"
        )
        self.queries = self.work.store(asked)

        both = contenders.unionByName(self.queries, allowMissingColumns=True)
        self.count, longest, size = both.selectExpr(
            "count(length)", "max(length)", "max(octet_length(vector))"
        ).first()
        self.space = _Space(
            VectorFormat(dtype, (size or 0) // np.dtype(dtype).itemsize), longest or 1.0
        )

    def rerank(self, entries: DataFrame, visits: DataFrame) -> DataFrame:
        return rerank(
            entries, visits, self.work, self.space.format, self.k, self.tile_rows
        )

    def improved(
        self, found: DataFrame | None, hashing: _Hashing, probes: int
    ) -> DataFrame:
        """Store the best of what was ``found`` so far and of what these probes add; ``found`` is given up.

        A query's worst result is a floor to the scores that are still worth reporting.
        """
        entries = hashing.entries(self.vectors)
        if found is None:
            return self.work.store(
                top_ranked(
                    self.rerank(entries, hashing.visits(self.queries, probes)), self.k
                )
            )
        floors = found.filter(F.col("rank") == self.k).select("query_id", "score")
        floored = self.queries.join(floors, "query_id", "left")
        floored = floored.select(
            "query_id", "vector", F.coalesce("score", "floor").alias("floor")
        )
        further = self.rerank(entries, hashing.visits(floored, probes))
        merged = self.work.store(top_ranked(found.drop("rank").union(further), self.k))
        self.work.release(found)
        return merged

    def exactly(self, queries: DataFrame) -> DataFrame:
        """Some queries against all vectors, a cell of them at a time."""
        cells = self.count // self.tile_rows + 1
        entries = self.vectors.selectExpr(
            "*", f"pmod(hash(vec_id), {cells}L) AS cell", "0L AS bucket"
        )
        visits = queries.selectExpr(
            "*", f"explode(sequence(0L, {cells - 1}L)) AS cell", "array(0L) AS buckets"
        )
        return top_ranked(self.rerank(entries, visits), self.k)

    def tuned(
        self, tables: HashTables, probes: int, recall: float, sample_size: int
    ) -> HashTables:
        """Choose the slot width by the true neighbours of a sample of queries."""
        sample = self.queries.orderBy(
            F.xxhash64("query_id"), "query_id", "vector"
        ).limit(sample_size)
        sample = self.work.store(sample)
        truth = self.vectors.join(F.broadcast(self.exactly(sample)), "vec_id").toArrow()
        if not len(truth):
            return tables
        asked = sample.toArrow().sort_by("query_id")
        askers = np.searchsorted(
            asked["query_id"].to_numpy(), truth["query_id"].to_numpy()
        )
        points = (
            self.space.queries(asked["vector"]),
            askers,
            self.space.points(truth["vector"]),
        )
        tables, reached = tables.tuned(*points, probes, recall)
        log.info(
            "slots of width %.3g reach %.3f of the sample's true neighbours",
            tables.width,
            reached,
        )
        return tables


def exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, tile_rows: int = 16_384
) -> DataFrame:
    """What :func:`nearest_neighbours` approximates, by brute force in tiles; for measuring recall."""
    search = _Search(vectors, queries, k, tile_rows)
    return search.exactly(search.queries)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    tables: int = 12,
    probes: int = 48,
    tuning_queries: int = 200,
    tile_rows: int = 16_384,
    seed: int = 0,
    tables_at_once: int = 2,
) -> DataFrame:
    """Each query's ``k`` largest inner products found: ``query_id``, ``rank``, ``vec_id``, ``score``.

    A query never finds its own id, and ties go to the smaller id. The slot width is the least at which
    a sample of at most ``tuning_queries`` queries reaches ``recall``, measured by brute force against
    all vectors. A query that lacks results after all ``probes`` is searched exactly.

    Each table needs its own copy of the vectors, so only ``tables_at_once`` of them are shuffled at a
    time. That bounds the disk in use and the work lost with an executor, and has no effect on the result.
    """
    search = _Search(vectors, queries, k, tile_rows)
    hashes = max(search.count.bit_length() - 3, 4)
    drawn = HashTables.draw(search.space.format.dimensions + 1, tables, hashes, seed)
    tuned = search.tuned(drawn, probes, recall, tuning_queries)
    cells = 2 * search.count // tile_rows + 1
    hashings = [
        _Hashing(search.space, group, cells) for group in tuned.groups(tables_at_once)
    ]

    # The queries' own buckets come first, so that the many other probes already have a floor.
    found = search.improved(None, hashings[0], probes=1)
    for hashing in hashings:
        found = search.improved(found, hashing, probes)

    lacking = search.queries.join(found.filter(F.col("rank") == k), "query_id", "anti")
    if lacking.isEmpty():
        return found
    lacking = search.work.store(lacking)
    return found.join(lacking, "query_id", "anti").union(search.exactly(lacking))
