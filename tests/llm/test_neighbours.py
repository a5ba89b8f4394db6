"""Tests for multi-probe nearest neighbour search against a brute-force reference."""

from functools import partial

import numpy as np

from chatlake.llm.neighbours import find_exact_neighbours, nearest_neighbours
from chatlake.llm.stable_hashing import HashTables
from tests.llm.corpora import with_clashing_columns

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(
    matrix: np.ndarray, query_ids: range, k: int
) -> dict[tuple[int, int], tuple[int, float]]:
    """Map top-k (query_id, vec_id) pairs to (rank, score). Summation order is fixed so identical vectors tie."""
    matrix = matrix.astype(np.float32).astype(float)
    expected = {}
    for query_id in query_ids:
        scores = np.cumsum(matrix * matrix[query_id], axis=1)[:, -1]
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        expected |= {
            (query_id, vec_id): (rank, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        }
    return expected


def collect_neighbours(result) -> dict[tuple[int, int], tuple[int, float]]:
    return {
        (row.query_id, row.vec_id): (row.rank, row.score) for row in result.collect()
    }


def test_probes_start_at_query_bucket_and_are_ordered_by_boundary_distance():
    tables = HashTables(np.eye(2)[None], np.zeros((1, 2)), np.array([[1, 100]]))
    assert tables.probes(np.array([[5.1, 7.7]]), 9)[0, 0].tolist() == [
        705,
        704,
        805,
        804,
        605,
        604,
        706,
        806,
        606,
    ]


def test_recall_with_varying_norms_skewed_vectors_and_small_tiles(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(3000, 24)) * rng.uniform(0.5, 1.5, (3000, 1))
    matrix[::3] = matrix[0]
    vectors = spark.createDataFrame(list(enumerate(matrix.tolist())), VECTOR_SCHEMA)
    queries = vectors.filter("vec_id % 10 = 0")
    expected = brute_force_knn(matrix, range(0, 3000, 10), k=10)

    assert (
        collect_neighbours(find_exact_neighbours(vectors, queries, k=10, tile_rows=200))
        == expected
    )
    actual = collect_neighbours(
        nearest_neighbours(vectors, queries, k=10, tuning_queries=60, tile_rows=200)
    )
    assert len(actual) == len(expected)
    assert len(actual.keys() & expected.keys()) >= 0.9 * len(expected)
    assert all(
        actual[pair][1] == expected[pair][1] for pair in actual.keys() & expected.keys()
    )


def test_result_is_independent_of_hash_tables_per_shuffle(spark):
    vectors = spark.createDataFrame(
        list(enumerate(np.random.default_rng(1).normal(size=(800, 16)).tolist())),
        VECTOR_SCHEMA,
    )
    search = partial(
        nearest_neighbours,
        vectors,
        vectors.filter("vec_id % 10 = 0"),
        k=5,
        recall=0.7,
        tables=3,
        probes=4,
    )
    assert collect_neighbours(search(tables_at_once=2)) == collect_neighbours(
        search(tables_at_once=3)
    )


def test_handles_edge_case_rows_ties_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (2, [1.0, 1.0]),
        (3, [-1.0, -2.0, 9.0]),
        (3, [-9.0]),
    ]
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [1.0, float("-inf")],
    ]
    rows = [*valid_rows, (None, [5.0, 5.0]), *enumerate(invalid_embeddings, 10)]
    vectors = with_clashing_columns(spark.createDataFrame(rows, VECTOR_SCHEMA))
    result = nearest_neighbours(
        vectors, vectors.filter("vec_id = 0 OR vec_id > 9 OR vec_id IS NULL")
    )
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert sorted(result.collect()) == [(0, 1, 1, 3.0), (0, 2, 2, 3.0), (0, 3, 3, -5.0)]


def test_empty_table(spark):
    empty_df = spark.createDataFrame([], VECTOR_SCHEMA)
    assert nearest_neighbours(empty_df, empty_df).collect() == []
