"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
from collections import Counter
from collections.abc import Iterable
from itertools import combinations

import pytest
import xxhash

from chatlake.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from chatlake.llm.workspace import Workspace
from chatlake.session import overridden
from chatlake.sources.shipping import ship_library
from tests.llm.corpora import (
    count_row_values,
    documents,
    last_if_null,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

BASE_WORDS = generate_text(20, 600).split()
EDITED_ROWS = [
    (100 + n, " ".join([*BASE_WORDS[: 9 * n], "edit", *BASE_WORDS[9 * n + n % 3 :]]))
    for n in range(60)
]
ROWS = [
    *make_edge_case_rows(),
    *EDITED_ROWS,
    (200, "One two"),
    (201, "one  TWO"),
    (202, "É"),
    (203, "é"),
]


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[pos : pos + 4])
        for pos in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_close_pairs(nodes: Iterable[int], max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(nodes, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    fingerprints = [(row[0], reference_simhash(row[1])) for row in ROWS]
    nodes = {node for _, node in fingerprints}
    groups = find_components(nodes, find_close_pairs(nodes, 4))
    min_ids = {
        node: min(
            (i for i, other in fingerprints if other in groups[node]), key=last_if_null
        )
        for node in nodes
    }
    return [
        (doc_id, f"{node:016x}", min_ids[node], groups[node])
        for doc_id, node in fingerprints
    ]


def test_groups_edge_case_rows_and_near_duplicates(spark, expected):
    result = find_near_duplicate_groups(with_clashing_columns(documents(spark, ROWS)))
    assert count_row_values(result, "doc_id", "fingerprint", "component_id") == Counter(
        row[:3] for row in expected
    )
    assert max(len(row[3]) for row in expected) > 15


def test_drop_near_duplicates_keeps_one_row_per_group(spark, expected):
    docs = with_clashing_columns(documents(spark, ROWS))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert count_row_values(deduped_df, "doc_id") == Counter(
        (min_id,) for min_id, _ in {row[2:] for row in expected}
    )


@pytest.mark.parametrize(
    "distance, part_rows", [(1, 1024), (4, 1024), (4, 16), (7, 1024)]
)
def test_spanning_edges_preserve_components_at_max_distance_and_in_skewed_buckets(
    spark, distance, part_rows
):
    ship_library(spark)
    rng = random.Random(distance)

    def flip_bits(node: int, num_bits: int, width: int = 64) -> int:
        return node ^ sum(1 << bit for bit in rng.sample(range(width), num_bits))

    centres = [rng.getrandbits(64) for _ in range(150)]
    neighbours = [
        flip_bits(centre, distance + extra_bits)
        for centre in centres
        for extra_bits in (0, 1)
    ]
    dense_cluster = [
        flip_bits(centres[0], rng.randint(3, 6), width=40) for _ in range(200)
    ]
    nodes = {node - 2**63 for node in centres + neighbours + dense_cluster}
    nodes_df = spark.createDataFrame([(node,) for node in nodes], "node long")
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "150"}):
        edges = find_spanning_edges(
            nodes_df, Workspace(spark, "test"), distance, part_rows
        ).collect()
    assert find_components(nodes, edges) == find_components(
        nodes, find_close_pairs(nodes, distance)
    )


def test_empty_table(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
