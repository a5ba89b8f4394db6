"""Tests for exact deduplication, covering both the hot-key and the regular code path."""

import hashlib
from collections import Counter, defaultdict

import pytest

from chatlake.llm.exact_dedup import (
    drop_exact_duplicates,
    find_frequent_digests,
    mark_exact_duplicates,
)
from tests.llm.corpora import (
    count_row_values,
    documents,
    last_if_null,
    make_edge_case_rows,
    get_physical_plan,
    with_clashing_columns,
)

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")
HOT_ROWS = [
    (n, "the same" + " " * (n % 7) if n % 3 else f"text {n // 6}")
    for n in range(100, 700)
]
ROWS = [
    *make_edge_case_rows(),
    *HOT_ROWS,
    HOT_ROWS[4],
    (800, "éé"),
    (801, "é é"),
    (802, "é\té"),
]


def groups(rows: list[tuple]) -> dict[str, list[tuple]]:
    """Group rows by digest, with the row to retain first in each group."""
    rows_by_digest = defaultdict(list)
    for row in sorted(rows, key=lambda row: (-len(row[1] or ""), last_if_null(row[0]))):
        rows_by_digest[
            hashlib.sha256(b"".join((row[1] or "").encode().split())).hexdigest()
        ].append(row)
    return rows_by_digest


@pytest.mark.parametrize("counters", [4, 1000])
def test_mark_duplicates_matches_brute_force_for_any_counter_count(spark, counters):
    result_df = mark_exact_duplicates(
        with_clashing_columns(documents(spark, ROWS)), counters
    )
    assert count_row_values(result_df, *COLUMNS) == Counter(
        (row[0], group[0][0], len(group), rank == 0, digest)
        for digest, group in groups(ROWS).items()
        for rank, row in enumerate(group)
    )
    assert "Python" not in get_physical_plan(
        result_df
    ) and "BroadcastHashJoin" in get_physical_plan(result_df)


def test_drop_duplicates_keeps_canonical_rows_and_preserves_schema(spark):
    docs = with_clashing_columns(documents(spark, ROWS))
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert count_row_values(deduplicated_df, "doc_id", "text") == Counter(
        group[0][:2] for group in groups(ROWS).values()
    )


def test_finds_frequent_digests_with_exact_counts(spark):
    digest_expr = "CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 10 = 1 THEN 'some' ELSE string(id) END AS digest"
    digests_df = spark.range(30_000, numPartitions=6).selectExpr(
        digest_expr, "id AS claim"
    )
    assert sorted(find_frequent_digests(digests_df, counters=100).collect()) == [
        ("some", 2000, 1),
        ("third", 10_000, 0),
    ]


def test_empty_table(spark):
    assert mark_exact_duplicates(documents(spark, [])).select(*COLUMNS).collect() == []
