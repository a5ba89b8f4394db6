"""Tests for source mixing: per-source targets, shard layout and output documents."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from chatlake.llm.mixing import MixturePlan, mix_sources, permute_index
from chatlake.session import overridden
from tests.llm.corpora import (
    count_row_values,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    with_clashing_columns,
)

# 5,000 words are allocated by weights 5, 2, 1, 5. Capping B at 150 pushes the null source over its cap of 1,950.
SOURCE_SIZES = {"B": 50, "a": 1000, "é": 3300, None: 650}
TARGETS = {"B": 150, "a": 2900 * 2 / 3, "é": 2900 / 3, None: 1950}
SOURCES = [source for source, size in SOURCE_SIZES.items() for _ in range(size // 25)]
ROWS = [
    (n, "\n".join(f"{n}:{word}" for word in range(25)), "aa", source)
    for n, source in enumerate(SOURCES)
]
SETTINGS = {"weights": (5, 2, 1), "block_words": 16, "shard_blocks": 40}


@pytest.fixture(scope="module")
def mix(spark) -> MixturePlan:
    return mix_sources(documents(spark, ROWS), **SETTINGS)


def test_permutation_is_bijective_for_any_size_and_varies_by_key(spark):
    sizes = spark.sql("SELECT explode(array(1, 2, 7, 1000)) AS size")
    indexes = sizes.selectExpr("size", "explode(sequence(0, size - 1)) AS index")
    rows = indexes.select(
        "*",
        *(permute_index(F.col("index"), F.col("size"), F.lit(key)) for key in (1, 2)),
    ).collect()
    assert sorted((row[0], row[2]) for row in rows) == sorted(row[:2] for row in rows)
    assert sum(len(set(row[1:])) < 3 for row in rows) < 25


def test_sources_meet_targets_without_exceeding_document_caps(mix):
    usage = mix.usage().collect()
    words_by_source = Counter()
    assert sorted(row.doc_id for row in usage) == list(range(len(ROWS)))
    for row in usage:
        assert row[1:4] == (
            25,
            SOURCE_SIZES[row.source],
            pytest.approx(TARGETS[row.source]),
        )
        assert (
            0 <= row.taken - 25 * (row.target // row.source_size) <= 25
            and row.taken <= 75
        )
        words_by_source[row.source] += row.taken
    assert words_by_source == {
        source: round(target) for source, target in TARGETS.items()
    }
    assert "Python" not in get_physical_plan(mix.usage())


def test_shards_are_full_and_shuffled_with_one_contiguous_block_per_slot(mix):
    slots = defaultdict(list)
    for segment in mix.layout().orderBy("offset").collect():
        assert segment.offset == sum(
            previous.words for previous in slots[segment.shard, segment.slot]
        )
        slots[segment.shard, segment.slot].append(segment)
    assert sorted(slots) == [divmod(index, 40) for index in range(len(slots))]
    assert all(
        len({(segment.source, segment.epoch) for segment in segments}) == 1
        for segments in slots.values()
    )
    size_counts = Counter(
        sum(segment.words for segment in segments) for segments in slots.values()
    )
    assert max(size_counts) == 16 and size_counts[16] >= len(slots) - 9
    source_blocks_by_shard = Counter(
        shard for (shard, _), segments in slots.items() if segments[0].source == "a"
    )
    assert (
        len(source_blocks_by_shard) == 8
        and len(set(source_blocks_by_shard.values())) > 2
    )


def test_document_words_match_layout(mix):
    expected = Counter(
        f"{segment.doc_id}:{segment.first_word + i}"
        for segment in mix.layout().collect()
        for i in range(segment.words)
    )
    mixed_rows = mix.documents().collect()
    assert Counter(word for row in mixed_rows for word in row.text.split()) == expected
    assert all(
        row.n_chars == len(row.text) and row.source == SOURCES[row.doc_id]
        for row in mixed_rows
    )
    assert [row.text for row in mixed_rows if row.doc_id == 0] == [ROWS[0][1]] * 3


def test_layout_depends_on_seed_but_not_partitioning(spark, mix):
    layout = count_row_values(mix.layout(), "*")
    with overridden(spark, {"spark.sql.shuffle.partitions": "3"}):
        docs = with_clashing_columns(documents(spark, ROWS[::-1])).repartition(5)
        assert count_row_values(mix_sources(docs, **SETTINGS).layout(), "*") == layout
        assert (
            count_row_values(mix_sources(docs, seed=1, **SETTINGS).layout(), "*")
            != layout
        )


def test_named_weights_exclude_unlisted_sources(spark):
    usage = mix_sources(documents(spark, ROWS), {"é": 3, None: 1}, budget=0.4).usage()
    assert dict(usage.groupBy("source").sum("taken").collect()) == {
        "é": 1500,
        None: 500,
        "a": 0,
        "B": 0,
    }


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [*make_edge_case_rows(), (99, " ", "aa", "wordless")]
    docs = with_clashing_columns(documents(spark, rows))
    plan = mix_sources(docs, (1,), budget=5)
    sizes = [(row[0], len((row[1] or "").encode().split())) for row in rows]
    assert count_row_values(plan.usage(), "doc_id", "size", "taken") == Counter(
        (i, n, 3 * n) for i, n in sizes
    )
    assert plan.documents().dtypes == docs.dtypes
    non_blank_rows = [row[:2] for row, (_, size) in zip(rows, sizes) if size]
    assert count_row_values(plan.documents(), "doc_id", "text") == Counter(
        non_blank_rows * 3
    )


def test_empty_table(spark):
    assert mix_sources(documents(spark, []), (5, 2, 1)).usage().collect() == []
