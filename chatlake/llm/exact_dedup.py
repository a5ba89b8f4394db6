"""Exact deduplication that avoids skew when one text dominates the corpus.

A Misra-Gries sketch finds the frequent digests in one pass. Their exact group sizes and canonical rows'
sort keys are broadcast, so each task resolves those duplicates locally. The remaining rows have no
large groups and go through a regular shuffle. Everything runs in the JVM.

Texts are duplicates if they are identical after removing ASCII whitespace. The canonical row of a group
is the one with the most code points, then the smallest id, with null ids last. Null, empty and blank
texts form one group. If rows also tie on id, including fully identical rows, exactly one is kept.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlake.llm.documents import (
    SEPARATORS,
    document_id,
    replace_characters,
    row_key,
    text_or_empty,
)
from chatlake.llm.workspace import Workspace
from chatlake.session import get_shuffle_partitions

# With this many counters, any digest the sketch misses has less than one partition's share of the rows.
_COUNTERS_PER_PARTITION = 8
# Maximum number of counters that Spark's sketch supports.
_MAX_COUNTERS = 1_000_000


def _digest_and_sort_key() -> list[Column]:
    """Return ``digest`` and the ``claim`` sort key. The row with the smallest key per digest is kept."""
    digest = F.sha2(replace_characters(text_or_empty(), SEPARATORS, ""), 256)
    sort_key = F.struct(
        (-F.length(text_or_empty())).alias("brevity"), *row_key(), document_id()
    )
    return [digest.alias("digest"), sort_key.alias("claim")]


def _short_digest() -> Column:
    return F.xxhash64("digest").alias("short")


def find_frequent_digests(
    digests_df: DataFrame, counters: int | None = None
) -> DataFrame:
    """Return up to ``counters`` frequent digests with their exact ``size`` and smallest sort key (``winner``).

    ``approx_top_k`` is Spark's mergeable Misra-Gries sketch (Anderson et al., 2017): each task keeps
    a fixed number of counters and decrements them all when none is free. It can only undercount, with
    bounded error, so the candidates are recounted exactly.
    """
    counters = min(
        counters
        or _COUNTERS_PER_PARTITION * get_shuffle_partitions(digests_df.sparkSession),
        _MAX_COUNTERS,
    )
    top_k_df = digests_df.select(_short_digest()).selectExpr(
        f"approx_top_k(short, {counters}, {counters}) AS top"
    )
    candidates_df = top_k_df.select(F.explode("top.item").alias("short"))
    return (
        digests_df.select("*", _short_digest())
        .join(F.broadcast(candidates_df), "short", "semi")
        .groupBy("digest")
        .agg(F.count("*").alias("size"), F.min("claim").alias("winner"))
        .filter("size > 1")
        .orderBy(F.desc("size"), "digest")
        .limit(counters)
    )


def _join_group_winners(df: DataFrame, frequent_df: DataFrame) -> DataFrame:
    """Join ``size`` and ``winner`` for frequent digests, and flag rows that sort after ``winner`` as ``beaten``."""
    joined_df = df.join(F.broadcast(frequent_df), "digest", "left")
    return joined_df.withColumn(
        "beaten", F.coalesce(F.col("claim") > F.col("winner"), F.lit(False))
    )


def mark_exact_duplicates(docs_df: DataFrame, counters: int | None = None) -> DataFrame:
    """Return each row's ``doc_id``, canonical ``keep_id``, ``group_size``, ``kept`` flag and ``text_sha256``.

    ``counters`` sets the sketch size and bounds the broadcast; it has no effect on the result.
    """
    workspace = Workspace(docs_df.sparkSession, "exact-dedup")
    digests_df = workspace.store(docs_df.select(*_digest_and_sort_key()))
    flagged_df = _join_group_winners(
        digests_df, workspace.store(find_frequent_digests(digests_df, counters))
    )

    def select_output(
        df: DataFrame, canonical_key: Column, group_size: Column, is_kept: Column
    ) -> DataFrame:
        output_columns = (
            canonical_key["doc_id"].alias("keep_id"),
            group_size.alias("group_size"),
            is_kept.alias("kept"),
        )
        return df.select(
            "claim.doc_id", *output_columns, F.col("digest").alias("text_sha256")
        )

    rank_window = Window.partitionBy("digest").orderBy("claim")
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    known_duplicates_df = select_output(
        flagged_df.filter("beaten"), F.col("winner"), F.col("size"), F.lit(False)
    )
    shuffled_df = select_output(
        flagged_df.filter("NOT beaten"),
        F.first("claim").over(group_window),
        F.coalesce("size", F.count("*").over(group_window)),
        F.row_number().over(rank_window) == 1,
    )
    return known_duplicates_df.union(shuffled_df)


def drop_exact_duplicates(docs_df: DataFrame, counters: int | None = None) -> DataFrame:
    """Return the deduplicated rows with all columns. Duplicates of frequent texts are dropped before the shuffle."""
    workspace = Workspace(docs_df.sparkSession, "exact-dedup")
    digests_df = workspace.store(docs_df.select(*_digest_and_sort_key()))
    frequent_df = workspace.store(find_frequent_digests(digests_df, counters))
    workspace.release(digests_df)
    flagged_df = _join_group_winners(
        docs_df.select(*_digest_and_sort_key(), F.struct("*").alias("row")), frequent_df
    )
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy("claim"))
    return (
        flagged_df.filter("NOT beaten")
        .select("row", row_number.alias("place"))
        .filter("place = 1")
        .select("row.*")
    )
