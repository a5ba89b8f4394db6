"""Source mixing to target weights, in blocks of words. Runs entirely in the JVM.

1. Each source's documents are concatenated in hash order and split into fixed-length blocks.
2. Each output shard samples how many of its slots each source fills. The sample is multinomial,
   conditioned on each source's quota across all shards, so sampling noise cannot move a source off target.
3. A source's slots are mapped, in order, through a pseudorandom permutation of its block indexes, with a
   new permutation per epoch. No block repeats until all others have been used.
4. Slots are joined to blocks on source and index.

Planning a mix shuffles only sizes and indexes. No step collects a source's documents in one place, and
the result depends only on the rows and the seed, not on partitioning.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlake.llm.documents import (
    SEPARATORS,
    deduplicate_by_row_key,
    document_id,
    row_key,
    text_or_empty,
    word_count,
)
from chatlake.llm.workspace import Workspace
from chatlake.session import get_shuffle_partitions

_SWAP_STEPS = 48
_SHARDS_PER_LANE = 1024


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map an index through a pseudorandom permutation of ``0 .. size - 1``, without sorting or storing anything.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which works for any size.
    """

    def swap_or_not(value: Column, step: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, step), size) - value, size)
        return F.when(
            F.xxhash64(key, step, F.greatest(value, partner)) < 0, partner
        ).otherwise(value)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SWAP_STEPS)), index.cast("long"), swap_or_not
    )


def _exclusive_prefix_sum(value: str | Column, window: Window) -> Column:
    return F.coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )


def _with_start_offset(df: DataFrame, size: str, *order_cols: str) -> DataFrame:
    """Add ``start``: the total ``size`` of preceding rows in the ``stream``, ordered by ``lane`` and ``order_cols``.

    Each ``lane`` is a bucket that is summed independently, so a stream is spread over one task per bucket.
    """
    bucket_totals = df.groupBy("stream", "lane").agg(F.sum(size).alias("total"))
    bucket_offset = _exclusive_prefix_sum(
        "total", Window.partitionBy("stream").orderBy("lane")
    )
    local_offset = _exclusive_prefix_sum(
        size, Window.partitionBy("stream", "lane").orderBy(*order_cols)
    )
    joined = df.join(
        bucket_totals.select("stream", "lane", bucket_offset.alias("base")),
        ["stream", "lane"],
    )
    return joined.withColumn("start", F.col("base") + local_offset).drop("base", "lane")


def _source_weight(weights: Sequence[float] | Mapping[str | None, float]) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("weights must be given, and none may be negative")
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(weights[name]))
            for name in weights
        )
        return F.coalesce(*cases, F.lit(0.0))
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.lit([float(value) for value in values])[source_index % len(values)]


def _compute_source_targets(
    doc_sizes: DataFrame,
    weight: Column,
    budget: float,
    max_epochs: int,
    block_words: int,
) -> DataFrame:
    """Return one row per source with its ``target``, ``quota`` in whole words and range of ``tickets`` (one per slot).

    Uses water-filling: sources reach their caps in order of cap / weight. Capping any prefix of them and
    splitting the remaining budget by weight gives at most the true level, so the true level is the maximum.
    """
    cap_window = Window.orderBy(F.try_divide("cap", "weight"), "source")
    full_window = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining = F.sum("source_size").over(full_window) * budget - _exclusive_prefix_sum(
        "cap", cap_window
    )
    level = F.try_divide(
        remaining,
        F.sum("weight").over(cap_window.rowsBetween(0, Window.unboundedFollowing)),
    )
    slots_sql = f"quota div source_size * blocks + (quota % source_size + {block_words - 1}) div {block_words}"
    return (
        doc_sizes.groupBy("stream", "source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", weight)
        .withColumn(
            "cap",
            F.when(F.col("weight") > 0, F.col("source_size") * max_epochs).otherwise(0),
        )
        .withColumn("level", F.coalesce(level, F.lit(0.0)))
        .withColumn(
            "target", F.least(F.max("level").over(full_window) * F.col("weight"), "cap")
        )
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn(
            "blocks", F.expr(f"(source_size + {block_words - 1}) div {block_words}")
        )
        .withColumn(
            "tickets", F.when(F.col("quota") > 0, F.expr(slots_sql)).otherwise(0)
        )
        .withColumn("first_ticket", _exclusive_prefix_sum("tickets", cap_window))
    )


def _count_shard_slots(sources: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Count slots per ``shard`` and ``stream``. Each slot samples one ``ticket`` without replacement."""
    spark = sources.sparkSession
    num_slots = sources.agg(F.sum("tickets")).first()[0] or 0
    slots = spark.range(
        num_slots,
        numPartitions=min(get_shuffle_partitions(spark), num_slots // shard_blocks + 1),
    )
    sampled = slots.select(
        F.expr(f"id div {shard_blocks} AS shard"),
        permute_index(F.col("id"), F.lit(max(num_slots, 1)), F.lit(seed)).alias(
            "ticket"
        ),
    )
    bins_sql = f"sequence(first_ticket div {shard_blocks}, (first_ticket + tickets - 1) div {shard_blocks})"
    source_bins = sources.filter("tickets > 0").withColumn(
        "cell", F.explode(F.expr(bins_sql))
    )
    join_condition = f"ticket div {shard_blocks} = cell AND ticket - first_ticket BETWEEN 0 AND tickets - 1"
    return (
        sampled.join(source_bins, F.expr(join_condition), "left")
        .groupBy("shard", "stream")
        .count()
    )


def _sample_blocks(
    slot_counts: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Assign each ``slot`` of each ``shard`` a ``block`` and the number of ``words`` to take from it.

    A source's partial block comes last in every epoch, and its final slot is truncated at the quota.
    """
    bucketed = slot_counts.withColumn("lane", F.expr(f"shard div {_SHARDS_PER_LANE}"))
    full_blocks = F.expr(f"source_size div {block_words}")
    permuted_block = permute_index(F.col("turn"), F.col("full_blocks"), F.col("key"))
    words_consumed = F.col("epoch") * F.col("source_size") + F.col("turn") * block_words
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64("key", "draw"), "stream", "draw"
    )
    return (
        _with_start_offset(bucketed, "count", "shard")
        .join(sources, "stream")
        .repartition("shard")
        .withColumn("draw", F.expr("explode(sequence(start, start + count - 1))"))
        .withColumns(
            {"epoch": F.expr("draw div blocks"), "turn": F.expr("draw % blocks")}
        )
        .withColumns(
            {
                "key": F.xxhash64("stream", "epoch", F.lit(seed)),
                "full_blocks": full_blocks,
            }
        )
        .select(
            "shard",
            (F.row_number().over(shard_window) - 1).alias("slot"),
            "stream",
            "epoch",
            F.when(F.col("turn") < F.col("full_blocks"), permuted_block)
            .otherwise(F.col("turn"))
            .alias("block"),
            F.least(F.lit(block_words), F.col("quota") - words_consumed).alias("words"),
        )
    )


def _pieces(doc_offsets: DataFrame, sampled: DataFrame, block_words: int) -> DataFrame:
    blocks_sql = f"explode(sequence(start div {block_words}, (start + size - 1) div {block_words})) AS block"
    overlaps = (
        doc_offsets.filter("size > 0")
        .selectExpr("*", blocks_sql)
        .join(sampled, ["stream", "block"])
    )
    block_start = F.col("block") * block_words
    begin = F.greatest("start", block_start)
    end = F.least(F.expr("start + size"), block_start + F.col("words"))
    span_cols = {
        "offset": begin - block_start,
        "first_word": begin - F.col("start"),
        "words": end - begin,
    }
    return overlaps.withColumns(span_cols).filter("words > 0")


@dataclass(frozen=True)
class MixturePlan:
    """A planned mix of ``docs``."""

    docs: DataFrame
    _sources: DataFrame
    _placed: DataFrame
    _pieces: DataFrame

    def layout(self) -> DataFrame:
        """Return the spans in each shard: ``words`` words of a document from ``first_word``, at a slot ``offset``."""
        return self._pieces.select(
            "shard",
            "slot",
            "offset",
            "source",
            "epoch",
            "doc_id",
            "first_word",
            "words",
        )

    def usage(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, source ``target``, words ``taken`` and source."""
        words_taken = self._pieces.groupBy("stream", "start", "size").agg(
            F.sum("words").alias("taken")
        )
        empty_docs = self._placed.filter("size = 0").withColumn("taken", F.lit(0))
        nonempty_docs = self._placed.filter("size > 0").join(
            words_taken, ["stream", "start", "size"], "left"
        )
        targets = self._sources.select("stream", "source_size", "target")
        doc_usage = (
            nonempty_docs.fillna({"taken": 0})
            .unionByName(empty_docs)
            .join(targets, "stream")
        )
        return doc_usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return the mix as rows of ``docs``, one per document for each epoch that samples words from it.

        A fully sampled document is unchanged. A partially sampled one, which spans several blocks, has only
        the sampled words as its ``text``, and ``n_chars`` is updated if that column exists.
        If rows share the same id, text and source, one of them supplies the other columns for all.
        """
        spans = F.sort_array(F.collect_list(F.struct("first_word", "words")))
        doc_epochs = self._pieces.groupBy("doc", "tag", "start", "size", "epoch").agg(
            F.when(F.sum("words") < F.col("size"), spans).alias("spans")
        )
        words = F.regexp_extract_all(
            "row.text", F.lit(f"[^{SEPARATORS}]+[{SEPARATORS}]*"), 0
        )
        excerpt_sql = "array_join(flatten(transform(spans, s -> slice(words, s.first_word + 1, s.words))), '')"
        partial_row = F.col("row").withField("text", F.col("excerpt"))
        if "n_chars" in self.docs.columns:
            partial_row = partial_row.withField(
                "n_chars",
                F.length("excerpt").cast(self.docs.schema["n_chars"].dataType),
            )
        return (
            deduplicate_by_row_key(self.docs, "source")
            .join(doc_epochs, ["doc", "tag"])
            .select(
                "row",
                "spans",
                F.explode(F.array(F.when(F.isnotnull("spans"), words))).alias("words"),
            )
            .withColumn("excerpt", F.expr(excerpt_sql))
            .select(
                F.when(F.isnull("spans"), F.col("row"))
                .otherwise(partial_row)
                .alias("row")
            )
            .select("row.*")
        )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] | Mapping[str | None, float],
    budget: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixturePlan:
    """Plan a mix of ``budget`` times the total word count, allocated across ``source`` values by weight.

    ``weights`` is either a mapping by source, which excludes unlisted sources, or a sequence cycled over the
    sources in code point order. Targets are capped at ``max_epochs`` times the source's size; the excess is
    redistributed to the other sources by weight. Each source contributes its target, rounded to whole words,
    and no word is sampled more than ``max_epochs`` times. Targets are computed in a single task, over one
    row per source.

    A null source is treated as its own source and sorts last. A text without words has size 0 and is never
    sampled. Duplicate rows and rows without an id are treated as ordinary documents.
    """
    workspace = Workspace(docs.sparkSession, "mix")
    source = F.col("source").cast("string")
    doc_sizes = workspace.store(
        docs.select(
            document_id(),
            *row_key("source"),
            source,
            F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("stream"),
            word_count(text_or_empty()).alias("size"),
        ).withColumn("order", F.xxhash64("doc", "tag", F.lit(seed)))
    )
    sources = workspace.store(
        _compute_source_targets(
            doc_sizes, _source_weight(weights), budget, max_epochs, block_words
        )
    )

    # Each bucket (``lane``) is a hash range, so the bucket count affects parallelism but not ordering.
    bucket_bits = (8 * get_shuffle_partitions(docs.sparkSession)).bit_length()
    bucketed = doc_sizes.withColumn("lane", F.shiftright("order", 64 - bucket_bits))
    doc_offsets = workspace.store(
        _with_start_offset(bucketed, "size", "order", "doc", "tag").drop("order")
    )
    workspace.release(doc_sizes)
    sampled = _sample_blocks(
        workspace.store(_count_shard_slots(sources, shard_blocks, seed)),
        sources,
        block_words,
        seed,
    )
    return MixturePlan(
        docs,
        sources,
        doc_offsets,
        _pieces(doc_offsets, workspace.store(sampled), block_words),
    )
