"""Join helpers for data with skewed join keys.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle.
Joining a DataFrame to its own aggregate, the usual case here, does not qualify, so those joins are
salted. A lookup under Spark's broadcast threshold is broadcast instead, avoiding the shuffle entirely.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.session import is_broadcastable, get_shuffle_partitions
from chatlake.sources.scratch import cached, checkpoint


def find_hot_keys(
    key_counts: DataFrame, on: Sequence[str], size: str = "count"
) -> DataFrame:
    """Return the keys too large for one shuffle partition, with the number of salts each needs.

    ``key_counts`` has one row per key. With P partitions, a hot key has more than 1/P of all rows,
    so the result has fewer than P rows regardless of the input size.
    """
    total_rows = key_counts.agg(F.sum(size)).scalar()
    num_salts = F.ceil(
        F.try_divide(F.col(size), total_rows)
        * get_shuffle_partitions(key_counts.sparkSession)
    )
    return key_counts.select(*on, num_salts.alias("_salts")).filter(F.col("_salts") > 1)


def _salt_facts(facts: DataFrame, on: Sequence[str], hot: DataFrame) -> DataFrame:
    salt = F.pmod(F.xxhash64(*facts.columns), F.coalesce("_salts", F.lit(1)))
    return (
        facts.join(F.broadcast(hot), list(on), "left")
        .withColumn("_salt", salt)
        .drop("_salts")
    )


def _join_replicated_lookup(
    salted_facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    hot: DataFrame,
    how: str,
) -> DataFrame:
    salts = F.expr("explode(sequence(0, coalesce(_salts, 1) - 1))")
    replicated_lookup = lookup.join(F.broadcast(hot), list(on), "left").withColumn(
        "_salt", salts
    )
    return salted_facts.join(replicated_lookup, [*on, "_salt"], how).drop(
        "_salt", "_salts"
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    fact_count: str | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting hot keys to distribute their fact rows across tasks.

    Only lookup rows for hot keys are replicated. Detecting hot keys requires a pass over ``facts``,
    unless ``fact_count`` names a lookup column with each key's fact row count. Salts are row
    hashes, so they are deterministic across task retries.
    """
    if is_broadcastable(lookup):
        return facts.join(F.broadcast(lookup), list(on), how)
    hot = (
        find_hot_keys(lookup, on, fact_count)
        if fact_count
        else find_hot_keys(facts.groupBy(*on).count(), on)
    )
    return _join_replicated_lookup(_salt_facts(facts, on, hot), lookup, on, hot, how)


@contextmanager
def repeated_join(
    facts: DataFrame, on: Sequence[str], hot: DataFrame
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function for joining multiple lookups to ``facts``, which is salted and shuffled only once."""
    hot = checkpoint(hot)
    repartitioned = _salt_facts(facts, on, hot).repartition(
        get_shuffle_partitions(facts.sparkSession), *on, "_salt"
    )
    with cached(repartitioned.sortWithinPartitions(*on, "_salt")) as salted_facts:

        def join_lookup(lookup: DataFrame) -> DataFrame:
            if is_broadcastable(lookup):
                return facts.join(F.broadcast(lookup), list(on))
            return _join_replicated_lookup(salted_facts, lookup, on, hot, "inner")

        yield join_lookup
