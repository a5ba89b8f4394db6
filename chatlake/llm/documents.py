"""Column expressions shared by all corpus operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Word separators (ASCII whitespace): space, and tab through carriage return.
SEPARATORS = " \t\n\x0b\x0c\r"
MAX_DOC_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return ``text``, replacing null with an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def document_id() -> Column:
    """Cast ``doc_id`` to long, preserving the column name."""
    return F.col("doc_id").cast("long").alias("doc_id")


def id_sort_key() -> Column:
    """Return a non-null sort key for ``doc_id`` that orders null ids last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID))


def replace_characters(text: Column, characters: str, replacement: str) -> Column:
    """Replace each of the given characters. This operates on bytes, so it is faster than a regex."""
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(replacement))
    return text


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    normalized = replace_characters(text, SEPARATORS[1:], " ")
    return F.size(F.array_remove(F.split(normalized, " "), "")).cast("long")


def row_key(*extra_columns: str) -> list[Column]:
    """Return ``doc`` and ``tag``, the key that joins results back to rows even with duplicate or null ids.

    The tag is a hash of the text and ``extra_columns``. It is only used to distinguish rows with the same id.
    """
    return [
        id_sort_key().alias("doc"),
        F.xxhash64(text_or_empty(), *extra_columns).alias("tag"),
    ]


def deduplicate_by_row_key(docs_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Keep one full ``row`` struct per :func:`row_key`. Each task deduplicates locally before the shuffle."""
    keyed_df = docs_df.select(*row_key(*extra_columns), F.struct("*").alias("row"))
    row_number = F.row_number().over(Window.partitionBy("doc", "tag").orderBy("doc"))
    return keyed_df.withColumn("place", row_number).filter("place = 1").drop("place")
