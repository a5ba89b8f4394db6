"""Named queries: each applies one corpus operator, with production settings, to a whole table."""

import os
from importlib.resources import files
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.llm.cutting import CutCosts
from chatlake.llm.exact_dedup import mark_exact_duplicates
from chatlake.llm.language_id import LanguageModel
from chatlake.llm.lm_scoring import MaskedLanguageModel
from chatlake.llm.mixing import mix_sources
from chatlake.llm.neighbours import nearest_neighbours
from chatlake.llm.packing import pack_documents
from chatlake.llm.simhash import find_near_duplicate_groups
from chatlake.llm.substring_dedup import remove_repeated_passages
from chatlake.llm.suffix_dedup import deduplicate_substrings
from chatlake.llm.url_filter import ALLOW, BLOCK, Rule, UrlClassifier, classify_urls
from chatlake.sources.readers import repartition_small_input

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
SOURCE_WEIGHTS = (5, 2, 1)
SEQUENCE_COSTS = CutCosts(length=1024)
TOKENIZER_FILENAME = "byte_bpe_50k.json"


def read_table(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table. A single small file is repartitioned by its first column for parallelism."""
    df = spark.read.parquet(f"{sf_dir}/{table_name}.parquet")
    return (
        repartition_small_input(df, df.columns[0]) if len(df.inputFiles()) == 1 else df
    )


def equivalent_sql(query_name: str) -> str:
    """Load the equivalent DuckDB SQL for a named query. Only available for queries expressible in SQL."""
    return (files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def url_verdicts(
    spark: SparkSession, sf_dir: str, labelled_urls: DataFrame
) -> DataFrame:
    """Allow or block each page using the URL rules or a classifier trained on ``labelled_urls``."""
    return classify_urls(
        spark.read.parquet(f"{sf_dir}/pages.parquet"),
        UrlClassifier.fit(labelled_urls),
        URL_RULES,
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace differences."""
    return mark_exact_duplicates(read_table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 35-word passages that occur more than once; return counts and a hash of each remaining text."""
    cleaned = remove_repeated_passages(
        read_table(spark, sf_dir, "documents"), window_words=35
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of them and flagging the rest as ``held_out``."""
    docs = read_table(spark, sf_dir, "documents")
    predictions = LanguageModel.fit(docs.filter(~_is_held_out())).predict(docs)
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def pseudo_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked language model trained on the full corpus."""
    docs = read_table(spark, sf_dir, "documents")
    return MaskedLanguageModel.fit(docs).score(docs)


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def earlier_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in an earlier document; return counts and a hash of each remaining text."""
    cleaned = deduplicate_substrings(
        read_table(spark, sf_dir, "documents"), min_bytes=50
    )
    span_count = F.size("spans").cast("long")
    digest = F.sha2("kept", 256)
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        span_count.alias("n_spans"),
        digest.alias("kept_sha256"),
    )


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents with the production tokenizer, loaded from ``$TOKENIZER_DIR`` by default.

    Each piece includes its token ``ids`` and their checksum, ``ids_crc32``.
    """
    pieces = pack_documents(
        docs,
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME),
        SEQUENCE_COSTS,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_sequences(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece within packed sequences of at most 1024 tokens."""
    return training_sequences(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_dir
    ).drop("ids")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix."""
    return mix_sources(read_table(spark, sf_dir, "documents"), SOURCE_WEIGHTS).usage()
