"""Five-stage pipeline that turns raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every
stage except the last preserves the input columns. Edge-case rows are handled as documented in
:mod:`chatlake.llm` and in each operator, and every stage accepts an empty table.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from chatlake.llm import queries
from chatlake.llm.documents import text_or_empty
from chatlake.llm.exact_dedup import drop_exact_duplicates
from chatlake.llm.language_id import LanguageModel
from chatlake.llm.mixing import mix_sources
from chatlake.llm.simhash import drop_near_duplicates
from chatlake.llm.workspace import Workspace

log = logging.getLogger(__name__)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters and, if any ``lang`` can be learned, those with no clear language."""
    model = LanguageModel.fit(docs)
    if not model.dictionaries:
        log.warning(
            "no document has both a lang and a letter, so no text is judged by its language"
        )
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    return model.keep_identified(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each connected component of SimHash fingerprints."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document appears up to three times, in part, or not at all."""
    return mix_sources(docs, queries.SOURCE_WEIGHTS).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including repeats, into sequences and return the segments with their token ids."""
    return queries.training_sequences(docs)


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_dedup", remove_near_copies),
    ("mix_sources", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet under ``spark.checkpoint.dir``."""
    workspace = Workspace(spark, "corpus")
    docs = raw_docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = workspace.store(stage(spark, docs, sf_dir))
        if previous_docs is not raw_docs:
            workspace.release(previous_docs)
    return docs
