"""Input dataset for the named queries: a directory with one ``<table>.parquet`` per table."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chatlake.operators.wordlists import Compounds, Lexicon, Stopwords
from chatlake.sources import schemas
from chatlake.sources.readers import repartition_small_input, read_dataset
from chatlake.sources.scratch import new_scratch_path
from chatlake.sources.tables import Layout, Table

# Default as-of timestamp for named queries, fixed so that results are reproducible.
RUN_TIME = datetime(2026, 10, 31, 10, 11, 12)


@dataclass(frozen=True)
class Dataset:
    """Read-only access to the input tables, each loaded with its declared schema."""

    spark: SparkSession
    folder: str

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return read_dataset(self.spark, f"{self.folder}/{table}.parquet", schema)

    def source(self) -> DataFrame:
        """Read the source messages, keyed by room."""
        return self._read("chat_messages", schemas.MESSAGES)

    def bucketed(self) -> DataFrame:
        """Read the bucketed messages, keyed by room and month."""
        return self._read("bucketed_messages", schemas.BUCKETED_MESSAGES)

    def texts(self) -> DataFrame:
        """Return :meth:`bucketed`, repartitioning small inputs for text-heavy queries."""
        return repartition_small_input(self.bucketed(), *schemas.MESSAGE_KEY)

    def archived(self) -> DataFrame:
        """Read the messages in the cold archive."""
        return self._read("archived_messages", schemas.BUCKETED_MESSAGES)

    def writes(self) -> DataFrame:
        """Read the change log of inserts and edits."""
        return self._read("message_writes", schemas.WRITES)

    def feed(self) -> DataFrame:
        """Read the unvalidated records from the message broker."""
        return self._read("message_feed", schemas.FEED)

    def requests(self) -> DataFrame:
        """Read the log of message history page requests."""
        return self._read("page_requests", schemas.PAGE_REQUESTS)

    def labels(self) -> DataFrame:
        """Read the human-annotated sentiment labels."""
        return self._read("sentiment_labels", schemas.LABELS)

    def stopword_lines(self) -> DataFrame:
        """Read the raw lines of the stopword file."""
        return self._read("stopword_lines", schemas.STOPWORD_LINES)

    def compound_entries(self) -> DataFrame:
        """Read the raw entries of the compound word dictionary."""
        return self._read("compound_words", schemas.COMPOUND_ENTRIES)

    def sentiment_models(self) -> DataFrame:
        """Read the pretrained sentiment model files."""
        return self._read("sentiment_model_files", schemas.MODEL_FILES)

    def segmenters(self) -> DataFrame:
        """Read the pretrained word segmenter weights."""
        return self._read("segmenter_weights", schemas.SEGMENTER_WEIGHTS)

    def stopwords(self) -> Stopwords:
        """Load the normalized stopword list."""
        return Stopwords(self.stopword_lines())

    def compounds(self) -> Compounds:
        """Load the normalized compound word dictionary."""
        return Compounds(self.compound_entries())

    def lexicon(self) -> Lexicon:
        """Load the normalized sentiment lexicon."""
        return Lexicon(self._read("sentiment_lexicon", schemas.LEXICON_ENTRIES))


def create_scratch_table(
    spark: SparkSession,
    layout: Layout,
    df: DataFrame | None = None,
    write_mode: str = "optimized",
) -> Table:
    """Create a writable table in the shared scratch directory, optionally populated from ``df``."""
    table = Table(spark, new_scratch_path(spark, "table"), layout, write_mode)
    if df is not None:
        table.replace(df)
    return table
