"""Compression-based language identification.

Each language has a raw-content Zstandard dictionary built from text in that language. A text is compressed
with every dictionary and assigned the language that gives the smallest output. If the runner-up is nearly
as small, the text is multilingual, in an unknown language or too short to classify, and it is rejected.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlake.llm.documents import document_id, text_or_empty
from chatlake.sources.shipping import ship_library

UNDETERMINED = "und"
# Compress long texts in chunks of this size; otherwise they would match against themselves, not the dictionary.
_PART_BYTES = 1024
_PREDICTION_TYPE = pa.struct([("language", pa.string()), ("margin", pa.float64())])


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor whose output size depends only on matches (negative levels store literals raw)."""
    params = zstandard.ZstdCompressionParameters.from_level(
        -1,
        source_size=_PART_BYTES,
        dict_size=len(content),
        min_match=5,
        hash_log=17,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _sample_excerpts(
    batches: Iterator[pa.RecordBatch], excerpts: int, chars: int
) -> Iterator[pa.RecordBatch]:
    """Yield, per language, excerpts of the partition's distinct texts with the smallest hashes (``draw``)."""
    samples: dict[str, dict[int, str]] = defaultdict(dict)
    for batch in batches:
        for language, text_hash, text in zip(
            *(batch[name].to_pylist() for name in ("lang", "draw", "text"))
        ):
            if _has_letter(text):
                start = text_hash % max(len(text) - chars + 1, 1)
                samples[language][text_hash] = text[start : start + chars]
        samples.update(
            {
                lang: dict(sorted(pool.items())[:excerpts])
                for lang, pool in samples.items()
            }
        )
    for language, pool in samples.items():
        yield pa.record_batch(
            {
                "lang": [language] * len(pool),
                "draw": list(pool),
                "excerpt": list(pool.values()),
            }
        )


def _classify(
    text: str, compressors: Mapping[str, zstandard.ZstdCompressor]
) -> tuple[str, float]:
    if not compressors or not _has_letter(text):
        return UNDETERMINED, 0.0
    # Collapse consecutive duplicate words: they add no evidence and would dominate the score.
    content = b" %b " % b" ".join(
        word for word, _ in groupby(text.lower().encode().split())
    )
    chunks = [
        content[start : start + _PART_BYTES]
        for start in range(0, len(content), _PART_BYTES)
    ]
    sizes = [
        (sum(map(len, map(compressor.compress, chunks))), lang)
        for lang, compressor in compressors.items()
    ]
    (best_size, language), *others = sorted(sizes)
    runner_up_size = others[0][0] if others else len(content)
    return language, max(1 - best_size / runner_up_size, 0.0)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one raw-content dictionary per language."""

    dictionaries: Mapping[str, bytes]

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        excerpts: int = 400,
        excerpt_chars: int = 256,
        max_languages: int = 500,
    ) -> "LanguageModel":
        """Build dictionaries from ``text`` and ``lang``, skipping rows with no label or no letters.

        The sample is bounded: each language uses one excerpt from each of at most ``excerpts`` rows, with
        rows and offsets chosen by hash. Duplicate texts yield the same excerpt and count once. More than
        ``max_languages`` labels raise a ``ValueError``, which bounds the size of the broadcast model.
        """
        ship_library(labelled_docs.sparkSession)
        texts = labelled_docs.select(
            F.col("lang").cast("string"), text_or_empty().alias("text")
        ).dropna()
        sample_partition = partial(
            _sample_excerpts, excerpts=excerpts, chars=excerpt_chars
        )
        samples = (
            texts.withColumn("draw", F.xxhash64("text"))
            .mapInArrow(sample_partition, "lang string, draw long, excerpt string")
            .distinct()
            .withColumn(
                "place",
                F.row_number().over(
                    Window.partitionBy("lang").orderBy("draw", "excerpt")
                ),
            )
            .filter(F.col("place") <= excerpts)
            .groupBy("lang")
            .agg(F.sort_array(F.collect_list(F.struct("place", "excerpt")))["excerpt"])
            .limit(max_languages + 1)
            .collect()
        )
        if len(samples) > max_languages:
            raise ValueError(f"the labels name more than {max_languages} languages")
        return cls(
            {language: " ".join(parts).lower().encode() for language, parts in samples}
        )

    def _verdict(self, docs: DataFrame) -> Column:
        ship_library(docs.sparkSession)
        dictionaries = docs.sparkSession.sparkContext.broadcast(dict(self.dictionaries))

        @F.arrow_udf("language string, margin double")
        def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compressors = {
                lang: _build_compressor(content)
                for lang, content in dictionaries.value.items()
            }
            for texts in batches:
                yield pa.array(
                    [_classify(text.as_py(), compressors) for text in texts],
                    _PREDICTION_TYPE,
                )

        return classify(text_or_empty()).alias("verdict")

    def predict(self, docs: DataFrame, min_margin: float = 0.01) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, ``score`` and a ``rejected`` flag for every row.

        Predictions depend only on the text. The score is the margin: the fraction of bytes the best
        language saves over the runner-up, or over the uncompressed text if the model has one language.
        Ties go to the first label in sort order, with score 0. Null texts and texts without letters get
        ``und`` with score 0, as do all texts if the model is empty. Scores at or below ``min_margin``
        are rejected.
        """
        return docs.select(document_id(), self._verdict(docs)).select(
            "doc_id",
            F.col("verdict.language").alias("lang_pred"),
            F.col("verdict.margin").alias("score"),
            (F.col("verdict.margin") <= min_margin).alias("rejected"),
        )

    def keep_identified(self, docs: DataFrame, min_margin: float = 0.01) -> DataFrame:
        """Return the rows that :meth:`predict` does not reject, unchanged and without a shuffle."""
        classified = docs.select(F.struct("*").alias("row"), self._verdict(docs))
        return classified.filter(F.col("verdict.margin") > min_margin).select("row.*")
