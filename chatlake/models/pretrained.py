"""Apply user-supplied pretrained models to messages.

Text is passed to Python in Arrow batches, and each model is loaded once per task. No shuffle is needed.
"""

import json
import pkgutil
from collections.abc import Callable, Iterator, Sequence
from posixpath import basename

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.errors import UnreadableInputError
from chatlake.functions.text import EMOTICON_PATTERN, raw_tokens
from chatlake.operators.cleaning import postprocess_words
from chatlake.operators.wordlists import Stopwords
from chatlake.sources.files import Folder
from chatlake.sources.schemas import ROW_KEY
from chatlake.sources.scratch import new_scratch_path

Segmenter = Callable[[str], Sequence[str]]

MODEL_FILES = ("model.onnx", "tokenizer.json", "config.json")


def segment_with_pretrained(
    messages: DataFrame,
    segmenter: str | Callable[[], Segmenter],
    stopwords: Stopwords,
    key: Sequence[str] = ROW_KEY,
) -> DataFrame:
    """Segment and clean text using a pretrained word segmenter instead of a dictionary.

    ``segmenter`` is either a ``module:function`` reference or a loader that returns the function on
    the executors. The function takes space-separated lowercase syllables and returns words, with
    spaces between the syllables of a compound. It only receives the text between emoticons, so it
    cannot split or drop an emoticon.
    """

    @F.pandas_udf("array<array<string>>")
    def segment_udf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        segment = (
            pkgutil.resolve_name(segmenter)
            if isinstance(segmenter, str)
            else segmenter()
        )
        for batch in batches:
            yield batch.map(
                lambda texts: [list(segment(text)) if text else [] for text in texts]
            )

    text = F.array_join(raw_tokens("content"), " ")
    text_spans = F.transform(
        F.split("text", EMOTICON_PATTERN), lambda span: F.trim(span)
    )
    emoticons = F.regexp_extract_all("text", F.lit(EMOTICON_PATTERN), 0)
    interleaved = F.zip_with(
        "stretches", emoticons, lambda words, emoticon: F.array_append(words, emoticon)
    )
    segmented = (
        messages.select(*key, text.alias("text"))
        .withColumn("stretches", segment_udf(text_spans))
        .withColumn("words", F.array_compact(F.flatten(interleaved)))
    )
    return postprocess_words(segmented, stopwords, key)


def unpack_model(files: DataFrame) -> str:
    """Write a model's (``file_name``, ``file_bytes``) rows to a shared folder and return its path."""
    folder = Folder(files.sparkSession, new_scratch_path(files.sparkSession, "model"))
    for row in (
        files.where(F.col("file_name").isin(*MODEL_FILES))
        .dropDuplicates(["file_name"])
        .collect()
    ):
        folder.publish(row.file_name, bytes(row.file_bytes))
    return folder.path


def _distribute_model(spark: SparkSession, model_folder: str) -> tuple[str, dict]:
    """Distribute the model files once per executor and return their filename prefix and the model config.

    On a cluster, a mounted folder can only be distributed file by file, and all files end up in the
    same directory. The prefix prevents filename collisions between models.
    """
    source = Folder(spark, model_folder)
    staging = Folder(spark, new_scratch_path(spark, "model"))
    prefix = basename(staging.path)
    for name in MODEL_FILES:
        if not source.exists(name):
            raise UnreadableInputError(f"{model_folder} has no {name}")
        source.copy_to(name, staging, f"{prefix}-{name}")
        spark.sparkContext.addFile(f"{staging.uri()}/{prefix}-{name}")
    return prefix, json.loads(source.read_text("config.json"))


def classify_with_pretrained(
    messages: DataFrame,
    model_folder: str,
    window_tokens: int = 256,
    batch_windows: int = 64,
) -> DataFrame:
    """Score ``content`` with an ONNX sequence classifier, adding ``sentiment`` and ``confidence``.

    The folder must contain ``model.onnx``, ``tokenizer.json`` and a ``config.json`` with ``id2label``,
    as written by common exporters. Text longer than the model's context window is split into multiple
    windows rather than truncated, and their logits are averaged, weighted by length. Text with no
    tokens cannot be scored, so it gets a null confidence and the model's neutral label, if any.
    """
    prefix, config = _distribute_model(messages.sparkSession, model_folder)
    labels = [
        config["id2label"][label_id] for label_id in sorted(config["id2label"], key=int)
    ]
    neutral_label = next(
        (label for label in labels if label.lower() in ("neu", "neutral")), None
    )
    window_tokens = min(
        window_tokens, config.get("max_position_embeddings", window_tokens)
    )

    @F.pandas_udf("array<double>")
    def predict_proba_udf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import onnxruntime
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(SparkFiles.get(f"{prefix}-tokenizer.json"))
        tokenizer.no_padding()
        tokenizer.enable_truncation(window_tokens)
        # Use a single thread, since Spark already runs one task per core.
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        model = onnxruntime.InferenceSession(
            SparkFiles.get(f"{prefix}-model.onnx"), options
        )

        def predict_logits(ids: np.ndarray) -> np.ndarray:
            inputs = {
                "input_ids": ids,
                "attention_mask": ids * 0 + 1,
                "token_type_ids": ids * 0,
            }
            return model.run(
                None, {spec.name: inputs[spec.name] for spec in model.get_inputs()}
            )[0]

        for texts in batches:
            # Batch windows of equal length to avoid padding.
            windows_by_length = {}
            for row_idx, encoding in enumerate(
                tokenizer.encode_batch_fast(texts.fillna("").tolist())
            ):
                for window in filter(len, [encoding, *encoding.overflowing]):
                    windows_by_length.setdefault(len(window), []).append(
                        (row_idx, window.ids)
                    )
            logits, lengths = np.zeros((len(texts), len(labels))), np.zeros(
                (len(texts), 1)
            )
            for length, windows in windows_by_length.items():
                for start in range(0, len(windows), batch_windows):
                    indices, ids = zip(*windows[start : start + batch_windows])
                    np.add.at(
                        logits,
                        list(indices),
                        predict_logits(np.array(ids, dtype=np.int64)) * length,
                    )
                    np.add.at(lengths, list(indices), length)
            logits /= np.maximum(lengths, 1)
            exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            yield pd.Series(
                [
                    x / x.sum() if length else None
                    for x, (length,) in zip(exp_logits, lengths)
                ]
            )

    confidence = F.array_max("probabilities")
    predicted_label = F.element_at(
        F.lit(labels), F.array_position("probabilities", confidence).cast("int")
    )
    sentiment = F.when(confidence.isNull(), F.lit(neutral_label)).otherwise(
        predicted_label
    )
    return messages.withColumn("probabilities", predict_proba_udf("content")).select(
        *messages.columns, sentiment.alias("sentiment"), confidence.alias("confidence")
    )
