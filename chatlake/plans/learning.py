"""Queries that train a model or apply a pretrained one and return its results."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.errors import UnreadableInputError
from chatlake.models.classifier import train_and_classify
from chatlake.models.clusters import cluster_rooms
from chatlake.models.forecast import forecast_inserts
from chatlake.models.pretrained import (
    classify_with_pretrained,
    segment_with_pretrained,
    unpack_model,
)
from chatlake.models.segmenter import make_segmenter_loader
from chatlake.models.topics import train_topic_model
from chatlake.plans.dataset import Dataset
from chatlake.sources.results import save
from chatlake.sources.schemas import ROW_KEY
from chatlake.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

SENTIMENT_MODEL_CONF = "spark.chatlake.sentimentModel"
SEGMENTER_CONF = "spark.chatlake.segmenter"


def train_sentiment_classifier(
    spark: SparkSession, data_dir: str, first_test_bucket: str = "2026-08"
) -> DataFrame:
    """Train a sentiment classifier on labels before ``first_test_bucket`` and classify every message."""
    data = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "classifier")
    return train_and_classify(
        data.texts(), data.labels(), data.stopwords(), output_dir, first_test_bucket
    )


def discussion_topics(
    spark: SparkSession, data_dir: str, topics: int = 12
) -> DataFrame:
    """Train a topic model and return its top terms and the topic distribution per room and month."""
    data = Dataset(spark, data_dir)
    return train_topic_model(
        data.texts(), data.stopwords(), new_scratch_path(spark, "topics"), topics
    )


def room_usage_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster rooms by hourly activity to show which ones peak at the same time."""
    return cluster_rooms(
        Dataset(spark, data_dir).bucketed(),
        new_scratch_path(spark, "centres"),
        clusters,
    )


def forecast_room_load(
    spark: SparkSession, data_dir: str, forecast_time: datetime = datetime(2026, 9, 26)
) -> DataFrame:
    """Forecast inserts per room for the next four weeks to anticipate hot partitions."""
    source_df = Dataset(spark, data_dir).source()
    return forecast_inserts(
        source_df, forecast_time, new_scratch_path(spark, "forecast")
    )


def _select_model(models_df: DataFrame, name: str | None) -> DataFrame:
    """Return the rows of the named model, defaulting to the first model in name order."""
    if name is None:
        name = models_df.agg(F.min("model_name")).first()[0]
        log.warning(
            "no model was named, so the first in the data folder is used: %s", name
        )
    selected_df = models_df.filter(F.col("model_name") == name)
    if selected_df.isEmpty():
        raise UnreadableInputError(f"the data folder has no model {name}")
    return selected_df


def pretrained_sentiment_scoring(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Score the sentiment of every message with a pretrained language model.

    ``model`` is a model directory if it contains a slash, otherwise a model name in the
    ``sentiment_model_files`` table. It defaults to the ``spark.chatlake.sentimentModel`` setting.
    """
    data = Dataset(spark, data_dir)
    model = model or spark.conf.get(SENTIMENT_MODEL_CONF, None)
    model_dir = (
        model
        if model and "/" in model
        else unpack_model(_select_model(data.sentiment_models(), model))
    )
    classified_df = classify_with_pretrained(data.texts(), model_dir)
    return save(
        classified_df.select(*ROW_KEY, "sentiment", "confidence"),
        new_scratch_path(spark, "scored"),
    )


def pretrained_word_segmentation(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Clean message text with a pretrained word segmenter, preserving emoticons.

    ``model`` is a ``module:function`` reference if it contains a colon, otherwise a model name in the
    ``segmenter_weights`` table. It defaults to the ``spark.chatlake.segmenter`` setting.
    """
    data = Dataset(spark, data_dir)
    model = model or spark.conf.get(SEGMENTER_CONF, None)
    segmenter = (
        model
        if model and ":" in model
        else make_segmenter_loader(_select_model(data.segmenters(), model))
    )
    segmented_df = segment_with_pretrained(data.texts(), segmenter, data.stopwords())
    return save(segmented_df, new_scratch_path(spark, "segmented")).drop("words")
