"""A sentiment classifier trained on human-labelled messages."""

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.models.store import load_model, save_model
from chatlake.operators.cleaning import with_tokens
from chatlake.operators.sentiment import get_latest_valid_labels
from chatlake.operators.wordlists import Stopwords
from chatlake.sources.results import save
from chatlake.sources.schemas import ROW_KEY, SENTIMENTS
from chatlake.sources.scratch import materialize

log = logging.getLogger(__name__)


def with_train_test_split(
    bucketed_df: DataFrame, labels: DataFrame, first_test_bucket: str
) -> DataFrame:
    """Add the ``judged`` label and ``subset``. Later months are held out because the model will score future data."""
    subset = (
        F.when(F.col("judged").isNull(), "unlabelled")
        .when(F.col("bucket_id") < first_test_bucket, "train")
        .otherwise("test")
    )
    return bucketed_df.join(
        get_latest_valid_labels(labels), list(ROW_KEY), "left"
    ).withColumn("subset", subset)


def train(
    train_df: DataFrame, max_iterations: int = 50, num_features: int = 1 << 16
) -> PipelineModel:
    """Fit a multinomial logistic regression that predicts ``judged`` from the presence of ``tokens``.

    Tokens are hashed into ``num_features`` buckets, so all are used and no vocabulary is collected.
    If the training set is empty, the model always predicts neutral.
    """
    train_df = materialize(train_df.select("tokens", "judged"))
    num_examples = train_df.count()
    if not num_examples:
        empty_tokens = F.array().cast("array<string>").alias("tokens")
        train_df = train_df.sparkSession.range(1).select(
            empty_tokens, F.lit("neutral").alias("judged")
        )
    vectorizer = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_features, binary=True
    )
    indexer = StringIndexerModel.from_labels(list(SENTIMENTS), "judged", "label")
    # The L2 penalty is a unit Gaussian prior on each weight, so its effect shrinks as the training set grows.
    regression = LogisticRegression(
        family="multinomial",
        regParam=1 / max(num_examples, 1),
        standardization=False,
        maxIter=max_iterations,
        tol=1e-4,
    )
    return PipelineModel(
        [vectorizer, regression.fit(indexer.transform(vectorizer.transform(train_df)))]
    )


def classify(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add a ``predicted`` column with the sentiment class inferred from ``tokens``."""
    predicted = F.get(F.lit(list(SENTIMENTS)), F.col("prediction").cast("int"))
    return model.transform(df).select(*df.columns, predicted.alias("predicted"))


def compute_test_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute test set accuracy alongside the majority-class baseline."""
    class_counts = (
        predictions.filter(F.col("subset") == "test")
        .groupBy("judged")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.expr("judged = predicted")).alias("right"),
        )
    )
    return class_counts.agg(
        F.sum("rows").alias("test_rows"),
        (F.sum("right") / F.sum("rows")).alias("accuracy"),
        (F.max("rows") / F.sum("rows")).alias("commonest_class_share"),
    )


def train_and_classify(
    bucketed_df: DataFrame,
    labels: DataFrame,
    stopwords: Stopwords,
    output_dir: str,
    first_test_bucket: str,
) -> DataFrame:
    """Train a classifier and save its ``model``, ``predictions`` for all messages and ``accuracy``."""
    split_df = with_train_test_split(
        bucketed_df.select(*ROW_KEY, "content"), labels, first_test_bucket
    )
    train_df = with_tokens(split_df.filter(F.col("subset") == "train"), stopwords)
    save_model(bucketed_df.sparkSession, train(train_df), f"{output_dir}/model")

    model = load_model(bucketed_df.sparkSession, f"{output_dir}/model")
    predictions = classify(with_tokens(split_df, stopwords), model)
    saved_df = save(
        predictions.select(*ROW_KEY, "subset", "judged", "predicted"),
        f"{output_dir}/predictions",
    )
    log.info(
        "held-out result: %s",
        save(compute_test_accuracy(saved_df), f"{output_dir}/accuracy").first(),
    )
    return saved_df
