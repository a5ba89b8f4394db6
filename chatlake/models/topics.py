"""Topic modeling with latent Dirichlet allocation (LDA).

A single message is too short to infer a topic from, so each document is one room's messages for a month.
Terms are hashed into a fixed number of features, and each iteration samples from the full corpus.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlake.models.lda import fit_online
from chatlake.models.store import save_model
from chatlake.operators.ranking import get_top_n_per_group
from chatlake.operators.terms import explode_terms
from chatlake.operators.wordlists import Stopwords
from chatlake.sources.readers import repartition_small_input
from chatlake.sources.results import save
from chatlake.sources.schemas import LONG, PARTITION_KEY, TEXT, build_schema
from chatlake.sources.scratch import materialize

_TOPIC_MIX_SCHEMA = "room_id string, bucket_id string, topic bigint, share double, words bigint, leading_terms string"


def _build_vocabulary(counts: DataFrame) -> DataFrame:
    """Pick one ``term`` per hash ``index``, preferring alphabetic terms, then higher document frequency."""
    order = [F.col("term").rlike(r"\P{L}"), F.desc("count"), "term"]
    return get_top_n_per_group(
        counts.groupBy("index", "term").count(), ["index"], order, 1
    ).select("term", "index")


def _build_document_vectors(counts: DataFrame, size: int) -> DataFrame:
    """Build a sparse vector per room and month, with at most ``size`` entries regardless of volume.

    Counts are log-scaled so the busiest room does not dominate every topic. Vectors are written
    in MLlib's Parquet layout and read back as ``VectorUDT`` to avoid a Python UDF.
    """
    entries = F.sort_array(
        F.collect_list(F.struct("index", (1 + F.ln("count")).alias("weight")))
    )
    sparse_vector = F.struct(
        F.lit(0).cast("byte").alias("type"),
        F.lit(size).alias("size"),
        F.col("entries.index").alias("indices"),
        F.col("entries.weight").alias("values"),
    )
    documents = (
        counts.groupBy(*PARTITION_KEY, "index")
        .agg(F.sum("count").alias("count"))
        .groupBy(*PARTITION_KEY)
        .agg(F.sum("count").alias("words"), entries.alias("entries"))
        .select(*PARTITION_KEY, "words", sparse_vector.alias("features"))
    )
    schema = build_schema(
        room_id=TEXT, bucket_id=TEXT, words=LONG, features=VectorUDT()
    )
    return materialize(documents, read_as=schema)


def _fit(documents: DataFrame, topics: int, iterations: int, seed: int) -> LDAModel:
    """Fit online variational LDA, using a corpus-sized sample in each iteration.

    The document-topic prior starts uniform and is then learned. A sparse initial prior would lock
    each term into the topic favored by random initialization before co-occurrence has any effect.
    """
    lda = LDA(
        k=topics,
        maxIter=iterations,
        seed=seed,
        subsamplingRate=1.0,
        learningOffset=1.0,
        docConcentration=[1.0],
    )
    return fit_online(lda, documents)


def _get_top_terms(model: LDAModel, vocabulary: DataFrame, size: int) -> DataFrame:
    """Return each topic's top terms, ranked by the term score of Blei and Lafferty (2009).

    Ranking by weight alone would put common words at the top of every topic.
    """
    entries = F.inline(F.arrays_zip("termIndices", "termWeights"))
    weights = model.describeTopics(model.vocabSize()).select(
        "topic", entries.alias("index", "weight")
    )
    log_ratio = F.ln("weight") - F.avg(F.ln("weight")).over(Window.partitionBy("index"))
    scored = weights.withColumn("score", F.col("weight") * log_ratio).join(
        vocabulary, "index"
    )
    top_terms = get_top_n_per_group(scored, ["topic"], [F.desc("score"), "term"], size)
    return top_terms.select("topic", "place", "term", "weight", "score")


def train_topic_model(
    bucketed: DataFrame,
    stopwords: Stopwords,
    output_folder: str,
    topics: int = 12,
    leading_terms: int = 10,
    num_features: int = 1 << 15,
    iterations: int = 30,
    seed: int = 42,
) -> DataFrame:
    """Train an LDA model and return each room's monthly topic distribution with each topic's top terms.

    Writes ``model``, ``vocabulary``, ``terms`` and ``mixes`` under ``output_folder``.
    """
    spark = bucketed.sparkSession
    term_counts = (
        explode_terms(bucketed, stopwords, *PARTITION_KEY)
        .groupBy(*PARTITION_KEY, "term")
        .count()
    )
    hashed_counts = materialize(
        term_counts.withColumn("index", F.pmod(F.hash("term"), F.lit(num_features)))
    )
    vocabulary = save(_build_vocabulary(hashed_counts), f"{output_folder}/vocabulary")
    if vocabulary.isEmpty():
        return save(
            spark.createDataFrame([], _TOPIC_MIX_SCHEMA), f"{output_folder}/mixes"
        )

    documents = repartition_small_input(
        _build_document_vectors(hashed_counts, num_features), *PARTITION_KEY
    )
    model = _fit(
        documents.sortWithinPartitions(*PARTITION_KEY), topics, iterations, seed
    )
    save_model(spark, PipelineModel([model]), f"{output_folder}/model")

    top_terms = save(
        _get_top_terms(model, vocabulary, leading_terms), f"{output_folder}/terms"
    )
    sorted_terms = F.sort_array(F.collect_list(F.struct("place", "term")))["term"]
    topic_labels = top_terms.groupBy("topic").agg(
        F.array_join(sorted_terms, " ").alias("leading_terms")
    )
    topic_shares = F.posexplode(vector_to_array("topicDistribution")).alias(
        "topic", "share"
    )
    topic_mixes = (
        model.transform(documents)
        .select(*PARTITION_KEY, "words", topic_shares)
        .join(F.broadcast(topic_labels), "topic")
        .select(
            *PARTITION_KEY,
            F.col("topic").cast("long"),
            "share",
            "words",
            "leading_terms",
        )
    )
    return save(topic_mixes, f"{output_folder}/mixes")
