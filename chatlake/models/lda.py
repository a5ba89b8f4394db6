"""Training an MLlib LDA topic model on many short documents.

This is online variational Bayes (Hoffman et al., 2010) with MLlib's updates, tolerance and random sampling, so
it matches ``LDA.fit`` up to rounding. MLlib runs inference on one document at a time, which is mostly overhead
for short documents. Here each task vectorizes inference across documents and deduplicates repeated samples.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.mllib.common import _py2java
from pyspark.mllib.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.sources.scratch import cached
from chatlake.sources.shipping import ship_library

_TOLERANCE = 1e-3
_GAMMA_SHAPE = 100.0
_TINY = 1e-100
# Number of term weights per pool of documents inferred together, sized to fit in the CPU cache.
_POOL_WEIGHTS = 96_000
# Series coefficients of digamma(y + 1/2) - ln y, in descending powers of 1 / y^2.
_DIGAMMA_COEFFICIENTS = (
    -1414477 / 67092480,
    511 / 67584,
    -127 / 30720,
    31 / 8064,
    -7 / 960,
    1 / 24,
)
# The sufficient statistics have one row per feature, then the summed log topic proportions and the sample count.
_LOG_MIXES, _DRAWN = -2, -1


def _exact_digamma(x: np.ndarray) -> np.ndarray:
    """Compute digamma from an asymptotic series at ``x + 6``, shifted back with the recurrence relation."""
    y, pair_product = x + 5.5, x * (x + 5)
    inv_square = 1 / (y * y)
    series = _DIGAMMA_COEFFICIENTS[0] * inv_square
    for coefficient in _DIGAMMA_COEFFICIENTS[1:]:
        series += coefficient
        series *= inv_square
    series += np.log(y)
    return series - (2 * x + 5) * (
        1 / pair_product + 1 / (pair_product + 4) + 1 / (pair_product + 6)
    )


def _digamma(x: np.ndarray) -> np.ndarray:
    """Match MLlib's digamma, which applies the recurrence up to 49 and then a series that is up to 3e-9 too low."""
    return _exact_digamma(x) - 1 / 60 / np.square(
        np.square(np.maximum(x, x + np.ceil(49 - x)))
    )


def _trigamma(x: np.ndarray) -> np.ndarray:
    """Compute the derivative of digamma by complex-step differentiation."""
    return _exact_digamma(x + 1e-30j).imag / 1e-30


def _dirichlet_expectation(concentrations: np.ndarray, axis: int) -> np.ndarray:
    """Return the expected log proportions under Dirichlet distributions with the given concentrations."""
    return _digamma(concentrations) - _digamma(concentrations.sum(axis, keepdims=True))


def _infer_topic_concentrations(
    lengths: np.ndarray,
    indices: np.ndarray,
    counts: np.ndarray,
    terms: np.ndarray,
    prior: np.ndarray,
    start: list,
) -> np.ndarray:
    """Infer the topic concentrations (gamma) of concatenated sparse documents, iterating each to convergence.

    Documents of similar length are processed in a pool, which is refilled whenever a quarter of them have converged.
    """
    offsets = lengths.cumsum() - lengths
    pending = np.argsort(-lengths)
    num_topics = len(prior)
    result = np.empty((len(lengths), num_topics))
    pool = pending[:0]
    gamma = np.empty((0, num_topics))
    while len(pool) or len(pending):
        positions = np.arange(lengths[pool[0] if len(pool) else pending[0]])
        new_docs, pending = np.split(
            pending,
            [max(_POOL_WEIGHTS // (num_topics * len(positions)), 1) - len(pool)],
        )
        pool = np.append(pool, new_docs)
        gamma = np.vstack([gamma, np.tile(start, (len(new_docs), 1))])
        is_entry = positions < lengths[pool, None]
        entries = offsets[pool, None] + positions * is_entry
        weights = terms.take(indices[entries], axis=0)
        term_counts = (counts[entries] * is_entry)[:, None]
        weights = weights.swapaxes(1, 2).copy()
        is_active = np.ones(len(pool), bool)
        ones = np.ones(num_topics)
        while np.count_nonzero(is_active) > 0.75 * len(pool):
            theta = np.exp(_digamma(gamma))[:, None]
            previous_gamma = gamma
            gamma = (
                theta
                * (term_counts / (theta @ weights + _TINY) @ weights.swapaxes(1, 2))
            )[:, 0] + prior
            (converged,) = (
                is_active
                & (np.abs(gamma - previous_gamma) @ ones <= _TOLERANCE * num_topics)
            ).nonzero()
            if len(converged):
                result[pool[converged]], is_active[converged] = gamma[converged], False
        pool, gamma = pool[is_active], gamma[is_active]
    return result


def _compute_sufficient_stats(
    batches: Iterator[pa.RecordBatch], terms: Broadcast, prior: np.ndarray, starts: list
) -> Iterator[pa.RecordBatch]:
    """Compute sufficient statistics for one partition's sampled documents. Repeated samples are adjacent."""
    topic_terms = terms.value.T.copy()
    start = starts[TaskContext.get().partitionId()]
    stats = np.zeros((len(prior), len(terms.value) + 2))
    for batch in batches:
        _, first_indices, sample_counts = np.unique(
            batch["row"].to_numpy(), return_index=True, return_counts=True
        )
        batch = batch.take(first_indices)
        lengths = batch["indices"].value_lengths().to_numpy().astype(np.intp)
        indices, counts = (
            batch["indices"].flatten().to_numpy().astype(np.intp),
            batch["values"].flatten().to_numpy(),
        )
        gamma = _infer_topic_concentrations(
            lengths, indices, counts, terms.value, prior, start
        )
        log_theta = _dirichlet_expectation(gamma, axis=1)
        theta = np.exp(log_theta.T)
        phi_norm = sum(
            theta_k.repeat(lengths) * weights.take(indices)
            for theta_k, weights in zip(theta, topic_terms)
        )
        scaled_counts = counts * sample_counts.repeat(lengths) / (phi_norm + _TINY)
        for theta_k, total in zip(theta, stats):
            total += np.bincount(
                indices, theta_k.repeat(lengths) * scaled_counts, len(total)
            )
        stats[:, _LOG_MIXES] += sample_counts @ log_theta
        stats[:, _DRAWN] += sample_counts.sum()
    nonzero = np.flatnonzero(stats.any(axis=0))
    yield pa.record_batch(
        {"index": nonzero}
        | {f"topic_{topic}": total[nonzero] for topic, total in enumerate(stats)}
    )


def _init_concentrations(spark: SparkSession, topics: int, seed: int) -> list[float]:
    """Sample the initial topic concentrations that MLlib uses for the documents of one partition."""
    package = "breeze.stats.distributions"
    rng = getattr(spark._jvm, "org.apache.commons.math3.random.MersenneTwister")(seed)
    basis = getattr(spark._jvm, f"{package}.RandBasis")(rng)
    gamma_dist = getattr(spark._jvm, f"{package}.Gamma")(
        _GAMMA_SHAPE, 1 / _GAMMA_SHAPE, basis
    )
    return [float(value) for value in gamma_dist.sample(topics).mkString(" ").split()]


def _aggregate_sufficient_stats(
    drawn: DataFrame, terms: np.ndarray, prior: np.ndarray, starts: list
) -> np.ndarray:
    """Sum the sufficient statistics across partitions. The result scales with the model, not the corpus."""
    terms_bc = drawn.sparkSession.sparkContext.broadcast(terms)
    cols = [f"topic_{topic}" for topic in range(len(prior))]
    schema = ", ".join(["index long", *(f"{name} double" for name in cols)])
    stats_df = drawn.mapInArrow(
        partial(_compute_sufficient_stats, terms=terms_bc, prior=prior, starts=starts),
        schema,
    )
    index, *totals = (
        stats_df.repartition(len(starts), "index")
        .groupBy("index")
        .sum(*cols)
        .toArrow()
        .columns
    )
    terms_bc.destroy()
    stats = np.zeros((len(terms) + 2, len(prior)))
    stats[index.to_numpy()] = np.column_stack([total.to_numpy() for total in totals])
    return stats


def _update_prior(
    prior: np.ndarray, mean_log_theta: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Apply a damped Newton step to the document-topic prior, provided the result stays positive."""
    gradient = mean_log_theta - _dirichlet_expectation(prior, axis=0)
    hessian_diag = -_trigamma(prior)
    correction = (gradient / hessian_diag).sum() / (
        1 / _trigamma(prior.sum()) + (1 / hessian_diag).sum()
    )
    new_prior = prior - learning_rate * (gradient - correction) / hessian_diag
    return new_prior if (new_prior > 0).all() else prior


def _to_mllib_model(
    spark: SparkSession, lda: LDA, topics: np.ndarray, prior: np.ndarray
) -> LocalLDAModel:
    """Wrap the topics in a native MLlib model, so it can be applied, saved and loaded like any other."""
    args = (
        DenseMatrix(*topics.shape, topics.ravel("F")),
        DenseVector(prior),
        1 / len(prior),
        _GAMMA_SHAPE,
    )
    package = spark._jvm.org.apache.spark
    mllib_model = package.mllib.clustering.LocalLDAModel(
        *(_py2java(spark.sparkContext, arg) for arg in args)
    )
    model = package.ml.clustering.LocalLDAModel(
        lda.uid, len(topics), mllib_model, spark._jsparkSession
    )
    return lda._copyValues(LocalLDAModel(model))


def fit_online(lda: LDA, documents: DataFrame) -> LocalLDAModel:
    """Fit the same model as ``lda.fit(documents)``, assuming a subsampling rate of 1 and the default topic prior.

    ``features`` must hold non-empty sparse vectors. As in MLlib, every iteration samples the whole
    corpus with replacement, selecting each document once on average.
    """
    spark = documents.sparkSession
    ship_library(spark)
    with cached(
        documents.select(F.monotonically_increasing_id().alias("row"), "features")
    ) as indexed_df:
        vector = F.unwrap_udt("features")
        corpus = indexed_df.select(
            "row", vector["indices"].alias("indices"), vector["values"].alias("values")
        )
        num_partitions = corpus.rdd.getNumPartitions()
        untrained = lda.fit(indexed_df.limit(1), {lda.maxIter: 0})
        topics, prior = (
            untrained.topicsMatrix().toArray().copy("C"),
            untrained.estimatedDocConcentration().toArray(),
        )
        rng, steps = spark._jvm.java.util.Random(lda.getSeed()), 0
        # The first seed initialized the topics. Each iteration consumes two more, or one if its sample is empty.
        seeds = [rng.nextLong() for _ in range(1 + 2 * lda.getMaxIter())]
        for iteration in range(lda.getMaxIter()):
            sample_seed, init_seed = seeds[1 + iteration + steps :][:2]
            starts = [
                _init_concentrations(spark, len(prior), init_seed + partition)
                for partition in range(num_partitions)
            ]
            terms = np.exp(_dirichlet_expectation(topics, axis=0))
            stats = _aggregate_sufficient_stats(
                corpus.sample(True, 1.0, sample_seed), terms, prior, starts
            )
            if stats[_DRAWN].any():
                steps += 1
                learning_rate = (
                    lda.getLearningOffset() + steps
                ) ** -lda.getLearningDecay()
                topics = (1 - learning_rate) * topics + learning_rate * (
                    stats[:_LOG_MIXES] * terms + 1 / len(prior)
                )
                prior = _update_prior(
                    prior, stats[_LOG_MIXES] / stats[_DRAWN], learning_rate
                )
    return _to_mllib_model(spark, lda, topics, prior)
