"""Tests that LDA training reproduces MLlib's model with less computation per document."""

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors

from chatlake.models import lda, topics


@pytest.mark.parametrize("count", [1, 60])
def test_training_matches_mllib_without_running_mllib_iterations(
    spark, monkeypatch, count
):
    rng = np.random.default_rng(0)
    mllib_iterations = []
    original_fit = LDA._fit

    def spy_on_fit(estimator, df):
        mllib_iterations.append(estimator.getMaxIter())
        return original_fit(estimator, df)

    # Synthetic term counts. With a single document the sample is sometimes empty, which skips an iteration.
    term_counts = [
        zip(rng.permutation(50)[: rng.integers(1, 40)].tolist(), rng.uniform(1, 4, 40))
        for _ in range(count)
    ]
    documents_df = spark.createDataFrame(
        [(Vectors.sparse(50, dict(terms)),) for terms in term_counts], ["features"]
    )
    documents_df = documents_df.coalesce(2)
    expected = LDA(
        k=3,
        maxIter=6,
        seed=7,
        subsamplingRate=1,
        learningOffset=1,
        docConcentration=[1.0],
    ).fit(documents_df)
    monkeypatch.setattr(LDA, "_fit", spy_on_fit)
    actual = topics._fit(documents_df, topics=3, iterations=6, seed=7)
    assert actual.topicsMatrix().toArray() == pytest.approx(
        expected.topicsMatrix().toArray(), rel=1e-8
    )
    assert list(actual.estimatedDocConcentration()) == pytest.approx(
        list(expected.estimatedDocConcentration())
    )
    assert sum(mllib_iterations) == 0


@pytest.mark.parametrize("pool_weights", [1, 900, 100_000])
def test_batched_inference_matches_per_document_inference(monkeypatch, pool_weights):
    monkeypatch.setattr(lda, "_POOL_WEIGHTS", pool_weights)
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 60, 40)
    model_params = (rng.gamma(0.5, size=(80, 3)), np.full(3, 0.4), [1.0, 0.9, 1.1])
    indices = [rng.permutation(80)[:size] for size in lengths]
    counts = [rng.uniform(1, 4, size) for size in lengths]
    per_document = [
        lda._infer_topic_concentrations(
            np.array([len(term_ids)]), term_ids, term_counts, *model_params
        )
        for term_ids, term_counts in zip(indices, counts)
    ]
    batched = lda._infer_topic_concentrations(
        lengths, np.concatenate(indices), np.concatenate(counts), *model_params
    )
    assert batched == pytest.approx(np.vstack(per_document), rel=1e-10)
