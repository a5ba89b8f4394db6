"""Tests for the window network and masked language model scoring."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from chatlake.llm.lm_scoring import MaskedLanguageModel, WordCodes
from chatlake.llm.vocabulary import (
    NUM_SHAPES,
    WordFrequencies,
    Vocabulary,
    _extract_word_features,
)
from chatlake.llm.window_network import NO_TARGET, TreePaths, WindowNetwork
from chatlake.session import overridden
from tests.llm.corpora import documents, make_edge_case_rows, with_clashing_columns

NETWORK = WindowNetwork(inputs=9, classes=5, embedding_size=3, hidden_size=4, forks=6)
GRAMMAR = (
    ("the", "a"),
    ("old", "small", "red"),
    ("cat", "dog", "bird"),
    ("sleeps", "sings"),
    ("here.", "now."),
)


def generate_sentences(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [rng.choice(slot) for _ in range(count) for slot in GRAMMAR]


def make_random_weights() -> np.ndarray:
    return np.random.default_rng(0).normal(
        size=len(NETWORK.initial_weights(np.zeros(5), seed=0))
    )


@pytest.fixture(scope="module")
def model(spark) -> MaskedLanguageModel:
    rows = [(n, " ".join(generate_sentences(n, 200))) for n in range(200)] + [
        (None, None),
        (1, ""),
    ]
    return MaskedLanguageModel.fit(
        with_clashing_columns(documents(spark, rows)).repartition(2),
        unseen_words=1 << 16,
    )


@pytest.fixture(scope="module")
def paired(spark) -> MaskedLanguageModel:
    """Fit a model on fixed pairs of same-shape synthetic words, plus 1,100 more frequent words."""
    frequent_texts = [" ".join(f"f{n}ed" for n in range(1100))] * 501
    pair_texts = [f"a{n}ing b{n}ing" for n in range(4)] * 500
    texts = random.Random(0).sample(
        frequent_texts + pair_texts, len(frequent_texts + pair_texts)
    )
    # Identical texts would land in the same shuffle group; trailing spaces spread them across the training run.
    rows = [(n, text + " " * n) for n, text in enumerate(texts)]
    return MaskedLanguageModel.fit(
        documents(spark, rows).coalesce(1), unseen_words=1 << 16
    )


def test_tree_splits_are_computed_once_per_node(monkeypatch):
    num_words = NUM_SHAPES * 128
    split_counts = []
    original_id_at = WordFrequencies.id_at

    def spy_id_at(frequencies, masses):
        split_counts.append(len(masses))
        return original_id_at(frequencies, masses)

    monkeypatch.setattr(WordFrequencies, "id_at", spy_id_at)
    endpoints = np.array([0.0, num_words])
    empty = np.empty(0, np.int64)
    codes = WordCodes(
        WordFrequencies(np.arange(0, num_words + 1, 128), 1.0, endpoints, endpoints),
        empty,
        empty,
    )
    strips = codes.strips(
        np.random.default_rng(0).permutation(num_words), np.array([num_words]), reach=2
    )
    assert (strips.depths.sum(), sum(split_counts)) == (7 * num_words, NUM_SHAPES * 127)


def make_zipf_codes(words_per_shape: int) -> WordCodes:
    """Build word codes from Zipf-distributed counts within each shape. The first word gets its own class."""
    masses = np.append(
        0, np.tile(1000 / np.arange(1, words_per_shape + 1), NUM_SHAPES).cumsum()
    )
    bounds = np.arange(NUM_SHAPES + 1) * words_per_shape
    head_ids = np.zeros(1, np.int64)
    return WordCodes(
        WordFrequencies(bounds, 1.0, np.arange(len(masses), dtype=float), masses),
        head_ids,
        head_ids,
    )


def test_tree_traversal_takes_one_step_per_internal_node(monkeypatch):
    step_counts = []
    original_halved = WordCodes._halved

    def spy_halved(codes, *ranges):
        step_counts.append(len(ranges[0]))
        return original_halved(codes, *ranges)

    monkeypatch.setattr(WordCodes, "_halved", spy_halved)
    make_zipf_codes(300).strips(
        np.arange(NUM_SHAPES * 300), np.array([NUM_SHAPES * 300]), reach=2
    )
    assert sum(step_counts) == NUM_SHAPES * 299 - 1


def test_scoring_by_depth_and_buffer_reuse_match_per_batch_results():
    rng = np.random.default_rng(3)
    codes = make_zipf_codes(3000)
    network, weights = codes.untrained(seed=0)
    weights = weights + rng.normal(0, 0.3, len(weights))
    strips = codes.strips(
        np.append(rng.integers(NUM_SHAPES * 3000, size=3500), 0),
        np.array([3000, 0, 501]),
        reach=2,
    )
    batches = list(strips.batches(np.arange(len(strips.inputs))))
    class_log_probs, queries = network.classify(weights, strips.inputs, strips.targets)
    expected = np.concatenate(
        [network.log_probabilities(weights, *batch) for batch in batches]
    )
    np.testing.assert_allclose(
        class_log_probs + network.follow(weights, queries, strips.ways_by_depth()),
        expected,
    )

    step = rng.normal(0, 1e-6, len(weights))
    batches.insert(2, (*batches[0][:2], None))
    for batch, gradient in zip(
        batches, network.gradients(weights, batches), strict=True
    ):
        delta = network.log_probabilities(
            weights - step, *batch
        ) - network.log_probabilities(weights + step, *batch)
        assert 2 * gradient @ step == pytest.approx(
            np.mean(delta * (batch[1].ravel() != NO_TARGET)), rel=1e-6
        )


@pytest.mark.parametrize(
    ("room", "broadcast"), [(0, 0), (2, 2), (3, 2), (4, 4), (9, 4)]
)
def test_broadcast_vocabulary_respects_size_limit(spark, room, broadcast):
    docs = documents(spark, [(1, "the " * 100 + "cat cat dog bird")])
    assert len(Vocabulary.of(docs, 1 << 12, room).head.value[0]) == broadcast


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    weights = make_random_weights()
    inputs = rng.integers(9, size=(3, 10))
    targets = rng.integers(NO_TARGET, 5, size=(3, 6))

    def loss(params: np.ndarray) -> float:
        return -np.mean(
            NETWORK.log_probabilities(params, inputs, targets)
            * (targets.ravel() != NO_TARGET)
        )

    numerical_grad = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in np.eye(len(weights)) * 1e-6
    ]
    assert NETWORK.gradient(weights, inputs, targets) == pytest.approx(
        numerical_grad, abs=1e-7
    )


def test_gradient_with_tree_paths_and_multiple_input_features_matches_finite_differences():
    rng = np.random.default_rng(2)
    weights = make_random_weights()
    paths = TreePaths(
        np.arange(40) // 3,
        rng.integers(6, size=40),
        rng.choice([-1.0, 1.0], 40),
        rng.normal(size=40),
    )
    batch = rng.integers(9, size=(3, 10, 3)), rng.integers(5, size=(3, 6)), paths

    def loss(params: np.ndarray) -> float:
        return -np.mean(NETWORK.log_probabilities(params, *batch))

    numerical_grad = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in np.eye(len(weights)) * 1e-6
    ]
    assert NETWORK.gradient(weights, *batch) == pytest.approx(numerical_grad, abs=1e-7)


def test_prediction_uses_bidirectional_context_and_masks_target_token():
    inputs = np.vstack([np.zeros(5, int), np.eye(5, dtype=int)])
    baseline, *perturbed = NETWORK.log_probabilities(
        make_random_weights(), inputs, np.zeros((6, 1), int)
    )
    assert [abs(value - baseline) > 1e-9 for value in perturbed] == [
        True,
        True,
        False,
        True,
        True,
    ]


@pytest.mark.parametrize("name", ["model", "paired"])
def test_token_probabilities_sum_to_one(request, name):
    model = request.getfixturevalue(name)
    ids = np.arange(model.vocabulary.frequencies.bounds[-1])
    texts = np.column_stack([ids * 0, ids * 0 + 1, ids, ids * 0 + 2, ids * 0 + 3])
    probs = np.exp(
        model.predictor.log_probabilities(texts.ravel(), np.full(len(ids), 5))[2::5]
    )
    in_vocab = np.isin(ids, [row.id for row in model.vocabulary.words.collect()])
    assert probs[in_vocab].sum() + probs[~in_vocab].mean() * (1 << 16) == pytest.approx(
        1, abs=1e-4
    )


def test_held_out_text_has_lower_perplexity_than_shuffled_or_unknown_words(
    spark, model
):
    words = generate_sentences(-7000, 50)
    texts = [
        words,
        random.Random(0).sample(words, len(words)),
        [f"zq{n}" for n in range(300)],
    ]
    scores = (
        model.score(documents(spark, enumerate(map(" ".join, texts))))
        .orderBy("doc_id")
        .collect()
    )
    fluent, shuffled, unknown = (row.perplexity for row in scores)
    assert fluent < 4 and 5 * fluent < shuffled < unknown


def test_edge_case_rows_are_scored_independently(spark, model):
    word_to_id = {row.word: row.id for row in model.vocabulary.words.collect()}
    oov_ids = model.vocabulary.frequencies.bounds[1:] - 1

    def score_text(text: str) -> float:
        words, shapes, offsets = _extract_word_features(pa.array([text]))
        ids = np.array(
            [
                word_to_id.get(word, oov_ids[shape])
                for word, shape in zip(words, shapes)
            ],
            np.int64,
        )
        return math.fsum(model.predictor.log_probabilities(ids, np.diff(offsets)))

    scores = model.score(
        with_clashing_columns(documents(spark, make_edge_case_rows())).coalesce(1)
    ).collect()
    assert len(scores) == len(make_edge_case_rows())
    for actual, (doc_id, text, *_) in zip(scores, make_edge_case_rows()):
        num_words = len((text or "").encode().split())
        assert actual[:3] == (
            doc_id,
            num_words,
            pytest.approx(score_text(text or ""), rel=1e-5),
        )
        assert actual.perplexity == (
            pytest.approx(math.exp(-actual.log_likelihood / num_words))
            if num_words
            else None
        )


@pytest.mark.parametrize("options", [{}, {"broadcast_words": 0}])
def test_word_count_lookups_do_not_collide(spark, options):
    # Synthetic words with the same shape. The first 50,000 occur once in the corpus; the rest are out of vocabulary.
    words = [f"w{n}ing" for n in range(50_200)]
    corpus = documents(spark, [(1, " ".join(words[:50_000]))])
    unigram_model = MaskedLanguageModel.fit(corpus, epochs=0, **options)
    rows = [(7, f"{word} {word}") for word in words[-400:] for _ in range(2)]
    perplexities = np.array(
        [
            row.perplexity
            for row in unigram_model.score(documents(spark, rows)).collect()
        ]
    )
    assert np.sort(perplexities) / perplexities.min() == pytest.approx(
        [1] * 400 + [101] * 400, rel=1e-4
    )


def test_learns_cooccurrence_of_rare_words_with_same_shape(spark, paired):
    rows = [
        (shift, f"a{n}ing b{(n + shift) % 4}ing")
        for shift in range(4)
        for n in range(4)
    ]
    totals = (
        paired.score(documents(spark, rows))
        .groupBy("doc_id")
        .sum("log_likelihood")
        .orderBy("doc_id")
        .collect()
    )
    original, *permuted = (total for _, total in totals)
    assert original > max(permuted) + 4


@pytest.mark.parametrize("broadcast_words", [0, 300, 1 << 21])
def test_untrained_model_scores_from_exact_unigram_counts(spark, broadcast_words):
    texts = [(text or "").encode().split() for _, text, *_ in make_edge_case_rows()]
    counts = Counter(word for words in texts for word in words)
    total = counts.total() + 0.01 * (len(counts) + (1 << 21))
    expected = [
        math.fsum(math.log((counts[word] + 0.01) / total) for word in words)
        for words in texts
    ]
    docs = documents(spark, make_edge_case_rows())
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        scores = (
            MaskedLanguageModel.fit(docs, epochs=0, broadcast_words=broadcast_words)
            .score(docs)
            .collect()
        )
    assert [row.log_likelihood for row in scores] == pytest.approx(expected, rel=1e-5)


def test_empty_table(spark):
    untrained = MaskedLanguageModel.fit(documents(spark, []), unseen_words=1 << 12)
    assert untrained.score(documents(spark, [])).collect() == []
    assert untrained.score(
        documents(spark, [(1, "any words")])
    ).first().perplexity == pytest.approx(4096, rel=1e-4)
