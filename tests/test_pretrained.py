"""Tests for pretrained model inference on untruncated text. The models and chat texts are synthetic."""

import json
import random
import shutil
from itertools import pairwise, product

import numpy as np
import pytest

from chatlake.errors import UnreadableInputError
from chatlake.models.pretrained import classify_with_pretrained, segment_with_pretrained
from chatlake.models.segmenter import GapSegmenter
from chatlake.operators.sentiment import get_latest_valid_labels
from chatlake.plans import learning, text
from chatlake.plans.dataset import Dataset
from chatlake.session import overridden
from chatlake.sources.schemas import ROW_KEY
from tests.builders import make_df, message, stopwords, collect_values

WEIGHTS = {"[UNK]": [0, 0.1, 0], "good": [4, 0, 0], "bad": [0, 0, 4]}


def encode_protobuf_field(field_number: int, *content: int | str | bytes) -> bytes:
    """Encode a protobuf field holding a small integer or a payload of up to 16,383 bytes."""
    if isinstance(content[0], int):
        return bytes([field_number << 3 & 127 | 128, field_number >> 4, content[0]])
    payload = b"".join(
        part.encode() if isinstance(part, str) else part for part in content
    )
    return (
        bytes([field_number << 3 | 2, len(payload) & 127 | 128, len(payload) >> 7])
        + payload
    )


def build_mean_embedding_model() -> bytes:
    """Build an ONNX model whose logits are the mean of its input token embeddings."""
    weight_bytes = np.array(list(WEIGHTS.values()), "<f4").tobytes()
    embedding_table = encode_protobuf_field(
        5,
        encode_protobuf_field(1, 3),
        encode_protobuf_field(1, 3),
        encode_protobuf_field(2, 1),
        encode_protobuf_field(8, "table"),
        encode_protobuf_field(9, weight_bytes),
    )
    gather_node = encode_protobuf_field(
        1,
        encode_protobuf_field(1, "table"),
        encode_protobuf_field(1, "input_ids"),
        encode_protobuf_field(2, "rows"),
        encode_protobuf_field(4, "Gather"),
    )
    axes_attr = encode_protobuf_field(
        5,
        encode_protobuf_field(1, "axes"),
        encode_protobuf_field(8, 1),
        encode_protobuf_field(20, 7),
    )
    keepdims_attr = encode_protobuf_field(
        5,
        encode_protobuf_field(1, "keepdims"),
        encode_protobuf_field(3, 0),
        encode_protobuf_field(20, 2),
    )
    mean_node = encode_protobuf_field(
        1,
        encode_protobuf_field(1, "rows"),
        encode_protobuf_field(2, "logits"),
        encode_protobuf_field(4, "ReduceMean"),
        axes_attr,
        keepdims_attr,
    )
    graph_io = [
        encode_protobuf_field(
            field_number,
            encode_protobuf_field(1, name),
            encode_protobuf_field(
                2, encode_protobuf_field(1, encode_protobuf_field(1, elem_type))
            ),
        )
        for field_number, name, elem_type in (
            (11, "input_ids", 7),
            (11, "attention_mask", 7),
            (12, "logits", 1),
        )
    ]
    return (
        encode_protobuf_field(1, 8)
        + encode_protobuf_field(
            7,
            gather_node,
            mean_node,
            encode_protobuf_field(2, "mean"),
            embedding_table,
            *graph_io,
        )
        + encode_protobuf_field(8, encode_protobuf_field(2, 13))
    )


@pytest.fixture(scope="module")
def model_folder(tmp_path_factory):
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    model_dir = tmp_path_factory.mktemp("model")
    vocabulary = {word: token_id for token_id, word in enumerate(WEIGHTS)}
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel(vocabulary, "[UNK]"))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(model_dir / "tokenizer.json"))
    (model_dir / "model.onnx").write_bytes(build_mean_embedding_model())
    (model_dir / "config.json").write_text(
        json.dumps({"id2label": {"2": "NEG", "1": "NEU", "0": "POS"}})
    )
    return model_dir


def test_classifies_every_message(spark, model_folder):
    expected = {"good": "POS", "so bad": "NEG", "hello": "NEU", "": "NEU", None: "NEU"}
    df = make_df(spark, [message(content=content) for content in expected]).coalesce(1)
    assert (
        dict(
            collect_values(
                classify_with_pretrained(df, model_folder), "content", "sentiment"
            )
        )
        == expected
    )


def test_text_longer_than_token_window_is_not_truncated(spark, model_folder):
    df = make_df(spark, [message(content="good " * 9 + "bad " * 30)])
    row = classify_with_pretrained(
        df, model_folder, window_tokens=4, batch_windows=2
    ).first()
    exp_logits = np.exp([0, 4 * 9 / 39, 4 * 30 / 39])
    assert (row.sentiment, row.confidence) == (
        "NEG",
        pytest.approx(exp_logits[2] / exp_logits.sum()),
    )


def test_models_are_distributed_without_recursive_add_file_or_collisions(
    spark, model_folder, tmp_path, monkeypatch
):
    add_file = spark.sparkContext.addFile
    monkeypatch.setattr(
        spark.sparkContext, "addFile", lambda path, recursive=False: add_file(path)
    )
    inverted_model_dir = shutil.copytree(model_folder, tmp_path / "contrary")
    tokenizer = json.loads((inverted_model_dir / "tokenizer.json").read_text())
    tokenizer["model"]["vocab"] |= {"good": 2, "bad": 1}
    (inverted_model_dir / "tokenizer.json").write_text(json.dumps(tokenizer))

    results = [
        classify_with_pretrained(make_df(spark, [message(content="good")]), model_dir)
        for model_dir in (model_folder, inverted_model_dir)
    ]
    assert [result.first().sentiment for result in results] == ["POS", "NEG"]


def test_incomplete_model_dir_fails_before_any_task_runs(spark, tmp_path):
    with pytest.raises(UnreadableInputError, match="model.onnx"):
        classify_with_pretrained(make_df(spark, []), tmp_path)


def test_emoticons_are_not_passed_to_segmenter(spark):
    def segment_into_pairs(span):
        syllables = span.split(" ")
        assert all(syllable.isalpha() for syllable in syllables)
        return [" ".join(syllables[i : i + 2]) for i in range(0, len(syllables), 2)]

    contents = ["=)) Học sinh, có thể đi??!! x www.a.example <3", None]
    df = make_df(
        spark, [message(i, content=content) for i, content in enumerate(contents)]
    )
    segmented_df = segment_with_pretrained(
        df, lambda: segment_into_pairs, stopwords(spark, "có_thể")
    )
    actual = collect_values(segmented_df, "segmented", "word_count", "compound_count")
    assert actual == [("", 0, 0), ("=)) học_sinh đi ?? !! <3", 6, 1)]


def test_loads_segmenter_from_import_path(spark):
    segmented_df = segment_with_pretrained(
        make_df(spark, [message(content="one two:)")]), "shlex:split", stopwords(spark)
    )
    assert segmented_df.first().words == ["one", "two", ":)"]


def test_gap_segmenter_matches_brute_force_best_score():
    rng = random.Random(1)
    bigrams = [f"{a} {b}" for a, b in product("abc", repeat=2)]
    contexts = {"bias": [""], "chain": [""], "left": "abc", "right": "abc"}
    contexts |= dict.fromkeys(("pair", "before", "after"), bigrams)

    def score_segmentation(weights, tokens, merge_flags):
        score = weights["chain"][""] * sum(a and b for a, b in pairwise(merge_flags))
        for gap in (gap for gap, is_merged in enumerate(merge_flags) if is_merged):
            a, b, c, d = [None, *tokens, None][gap : gap + 4]
            features = {
                "bias": "",
                "left": b,
                "right": c,
                "pair": f"{b} {c}",
                "before": f"{a} {b}",
                "after": f"{c} {d}",
            }
            score += sum(
                weights[feature].get(context, 0)
                for feature, context in features.items()
            )
        return score

    for length in [*range(1, 8)] * 20:
        weights = {
            feature: {context: rng.randint(-9, 9) for context in feature_contexts}
            for feature, feature_contexts in contexts.items()
        }
        tokens = rng.choices("abc", k=length)
        segmented = "|".join(GapSegmenter(weights)(" ".join(tokens)))
        best_score = max(
            score_segmentation(weights, tokens, merge_flags)
            for merge_flags in product([False, True], repeat=length - 1)
        )
        assert (
            list(segmented[::2]),
            score_segmentation(
                weights, tokens, [gap == " " for gap in segmented[1::2]]
            ),
        ) == (tokens, best_score)


@pytest.mark.parametrize(
    "settings",
    [{}, {learning.SENTIMENT_MODEL_CONF: "chat-mood-2"}],
    ids=["first", "named"],
)
def test_stored_sentiment_model_beats_majority_class_baseline(
    spark, sample_dir, settings
):
    dataset = Dataset(spark, sample_dir)
    with overridden(spark, settings):
        scored_df = learning.pretrained_sentiment_scoring(spark, sample_dir)
    assert (
        scored_df.filter("sentiment IS NOT NULL").count() == dataset.bucketed().count()
    )
    labels, predictions = zip(
        *collect_values(
            scored_df.join(get_latest_valid_labels(dataset.labels()), [*ROW_KEY]),
            "judged",
            "sentiment",
        )
    )
    assert np.equal(labels, predictions).sum() > 1.2 * max(
        map(labels.count, set(labels))
    )


def test_stored_segmenter_preserves_emoticons_and_approximates_dictionary_compound_count(
    spark, sample_dir
):
    def compute_totals(df):
        return df.selectExpr(
            "count(*)", "sum(regexp_count(segmented, '<3'))", "sum(compound_count)"
        ).first()

    actual = compute_totals(
        learning.pretrained_word_segmentation(spark, sample_dir, "chat-words-2")
    )
    expected = compute_totals(text.segment_words(spark, sample_dir))
    assert actual[:2] == expected[:2] and actual[2] == pytest.approx(
        expected[2], rel=0.3
    )
    with pytest.raises(UnreadableInputError, match="no model absent"):
        learning.pretrained_word_segmentation(spark, sample_dir, "absent")
