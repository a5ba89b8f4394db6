"""Tests that trained models beat their baselines on held-out data and handle insufficient data."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatlake.functions.ids import id_time
from chatlake.functions.times import timestamp_literal
from chatlake.models import classifier, clusters, forecast, topics
from chatlake.models.store import load_model
from chatlake.plans import learning
from chatlake.plans.dataset import Dataset
from chatlake.sources import schemas
from tests.builders import (
    MICROSECOND,
    NOON,
    make_df,
    id_at,
    message,
    stopwords,
    collect_values,
)
from tests.comparison import assert_same_table

FORECAST_TIME = datetime(2026, 9, 26)


def test_classifier_beats_majority_baseline_without_label_leakage(
    spark, sample_dir, tmp_path
):
    dataset = Dataset(spark, sample_dir)

    def run_classifier(labels_df, output_dir):
        return classifier.train_and_classify(
            dataset.bucketed(), labels_df, dataset.stopwords(), output_dir, "2026-08"
        )

    predictions_df = run_classifier(dataset.labels(), tmp_path)
    metrics = spark.read.parquet(f"{tmp_path}/accuracy").first()
    test_rows = predictions_df.filter("subset = 'test'").collect()
    assert metrics.accuracy == pytest.approx(
        np.mean([row.judged == row.predicted for row in test_rows])
    )
    assert metrics.accuracy >= metrics.commonest_class_share + 0.2
    assert (
        predictions_df.filter(F.col("predicted").isin(*schemas.SENTIMENTS)).count()
        == dataset.bucketed().count()
    )

    corrupted_label = F.when(F.col("bucket_id") >= "2026-08", "negative").otherwise(
        F.col("sentiment")
    )
    rerun_df = run_classifier(
        dataset.labels().withColumn("sentiment", corrupted_label), tmp_path / "again"
    )
    assert_same_table(
        rerun_df.drop("subset", "judged"), predictions_df.drop("subset", "judged")
    )


@pytest.mark.parametrize(
    ("sentiment", "predicted"), [("unsure", "neutral"), ("negative", "negative")]
)
def test_classifier_handles_zero_or_one_class(spark, tmp_path, sentiment, predicted):
    messages_df = make_df(spark, [message(1), message(2, content=None)])
    labels_df = make_df(
        spark, [message(1, label_id=1, sentiment=sentiment)], schemas.LABELS
    )
    predictions_df = classifier.train_and_classify(
        messages_df, labels_df, stopwords(spark), tmp_path, "2026-08"
    )
    assert collect_values(predictions_df, "predicted") == [predicted] * 2


def test_forecast_beats_naive_baseline_without_lookahead(spark, data_root, tmp_path):
    messages_df = Dataset(spark, str(data_root / "sf0.1")).source()
    forecast_df = forecast.forecast_inserts(messages_df, FORECAST_TIME, tmp_path)
    errors = spark.read.parquet(f"{tmp_path}/errors").first()
    assert errors.rooms >= 1000 and errors.model_error < errors.repeat_error
    assert min(collect_values(forecast_df, "predicted_rows")) >= 0

    history_df = messages_df.filter(
        id_time() < timestamp_literal(FORECAST_TIME)
    ).repartition(3)
    history_only_forecast_df = forecast.forecast_inserts(
        history_df, FORECAST_TIME, tmp_path / "again"
    )
    assert_same_table(
        history_only_forecast_df.drop("actual_rows"), forecast_df.drop("actual_rows")
    )


def test_forecast_beats_naive_baseline_at_earlier_date(spark, data_root, tmp_path):
    forecast.forecast_inserts(
        Dataset(spark, str(data_root / "sf0.1")).source(),
        datetime(2026, 6, 17),
        tmp_path,
    )
    errors = spark.read.parquet(f"{tmp_path}/errors").first()
    assert errors.model_error < errors.repeat_error


def test_forecast_periods_include_start_and_exclude_end(spark, tmp_path):
    boundaries = [FORECAST_TIME + timedelta(days=days) for days in (-28, 0, 28)]
    ids = [id_at(boundary) for boundary in boundaries] + [
        id_at(boundary - MICROSECOND, extra_ticks=9) for boundary in boundaries
    ]
    rows = [message(message_id=message_id) for message_id in ids]
    new_room_row = message(room_id="room_2", message_id=id_at(FORECAST_TIME))
    forecast_df = forecast.forecast_inserts(
        make_df(spark, [*rows, new_room_row]), FORECAST_TIME, tmp_path
    )
    assert [tuple(row) for row in forecast_df.collect()] == [("room_1", 2, 2, 2.0)]


def compute_centroid_distances(profiles, labels):
    """Return each profile's squared distance to its assigned centroid and to its nearest centroid."""
    cluster_ids, assignments = np.unique(labels, return_inverse=True)
    centroids = np.array(
        [
            profiles[assignments == index].mean(axis=0)
            for index in range(len(cluster_ids))
        ]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    return distances[np.arange(len(assignments)), assignments], distances.min(axis=1)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_clusters_converge_and_match_or_beat_quarter_day_baseline(
    spark, request, tmp_path, folder
):
    messages_df = Dataset(spark, request.getfixturevalue(folder)).bucketed()
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for room, sent_at in messages_df.select("room_id", "sent_at").dropna().collect():
        hourly_counts[room][sent_at.hour] += 1
    rooms = sorted(clusters.cluster_rooms(messages_df, tmp_path).collect())
    assert {row.room_id: row.message_rows for row in rooms} == {
        room: counts.sum()
        for room, counts in hourly_counts.items()
        if counts.sum() >= 20
    }

    counts = np.array([hourly_counts[row.room_id] for row in rooms])
    profiles = counts / counts.sum(axis=1, keepdims=True)
    assigned_distances, nearest_distances = compute_centroid_distances(
        profiles, [row.cluster_id for row in rooms]
    )
    baseline_distances, _ = compute_centroid_distances(
        profiles, counts.reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
    )
    assert [row.sq_distance for row in rooms] == pytest.approx(assigned_distances)
    assert (nearest_distances < assigned_distances - 1e-12).mean() <= 0.02
    assert assigned_distances.sum() <= baseline_distances.sum()
    min_room_by_cluster = {row.cluster_id: row.room_id for row in reversed(rooms)}
    assert all(cluster_id == room for cluster_id, room in min_room_by_cluster.items())
    assert len(min_room_by_cluster) == spark.read.parquet(str(tmp_path)).count() == 4


@pytest.mark.parametrize(
    ("hours", "count"), [([9, 9, 9], 1), ([9, 9, 10, 10, 11], 3), ([6, 7, 8, 9, 10], 4)]
)
def test_cluster_count_is_capped_by_distinct_profiles(spark, tmp_path, hours, count):
    rows = [
        message(sent_at=NOON.replace(hour=hour), room_id=f"room_{index}")
        for index, hour in enumerate(hours)
    ]
    clustered_df = clusters.cluster_rooms(make_df(spark, rows), tmp_path, min_rows=1)
    assert len(set(collect_values(clustered_df, "cluster_id"))) == count


def test_topic_model_recovers_ground_truth_topics(spark, tmp_path):
    true_topics = [
        "goal match team coach",
        "soup rice noodle chili",
        "router cable signal modem",
    ]
    rng = random.Random(2)
    # Synthetic messages: each room uses terms from a single topic.
    rows = [
        message(
            index,
            room_id=str(index % 30),
            content=" ".join(rng.choices(true_topics[index % 3].split(), k=4)),
        )
        for index in range(600)
    ]
    topic_shares_df = topics.train_topic_model(
        make_df(spark, rows), stopwords(spark), tmp_path, topics=3, leading_terms=4
    )
    assert collect_values(
        topic_shares_df.groupBy("room_id").sum("share"), "sum(share)"
    ) == pytest.approx([1] * 30)
    dominant_topics = topic_shares_df.filter("share > 0.7").collect()
    assert len(dominant_topics) == 30
    assert all(
        set(row.leading_terms.split()) == set(true_topics[int(row.room_id) % 3].split())
        for row in dominant_topics
    )
    assert load_model(spark, tmp_path / "model").stages[0].vocabSize() == 1 << 15


def test_every_room_gets_topic_distribution_regardless_of_vocabulary_size(
    spark, tmp_path
):
    word_counts = {"wordy": 40_000, "rare": 1, "quiet": 2}
    rows = [
        message(room_id=room, content=" ".join(f"{room}{n}" for n in range(count)))
        for room, count in word_counts.items()
    ]
    topic_shares_df = topics.train_topic_model(
        make_df(spark, rows), stopwords(spark), tmp_path, topics=2, iterations=2
    )
    totals_df = topic_shares_df.groupBy("room_id", "words").agg(
        F.round(F.sum("share"), 6)
    )
    assert set(map(tuple, totals_df.collect())) == {
        (room, count, 1.0) for room, count in word_counts.items()
    }
    assert load_model(spark, tmp_path / "model").stages[0].getSubsamplingRate() == 1.0


@pytest.mark.parametrize(
    "query",
    [
        learning.train_sentiment_classifier,
        learning.discussion_topics,
        learning.room_usage_clusters,
        learning.forecast_room_load,
    ],
)
def test_empty_input_returns_empty_result_with_same_schema(
    spark, empty_dir, awkward_dir, query
):
    empty_df = query(spark, empty_dir)
    populated_df = query(spark, awkward_dir)
    assert empty_df.isEmpty() and not populated_df.isEmpty()
    assert empty_df.dtypes == populated_df.dtypes
