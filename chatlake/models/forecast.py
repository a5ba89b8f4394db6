"""Forecasting each room's inserts for the next four weeks.

History is split into four-week periods ending at the forecast time. A single model is trained across
all rooms to predict a period from the preceding ones, and is then applied one period ahead.
"""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.functions.ids import id_time
from chatlake.functions.numbers import floor_to_multiple, integer_divide, total
from chatlake.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    timestamp_literal,
)
from chatlake.models.store import load_model, save_model
from chatlake.sources.results import save
from chatlake.sources.scratch import materialize

log = logging.getLogger(__name__)

PERIOD_MICROS = 28 * 86_400 * MICROS_PER_SECOND

# The last period's count, and the median of the last three, which is robust to a single spike. Noise in a
# count is about its square root, so the square-root features let the model discount low-volume rooms.
FEATURES = ("recent_rows", "usual_rows", "recent_root", "usual_root")


def build_examples(
    messages: DataFrame, forecast_time: datetime, num_backtests: int
) -> DataFrame:
    """Build each room's features and label as of ``origin`` periods before the forecast time.

    Origin 0 is the forecast itself; its ``actual_rows`` are the only values from after the forecast time.
    """
    age = micros_between(id_time(), timestamp_literal(forecast_time)) - 1
    period_counts = (
        messages.groupBy(
            "room_id",
            integer_divide(floor_to_multiple(age, PERIOD_MICROS), PERIOD_MICROS).alias(
                "period"
            ),
        )
        .count()
        .withColumn("origin", F.explode(F.sequence(F.lit(0), F.lit(num_backtests))))
        .withColumn("ago", F.col("period") - F.col("origin"))
    )
    lag = F.col("ago")
    actual, *last_three = (
        total(F.when(lag == offset, F.col("count"))) for offset in (-1, 0, 1, 2)
    )
    median = sum(last_three) - F.least(*last_three) - F.greatest(*last_three)
    typical_count = F.when(F.max(lag) >= 2, median).when(
        F.max(lag) >= 0, sum(last_three) / (F.max(lag) + 1)
    )
    return (
        period_counts.groupBy("room_id", "origin")
        .agg(
            actual.alias("actual_rows"),
            last_three[0].alias("recent_rows"),
            typical_count.alias("usual_rows"),
        )
        .filter(F.col("usual_rows").isNotNull())
        .withColumns(
            {"recent_root": F.sqrt("recent_rows"), "usual_root": F.sqrt("usual_rows")}
        )
    )


def _build_linear_model(weights: Sequence[float]) -> PipelineModel:
    """Build a linear model, rounding weights to four decimals to mask noise from task aggregation order."""
    formula = " + ".join(
        f"{weight:.4f}D * {name}" for name, weight in zip(FEATURES, weights)
    )
    return PipelineModel(
        [SQLTransformer(statement=f"SELECT *, {formula} AS estimate FROM __THIS__")]
    )


def train(train_df: DataFrame, iterations: int = 8) -> PipelineModel:
    """Fit a linear model that minimizes absolute error, using iteratively reweighted least squares.

    Starts from a naive forecast that repeats the last period, and falls back to it if there are too few examples.
    """
    model = _build_linear_model([1.0])
    if train_df.filter("actual_rows > 0 AND usual_rows > 0").count() <= len(FEATURES):
        log.warning(
            "too few examples to fit a model: the forecast repeats the last period"
        )
        return model
    features_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(train_df)
    weight = 1 / F.greatest(F.abs(F.col("estimate") - F.col("actual_rows")), F.lit(0.5))
    regression = LinearRegression(
        labelCol="actual_rows",
        weightCol="weight",
        solver="normal",
        fitIntercept=False,
        regParam=1e-6,
    )
    for _ in range(iterations):
        fitted = regression.fit(
            model.transform(features_df).withColumn("weight", weight)
        )
        model = _build_linear_model(fitted.coefficients.tolist())
    return model


def compute_forecast_errors(forecast: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the model and of a naive baseline that repeats the last four weeks."""

    def mean_absolute_error(col_name: str) -> Column:
        return F.avg(F.abs(F.col(col_name) - F.col("actual_rows")))

    return forecast.agg(
        F.count("*").alias("rooms"),
        mean_absolute_error("predicted_rows").alias("model_error"),
        mean_absolute_error("recent_rows").alias("repeat_error"),
    )


def forecast_inserts(
    messages: DataFrame,
    forecast_time: datetime,
    output_dir: str,
    num_backtests: int = 4,
) -> DataFrame:
    """Train a forecaster and save its ``model``, ``forecast`` for every known room and ``errors``."""
    spark = messages.sparkSession
    examples = materialize(build_examples(messages, forecast_time, num_backtests))
    save_model(
        spark, train(examples.filter(F.col("origin") > 0)), f"{output_dir}/model"
    )

    predictions = load_model(spark, f"{output_dir}/model").transform(
        examples.filter(F.col("origin") == 0)
    )
    predicted = F.greatest("estimate", F.lit(0.0)).alias("predicted_rows")
    saved_df = save(
        predictions.select("room_id", "recent_rows", "actual_rows", predicted),
        f"{output_dir}/forecast",
    )
    log.info(
        "forecast errors: %s",
        save(compute_forecast_errors(saved_df), f"{output_dir}/errors").first(),
    )
    return saved_df
