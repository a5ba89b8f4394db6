"""Versioned model storage. Retraining adds a new version, and earlier versions remain usable."""

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from chatlake.sources.tables import Layout, Table


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Write the model to a new subfolder, then publish it as the latest version."""
    name = f"model-{uuid.uuid4().hex}"
    model.save(f"{path}/{name}")
    Table(spark, path, Layout(StructType())).publish(model=name)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest model saved at ``path``."""
    return PipelineModel.load(f"{path}/{Table(spark, path).notes['model']}")
