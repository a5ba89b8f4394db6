"""Model training with Spark, and batch inference with pretrained models."""
