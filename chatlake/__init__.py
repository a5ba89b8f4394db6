"""Migration, lifecycle, serving and text analytics for chat-message tables on Apache Spark."""

__version__ = "0.1.0"
