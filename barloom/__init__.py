"""Market-panel analytics on Spark: ingestion, quality checks, features, backtests and direction models."""

__version__ = "0.1.0"
