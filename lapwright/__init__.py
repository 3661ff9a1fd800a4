"""Motor-racing timing data on Spark: ingestion, cleaning, statistics, live feeds and models."""

__version__ = "0.1.0"
