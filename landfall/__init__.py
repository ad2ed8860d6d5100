"""Spark jobs for incremental bronze-layer ingestion from an open-data portal."""

__version__ = "0.1.0"
