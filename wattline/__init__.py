"""Ingest, validate and analyse smart-plug energy readings on Apache Spark."""
