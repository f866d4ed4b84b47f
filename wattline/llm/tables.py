"""Readers for the corpus tables, each stored as ``<name>.parquet`` in a data folder."""

from pyspark.sql import DataFrame, SparkSession


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read labels for a subset of documents: ``doc_id`` and ``quality`` (1 = good, 0 = bad)."""
    return spark.read.parquet(f"{folder}/labels.parquet")
