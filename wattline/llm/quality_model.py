"""Boosted trees over document statistics: fitted on a bounded sample, applied as a projection."""

from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.lots import hash_uniform, is_sample_candidate
from wattline.llm.boosting import BoostingConfig, Forest, fit_forest
from wattline.llm.columns import document_id, document_text
from wattline.llm.statistics import COUNTS, feature_matrix, text_counts

MAX_TRAINING_ROWS = 50_000

_ASSESSMENT_SCHEMA = ", ".join(["score double", *(f"{name} bigint" for name in COUNTS)])


class QualityModel(NamedTuple):
    """A trained tree ensemble and its input feature names. Can be pickled for later use."""

    features: tuple[str, ...]
    forest: Forest

    def assess(self, text: Column) -> Column:
        """Return a struct of text statistics and ``score``, the probability of good quality."""
        features, forest = self

        @F.arrow_udf(_ASSESSMENT_SCHEMA)
        def score_batch(texts: pa.Array) -> pa.Array:
            counts = text_counts(texts)
            scores = forest.probability(feature_matrix(counts, features))
            return pa.StructArray.from_arrays(
                [scores, *counts.values()], ["score", *counts]
            )

        return score_batch(text)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    directions: Mapping[str, int],
    max_rows: int,
    boosting: BoostingConfig,
) -> QualityModel:
    """Fit a model to predict ``labels.quality`` (1 good, 0 bad) from features in ``directions``.

    Draws a uniform, deterministic sample of at most ``max_rows`` labelled ids and collects features
    for that sample only. Labels with a null id or a value other than 0 or 1 are ignored. Multiple
    labels for an id are averaged, and documents are deduplicated by id.
    """
    names = tuple(directions)

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(feature_matrix(text_counts(texts), names)))

    avg_labels_df = (
        labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy(document_id())
        .agg(F.avg("quality").alias("label"))
    )
    sample_key = hash_uniform("doc_id")
    candidates_df = avg_labels_df.filter(
        is_sample_candidate(sample_key, max_rows, avg_labels_df.count())
    )
    sample = (
        documents.select(document_id(), document_text().alias("text"))
        .join(F.broadcast(candidates_df.orderBy(sample_key).limit(max_rows)), "doc_id")
        .withColumn("features", extract_features("text"))
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        sample["features"].combine_chunks().flatten().to_numpy().reshape(-1, len(names))
    )
    forest = fit_forest(
        features, sample["label"].to_numpy(), [*directions.values()], boosting
    )
    return QualityModel(names, forest)
