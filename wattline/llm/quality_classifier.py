"""Score document quality with histogram-based gradient-boosted trees."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.boosting import BoostingConfig
from wattline.llm.columns import document_id, document_text
from wattline.llm.quality_model import (
    MAX_TRAINING_ROWS,
    QualityModel,
    fit_quality_model,
)
from wattline.llm.statistics import FEATURES


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingConfig = BoostingConfig(),
) -> QualityModel:
    """Train on ``labels`` (``doc_id``, ``quality``) for at most ``max_training_rows`` documents.

    Rows with a null id are excluded from training. Null labels are ignored and conflicting labels
    are averaged. If there are no valid labels, every score is 0.5.
    """
    unconstrained = dict.fromkeys(FEATURES, 0)
    return fit_quality_model(
        documents, labels, unconstrained, max_training_rows, boosting
    )


def classify_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and the ``predicted`` label (1 if score >= 0.5).

    Scores depend only on text statistics, so identical texts get the same score and null or
    duplicate ids are allowed. Null and empty texts are scored as having no words. No shuffle is
    required.
    """
    df = documents.select(
        document_id(), model.assess(document_text())["score"].alias("score")
    )
    return df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
