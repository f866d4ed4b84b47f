"""Flag low-quality documents using two fixed rules and thresholds learned by boosted trees.

The trees use the same features as heuristic quality filters. Monotonic constraints preserve that
rule-like behavior: all else being equal, more symbols, all-caps words or repetition never increase
a document's score, even with noisy labels.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.boosting import BoostingConfig
from wattline.llm.columns import document_id, document_text
from wattline.llm.quality_model import (
    MAX_TRAINING_ROWS,
    QualityModel,
    fit_quality_model,
)

# Monotonic constraints on the score: 1 = non-decreasing, -1 = non-increasing, 0 = unconstrained.
RULE_DIRECTIONS = {
    "symbols_per_word": -1,
    "shouts_per_word": -1,
    "upper_share": -1,
    "digit_share": -1,
    "top_word_share": -1,
    "doubled_word_share": -1,
    "repeated_phrase_share": -1,
    "repeated_passage_share": -1,
    "duplicate_line_share": -1,
    "distinct_word_share": 1,
    "word_length": 0,
    "stops_per_word": 0,
}


def learn_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    directions: Mapping[str, int] = RULE_DIRECTIONS,
    max_training_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingConfig = BoostingConfig(),
) -> QualityModel:
    """Train on ``labels`` (``doc_id``, ``quality``) for at most ``max_training_rows`` documents.

    Null labels are ignored and conflicting labels are averaged. If there are no valid labels, every
    score is 0.5, so only the base rules reject documents at the default threshold.
    """
    return fit_quality_model(documents, labels, directions, max_training_rows, boosting)


def apply_quality_rules(
    documents: DataFrame,
    model: QualityModel,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    min_score: float = 0.5,
) -> DataFrame:
    """Evaluate the quality rules for each document without a shuffle.

    Returns ``doc_id``, the model ``score``, the text statistics, ``base_failed``, ``kept`` and
    the input row as the struct ``document``. A document fails the base rules with fewer than
    ``min_words`` words, or with more than ``max_repeat_percent`` of its words in repeated 8-word
    windows. It is kept if it passes the base rules and scores at least ``min_score``.

    Null and empty texts fail the minimum word count. The result depends only on the text, so null
    ids are allowed and duplicate rows get the same result.
    """
    scored_df = documents.select(
        document_id(),
        model.assess(document_text()).alias("found"),
        F.struct("*").alias("document"),
    )
    n_words = F.col("found.n_words")
    n_repeat_words = F.col("found.n_repeat_words")
    base_failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    passes_rules = ~base_failed & (F.col("found.score") >= min_score)
    return scored_df.select(
        "doc_id",
        "found.*",
        base_failed.alias("base_failed"),
        passes_rules.alias("kept"),
        "document",
    )
