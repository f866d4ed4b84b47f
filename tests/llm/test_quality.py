import pickle
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.building import (
    to_multiset,
    make_corpus,
    edge_case_rows,
    generate_text,
    words,
)
from wattline.llm import queries, tables
from wattline.llm.boosting import BoostingConfig, fit_forest
from wattline.llm.quality_classifier import classify_quality, train_classifier
from wattline.llm.quality_rules import apply_quality_rules, learn_quality_rules

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
EDGE_CASE_LABELS = [
    (1, 1),
    (1, 0),
    (1, 1),
    (2, None),
    (None, 0),
    (3, 0),
    (7, 1),
    (8, 5),
    (99, 1),
]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def reference_base_metrics(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[n : n + 8]) for n in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    starts = (n for n, ngram in enumerate(ngrams) if counts[ngram] > 1)
    repeated = len({start + offset for start in starts for offset in range(8)})
    symbols = sum(char in "#*$%&|<>" for char in text or "")
    metrics = (
        len(tokens),
        sum(map(len, tokens)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
    )
    return doc_id, *metrics, len(tokens) < 20 or 100 * repeated > 30 * len(tokens)


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).uniform(-1, 1, (3000, 3))
    labels = (features[:, 0] * features[:, 1] > 0.05).astype(float)
    forest = fit_forest(features[:2000], labels[:2000], [0, 0, 0], BoostingConfig())
    assert np.mean((forest.probability(features[2000:]) >= 0.5) == labels[2000:]) > 0.95


def test_monotonic_constraints_hold_for_non_monotonic_labels():
    rng = np.random.default_rng(1)
    features = rng.uniform(0, 1, (2000, 3))
    signal = (
        np.sin(12 * features[:, :2]).sum(axis=1) / 2 + features[:, 0] - features[:, 1]
    )
    labels = (signal + features[:, 2] > 0.5).astype(float)

    def get_score_deltas(constraints, feature_index):
        forest = fit_forest(features, labels, constraints, BoostingConfig())
        grid = np.repeat(features[:100], 50, axis=0)
        grid[:, feature_index] = np.tile(np.linspace(-0.1, 1.1, 50), 100)
        return np.diff(forest.probability(grid).reshape(100, 50))

    increasing = get_score_deltas([1, -1, 0], 0)
    decreasing = get_score_deltas([1, -1, 0], 1)
    assert increasing.min() >= 0 and increasing.max() > 0
    assert decreasing.max() <= 0 and decreasing.min() < 0
    assert get_score_deltas([0, 0, 0], 0).min() < 0


def test_classifier_is_accurate_on_held_out_documents(spark, medium_tables):
    scored_df = queries.quality_classifier(spark, medium_tables)
    rows = scored_df.join(
        tables.labels(spark, medium_tables), "doc_id", "left"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    for label in (0, 1):
        correct = [
            row.predicted == label
            for row in rows
            if row.held_out and row.quality == label
        ]
        assert np.mean(correct) > 0.9


def test_held_out_labels_do_not_affect_scores(spark, small_tables, tmp_path):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    flipped = F.when(is_held_out, 1 - F.col("quality")).otherwise(F.col("quality"))
    labels = tables.labels(spark, small_tables).withColumn("quality", flipped)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    documents = tables.documents(spark, small_tables).repartition(3)
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    scores = [
        queries.quality_classifier(spark, path)
        for path in (small_tables, str(tmp_path))
    ]
    assert to_multiset(scores[0]) == to_multiset(scores[1])


def test_quality_rules_match_brute_force_and_labels(spark, medium_tables):
    results = queries.quality_rules(spark, medium_tables).collect()
    texts = tables.documents(spark, medium_tables).select("doc_id", "text").collect()
    assert to_multiset(row[:7] for row in results) == to_multiset(
        reference_base_metrics(*row) for row in texts
    )
    labels = dict(
        tables.labels(spark, medium_tables).select("doc_id", "quality").collect()
    )
    assert not any(row.kept for row in results if row.base_failed)
    eval_rows = [row for row in results if row.doc_id in labels and not row.base_failed]
    assert np.mean([row.kept == labels[row.doc_id] for row in eval_rows]) > 0.98


def test_rules_trained_on_bounded_sample_generalize_to_unlabelled_documents(spark):
    # Pad every third document with symbols to make it low quality.
    rows = [
        (n, generate_text(n, 60).replace(" ", " " if n % 3 else "### "), None)
        for n in range(400)
    ]
    labels = make_labels_df(spark, [(n, int(n % 3 > 0)) for n in range(300)])
    model = learn_quality_rules(make_corpus(spark, rows), labels, max_training_rows=60)
    result_df = apply_quality_rules(
        make_corpus(spark, rows), pickle.loads(pickle.dumps(model))
    )
    assert to_multiset(result_df.select("doc_id", "kept")) == to_multiset(
        (n, n % 3 > 0) for n in range(400)
    )


def test_falls_back_to_base_rules_without_labels_on_edge_cases(
    spark, without_broadcasts
):
    rows = [
        *edge_case_rows(),
        (20, "x " * 9, None),
        (21, "x " * 8, None),
        (22, "a\n \na\n \na\r", None),
    ]
    documents = make_corpus(spark, rows, clashing=True)
    model = learn_quality_rules(documents, make_labels_df(spark, []))
    result_df = apply_quality_rules(documents, model)
    expected = [reference_base_metrics(doc_id, text) for doc_id, text, _ in rows]
    assert to_multiset(result_df.select(*BASE_COLUMNS, ~F.col("kept"))) == to_multiset(
        expected
    )
    passing = (
        row
        for row in documents.collect()
        if not reference_base_metrics(0, row.text)[-1]
    )
    assert to_multiset(result_df.filter("kept").select("document.*")) == to_multiset(
        passing
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), [(1, None, None)], []])
def test_scores_every_row_with_edge_case_labels(spark, rows):
    documents = make_corpus(spark, rows, clashing=True)
    labels = make_labels_df(spark, EDGE_CASE_LABELS)
    operators = {
        train_classifier: classify_quality,
        learn_quality_rules: apply_quality_rules,
    }
    for train, predict in operators.items():
        scored = predict(documents, train(documents, labels)).collect()
        assert to_multiset(row[:1] for row in scored) == to_multiset(
            row[:1] for row in rows
        )
        assert all(0 <= row.score <= 1 for row in scored)
