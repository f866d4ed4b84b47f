import math
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.building import make_corpus, ascii_lower, edge_case_rows, words
from wattline.llm import queries
from wattline.llm.arrays import lengths_to_offsets
from wattline.llm.language_model import (
    TrainingConfig,
    score_documents,
    train_language_model,
)
from wattline.llm.recurrent import END, Network

TINY_TRAINING_CONFIG = TrainingConfig(
    own_symbols=5, spelling_groups=4, classes=3, common_tokens=8
)


def random_network():
    network = Network(np.array([0, 1, 4, 9]), units=3)
    return network.with_vector(
        np.random.default_rng(0).normal(0, 0.7, len(network.vector))
    )


def reference_log_probability(network, text):
    """Compute the log probability of one text directly from the GRU cell equations."""

    def softmax(matrix):
        exp_logits = np.exp(matrix @ [*state, 1])
        return exp_logits / exp_logits.sum()

    weights, state, log_prob = network.views(network.vector), np.zeros(network.units), 0
    for previous, target in zip([END, *text], text):
        x_proj = (
            weights.input @ weights.embedding[previous] + weights.gate_bias[:, 0]
        ).reshape(3, -1)
        h_proj = (weights.recurrent @ state).reshape(3, -1)
        update, reset = 1 / (1 + np.exp(-x_proj[:2] - h_proj[:2]))
        state = update * state + (1 - update) * np.tanh(x_proj[2] + reset * h_proj[2])
        target_class = np.searchsorted(network.class_starts, target, "right") - 1
        start, end = network.class_starts[target_class : target_class + 2]
        symbol_probs = softmax(weights.symbol_output[start:end])
        log_prob += math.log(softmax(weights.class_output)[target_class])
        log_prob += math.log(symbol_probs[target - start])
    return log_prob


def reference_unigram_metrics(training_texts, rows):
    counts = Counter(
        token for text in training_texts for token in [*words(ascii_lower(text)), ""]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text, _ in rows:
        token_counts = [counts[token] for token in [*words(ascii_lower(text)), ""]]
        score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), score


def assert_metrics_match(actual, expected):
    actual, expected = (
        sorted(rows, key=lambda row: repr(row[:3])) for rows in (actual, expected)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-6
    )


def test_hidden_state_persists_within_text_and_resets_between_texts():
    rng = np.random.default_rng(1)
    network = random_network()
    texts = [
        [*rng.integers(1, 9, length), END] for length in (0, 3, 5000, 40, 4000, 1500, 1)
    ]
    actual = network.log_likelihoods(
        np.concatenate(texts), lengths_to_offsets([len(t) for t in texts])
    )
    assert actual == pytest.approx(
        [reference_log_probability(network, text) for text in texts]
    )


def test_large_weights_do_not_overflow():
    network, text = random_network(), [3, 8, 2, END]
    network.views(network.vector).class_output[:] *= 150
    float32_network = network.with_vector(network.vector.astype(np.float32))
    (actual,) = float32_network.log_likelihoods(
        np.array(text), lengths_to_offsets([len(text)])
    )
    assert actual == pytest.approx(reference_log_probability(network, text), rel=1e-4)


def test_gradients_match_finite_differences():
    network = random_network()
    batch = np.array([[END, 3, 8, 2, 5, END], [END, 1, END, 7, 7, END]])

    def loss(params):
        texts = [3, 8, 2, 5, END], [1, END], [7, 7, END]
        return (
            -sum(
                reference_log_probability(network.with_vector(params), text)
                for text in texts
            )
            / 10
        )

    params = network.vector
    deltas = np.eye(len(network.vector)) * 1e-6
    numerical_grads = [
        (loss(params + delta) - loss(params - delta)) / 2e-6 for delta in deltas
    ]
    assert next(network.gradients(batch.T, window=5)) == pytest.approx(
        numerical_grads, abs=1e-7
    )


def test_query_counts_are_exact_and_model_beats_unigram_baseline_on_held_out_texts(
    spark, small_tables, small_rows
):
    scored = queries.language_model_scores(spark, small_tables).collect()
    train_texts = [
        text for doc_id, text, _ in small_rows if zlib.crc32(b"%d" % doc_id) % 5 != 1
    ]
    assert_metrics_match(
        [(row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in scored],
        reference_unigram_metrics(train_texts, small_rows),
    )
    assert {row.train_tokens for row in scored} == {
        sum(len(words(t)) + 1 for t in train_texts)
    }
    held_out = [row for row in scored if row.held_out]
    assert np.mean([row.score > row.base_score for row in held_out]) > 0.9


def test_score_depends_on_word_order(spark):
    phrase = "one two three four five six seven "
    model = train_language_model(
        make_corpus(spark, [(n, phrase * 20, None) for n in range(100)])
    )
    rows = [(0, phrase * 3, None), (1, " ".join(reversed(words(phrase * 3))), None)]
    forward, backward = sorted(
        score_documents(make_corpus(spark, rows), model).collect()
    )
    assert forward.unigram_score == pytest.approx(backward.unigram_score)
    assert backward.score < forward.unigram_score < forward.score < 0


@pytest.mark.parametrize("training_rows", [edge_case_rows()[:9], [(1, None, None)], []])
def test_counts_are_exact_for_edge_cases_and_rare_tokens(
    spark, without_broadcasts, training_rows
):
    model = train_language_model(
        make_corpus(spark, training_rows, clashing=True), TINY_TRAINING_CONFIG
    )
    scored = score_documents(
        make_corpus(spark, edge_case_rows(), clashing=True), model
    ).collect()
    assert_metrics_match(
        scored,
        reference_unigram_metrics([row[1] for row in training_rows], edge_case_rows()),
    )
    assert all(-math.inf < row.score < 0 for row in scored)
    assert score_documents(make_corpus(spark, []), model).collect() == []
