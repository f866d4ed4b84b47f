import math
from collections import Counter, defaultdict

import pytest

from tests.llm.building import (
    to_multiset,
    make_corpus,
    edge_case_rows,
    generate_text,
    words,
)
from wattline.llm import queries
from wattline.llm.mixing import (
    golden_ratio_stride,
    mix_sources,
    named_weights,
    standard_mix,
)


def standard_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted_sources)}
    targets, budget = {}, 1.5 * sizes.total()
    while weights:
        shares = {
            source: budget * w / sum(weights.values()) for source, w in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        for source in capped_sources or shares:
            targets[source] = min(shares[source], 2 * sizes[source])
            budget -= targets[source]
            del weights[source]
    return sizes, targets


def assert_matches_standard_mix(usage, rows):
    sizes, targets = standard_targets(rows)
    assert to_multiset(row[:2] for row in usage) == to_multiset(
        (n, len(words(text))) for n, text, _ in rows
    )
    sampled_words = Counter()
    for row in usage:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 2 * row["size"]
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_query_meets_target_word_counts(spark, small_tables, small_rows):
    assert_matches_standard_mix(
        queries.source_mix(spark, small_tables).collect(), small_rows
    )


def test_edge_cases_meet_targets_regardless_of_row_order(spark, without_broadcasts):
    usage = standard_mix(
        make_corpus(spark, edge_case_rows(), clashing=True)
    ).usage.collect()
    assert_matches_standard_mix(usage, edge_case_rows())
    assert to_multiset(
        standard_mix(make_corpus(spark, edge_case_rows()[::-1]).repartition(5)).usage
    ) == to_multiset(usage)


def test_every_schedule_prefix_has_target_proportions(spark):
    shares = {"a": 0.6, "b": 0.3, "c": 0.1}
    rows = [(n, generate_text(n, 20 + n % 50), "abcd"[n % 4]) for n in range(200)]
    mix = mix_sources(
        make_corpus(spark, rows), named_weights(shares), budget_ratio=0.6, block_words=8
    )
    slots, word_usage = defaultdict(list), Counter()
    for span in sorted(mix.schedule.collect()):
        assert span.slot_offset == len(slots[span.slot])
        slots[span.slot] += [span.source] * span.n_words
        word_usage.update(
            (span.doc_id, span.epoch, span.first_word + n) for n in range(span.n_words)
        )

    assert list(slots) == list(range(len(slots))) and max(word_usage.values()) == 1
    assert all(word_index < 20 + doc_id % 50 for doc_id, _, word_index in word_usage)
    assert sum(len(block) != 8 for block in slots.values()) <= len(shares)
    counts = Counter()
    for block in slots.values():
        (source,) = set(block)
        counts[source] += 1
        assert all(
            abs(counts[name] - share * counts.total()) < 4
            for name, share in shares.items()
        )
    assert "d" not in counts


def test_stride_is_coprime_with_slot_count():
    assert all(
        math.gcd(golden_ratio_stride(slots), slots) == 1
        for slots in [*range(1, 500), 30030**3]
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, " ", None)]])
def test_empty_or_blank_input(spark, rows):
    assert_matches_standard_mix(
        standard_mix(make_corpus(spark, rows)).usage.collect(), rows
    )
