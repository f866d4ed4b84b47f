"""Tests for PII detection. All addresses and numbers are synthetic or published sample values."""

import random
import re
from hashlib import sha256

from tests.llm.building import to_multiset, make_corpus, edge_case_rows
from wattline.llm import queries
from wattline.llm.personal_data import find_personal_data


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def passes_luhn(text):
    weighted = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


BASE_KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda m: 12 <= len(extract_digits(m)) <= 19 and passes_luhn(m),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: 9 <= len(extract_digits(m)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASE_KINDS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_personal_data(spark, texts):
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    return sorted(find_personal_data(make_corpus(spark, rows)).collect())


def test_base_spans_match_reference_regexes_on_random_text(spark):
    parts = [
        *"@@..+-_ ()\n😀é",
        "a",
        "b.c",
        "x@y.z",
        "0",
        "25",
        "256",
        "007",
        "1.2",
        "+49 30 ",
    ]
    parts += [
        "4111111111111111",
        "5500 0000 0000 0004",
        "1.2.3.4",
        "555-0100",
        "0" * 12,
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(600)]
    for text, row in zip(texts, collect_personal_data(spark, texts), strict=True):
        assert [
            (s.kind, s.start, s.end) for s in row.spans if s.base
        ] == reference_spans(text), text


def test_additional_pii_kinds_are_validated_by_checksum_and_context(spark):
    expected = {
        "pay GB82 WEST 1234 5698 7654 32 now": "pay <IBAN> now",
        "pay GB83 WEST 1234 5698 7654 32 now": "pay GB83 WEST 1234 5698 7654 32 now",
        "DE89370400440532013000": "<IBAN>",
        "Routing 123456780": "Routing <ROUTING_NUMBER>",
        "routing 123456789": "routing 123456789",
        "about 123456780": "about 123456780",
        "it is 123-45-6789": "it is <SSN>",
        "order 123-45-6789": "order 123-45-6789",
        "ssn 666-45-6789": "ssn 666-45-6789",
        "phones: (202) 555-0100, 202-555-0101": "phones: <LOCAL_PHONE>, <LOCAL_PHONE>",
        "part 202-555-0100": "part 202-555-0100",
        "call +1 (202) 555-0100": "call <PHONE>",
        "﻿😀 10.0.0.1_10.0.0.2@example.org﻿é": "﻿😀 <EMAIL>﻿é",
    }
    assert [row.masked_text for row in collect_personal_data(spark, expected)] == list(
        expected.values()
    )


def test_context_adjusts_base_span_score_without_dropping_span(spark):
    results = collect_personal_data(
        spark, ["host 10.0.0.1", "see 10.0.0.1", "version 10.0.0.1"]
    )
    assert [row.spans[0].score for row in results] == [0.95, 0.6, 0.3]


def test_pathological_inputs_avoid_stack_overflow_and_quadratic_time(spark):
    texts = [
        "1" * 300_000,
        "a" * 300_000 + " @",
        "1 " * 100_000,
        "é a@example.org" * 20_000,
    ]
    results = collect_personal_data(spark, texts)
    assert [len(row.spans) for row in results] == [0, 0, 0, 20_000]
    assert results[3].masked_text == "é <EMAIL>" * 20_000


def test_edge_cases_without_pii_are_unchanged(spark):
    result_df = find_personal_data(make_corpus(spark, edge_case_rows(), clashing=True))
    assert to_multiset(result_df) == to_multiset(
        (doc_id, [], text or "") for doc_id, text, _ in edge_case_rows()
    )
    assert find_personal_data(make_corpus(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_tables, small_rows):
    def expected_row(doc_id, text):
        spans = reference_spans(text)
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in BASE_KINDS)
        return doc_id, *counts, sha256(serialized.encode()).hexdigest(), serialized

    result_df = queries.personal_data(spark, small_tables)
    assert to_multiset(result_df) == to_multiset(
        expected_row(doc_id, text) for doc_id, text, _ in small_rows
    )
