import random
import re
from hashlib import sha256
from itertools import pairwise
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.building import to_multiset, make_corpus, edge_case_rows, generate_text
from wattline.llm import queries
from wattline.llm.arrays import Strings
from wattline.llm.collection_bwt import sort_suffixes
from wattline.llm.repeated_passages import remove_repeated_passages


def brute_force(rows, min_length=50):
    documents = [
        (2**63 if n is None else n, n, (text or "").encode()) for n, text, _ in rows
    ]
    first_seen_rank = {}
    for rank, doc_id, data in sorted(documents, key=lambda document: document[0]):
        mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (
                first_seen_rank.setdefault(data[start : start + min_length], rank)
                < rank
            ):
                mask[start : start + min_length] = b"x" * min_length
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"x+", mask)
        ], kept_bytes


def generate_overlapping_texts(count):
    """Generate documents from overlapping slices of one text, repeated patterns and random text."""
    rng = random.Random(count)
    source = generate_text(7, 150)

    def generate_fragment():
        start = rng.randrange(len(source))
        size = rng.randint(10, 160)
        return rng.choice(
            [source[start : start + size], "ab" * size, generate_text(start * size, 6)]
        )

    ids = rng.sample(range(1000), count)
    return [
        (n, "".join(generate_fragment() for _ in range(rng.randint(0, 6))), None)
        for n in ids
    ]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.lists(st.sampled_from(b"\0ab\xff"), min_size=1).map(bytes),
        min_size=1,
        max_size=8,
    ),
    st.sampled_from([2, 7, 1000]),
)
def test_sort_suffixes_returns_ranks_and_lcp_array(
    tmp_path_factory, texts, page_entries
):
    temp_dir = tmp_path_factory.mktemp("passes")
    order = sort_suffixes(
        Strings.from_arrow(pa.array(texts)), 5, temp_dir.as_uri(), page_entries
    )
    suffixes = [b""] * len(order.common)
    for rank, suffix in zip(
        order.rank, (text[n:] for text in texts for n in range(len(text)))
    ):
        suffixes[rank] = suffix
    assert suffixes == sorted(text[n:] for text in texts for n in range(len(text) + 1))
    assert order.common[1:].tolist() == [
        min(5, len(commonprefix(p))) for p in pairwise(suffixes)
    ]
    assert not any(temp_dir.iterdir())


def test_query_matches_brute_force(spark, small_tables, small_rows):
    assert to_multiset(queries.repeated_passages(spark, small_tables)) == to_multiset(
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force(small_rows)
    )


@pytest.mark.parametrize(
    ("length", "bundle_bytes", "crowd"),
    [
        (50, 10**6, 1000),
        (50, 3000, 1000),
        (50, 3000, 3),
        (16, 3000, 9),
        (121, 3000, 1000),
    ],
)
def test_overlapping_passages_match_brute_force(spark, length, bundle_bytes, crowd):
    rows = generate_overlapping_texts(80)
    result_df = remove_repeated_passages(
        make_corpus(spark, rows), length, bundle_bytes, crowd
    )
    assert to_multiset(result_df) == to_multiset(brute_force(rows, length))


def test_passage_below_min_length_is_not_removed(spark):
    passage = generate_text(3, 30, "ka lo mi")[:50]
    rows = [
        (1, passage, None),
        (2, f"[{passage[:49]}]", None),
        (3, f"<{passage}>", None),
    ]
    actual = dict(
        remove_repeated_passages(make_corpus(spark, rows))[
            "doc_id", "kept_bytes"
        ].collect()
    )
    assert actual == {1: passage.encode(), 2: rows[1][1].encode(), 3: b"<>"}


@pytest.mark.parametrize(
    "rows", [edge_case_rows(), [(1, None, None), (2, "short", None)], []]
)
def test_edge_cases_match_brute_force(spark, rows):
    result_df = remove_repeated_passages(
        make_corpus(spark, rows, clashing=True), bundle_bytes=20_000
    )
    assert to_multiset(result_df) == to_multiset(brute_force(rows))
