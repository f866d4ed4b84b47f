import os
from collections import defaultdict
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.building import (
    to_multiset,
    make_corpus,
    edge_case_rows,
    generate_text,
    words,
)
from wattline.llm import queries
from wattline.llm.packing import optimal_bucket_ends, pack_batches, subword_sequences


def padded_tokens(histogram, ends):
    return sum(
        count * min(e for e in ends if e >= length)
        for length, count in histogram.items()
    )


def assert_full_batches(sequences, batch_tokens):
    batches = defaultdict(list)
    bucket_ends = {row.padded_length for row in sequences}
    for row in sequences:
        assert row.padded_length == min(
            end for end in bucket_ends if end >= row.n_tokens
        )
        batches[row.batch_id, row.padded_length].append(row.batch_row)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (batch_id, end), indices in batches.items():
        assert (
            sorted(indices) == list(range(len(indices)))
            and len(indices) * end <= batch_tokens
        )
        assert len(indices) == batch_tokens // end or (batch_id + 1, end) not in batches


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 99), min_size=1, max_size=9),
    st.integers(1, 4),
)
def test_bucket_ends_minimize_padding(histogram, n_buckets):
    *shorter, longest = sorted(histogram)
    candidates = (
        (*ends, longest) for n in range(n_buckets) for ends in combinations(shorter, n)
    )
    ends = optimal_bucket_ends(histogram, n_buckets)
    assert len(ends) <= n_buckets
    assert padded_tokens(histogram, ends) == min(
        padded_tokens(histogram, c) for c in candidates
    )


def test_query_sequences_reconstruct_every_text(spark, small_tables, small_rows):
    sequences = queries.packed_batches(spark, small_tables).collect()
    assert_full_batches(sequences, 65_536)
    texts = defaultdict(str)
    for row in sorted(sequences, key=lambda row: row.part):
        texts[row.doc_id] += row.content
    assert texts == {doc_id: text for doc_id, text, _ in small_rows if words(text)}


def test_packing_edge_cases_is_lossless_and_order_independent(
    spark, without_broadcasts
):
    def pack(rows):
        return pack_batches(
            make_corpus(spark, rows, clashing=True), 50, 3, batch_tokens=400
        ).collect()

    sequences = pack(edge_case_rows())
    assert_full_batches(sequences, 400)
    assert all(row.n_tokens == len(words(row.content)) for row in sequences)
    tokenized = [(doc_id, words(text)) for doc_id, text, _ in edge_case_rows()]
    assert to_multiset(
        (row.doc_id, row.part, words(row.content)) for row in sequences
    ) == to_multiset(
        (doc_id, n // 50, tokens[n : n + 50])
        for doc_id, tokens in tokenized
        for n in range(0, len(tokens), 50)
    )
    assert to_multiset(pack(edge_case_rows()[::-1])) == to_multiset(sequences)


def test_subword_ids_decode_to_original_texts(spark):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(n, generate_text(n, 9 * n) + " <|endoftext|> 😀", None) for n in range(12)]
    docs = make_corpus(spark, [*rows, (12, None, None)])
    packed_df = pack_batches(docs, 64, 4, 256, subword_sequences(tokenizer_path))
    sequences = packed_df.collect()
    token_ids = defaultdict(list)
    assert_full_batches(sequences, 256)
    for row in sorted(sequences, key=lambda row: row.part):
        token_ids[row.doc_id] += row.content
    decode = Tokenizer.from_file(tokenizer_path).decode
    assert {n: decode(ids) for n, ids in token_ids.items()} == {
        n: text for n, text, _ in rows
    }


def test_empty_input(spark):
    assert pack_batches(make_corpus(spark, [])).collect() == []


def test_rejects_batch_tokens_below_max_length(spark):
    with pytest.raises(ValueError, match="room for the longest"):
        pack_batches(make_corpus(spark, []), max_length=100, batch_tokens=99)
