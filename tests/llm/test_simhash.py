import random

import pytest
import xxhash

from tests.llm.building import (
    to_multiset,
    make_corpus,
    ascii_lower,
    edge_case_rows,
    generate_text,
    words,
)
from wattline.llm import queries
from wattline.llm.simhash import (
    find_near_duplicate_edges,
    near_duplicates,
    representative_documents,
)


def fingerprint(text):
    tokens = words(ascii_lower(text))
    shingles = [tokens[n : n + 3] for n in range(max(len(tokens) - 2, bool(tokens)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def near_pairs(hashes, max_distance):
    return [
        (a, b)
        for a in hashes
        for b in hashes
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force(rows):
    doc_hashes = [(doc_id, fingerprint(text)) for doc_id, text, _ in rows]
    distinct_hashes = {simhash for _, simhash in doc_hashes}
    groups = components(distinct_hashes, near_pairs(distinct_hashes, 2))
    for doc_id, simhash in doc_hashes:
        ids = (
            other_id
            for other_id, h in doc_hashes
            if h in groups[simhash] and other_id is not None
        )
        yield doc_id, simhash, min(ids, default=None)


def test_query_matches_brute_force(spark, small_tables, small_rows):
    expected = (
        (n, f"{simhash:016x}", group) for n, simhash, group in brute_force(small_rows)
    )
    assert to_multiset(queries.simhash_groups(spark, small_tables)) == to_multiset(
        expected
    )


def test_edge_cases_and_transitive_duplicates_match_brute_force(
    spark, without_broadcasts
):
    tokens = words(generate_text(9, 700))
    rows = edge_case_rows() + [
        (100 - n, " ".join(tokens[n : n + 600]), None) for n in range(25)
    ]
    documents = make_corpus(spark, rows, clashing=True)
    groups = near_duplicates(documents)
    expected = list(brute_force(rows))
    actual = (
        (row.doc_id, row.fingerprint % 2**64, row.component_id)
        for row in groups.collect()
    )
    assert to_multiset(actual) == to_multiset(expected)

    deduplicated_df = representative_documents(documents, groups)
    assert deduplicated_df.columns == documents.columns
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        {(group,) for _, _, group in expected}
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_edges_yield_same_connected_components_as_all_pairs(spark, distance):
    rng = random.Random(distance)
    bits = [-(2**63), *(2**position for position in range(0, 63, 4))]
    hashes = {sum(rng.sample(bits, rng.randint(0, 8))) for _ in range(60)}
    df = spark.createDataFrame([(simhash,) for simhash in hashes], "fingerprint bigint")
    edges = find_near_duplicate_edges(df, distance).collect()
    assert components(hashes, edges) == components(hashes, near_pairs(hashes, distance))


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(make_corpus(spark, [])).collect() == []
