from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from tests.llm.building import (
    to_multiset,
    make_corpus,
    ascii_lower,
    edge_case_rows,
    generate_text,
)
from wattline.llm.exact_dedup import content_chunks, exact_duplicates


def brute_force(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, _ in rows:
        ids_by_text[ascii_lower(text)].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        for doc_id in ids:
            yield doc_id, keep_id, len(ids), doc_id == keep_id, sha256(
                text.encode()
            ).digest()


def test_edge_cases_match_brute_force(spark):
    result_df = exact_duplicates(make_corpus(spark, edge_case_rows(), clashing=True))
    assert to_multiset(result_df) == to_multiset(brute_force(edge_case_rows()))


def test_hash_collisions_do_not_merge_distinct_texts(spark, without_broadcasts):
    rows = [(n, generate_text(n % 40, 1 + n % 40), None) for n in range(100)]
    rows += [(100, "a.b.", None), (101, "b.a.", None), (102, "a.a.b.", None)]
    result_df = exact_duplicates(
        make_corpus(spark, rows), phrases_per_chunk=1, digest_bits=4
    )
    assert to_multiset(result_df) == to_multiset(brute_force(rows))


def test_chunks_reconstruct_text_and_are_stable_under_insertion(spark):
    text = generate_text(5, 4000)
    rows = [
        (0, text, None),
        (1, "Put in front. " + text, None),
        (2, "", None),
        (3, "..\n😀", None),
    ]
    chunked_df = make_corpus(spark, rows).select(
        "doc_id", content_chunks(F.col("text"), 16)
    )
    chunks = dict(chunked_df.collect())
    assert ["".join(chunks[doc_id]) for doc_id, _, _ in rows] == [
        row[1] for row in rows
    ]
    assert len(chunks[0]) > 10 and len(set(chunks[0]) - set(chunks[1])) <= 1


def test_preserves_row_count_for_large_duplicate_group(spark):
    docs = spark.range(250_001).select(
        F.lit(7).alias("doc_id"), F.lit("Same.").alias("text")
    )
    counts_df = exact_duplicates(docs).groupBy("doc_id", "group_size").count()
    assert counts_df.collect() == [(7, 250_001, 250_001)]


def test_empty_input(spark):
    assert exact_duplicates(make_corpus(spark, [])).collect() == []
