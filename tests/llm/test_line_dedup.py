from collections import defaultdict
from string import whitespace

import pytest
from pyspark.sql import functions as F

from tests.llm.building import to_multiset, make_corpus, edge_case_rows, words
from wattline.llm.line_dedup import remove_boilerplate, find_frequent_lines


def brute_force(rows, min_sites):
    sites_by_line = defaultdict(set)
    for _, text, source in rows:
        for line in filter(words, (text or "").split("\n")):
            sites_by_line[line.strip(whitespace)].add(source)
    for doc_id, text, _ in rows:
        lines = text.split("\n") if text else []
        site_counts = (len(sites_by_line[line.strip(whitespace)]) for line in lines)
        removed_indices = [
            n for n, count in enumerate(site_counts) if count >= min_sites
        ]
        cleaned_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed_indices
        )
        yield doc_id, cleaned_text if removed_indices else text, len(
            lines
        ), removed_indices


def test_removes_lines_by_distinct_site_count_not_frequency(spark):
    rows = [(n, f"own {n}\nhouse motto\n\n Menu \r", "a") for n in range(20)]
    rows += [(20, "Menu\nhouse motto", "b"), (21, "Menu", None)]
    texts = dict(
        remove_boilerplate(make_corpus(spark, rows), min_sites=3)[
            "doc_id", "text"
        ].collect()
    )
    assert (texts[0], texts[20], texts[21]) == (
        "own 0\nhouse motto\n",
        "house motto",
        "",
    )


def test_edge_cases_match_brute_force(spark, without_broadcasts):
    docs = make_corpus(spark, edge_case_rows(), clashing=True)
    cleaned_df = remove_boilerplate(docs, min_sites=3)
    assert to_multiset(cleaned_df.drop("document")) == to_multiset(
        brute_force(edge_case_rows(), 3)
    )
    assert to_multiset(cleaned_df.select("document.*")) == to_multiset(docs)


def test_exact_count_corrects_sketch_error_near_threshold(spark):
    site_key = F.explode(F.sequence(F.lit(1), F.col("line"))).alias("key")
    lines_df = spark.range(100, 700).toDF("line").select("line", site_key)
    lines_df = lines_df.withColumn("site", F.xxhash64("line", "key"))
    site_counts = dict(
        find_frequent_lines(lines_df, min_sites=300, sketch_bits=6).collect()
    )
    assert site_counts.keys() == set(range(300, 700))
    assert all(site_counts[line] == line for line in range(300, 330))
    assert any(site_counts[line] != line for line in range(650, 700))


def test_empty_input(spark):
    assert remove_boilerplate(make_corpus(spark, [])).collect() == []


def test_rejects_min_sites_below_two(spark):
    with pytest.raises(ValueError, match="at least 2 sites"):
        remove_boilerplate(make_corpus(spark, []), min_sites=1)
