from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from tests.building import make_df
from tests.llm.building import (
    to_multiset,
    make_corpus,
    get_executed_plan,
    edge_case_rows,
    generate_text,
)
from wattline.llm import tables

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a synthetic corpus and return its directory and the clean rows.

    It has 120 clean documents with a shared footer, 30 low-quality documents and 20 near-duplicates
    of clean ones.
    """
    data_dir = tmp_path_factory.mktemp("planted")
    clean_rows = [
        (n, generate_text(n, 80).replace("\n", " "), f"s{n % 12}") for n in range(120)
    ]
    rows = [
        (n, f"{text}\nAll rights reserved.", source) for n, text, source in clean_rows
    ]
    rows += [
        (200 + n, generate_text(n + 500, 80).replace(" ", "$$$ "), "s0")
        for n in range(30)
    ]
    rows += [
        (300 + n, text.replace(" ", "  "), source)
        for n, text, source in clean_rows[:20]
    ]
    labels = [(doc_id, int(doc_id < 200)) for doc_id, _, _ in rows[:150:2]]
    make_corpus(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir), clean_rows


def test_pipeline_applies_all_stages(spark, planted):
    data_dir, clean_rows = planted
    sequences = corpus_pipeline.run(spark, data_dir).collect()
    assert {(row.doc_id, row.content) for row in sequences} <= {
        row[:2] for row in clean_rows
    }

    doc_counts = defaultdict(Counter)
    for row in sequences:
        doc_counts[clean_rows[row.doc_id][2]][row.doc_id] += 1
    assert [doc_counts[source].total() for source in sorted(doc_counts)] == [
        20,
        8,
        17,
    ] * 4
    assert all(max(counts.values()) <= 2 for counts in doc_counts.values())


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, planted, name):
    assert (
        STAGES[name](spark, make_corpus(spark, [], clashing=True), planted[0]).collect()
        == []
    )


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_stage_preserves_schema_and_values_of_edge_case_rows(spark, planted, name):
    docs = make_corpus(spark, edge_case_rows(), clashing=True)
    result_df = STAGES[name](spark, docs, planted[0])
    assert result_df.dtypes == docs.dtypes
    output_rows = to_multiset(result_df)
    assert output_rows and output_rows.keys() <= to_multiset(docs).keys()


def test_drops_boilerplate_only_documents(spark):
    rows = [(n, f"Menu\nstory {n}", f"s{n}") for n in range(10)]
    rows += [(10, "Menu\n ", "s0"), (11, None, None), (11, None, None)]
    cleaned_df = STAGES["line_dedup"](spark, make_corpus(spark, rows), "").select(
        "doc_id", "text", "n_chars"
    )
    assert to_multiset(cleaned_df) == to_multiset(
        [*((n, f"story {n}", 7) for n in range(10)), *rows[-2:]]
    )


def test_keeps_one_copy_of_article_duplicated_across_sources(spark, without_broadcasts):
    article = generate_text(7, 200)
    other_article = generate_text(8, 50)
    rows = [(n, article, f"s{n % 12}") for n in (*range(5, 40), 5)] + [
        (None, article, None)
    ]
    rows += [(None, other_article, f"s{n}") for n in range(10)]
    rows += [(1, f"{article}\nA remark of our own.", "s0")]
    cleaned_df = STAGES["line_dedup"](
        spark, make_corpus(spark, rows, clashing=True), ""
    )
    expected = [(5, article), (None, other_article), (1, "A remark of our own.")]
    assert to_multiset(cleaned_df.select("doc_id", "text")) == to_multiset(expected)


def test_retaining_duplicated_articles_does_not_reshuffle_text(
    spark, small_tables, without_broadcasts
):
    plan = get_executed_plan(
        STAGES["line_dedup"](spark, tables.documents(spark, small_tables), "")
    )
    assert plan.count("FileScan") == 1


@pytest.mark.parametrize("name", ["quality_rules", "source_mixing"])
def test_row_wise_stage_does_not_shuffle_text(spark, small_tables, name):
    plan = get_executed_plan(
        STAGES[name](spark, tables.documents(spark, small_tables), small_tables)
    )
    assert "ShuffleQueryStage" not in plan and plan.count("assessment(") <= 1
