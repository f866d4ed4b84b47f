import re

import duckdb
import pytest

from tests.llm.building import (
    to_multiset,
    make_corpus,
    get_executed_plan,
    edge_case_rows,
)
from wattline.llm import queries


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("odd-corpus")
    boilerplate_rows = [
        (30 + n, f"Menu\r\nstory {n}\n\nImprint" * (n % 3), f"site {n}")
        for n in range(16)
    ]
    make_corpus(spark, edge_case_rows() + boilerplate_rows).write.parquet(
        f"{tables_dir}/documents.parquet"
    )
    return str(tables_dir)


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.line_dedup, queries.LINE_DEDUP_SQL),
        (queries.exact_dedup, queries.EXACT_DEDUP_SQL),
    ],
    ids=["line_dedup", "exact_dedup"],
)
def test_query_matches_reference_sql(spark, request, tables, query, sql):
    tables_dir = request.getfixturevalue(tables)
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").toArrow()
    with duckdb.connect() as connection:
        connection.register("documents", documents)
        assert to_multiset(query(spark, tables_dir)) == to_multiset(
            connection.sql(sql).fetchall()
        )


def test_personal_data_plan_has_no_python_udf_or_shuffle(spark, small_tables):
    plan = get_executed_plan(queries.personal_data(spark, small_tables))
    assert not re.search("Exchange|Python|Arrow", plan)
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_repeated_passages_plan_scans_once_and_reuses_exchange(spark, small_tables):
    plan = get_executed_plan(queries.repeated_passages(spark, small_tables))
    assert plan.count("FileScan") == 1 and plan.count("ReusedExchange") == 2
