"""Test that results are unchanged when tasks fail midway and are retried."""

import pytest

from tests.building import inject_task_failures
from tests.llm.building import to_multiset
from wattline.llm import tables
from wattline.llm.exact_dedup import exact_duplicates
from wattline.llm.line_dedup import remove_boilerplate
from wattline.llm.packing import pack_batches
from wattline.llm.repeated_passages import remove_repeated_passages
from wattline.llm.simhash import near_duplicates


@pytest.mark.parametrize(
    "operator",
    [
        exact_duplicates,
        near_duplicates,
        pack_batches,
        remove_boilerplate,
        remove_repeated_passages,
    ],
)
def test_operator_output_is_unchanged_by_task_retries(spark, small_tables, operator):
    documents = tables.documents(spark, small_tables)
    assert to_multiset(operator(inject_task_failures(documents))) == to_multiset(
        operator(documents)
    )
