from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.llm.building import Row
from wattline.plans.lookups import BROADCAST_LIMIT_SETTING
from wattline.session import temporary_settings


@pytest.fixture(scope="session")
def small_rows(small_tables: str) -> list[Row]:
    table = pq.read_table(
        f"{small_tables}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    return list(zip(*table.to_pydict().values()))


@pytest.fixture
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins to exercise the query plans used for large tables."""
    settings = {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        yield
