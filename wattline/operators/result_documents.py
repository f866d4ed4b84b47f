"""Parse the result documents of timing experiments from ``file_name`` and ``file_text`` columns.

A document contains ``execution_times`` and its settings under ``parameters`` or ``config``. Files
are skipped if they are truncated, contain multiple documents, or list times other than finite
numbers and nulls. For duplicate keys, the last occurrence is used regardless of its value.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.json_text import mark_strings, parse_object
from wattline.functions.samples import array_box, array_summary
from wattline.plans.projection import with_columns_once
from wattline.schema import RESULT_FILE_SUFFIX

# Fields are first extracted as raw JSON, using the prefixed keys produced by `mark_strings`.
_DOCUMENT_FIELDS = "_execution_times string, _parameters string, _config string"
_SETTING_FIELDS = "_M string, _R string"


def filter_result_files(files: DataFrame) -> DataFrame:
    """Keep files with the result suffix and add their ``experiment`` name.

    The name is the file name with the trailing ``.json`` and every ``_results`` removed.
    """
    stem = F.regexp_replace("file_name", r"\.json\z", "")
    result_files = files.filter(F.col("file_name").endswith(RESULT_FILE_SUFFIX))
    return result_files.withColumn(
        "experiment", F.replace(stem, F.lit("_results"), F.lit(""))
    )


def parse_documents(files: DataFrame) -> DataFrame:
    """Parse each valid file into a row with ``experiment``, ``m``, ``r``, ``execution_times``."""

    def extract_setting(key: str) -> Column:
        paths = ("document._parameters", "document._config")
        candidates = (
            F.from_json(path, _SETTING_FIELDS)[key].try_cast("int") for path in paths
        )
        return F.coalesce(*candidates)

    document = parse_object(F.col("file_text"), _DOCUMENT_FIELDS, mark_strings)
    parsed = with_columns_once(filter_result_files(files), {"document": document})
    times = F.from_json("document._execution_times", "array<double>")
    return (
        with_columns_once(parsed, {"execution_times": times})
        .filter(
            F.forall(
                "execution_times", lambda time: time.isNull() | (F.abs(time) < math.inf)
            )
        )
        .withColumns({"m": extract_setting("_M"), "r": extract_setting("_R")})
        .select("file_name", "experiment", "m", "r", "execution_times")
    )


def document_times(documents: DataFrame) -> DataFrame:
    """Explode to one row per non-null time. ``run_no`` is its 1-based position, counting nulls."""
    return (
        documents.select(
            "*", F.posexplode("execution_times").alias("index", "execution_time")
        )
        .filter(F.col("execution_time").isNotNull())
        .withColumn("run_no", F.col("index") + 1)
        .select("file_name", "run_no", "experiment", "m", "r", "execution_time")
    )


def document_summaries(documents: DataFrame) -> DataFrame:
    """Replace ``execution_times`` with summary statistics, dropping documents with no times."""
    return _describe(documents, lambda times: F.array(array_summary(times)))


def document_boxes(documents: DataFrame) -> DataFrame:
    """Compute box plot statistics for each document with at least one execution time."""
    return _describe(documents, lambda times: F.array(array_box(times)))


def document_distributions(documents: DataFrame) -> DataFrame:
    """Return each document's empirical CDF, with one row per execution time.

    The k-th smallest of n times has ``row_no`` k and ``cdf`` k/n.
    """

    def build_cdf_points(times: Column) -> Column:
        return F.transform(
            times,
            lambda time, index: F.struct(
                (index + 1).alias("row_no"),
                time.alias("execution_time"),
                ((index + 1) / F.size(times)).alias("cdf"),
            ),
        )

    return _describe(documents, build_cdf_points)


def _describe(documents: DataFrame, stats_fn: Callable[[Column], Column]) -> DataFrame:
    """Apply ``stats_fn`` to each document's sorted times. They are one array, so no shuffle occurs."""
    times = F.sort_array(F.array_compact("execution_times"))
    non_empty = with_columns_once(documents, {"times": times}).filter(
        F.size("times") > 0
    )
    return non_empty.select("*", F.inline(stats_fn(F.col("times")))).drop(
        "execution_times", "times"
    )
