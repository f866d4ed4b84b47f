"""Result documents and reports for benchmark experiments.

Chart data is exported as CSV for use with any plotting tool.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.operators.result_documents import (
    document_boxes,
    document_distributions,
    document_summaries,
    parse_documents,
)
from wattline.operators.runs import (
    REPORT_HEADINGS,
    format_summary,
    metrics_long,
    run_documents,
    with_mean_label,
)
from wattline.session import checkpoint
from wattline.sources.reports import save_csv, save_json

_DOCUMENT_KEY = ("file_name", "experiment")


def save_run_documents(records: DataFrame, output: str) -> DataFrame:
    """Overwrite ``output`` with one JSON document per sweep and experiment.

    Documents are written as JSON Lines, so the directory can be read as one combined result.
    """
    return save_json(run_documents(records), output)


def summary_report(files: DataFrame, output: str) -> DataFrame:
    """Write ``summary`` and ``distribution`` under ``output``, and return each file's summary."""
    documents = checkpoint(parse_documents(files).drop("m", "r"))
    summaries = document_summaries(documents)
    sorted_df = summaries.orderBy("file_name")
    save_table_with_headers(
        sorted_df, {"experiment": "Experiment"}, f"{output}/summary"
    )
    save_csv(document_distributions(documents), f"{output}/distribution")
    return summaries


def table_report(files: DataFrame, output: str) -> DataFrame:
    """Write the formatted comparison ``table`` under ``output`` and return it.

    Also writes the data for four charts: ``distribution``, ``box``, ``mean`` and ``metrics``.
    """
    documents = checkpoint(parse_documents(files))
    summaries = document_summaries(documents)
    table = format_summary(summaries, [*_DOCUMENT_KEY, "m", "r"])
    headers = {"experiment": "Configuration", "m": "M", "r": "R"}
    save_table_with_headers(table.orderBy("file_name"), headers, f"{output}/table")
    save_distribution_stats(documents.drop("m", "r"), output)
    save_csv(
        with_mean_label(summaries.select(*_DOCUMENT_KEY, "mean")), f"{output}/mean"
    )
    save_csv(metrics_long(summaries, _DOCUMENT_KEY), f"{output}/metrics")
    return table.withColumnRenamed("experiment", "configuration")


def save_table_with_headers(
    summary: DataFrame, key_headers: Mapping[str, str], path: str
) -> None:
    """Write the columns in ``key_headers``, then the statistics, as CSV with display headers."""
    headers = {**key_headers, **REPORT_HEADINGS}
    save_csv(
        summary.select(
            *(F.col(name).alias(header) for name, header in headers.items())
        ),
        path,
    )


def save_distribution_stats(documents: DataFrame, output: str) -> None:
    """Write each document's ``distribution`` points and ``box`` statistics under ``output``."""
    save_csv(document_distributions(documents), f"{output}/distribution")
    box_stats = document_boxes(documents).withColumn("outliers", F.to_json("outliers"))
    save_csv(box_stats, f"{output}/box")
