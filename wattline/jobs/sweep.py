"""Benchmark both core analyses across several partition settings."""

import json
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wattline.jobs.analyses import sorted_average_load, sorted_total_work
from wattline.jobs.performance import save_table_with_headers, save_distribution_stats
from wattline.operators.energy import filter_by_property, repartition_readings
from wattline.operators.result_documents import document_summaries
from wattline.operators.runs import format_summary, run_documents
from wattline.schema import LOAD, PLUG_KEY, RESULT_FILE_SUFFIX, RUN_SCHEMA, WORK
from wattline.session import get_checkpoint_folder, temporary_settings
from wattline.sources.files import Location
from wattline.sources.reports import create_overwrite_writer, save_table

log = logging.getLogger(__name__)

COMBINED_NAME = "all_experiments"
DEFAULT_ITERATIONS = 10

_ANALYSED_COLUMNS = (*PLUG_KEY, "property", "timestamp", "value")

# Set high enough that scans never split a file or pack several files into one partition.
_ONE_PARTITION_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": "16t",
    "spark.sql.files.openCostInBytes": "16t",
}

# Each task writes its load and work files concurrently. Spark falls back to sorting at this many
# open writers. Halving the row group size keeps the two writers within the memory use of one.
_UNSORTED_WRITE = {"spark.sql.maxConcurrentOutputFileWriters": "3"}
_ROW_GROUP_BYTES = 64 * 1024 * 1024


@dataclass(frozen=True)
class Setting:
    """A benchmark configuration with ``m`` input partitions and ``r`` shuffle partitions."""

    m: int
    r: int

    @property
    def name(self) -> str:
        return f"M{self.m}_R{self.r}"


DEFAULT_SETTINGS = (Setting(10, 2), Setting(50, 5), Setting(100, 10))


def partition_sweep(
    readings: DataFrame,
    output: str,
    settings: Sequence[Setting] = DEFAULT_SETTINGS,
    iterations: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """Benchmark each setting ``iterations`` times and return one record per iteration.

    Writes the ``runs`` table, one ``<name>_results.json`` per setting, a combined document, and
    chart data for the successful runs (``figures``) under ``output``.
    """
    records = [
        record
        for setting in dict.fromkeys(settings)
        for record in time_setting(readings, setting, iterations)
    ]
    runs = readings.sparkSession.createDataFrame(records, RUN_SCHEMA).coalesce(1)
    runs = save_table(runs, f"{output}/runs")
    documents = run_documents(runs, by=["experiment"])
    _save_documents(documents, Location(readings.sparkSession, output))

    timings = documents.select("experiment", "execution_times")
    save_distribution_stats(timings, f"{output}/figures")
    summary = format_summary(document_summaries(timings), ["experiment"])
    save_table_with_headers(
        summary, {"experiment": "Experiment"}, f"{output}/figures/summary"
    )
    return runs


def time_setting(readings: DataFrame, setting: Setting, iterations: int) -> list[dict]:
    """Benchmark one setting and return its run records.

    Load and work readings are repartitioned into ``m`` partitions and staged as temporary files
    once, outside the timed section. In every iteration, each analysis scans its own series with one
    input partition per file. If staging fails, the iteration fails and the next one retries.
    """
    spark = readings.sparkSession
    staging_dir = Location(spark, get_checkpoint_folder(spark)).new_child(
        "sweep-input-"
    )

    @cache
    def stage_input() -> DataFrame:
        rows = filter_by_property(readings, LOAD, WORK).select(*_ANALYSED_COLUMNS)
        return _save_by_series(repartition_readings(rows, setting.m), staging_dir.path)

    try:
        return [
            _time_iteration(stage_input, setting, i) for i in range(1, iterations + 1)
        ]
    finally:
        staging_dir.discard()


def _save_by_series(rows: DataFrame, path: str) -> DataFrame:
    """Write one Parquet file per partition and series, then read the rows back."""
    with temporary_settings(rows.sparkSession, _UNSORTED_WRITE):
        writer = create_overwrite_writer(rows, path).option(
            "parquet.block.size", _ROW_GROUP_BYTES
        )
        writer.parquet(path, partitionBy="property")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _time_iteration(
    spread: Callable[[], DataFrame], setting: Setting, iteration: int
) -> dict:
    """Recompute both analyses and return the run record. Failures are recorded, not raised."""
    record = {"experiment": setting.name, "iteration": iteration}
    partition_conf = {
        **_ONE_PARTITION_PER_FILE,
        "spark.sql.shuffle.partitions": str(setting.r),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    try:
        readings = spread()
        with temporary_settings(readings.sparkSession, partition_conf):
            start_time = time.perf_counter()
            load_count = _compute(sorted_average_load(readings))
            work_count = _compute(sorted_total_work(readings))
            elapsed = time.perf_counter() - start_time
    except Exception as error:
        log.warning("%s, iteration %d failed: %s", setting.name, iteration, error)
        return {**record, "success": False, "error": str(error)}
    log.info("%s, iteration %d took %.2f s.", setting.name, iteration, elapsed)
    metrics = {
        "execution_time": elapsed,
        "load_count": load_count,
        "work_count": work_count,
    }
    return {**record, **metrics, "m": setting.m, "r": setting.r, "success": True}


def _compute(result: DataFrame) -> int:
    """Evaluate every column and return the row count. ``count()`` would prune the aggregates."""
    observation = Observation()
    observed = result.observe(observation, F.count("*").alias("rows"))
    observed.write.format("noop").mode("overwrite").save()
    return observation.get["rows"]


def _save_documents(documents: DataFrame, folder: Location) -> None:
    """Write one named JSON file per setting, plus a combined file.

    There is only one small document per setting, so collecting them to the driver is safe.
    """
    rows = documents.orderBy("experiment").collect()
    by_name = {row.experiment: row.asDict(recursive=True) for row in rows}
    for name, document in {**by_name, COMBINED_NAME: by_name}.items():
        (folder / f"{name}{RESULT_FILE_SUFFIX}").write_text(
            json.dumps(document, indent=2)
        )
