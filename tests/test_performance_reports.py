"""Tests for the partition sweep, its result documents and the performance reports."""

import csv
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.building import (
    list_data_files,
    make_df,
    load,
    collect_sorted_rows,
    make_stored_readings,
    work,
)
from wattline.jobs import performance, sweep
from wattline.operators.result_documents import parse_documents
from wattline.operators.runs import speed_significance
from wattline.queries.performance import partition_sweep
from wattline.session import temporary_settings
from wattline.sources.tables import run_records
from wattline.sources.text_files import read_result_files

STATISTICS = [
    "Mean (s)",
    "Std Dev (s)",
    "P90 (s)",
    "P95 (s)",
    "P99 (s)",
    "Min (s)",
    "Max (s)",
]


def read_csv_rows(directory):
    files = (file.read_text().splitlines() for file in list_data_files(directory))
    return [row for lines in files for row in csv.DictReader(lines)]


def get_scan_metrics(df):
    """Execute ``df`` and return the file and row counts of the single scan in its plan."""
    with temporary_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    metrics = df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics()
    return tuple(metrics.apply(name).value() for name in ("numFiles", "numOutputRows"))


def test_sweep_returns_consistent_counts_and_writes_reports(spark, tmp_path):
    readings = make_stored_readings(
        spark, [load(1, None), load(1, 2.0, (None, 1, 1)), work(1, 3.0)]
    )
    original_conf = spark.conf.getAll
    settings = [sweep.Setting(3, 2), sweep.Setting(5, 1)]
    runs = sweep.partition_sweep(readings, str(tmp_path), settings, iterations=2)
    assert spark.conf.getAll == original_conf
    assert collect_sorted_rows(
        runs.withColumn("execution_time", F.col("execution_time") > 0)
    ) == [
        (setting.name, iteration, True, 2, 1, setting.m, setting.r, True, None)
        for setting in settings
        for iteration in (1, 2)
    ]
    combined_results = json.loads(
        (tmp_path / "all_experiments_results.json").read_text()
    )
    assert combined_results["M3_R2"] == json.loads(
        (tmp_path / "M3_R2_results.json").read_text()
    )
    figures = {
        name: read_csv_rows(tmp_path / "figures" / name)
        for name in ("distribution", "box")
    }
    assert [len(rows) for rows in figures.values()] == [4, 2]

    documents = parse_documents(read_result_files(spark, str(tmp_path)))
    assert collect_sorted_rows(documents, "experiment", "m", "r") == [
        ("M3_R2", 3, 2),
        ("M5_R1", 5, 1),
    ]


def test_sweep_repartitions_readings_once_per_setting(spark, tmp_path, monkeypatch):
    readings = make_stored_readings(
        spark, [load(timestamp, 1.0) for timestamp in range(120)]
    )
    original_average_load = sweep.sorted_average_load
    calls = []

    def spy_average_load(df, partitions=None):
        partition_sizes = df.groupBy(F.spark_partition_id()).count().collect()
        calls.append(
            (
                frozenset(df.inputFiles()),
                [size for _, size in partition_sizes],
                partitions,
            )
        )
        return original_average_load(df, partitions)

    monkeypatch.setattr(sweep, "sorted_average_load", spy_average_load)
    settings = [sweep.Setting(2, 2), sweep.Setting(12, 1)]
    sweep.partition_sweep(readings, str(tmp_path), settings, iterations=2)
    input_file_sets, partition_sizes, partition_args = zip(*calls)
    assert list(partition_sizes) == [[60] * 2] * 2 + [[10] * 12] * 2
    assert len(set(input_file_sets)) == 2 and set(partition_args) == {None}
    assert not any(
        Path(file.removeprefix("file:")).exists()
        for files in input_file_sets
        for file in files
    )


def test_each_sweep_analysis_scans_only_its_own_series(spark, monkeypatch):
    row_factories = (load, load, work)
    readings = make_stored_readings(
        spark,
        [
            make_row(timestamp, 1.0)
            for timestamp in range(40)
            for make_row in row_factories
        ],
    )
    original_compute = sweep._compute
    scan_metrics = []

    def spy_compute(df):
        scan_metrics.append(get_scan_metrics(df))
        return original_compute(df)

    monkeypatch.setattr(sweep, "_compute", spy_compute)
    sweep.time_setting(readings, sweep.Setting(4, 2), iterations=2)
    assert scan_metrics == [(4, 80), (4, 40)] * 2


@pytest.mark.parametrize(
    "series, counts",
    [
        (
            [
                load(None, None, (None, None, None)),
                load(1, 2.0),
                work(1, None, (None, 1, 1)),
            ],
            (2, 1),
        ),
        ([work(None, 3.0), work(1, 3.0, (2, None, 1))], (0, 2)),
        ([], (0, 0)),
    ],
)
def test_sweep_counts_null_keys_but_not_duplicates_or_other_properties(
    spark, series, counts
):
    readings = make_stored_readings(
        spark, [*series, *((1, 1.0, code, 9, 9, 9) for code in (None, -1, 7))]
    )
    (run,) = sweep.time_setting(
        readings.union(readings), sweep.Setting(3, 2), iterations=1
    )
    assert (run["load_count"], run["work_count"]) == counts


def test_sweep_records_failed_iteration_and_continues(spark, tmp_path):
    settings = [sweep.Setting(0, 1), sweep.Setting(2, 1)]
    runs = sweep.partition_sweep(
        make_stored_readings(spark, []), str(tmp_path), settings, iterations=1
    )
    failed_run, successful_run = collect_sorted_rows(runs)
    assert (
        failed_run[:-1] == ("M0_R1", 1, None, None, None, None, None, False)
        and failed_run[-1]
    )
    assert successful_run[3:] == (0, 0, 2, 1, True, None)
    assert [
        row["Experiment"] for row in read_csv_rows(tmp_path / "figures" / "summary")
    ] == ["M2_R1"]


def test_run_documents_are_nested_and_overwrite_previous_output(
    spark, small_tables, tmp_path
):
    records = run_records(spark, small_tables)
    for _ in range(2):
        performance.save_run_documents(records, str(tmp_path))
    json_lines = [
        line
        for file in list_data_files(tmp_path)
        for line in file.read_text().splitlines()
    ]
    assert (
        len(json_lines) == records.select("sweep_id", "experiment").distinct().count()
    )
    document = json.loads(json_lines[0])
    assert list(document)[2:] == [
        "config",
        "execution_times",
        "detailed_results",
        "summary",
    ]
    assert list(document["config"]) == ["M", "R", "name"]
    assert parse_documents(read_result_files(spark, str(tmp_path))).count() == len(
        json_lines
    )


def test_reports_read_all_three_document_formats_from_directory(spark, tmp_path):
    times = {"execution_times": [1, 2, 2, 3, 4, 5, 6, 7, 8, 30]}
    documents = {
        "a_results.json": {"config": {"M": 1, "R": 2}, **times},
        "b b_results.json": {
            "config": {"M": 3, "R": 4},
            **times,
            "detailed_results": [{}],
        },
        "c_results.json": {
            "experiment_name": "x",
            "parameters": {"M": 5, "R": 6},
            **times,
        },
        "all_experiments_results.json": {"a": times},
    }
    (tmp_path / "in").mkdir()
    for name, document in documents.items():
        (tmp_path / "in" / name).write_text(json.dumps(document, indent=2))
    (tmp_path / "in" / "cut_results.json").write_text(
        '{"execution_times": [1'
    )  # Deliberately truncated.
    files = read_result_files(spark, f"{tmp_path}/in")

    performance.table_report(files, f"{tmp_path}/t")
    expected_stats = ["6.80", "8.03", "10.20", "20.10", "28.02", "1.00", "30.00"]
    assert [list(row.items()) for row in read_csv_rows(tmp_path / "t" / "table")] == [
        list(
            zip(
                ["Configuration", "M", "R", *STATISTICS],
                [*config_values, *expected_stats],
            )
        )
        for config_values in (["a", "1", "2"], ["b b", "3", "4"], ["c", "5", "6"])
    ]
    assert {row["label"] for row in read_csv_rows(tmp_path / "t" / "mean")} == {"6.8s"}
    assert {row["outliers"] for row in read_csv_rows(tmp_path / "t" / "box")} == {
        "[30.0]"
    }
    assert len(read_csv_rows(tmp_path / "t" / "metrics")) == 12

    performance.summary_report(files, f"{tmp_path}/s")
    assert list(read_csv_rows(tmp_path / "s" / "summary")[0]) == [
        "Experiment",
        *STATISTICS,
    ]
    points = [
        row
        for row in read_csv_rows(tmp_path / "s" / "distribution")
        if row["experiment"] == "a"
    ]
    assert sorted(float(point["cdf"]) for point in points) == [
        k / 10 for k in range(1, 11)
    ]


def test_duplicate_json_keys_use_last_value_even_if_invalid(spark):
    # Synthetic documents, most of them deliberate edge cases.
    cases = {
        '"execution_times": [1, 2], "execution_times": "x"': None,
        '"execution_times": [1, 2], "execution_times": "[1,2]"': None,
        '"execution_times": [1, 2], "execution_times": null': None,
        '"execution_times": "x", "execution_times": [1, 2]': (None, [1.0, 2.0]),
        '"execution_times": [1, 1e999]': None,
        '"execution_times": [1, "2"]': None,
        '"execution_times": [1, [2]]': None,
        '"execution_times": {}': None,
        '"execution_times": [], "parameters": {"M": 1}, "parameters": 7': (None, []),
        '"execution_times": [], "parameters": 7, "parameters": {"M": 1}': (1, []),
        '"execution_times": [], "parameters": [{"M": 1}]': (None, []),
        '"execution_times": [], "parameters": {"M": 1, "M": "1"}, "config": {"M": 2}': (
            2,
            [],
        ),
    }
    files = ((f"{body}_results.json", f"{{{body}}}") for body in cases)
    parsed_rows = parse_documents(
        make_df(spark, files, "file_name string, file_text string")
    ).collect()
    actual = {row.experiment: (row.m, row.execution_times) for row in parsed_rows}
    assert {body: actual.get(body) for body in cases} == cases


def test_reads_result_files_with_dot_or_underscore_prefix(spark, tmp_path):
    names = [".c_results.json", "_b b_results.json", "_results.json", "a_results.json"]
    for name in [*names, "_SUCCESS"]:
        (tmp_path / name).write_text(name)
    assert collect_sorted_rows(read_result_files(spark, str(tmp_path))) == [
        (name, name) for name in names
    ]


def test_default_sweep_runs_three_settings_ten_times(spark, small_tables):
    runs = collect_sorted_rows(
        partition_sweep(spark, small_tables), "m", "r", "iteration", "success"
    )
    settings = (10, 2), (50, 5), (100, 10)
    assert runs == [(*setting, n, True) for setting in settings for n in range(1, 11)]


def test_settings_are_compared_within_sweeps_only(spark):
    execution_times = {
        (1, "a"): [1, 2],
        (1, "b"): [2, 3],
        (2, "a"): [9],
        (2, "c"): [9, 9],
        (3, "b"): [0],
    }
    rows = (
        (*key, iteration, float(time), True, None)
        for key, times in execution_times.items()
        for iteration, time in enumerate(times)
    )
    base_schema = (
        "sweep_id int, experiment string, iteration int, execution_time double"
    )
    records = make_df(spark, rows, f"{base_schema}, success boolean, error string")
    assert collect_sorted_rows(speed_significance(records.union(records))) == [
        ("a", "b", 1, 4, 0.875, pytest.approx(1.5**0.5)),
        ("a", "c", 1, 2, 0.5, None),
    ]
