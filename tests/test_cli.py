"""End-to-end CLI tests, from CSV input to reports."""

import json

import pytest

from tests.building import HEADER, MONDAY, list_data_files, messages, payload
from wattline.cli import main
from wattline.sources.database import create_embedded_database


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(command):
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        stdout = capsys.readouterr().out
        return json.loads(stdout) if stdout.startswith("{") else stdout

    return run_command


@pytest.fixture
def exports(tmp_path):
    rows = (f"{n},{MONDAY + n},{n},{n % 2},{n % 3},1,{n % 5}" for n in range(30))
    (tmp_path / "export.csv").write_text("\n".join([HEADER, *rows]))


def test_pipeline_stages_run_individually(spark, run, exports, tmp_path):
    assert run("split @export.csv @parts --parts 4")["rows_per_part"]["4"] == 9
    assert run("publish @parts/part=4 @topic @bad") == {"messages_sent": 9}
    assert run("ingest @topic @store @rejects @progress")["total_records"] == 9
    assert run("publish @parts @topic @bad") == {"messages_sent": 30}
    assert run("merge @topic @store @rejects")["total_records"] == 30
    run("watch-topic total-work @topic @view")
    run("show total-work @view --output @shown")
    assert spark.read.parquet(f"{tmp_path}/shown").count() == 5


def test_loaded_store_can_be_analysed_and_copied(spark, run, exports, tmp_path):
    assert run("load @export.csv @store @progress")["total_records"] == 30
    assert run("average-load @store @load --partitions 3") == {"plugs": 15}
    assert run("dedup @store @clean") == {"rows_removed": 0}
    assert run("update-summary @clean @summary first") == {"plugs": 15}
    run("reshard @store @eight --new-shards 8")
    assert run("statistics @eight @statistics --shards 8")["num_shards"] == 8

    url = create_embedded_database(spark).url
    run(f"copy @store {url}")
    assert run(f"total-work {url} @work") == {"houses": 5}

    run("sweep-partitions @store @results --settings 2,1 --iterations 1")
    run("table-report @results @report")
    assert "M2_R1,2,1," in list_data_files(tmp_path / "report" / "table")[0].read_text()


def test_queries_can_be_listed_and_run(run, small_tables):
    assert "usage_sessions: The periods" in run("queries")
    assert "total_records" in run(f"query verify_store_counts {small_tables}")


def test_ingesting_archived_topic_is_idempotent(run, small_tables):
    command = f"ingest {small_tables}/sensor_messages.parquet @store @rejects @progress"
    counts = run(command)
    assert counts["total_records"] > 0 and run(command) == counts


def test_rows_appended_between_runs_are_processed_incrementally(spark, run, tmp_path):
    for start_offset in (0, 3):
        messages_df = messages(
            spark, map(payload, range(start_offset, start_offset + 3)), start_offset
        )
        messages_df.write.parquet(f"{tmp_path}/topic.parquet", mode="append")
        counts = run("ingest @topic.parquet @store @rejects @progress --batch-limit 2")
        run("watch-topic average-load @topic.parquet @view")
        run("show average-load @view --output @shown")
        view_row = spark.read.parquet(f"{tmp_path}/shown").first()
        assert counts["total_records"] == view_row.readings == start_offset + 3
    assert len(list(tmp_path.glob("rejects/batch=*"))) == 4
    assert run("compact @store") == counts


def test_refuses_to_overwrite_unrelated_files(run, exports, tmp_path):
    for output in ("@", "@export.csv"):
        with pytest.raises(SystemExit, match="not the output of an earlier run"):
            run(f"split @export.csv {output}")
    assert (tmp_path / "export.csv").is_file()


def test_missing_input_exits_with_error_message(run):
    with pytest.raises(SystemExit, match="wattline split: The input does not exist"):
        run("split @absent @parts")
