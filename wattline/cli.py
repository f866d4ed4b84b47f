"""Command-line interface: ``python -m wattline <command>``. Use ``--help`` to list commands."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from wattline.jobs import (
    analyses,
    compaction,
    derived_tables,
    exports,
    performance,
    sweep,
)
from wattline.jobs import store as store_jobs
from wattline.models import (
    disaggregation,
    house_forecast,
    imputation,
    load_shapes,
    run_time,
)
from wattline.operators.exports import DEFAULT_PARTS
from wattline.operators.result_documents import document_times, parse_documents
from wattline.operators.shards import verify_counts
from wattline.queries.catalog import all_queries
from wattline.schema import DEFAULT_SHARDS, READING_SCHEMA
from wattline.session import build_session
from wattline.sources.database import ShardDatabase, get_jdbc_options
from wattline.sources.feeds import DEFAULT_BATCH_FILES, DEFAULT_BATCH_ROWS, Feed
from wattline.sources.files import Location
from wattline.sources.reports import save_table
from wattline.sources.samples import DEFAULT_SAMPLE_SIZE
from wattline.sources.store import ShardStore
from wattline.sources.text_files import read_lines, read_result_files
from wattline.sources.topics import open_topic
from wattline.streaming import message_views, reading_views
from wattline.streaming.ingest import Store, ingest_stream
from wattline.streaming.replay import DEFAULT_PAUSE_SECONDS, Pace, replay_throttled

Args = argparse.Namespace
Handler = Callable[[SparkSession, Args], object]

_MESSAGE_VIEWS = {
    "average-load": message_views.AverageLoadView,
    "total-work": message_views.TotalWorkView,
    "monitor": message_views.IngestMonitorView,
    "silent-plugs": message_views.SilentPlugView,
}
_READING_VIEWS = {
    "sliding-load": reading_views.SlidingHouseLoadView,
    "plug-state": reading_views.PlugStateView,
    "online-periods": reading_views.OnlinePeriodView,
    "load-work-pairs": reading_views.LoadWorkPairView,
}
_MATERIALIZED_VIEWS = {
    **_MESSAGE_VIEWS,
    **_READING_VIEWS,
    "alerts": message_views.LoadAlertView,
    "summary": derived_tables.PlugSummary,
}
_MODELS = {
    "forecast": house_forecast,
    "imputation": imputation,
    "disaggregation": disaggregation,
}


def _setting(text: str) -> sweep.Setting:
    input_partitions, shuffle_partitions = text.split(",")
    return sweep.Setting(int(input_partitions), int(shuffle_partitions))


def _epoch_seconds(text: str) -> int:
    dt = datetime.fromisoformat(text)
    return int(dt.replace(tzinfo=dt.tzinfo or UTC).timestamp())


# Shared argument definitions, referenced by name when registering a command.
_ARGUMENTS = {
    "exports": {
        "help": "a CSV file, a folder of them, or a .parquet table of their lines"
    },
    "results": {"help": "a folder of result documents, or a .parquet table of them"},
    "store": {"help": "a store folder or a jdbc: URL"},
    "target": {"help": "the store to write"},
    "topic": {
        "help": "a topic folder or kafka://host:port/name; to read, also a Parquet table"
    },
    "messages": {"help": "a Parquet table or topic folder of messages"},
    "readings": {"help": "a folder of Parquet files with readings"},
    "runs": {"help": "a Parquet table of run records"},
    "tables": {"help": "the data folder that holds the tables"},
    "output": {"help": "the folder to write"},
    "rejects": {"help": "the folder for rows that are set aside"},
    "progress": {"help": "the folder from which the job resumes"},
    "batch": {"help": "a name for this batch; one that was applied before is ignored"},
    "name": {"help": "a query, as listed by the command 'queries'"},
    "topic_view": {"choices": _MESSAGE_VIEWS},
    "reading_view": {"choices": _READING_VIEWS},
    "kind": {"choices": _MATERIALIZED_VIEWS},
    "folder": {"help": "the folder in which the table is kept"},
    "model": {"choices": _MODELS},
    "cutoff": {
        "type": _epoch_seconds,
        "help": "the end of training, such as 2024-03-09 (UTC)",
    },
    "--shards": {"type": int, "default": DEFAULT_SHARDS, "help": "shards of the store"},
    "--new-shards": {"type": int, "required": True, "help": "shards of the target"},
    "--parts": {
        "type": int,
        "default": DEFAULT_PARTS,
        "help": "parts to cut the exports into",
    },
    "--partitions": {
        "type": int,
        "help": "spread the input over this many partitions first",
    },
    "--topic": {
        "help": "the topic to pass through; by default one in the progress folder"
    },
    "--every": {"help": "keep running at this interval, such as '30 seconds'"},
    "--batch-limit": {
        "type": int,
        "default": DEFAULT_BATCH_ROWS,
        "help": "messages per batch",
    },
    "--batch-files": {
        "type": int,
        "default": DEFAULT_BATCH_FILES,
        "help": "files per batch",
    },
    "--batch-size": {"type": int, "help": "send at most this many messages at a time"},
    "--pause": {
        "type": float,
        "default": DEFAULT_PAUSE_SECONDS,
        "help": "seconds between batches",
    },
    "--progress": {"help": "the folder from which paced sending resumes"},
    "--file-rows": {
        "type": int,
        "default": compaction.DEFAULT_FILE_ROWS,
        "help": "rows per file",
    },
    "--day": {"type": date.fromisoformat, "help": "replace only this UTC day"},
    "--rows": {"type": int, "default": DEFAULT_SAMPLE_SIZE, "help": "readings to make"},
    "--size": {"type": int, "default": 500, "help": "readings to draw per house"},
    "--seed": {"type": int, "default": 0, "help": "seed of the sample"},
    "--clusters": {"type": int, "default": 6, "help": "shapes to learn"},
    "--iterations": {
        "type": int,
        "default": sweep.DEFAULT_ITERATIONS,
        "help": "runs per setting",
    },
    "--settings": {
        "type": _setting,
        "nargs": "+",
        "metavar": "M,R",
        "default": sweep.DEFAULT_SETTINGS,
        "help": "input and shuffle partitions",
    },
    "--output": {
        "help": "write the result as Parquet instead of showing its first rows"
    },
}


@dataclass(frozen=True)
class _Command:
    run: Handler
    arguments: Sequence[str]


_COMMANDS: dict[str, _Command] = {}


def _register_command(*arguments: str) -> Callable[[Handler], Handler]:
    """Register a function as a subcommand. Its return value is printed as JSON unless None."""

    def register(handler: Handler) -> Handler:
        _COMMANDS[handler.__name__.replace("_", "-")] = _Command(handler, arguments)
        return handler

    return register


@_register_command("exports", "output", "--parts")
def split(spark: SparkSession, args: Args) -> object:
    """Split CSV exports into consecutive parts, each with a header."""
    parts_df = exports.split_export_files(
        _read_export_lines(spark, args), args.output, args.parts
    )
    return {
        "rows_per_part": dict(sorted(parts_df.groupBy("part_no").count().collect()))
    }


@_register_command(
    "exports", "topic", "rejects", "--batch-size", "--pause", "--progress"
)
def publish(spark: SparkSession, args: Args) -> object:
    """Publish each valid CSV export row as a JSON message, with optional throttling."""
    throttle = None if args.batch_size is None else _build_rate_limit(args)
    lines_df = _read_export_lines(spark, args)
    topic = open_topic(spark, args.topic)
    return {
        "messages_sent": exports.publish_exports(
            lines_df, topic, args.rejects, throttle
        )
    }


@_register_command(
    "topic", "store", "rejects", "progress", "--shards", "--every", "--batch-limit"
)
def ingest(spark: SparkSession, args: Args) -> object:
    """Ingest a topic into the store, writing each reading exactly once."""
    stream = _subscribe(spark, args)
    store = _open_store(spark, args.store, args.shards)
    ingest_stream(
        stream, store, args.rejects, args.progress, args.every
    ).awaitTermination()
    return verify(spark, args)


@_register_command(
    "exports", "store", "progress", "--topic", "--parts", "--shards", "--batch-limit"
)
def load(spark: SparkSession, args: Args) -> object:
    """Split, publish and ingest CSV exports into the store."""
    topic = open_topic(spark, args.topic) if args.topic else None
    store = _open_store(spark, args.store, args.shards)
    lines_df = _read_export_lines(spark, args)
    return exports.load_exports(
        lines_df, store, args.progress, topic, args.parts, args.batch_limit
    )


@_register_command("messages", "store", "rejects", "--shards")
def merge(spark: SparkSession, args: Args) -> object:
    """Insert messages whose ids are not already in the store."""
    store = _open_store(spark, args.store, args.shards)
    store_jobs.merge_messages(_table(spark, args.messages), store, args.rejects)
    return verify(spark, args)


@_register_command("exports", "output")
def quarantine_rows(spark: SparkSession, args: Args) -> object:
    """Quarantine CSV rows that cannot be parsed as readings."""
    return {
        "bad_rows": exports.quarantine_export_rows(
            _read_export_lines(spark, args), args.output
        ).count()
    }


@_register_command("messages", "output")
def quarantine_messages(spark: SparkSession, args: Args) -> object:
    """Quarantine invalid messages that cannot be stored."""
    invalid_df = store_jobs.quarantine_messages(
        _table(spark, args.messages), args.output
    )
    return {"bad_messages": invalid_df.count()}


@_register_command("store", "topic", "progress", "--batch-size", "--pause", "--shards")
def replay(spark: SparkSession, args: Args) -> object:
    """Replay stored readings to a topic with a rate limit."""
    readings_df = _read_store(spark, args)
    topic = open_topic(spark, args.topic)
    return {
        "messages_sent": replay_throttled(readings_df, topic, _build_rate_limit(args))
    }


@_register_command("store", "--shards")
def verify(spark: SparkSession, args: Args) -> object:
    """Count the store's rows per shard and in total."""
    return dict(sorted(verify_counts(_read_store(spark, args), args.shards).collect()))


@_register_command("store", "output", "--shards")
def statistics(spark: SparkSession, args: Args) -> object:
    """Save and print the store's statistics document."""
    statistics_df = store_jobs.save_statistics(
        _read_store(spark, args), args.output, args.shards
    )
    return statistics_df.first().asDict()


@_register_command("store", "target", "--shards")
def copy(spark: SparkSession, args: Args) -> None:
    """Copy a store's rows to the database at a jdbc: URL, or to a new store directory."""
    target = _open_store(spark, args.target, args.shards)
    write = target.append if isinstance(target, ShardDatabase) else target.fill
    write(_read_store(spark, args))


@_register_command("store", "--file-rows", "--shards")
def compact(spark: SparkSession, args: Args) -> object:
    """Compact the small files in a store directory into fewer, sorted files."""
    compaction.compact_store(ShardStore(spark, args.store, args.shards), args.file_rows)
    return verify(spark, args)


@_register_command("store", "target", "--shards")
def dedup(spark: SparkSession, args: Args) -> object:
    """Write a copy of the store deduplicated by id."""
    target = ShardStore(spark, args.target, args.shards)
    return {"rows_removed": store_jobs.dedup_store(_read_store(spark, args), target)}


@_register_command("store", "target", "--new-shards", "--shards")
def reshard(spark: SparkSession, args: Args) -> None:
    """Write a copy of the store with a different number of shards."""
    store_jobs.reshard_store(
        _read_store(spark, args), ShardStore(spark, args.target, args.new_shards)
    )


@_register_command("store", "output", "--partitions", "--shards")
def average_load(spark: SparkSession, args: Args) -> object:
    """Save the average load per plug as CSV."""
    average_load_df = analyses.save_average_load(
        _read_store(spark, args), args.output, args.partitions
    )
    return {"plugs": average_load_df.count()}


@_register_command("store", "output", "--partitions", "--shards")
def total_work(spark: SparkSession, args: Args) -> object:
    """Save the total work per house as CSV."""
    total_work_df = analyses.save_total_work(
        _read_store(spark, args), args.output, args.partitions
    )
    return {"houses": total_work_df.count()}


@_register_command("--rows")
def check_cluster(spark: SparkSession, args: Args) -> None:
    """Run the average load and total work analyses on synthetic readings."""
    analyses.analyse_sample(spark, args.rows).show()


@_register_command("store", "output", "--shards")
def export_series(spark: SparkSession, args: Args) -> None:
    """Export the load and work series as CSV, sorted by plug and time."""
    derived_tables.export_sorted_series(_read_store(spark, args), args.output)


@_register_command("store", "output", "--day", "--shards")
def downsample(spark: SparkSession, args: Args) -> None:
    """Write the hourly table, or overwrite a single day."""
    derived_tables.save_hourly_table(_read_store(spark, args), args.output, args.day)


@_register_command("store", "output", "--size", "--seed", "--shards")
def sample(spark: SparkSession, args: Args) -> None:
    """Save a random sample of each house's load readings."""
    derived_tables.save_load_sample(
        _read_store(spark, args), args.output, args.size, args.seed
    )


@_register_command("readings", "output", "batch")
def update_summary(spark: SparkSession, args: Args) -> object:
    """Merge one batch of readings into the plug summary."""
    summary = derived_tables.PlugSummary(spark, args.output)
    summary.apply(spark.read.schema(READING_SCHEMA).parquet(args.readings), args.batch)
    return {"plugs": summary.read().count()}


@_register_command("topic_view", "topic", "output", "--every", "--batch-limit")
def watch_topic(spark: SparkSession, args: Args) -> None:
    """Maintain a materialized view of a topic."""
    stream = _subscribe(spark, args)
    _MESSAGE_VIEWS[args.topic_view](spark, args.output).start(
        stream, args.every
    ).awaitTermination()


@_register_command("reading_view", "readings", "output", "--every", "--batch-files")
def watch_readings(spark: SparkSession, args: Args) -> None:
    """Maintain a materialized view of readings as files arrive in a directory."""
    stream = ShardStore(spark, args.readings).follow(args.batch_files)
    view = _READING_VIEWS[args.reading_view](spark, args.output)
    view.start(stream, args.every).awaitTermination()


@_register_command("topic", "store", "output", "--every", "--batch-limit", "--shards")
def alert(spark: SparkSession, args: Args) -> None:
    """Record alerts for loads on a topic that exceed their plug's historical threshold."""
    stream = _subscribe(spark, args)
    view = message_views.LoadAlertView(spark, args.output, _read_store(spark, args))
    view.start(stream, args.every).awaitTermination()


@_register_command("kind", "folder", "--output")
def show(spark: SparkSession, args: Args) -> None:
    """Show the current contents of a materialized view, the alerts or the plug summary."""
    _save_or_show(_MATERIALIZED_VIEWS[args.kind](spark, args.folder).read(), args)


@_register_command("model", "store", "cutoff", "output", "--shards")
def train(spark: SparkSession, args: Args) -> None:
    """Train a load model on data before a cutoff and evaluate it on later data."""
    _MODELS[args.model].train_and_test(
        _read_store(spark, args), args.cutoff, args.output
    )


@_register_command("store", "output", "--clusters", "--shards")
def cluster_shapes(spark: SparkSession, args: Args) -> None:
    """Cluster daily load shapes and assign each plug to a cluster."""
    load_shapes.cluster_load_shapes(
        _read_store(spark, args), args.output, args.clusters
    )


@_register_command("runs", "output")
def train_run_time(spark: SparkSession, args: Args) -> None:
    """Train a model to predict run time from partition settings and data size."""
    run_time.train_and_test(_table(spark, args.runs), args.output)


@_register_command("store", "output", "--settings", "--iterations", "--shards")
def sweep_partitions(spark: SparkSession, args: Args) -> None:
    """Benchmark the average load and total work analyses across partition settings."""
    sweep.partition_sweep(
        _read_store(spark, args), args.output, args.settings, args.iterations
    )


@_register_command("runs", "output")
def run_documents(spark: SparkSession, args: Args) -> None:
    """Convert a run log into one JSON document per sweep and experiment."""
    performance.save_run_documents(_table(spark, args.runs), args.output)


@_register_command("results", "output")
def scan_results(spark: SparkSession, args: Args) -> object:
    """Extract run times from result documents and save them as a flat table."""
    run_times_df = document_times(parse_documents(_read_result_files(spark, args)))
    return {"run_times": save_table(run_times_df, args.output).count()}


@_register_command("results", "output")
def summary_report(spark: SparkSession, args: Args) -> None:
    """Summarise the run times in result documents."""
    performance.summary_report(_read_result_files(spark, args), args.output)


@_register_command("results", "output")
def table_report(spark: SparkSession, args: Args) -> None:
    """Write a comparison table and chart data from result documents."""
    performance.table_report(_read_result_files(spark, args), args.output)


@_register_command("name", "tables", "--output")
def query(spark: SparkSession, args: Args) -> None:
    """Run a built-in query against a data directory."""
    if args.name not in all_queries():
        raise ValueError(f"There is no query named {args.name}.")
    _save_or_show(all_queries()[args.name].run(spark, args.tables), args)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        print(
            "\n".join(
                f"{name}: {entry.purpose}" for name, entry in all_queries().items()
            )
        )
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wattline").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"wattline {args.command}")
    try:
        report = _COMMANDS[args.command].run(spark, args)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        raise SystemExit(f"wattline {args.command}: {error}") from error
    if report is not None:
        print(json.dumps(report))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wattline", description="Smart-plug analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in _COMMANDS.items():
        help_text = command.run.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for argument in command.arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def _save_or_show(df: DataFrame, args: Args) -> None:
    if args.output:
        save_table(df, args.output)
    else:
        df.show(truncate=False)


def _open_store(spark: SparkSession, uri: str, num_shards: int) -> Store:
    if uri.startswith("jdbc:"):
        return ShardDatabase(spark, uri, get_jdbc_options(spark), num_shards)
    return ShardStore(spark, uri, num_shards)


def _read_store(spark: SparkSession, args: Args) -> DataFrame:
    return _open_store(spark, args.store, args.shards).read()


def _subscribe(spark: SparkSession, args: Args) -> Feed:
    if args.topic.endswith(".parquet"):
        Location(spark, args.topic).require("The input")
    return open_topic(spark, args.topic).subscribe(args.batch_limit)


def _build_rate_limit(args: Args) -> Pace:
    if args.batch_size is None or args.progress is None:
        raise ValueError("A pace needs both --batch-size and a progress folder.")
    return Pace(args.progress, args.batch_size, args.pause)


def _table(spark: SparkSession, path: str) -> DataFrame:
    Location(spark, path).require("The input")
    return spark.read.parquet(path, recursiveFileLookup=True)


def _read_export_lines(spark: SparkSession, args: Args) -> DataFrame:
    if args.exports.endswith(".parquet"):
        return _table(spark, args.exports)
    return read_lines(spark, args.exports)


def _read_result_files(spark: SparkSession, args: Args) -> DataFrame:
    if args.results.endswith(".parquet"):
        return _table(spark, args.results)
    return read_result_files(spark, args.results)
