"""Text file I/O: CSV exports as numbered lines, and result documents as whole files."""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.plans.lookups import Lookup
from wattline.schema import READING_FIELDS, RESULT_FILE_SUFFIX
from wattline.session import checkpoint, new_scratch_path
from wattline.sources.files import Location
from wattline.sources.reports import create_overwrite_writer

_ROW_DIGITS = 15

# Spark's readers skip files with these prefixes, even when given the path explicitly.
_HIDDEN_PREFIX_PATTERN = "[_.]"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory tree as ``file_name``, 1-based ``line_no`` and ``line_text``.

    Large files are read in parallel splits. A line's number is its position in its split plus the
    line counts of the file's earlier splits, which avoids sorting the lines. A CSV file that Spark
    would treat as hidden raises an error, to prevent silent data loss.
    """
    root = Location(spark, path).require("The input")
    if hidden_files := _find_hidden_exports(root):
        raise ValueError(
            f"Rename {hidden_files[0]}: files that start with _ or . cannot be read."
        )
    split_key = ["file_path", "file_block_start"]
    lines = checkpoint(
        spark.read.text(root.path, recursiveFileLookup=True).select(
            *(f"_metadata.{name}" for name in split_key),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line_text"),
        )
    )
    cumulative_window = Window.partitionBy("file_path").orderBy("file_block_start")
    split_offsets = (
        lines.groupBy(*split_key)
        .agg(F.count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(
            *split_key,
            _relative_path(root, F.col("file_path")).alias("file_name"),
            (F.sum("lines").over(cumulative_window) - F.col("last_serial")).alias(
                "shift"
            ),
        )
    )
    return (
        Lookup(split_offsets, split_key)
        .attach(lines, F.shiftright("serial", 20))
        .select(
            "file_name",
            (F.col("serial") + F.col("shift")).alias("line_no"),
            "line_text",
        )
    )


def write_csv_parts(
    rows: DataFrame, headers: DataFrame, output_path: str, num_parts: int
) -> None:
    """Write the output of `wattline.operators.exports.split_exports` as CSV files with headers.

    Files go to ``part=<n>/first_row=<n>/``, so path order matches row order. Each file contains
    unmodified rows from one export, preceded by that export's line in ``headers``. An empty part
    gets a header-only file.
    """
    # The upstream sort leaves consecutive rows in each partition, so no repartition is needed.
    with_partition_id = rows.withColumn("stretch", F.spark_partition_id())
    file_key = ["part_no", "file_name", "stretch"]
    first_rows = with_partition_id.groupBy(*file_key).agg(
        F.min("row_no").alias("first_row")
    )
    file_lookup = Lookup(first_rows.join(headers, "file_name", "left"), file_key)
    header_and_line = F.array(F.coalesce("header", F.lit("")), "line_text")
    line_texts = F.when(
        F.col("row_no") == F.col("first_row"), header_and_line
    ).otherwise(F.array("line_text"))
    part_digits = len(str(num_parts))
    lines = (
        file_lookup.attach(with_partition_id, F.col("stretch"))
        .select(
            F.lpad("part_no", part_digits, "0").alias("part"),
            F.lpad("first_row", _ROW_DIGITS, "0").alias("first_row"),
            "row_no",
            F.posexplode(line_texts).alias("place", "text"),
        )
        .sortWithinPartitions("part", "first_row", "row_no", "place")
        .select("part", "first_row", "text")
    )
    writer = create_overwrite_writer(lines, output_path).partitionBy(
        "part", "first_row"
    )
    writer.options(partitionOverwriteMode="static", maxRecordsPerFile=0).text(
        output_path
    )

    for part_no in range(1, num_parts + 1):
        part_dir = (
            Location(rows.sparkSession, output_path) / f"part={part_no:0{part_digits}d}"
        )
        if not part_dir.exists():
            header_only_file = (
                part_dir / f"first_row={1:0{_ROW_DIGITS}d}" / "part-empty.txt"
            )
            header_only_file.write_text(",".join(READING_FIELDS) + "\n")


def read_result_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``file_name`` and full ``file_text`` of each result document in ``folder``.

    Unreadable files are skipped. Documents stored in JSON Lines files are named
    ``<sweep>/<experiment>_results.json``. The few files that Spark would treat as hidden are read
    from copies in the checkpoint directory.
    """
    root = Location(spark, folder).require("The input")

    def read_text(
        pattern: str, whole_text: bool, location: Location = root
    ) -> DataFrame:
        reader = spark.read.option("ignoreCorruptFiles", True)
        return reader.text(location.path, wholetext=whole_text, pathGlobFilter=pattern)

    series = F.from_json("value", "sweep_id string, experiment string")
    series_name = F.concat_ws("/", series["sweep_id"], series["experiment"])
    whole_file_docs = read_text(f"*{RESULT_FILE_SUFFIX}", True).select(
        _relative_path(root, F.col("_metadata.file_path")), "value"
    )
    jsonl_docs = read_text("part-*-c[0-9][0-9][0-9].json", False).select(
        F.concat(series_name, F.lit(RESULT_FILE_SUFFIX)), "value"
    )
    hidden_files = [
        name
        for name in root.matching(f"{_HIDDEN_PREFIX_PATTERN}*")
        if name.endswith(RESULT_FILE_SUFFIX)
    ]
    if hidden_files:
        staging_dir = Location(spark, new_scratch_path(spark, "hidden-files"))
        for name in hidden_files:
            (root / name).copy_to(staging_dir / f"x{name}")
        original_name = F.substr(
            _relative_path(staging_dir, F.col("_metadata.file_path")), F.lit(2)
        )
        whole_file_docs = whole_file_docs.union(
            read_text("*", True, staging_dir).select(original_name, "value")
        )
    return whole_file_docs.union(jsonl_docs).toDF("file_name", "file_text")


def _find_hidden_exports(root: Location) -> list[str]:
    if not root.is_folder():
        return [root.name] if re.match(_HIDDEN_PREFIX_PATTERN, root.name) else []
    hidden_files, glob_prefix = [], ""
    while root.matching(f"{glob_prefix}*"):
        hidden_files += root.matching(f"{glob_prefix}{_HIDDEN_PREFIX_PATTERN}*.csv")
        glob_prefix += "*/"
    return hidden_files


def _relative_path(root: Location, uri: Column) -> Column:
    """Return the percent-decoded path of a file URI relative to ``root``."""
    depth = sum(1 for segment in root.uri.split("/") if segment) - (
        0 if root.is_folder() else 1
    )
    relative = F.regexp_replace(uri, rf"\A(?:[^/]+/+){{{depth}}}", "")
    return F.url_decode(F.replace(relative, F.lit("+"), F.lit("%2B")))
