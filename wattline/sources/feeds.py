"""Streaming inputs that incrementally read source files in place, in batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattline.plans.ordering import number_rows
from wattline.sources.files import Location
from wattline.sources.journal import CommitLog

DEFAULT_BATCH_FILES = 1_000
DEFAULT_BATCH_ROWS = 5_000_000

# By default a file stream ignores files that are a week older than the newest it has seen.
_STREAM_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}


class Feed:
    """A streaming source that maps Spark micro-batches to job batches.

    ``edition`` returns a version string that changes when the source is overwritten, not on append.
    """

    def __init__(self, stream: DataFrame, edition: Callable[[], str] = str) -> None:
        self.stream = stream
        self._edition = edition

    def check(self, checkpoint_dir: Location) -> None:
        """Stop if the source was rewritten since the job's first start, lest rows be miscounted."""
        version_log = CommitLog(checkpoint_dir / "edition")
        if not version_log.size():
            version_log.commit("first-start", {"edition": self._edition()})
        elif version_log.last()["edition"] != self._edition():
            raise ValueError(
                f"The input of {checkpoint_dir.path} was rewritten. Start in a new folder."
            )

    def batches(
        self, micro_batch_df: DataFrame, label: str, checkpoint_dir: Location
    ) -> Iterator[tuple[DataFrame, str]]:
        """Yield a micro-batch as labelled batches. Process each before requesting the next."""
        yield micro_batch_df, label


class OrderedFeed(Feed):
    """A Parquet feed in batches of ``batch_rows``, ordered by the unique bigint ``position_col``.

    Spark's rate limit counts files and orders them by modification time, which may differ from
    row order. The stream therefore reads only the positions from all new files. These are split
    into ranges, and each range is read from the files that contain it.

    Set ``relay`` for pass-through jobs, where a shuffle is not worth the cost. Batches then keep
    their scan partitioning, and positions are relative to the start of the range.
    """

    def __init__(
        self,
        files: Location,
        schema: StructType,
        position_col: str,
        batch_rows: int,
        relay: bool = False,
    ) -> None:
        if batch_rows < 1:
            raise ValueError(f"The batch size must be at least 1, not {batch_rows}.")
        stream = _read_file_stream(files, schema).select(
            position_col, "_metadata.file_path"
        )
        super().__init__(stream, lambda: _get_source_version(files))
        self._spark, self._schema = files.spark, schema
        self._position = F.col(position_col)
        self._batch_rows = batch_rows
        self._position_name = position_col
        self._relay = relay

    def batches(
        self, micro_batch_df: DataFrame, label: str, checkpoint_dir: Location
    ) -> Iterator[tuple[DataFrame, str]]:
        """Yield one batch per range, logging it first so a restart can replay it and resume."""
        file_stats = self._extents(micro_batch_df)
        if not file_stats:
            yield self._spark.createDataFrame([], self._schema).limit(0), label
            return

        def read_range(start: int, end: int) -> DataFrame:
            df = self._read(
                file for file in file_stats if file.low <= end and start <= file.high
            )
            df = df.filter(self._position.between(start, end))
            if self._relay:
                return df.withColumn(self._position_name, self._position - start)
            return self._spread(df)

        _, lower_bounds, upper_bounds, _ = zip(*file_stats)
        start, max_position, range_log = (
            min(lower_bounds),
            max(upper_bounds),
            CommitLog(checkpoint_dir / "ranges"),
        )
        if (last_commit := range_log.last()).get("micro_batch") == label:
            yield read_range(*last_commit["range"]), last_commit["label"]
            start = last_commit["range"][1] + 1
            file_stats = self._extents(micro_batch_df.filter(self._position >= start))
        if start > max_position:
            return
        pending_rows = sum(file.rows for file in file_stats)
        boundaries = (
            self._cuts(file_stats, start) if pending_rows > self._batch_rows else []
        )
        for end in sorted({*boundaries, max_position}):
            range_log.commit(
                f"{label}-{start}", {"micro_batch": label, "range": [start, end]}
            )
            yield read_range(start, end), f"{label}-{start}"
            start = end + 1

    def _extents(self, micro_batch_df: DataFrame) -> list[Row]:
        """Collect the min (``low``) and max (``high``) position and count (``rows``) per file."""
        aggregates = (
            F.min(self._position),
            F.max(self._position),
            F.count(self._position),
        )
        file_stats_df = micro_batch_df.groupBy("file_path").agg(*aggregates)
        return file_stats_df.toDF("file_path", "low", "high", "rows").collect()

    def _read(self, files: Iterable[Row]) -> DataFrame:
        paths = (unquote(file.file_path) for file in files)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _cuts(self, files: list[Row], start: int) -> list[int]:
        """Return the end position of each full batch, given file statistics from ``start`` onward.

        Only file groups containing a batch boundary are sorted. Row counts suffice for the rest.
        """
        files_to_sort = []
        start_by_skip_count = {}
        total_rows = 0
        skipped_rows = 0
        for group in _group_overlapping_files(files):
            group_rows = sum(file.rows for file in group)
            if total_rows % self._batch_rows + group_rows >= self._batch_rows:
                files_to_sort += group
                start_by_skip_count.setdefault(skipped_rows, group[0].low)
            else:
                skipped_rows += group_rows
            total_rows += group_rows
        pending_df = self._read(files_to_sort).filter(self._position >= start)
        numbered_df = number_rows(
            pending_df.select(self._position.alias("cut")), ["cut"]
        ).rows
        skip_offsets = reversed(start_by_skip_count.items())
        row_offset = F.coalesce(
            *(F.when(F.col("cut") >= group_start, n) for n, group_start in skip_offsets)
        )
        is_batch_end = (F.col("position") + row_offset + 1) % self._batch_rows == 0
        return [row.cut for row in numbered_df.filter(is_batch_end).collect()]

    def _spread(self, batch_df: DataFrame) -> DataFrame:
        """Repartition a batch that has too few input files to use every core."""
        parallelism = self._spark.sparkContext.defaultParallelism
        has_enough_files = len(batch_df.inputFiles()) >= parallelism
        return (
            batch_df
            if has_enough_files
            else batch_df.repartition(parallelism, self._position)
        )


def create_file_feed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    batch_files: int = DEFAULT_BATCH_FILES,
    edition: Callable[[], str] = str,
) -> Feed:
    """Create an unordered feed from a Parquet file or all existing and new files in a directory."""
    source = Location(spark, path)
    stream = _read_file_stream(source, schema, maxFilesPerTrigger=batch_files)
    return Feed(stream, lambda: _get_source_version(source) + edition())


def _group_overlapping_files(files: list[Row]) -> list[list[Row]]:
    """Sort files by position and group those whose position ranges overlap."""
    groups, group_end = [], None
    for file in sorted(files, key=lambda file: file.low):
        if groups and file.low <= group_end:
            groups[-1].append(file)
            group_end = max(group_end, file.high)
        else:
            groups.append([file])
            group_end = file.high
    return groups


def _read_file_stream(files: Location, schema: StructType, **options: int) -> DataFrame:
    if not files.exists():
        files.make_folder()
    reader = files.spark.readStream.schema(schema).options(**_STREAM_OPTIONS, **options)
    return reader.parquet(files.path)


def _get_source_version(files: Location) -> str:
    """Return a version that detects file replacement. It is empty for directories, which grow."""
    return "" if files.is_folder() else files.size_and_time()
