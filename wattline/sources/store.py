"""Sharded Parquet store for readings.

The layout is ``<store>/shard=<n>/batch=<label>/``. Each write adds a new batch partition. The ids
of all batches are indexed as bitmaps under ``_known_ids``, in place of a primary key constraint.
"""

import uuid
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wattline.schema import DEFAULT_SHARDS, PLUG_KEY, READING_SCHEMA, STORE_SCHEMA
from wattline.session import temporary_settings
from wattline.sources.feeds import DEFAULT_BATCH_FILES, Feed, create_file_feed
from wattline.sources.files import Location
from wattline.sources.known_ids import KnownIds

INITIAL_BATCH = "initial"

# Files are sorted so that a filter on the property, and then on the plug, skips row groups.
READ_ORDER = ("property", *PLUG_KEY, "timestamp", "id")

_STORE_SCHEMA_WITH_BATCH = StructType(
    [*STORE_SCHEMA.fields, StructField("batch", StringType())]
)
_FAIL_ON_BAD_FILES = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}

# Count pushdown to the footers requires the V2 Parquet reader and grouping by partition columns.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class ShardStore:
    """A Parquet table of readings with one partition directory per shard."""

    def __init__(
        self, spark: SparkSession, path: str, shards: int = DEFAULT_SHARDS
    ) -> None:
        if shards < 1:
            raise ValueError(f"A store needs at least one shard, not {shards}.")
        self.spark = spark
        self.shards = shards
        self.location = Location(spark, path)
        self.pending_swap = self.location / "_compacting"
        self.edition = self.location / "_edition"
        self._ids = KnownIds(spark, (self.location / "_known_ids").path)
        self._ids_are_complete = False

    def create(self) -> None:
        """Create any missing shard directories, leaving existing data intact."""
        self._check_settled()
        self._ids_are_complete = False
        if set(self.location.children()) - set(self._shard_folders()):
            raise FileExistsError(
                f"{self.location.path} is no store of {self.shards} shards."
            )
        for name in self._shard_folders():
            (self.location / name).make_folder()

    def read(self) -> DataFrame:
        """Return all readings with their ``shard``, in one scan with the declared schema.

        Also supports a plain Parquet table with a ``shard`` column. A missing shard raises
        immediately and a corrupt file raises at scan time, so results are never computed from
        partial data.
        """
        return self.read_with_batch().select(*STORE_SCHEMA.fieldNames())

    def read_with_batch(self) -> DataFrame:
        """Like `read`, plus the label of the ``batch`` that wrote each row."""
        self._check_complete()
        reader = self.spark.read.options(**_FAIL_ON_BAD_FILES).schema(
            _STORE_SCHEMA_WITH_BATCH
        )
        return reader.parquet(self.location.path)

    def files(self) -> DataFrame:
        """List the ``shard`` and ``file_name`` of every shard file without opening any."""
        self._check_complete()
        listing = self.spark.read.format("binaryFile").load(self.location.path)
        shard = F.regexp_extract("path", r".*/shard=(\d+)/", 1).cast("int")
        return listing.select(shard.alias("shard"), "_metadata.file_name")

    def row_counts(self) -> dict[int, int]:
        """Return the row count of each non-empty shard, using the Parquet footers.

        As with `batches`, one entry per partition directory is collected to the driver.
        """
        with temporary_settings(self.spark, _AGGREGATE_PUSHDOWN_SETTINGS):
            partition_counts = (
                self.read_with_batch().groupBy("shard", "batch").count().collect()
            )
        shard_counts = Counter()
        for shard, _, row_count in partition_counts:
            shard_counts[shard] += row_count
        return dict(shard_counts)

    def follow(self, batch_files: int = DEFAULT_BATCH_FILES) -> Feed:
        """Stream existing and new readings, at most ``batch_files`` files per micro-batch.

        Compaction would redeliver every reading, so a job started before a compaction stops.
        """

        def get_store_version() -> str:
            self._check_settled()
            return self.edition.read_text() if self.edition.exists() else ""

        return create_file_feed(
            self.spark,
            self.location.path,
            READING_SCHEMA,
            batch_files,
            get_store_version,
        )

    def unknown(self, readings: DataFrame) -> DataFrame:
        """Return the rows of ``readings`` whose id is not yet in any shard.

        The first call indexes batches left unindexed by `fill`, a compaction or an interrupted
        insert. Apart from that, stored readings are not scanned.
        """
        if not self._ids_are_complete:
            for batch_label in self.batches():
                self._index(batch_label)
            self._ids_are_complete = True
        return self._ids.unknown(readings)

    def insert(self, readings: DataFrame) -> None:
        """Append ``readings`` as a new batch, partitioned by their ``shard`` column."""
        batch_label = uuid.uuid4().hex
        index_was_complete = self._ids_are_complete
        self._ids_are_complete = False
        self._write(
            readings.select(*STORE_SCHEMA.fieldNames()).hint("rebalance", "shard"),
            batch_label,
        )
        self._index(batch_label)
        self._ids_are_complete = index_was_complete

    def fill(self, readings: DataFrame) -> DataFrame:
        """Write ``readings``, including extra columns, as the initial batch and read them back.

        A non-empty store is never overwritten.
        """
        if any((self.location / name).children() for name in self.location.children()):
            raise FileExistsError(f"The store {self.location.path} is not empty.")
        self._write(readings, INITIAL_BATCH)
        written = self.spark.read.schema(readings.schema).parquet(self.location.path)
        return written.select(*readings.columns)

    def write_compacted(self, readings: DataFrame, max_rows_per_file: int) -> None:
        """Write another store's rows as its compacted replacement, without repartitioning."""
        self._write(
            readings,
            f"compacted-{uuid.uuid4().hex}",
            maxRecordsPerFile=max_rows_per_file,
        )

    def batches(self) -> list[str]:
        """Return the sorted labels of all batches."""
        shard_dirs = self.location.children()
        batch_dirs = set(self.location.matching("shard=*/[!_.]*"))
        if set(shard_dirs) - set(self._shard_folders()) or not all(
            "=" in name for name in batch_dirs
        ):
            raise FileExistsError(
                f"{self.location.path} is a plain table; copy it to a new store."
            )
        return sorted(name.removeprefix("batch=") for name in batch_dirs)

    def _write(self, readings: DataFrame, batch_label: str, **options: int) -> None:
        self.create()
        (
            readings.withColumn("batch", F.lit(batch_label))
            .sortWithinPartitions("shard", "batch", *READ_ORDER)
            .write.options(partitionOverwriteMode="dynamic", **options)
            .parquet(
                self.location.path, mode="overwrite", partitionBy=["shard", "batch"]
            )
        )

    def _index(self, batch_label: str) -> None:
        batch_glob = f"shard=*/batch={batch_label}"
        if not self._ids.has_batch(batch_label) and self.location.matching(batch_glob):
            reader = self.spark.read.options(**_FAIL_ON_BAD_FILES).schema("id bigint")
            self._ids.add(
                reader.parquet((self.location / batch_glob).path), batch_label
            )

    def _shard_folders(self) -> list[str]:
        return [f"shard={shard}" for shard in range(self.shards)]

    def _check_settled(self) -> None:
        if self.pending_swap.exists():
            raise FileExistsError(
                f"Compact {self.location.path} again; that job was cut short."
            )

    def _check_complete(self) -> None:
        self._check_settled()
        if not self.location.require("The store").is_folder():
            return
        children = self.location.children()
        shard_dirs = {name for name in children if name.startswith("shard=")}
        is_plain_table = bool(children) and not shard_dirs
        if not is_plain_table and shard_dirs != set(self._shard_folders()):
            raise FileNotFoundError(
                f"The store {self.location.path} should have shards 0 to {self.shards - 1}, "
                f"but has {sorted(shard_dirs) or 'none'}."
            )
