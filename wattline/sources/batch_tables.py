"""Parquet tables with idempotent batch writes.

A stream replays its last batch after a failure. Both table types identify batches by label and
skip replays, giving exactly-once results. Each table must have a single writer.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattline.sources.files import Location, OwnedLocation
from wattline.sources.journal import CommitLog

COMPACTION_THRESHOLD = 8

Transform = Callable[[DataFrame], DataFrame]


def content_fingerprint(columns: Sequence[str]) -> Column:
    """Return an aggregate that hashes a set of distinct rows to a deterministic ``label``."""
    digest = F.hex(F.bit_xor(F.xxhash64(*columns)))
    return F.concat_ws("-", F.lit("rows"), F.count("*"), digest).alias("label")


class AppendTable:
    """An append-only table with one partition directory per batch."""

    def __init__(self, spark: SparkSession, path: str, columns: str) -> None:
        self.spark = spark
        self.columns = columns
        self.location = Location(spark, path)

    def append(self, df: DataFrame, label: str) -> None:
        """Atomically append the batch ``label``. Do nothing if it already exists."""
        batch_dir = self.location / f"batch={label}"
        if not batch_dir.exists():
            staging_dir = self.location.new_child("_draft-")
            df.select(*StructType.fromDDL(self.columns).fieldNames()).write.parquet(
                staging_dir.path
            )
            staging_dir.move_to(batch_dir)

    def read(self) -> DataFrame:
        if not self.location.exists():
            return _empty_dataframe(self.spark, self.columns)
        return (
            self.spark.read.schema(self.columns)
            .parquet(self.location.path)
            .drop("batch")
        )


class LayeredTable:
    """A merge-on-read table. Readers always see a snapshot as of a committed batch.

    ``combine`` merges partial results by key and must also accept its own output. Each batch
    writes only its changed keys as a new layer, and reads merge the layers. Compaction is tiered:
    every eighth batch compacts the last eight layers into one, every 64th compacts the last eight
    of those, and so on. Write amplification and layer count therefore grow logarithmically with
    the number of batches.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: str, combine: Transform
    ) -> None:
        self.spark = spark
        self.columns = columns
        self._combine = combine
        self._data = Location(spark, path) / "data"
        self._commits = CommitLog(Location(spark, path) / "commits")
        self._written: dict[str, OwnedLocation] = {}

    def read(self) -> DataFrame:
        """Return the merged rows as of the latest committed batch."""
        return self._combined(self.layers())

    def layers(self) -> DataFrame:
        """Return the current layers unmerged, so callers can filter by key first."""
        return self._read(self.note().get("layers", []))

    def add(self, updates_df: DataFrame, label: str, **metadata: object) -> None:
        """Commit a batch of partial results along with a small amount of ``metadata``."""
        if self.has_batch(label):
            return
        previous_layers = self.note().get("layers", [])
        num_retained = len(previous_layers)
        batch_number = self.batch_count() + 1
        while batch_number % COMPACTION_THRESHOLD == 0:
            num_retained = num_retained - (COMPACTION_THRESHOLD - 1)
            batch_number = batch_number // COMPACTION_THRESHOLD
        layer = self._data.new_child("layer-")
        unmerged_df = self._read(previous_layers[num_retained:]).unionByName(
            updates_df, allowMissingColumns=True
        )
        self._combined(unmerged_df).write.parquet(layer.path)
        self._commits.commit(
            label, {**metadata, "layers": [*previous_layers[:num_retained], layer.name]}
        )

        # Delete only obsolete layers this instance wrote, one batch late so active reads can finish.
        for name in self._written.keys() - set(previous_layers):
            self._written.pop(name).discard()
        self._written[layer.name] = layer

    def has_batch(self, label: str) -> bool:
        """Return whether the batch ``label`` has already been committed."""
        return self._commits.find(label) is not None

    def batch_count(self) -> int:
        return self._commits.size()

    def note(self) -> dict:
        """Return the metadata of the latest commit."""
        return self._commits.last()

    def _combined(self, df: DataFrame) -> DataFrame:
        return self._combine(df).select(*StructType.fromDDL(self.columns).fieldNames())

    def _read(self, layers: Sequence[str]) -> DataFrame:
        if not layers:
            return _empty_dataframe(self.spark, self.columns)
        paths = (f"{self._data.path}/{layer}" for layer in layers)
        return self.spark.read.schema(self.columns).parquet(*paths)


def _empty_dataframe(spark: SparkSession, columns: str) -> DataFrame:
    return spark.createDataFrame([], columns).limit(0)
