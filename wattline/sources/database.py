"""JDBC-backed sharded store with one database table per shard."""

import logging
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce
from itertools import batched

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.schema import (
    DEFAULT_SHARDS,
    READING_FIELDS,
    READING_SCHEMA,
    SHARD_TABLE_PREFIX,
)
from wattline.session import (
    checkpoint,
    get_checkpoint_folder,
    is_local,
    new_scratch_path,
    get_settings_with_prefix,
)
from wattline.sources.files import Location

log = logging.getLogger(__name__)

_SETTINGS_PREFIX = "spark.wattline.jdbc."
URL_SETTING = f"{_SETTINGS_PREFIX}url"

# Store floats as doubles: the conversion is lossless, and some databases round their float type.
_SQL_TYPES = {"bigint": "BIGINT", "int": "INTEGER", "float": "DOUBLE PRECISION"}
_HISTOGRAM_BUCKETS = 4096
_MAX_WRITE_ATTEMPTS = 3
_STAGING_IDS_TABLE = "sensor_data_offered_ids"


@dataclass(frozen=True)
class ShardDatabase:
    """A sharded JDBC store. ``properties`` are Spark JDBC options, e.g. ``user`` and ``password``.

    Inserts use transactions of about ``rows_per_writer`` rows, with at most
    ``writers_per_table`` concurrent transactions per table.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    shards: int = DEFAULT_SHARDS
    writers_per_table: int = 8
    rows_per_writer: int = 500_000
    rows_per_reader: int = 2_000_000

    def create(self) -> None:
        """Create any missing shard tables, each with ``id`` as its primary key."""
        with self._connection() as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
            columns_ddl = ", ".join(
                f"{quote}{column.name}{quote} {_SQL_TYPES[column.dataType.simpleString()]}"
                + (" NOT NULL PRIMARY KEY" if column.name == "id" else "")
                for column in READING_SCHEMA
            )
            for table in map(_table, range(self.shards)):
                if not _has_table(connection, table):
                    connection.createStatement().executeUpdate(
                        f"CREATE TABLE {table} ({columns_ddl})"
                    )

    def append(self, readings_df: DataFrame) -> None:
        """Insert each row into its ``shard`` table, skipping ids that already exist there."""
        self.create()
        self._write_shards(readings_df, are_new=False)

    def unknown(self, readings_df: DataFrame) -> DataFrame:
        """Return the readings whose id does not exist in any shard table.

        The ids are written to a staging table so the database can look them up by primary key.
        """
        incoming_ids_df = readings_df.select("id").repartition(self.writers_per_table)
        incoming_ids_df.write.jdbc(
            self.url, _STAGING_IDS_TABLE, "overwrite", self._options()
        )
        with self._connection() as connection:
            id_column = _quote_id_column(connection)
        existing_id_dfs = (
            self._scan(
                f"(SELECT {id_column} FROM {_STAGING_IDS_TABLE} JOIN {table} USING ({id_column})) held"
            )
            for table in map(_table, range(self.shards))
        )
        return readings_df.join(
            checkpoint(reduce(DataFrame.union, existing_id_dfs)), "id", "left_anti"
        )

    def insert(self, readings_df: DataFrame) -> None:
        """Insert new readings, as returned by `unknown`, into their ``shard`` tables."""
        self._write_shards(readings_df, are_new=True)

    def read(self) -> DataFrame:
        """Union all shard tables without deduplicating ids. Raise if any table is unreadable."""
        return reduce(DataFrame.unionByName, map(self.read_shard, range(self.shards)))

    def read_shard(self, shard: int) -> DataFrame:
        """Read one table with the reading schema plus ``shard``, in parallel if it is large."""
        shard_df = self._scan(_table(shard), self._id_ranges(_table(shard)))
        typed_columns = (
            F.col(column.name).cast(column.dataType) for column in READING_SCHEMA
        )
        return shard_df.select(*typed_columns, F.lit(shard).alias("shard"))

    def _write_shards(self, readings_df: DataFrame, are_new: bool) -> None:
        with ThreadPoolExecutor(self.shards) as pool:
            shards = range(self.shards)
            futures = [
                pool.submit(self._write_shard, readings_df, shard, are_new)
                for shard in shards
            ]
        for future in futures:
            future.result()

    def _write_shard(self, readings_df: DataFrame, shard: int, are_new: bool) -> None:
        """Write one shard, retrying on failure with only the rows still missing from the table.

        A task lost just after its commit violates the primary key when Spark retries it.
        """
        shard_df = readings_df.filter(F.col("shard") == shard).select(*READING_FIELDS)
        for attempt in range(1, _MAX_WRITE_ATTEMPTS + 1):
            missing_df = (
                shard_df
                if are_new
                else shard_df.join(self.read_shard(shard), "id", "left_anti")
            )
            try:
                self._write_in_waves(missing_df, _table(shard))
                return
            except (Py4JJavaError, PySparkException):
                if attempt == _MAX_WRITE_ATTEMPTS:
                    raise
                log.warning(
                    "Writing %s failed; inserting the remaining rows.", _table(shard)
                )
                are_new = False

    def _write_in_waves(self, df: DataFrame, table: str) -> None:
        """Stage rows sorted by id, one file per transaction, and insert with bounded concurrency."""
        df = df.withColumn("value", F.col("value").cast("double"))
        staging_dir = Location(self.spark, get_checkpoint_folder(self.spark)).new_child(
            "inserts-"
        )
        writer = df.orderBy("id").write.option(
            "maxRecordsPerFile", self.rows_per_writer
        )
        writer.parquet(staging_dir.path)
        for file_names in batched(staging_dir.children(), self.writers_per_table):
            paths = (f"{staging_dir.path}/{name}" for name in file_names)
            batch_df = self.spark.read.schema(df.schema).parquet(*paths)
            partitioned_df = batch_df.repartitionByRange(
                len(file_names), "id"
            ).sortWithinPartitions("id")
            partitioned_df.write.jdbc(self.url, table, "append", self._options())
        staging_dir.discard()

    def _id_ranges(self, table: str) -> list[str] | None:
        """Build predicates that split a table into partitions of about ``rows_per_reader`` rows.

        Ids are skewed, so boundaries come from a database-side histogram rather than a fixed stride.
        """
        with self._connection() as connection:
            id_column = _quote_id_column(connection)
            result_set = connection.createStatement().executeQuery(
                f"SELECT COUNT(*), MIN({id_column}), MAX({id_column}) FROM {table}"
            )
            result_set.next()
            row_count, min_id, max_id = (
                result_set.getLong(column) for column in (1, 2, 3)
            )
        if row_count <= self.rows_per_reader:
            return None
        bucket_width = (max_id - min_id) // _HISTOGRAM_BUCKETS + 1
        buckets_sql = (
            f"SELECT {id_column} - MOD({id_column}, {bucket_width}) AS bar FROM {table}"
        )
        histogram_df = self._scan(
            f"(SELECT bar, COUNT(*) AS n FROM ({buckets_sql}) b GROUP BY bar) h"
        )
        lower_bounds, partition_rows = [min_id], 0
        for bucket, bucket_rows in sorted(histogram_df.collect()):
            if partition_rows >= self.rows_per_reader:
                lower_bounds, partition_rows = [*lower_bounds, bucket], 0
            partition_rows += bucket_rows
        upper_bounds = [*(start - 1 for start in lower_bounds[1:]), max_id]
        return [
            f"{id_column} BETWEEN {start} AND {end}"
            for start, end in zip(lower_bounds, upper_bounds)
        ]

    def _scan(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        reader = self.spark.read
        return reader.jdbc(
            self.url, table, predicates=predicates, properties=self._options()
        )

    def _options(self) -> dict[str, str]:
        return {"fetchsize": "10000", "batchsize": "10000", **self.properties}

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        """Open a raw JDBC connection, since Spark's writer cannot declare a primary key."""
        jvm = self.spark._jvm
        if "driver" in self.properties:
            registry = (
                jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry
            )
            registry.register(self.properties["driver"])
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()


def get_jdbc_options(spark: SparkSession) -> dict[str, str]:
    """The JDBC options that the session sets as ``spark.wattline.jdbc.<option>``, but the URL."""
    settings = get_settings_with_prefix(spark, _SETTINGS_PREFIX)
    return {name: value for name, value in settings.items() if name != "url"}


def get_configured_database(spark: SparkSession) -> ShardDatabase:
    """The database at ``spark.wattline.jdbc.url``, else an `embedded_database` in local mode."""
    url = spark.conf.get(URL_SETTING, None)
    if url:
        return ShardDatabase(spark, url, get_jdbc_options(spark))
    if not is_local(spark):
        raise RuntimeError(
            f"Set {URL_SETTING} to a database that all executors can reach."
        )
    return create_embedded_database(spark)


def create_embedded_database(spark: SparkSession) -> ShardDatabase:
    """Create an in-process Derby database. It opens no port, so only local tasks can connect."""
    database_dir = Location(spark, new_scratch_path(spark, "database"))
    if not database_dir.uri.startswith("file:"):
        raise RuntimeError(
            "An embedded database needs spark.checkpoint.dir on a mounted disk."
        )
    database_dir.make_folder()
    path = database_dir.uri.removeprefix("file:")
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", f"{path}/derby.log"
    )
    # Derby locks the whole table during a large insert, so a second writer would only block.
    return ShardDatabase(
        spark, f"jdbc:derby:{path}/store;create=true", writers_per_table=1
    )


def _table(shard: int) -> str:
    return f"{SHARD_TABLE_PREFIX}{shard}"


def _quote_id_column(connection: JavaObject) -> str:
    quote = connection.getMetaData().getIdentifierQuoteString()
    return f"{quote}id{quote}"


def _has_table(connection: JavaObject, table: str) -> bool:
    metadata = connection.getMetaData()
    name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
    return metadata.getTables(
        connection.getCatalog(), connection.getSchema(), name, None
    ).next()
