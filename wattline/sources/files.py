"""File system utilities for any storage that Spark supports (HDFS, S3, local disk)."""

import re
import uuid

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

# Captures the basename of each URI in "{scheme:/folder/one,scheme:/folder/two}".
_NAME_IN_LISTING = re.compile(r"/([^/]+)(?:,[\w+.-]+:(?=/)|\}\Z)")


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)
        self._path = self._java_class("org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def require(self, description: str) -> "Location":
        """Return this location, raising ``FileNotFoundError`` if it does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"{description} does not exist: {self.path}")
        return self

    def children(self) -> list[str]:
        """Return the sorted names in this directory, excluding those Spark treats as hidden."""
        names = (
            self._names(self._system.listStatus(self._path)) if self.is_folder() else []
        )
        return [name for name in names if not name.startswith(("_", "."))]

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted basenames of glob matches under this directory, hidden ones included."""
        statuses = (
            self._system.globStatus((self / pattern)._path)
            if self.is_folder()
            else None
        )
        return [] if statuses is None else self._names(statuses)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._system.getFileStatus(self._path).getLen()

    def size_and_time(self) -> str:
        """Return the size and modification time as a string, for detecting file replacement."""
        status = self._system.getFileStatus(self._path)
        return f"{status.getLen()} bytes at {status.getModificationTime()}"

    def copy_to(self, target: "Location") -> None:
        self._java_class("org.apache.hadoop.fs.FileUtil").copy(
            self._system,
            self._path,
            target._system,
            target._path,
            False,
            self._system.getConf(),
        )

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory to ``target``, which must not exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"Cannot move {self.path} to {target.path}")

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def new_child(self, prefix: str) -> "OwnedLocation":
        """Return a uniquely named location in this directory."""
        return OwnedLocation(
            self.spark, f"{self.path.rstrip('/')}/{prefix}{uuid.uuid4().hex}"
        )

    def _names(self, statuses: JavaObject) -> list[str]:
        """Return sorted basenames, fetched as one string to avoid a JVM round trip per entry."""
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java_class("org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return sorted(_NAME_IN_LISTING.findall(listing))

    def _java_class(self, name: str) -> JavaClass:
        return getattr(self.spark._jvm, name)


class OwnedLocation(Location):
    """A randomly named location written by this process. Only these locations can be deleted."""

    def discard(self) -> None:
        self._system.delete(self._path, True)
