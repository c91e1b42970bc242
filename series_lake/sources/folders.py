"""Directory helpers backed by the same Hadoop FileSystem that Spark uses for reads and writes."""

from pyspark.sql import SparkSession

_OPEN_COST_BYTES = 128 << 10


class Folder:
    """A path on any file system that the session is configured for."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path.rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, which resolves identically on every node."""
        return self._files.makeQualified(self._location).toUri().toString().rstrip("/")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._files.isFile(self._location)

    def is_complete(self) -> bool:
        """Return whether the completion marker written by :meth:`mark_complete` exists."""
        return (self / "_COMPLETE").exists()

    def mark_complete(self) -> None:
        """Create the ``_COMPLETE`` marker to record a finished write. Table readers ignore it."""
        self._files.create((self / "_COMPLETE")._location).close()

    def read_cost(self) -> int:
        """Estimate the read cost as the total bytes under this path plus a per-file open cost."""
        if not self.exists():
            return 0
        summary = self._files.getContentSummary(self._location)
        return summary.getLength() + summary.getFileCount() * _OPEN_COST_BYTES

    def partition_values(self, column: str) -> list[str]:
        """Return the values of the ``<column>=<value>`` partition directories, sorted lexicographically."""
        statuses = self._files.listStatus(self._location) if self.exists() else []
        name_parts = (status.getPath().getName().partition("=") for status in statuses)
        return sorted(value for name, _, value in name_parts if name == column)
