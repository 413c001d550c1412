"""Parquet writer and file system operations that the DataFrame API does not provide."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def write_parquet(
    rows: DataFrame, folder: str, partition_by: str | None = None
) -> None:
    """Write ``rows`` as Parquet to a folder that must not already exist.

    Parquet size statistics, which Spark never reads, are disabled to speed up writes.
    """
    writer = rows.write.option("parquet.size.statistics.enabled", "false")
    writer.parquet(folder, partitionBy=partition_by)


class HadoopFileSystem:
    """Wrapper for the Hadoop file system of ``folder``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(folder).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including scheme and authority."""
        return self._system.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return the qualified path as a percent-encoded URI, as required by external tools."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def matches(self, pattern: str) -> bool:
        """Return whether any path matches the glob pattern."""
        return bool(self._system.globStatus(self._path(pattern)))

    def size(self, folder: str) -> int:
        return self._system.getContentSummary(self._path(folder)).getLength()

    def subfolders(self, folder: str) -> list[str]:
        entries = self._system.listStatus(self._path(folder))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raises FileExistsError if it already exists.

        If two writers race, one is guaranteed to fail only on file systems where rename never
        overwrites, such as HDFS.
        """
        temp_path = self._path(f"{path}.{uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            self._system.delete(temp_path, False)
            raise FileExistsError(path)

    def move(self, folder: str, destination: str) -> None:
        self._system.mkdirs(self._path(destination).getParent())
        if self.exists(destination) or not self._system.rename(
            self._path(folder), self._path(destination)
        ):
            raise OSError(f"cannot move {folder} to {destination}")

    def remove(self, folder: str) -> None:
        self._system.delete(self._path(folder), True)

    def remove_at_exit(self, folder: str) -> None:
        self._system.mkdirs(self._path(folder))
        self._system.deleteOnExit(self._path(folder))
