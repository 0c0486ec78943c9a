"""List files and create marker files on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. Deletion is deliberately unsupported."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._hadoop_path(path)
        self._system = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._system.makeQualified(location).toString()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        statuses = (
            self._system.globStatus(self._hadoop_path(f"{self.path}/{pattern}")) or []
        )
        return sorted(
            status.getPath().toString()[len(self.path) + 1 :] for status in statuses
        )

    def touch(self, name: str) -> None:
        """Create an empty file and its parent directories; fail if the file exists."""
        self._system.create(self._hadoop_path(f"{self.path}/{name}"), False).close()
