"""Versioned outputs: each write creates a new version alongside the previous ones.

    <output>/00000001-full/_COMPLETE
    <output>/00000002-full/             an interrupted run; readers skip it
    <output>/00000003-full/_COMPLETE    the current version

The completion marker is written last, so readers see the previous version until the new one is
complete. Nothing is overwritten or deleted. Only one job at a time may write to an output.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from placekin.files import Folder
from placekin.operators.staging import new_staging_path

STARTED_MARKER = "_STARTED"
COMPLETE_MARKER = "_COMPLETE"
FULL_TAG = "full"
DIGITS = 8
VERSION_PATTERN = "[0-9]" * DIGITS + "-*"

# BEST_SPEED writes a third faster than the default level, at the cost of 20% larger files.
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
# By default, Spark's JSON reader rejects strings longer than 20 million characters.
STRICT_READ_OPTIONS = {"mode": "FAILFAST", "maxStringLen": 2**31 - 1}


class Version(NamedTuple):
    """A complete version. Its tag distinguishes a full snapshot from a delta."""

    path: str
    tag: str


class Output:
    """A folder of versions or of nested outputs, such as `output / "pages"`."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        """If `path` is omitted, use a new staging path in the cluster's shared folder."""
        self.spark = spark
        self.path = (path or new_staging_path(spark, "output")).rstrip("/")

    def __truediv__(self, name: str) -> "Output":
        return Output(self.spark, f"{self.path}/{name}")

    def versions(self) -> list[Version]:
        """Return the complete versions, oldest first."""
        folder = Folder(self.spark, self.path)
        names = (
            marker.split("/")[0]
            for marker in folder.find(f"{VERSION_PATTERN}/{COMPLETE_MARKER}")
        )
        return [Version(f"{folder.path}/{name}", name[DIGITS + 1 :]) for name in names]

    def current(self) -> str:
        """Return the path of the latest complete version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"{self.path} has no complete version")
        return versions[-1].path

    def publish(self, write_fn: Callable[[str], object], tag: str = FULL_TAG) -> str:
        """Call `write_fn` with the next version's path, commit that version and return the path."""
        folder = Folder(self.spark, self.path)
        max_version = max(
            (int(name[:DIGITS]) for name in folder.find(VERSION_PATTERN)), default=0
        )
        name = f"{max_version + 1:0{DIGITS}d}-{tag}"
        folder.touch(f"{name}/{STARTED_MARKER}")
        write_fn(f"{folder.path}/{name}")
        folder.touch(f"{name}/{COMPLETE_MARKER}")
        return f"{folder.path}/{name}"

    def write_table(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Publish `df` as Parquet and return a DataFrame over the written files."""
        path = self.publish(df.write.mode("append").partitionBy(*partition_by).parquet)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def write_lines(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Publish `df` as gzipped JSON lines and return a DataFrame over the written files."""
        writer = df.write.mode("append").options(**GZIP_OPTIONS)
        self.publish(writer.partitionBy(*partition_by).json)
        return self.read_lines(df.schema).select(*df.columns)

    def read_table(self) -> DataFrame:
        return self.spark.read.parquet(self.current())

    def read_all(self, schema: StructType | str) -> DataFrame:
        """Read the Parquet rows of all complete versions, for append-only outputs."""
        paths = (version.path for version in self.versions())
        return self.spark.read.schema(schema).parquet(*paths)

    def read_lines(self, schema: StructType | str) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .options(**STRICT_READ_OPTIONS)
            .json(self.current())
        )
