"""Locate outputs written by a rebuild or an earlier job."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from placekin.files import Folder
from placekin.sinks.versions import Output

FINISHED_MARKER_DIR = "_finished"


def resolve_output(spark: SparkSession, path: str) -> Output:
    """Return the latest published monthly rebuild under `path`, falling back to `path` itself."""
    output = Output(spark, path)
    publish_markers = Folder(spark, path).find(
        f"{'[0-9]' * 8}/{FINISHED_MARKER_DIR}/publish"
    )
    return output / publish_markers[-1].split("/")[0] if publish_markers else output


def find_complete_output(
    spark: SparkSession, names: Sequence[str], *paths: str | None
) -> Output | None:
    """Return the first location with a complete version of every named output, or None."""
    for output in (resolve_output(spark, path) for path in paths if path):
        if all((output / name).versions() for name in names):
            return output
    return None
