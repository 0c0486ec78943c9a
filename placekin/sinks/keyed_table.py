"""A merge-on-read Parquet table that supports upserts and deletes without a full rewrite."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from placekin.sinks.versions import FULL_TAG, Output

CHANGES_TAG = "changes"

# Compact into a new full version once this many change sets have accumulated.
MAX_CHANGE_SETS = 16


class KeyedTable:
    """The latest full version of an output, merged on read with subsequent change sets.

    A merge writes only the changed rows, as one version, so an interrupted merge leaves the
    previous state readable. Changes hold final values, not increments, so merges are idempotent.
    Key columns must be non-null. Full versions are sorted by `order` to enable file skipping.
    """

    def __init__(
        self, output: Output, schema: str, key: Sequence[str], order: str | None = None
    ):
        self.output = output
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.key = list(key)
        self.order = order

    def exists(self) -> bool:
        return bool(self.output.versions())

    def create(self, rows: Callable[[], DataFrame]) -> None:
        """Compute and write the initial version if the table does not exist."""
        if not self.exists():
            self._publish(rows().select(*self.columns), FULL_TAG)

    def merge(self, changes: DataFrame, delete_where: str = "false") -> None:
        """Upsert `changes`, deleting those that match `delete_where`. Keys must be unique."""
        flagged_changes = changes.selectExpr(
            *self.columns, f"{delete_where} as _deleted"
        )
        num_layers = len(self._layers())
        if not num_layers:
            self._publish(
                flagged_changes.filter("not _deleted").drop("_deleted"), FULL_TAG
            )
            return
        self._publish(flagged_changes, CHANGES_TAG)
        if num_layers >= MAX_CHANGE_SETS:
            self._publish(self.read(), FULL_TAG)

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if nothing has been written."""
        layer_paths = self._layers()
        base = self._read(self.schema, layer_paths[:1])
        if len(layer_paths) <= 1:
            return base
        changes = self._read(f"{self.schema}, _deleted boolean", layer_paths[1:])
        if len(layer_paths) > 2:
            latest_change = F.max_by(F.struct(*changes.columns), "_metadata.file_path")
            changes = (
                changes.groupBy(*self.key)
                .agg(latest_change.alias("_row"))
                .select("_row.*")
            )
        unchanged = base.join(changes, self.key, "left_anti").select(*self.columns)
        return unchanged.union(changes.filter("not _deleted").drop("_deleted"))

    def original(self) -> DataFrame:
        """Read the initial version of the table."""
        return self._read(self.schema, [self.output.versions()[0].path])

    def _layers(self) -> list[str]:
        versions = self.output.versions()
        base_index = max(
            (i for i, version in enumerate(versions) if version.tag == FULL_TAG),
            default=0,
        )
        return [version.path for version in versions[base_index:]]

    def _read(self, schema: str, paths: Sequence[str]) -> DataFrame:
        return self.output.spark.read.schema(schema).parquet(*paths)

    def _publish(self, rows: DataFrame, tag: str) -> None:
        if self.order and tag == FULL_TAG:
            rows = rows.orderBy(self.order)
        self.output.publish(rows.write.mode("append").parquet, tag)
