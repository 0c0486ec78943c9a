"""Arrow IPC stream exports without an ID column: rows are identified by their position.

Each file holds a fixed range of positions and is named after its start position, so sorting the
file names gives the row order, and a client can fetch only the file that it needs.
"""

import uuid
from collections.abc import Mapping

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from placekin.operators.staging import shared_folder
from placekin.session import is_local

ROWS_PER_FILE = 16_384


def write_positional(
    rows: DataFrame,
    folder: str,
    exports: Mapping[str, Mapping[str, str]] | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> int:
    """Write rows as Arrow files, one per position range, and return the row count.

    `pos` must be contiguous from 0. By default, all other columns are written directly to `folder`.
    Alternatively, `exports` maps subfolders to their columns, as {exported name: source column}.
    All exports are written in a single pass.
    """
    require_shared_storage(rows.sparkSession, folder)
    exports = exports or {"": {name: name for name in rows.columns if name != "pos"}}

    def write_range(key: tuple, table: pa.Table) -> pa.Table:
        start_pos = key[0].as_py() * rows_per_file
        table = table.sort_by("pos")
        if table["pos"].to_pylist() != list(range(start_pos, start_pos + len(table))):
            raise ValueError(f"positions from {start_pos} on have a gap or a repeat")
        _write_files(table, folder, exports, start_pos)
        return pa.table({"written": [len(table)], "reached": [start_pos + len(table)]})

    row_count, end_pos = (
        rows.withColumn("_range", F.expr(f"pos div {rows_per_file}"))
        .groupBy("_range")
        .applyInArrow(write_range, "written bigint, reached bigint")
        .agg(F.sum("written"), F.max("reached"))
        .first()
    )
    if row_count != end_pos:
        raise ValueError(f"{row_count} rows cannot fill the positions below {end_pos}")
    if not row_count:
        _write_files(to_arrow_schema(rows.schema).empty_table(), folder, exports, 0)
    return row_count or 0


def file_name(start_pos: int) -> str:
    """Return the name of the file that starts at `start_pos`."""
    return f"{start_pos:012d}.arrow"


def write_file_atomically(folder: str, name: str, content: bytes | pa.Buffer) -> None:
    """Write to a temporary file, then rename it, atomically replacing any existing file."""
    if _is_local_path(folder):
        filesystem = fs.LocalFileSystem()
        root = folder.removeprefix("file:").removeprefix("//")
    else:
        filesystem, root = fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
    temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
    filesystem.create_dir(root)
    with filesystem.open_output_stream(temp_path) as sink:
        sink.write(content)
    filesystem.move(temp_path, f"{root}/{name}")


def require_shared_storage(spark: SparkSession, folder: str) -> None:
    """Reject a local path on a cluster, unless a local shared folder implies a shared mount."""
    if (
        _is_local_path(folder)
        and not is_local(spark)
        and not _is_local_path(shared_folder(spark))
    ):
        raise ValueError(f"{folder} would be another folder on each executor")


def _write_files(
    table: pa.Table,
    folder: str,
    exports: Mapping[str, Mapping[str, str]],
    start_pos: int,
) -> None:
    for subfolder, columns in exports.items():
        export_table = pa.table(
            {alias: table[column] for alias, column in columns.items()}
        )
        buffer = pa.BufferOutputStream()
        with pa.ipc.new_stream(buffer, export_table.schema) as writer:
            writer.write_table(export_table.combine_chunks())
        write_file_atomically(
            f"{folder}/{subfolder}".rstrip("/"), file_name(start_pos), buffer.getvalue()
        )


def _is_local_path(folder: str) -> bool:
    return folder.startswith("file:") or ":/" not in folder
