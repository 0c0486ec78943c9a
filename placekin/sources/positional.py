"""Read Arrow IPC stream exports, restoring each row's position."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def read_positional(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Recursively read the Arrow files under `folder` as (export, pos, ...).

    `export` is the name of a file's parent folder. `schema` declares the files' columns in order.
    """
    files_df = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.arrow"
    ).load(folder, format="binaryFile")
    export_files_df = files_df.selectExpr(
        "split_part(path, '/', -2) as export",
        "bigint(split_part(split_part(path, '/', -1), '.', 1)) as first_pos",
        "content",
    )
    return export_files_df.mapInArrow(
        _decode_files, f"export string, pos bigint, {schema}"
    )


def _decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file_batch in batches:
        for export, first_pos, content in zip(*file_batch.columns):
            pos = first_pos.as_py()
            for record_batch in pa.ipc.open_stream(content.as_buffer()):
                columns = [
                    pa.repeat(export, len(record_batch)),
                    pa.array(np.arange(pos, pos + len(record_batch))),
                    *record_batch.columns,
                ]
                yield pa.record_batch(
                    columns, names=[str(i) for i in range(len(columns))]
                )
                pos += len(record_batch)
