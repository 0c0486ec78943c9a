"""Publish and load a release: all positional exports, listed in a manifest at a fixed path.

    {"exports": [{"name": "pages.noindex", "first_page": 1, "row_count": 20000,
                  "columns": ["title", "lat", "lng"],
                  "files": [{"path": "...", "first_position": 0, "row_count": 16384}, ...]}, ...]}

Paths are relative to the manifest and point to immutable versions. The manifest is replaced last
and atomically, so a client sees either the previous release or the complete new one.
"""

import json
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placekin.files import Folder
from placekin.operators.packing import published_ranks
from placekin.operators.staging import run_concurrently, stage
from placekin.params import DEFAULTS, FAR, NEAR, Params
from placekin.plans import publish
from placekin.plans.publish import (
    PACKED_TABLES,
    PAGE_EXPORT,
    RANK_EXPORTS,
    InconsistentExportError,
)
from placekin.plans.snapshot import EditMatrix
from placekin.sinks import positional
from placekin.sinks.versions import Output

MANIFEST = "manifest.json"
CHECKSUM_MODULUS = 1_000_000_007
FILE_SUMMARY_SCHEMA = "export_name string, first_page bigint, rows bigint, columns string, checksum bigint"


def publish_export_manifest(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    params: Params = DEFAULTS,
) -> DataFrame:
    """Publish all exports and their manifest, then load and summarise the release."""
    matrix = EditMatrix.read(spark, folder, params)
    target = Output(spark, output)
    wide = stage(publish.wide_cells(matrix, [NEAR, FAR]))
    run_concurrently(
        spark,
        partial(publish.export_pages, matrix.pages, target),
        partial(publish.export_ranks, wide, target, params),
        *(
            partial(publish.export_packed, wide, variant, target, params)
            for variant in PACKED_TABLES
        ),
    )
    write_manifest(target, matrix.shape.pages, params)
    return load_release(target)


def write_manifest(output: Output, page_count: int, params: Params) -> None:
    """Atomically write a manifest that points to the current version of each export."""
    root = Folder(output.spark, output.path).path

    def current_path(name: str) -> str:
        return (output / name).current().removeprefix(f"{root}/")

    rank_columns = [f"ps{rank}" for rank in published_ranks(params)]
    ranks_path = current_path(RANK_EXPORTS)
    exports = [
        _build_manifest_entry(
            PAGE_EXPORT,
            current_path(PAGE_EXPORT),
            ["title", "lat", "lng"],
            1,
            page_count,
        )
    ]
    for name in PACKED_TABLES.values():
        export_name = f"{name}{params.neighbors}.noindex"
        exports.append(
            _build_manifest_entry(
                export_name,
                current_path(f"{name}.noindex"),
                rank_columns,
                0,
                page_count,
            )
        )
        for column in rank_columns:
            exports.append(
                _build_manifest_entry(
                    f"{name}.{column}",
                    f"{ranks_path}/{name}.{column}",
                    [column],
                    0,
                    page_count,
                )
            )
    positional.write_file_atomically(
        root, MANIFEST, json.dumps({"exports": exports}).encode()
    )


def load_release(output: Output) -> DataFrame:
    """Return one summary row per export from the manifest's files, without listing directories.

    `checksum` sums value * (position + 1) over all rows, where value is the sum of the row's cells
    or the byte length of its title. Loading fails on a missing file, a gap or an overlap.
    """
    spark = output.spark
    manifest = json.loads(
        spark.read.text(f"{output.path}/{MANIFEST}", wholetext=True).first()[0]
    )
    listed = {}
    for export in manifest["exports"]:
        starts = [file["first_position"] for file in export["files"]]
        ends = [file["first_position"] + file["row_count"] for file in export["files"]]
        if [*starts, export["row_count"]] != [0, *ends]:
            raise InconsistentExportError(
                f"the files of {export['name']} leave a gap or overlap"
            )
        metadata = {"export_name": export["name"], "first_page": export["first_page"]}
        listed |= {file["path"]: (metadata, file) for file in export["files"]}
    try:
        files = spark.read.load(
            [f"{output.path}/{path}" for path in listed], "binaryFile"
        )
    except AnalysisException as exc:
        raise InconsistentExportError(
            f"a file of the manifest is missing: {exc}"
        ) from exc
    return (
        files.select("path", "content")
        .mapInArrow(partial(_summarise_files, listed=listed), FILE_SUMMARY_SCHEMA)
        .groupBy("export_name")
        .agg(
            F.expr("int(min(first_page)) as first_page"),
            F.expr("sum(rows) as row_count"),
            F.expr("min(columns) as column_names"),
            F.expr(f"sum(checksum) % {CHECKSUM_MODULUS} as checksum"),
            F.expr("int(count(*)) as files"),
        )
    )


def _build_manifest_entry(
    name: str, folder: str, columns: list[str], first_page: int, page_count: int
) -> dict:
    row_count = page_count + 1 - first_page
    rows_per_file = positional.ROWS_PER_FILE
    files = [
        {
            "path": f"{folder}/{positional.file_name(offset)}",
            "first_position": offset,
            "row_count": min(rows_per_file, row_count - offset),
        }
        for offset in range(0, max(row_count, 1), rows_per_file)
    ]
    metadata = {
        "name": name,
        "first_page": first_page,
        "row_count": row_count,
        "columns": columns,
    }
    return metadata | {"files": files}


def _summarise_files(
    batches: Iterator[pa.RecordBatch], listed: dict
) -> Iterator[pa.RecordBatch]:
    for path, content in (file for batch in batches for file in zip(*batch.columns)):
        path_parts = path.as_py().split("/")
        suffixes = ("/".join(path_parts[i:]) for i in range(len(path_parts)))
        metadata, file = next(listed[suffix] for suffix in suffixes if suffix in listed)
        table = pa.ipc.open_stream(content.as_buffer()).read_all()
        if len(table) != file["row_count"]:
            raise InconsistentExportError(
                f"the {len(table)} rows of {file['path']} leave a gap or overlap"
            )
        is_page_export = "title" in table.column_names
        columns = (
            [pc.binary_length(table["title"]).fill_null(0)]
            if is_page_export
            else table.columns
        )
        values = (
            sum(column.to_numpy().astype(np.int64) for column in columns)
            % CHECKSUM_MODULUS
        )
        terms = (
            values
            * (file["first_position"] + 1 + np.arange(len(table)))
            % CHECKSUM_MODULUS
        )
        file_stats = {"rows": len(table), "columns": ",".join(table.column_names)}
        yield pa.RecordBatch.from_pylist(
            [metadata | file_stats | {"checksum": int(terms.sum())}]
        )
