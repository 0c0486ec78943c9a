"""Parsed records from a snapshot's dump files, committed in batches of files.

    <output>/<attempt>/kind=records/<unit>=<value>/*.json.gz
    <output>/<attempt>/kind=quarantine/<unit>=<value>/*.json.gz
    <output>/<attempt>/_done/<value>/<input size>
    <output>/<attempt>/_COMPLETE

Each file's records are read from the latest completed attempt that lists it. A restart parses only
files that have no completed attempt or whose size has changed.
"""

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import batched
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.errors import PythonException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from placekin.files import Folder
from placekin.operators.staging import run_concurrently
from placekin.session import task_count
from placekin.sinks.versions import (
    COMPLETE_MARKER,
    DIGITS,
    GZIP_OPTIONS,
    STRICT_READ_OPTIONS,
    Output,
)
from placekin.sources.dumps import QUARANTINE_FIELDS, Dump, DumpKind, parse_pages
from placekin.sources.page_xml import SplitInsidePage

# Minimum batch size for commits; a failure loses only the work of its own batch.
FILES_PER_COMMIT = 9
MAX_COMMITS = 8

ATTEMPT_PATTERN = "attempt-" + "[0-9]" * DIGITS


class Done(NamedTuple):
    """The attempt that parsed a file and the file's size at that time."""

    attempt: str
    size: int


class ParsedDump:
    """Sink for the parsed dump files of one kind and snapshot."""

    def __init__(self, output: Output, kind: DumpKind, snapshot: str):
        self.spark = output.spark
        self.folder = Folder(output.spark, output.path)
        self.kind = kind
        self.snapshot = snapshot

    def done(self) -> dict[str, Done]:
        """Map each committed unit, as a string, to its latest completed attempt and input size."""
        completed_attempts = {
            marker.split("/")[0] for marker in self.folder.find(f"*/{COMPLETE_MARKER}")
        }
        markers = (marker.split("/") for marker in self.folder.find("*/_done/*/*"))
        return {
            unquote(unit): Done(attempt, int(size))
            for attempt, _, unit, size in markers
            if attempt in completed_attempts
        }

    def ingest(self, dump: Dump, files_per_commit: int = FILES_PER_COMMIT) -> list[str]:
        """Parse the snapshot's pending files and return their units."""
        files_by_unit = self.kind.units(dump.files, self.snapshot)
        committed_sizes = {
            unit: parsed_file.size for unit, parsed_file in self.done().items()
        }
        pending = sorted(
            unit
            for unit in files_by_unit
            if committed_sizes.get(unit) != _size(files_by_unit[unit])
        )
        # Use one batch for a mixed table, since each batch would need a full table scan.
        max_batches = 1 if dump.is_mixed else MAX_COMMITS
        batch_size = max(files_per_commit, math.ceil(len(pending) / max_batches))
        next_attempt_id = 1 + max(
            (int(name[-DIGITS:]) for name in self.folder.find(ATTEMPT_PATTERN)),
            default=0,
        )
        commits = (
            partial(
                self._commit,
                dump,
                attempt_id,
                {unit: files_by_unit[unit] for unit in batch},
            )
            for attempt_id, batch in enumerate(
                batched(pending, batch_size), next_attempt_id
            )
        )
        try:
            run_concurrently(self.spark, *commits)
        except PythonException as exc:
            if SplitInsidePage.__name__ not in str(exc) or dump.whole_files:
                raise
            self.ingest(replace(dump, whole_files=True), files_per_commit)
        return pending

    def records(self) -> DataFrame:
        """Read all parsed revisions with their unit and declared fields."""
        return self._read("records", self.kind.fields)

    def quarantine(self) -> DataFrame:
        """Read the quarantined records with their source path and error reason."""
        return self._read("quarantine", QUARANTINE_FIELDS).drop(self.kind.unit)

    def _commit(
        self, dump: Dump, attempt_id: int, files_by_unit: dict[str, list[Row]]
    ) -> None:
        attempt = f"attempt-{attempt_id:0{DIGITS}d}"
        pages = dump.pages(
            [file.dump_path for files in files_by_unit.values() for file in files]
        )
        pages = pages.withColumn(
            "unit", self.kind.unit_of(self.snapshot).cast("string")
        )
        if dump.needs_dealing:
            pages = _repartition_by_unit(
                pages, {unit: _size(files) for unit, files in files_by_unit.items()}
            )
        parsed = parse_pages(pages).selectExpr(
            "if(problem is null, 'records', 'quarantine') as kind",
            f"unit as {self.kind.unit}",
            *self.kind.fields,
            *QUARANTINE_FIELDS,
        )
        writer = parsed.write.options(**GZIP_OPTIONS).partitionBy(
            "kind", self.kind.unit
        )
        writer.json(f"{self.folder.path}/{attempt}")
        for unit, files in files_by_unit.items():
            self.folder.touch(f"{attempt}/_done/{quote(unit, safe='')}/{_size(files)}")
        self.folder.touch(f"{attempt}/{COMPLETE_MARKER}")

    def _read(self, record_kind: str, fields: Sequence[str]) -> DataFrame:
        column_types = {
            **dict.fromkeys(fields, "string"),
            self.kind.unit: self.kind.unit_type,
        }
        reader = self.spark.read.schema(", ".join(map(" ".join, column_types.items())))
        committed, attempt_dfs = self.done(), []
        for partition_path in self.folder.find(f"*/kind={record_kind}"):
            if units := [
                unit
                for unit in committed
                if committed[unit].attempt == partition_path.split("/")[0]
            ]:
                df = reader.options(**STRICT_READ_OPTIONS).json(
                    f"{self.folder.path}/{partition_path}"
                )
                attempt_dfs.append(
                    df.filter(F.col(self.kind.unit).cast("string").isin(units))
                )
        return reduce(DataFrame.union, attempt_dfs or [reader.json([])]).select(
            self.kind.unit, *fields
        )


def _size(files: list[Row]) -> int:
    return sum(file.size for file in files)


def _repartition_by_unit(pages: DataFrame, unit_sizes: dict[str, int]) -> DataFrame:
    """Assign each unit dedicated partitions in proportion to its size; each writes one file."""
    partitions_per_byte = task_count(pages.sparkSession) / max(
        sum(unit_sizes.values()), 1
    )
    num_partitions, map_entries = 0, []
    for unit, size in unit_sizes.items():
        unit_partitions = max(round(size * partitions_per_byte), 1)
        map_entries += [F.lit(unit), F.lit([num_partitions, unit_partitions])]
        num_partitions += unit_partitions
    offset_and_count = F.create_map(*map_entries)[F.col("unit")]
    return pages.repartitionById(
        num_partitions,
        offset_and_count[0] + F.pmod(F.hash("page_xml"), offset_and_count[1]),
    )
