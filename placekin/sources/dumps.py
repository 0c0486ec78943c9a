"""Wiki XML dumps: select a monthly snapshot's files and flatten pages into revision records.

Dumps are read from the `history_dump` and `article_dump` tables, or from the compressed files.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from itertools import batched, groupby
from xml.etree.ElementTree import ParseError

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from placekin.operators.staging import stage
from placekin.session import apply_runtime_defaults
from placekin.sources import page_xml
from placekin.sources.tables import has_table, read_table

HISTORY_SHARDS = 27

FIELDS = [
    *page_xml.PAGE_FIELDS,
    *page_xml.REVISION_FIELDS,
    *page_xml.CONTRIBUTOR_FIELDS,
]
QUARANTINE_FIELDS = ("dump_path", "problem", "page_xml")
PARSED_COLUMNS = ["unit", *QUARANTINE_FIELDS, *FIELDS]

PAGES_PER_BATCH = 256
ROWS_PER_BATCH = 4096


@dataclass(frozen=True)
class DumpKind:
    """The specification of one type of dump file.

    `pattern` matches the file paths once {snapshot} is substituted. Its last capture group
    identifies a file within a snapshot and becomes the `unit` column, of type `unit_type`.
    """

    table: str
    glob: str
    pattern: str
    unit: str
    unit_type: str
    fields: tuple[str, ...]

    def unit_of(self, snapshot: str) -> Column:
        """Extract the unit from `dump_path`, or null if the file is not in the snapshot."""
        pattern = self.pattern.format(snapshot=snapshot)
        unit_col = F.regexp_extract(
            "dump_path", pattern + r"\z", re.compile(pattern).groups
        )
        return F.nullif(unit_col, F.lit("")).cast(self.unit_type)

    def units(self, files: Iterable[Row], snapshot: str) -> dict[str, list[Row]]:
        """Group the files that belong to the snapshot by their unit string."""
        pattern = re.compile(self.pattern.format(snapshot=snapshot) + r"\Z")
        files_by_unit = {}
        for file in files:
            if match := pattern.search(file.dump_path):
                files_by_unit.setdefault(match[pattern.groups], []).append(file)
        return files_by_unit


HISTORY = DumpKind(
    table="history_dump",
    glob="*-stub-meta-history*.xml.gz",
    pattern=r"-({snapshot})-stub-meta-history([1-9]|1[0-9]|2[0-7])\.xml\.gz",
    unit="shard",
    unit_type="int",
    fields=("rid", "rpageid", "rpagens", "rtime", "runm", "ruid", "ruip"),
)
ARTICLES = DumpKind(
    table="article_dump",
    glob="*bz2",
    pattern=r"(?s)/({snapshot})/(.*pages-articles-multistream.*xml-.*bz2)",
    unit="dump_file",
    unit_type="string",
    fields=(
        "rid",
        "rpageid",
        "rpagens",
        "rtitle",
        "rtime",
        "runm",
        "ruid",
        "ruip",
        "rtext",
    ),
)


def snapshot_name(day: date) -> str:
    """Return the snapshot name for the date's month, such as 20240301."""
    return f"{day:%Y%m}01"


def read_dump(spark: SparkSession, folder: str, kind: DumpKind) -> "Dump":
    """Read the dump from its table if present, otherwise from the dump files under `folder`."""
    dump_cls = DumpTable if has_table(spark, folder, kind.table) else DumpFiles
    return dump_cls(apply_runtime_defaults(spark), folder, kind)


@dataclass
class DumpTable:
    """A dump stored as a table with one row per page element."""

    spark: SparkSession
    folder: str
    kind: DumpKind

    def pages(self, paths: Sequence[str] | None = None) -> DataFrame:
        """Return (dump_path, page_xml) for each page element, optionally filtered to `paths`."""
        pages_df = read_table(self.spark, self.folder, self.kind.table).select(
            "dump_path", "page_xml"
        )
        return _filter_by_paths(pages_df, paths)

    @cached_property
    def files(self) -> list[Row]:
        """Each file's record count and table partition IDs, as (dump_path, size, parts)."""
        partition_ids_df = self.pages().selectExpr(
            "dump_path", "spark_partition_id() as part"
        )
        agg_exprs = (F.expr("count(*) as size"), F.expr("collect_set(part) as parts"))
        return partition_ids_df.groupBy("dump_path").agg(*agg_exprs).collect()

    @property
    def is_mixed(self) -> bool:
        """Whether files are interleaved across partitions, so none can be read on its own."""
        partition_ids = [
            partition_id for file in self.files for partition_id in file.parts
        ]
        return len(partition_ids) > 2 * (len(self.files) + len(set(partition_ids)))

    @property
    def needs_dealing(self) -> bool:
        """Whether pages must be repartitioned to give each task an even share of one file."""
        return self.is_mixed


@dataclass
class DumpFiles:
    """A dump stored as gzip or bzip2 files, with the same interface as `DumpTable`.

    Spark reads a large bzip2 file as multiple input splits. With `whole_files`, the splits are
    reassembled before pages are extracted.
    """

    spark: SparkSession
    folder: str
    kind: DumpKind
    whole_files: bool = False
    is_mixed = False

    def pages(self, paths: Sequence[str] | None = None) -> DataFrame:
        fragments_df = self._read("text", lineSep=page_xml.PAGE_START).selectExpr(
            "_metadata.file_path as dump_path",
            "_metadata.file_block_start as start",
            "_metadata.file_block_start + _metadata.file_block_length >= _metadata.file_size",
            "value",
        )
        fragments_df = _filter_by_paths(
            fragments_df.toDF("dump_path", "start", "is_last", "value"), paths
        )
        if self.whole_files:
            fragments_df = (
                fragments_df.withColumn("place", F.monotonically_increasing_id())
                .repartition("dump_path")
                .sortWithinPartitions("dump_path", "start", "place")
                .selectExpr("dump_path", "0 as start", "true as is_last", "value")
            )
        return fragments_df.mapInArrow(
            _join_pieces, "dump_path string, page_xml string"
        )

    @cached_property
    def files(self) -> list[Row]:
        files_df = self._read("binaryFile")
        return files_df.selectExpr(
            "_metadata.file_path as dump_path", "length as size"
        ).collect()

    @property
    def needs_dealing(self) -> bool:
        sizes = [file.size for file in self.files]
        one_task_per_file = self.whole_files or self.kind.glob.endswith(".gz")
        return one_task_per_file and max(
            sizes
        ) * self.spark.sparkContext.defaultParallelism > sum(sizes)

    def _read(self, file_format: str, **options: str) -> DataFrame:
        listing_options = {
            "pathGlobFilter": self.kind.glob,
            "recursiveFileLookup": True,
        }
        return self.spark.read.load(
            self.folder, file_format, **listing_options, **options
        )


Dump = DumpTable | DumpFiles


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Parse pages into one row per revision, or one row with a `problem` per malformed record.

    Every row carries its page's `unit`. A strict parser is used because Spark's from_xml accepts
    any root element and any trailing text.
    """
    schema = ", ".join(f"{name} string" for name in PARSED_COLUMNS)
    return pages_df.select("unit", "dump_path", "page_xml").mapInArrow(
        _parse_batches, schema
    )


def shard_inventory(history_dump_df: DataFrame) -> DataFrame:
    """Count records and bytes per snapshot and shard, and flag the latest complete snapshot."""
    snapshot_pattern = "[0-9]{8}"
    path_pattern = HISTORY.pattern.format(snapshot=snapshot_pattern) + r"\z"
    shard_sizes_df = (
        history_dump_df.groupBy("dump_path")
        .agg(
            F.expr("count(*) as records"),
            F.expr("sum(octet_length(page_xml)) as xml_bytes"),
        )
        .withColumn("shard", HISTORY.unit_of(snapshot_pattern))
        .filter("shard is not null")
        .groupBy(
            F.regexp_extract("dump_path", path_pattern, 1).alias("snapshot"), "shard"
        )
        .agg(
            F.expr(
                "struct(sum(records) as records, sum(xml_bytes) as xml_bytes) as size"
            )
        )
    )
    snapshots_df = stage(
        shard_sizes_df.groupBy("snapshot").agg(
            F.expr("map_from_entries(collect_list(struct(shard, size))) as sizes"),
            F.expr(f"count(*) = {HISTORY_SHARDS} as is_complete"),
        )
    )
    latest_complete = snapshots_df.selectExpr(
        "max(if(is_complete, snapshot, null))"
    ).scalar()
    return (
        snapshots_df.withColumn(
            "is_chosen", F.col("snapshot").eqNullSafe(latest_complete)
        )
        .withColumn("shard", F.expr(f"explode(sequence(1, {HISTORY_SHARDS}))"))
        .selectExpr(
            "snapshot",
            "shard",
            "coalesce(sizes[shard].records, 0) as records",
            "coalesce(sizes[shard].xml_bytes, 0) as xml_bytes",
            "is_complete",
            "is_chosen",
        )
    )


def _filter_by_paths(df: DataFrame, paths: Sequence[str] | None) -> DataFrame:
    return df if paths is None else df.filter(F.col("dump_path").isin(list(paths)))


def _batches_to_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _tuples_to_batches(
    rows: Iterable[tuple], names: list[str], batch_size: int
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, batch_size):
        yield pa.record_batch(
            [pa.array(values, pa.string()) for values in zip(*chunk)], names
        )


def _join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pages = (
        (path, page)
        for (path, start, is_last), fragments in groupby(
            _batches_to_tuples(batches), lambda row: row[:3]
        )
        for page in page_xml.join_pages(
            (text for *_, text in fragments), start == 0, is_last
        )
    )
    return _tuples_to_batches(pages, ["dump_path", "page_xml"], PAGES_PER_BATCH)


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row for record in _batches_to_tuples(batches) for row in _parse_record(*record)
    )
    return _tuples_to_batches(rows, PARSED_COLUMNS, ROWS_PER_BATCH)


def _parse_record(unit: str, path: str, xml: str | None) -> Iterable[tuple]:
    try:
        revisions = page_xml.revisions(xml or "")
    except (ParseError, ValueError) as error:
        return [(unit, path, str(error), xml, *[None] * len(FIELDS))]
    row_prefix = (unit, *[None] * len(QUARANTINE_FIELDS))
    return (row_prefix + fields for fields in revisions)
