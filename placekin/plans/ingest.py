"""Ingest raw dumps, JSON lines and markup into flat, validated records.

Jobs that write take an `output` folder, which defaults to the cluster's shared folder.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placekin.operators.coordinates import coordinate_records
from placekin.operators.infobox import own_coordinates
from placekin.operators.redirects import resolve_redirects
from placekin.operators.staging import run_concurrently, repartition_for_parsing
from placekin.plans.snapshot import Snapshot
from placekin.sinks.parsed_dump import ParsedDump
from placekin.sinks.versions import Output
from placekin.sources import json_lines
from placekin.sources.dumps import (
    ARTICLES,
    HISTORY,
    DumpKind,
    read_dump,
    shard_inventory,
    snapshot_name,
)
from placekin.sources.tables import read_table

DEFAULT_DAY = date(2024, 3, 1)


def ingest(folder: str, month: Output, kind: DumpKind, day: date) -> ParsedDump:
    """Parse the pending dump files of the given kind into the month's output."""
    parsed_dump = ParsedDump(month / kind.table, kind, snapshot_name(day))
    parsed_dump.ingest(read_dump(month.spark, folder, kind))
    return parsed_dump


def snapshot_shard_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report the history shards of each snapshot and identify the latest complete snapshot."""
    return shard_inventory(read_dump(spark, folder, HISTORY).pages())


def ingest_history_dump(
    spark: SparkSession, folder: str, output: str | None = None, day: date = DEFAULT_DAY
) -> DataFrame:
    """Parse the month's history shards into revision records, quarantining invalid records."""
    return ingest(
        folder, Output(spark, output) / snapshot_name(day), HISTORY, day
    ).records()


def ingest_article_dump(
    spark: SparkSession, folder: str, output: str | None = None, day: date = DEFAULT_DAY
) -> DataFrame:
    """Parse the month's article files into records with markup, quarantining invalid records."""
    parsed_dump = ingest(
        folder, Output(spark, output) / snapshot_name(day), ARTICLES, day
    )
    return parsed_dump.records().select(*ARTICLES.fields)


def resolve_title_redirects(
    spark: SparkSession, folder: str, output: str | None = None, day: date = DEFAULT_DAY
) -> DataFrame:
    """Resolve the month's redirect chains and write the place aliases sorted by title."""
    month = Output(spark, output) / snapshot_name(day)
    resolved = resolve_redirects(ingest(folder, month, ARTICLES, day).records())
    aliases = resolved.filter("status = 'place'").drop("status")
    (month / "other_names").write_table(aliases.orderBy("title"))
    return resolved


def dump_quarantine_report(
    spark: SparkSession, folder: str, output: str | None = None, day: date = DEFAULT_DAY
) -> DataFrame:
    """Summarise quarantined records by dump file and reason to identify files to re-download."""
    history, articles = _ingest_history_and_articles(
        folder, Output(spark, output) / snapshot_name(day), day
    )
    return (
        history.quarantine()
        .union(articles.quarantine())
        .groupBy("dump_path", F.expr("split_part(problem, ': line', 1) as problem"))
        .agg(
            F.expr("count(*) as records"),
            F.expr("coalesce(sum(octet_length(page_xml)), 0) as xml_bytes"),
        )
    )


def select_geotagged_history(
    spark: SparkSession, folder: str, output: str | None = None, day: date = DEFAULT_DAY
) -> DataFrame:
    """Ingest the history and article dumps and return the revisions of geotagged articles."""
    month = Output(spark, output) / snapshot_name(day)
    return store_geotagged(*_ingest_history_and_articles(folder, month, day), month)


def store_geotagged(
    history: ParsedDump, articles: ParsedDump, month: Output
) -> DataFrame:
    """Write the coordinate records and revision history of geotagged articles."""
    coords = (month / "coordinates").write_lines(coordinate_records(articles.records()))
    return store_pruned(Snapshot(history.records(), coords), month)


def store_pruned(snapshot: Snapshot, output: Output) -> DataFrame:
    """Write the distinct geotagged page ids, and their revisions partitioned by shard."""
    page_ids = snapshot.coords.select("id").dropna().distinct()
    _, pruned = run_concurrently(
        output.spark,
        lambda: (output / "page_id_set").write_table(page_ids),
        lambda: (output / "pruned").write_lines(snapshot.edits, ["shard"]),
    )
    return pruned


def extract_coordinates(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Extract and write the first valid coordinate template of each stored article."""
    records = coordinate_records(
        repartition_for_parsing(read_table(spark, folder, "article_texts"))
    )
    return (Output(spark, output) / "coordinates").write_lines(records)


def extract_infobox_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each article's own coordinates in any common notation, ignoring mentioned places."""
    return own_coordinates(
        repartition_for_parsing(read_table(spark, folder, "article_texts"))
    )


def locate_place_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the primary coordinates of each infobox article version in `place_articles`."""
    return own_coordinates(
        repartition_for_parsing(read_table(spark, folder, "place_articles"))
    )


def read_revision_lines(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Validate every JSON line, storing valid records and quarantining the rest.

    Both are written in one pass, as partitions `outcome=good` and `outcome=quarantine` of a table.
    Only quarantined lines keep their raw text.
    """
    classified = json_lines.classify(json_lines.read_lines(spark, folder)).selectExpr(
        "* except (json_line)",
        "if(status = 'ok', null, json_line) as json_line",
        "if(status = 'ok', 'good', 'quarantine') as outcome",
    )
    stored = (Output(spark, output) / "revision_lines").write_table(
        classified, ["outcome"]
    )
    return stored.select("line_id", "status", *json_lines.FIELDS)


def infer_line_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the JSON lines: observed fields, their types, and how often they are missing."""
    return json_lines.field_statistics(json_lines.read_lines(spark, folder))


def _ingest_history_and_articles(
    folder: str, month: Output, day: date
) -> list[ParsedDump]:
    jobs = (partial(ingest, folder, month, kind, day) for kind in (HISTORY, ARTICLES))
    return run_concurrently(month.spark, *jobs)
