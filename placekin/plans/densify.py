"""Builds the ID dictionaries, page table and edit count matrix from parsed revisions."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placekin.functions.users import user_key
from placekin.operators.history import page_table, with_page_number
from placekin.operators.joins import lookup_join
from placekin.operators.staging import run_concurrently
from placekin.plans.ingest import store_pruned
from placekin.plans.snapshot import EditMatrix, Snapshot
from placekin.sinks.versions import Output

log = logging.getLogger(__name__)

PAGE_DICTIONARY = ("rpageid", "page", "edits")
USER_DICTIONARY = ("user_key", "user_id", "edits")


def prune_revisions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Filter the revision history to pages that have a coordinate record."""
    return store_pruned(Snapshot.read(spark, folder), Output(spark, output))


def dense_page_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the page dictionary, with dense IDs assigned by descending edit count."""
    return Snapshot.read(spark, folder).page_ids.select(*PAGE_DICTIONARY)


def dense_user_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the user dictionary, with dense IDs assigned by descending edit count."""
    return Snapshot.read(spark, folder).user_ids.select(*USER_DICTIONARY)


def dense_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Return every coordinate record with its dense page ID (null if it has no revisions)."""
    snapshot = Snapshot.read(spark, folder)
    return _dense_articles(snapshot.coords, snapshot.page_ids)


def densify_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write both dictionaries, plus the edits and articles keyed by dense IDs."""
    snapshot = Snapshot.read(spark, folder)
    target = Output(spark, output)
    page_ids, user_ids = store_dictionaries(snapshot.matrix(), target)
    edits = _with_dense_ids(
        snapshot.edits.select("rpageid", user_key(), "rtime"), page_ids, user_ids
    )
    dense_revisions, _ = run_concurrently(
        spark,
        lambda: (target / "dense_revisions").write_lines(
            edits.select("page", "user_id", "rtime")
        ),
        lambda: (target / "dense_articles").write_lines(
            _dense_articles(snapshot.coords, page_ids)
        ),
    )
    return dense_revisions


def build_page_table(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write one row per dense page ID, with its title and the coordinates used by the map."""
    snapshot = Snapshot.read(spark, folder)
    return store_page_table(snapshot.coords, snapshot.page_ids, Output(spark, output))


def build_edit_counts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the sparse page-by-user matrix of edit counts as 32-bit integers."""
    matrix = EditMatrix.read(spark, folder)
    page_ids, user_ids = run_concurrently(
        spark, lambda: matrix.page_ids, lambda: matrix.user_ids
    )
    return store_edit_counts(matrix.cells, page_ids, user_ids, Output(spark, output))


def store_dense_tables(matrix: EditMatrix, output: Output) -> None:
    """Write both dictionaries, the page table and the edit counts."""
    page_ids, user_ids = store_dictionaries(matrix, output)
    run_concurrently(
        output.spark,
        lambda: store_page_table(matrix.coords, page_ids, output),
        lambda: store_edit_counts(matrix.cells, page_ids, user_ids, output),
    )


def store_dictionaries(matrix: EditMatrix, output: Output) -> list[DataFrame]:
    """Write the page dictionary and the user dictionary, and return them in that order."""
    return run_concurrently(
        output.spark,
        lambda: (output / "page_dictionary").write_table(
            matrix.page_ids.select(*PAGE_DICTIONARY)
        ),
        lambda: (output / "user_dictionary").write_table(
            matrix.user_ids.select(*USER_DICTIONARY)
        ),
    )


def store_page_table(
    coords: DataFrame, page_ids: DataFrame, output: Output
) -> DataFrame:
    """Write the page table sorted by page, along with a report of dropped record counts."""
    pages = (
        page_table(coords, page_ids)
        .select("page", "title", "lat", "lng")
        .orderBy("page")
    )
    record_counts = coords.groupBy(F.expr("id as rpageid")).agg(
        F.expr("count(*) as records")
    )
    dropped_counts = with_page_number(record_counts, page_ids, "left").selectExpr(
        "count_if(page is null) as articles_without_revisions",
        "coalesce(sum(records - 1), 0) as repeated_records",
    )
    stored_pages, report = run_concurrently(
        output.spark,
        lambda: (output / "pages").write_table(pages),
        lambda: (output / "pages_dropped").write_table(dropped_counts).first(),
    )
    log.info("left out of the page table: %s", report.asDict())
    return stored_pages


def store_edit_counts(
    cells: DataFrame, page_ids: DataFrame, user_ids: DataFrame, output: Output
) -> DataFrame:
    """Write the cells as (page, user_id, edits)."""
    counts = _with_dense_ids(cells, page_ids, user_ids)
    return (output / "edit_counts").write_table(
        counts.selectExpr("page", "user_id", "int(edits) as edits")
    )


def _dense_articles(coords: DataFrame, page_ids: DataFrame) -> DataFrame:
    articles = with_page_number(
        coords.withColumnRenamed("id", "rpageid"), page_ids, "left"
    )
    return articles.selectExpr("rpageid as id", "page", "title", "lat", "lng")


def _with_dense_ids(
    df: DataFrame, page_ids: DataFrame, user_ids: DataFrame
) -> DataFrame:
    """Add `page` and `user_id` by joining on `rpageid` and `user_key`."""
    return lookup_join(
        with_page_number(df, page_ids),
        user_ids.select("user_key", "user_id"),
        "user_key",
    )
