"""Incremental updates to stored tables between monthly rebuilds.

Each job initializes its table in `output` from the snapshot if needed, then merges in the changes.
Jobs are idempotent: rerunning after an interruption or with a longer feed never double-counts.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placekin.functions.users import user_key
from placekin.operators import feed
from placekin.operators.coordinates import get_latest_coordinates
from placekin.operators.history import (
    count_cells,
    assign_dense_ids,
    deduplicate_coordinates,
)
from placekin.operators.joins import KeySet
from placekin.operators.neighbors import find_top_neighbors
from placekin.operators.staging import run_concurrently, repartition_for_parsing, stage
from placekin.operators.tiles import PageVectors
from placekin.params import DEFAULTS, Params
from placekin.plans.snapshot import EditMatrix, Snapshot
from placekin.sinks.keyed_table import KeyedTable
from placekin.sinks.versions import Output
from placekin.sources.tables import read_table

CELL_KEY = ["rpageid", "user_key"]
WEIGHTED_CELL_COLUMNS = ["user_key", "page", "weight", "unit"]

# The (natural key, dense ID) column names for each dictionary.
DICTIONARY_COLUMNS = {"page": ("rpageid", "page"), "user": ("user_key", "user_id")}

# Relative tolerance for floating-point summation error; scores within it are not rewritten.
SCORE_TOLERANCE = 1e-14


def merge_edit_counts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored edit counts."""
    return FeedMerge(spark, folder, output).edit_counts().read()


def extend_dense_ids(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Add the feed's new pages and users to the dictionaries, preserving all published IDs."""
    feed_merge = FeedMerge(spark, folder, output)
    tables = run_concurrently(
        spark, *(partial(feed_merge.dictionary, kind) for kind in DICTIONARY_COLUMNS)
    )
    pages, users = (
        table.read().selectExpr(f"'{kind}' as kind", "*")
        for kind, table in zip(DICTIONARY_COLUMNS, tables)
    )
    return pages.union(users)


def refresh_similar_pages(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    params: Params = DEFAULTS,
) -> DataFrame:
    """Refresh the stored neighbor lists from the change feed, preserving page IDs.

    A page's list is recomputed only if the feed changed a weight for one of its users, and only
    changed rows are written.
    """
    feed_merge = FeedMerge(spark, folder, output)
    edit_counts, dictionary = run_concurrently(
        spark, feed_merge.edit_counts, partial(feed_merge.dictionary, "page")
    )
    table = KeyedTable(
        feed_merge.output / "similar_pages",
        "page int, rank int, neighbor int, score double",
        ["page", "rank"],
    )

    def build_vectors(cells: DataFrame) -> PageVectors:
        page_id_mapping = dictionary.read().selectExpr(
            "natural_key as rpageid", "dense_id as page"
        )
        vectors = EditMatrix(
            cells.drop("added"), feed_merge.snapshot.coords, params, page_id_mapping
        ).vectors()
        return vectors._replace(
            cells=stage(vectors.cells.select(*WEIGHTED_CELL_COLUMNS))
        )

    def compute_neighbors(vectors: PageVectors) -> DataFrame:
        return find_top_neighbors(vectors, params.neighbors).select(*table.columns)

    old_vectors, new_vectors = run_concurrently(
        spark,
        lambda: build_vectors(edit_counts.original()),
        lambda: build_vectors(stage(edit_counts.read())),
    )
    affected_pages = KeySet(
        find_affected_pages(old_vectors.cells, new_vectors.cells), "page"
    )
    query_cells = affected_pages.mark(new_vectors.cells, "touched").withColumn(
        "weight", F.expr("if(touched, weight, null)")
    )
    _, recomputed = run_concurrently(
        spark,
        lambda: table.create(lambda: compute_neighbors(old_vectors)),
        lambda: stage(compute_neighbors(new_vectors._replace(cells=query_cells))),
    )
    unaffected = (
        affected_pages.mark(table.original(), "touched")
        .filter("not touched")
        .drop("touched")
    )
    refreshed = recomputed.union(unaffected)
    existing = table.read().withColumnsRenamed(
        {"neighbor": "old_neighbor", "score": "old_score"}
    )
    unchanged_sql = f"neighbor = old_neighbor and abs(score - old_score) <= score * {SCORE_TOLERANCE}"
    changes = refreshed.join(existing, table.key, "full").filter(
        f"({unchanged_sql}) is not true"
    )
    table.merge(changes, delete_where="neighbor is null")

    previous_ranks = table.original().selectExpr(
        "page", "neighbor", "rank as previous_rank"
    )
    rank_comparison = refreshed.join(previous_ranks, ["page", "neighbor"], "left")
    return rank_comparison.select(*table.columns, "previous_rank")


def find_affected_pages(old_cells: DataFrame, new_cells: DataFrame) -> DataFrame:
    """Return all pages of users who have an inserted, updated or deleted weighted cell."""
    old_weights = old_cells.withColumnsRenamed(
        {"weight": "old_weight", "unit": "old_unit"}
    )
    cells = stage(new_cells.join(old_weights, ["user_key", "page"], "full"))
    unchanged_sql = " and ".join(
        f"abs({col} - old_{col}) <= {col} * {SCORE_TOLERANCE}"
        for col in ("weight", "unit")
    )
    affected_users = KeySet(cells.filter(f"({unchanged_sql}) is not true"), "user_key")
    return stage(affected_users.keep(cells).select("page").distinct())


def upsert_coordinates(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Insert, update or delete each article's coordinates based on its latest revision."""
    table = KeyedTable(
        Output(spark, output) / "current_coordinates",
        "id string, title string, lat double, lng double, outcome string",
        ["id"],
    )
    snapshot_coords = deduplicate_coordinates(read_table(spark, folder, "coords"))
    table.create(lambda: snapshot_coords.selectExpr("*", "'kept' as outcome"))
    latest_coords = get_latest_coordinates(
        repartition_for_parsing(read_table(spark, folder, "article_texts"))
    )
    joined = latest_coords.join(
        table.read().selectExpr("id", "'updated' as outcome"), "id", "left"
    )
    changes = joined.filter("outcome is not null or lat is not null")
    table.merge(changes.fillna({"outcome": "inserted"}), delete_where="lat is null")
    return table.read()


class FeedMerge:
    """Merges change feed edits missing from the snapshot into the tables of one output folder."""

    def __init__(self, spark: SparkSession, folder: str, output: str | None):
        self.output = Output(spark, output)
        self.snapshot = Snapshot.read(spark, folder)
        raw_events = read_table(spark, folder, "recent_edits")
        edits = stage(feed.get_edit_events(raw_events, self.snapshot.geotagged_ids))
        self.new_edits = stage(feed.exclude_known_edits(edits, self.snapshot.revisions))

    def edit_counts(self) -> KeyedTable:
        """Merge new edits and return the (rpageid, user_key, edits, added) table.

        Edits are first appended to a ledger, and `added` is recomputed from it, never incremented.
        """
        table = KeyedTable(
            self.output / "current_edit_counts",
            "rpageid string, user_key string, edits bigint, added bigint",
            CELL_KEY,
        )
        cells = self.snapshot.cells.selectExpr("*", "0L as added")
        _, ledger = run_concurrently(
            self.output.spark, lambda: table.create(lambda: cells), self._extend_ledger
        )
        ledger_counts = count_cells(ledger).withColumnRenamed("edits", "recounted")
        table.merge(
            ledger_counts.join(table.read(), CELL_KEY, "left")
            .filter("added is distinct from recounted")
            .withColumn("edits", F.expr("coalesce(edits - added, 0) + recounted"))
            .withColumn("added", F.col("recounted"))
        )
        return table

    def dictionary(self, kind: str) -> KeyedTable:
        """Merge new page or user keys and return the (natural_key, dense_id, is_new) table."""
        key_col, id_col = DICTIONARY_COLUMNS[kind]
        table = KeyedTable(
            self.output / f"current_{kind}_ids",
            "natural_key string, dense_id int, is_new boolean",
            ["natural_key"],
        )

        def get_published_ids() -> DataFrame:
            ids = self.snapshot.page_ids if kind == "page" else self.snapshot.user_ids
            return ids.selectExpr(
                f"{key_col} natural_key", f"{id_col} dense_id", "false as is_new"
            )

        table.create(get_published_ids)
        existing_ids = table.read()
        new_keys = (
            self.new_edits.select("rpageid", user_key())
            .groupBy(F.expr(f"{key_col} as natural_key"))
            .agg(F.expr("count(*) as edits"))
            .join(existing_ids, "natural_key", "left_anti")
        )
        next_id = existing_ids.selectExpr("coalesce(max(dense_id), 0) + 1").first()[0]
        new_ids = assign_dense_ids(new_keys, "natural_key", "dense_id", next_id)
        table.merge(new_ids.selectExpr("*", "true as is_new"))
        return table

    def _extend_ledger(self) -> DataFrame:
        ledger = self.output / "merged_edits"
        schema = self.new_edits.schema
        ledger.write_table(self.new_edits.subtract(ledger.read_all(schema)))
        return ledger.read_all(schema)
