"""Tables derived from one month's revisions and coordinates.

Both classes only compose operators. Each table is built lazily on first access and reused for the
rest of the job.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placekin.functions.codes import require_packable
from placekin.functions.users import user_key
from placekin.operators import history
from placekin.operators.joins import KeySet, broadcast_if_small
from placekin.operators.neighbors import build_variant_lists
from placekin.operators.packing import encode
from placekin.operators.staging import run_concurrently, stage, stage_table
from placekin.operators.tiles import MatrixShape, PageVectors
from placekin.operators.weighting import (
    page_vectors,
    with_weights,
    with_document_frequency,
    with_numbered_users,
)
from placekin.params import DEFAULTS, FAR, Params
from placekin.sinks.versions import Output
from placekin.sources.dumps import HISTORY
from placekin.sources.tables import SCHEMAS, has_table, read_table


class Snapshot:
    """The full revision history of a wiki and the coordinate records of its articles."""

    def __init__(self, revisions: DataFrame, coords: DataFrame):
        self.revisions = revisions
        self.coords = coords

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Snapshot":
        """Load from the `revisions` and `coords` tables, or from a rebuild's month folder."""
        if (Output(spark, folder) / "pruned").versions() and not has_table(
            spark, folder, "coords"
        ):
            return cls.of_rebuild(Output(spark, folder))
        return cls(
            read_table(spark, folder, "revisions"), read_table(spark, folder, "coords")
        )

    @classmethod
    def of_rebuild(cls, month_output: Output) -> "Snapshot":
        """Load the records a rebuild extracted from its dumps. The history is already pruned."""
        fields_ddl = ", ".join(f"{name} string" for name in HISTORY.fields)
        revisions = (month_output / "pruned").read_lines(f"{fields_ddl}, shard int")
        coords = (month_output / "coordinates").read_lines(SCHEMAS["coords"])
        return cls(
            revisions.withColumn("rid", F.expr("try_cast(rid as bigint)")), coords
        )

    @cached_property
    def geotagged_ids(self) -> KeySet:
        """IDs of the pages that have a coordinate record."""
        return history.geotagged_ids(self.coords)

    @cached_property
    def edits(self) -> DataFrame:
        """Revisions of geotagged pages."""
        return self.geotagged_ids.keep(self.revisions)

    @cached_property
    def cells(self) -> DataFrame:
        """Edit counts (rpageid, user_key, edits) of geotagged pages, for single-pass jobs."""
        return self.geotagged_ids.keep(self.revisions, history.count_cells)

    @cached_property
    def page_ids(self) -> DataFrame:
        """Page IDs (rpageid, edits, page) from a single-column scan, for jobs needing no users."""
        totals = self.geotagged_ids.keep(self.revisions, history.count_pages)
        return history.assign_dense_ids(totals, "rpageid", "page")

    @cached_property
    def user_ids(self) -> DataFrame:
        """User IDs (user_key, edits, user_id), for jobs needing no pages."""
        totals = self.edits.groupBy(user_key()).agg(F.expr("count(*) as edits"))
        return history.assign_dense_ids(totals, "user_key", "user_id")

    @cached_property
    def pages(self) -> DataFrame:
        """`page_ids` enriched with (title, lat, lng)."""
        return history.page_table(self.coords, self.page_ids)

    def matrix(self, params: Params = DEFAULTS) -> "EditMatrix":
        """Materialize the edit matrix in one history scan, so later steps read much less data."""
        return EditMatrix(stage(self.cells), self.coords, params)

    def cells_around(self, cutoff: str) -> DataFrame:
        """Stage edit counts split into `earlier` and `later` at `cutoff`, compared as a string."""
        is_earlier = F.col("rtime") < cutoff

        def count_edits(edits: DataFrame) -> DataFrame:
            return edits.groupBy("rpageid", user_key()).agg(
                F.expr("count(*) as edits"),
                F.count_if(is_earlier).alias("earlier"),
                F.count_if(~is_earlier).alias("later"),
            )

        return stage_table(
            self.geotagged_ids.keep(self.revisions, count_edits), compact=True
        )


class EditMatrix:
    """Materialized (rpageid, user_key, edits) cells and the tables derived from them.

    Page IDs are assigned by edit count, unless `page_id_mapping` supplies existing (rpageid, page).
    """

    def __init__(
        self,
        cells: DataFrame,
        coords: DataFrame,
        params: Params = DEFAULTS,
        page_id_mapping: DataFrame | None = None,
    ):
        self.cells = cells
        self.coords = coords
        self.params = params
        self._numbers = page_id_mapping

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, params: Params = DEFAULTS
    ) -> "EditMatrix":
        return Snapshot.read(spark, folder).matrix(params)

    @cached_property
    def page_ids(self) -> DataFrame:
        """Per-page totals and dense IDs: (rpageid, edits, users, page)."""
        totals = history.compute_marginals(self.cells, "rpageid", "users")
        if self._numbers is None:
            return history.assign_dense_ids(totals, "rpageid", "page")
        return stage(history.with_page_number(totals, self._numbers))

    @cached_property
    def user_ids(self) -> DataFrame:
        """Per-user totals and dense IDs: (user_key, edits, df, user_id)."""
        totals = history.compute_marginals(self.cells, "user_key", "df")
        return history.assign_dense_ids(totals, "user_key", "user_id")

    @cached_property
    def shape(self) -> MatrixShape:
        return MatrixShape.measure(self.page_ids)

    @cached_property
    def pages(self) -> DataFrame:
        """`page_ids` enriched with (title, lat, lng)."""
        return history.page_table(self.coords, self.page_ids)

    @cached_property
    def places(self) -> DataFrame:
        """Coordinate lookup table (rpageid, page, lat, lng) for joins with larger tables."""
        places = self.pages.select("rpageid", "page", "lat", "lng")
        return broadcast_if_small(places, self.shape.pages)

    @cached_property
    def cells_with_df(self) -> DataFrame:
        """Cells with each user's document frequency: (user_key, rpageid, edits, df)."""
        return stage(with_document_frequency(self.cells))

    @cached_property
    def _nameless_cells(self) -> DataFrame:
        return stage_table(with_numbered_users(self.cells), compact=True)

    def vectors(
        self, located: bool = False, params: Params | None = None, named: bool = True
    ) -> PageVectors:
        """Build weighted page vectors, with coordinates if `located` and optional custom `params`.

        If `named` is false, `user_key` is a numeric surrogate key valid only within this matrix.
        """
        cells, shape = run_concurrently(
            self.cells.sparkSession,
            lambda: self.cells_with_df if named else self._nameless_cells,
            lambda: self.shape,
        )
        weights = with_weights(cells, params or self.params)
        pages = self.pages if located else self.page_ids
        return page_vectors(weights, pages, "rpageid", shape)

    def lists(self, *variants: str) -> DataFrame:
        """Return neighbor lists (variant, page, rank, neighbor, score). Stage them before reuse."""
        vectors = self.vectors(located=FAR in variants, named=False)
        return build_variant_lists(vectors, variants, self.params)

    def codes(self, *variants: str) -> DataFrame:
        """Encode neighbor lists for publishing: (variant, page, rank, neighbor, code, packed)."""
        neighbors = self.lists(*variants)
        require_packable(self.shape.pages)
        return encode(neighbors, self.params)
