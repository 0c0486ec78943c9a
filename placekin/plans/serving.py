"""Serve visitor and operator queries from stored outputs, without rescanning the revision history.

These jobs look for their inputs in `output` and then in the input folder, either of which may be
a monthly rebuild folder. If neither has them, they are built once and written to `output`.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placekin.operators.history import compute_marginals
from placekin.operators.joins import KeySet, lookup_join
from placekin.operators.packing import unpack_cells
from placekin.operators.staging import run_concurrently, repartition_for_parsing, stage
from placekin.operators.title_search import complete_from_index
from placekin.params import DEFAULTS, FAR, NEAR, Params
from placekin.plans import densify, publish, titles
from placekin.plans.snapshot import EditMatrix
from placekin.plans.stored import find_complete_output
from placekin.sinks.versions import Output
from placekin.sources.tables import read_table

# The (natural key, dense ID) column names for each entity kind.
ID_COLUMNS_BY_KIND = {"page": ("rpageid", "page"), "user": ("user_key", "user_id")}

LOOKUP_OUTPUTS = ("page_dictionary", "user_dictionary", "pages", "edit_counts")
PACKED_EXPORTS = tuple(f"{name}.noindex" for name in publish.PACKED_TABLES.values())
SEARCH_OUTPUTS = (*titles.INDEXES, publish.PAGE_EXPORT, *PACKED_EXPORTS)


def lookup_by_number(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Resolve every dense ID to its page or user, with edit and distinct user or page counts."""
    stored = find_complete_output(spark, LOOKUP_OUTPUTS, output, folder)
    if not stored:
        stored = Output(spark, output)
        densify.store_dense_tables(EditMatrix.read(spark, folder), stored)
    return look_up_dense_ids(stored)


def look_up_dense_ids(stored: Output, dense_ids: DataFrame | None = None) -> DataFrame:
    """Look up each distinct (kind, dense_id), or all IDs by default. Unknown IDs return no row."""
    results = []
    for kind, (key_col, id_col) in ID_COLUMNS_BY_KIND.items():
        sentinel_row = stored.spark.sql(
            f"select string(null) as {key_col}, 0 as {id_col}"
        )
        dictionary = (
            (stored / f"{kind}_dictionary")
            .read_table()
            .select(key_col, id_col)
            .union(sentinel_row)
        )
        cells = (stored / "edit_counts").read_table()
        if dense_ids is not None:
            requested_ids = dense_ids.filter(F.col("kind") == kind).select(
                F.col("dense_id").try_cast("int").alias(id_col)
            )
            dictionary, cells = map(
                KeySet(requested_ids, id_col).keep, (dictionary, cells)
            )
        enriched = dictionary.join(
            compute_marginals(cells, id_col, "partners"), id_col, "left"
        )
        if kind == "page":
            enriched = enriched.join((stored / "pages").read_table(), "page", "left")
        renamed = enriched.withColumnsRenamed(
            {id_col: "dense_id", key_col: "natural_key"}
        )
        results.append(renamed.selectExpr(f"'{kind}' as kind", "*"))
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), results)
    return combined.fillna(0, ["edits", "partners"])


def serve_related_places(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    params: Params = DEFAULTS,
) -> DataFrame:
    """Return each search's suggested pages and the near and far neighbors of its top match."""
    stored = find_complete_output(spark, SEARCH_OUTPUTS, output, folder)
    if not stored:
        stored = Output(spark, output)
        _store_for_serving(EditMatrix.read(spark, folder, params), stored)
    return related_places(
        stored,
        repartition_for_parsing(read_table(spark, folder, "title_searches")),
        params,
    )


def related_places(
    stored: Output, searches: DataFrame, params: Params = DEFAULTS
) -> DataFrame:
    """Return suggested pages and the top match's neighbors for each (search_id, typed_text)."""
    matches = stage(complete_from_index(*titles.read_title_indexes(stored), searches))
    top_matches = matches.filter("rank = 1").select("search_id", "page")
    results = [
        matches.selectExpr(
            "search_id", "'match' variant", "rank", "page", "null as code"
        )
    ]
    for variant in publish.PACKED_TABLES:
        cells = publish.read_packed(stored, variant, params).withColumnRenamed(
            "pos", "page"
        )
        neighbors = unpack_cells(lookup_join(top_matches, cells, "page"), params)
        results.append(
            neighbors.select("search_id", F.lit(variant), "rank", "neighbor", "code")
        )
    pages = publish.read_pages(stored).selectExpr(
        "int(pos + 1) as page", "title", "lat", "lng"
    )
    return lookup_join(reduce(DataFrame.union, results), pages, "page").select(
        "search_id", "variant", "rank", "page", "code", "title", "lat", "lng"
    )


def _store_for_serving(matrix: EditMatrix, output: Output) -> None:
    variants = [NEAR, FAR]
    wide_cells = stage(publish.wide_cells(matrix, variants))
    run_concurrently(
        output.spark,
        partial(titles.store_title_index, matrix.pages, output),
        partial(titles.store_prefix_completions, matrix.pages, output),
        partial(publish.export_pages, matrix.pages, output),
        *(
            partial(publish.export_packed, wide_cells, variant, output, matrix.params)
            for variant in variants
        ),
    )
