"""Publish the exports that a map client loads, and read them back as a client would.

In the packed exports, position r maps to page r and row 0 is empty. The page export has no such
padding row, so its position r maps to page r + 1.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placekin.functions.codes import decode_score, unpack_code, unpack_neighbor
from placekin.operators.joins import lookup_join
from placekin.operators.packing import published_ranks, unpack_cells, pivot_packed_cells
from placekin.operators.staging import run_concurrently, stage
from placekin.params import DEFAULTS, FAR, NEAR, Params
from placekin.plans.snapshot import EditMatrix, Snapshot
from placekin.sinks.positional import write_positional
from placekin.sinks.versions import Output
from placekin.sources.positional import read_positional

# Export names that clients depend on.
PAGE_EXPORT = "pages.noindex"
WIDE_TABLE = "tops"
PACKED_TABLES = {NEAR: "topsPacked", FAR: "topsFarPacked"}
RANK_EXPORTS = "ranks"


class InconsistentExportError(ValueError):
    """Raised when the published files fail a consistency check."""


def publish_page_positions(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export titles and coordinates in page order, without an id column."""
    target = Output(spark, output)
    export_pages(Snapshot.read(spark, folder).pages, target)
    return read_pages(target)


def publish_tops_wide(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    params: Params = DEFAULTS,
) -> DataFrame:
    """Store each page's score codes and neighbors as one wide row."""
    wide = wide_cells(EditMatrix.read(spark, folder, params), [NEAR])
    return store_wide(wide, Output(spark, output), params)


def publish_packed_tops(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    params: Params = DEFAULTS,
) -> DataFrame:
    """Publish the near lists as packed integers, in a table and a positional export."""
    return _publish_packed(
        EditMatrix.read(spark, folder, params), NEAR, Output(spark, output)
    )


def publish_packed_far_tops(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    params: Params = DEFAULTS,
) -> DataFrame:
    """Publish the far lists as packed integers, in a table and a positional export."""
    return _publish_packed(
        EditMatrix.read(spark, folder, params), FAR, Output(spark, output)
    )


def publish_rank_files(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    params: Params = DEFAULTS,
) -> DataFrame:
    """Export each rank of each list separately, so that a client loads only what it displays."""
    target = Output(spark, output)
    export_ranks(
        wide_cells(EditMatrix.read(spark, folder, params), [NEAR, FAR]), target, params
    )
    packed_values = read_positional(
        spark, (target / RANK_EXPORTS).current(), "packed int"
    )
    return packed_values.withColumnRenamed("export", "output_name")


def decode_published_tops(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    params: Params = DEFAULTS,
) -> DataFrame:
    """Publish the three positional exports, then validate and decode them from the files alone."""
    matrix = EditMatrix.read(spark, folder, params)
    target = Output(spark, output)
    wide = stage(wide_cells(matrix, [NEAR, FAR]))
    run_concurrently(
        spark,
        partial(export_pages, matrix.pages, target),
        *(
            partial(export_packed, wide, variant, target, params)
            for variant in PACKED_TABLES
        ),
    )
    return decode_exports(target, params).drop("packed")


def wide_cells(matrix: EditMatrix, variants: Sequence[str]) -> DataFrame:
    """Pivot the packed lists to one row per page, the source for all published list formats."""
    return pivot_packed_cells(
        matrix.codes(*variants), variants, matrix.shape.pages, matrix.params
    )


def export_pages(pages: DataFrame, output: Output) -> None:
    """Publish (title, lat, lng) as a positional export."""
    export_df = pages.selectExpr("page - 1 as pos", "title", "lat", "lng")
    (output / PAGE_EXPORT).publish(partial(write_positional, export_df))


def store_wide(wide: DataFrame, output: Output, params: Params) -> DataFrame:
    """Publish the near lists as a table with separate score code and neighbor columns."""
    ranks = published_ranks(params)
    codes = (unpack_code(f"{NEAR}{rank}").alias(f"sim{rank}") for rank in ranks)
    neighbors = (
        unpack_neighbor(f"{NEAR}{rank}").alias(f"page{rank}") for rank in ranks
    )
    return (output / WIDE_TABLE).write_table(wide.select("page", *codes, *neighbors))


def export_packed(
    wide: DataFrame, variant: str, output: Output, params: Params
) -> None:
    """Publish one variant as both a table keyed by page and a positional export."""
    rank_columns = (f"{variant}{rank} as ps{rank}" for rank in published_ranks(params))
    table = (output / PACKED_TABLES[variant]).write_table(
        wide.selectExpr("page", *rank_columns)
    )
    export_df = table.withColumnRenamed("page", "pos")
    (output / f"{PACKED_TABLES[variant]}.noindex").publish(
        partial(write_positional, export_df)
    )


def export_ranks(wide: DataFrame, output: Output, params: Params) -> None:
    """Publish all rank exports as one version, so clients never mix ranks from different runs."""
    exports = {
        f"{name}.ps{rank}": {f"ps{rank}": f"{variant}{rank}"}
        for variant, name in PACKED_TABLES.items()
        for rank in published_ranks(params)
    }
    export_df = wide.withColumnRenamed("page", "pos")
    (output / RANK_EXPORTS).publish(
        partial(write_positional, export_df, exports=exports)
    )


def read_pages(output: Output) -> DataFrame:
    """Read the current page export as (pos, title, lat, lng)."""
    path = (output / PAGE_EXPORT).current()
    return read_positional(
        output.spark, path, "title string, lat float, lng float"
    ).drop("export")


def read_packed(output: Output, variant: str, params: Params = DEFAULTS) -> DataFrame:
    """Read a variant's current packed export as (pos, ps20, ..., ps1)."""
    path = (output / f"{PACKED_TABLES[variant]}.noindex").current()
    schema = ", ".join(f"ps{rank} int" for rank in published_ranks(params))
    return read_positional(output.spark, path, schema).drop("export")


def decode_exports(output: Output, params: Params = DEFAULTS) -> DataFrame:
    """Decode exports to one row per neighbor. Raises InconsistentExportError on a mismatch."""
    exports = [read_pages(output).selectExpr("'pages' as variant", "*")] + [
        read_packed(output, variant, params).selectExpr(f"'{variant}' as variant", "*")
        for variant in PACKED_TABLES
    ]
    exports_df = stage(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), exports)
    )
    _check_exports(exports_df, params)

    pages = exports_df.filter("variant = 'pages'").withColumn(
        "page", F.expr("int(pos + 1)")
    )
    neighbors = pages.selectExpr(
        "page as neighbor",
        "title as neighbor_title",
        "lat as neighbor_lat",
        "lng as neighbor_lng",
    )
    lists = exports_df.filter("variant != 'pages'").drop("title", "lat", "lng")
    enriched = lists.selectExpr("*", "int(pos) as page").join(
        pages.select("page", "title"), "page"
    )
    return lookup_join(unpack_cells(enriched, params), neighbors, "neighbor").select(
        "variant",
        "page",
        "rank",
        "neighbor",
        "code",
        "packed",
        decode_score("code", params.code_base).alias("score_estimate"),
        "title",
        "neighbor_title",
        "neighbor_lat",
        "neighbor_lng",
    )


def _check_exports(exports_df: DataFrame, params: Params) -> None:
    rank_columns = ", ".join(f"ps{rank}" for rank in published_ranks(params))
    summaries = (
        exports_df.selectExpr(
            "variant", "pos", f"array_remove(array({rank_columns}), 0) as filled"
        )
        .groupBy("variant")
        .agg(
            F.expr("count(*) as length"),
            F.expr(
                "count(distinct pos) = count(*) and max(pos) = count(*) - 1 as is_gapless"
            ),
            F.expr("min(if(size(filled) > 0, pos, null)) as first_listing"),
            unpack_neighbor("min(array_min(filled))").alias("lowest"),
            unpack_neighbor("max(array_max(filled))").alias("highest"),
        )
    )
    summary_by_variant = {summary.variant: summary for summary in summaries.collect()}
    for name, summary in summary_by_variant.items():
        if not summary.is_gapless:
            raise InconsistentExportError(
                f"the files of the {name} export leave a gap or overlap"
            )
    page_count = (
        summary_by_variant["pages"].length if "pages" in summary_by_variant else 0
    )
    for variant in PACKED_TABLES:
        summary = summary_by_variant.get(variant)
        if summary is None or summary.length != page_count + 1:
            raise InconsistentExportError(
                f"the {variant} export needs one row more than the {page_count} pages"
            )
        if summary.first_listing == 0:
            raise InconsistentExportError(f"row 0 of the {variant} export is not empty")
        if (
            summary.lowest is not None
            and not 1 <= summary.lowest <= summary.highest <= page_count
        ):
            raise InconsistentExportError(
                f"the {variant} export lists a neighbor outside the page export"
            )


def _publish_packed(matrix: EditMatrix, variant: str, output: Output) -> DataFrame:
    export_packed(wide_cells(matrix, [variant]), variant, output, matrix.params)
    return read_packed(output, variant, matrix.params)
