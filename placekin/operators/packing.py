"""Published format of the neighbor lists: score codes, packed cells and one wide row per page."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekin.functions.codes import (
    encode_score,
    pack_cell,
    unpack_code,
    unpack_neighbor,
)
from placekin.params import Params


def encode(neighbors: DataFrame, params: Params) -> DataFrame:
    """Return (variant, page, rank, neighbor, code, packed); the last three are 0 if the score is too low."""
    return neighbors.withColumn("code", encode_score("score", params.code_base)).select(
        "variant",
        "page",
        "rank",
        F.expr("if(code = 0, 0, neighbor) as neighbor"),
        "code",
        pack_cell("neighbor", "code").alias("packed"),
    )


def published_ranks(params: Params) -> range:
    """Return the ranks in published column order, from worst to best."""
    return range(params.neighbors, 0, -1)


def pivot_packed_cells(
    codes: DataFrame, variants: Sequence[str], page_count: int, params: Params
) -> DataFrame:
    """Pivot to one row per page, starting at 0, with a packed cell or 0 in each <variant><rank> column."""
    all_pages = codes.sparkSession.range(page_count + 1).selectExpr("int(id) as page")
    pivot_exprs = (
        f"max(if(rank = {rank} and variant = '{variant}', packed, 0)) as {variant}{rank}"
        for variant in variants
        for rank in published_ranks(params)
    )
    padded = codes.unionByName(all_pages, allowMissingColumns=True)
    return padded.groupBy("page").agg(*map(F.expr, pivot_exprs))


def unpack_cells(packed_rows: DataFrame, params: Params) -> DataFrame:
    """Unpivot the ps<rank> columns into one row per non-zero cell, with rank, neighbor and code."""
    ranks = published_ranks(params)
    stack_args = ", ".join(f"{rank}, ps{rank}" for rank in ranks)
    id_cols = [
        name
        for name in packed_rows.columns
        if name not in {f"ps{rank}" for rank in ranks}
    ]
    return (
        packed_rows.selectExpr(
            *id_cols, f"stack({len(ranks)}, {stack_args}) as (rank, packed)"
        )
        .filter("packed != 0")
        .withColumns(
            {"neighbor": unpack_neighbor("packed"), "code": unpack_code("packed")}
        )
    )
