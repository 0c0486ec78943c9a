"""Partitions the page-by-user matrix's product with its transpose into task-sized tiles.

Pages are assigned round-robin to *blocks* of bounded size. A tile pairs the pages of one block with
their candidate neighbors. It receives the cells of only those users who edited on both sides, which
is enough to compute every dot product locally. A task keeps the block in memory and streams the
neighbors in *slices*, so its memory use is independent of the neighbor count. Each slice is matched
against one *part* of the block at a time, so the search arrays never cover the whole block.

Each cell is shuffled once to its own block, and once as a neighbor to every block in which its user
has a page. Only when a hot page would skew most cells to one task are the neighbors partitioned
into several *strands*, with one tile per block and strand.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placekin.operators.joins import lookup_join
from placekin.operators.ranking import top_per_group
from placekin.operators.staging import stage_table
from placekin.operators.tile_search import Side, Tile
from placekin.session import task_count

# Maximum number of a strand's cells that one task holds as its block.
STRAND_CELLS_SETTING = "spark.placekin.strandCells"
STRAND_CELLS = 2_000_000

# A task also holds its pages' neighbor lists, so each page counts as at least this many cells.
MIN_PAGE_CELLS = 8

# Minimum block size when splitting strands into blocks to keep all cores busy.
MIN_BLOCK_CELLS = 8192

# A slice ends at the first page boundary after this many cells, regardless of block size.
SLICE_CELLS = 150_000

# Block cells linked to a slice are searched in parts of about this size, split at page boundaries.
PART_CELLS = 100_000


class MatrixShape(NamedTuple):
    """The page count, cell count and maximum number of cells per page."""

    pages: int
    cells: int
    widest: int

    @classmethod
    def measure(cls, page_totals: DataFrame) -> "MatrixShape":
        """Compute the shape from a DataFrame with one row per page and a `users` count."""
        stats = page_totals.selectExpr(
            "count(*)", "sum(users)", "max(users)"
        ).collect()[0]
        return cls(*(value or 0 for value in stats))


class Grid(NamedTuple):
    """Assigns page p to strand p % strands and block p % blocks; each block is in one strand."""

    strands: int
    blocks: int

    @classmethod
    def fit(cls, spark: SparkSession, shape: MatrixShape) -> "Grid":
        """Size the grid for a matrix using the session's parallelism and configuration."""
        return cls.for_cores(
            shape, spark.sparkContext.defaultParallelism, _strand_cells(spark)
        )

    @classmethod
    def for_cores(
        cls, shape: MatrixShape, cores: int, strand_cells: int = STRAND_CELLS
    ) -> "Grid":
        """Use as few strands as skew allows, and enough blocks for memory and one tile per core."""
        num_pages, num_cells, max_page_cells = shape
        if not num_cells:
            return cls(1, 1)
        tiles = min(cores, num_cells / MIN_BLOCK_CELLS)
        # A page with more than a tile's share of the cells would skew most of a strand to one task.
        strands = max(
            math.ceil(min(tiles * max_page_cells / num_cells, math.isqrt(int(tiles)))),
            1,
        )
        min_blocks = strands * math.ceil(tiles / strands**2)
        effective_cells = max(num_cells, MIN_PAGE_CELLS * num_pages)
        return cls(
            strands, min_blocks * math.ceil(effective_cells / strand_cells / min_blocks)
        )


class PageVectors(NamedTuple):
    """Sparse vectors as (user_key, page, weight, unit), plus (lat, lng) if distance is needed.

    `unit` is the weight divided by the L2 norm of its page's vector. A neighbor's score is the sum
    over shared users of the page's weight times the neighbor's unit, which gives the same ranking
    as cosine similarity. A page with null weights gets no neighbor list, and a page with null units
    is never a neighbor. Columns named own_* are passed through with the weights.
    """

    cells: DataFrame
    grid: Grid


# Callback taking a block's sorted pages and one `Tile` per block part and neighbor slice.
TileWork = Callable[[np.ndarray, Iterator[Tile]], Iterable[dict[str, np.ndarray]]]


def map_tiles(vectors: PageVectors, work: TileWork, schema: str) -> DataFrame:
    """Run `work` on every tile and return the columns that it yields."""
    strands, blocks = vectors.grid
    if strands > 1:
        return _apply_to_tiles(
            _explode_cells(shares_across_strands(vectors)),
            strands * blocks,
            work,
            schema,
        )
    return _apply_to_tiles(cells_by_block(vectors.cells, blocks), blocks, work, schema)


def map_top_candidates(
    vectors: PageVectors, champions: int, work: TileWork, schema: str
) -> DataFrame:
    """Like `map_tiles`, but limit neighbors to each user's top `champions` pages by unit weight.

    All candidates for a page are in one tile, so the cost is linear in the cell count for any grid.
    """
    cells, (strands, blocks) = vectors
    own_agg, others_agg = _side_aggregates(cells)
    top_cells = top_per_group(
        cells.where("unit > 0"), "user_key", "float(unit) desc, page", champions
    )
    num_tiles = max(blocks, strands * champions // 4)
    grouped = cells.where("weight > 0").groupBy(
        "user_key", F.expr(f"page % {num_tiles} as tile")
    )
    user_cells = lookup_join(
        grouped.agg(own_agg), top_cells.groupBy("user_key").agg(others_agg), "user_key"
    )
    return _apply_to_tiles(_explode_cells(user_cells), num_tiles, work, schema)


def cells_by_block(cells: DataFrame, num_blocks: int) -> DataFrame:
    """Assign each weight to its block's `tile` and replicate each unit to all blocks of its `user`.

    If no two of the user's pages share a block, a unit skips its own block, where it has no match.
    """
    coord_cols, own_cols = _extra_columns(cells)
    cells = cells.select("user_key", "page", "weight", "unit", *coord_cols, *own_cols)
    cells = stage_table(cells, compact=True)
    user_blocks = cells.groupBy("user_key").agg(
        F.expr(
            f"collect_set(page % {num_blocks}) filter (where weight is not null) as blocks"
        ),
        F.expr(
            "count(weight) > 0 and count(unit) > 0 and min(page) < max(page) as is_linking"
        ),
        F.expr("count(*) as cells"),
    )
    users = user_blocks.where("is_linking").selectExpr(
        "user_key",
        "sort_array(blocks) as blocks",
        "size(blocks) = cells as is_scattered",
        "monotonically_increasing_id() as user",
    )
    own_block = f"array(nvl2(weight, page % {num_blocks}, null))"
    linked_blocks = (
        f"if(is_scattered, array_remove(blocks, page % {num_blocks}), blocks)"
    )
    targets = f"posexplode({own_block} || nvl2(unit, {linked_blocks}, array())) as (copy, tile)"
    return (
        lookup_join(cells, stage_table(users, compact=True), "user_key")
        # Replicated rows compress better when each user's rows are contiguous.
        .sortWithinPartitions("user", "page")
        .selectExpr("*", targets)
        .where("tile is not null")
        .selectExpr(
            "tile",
            "user",
            "page",
            "if(copy > 0, unit, null) as unit",
            *(
                f"if(copy = 0, {name}, null) as {name}"
                for name in ("weight", *own_cols)
            ),
            *coord_cols,
        )
    )


def _extra_columns(cells: DataFrame) -> tuple[list[str], list[str]]:
    """Return the coordinate columns (kept on both sides) and own_* columns (kept with weights)."""
    coord_cols = [name for name in ("lat", "lng") if name in cells.columns]
    return coord_cols, [name for name in cells.columns if name.startswith("own_")]


def _side_aggregates(cells: DataFrame) -> list[Column]:
    """Build the aggregate expressions that collect a user's cells into `own` and `others`."""
    coord_cols, own_cols = _extra_columns(cells)
    fields = {
        "own": ["weight", *coord_cols, *own_cols],
        "others": ["unit", *coord_cols],
    }
    return [
        F.collect_list(
            F.when(F.col(names[0]).isNotNull(), F.struct("page", *names))
        ).alias(side)
        for side, names in fields.items()
    ]


def _split_by_block(users: DataFrame, num_blocks: int) -> DataFrame:
    """Explode to one row per `block` in a user's `own` cells, filtering `own` to that block."""
    own_blocks = f"explode(array_distinct(transform(own, it -> it.page % {num_blocks}))) as block"
    block_cells = F.expr(f"filter(own, it -> it.page % {num_blocks} = block)")
    return users.selectExpr("*", own_blocks).withColumn("own", block_cells)


def shares_across_strands(vectors: PageVectors) -> DataFrame:
    """Assign each (user, strand) group of cells to its tiles, with a separate row for each side.

    This way no task has to hold all strands of a bot user, or their cross product.
    """
    cells, (num_strands, num_blocks) = vectors
    strand = F.expr(f"page % {num_strands} as strand")
    user_strands = stage_table(
        cells.groupBy("user_key", strand).agg(*_side_aggregates(cells))
    )
    own_blocks = f"array_distinct(transform(own, it -> it.page % {num_blocks}))"
    targets = user_strands.groupBy("user_key").agg(
        F.expr(f"flatten(collect_list({own_blocks})) as blocks"),
        F.expr("collect_list(strand) filter (where size(others) > 0) as strands"),
    )
    is_single_page = "size(array_union(own.page, others.page)) = 1 as is_lone"
    user_strands = lookup_join(
        user_strands.selectExpr("*", is_single_page), targets, "user_key"
    ).repartition(task_count(cells.sparkSession), "user_key", "strand")
    own_rows = _split_by_block(user_strands, num_blocks).withColumn(
        "strand", F.explode("strands")
    )
    neighbor_rows = user_strands.where("size(others) > 0").withColumn(
        "block", F.explode("blocks")
    )
    own, others = (
        df.where(f"not is_lone or block % {num_strands} != strand").selectExpr(
            f"strand * {num_blocks} + block as tile", "user_key", side
        )
        for df, side in ((own_rows, "own"), (neighbor_rows, "others"))
    )
    return own.unionByName(others, allowMissingColumns=True)


def _explode_cells(user_cells: DataFrame) -> DataFrame:
    """Explode each user's per-tile `own` and `others` arrays into the `cells_by_block` format."""
    own, others = (
        user_cells.schema[side].dataType.elementType.names for side in ("own", "others")
    )

    def pad_with_nulls(side: str, names: list[str]) -> str:
        fields = (
            f"'{name}', {f'it.{name}' if name in names else 'null'}"
            for name in all_fields
        )
        return f"coalesce(transform({side}, it -> named_struct({', '.join(fields)})), array())"

    all_fields = [*own, "unit"]
    inline_expr = (
        f"inline({pad_with_nulls('own', own)} || {pad_with_nulls('others', others)})"
    )
    return user_cells.selectExpr("tile", "user_key as user", inline_expr)


def _apply_to_tiles(
    cells: DataFrame, num_tiles: int, work: TileWork, schema: str
) -> DataFrame:
    """Run `work` per tile. Each cell needs `tile`, `user`, `page` and either `weight` or `unit`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    max_block_cells = _strand_cells(cells.sparkSession)
    slice_cells = min(SLICE_CELLS, max_block_cells)
    part_cells = min(PART_CELLS, max_block_cells)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block_tile = None
        for (tile, is_neighbor), group in groupby(
            _split_by_tile_and_side(batches), itemgetter(0)
        ):
            side_batches = map(itemgetter(1), group)
            if not is_neighbor:
                block_tile = tile
                block = pa.Table.from_batches(side_batches)
            elif tile == block_tile:
                slices = _slice_by_page(side_batches, slice_cells)
                for columns in work(
                    np.unique(block["page"]), _iter_tiles(block, slices, part_cells)
                ):
                    yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    # Tiles are evenly sized, so partitioning by tile ID balances better than hash partitioning.
    num_partitions = min(num_tiles, 4 * task_count(cells.sparkSession))
    # One composite key sorts much faster than three. High-numbered pages have few users, and
    # therefore the largest unit weights.
    sort_key = F.expr("shiftleft(2L * tile + int(weight is null), 32) - page")
    return (
        cells.repartitionById(num_partitions, "tile")
        .sortWithinPartitions(sort_key)
        .mapInArrow(process_partition, schema)
    )


def _split_by_tile_and_side(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """Split sorted batches by tile and side, yielding ((tile, is_neighbor), rows)."""
    for batch in batches:
        key = 2 * batch["tile"].to_numpy() + np.asarray(batch["weight"].is_null())
        starts = np.flatnonzero(np.diff(key, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            tile, is_neighbor = divmod(int(key[start]), 2)
            unused = ["tile", "weight" if is_neighbor else "unit"]
            # A batch arrives in a single buffer, so freeing the unused columns requires a copy.
            rows = pc.take(
                batch.drop_columns(unused),
                np.arange(start, end),
                memory_pool=_memory_pool(),
            )
            yield (tile, is_neighbor), rows


def _slice_by_page(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Rebatch cells sorted by page, splitting at the first page boundary after `size` cells."""
    buffered, count, last_page = [], 0, -1
    for batch in filter(len, batches):
        page, start = batch["page"].to_numpy(), 0
        boundaries = np.flatnonzero(np.diff(page, prepend=last_page))
        while (idx := boundaries.searchsorted(start + size - count)) < len(boundaries):
            yield pa.Table.from_batches([*buffered, batch[start : boundaries[idx]]])
            buffered = []
            count = 0
            start = int(boundaries[idx])
        buffered.append(batch[start:])
        count = count + len(batch) - start
        last_page = page[-1]
    if buffered:
        yield pa.Table.from_batches(buffered)


def _iter_tiles(
    block: pa.Table, slices: Iterator[pa.Table], part_cells: int = PART_CELLS
) -> Iterator[Tile]:
    """Lazily build a `Tile` per slice and part, holding no reference to the previous tile."""
    return chain.from_iterable(
        map(partial(_build_slice_tiles, block, part_cells), slices)
    )


def _build_slice_tiles(
    block: pa.Table, part_cells: int, others: pa.Table
) -> Iterator[Tile]:
    """Build tiles pairing a slice with the block cells whose users have another page in the slice.

    A hot page thus contributes only users shared with other pages, even when it is on both sides.
    """
    users = pc.dictionary_encode(
        others["user"].combine_chunks(_memory_pool()), memory_pool=_memory_pool()
    )
    own_user = pc.index_in(block["user"], users.dictionary, memory_pool=_memory_pool())
    encoded_block = block.drop_columns("user").append_column("user", own_user)
    other_user = users.indices.to_numpy()
    has_multiple_pages = np.bincount(other_user) > 1
    sample_page = np.empty(len(has_multiple_pages), int)
    sample_page[other_user] = others["page"]

    def filter_linked(cells: pa.RecordBatch) -> pa.RecordBatch:
        user = cells["user"].fill_null(-1).to_numpy()
        page = cells["page"].to_numpy()
        is_linked = (user >= 0) & (
            has_multiple_pages[user] | (sample_page[user] != page)
        )
        return pc.filter(cells, is_linked, memory_pool=_memory_pool())

    def build_tile(part: pa.Table) -> Tile:
        own = Side(part, part["user"])
        is_shared = np.isin(other_user, own.user, kind="table")
        shared = pc.filter(
            others.drop_columns("user"), is_shared, memory_pool=_memory_pool()
        )
        return Tile((own, Side(shared, other_user[is_shared])))

    return map(
        build_tile,
        _slice_by_page(map(filter_linked, encoded_block.to_batches()), part_cells),
    )


def _memory_pool() -> pa.MemoryPool:
    """Return the system allocator, so Arrow and NumPy can reuse each other's freed memory."""
    return pa.system_memory_pool()


def _strand_cells(spark: SparkSession) -> int:
    return int(spark.conf.get(STRAND_CELLS_SETTING, str(STRAND_CELLS)))
