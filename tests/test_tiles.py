"""Tests that processing candidates in slices bounds task memory without changing the results."""

import tracemalloc
import weakref

import numpy as np
import pyarrow as pa
import pytest

from placekin.operators import neighbors, tiles
from placekin.operators.neighbors import find_top_neighbors
from placekin.operators.tile_search import SearchCriteria
from placekin.operators.tiles import STRAND_CELLS_SETTING, Grid, PageVectors
from tests.compare import assert_same_rows
from tests.test_tile_search import brute_force, normalise_rows


@pytest.mark.parametrize("grid", [Grid(1, 1), Grid(1, 40), Grid(2, 2)], ids=str)
def test_search_with_bounded_candidate_slices_matches_brute_force(
    spark, settings, grid
):
    rng = np.random.default_rng(1)
    weights = np.log1p(
        rng.random((400, 6)) < [1, 0.6, 0.3, 0.1, 0.05, 0.02], dtype=float
    )
    weights *= [1e-14, 1e-3, 1e-3, 0.1, 1, 1]
    unit_vectors = normalise_rows(weights)
    cells = [
        (str(user), page, float(weights[page, user]), float(unit_vectors[page, user]))
        for page, user in np.argwhere(weights).tolist()
    ]
    df = spark.createDataFrame(
        cells, "user_key string, page int, weight double, unit double"
    )
    max_cells = len(cells) // 4 + weights.shape[1]

    def make_size_checked_filter(tile):
        if len(tile.others.slot) > max_cells:
            raise MemoryError(f"{len(tile.others.slot)} cells of neighbors at once")
        return lambda row, column: row >= 0

    with settings({STRAND_CELLS_SETTING: "50"}):
        result_df = find_top_neighbors(
            PageVectors(df, grid), 20, eligible=make_size_checked_filter
        )
        rows = result_df.select("page", "neighbor", "score", "rank").collect()
    assert_same_rows(rows, brute_force(weights, SearchCriteria(20)))


def test_pages_skip_own_block_unless_user_has_another_page_in_it(spark):
    cross_block = [("apart", 0, 1.0), ("apart", 1, 1.0)]
    same_block = [("together", 2, 1.0), ("together", 6, 1.0)]
    single_query = [("one asks", 3, 1.0), ("one asks", 7, None)]
    schema = "user_key string, page int, weight double"
    df = spark.createDataFrame(
        cross_block + same_block + single_query, schema
    ).selectExpr("*", "1D as unit")
    candidates_df = (
        tiles.cells_by_block(df, 4).filter("unit is not null").select("page", "tile")
    )
    assert_same_rows(
        candidates_df.collect(), [(0, 1), (1, 0), (2, 2), (6, 2), (3, 3), (7, 3)]
    )


@pytest.mark.parametrize("batch_rows", [1, 2, 5, 100])
def test_page_cells_are_never_split_across_slices(batch_rows):
    cells = pa.table({"page": [9, 9, 8, 7, 7, 7, 7, 7, 6, 5, 4, 4, 0]})
    slices = tiles._slice_by_page(iter(cells.to_batches(batch_rows)), 3)
    assert [rows["page"].to_pylist() for rows in slices] == [
        [9, 9, 8],
        [7] * 5,
        [6, 5, 4, 4],
        [0],
    ]


def test_slice_is_released_before_next_is_read():
    pages = np.arange(30)
    block, candidates = (
        pa.table({"user": pages % 2, "page": pages, col: np.ones(30)})
        for col in ("weight", "unit")
    )
    live_tiles = weakref.WeakSet()
    live_tile_counts = []

    def iter_slices():
        for start in (0, 10, 20):
            live_tile_counts.append(len(live_tiles))
            yield candidates[start : start + 10]

    def make_tracking_filter(tile):
        live_tiles.add(tile)
        return lambda row, column: column < tile.width

    batches = neighbors._top_neighbors_in_tile(
        pages, tiles._iter_tiles(block, iter_slices()), 20, [0], make_tracking_filter
    )
    assert sum(len(batch["page"]) for batch in batches) == 30 * 14
    assert live_tile_counts == [0, 0, 0]


def make_cells_df(spark, weights):
    unit_vectors = normalise_rows(weights)
    cells = [
        (user, page, float(weights[page, user]), float(unit_vectors[page, user]))
        for page, user in np.argwhere(weights).tolist()
    ]
    return spark.createDataFrame(
        cells, "user_key long, page int, weight double, unit double"
    )


@pytest.mark.parametrize("grid", [Grid(1, 1), Grid(1, 3), Grid(2, 2)], ids=str)
def test_search_with_bounded_block_chunks_matches_brute_force(spark, settings, grid):
    rng = np.random.default_rng(2)
    weights = rng.integers(1, 4, (400, 5)) * (
        rng.random((400, 5)) < [1, 0.6, 0.3, 0.05, 0.01]
    )

    def make_size_checked_filter(tile):
        if len(tile.own.slot) >= 50 + 5:
            raise MemoryError(f"{len(tile.own.slot)} cells of the block at once")
        return lambda row, column: row >= 0

    vectors = PageVectors(make_cells_df(spark, weights), grid)
    with settings({STRAND_CELLS_SETTING: "50"}):
        result_df = find_top_neighbors(vectors, 20, eligible=make_size_checked_filter)
        rows = result_df.select("page", "neighbor", "score", "rank").collect()
    assert_same_rows(rows, brute_force(weights, SearchCriteria(20)))


def test_both_tile_sides_stay_bounded_with_skewed_page(spark, settings):
    # Each synthetic user edits page 0 and one other page, so half form a pair within its block.
    users = np.arange(2000)
    weights = np.zeros((401, len(users)))
    weights[0], weights[1 + users % 400, users] = np.random.default_rng(3).uniform(
        1, 2, (2, 2000)
    )

    def make_size_checked_filter(tile):
        for side in (tile.own, tile.others):
            if len(side.slot) > 250:
                raise MemoryError(f"{len(side.slot)} cells on one side")
        return lambda row, column: row >= 0

    vectors = PageVectors(make_cells_df(spark, weights), Grid(1, 2))
    with settings({STRAND_CELLS_SETTING: "100"}):
        result_df = find_top_neighbors(vectors, 20, eligible=make_size_checked_filter)
        rows = result_df.select("page", "neighbor", "score", "rank").collect()
    assert_same_rows(rows, brute_force(weights, SearchCriteria(20)))


def test_skips_slice_without_candidate_pairs():
    block, candidates = (
        pa.table({"user": [1, 2], "page": [7, 7], col: [1.0, 1.0]})
        for col in ("weight", "unit")
    )
    assert not list(tiles._iter_tiles(block, iter([candidates])))


def test_split_batches_do_not_retain_source_buffer():
    cells = {"tile": [0, 0], "page": [1, 2], "weight": [0.5, None], "unit": [None, 1.0]}
    batch = pa.record_batch(cells)
    buffer = np.array(batch.serialize())
    buffer_ref = weakref.ref(buffer)
    splits = list(
        tiles._split_by_tile_and_side(
            iter([pa.ipc.read_record_batch(pa.py_buffer(buffer), batch.schema)])
        )
    )
    del buffer
    assert buffer_ref() is None
    assert [rows.to_pylist() for _, rows in splits] == [
        [{"page": 1, "weight": 0.5}],
        [{"page": 2, "unit": 1.0}],
    ]


def test_slice_size_is_independent_of_block_size(spark, monkeypatch):
    rng = np.random.default_rng(4)
    weights = rng.integers(1, 4, (400, 5)) * (
        rng.random((400, 5)) < [1, 0.6, 0.3, 0.05, 0.01]
    )

    def make_size_checked_filter(tile):
        if len(tile.others.slot) >= 50 + 5:
            raise MemoryError(f"{len(tile.others.slot)} cells of neighbors at once")
        return lambda row, column: row >= 0

    monkeypatch.setattr(tiles, "SLICE_CELLS", 50)
    vectors = PageVectors(make_cells_df(spark, weights), Grid(1, 1))
    result_df = find_top_neighbors(vectors, 20, eligible=make_size_checked_filter)
    rows = result_df.select("page", "neighbor", "score", "rank").collect()
    assert_same_rows(rows, brute_force(weights, SearchCriteria(20)))


def test_merging_one_neighbor_per_page_allocates_less_than_top_k_arrays():
    pages = np.arange(100_000)
    top_neighbors = neighbors._TopNeighbors(pages, 20)
    ones = np.ones_like(pages)
    candidate_batches = [
        {"page": pages, "rank": ones, "neighbor": pages + offset, "score": score * ones}
        for offset, score in [(2, 0.5), (3, 0.7), (1, 0.5)]
    ]
    tracemalloc.start()
    try:
        for batch in candidate_batches:
            top_neighbors.admit(batch)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < top_neighbors.score.nbytes + top_neighbors.neighbor.nbytes
    assert (top_neighbors.neighbor[:, :3] - pages[:, None] == [3, 1, 2]).all()
    assert (top_neighbors.score == [0.7, 0.5, 0.5, *[-1] * 17]).all()
