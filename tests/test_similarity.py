"""Tests that page similarity results are independent of how the matrix is tiled."""

from itertools import groupby

import pytest

from placekin.operators import neighbors
from placekin.operators.neighbors import (
    aggregate_scores_by_distance,
    find_top_neighbors,
    build_variant_lists,
)
from placekin.operators.tiles import (
    STRAND_CELLS_SETTING,
    Grid,
    MatrixShape,
    PageVectors,
)
from placekin.params import DEFAULTS, FAR, NEAR, Params
from placekin.plans import encoding, similarity
from placekin.plans.snapshot import EditMatrix
from placekin.plans.tuning import BANDS_KM
from tests.compare import assert_matches_reference, assert_same_rows, reference_rows
from tests.wiki import BOT, write_tables


def test_scores_are_normalised_by_neighbor_norm_only(spark):
    page_vectors = {1: (0.1, 0.9), 2: (0.1, 0.3), 3: (0.9, 0.1), 4: (0.3, 0.1)}
    cells = [
        (user, page, weight, weight / (x * x + y * y) ** 0.5)
        for page, (x, y) in page_vectors.items()
        for user, weight in zip("xy", (x, y))
    ]
    df = spark.createDataFrame(
        cells, "user_key string, page int, weight double, unit double"
    )
    rows = (
        find_top_neighbors(PageVectors(df, Grid(2, 2)), 20)
        .filter("page <= 2")
        .collect()
    )
    assert sorted(
        (row.page, row.rank, row.neighbor, round(row.score, 6)) for row in rows
    ) == [
        (1, 1, 2, 0.885438),
        (1, 2, 4, 0.379473),
        (1, 3, 3, 0.198777),
        (2, 1, 1, 0.309208),
        (2, 2, 4, 0.189737),
        (2, 3, 3, 0.132518),
    ]


@pytest.mark.parametrize("grid", [Grid(1, 5), Grid(3, 6), Grid(7, 7)], ids=str)
def test_results_are_independent_of_grid(spark, odd_wiki, grid):
    vectors = EditMatrix.read(spark, odd_wiki).vectors(located=True)._replace(grid=grid)
    neighbors_df = build_variant_lists(vectors, [NEAR, FAR], DEFAULTS)
    assert_matches_reference(neighbors_df.toArrow(), "both_lists", odd_wiki)
    totals_df = aggregate_scores_by_distance(vectors, BANDS_KM)
    assert_matches_reference(totals_df.toArrow(), "similarity_by_distance", odd_wiki)


@pytest.mark.parametrize("grid", [Grid(1, 3), Grid(2, 2)], ids=str)
def test_distances_from_inline_coordinates_match_page_table_join(
    spark, settings, odd_wiki, grid
):
    matrix = EditMatrix.read(spark, odd_wiki)
    vectors = matrix.vectors(located=True)._replace(grid=grid)
    with settings({STRAND_CELLS_SETTING: "100"}):
        neighbors_df = find_top_neighbors(vectors, 20, (0, 500), placed=True)
        inline_distances_df = neighbors.with_distance(neighbors_df, matrix.places)
        without_coords_df = inline_distances_df.selectExpr(
            "page", "neighbor", "km as carried"
        )
        rows = neighbors.with_distance(without_coords_df, matrix.places).collect()
    assert {row.km is None for row in rows} == {True, False}
    assert [row.carried for row in rows] == [row.km for row in rows]


@pytest.mark.parametrize(
    "job", [similarity.cosine_pairs, similarity.approx_editor_overlap]
)
def test_finds_pairs_across_strands(spark, settings, sample_wiki, job):
    with settings({STRAND_CELLS_SETTING: "2000"}):
        assert_matches_reference(
            job(spark, sample_wiki).toArrow(), job.__name__, sample_wiki
        )


@pytest.mark.parametrize(
    "cells, widest, cores, grid",
    [
        (0, 0, 8, Grid(1, 1)),
        (500, 400, 8000, Grid(1, 1)),
        (10**6, 1000, 8, Grid(1, 8)),
        (10**6, 333_333, 64, Grid(8, 8)),
        (10**7, 1000, 100, Grid(1, 100)),
        (10**9, 1000, 8000, Grid(1, 8000)),
        (4 * 10**7, 1000, 12, Grid(1, 24)),
    ],
)
def test_grid_scales_with_matrix_size_cores_and_page_skew(cells, widest, cores, grid):
    assert Grid.for_cores(MatrixShape(cells // 10, cells, widest), cores) == grid


@pytest.mark.parametrize("pages", [10**6, 24 * 10**6, 10**9])
@pytest.mark.parametrize("users_per_page", [1, 3])
def test_pages_per_block_are_bounded_for_sparse_matrices(pages, users_per_page):
    grid = Grid.for_cores(
        MatrixShape(pages, pages * users_per_page, users_per_page), 12
    )
    assert pages / grid.blocks <= 250_000


def test_pages_per_task_are_bounded_with_both_variants(
    spark, settings, monkeypatch, tmp_path
):
    # Each synthetic page has a single user.
    pages = range(1, 401)
    revisions = [
        (page, str(page), "0", None, f"User{page % 9}", None, None, 1) for page in pages
    ]
    coords = [(str(page), None, page / 10, page / 5) for page in pages]
    wiki = write_tables(tmp_path / "stubs", coords=coords, revisions=revisions)
    map_tiles = neighbors.map_tiles

    def map_tiles_with_size_check(vectors, tile_fn, schema):
        def run_with_size_check(block, slices):
            if len(block) > 50:
                raise MemoryError(f"the lists of {len(block)} pages at once")
            return tile_fn(block, slices)

        return map_tiles(vectors, run_with_size_check, schema)

    monkeypatch.setattr(neighbors, "map_tiles", map_tiles_with_size_check)
    with settings({STRAND_CELLS_SETTING: "400"}):
        assert_matches_reference(
            encoding.log_codes(spark, wiki).toArrow(), "log_codes", wiki
        )


def test_bot_gives_no_neighbors_at_weight_cutoff_and_ties_just_before_it(
    spark, tmp_path
):
    pages = range(10_000, 37_615)
    coords = [(str(page), None, None, None) for page in pages]
    bot_edits = [(page, str(page), "0", None, *BOT, 1) for page in pages]
    zero_weight_wiki = write_tables(
        tmp_path / "faded", coords=coords, revisions=bot_edits
    )
    assert similarity.similar_pages(spark, zero_weight_wiki).isEmpty()

    low_weight_wiki = write_tables(
        tmp_path / "kept", coords=coords, revisions=bot_edits[1:]
    )
    df = similarity.similar_pages(spark, low_weight_wiki)
    ties_ranked_by_id = "score > 0 and neighbor = rank + int(rank >= page)"
    assert tuple(df.selectExpr("count(*)", f"every({ties_ranked_by_id})").first()) == (
        552_280,
        True,
    )


def test_shorter_neighbor_lists_are_prefixes_of_longer_ones(spark, odd_wiki):
    top_rows = similarity.similar_pages(spark, odd_wiki, Params(neighbors=3)).collect()
    all_rows = reference_rows("similar_pages", odd_wiki)
    assert_same_rows(top_rows, [row.values() for row in all_rows if row["rank"] <= 3])


def test_approximate_search_has_high_recall_and_exact_scores(spark, sample_wiki):
    pairs = reference_rows("pair_scores", sample_wiki)
    scores = {(row["page"], row["neighbor"]): row["score"] for row in pairs}
    exact = {
        (row["page"], row["neighbor"])
        for row in reference_rows("similar_pages", sample_wiki)
    }
    approx = similarity.approx_similar_pages(spark, sample_wiki).collect()
    assert all(
        row.score == pytest.approx(scores[row.page, row.neighbor]) for row in approx
    )
    assert len(exact & {(row.page, row.neighbor) for row in approx}) >= 0.95 * len(
        exact
    )
    by_score = sorted(
        approx, key=lambda row: (row.page, -round(row.score, 12), row.neighbor)
    )
    for _, rows in groupby(by_score, lambda row: row.page):
        ranks = [row.rank for row in rows]
        assert ranks == list(range(1, 21))[: len(ranks)]


@pytest.mark.parametrize("strand_cells", ["2000000", "150"])
def test_identical_pages_outside_champion_lists_are_mutual_neighbors(
    spark, settings, tmp_path, strand_cells
):
    # Three synthetic users share pages 1 and 2; each is the only editor of 130 higher-weight pages.
    edits = [
        (user, page) for user in (1, 2, 3) for page in (1, 2, *range(2 + user, 393, 3))
    ]
    revisions = [
        (revision_id, str(page), "0", None, f"User{user}", str(user), None, 1)
        for revision_id, (user, page) in enumerate(edits)
    ]
    coords = [(str(page), None, None, None) for page in range(1, 393)]
    wiki = write_tables(tmp_path / "twins", coords=coords, revisions=revisions)
    with settings({STRAND_CELLS_SETTING: strand_cells}):
        result = similarity.approx_similar_pages(spark, wiki).toArrow()
    top_neighbor = {
        row["page"]: row["neighbor"] for row in result.to_pylist() if row["rank"] == 1
    }
    assert (top_neighbor[1], top_neighbor[2]) == (2, 1)
    assert_matches_reference(result, "similar_pages", wiki)


def test_approximate_search_is_independent_of_grid(spark, sample_wiki):
    vectors = EditMatrix.read(spark, sample_wiki).vectors()
    single_tile_rows, multi_tile_rows = (
        neighbors.find_neighbors_with_pruning(
            vectors._replace(grid=grid), 20, champions=24
        ).collect()
        for grid in (Grid(1, 1), Grid(4, 8))
    )
    assert_same_rows(single_tile_rows, multi_tile_rows)


def test_candidate_count_stays_close_to_result_size_with_many_strands(
    spark, sample_wiki
):
    vectors = (
        EditMatrix.read(spark, sample_wiki)
        .vectors(located=True)
        ._replace(grid=Grid(16, 16))
    )
    candidates = neighbors.find_candidates(vectors, 20, (0, 500)).collect()
    reference = reference_rows("both_lists", sample_wiki)
    expected = {
        (500 * (row["variant"] == FAR), row["page"], row["neighbor"])
        for row in reference
    }
    assert expected <= {(row.min_km, row.page, row.neighbor) for row in candidates}
    assert len(candidates) <= 1.5 * len(reference)
