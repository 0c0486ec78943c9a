"""Tests comparing the pruned search within a tile with a brute-force matrix product."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placekin.operators import tile_search
from placekin.operators.tile_search import SearchCriteria, Probe, Tile, search
from tests.compare import assert_same_rows


def normalise_rows(weights):
    return weights / np.linalg.norm(weights, axis=1, keepdims=True).clip(min=1e-300)


def make_tile(weights):
    unit_vectors = normalise_rows(weights)
    cells = [
        [
            {"page": p, "weight": weights[p, user], "unit": unit_vectors[p, user]}
            for p in pages
        ]
        for user, pages in enumerate(map(np.flatnonzero, weights.T))
    ]
    return Tile(pa.table({"own": cells, "others": cells}))


def run_search(weights, criteria, mask=None):
    tile = make_tile(weights)

    def is_eligible(row, column):
        return mask[tile.own.pages[row], tile.others.pages[column]]

    batches = search(tile, criteria, None if mask is None else is_eligible)
    return [
        row for batch in batches for row in zip(*(c.tolist() for c in batch.values()))
    ]


def brute_force(weights, criteria, mask=True):
    scores = weights @ normalise_rows(weights).T * mask
    np.fill_diagonal(scores, 0)
    rows = []
    for page, row in enumerate(scores.tolist()):
        candidates = [
            i for i, score in enumerate(row) if score > 0 and score >= criteria.floor
        ]
        top_k = sorted(candidates, key=lambda neighbor: -round(row[neighbor], 12))[
            : criteria.limit
        ]
        rows += [
            (page, neighbor, row[neighbor], rank)
            for rank, neighbor in enumerate(top_k, 1)
        ]
    return rows if criteria.limit else [row[:3] for row in rows]


@st.composite
def matrices(draw):
    """Generate page-by-user weight matrices with many ties.

    User columns range from sparse to dense, and weights from large to below the bucketed range.
    """
    rng = np.random.default_rng(draw(st.integers(0, 2**32)))
    pages = draw(st.sampled_from([2, 30, 33, 140, 300]))
    density = st.sampled_from([0.02, 0.2, 0.7, 1])
    scale = st.sampled_from([1, 1e-3, 1e-6, 1e-12, 1e-40])
    users = draw(st.lists(st.tuples(density, scale), min_size=1, max_size=12))
    edits = [
        (rng.random(pages) < density) * rng.geometric(0.7, pages)
        for density, _ in users
    ]
    weights = np.log1p(edits).T * [scale for _, scale in users]
    weights[0, 0] = np.log(2) * users[0][1]
    return weights


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(matrices(), st.sampled_from([1, 20, 200]), st.sampled_from([1, 0.5, 0.05]))
def test_top_neighbors_match_brute_force(weights, limit, eligible_fraction):
    mask = np.random.default_rng(0).random((len(weights),) * 2) < eligible_fraction
    criteria = SearchCriteria(limit=limit)
    assert_same_rows(
        run_search(weights, criteria, mask), brute_force(weights, criteria, mask)
    )


@settings(max_examples=40, deadline=None, derandomize=True, database=None)
@given(matrices(), st.sampled_from([0.41, 0.93]))
def test_finds_all_pairs_above_min_score(weights, min_score):
    unit_vectors = normalise_rows(weights)
    criteria = SearchCriteria(floor=min_score)
    assert_same_rows(
        run_search(unit_vectors, criteria), brute_force(unit_vectors, criteria)
    )


@settings(
    max_examples=30, deadline=None, derandomize=True, database=None, phases=["generate"]
)
@given(matrices(), st.sampled_from([1, 7, 20, 45]))
def test_per_page_cutoff_is_inclusive(weights, cutoff_rank):
    pages = make_tile(weights).own.pages
    rows = run_search(weights, SearchCriteria(limit=cutoff_rank))
    entries = {
        page: (score, neighbor)
        for page, neighbor, score, rank in rows
        if rank == cutoff_rank
    }
    cutoffs = np.array([entries.get(page, (0, np.inf)) for page in pages]).T
    assert_same_rows(
        run_search(weights, SearchCriteria(20, bars=tuple(cutoffs))),
        [x for x in rows if x[3] <= 20],
    )


def test_negative_min_score_returns_all_pairs():
    assert len(run_search(np.ones((60, 2)), SearchCriteria(floor=-1e-9))) == 60 * 59


def test_large_scores_do_not_overflow_ranking():
    weights = np.random.default_rng(0).integers(1, 4, (500, 1)) * 2.0**18
    assert_same_rows(
        run_search(weights, SearchCriteria(limit=5)),
        brute_force(weights, SearchCriteria(limit=5)),
    )


@pytest.mark.parametrize("bot_weight", [1e-4, 1e-12, 1e-40])
def test_search_cost_is_linear_in_bot_page_count(monkeypatch, bot_weight):
    num_pages = 6000
    weights = np.zeros((num_pages, 1 + num_pages // 8))
    weights[:, 0] = bot_weight
    even_ids = np.arange(0, num_pages, 2)
    weights[even_ids, 1 + even_ids // 8] = np.random.default_rng(0).uniform(
        0.1, 1, len(even_ids)
    )

    pair_counts, original_read = [], Probe.read

    def spy_read(probe):
        pairs = original_read(probe)
        pair_counts.append(len(pairs[0]))
        return pairs

    monkeypatch.setattr(Probe, "read", spy_read)
    assert len(run_search(weights, SearchCriteria(limit=20))) == 20 * num_pages
    assert sum(pair_counts) < 50 * num_pages


@pytest.fixture
def probed_rows(monkeypatch):
    """Record the row indices passed to each new Probe."""
    recorded_rows, original_init = [], Probe.__init__

    def spy_init(probe, tile, rows, depths):
        recorded_rows.append(rows.tolist())
        original_init(probe, tile, rows, depths)

    monkeypatch.setattr(Probe, "__init__", spy_init)
    return recorded_rows


def test_large_block_is_searched_in_batches(monkeypatch, probed_rows):
    monkeypatch.setattr(tile_search, "CELLS_PER_PROBE", 100)
    weights = np.random.default_rng(0).uniform(0.1, 1, (300, 4))
    assert_same_rows(
        run_search(weights, SearchCriteria(20)),
        brute_force(weights, SearchCriteria(20)),
    )
    assert max(map(len, probed_rows)) == 25


def test_skips_pages_that_cannot_reach_their_cutoff(probed_rows):
    weights = np.random.default_rng(0).uniform(0.1, 1, (100, 4))
    cutoffs = np.where(np.arange(100) < 10, 0.0, 4.0), np.full(100, np.inf)
    expected = [row for row in brute_force(weights, SearchCriteria(20)) if row[0] < 10]
    assert_same_rows(run_search(weights, SearchCriteria(20, bars=cutoffs)), expected)
    assert set().union(*probed_rows) == set(range(10))
