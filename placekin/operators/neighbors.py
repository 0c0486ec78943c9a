"""Page similarity: top-k neighbors, pairs above a threshold, and aggregates over co-edited pairs."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekin.functions.geo import chord_length, distance_km
from placekin.functions.rounding import quantize_sql
from placekin.operators.joins import lookup_join
from placekin.operators.ranking import top_per_group
from placekin.operators.staging import stage_table
from placekin.operators.tile_search import (
    SearchCriteria,
    PairPredicate,
    Tile,
    to_fixed_point,
    search,
)
from placekin.operators.tiles import (
    PageVectors,
    TileWork,
    map_top_candidates,
    map_tiles,
)
from placekin.params import FAR, NEAR, Params

UNKNOWN_BAND = -1

LISTS_SCHEMA = "min_km double, page int, rank int, neighbor int, score double"
OWN_PLACE = ("lat_a", "lng_a")
NEIGHBOR_PLACE = ("lat_b", "lng_b")
LISTS_WITH_COORDS_SCHEMA = ", ".join(
    [LISTS_SCHEMA, *(f"{name} float" for name in OWN_PLACE + NEIGHBOR_PLACE)]
)
ORDER_BY_SCORE = f"{quantize_sql('score')} desc, neighbor"

# Pruning thresholds are computed from this many top pages per user for each list entry. The margin
# exceeds the rounding error of a sum, so no summation order can push a score below its threshold.
CHAMPIONS_PER_ENTRY = 3
THRESHOLD_MARGIN = 1e-12

LISTS_PER_BATCH = 4096


def find_top_neighbors(
    vectors: PageVectors,
    limit: int,
    min_kms: Sequence[float] = (0,),
    eligible: Callable[[Tile], PairPredicate] | None = None,
    champions: int | None = None,
    placed: bool = False,
) -> DataFrame:
    """Return the exact top-k (min_km, page, rank, neighbor, score) per page and minimum distance.

    Pairs with an unknown distance qualify for every list, and ties go to the lower neighbor ID.
    `eligible` can supply a per-tile pair filter instead of a minimum distance. If `placed` is set,
    rows include the float32 coordinates of both pages, so `with_distance` can skip its joins.
    """
    candidates = find_candidates(vectors, limit, min_kms, eligible, champions, placed)
    if vectors.grid.strands == 1:
        return candidates
    return top_per_group(candidates, "page, min_km", ORDER_BY_SCORE, limit)


def find_candidates(
    vectors: PageVectors,
    limit: int,
    min_kms: Sequence[float] = (0,),
    eligible: Callable[[Tile], PairPredicate] | None = None,
    champions: int | None = None,
    placed: bool = False,
) -> DataFrame:
    """Return the candidate neighbors from all tiles, ranked within each strand of the grid.

    Without pruning, every strand would emit a full list per page. So a first pass builds
    approximate lists from each user's top pages (champion lists). The last entry of each is a lower
    bound for the exact list, and tiles neither search nor emit anything below that threshold.
    """
    kms = sorted(set(min_kms))
    schema = LISTS_WITH_COORDS_SCHEMA if placed else LISTS_SCHEMA
    search_tile = partial(
        _top_neighbors_in_tile, limit=limit, kms=kms, eligible=eligible, placed=placed
    )
    if vectors.grid.strands == 1 or eligible:
        return map_tiles(vectors, search_tile, schema)
    cells = stage_table(vectors.cells)
    scaled_vectors = vectors._replace(
        cells=cells.withColumn("weight", F.col("weight") * (1 - THRESHOLD_MARGIN))
    )
    approx_lists = map_top_candidates(
        scaled_vectors, champions or CHAMPIONS_PER_ENTRY * limit, search_tile, schema
    )
    threshold_exprs = (
        F.max(F.when(F.col("min_km") == km, F.col(name))).alias(f"own_{name}_{km_idx}")
        for km_idx, km in enumerate(kms)
        for name in ("score", "neighbor")
    )
    thresholds = (
        approx_lists.filter(f"rank = {limit}").groupBy("page").agg(*threshold_exprs)
    )
    vectors_with_thresholds = vectors._replace(
        cells=lookup_join(cells, thresholds, "page", "left")
    )
    return map_tiles(
        vectors_with_thresholds, partial(search_tile, has_bars=True), schema
    )


def find_neighbors_with_pruning(
    vectors: PageVectors, limit: int, champions: int
) -> DataFrame:
    """Return exact (page, rank, neighbor, score), pruning with each user's top `champions` pages.

    These only set the thresholds in `find_candidates`, so their count affects cost, never results.
    """
    return find_top_neighbors(vectors, limit, champions=champions).drop("min_km")


def build_variant_lists(
    vectors: PageVectors, variants: Sequence[str], params: Params
) -> DataFrame:
    """Return (variant, page, rank, neighbor, score) for the near lists, the far lists or both."""
    min_km_by_variant = {NEAR: 0.0, FAR: params.far_km}
    neighbors = find_top_neighbors(
        vectors, params.neighbors, [min_km_by_variant[name] for name in variants]
    )
    return neighbors.selectExpr(
        f"if(min_km > 0, '{FAR}', '{NEAR}') as variant", "* except (min_km)"
    )


def find_similar_pairs(vectors: PageVectors, min_cosine: float) -> DataFrame:
    """Return (page, neighbor, cosine) where the exact cosine >= `min_cosine`, lower page first."""

    def search_slice(tile: Tile) -> Iterator[dict]:
        pages = tile.own.pages
        other_pages = tile.others.pages
        return search(
            tile,
            SearchCriteria(floor=min_cosine),
            lambda row, column: pages[row] < other_pages[column],
        )

    unit_cells = vectors.cells.selectExpr("user_key", "page", "unit as weight", "unit")
    schema = "page int, neighbor int, score double"
    pairs = map_tiles(
        PageVectors(unit_cells, vectors.grid), _flat_map_slices(search_slice), schema
    )
    return pairs.withColumnRenamed("score", "cosine")


def aggregate_scores_by_distance(
    vectors: PageVectors, bands_km: Sequence[int]
) -> DataFrame:
    """Return (band_km, pairs, mean_score, max_score) over all ordered pairs that share a user.

    `bands_km` must ascend from 0. Every pair has to be scored, but scores are aggregated map-side.
    """
    bands = np.array([*bands_km, UNKNOWN_BAND])
    # An unknown distance is NaN, which sorts after infinity and so falls into the last band.
    upper_bounds = [chord_length(km) ** 2 for km in bands_km[1:]] + [np.inf]

    def aggregate_slice(tile: Tile) -> Iterator[dict]:
        squared_distance = _squared_chord_distance_fn(tile)
        counts = np.zeros(len(bands), int)
        score_sums = np.zeros(len(bands))
        max_scores = np.zeros(len(bands))
        for probe in tile.probe().batches():
            row, column, score = probe.read()
            band = np.searchsorted(
                upper_bounds, squared_distance(probe.rows[row], column), side="right"
            )
            counts += np.bincount(band, minlength=len(bands))
            score_sums += np.bincount(band, score, len(bands))
            np.maximum.at(max_scores, band, score)
        yield {
            "band_km": bands,
            "pairs": counts,
            "total": score_sums,
            "best": max_scores,
        }

    schema = "band_km int, pairs bigint, total double, best double"
    return (
        map_tiles(vectors, _flat_map_slices(aggregate_slice), schema)
        .filter("pairs > 0")
        .groupBy("band_km")
        .agg(
            F.expr("sum(pairs) as pairs"),
            F.expr("sum(total) / sum(pairs) as mean_score"),
            F.expr("max(best) as max_score"),
        )
    )


def find_mutual_pairs(neighbors: DataFrame) -> DataFrame:
    """Return (page_a, page_b, rank_ab, rank_ba) for mutual neighbors, lower page first."""
    return (
        neighbors.groupBy(
            F.expr("least(page, neighbor) as page_a"),
            F.expr("greatest(page, neighbor) as page_b"),
        )
        .agg(
            F.expr("min(rank) filter (where page < neighbor) as rank_ab"),
            F.expr("min(rank) filter (where page > neighbor) as rank_ba"),
        )
        .filter("rank_ab is not null and rank_ba is not null")
    )


def enrich_pairs(
    pairs: DataFrame,
    pages: DataFrame,
    *columns: str,
    ends: Sequence[str] = ("page", "neighbor"),
) -> DataFrame:
    """Join columns from `pages` onto both sides of each pair, with the suffixes _a and _b.

    Columns already present in `pairs` are skipped.
    """
    for join_key, suffix in zip(ends, "ab"):
        missing = [
            column for column in columns if f"{column}_{suffix}" not in pairs.columns
        ]
        if missing:
            renamed = (f"{column} as {column}_{suffix}" for column in missing)
            pairs = lookup_join(
                pairs, pages.selectExpr(f"page as {join_key}", *renamed), join_key
            )
    return pairs


def with_distance(
    pairs: DataFrame,
    pages: DataFrame,
    *columns: str,
    ends: Sequence[str] = ("page", "neighbor"),
) -> DataFrame:
    """Apply `enrich_pairs` and add `km`, which is null unless both pages have coordinates."""
    enriched = enrich_pairs(pairs, pages, "lat", "lng", *columns, ends=ends)
    return enriched.withColumn("km", distance_km("lat_a", "lng_a", "lat_b", "lng_b"))


class _TopNeighbors:
    """Running top-k neighbors of a block's pages, in rank order. Empty slots have a negative score.

    `extra_fields` names additional values stored with each entry.
    """

    def __init__(self, pages: np.ndarray, limit: int, extra_fields: Sequence[str] = ()):
        self.pages, self.limit = pages, limit
        self.score = np.full((len(pages), limit), -1.0)
        self.neighbor = np.zeros((len(pages), limit), np.int32)
        self._entries = {"score": self.score, "neighbor": self.neighbor}
        self._entries |= {
            name: np.zeros((len(pages), limit), np.float32) for name in extra_fields
        }

    def goal(
        self, pages: np.ndarray, least: np.ndarray | float, neighbor: np.ndarray | float
    ):
        """Build search criteria: outrank a full list's last entry, or else meet the given threshold."""
        page_idx = self.pages.searchsorted(pages)
        is_full = self.score[page_idx, -1] >= 0
        min_score = np.where(is_full, self.score[page_idx, -1], least)
        return SearchCriteria(
            self.limit,
            bars=(min_score, np.where(is_full, self.neighbor[page_idx, -1], neighbor)),
        )

    def admit(self, candidates: dict[str, np.ndarray]) -> None:
        """Merge in candidates sorted by page. Runs in batches because merging copies whole lists."""
        batch_starts = np.unique(candidates["page"], return_index=True)[1][
            ::LISTS_PER_BATCH
        ]
        for start, end in pairwise([*batch_starts, None]):
            self._merge(
                {name: values[start:end] for name, values in candidates.items()}
            )

    def _merge(self, candidates: dict[str, np.ndarray]) -> None:
        pages, row = np.unique(candidates["page"], return_inverse=True)
        page_idx = self.pages.searchsorted(pages)
        pad_width = ((0, 0), (0, self.limit))
        merged = {}
        for name, values in self._entries.items():
            merged[name] = np.pad(values[page_idx], pad_width, constant_values=-1)
            merged[name][row, self.limit + candidates["rank"] - 1] = candidates[name]
        # A complex key sorts by score and neighbor in one pass, which is fast on two presorted halves.
        sort_key = 1j * merged["neighbor"] - to_fixed_point(merged["score"])
        top_idx = np.argsort(sort_key, kind="stable")[:, : self.limit]
        for name, values in self._entries.items():
            values[page_idx] = np.take_along_axis(merged[name], top_idx, 1)

    def lists(self) -> Iterator[dict]:
        for start in range(0, len(self.pages), LISTS_PER_BATCH):
            row, rank_idx = np.nonzero(self.score[start : start + LISTS_PER_BATCH] >= 0)
            entries = {
                name: values[start + row, rank_idx]
                for name, values in self._entries.items()
            }
            yield {"page": self.pages[start + row], "rank": rank_idx + 1, **entries}


def _flat_map_slices(func: Callable[[Tile], Iterator[dict]]) -> TileWork:
    return lambda _, slices: chain.from_iterable(map(func, slices))


def _top_neighbors_in_tile(
    pages: np.ndarray,
    slices: Iterator[Tile],
    limit: int,
    kms: Sequence[float],
    eligible: Callable[[Tile], PairPredicate] | None = None,
    has_bars: bool = False,
    placed: bool = False,
) -> Iterator[dict]:
    """Yield each page's top neighbors, using results from earlier slices to prune later ones."""
    accumulators = [
        _TopNeighbors(pages, limit, NEIGHBOR_PLACE if placed else ()) for _ in kms
    ]
    coords = np.zeros((2, len(pages)), np.float32)
    for tile in slices:
        if placed:
            coords[:, pages.searchsorted(tile.own.pages)] = tile.own.degrees
        for km_idx, km in enumerate(kms):
            thresholds = _score_thresholds(tile, km_idx) if has_bars else (0.0, np.inf)
            predicate = (
                _min_distance_filter(tile, km) if km else eligible and eligible(tile)
            )
            for batch in search(
                tile, accumulators[km_idx].goal(tile.own.pages, *thresholds), predicate
            ):
                if placed:
                    column = tile.others.pages.searchsorted(batch["neighbor"])
                    batch.update(zip(NEIGHBOR_PLACE, tile.others.degrees[:, column]))
                accumulators[km_idx].admit(batch)
        # Release this slice so it does not stay in memory while the next one is built.
        tile = predicate = None
    for km, accumulator in zip(kms, accumulators):
        for batch in accumulator.lists():
            if placed:
                batch.update(
                    zip(OWN_PLACE, coords[:, pages.searchsorted(batch["page"])])
                )
            yield {"min_km": np.full(len(batch["page"]), float(km)), **batch}


def _score_thresholds(tile: Tile, km_idx: int) -> tuple[np.ndarray, np.ndarray]:
    """Return (score, neighbor) thresholds. Pages without a full first-pass list accept any candidate."""
    score, neighbor = thresholds = np.empty((2, len(tile.own.pages)))
    thresholds[:, tile.own.slot] = [
        tile.own.field(f"own_{name}_{km_idx}") for name in ("score", "neighbor")
    ]
    return np.nan_to_num(score), np.nan_to_num(neighbor, nan=np.inf)


def _squared_chord_distance_fn(
    tile: Tile,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    axes = list(zip(tile.own.places, tile.others.places))
    return lambda row, column: sum(
        (own[row] - other[column]) ** 2 for own, other in axes
    )


def _min_distance_filter(
    tile: Tile, min_km: float
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    squared_distance = _squared_chord_distance_fn(tile)
    return lambda row, column: ~(
        squared_distance(row, column) < chord_length(min_km) ** 2
    )
