"""Top-k dot product search within one tile, with pruning to avoid scoring every pair.

This is the threshold algorithm (Fagin, Lotem and Naor, PODS 2001). Each user's pages form a posting
list, sorted by unit weight and scanned to a limited depth. The first unread weights give an upper
bound on the remaining terms. A page is rescanned only if those terms could change its result, going
deeper into the lists that can contribute most.
"""

from collections.abc import Callable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from placekin.functions.rounding import SCORE_DECIMALS

# These control how much is read at once and never affect the result. Posting lists with up to
# SHORT_LIST_LENGTH pages are read in full. Each page starts with INITIAL_TERMS terms from its
# longer lists, and each further pass adds GROWTH_FACTOR times the terms already read.
SHORT_LIST_LENGTH = 32
INITIAL_TERMS = 48
GROWTH_FACTOR = 3
TERMS_PER_BATCH = 100_000
CELLS_PER_PROBE = 50_000

# Inflates every upper bound by more than its rounding error.
SAFETY_FACTOR = 1 + 1e-12

# Terms below this are indistinguishable after rounding, so they are read in page order.
SCORE_EPSILON = 10.0 ** -(SCORE_DECIMALS + 3)

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


class SearchCriteria(NamedTuple):
    """Selects each page's top `limit` neighbors or, without a limit, all scoring at least `floor`.

    `bars` holds a (score, neighbor) cutoff for each own page; pairs ranked after it are excluded.
    """

    limit: int | None = None
    floor: float = 0.0
    bars: tuple[np.ndarray, np.ndarray] | None = None


class Side:
    """The cells on one side of a tile. `slot` is the place of a cell's page in `pages`."""

    def __init__(self, cells: pa.Table, user: pa.Array | pa.ChunkedArray | np.ndarray):
        self._cells = cells
        self.user = np.asarray(user, np.int64)
        self.pages, self.slot = np.unique(self.field("page"), return_inverse=True)

    @classmethod
    def of_lists(cls, cells_per_user: pa.ChunkedArray) -> "Side":
        lists = cells_per_user.combine_chunks()
        cells = pa.Table.from_struct_array(lists.flatten())
        return cls(cells, lists.value_parent_indices())

    def field(self, name: str) -> np.ndarray:
        return self._cells[name].to_numpy()

    @cached_property
    def degrees(self) -> np.ndarray:
        """The latitude and longitude of every page, with NaN for nulls."""
        cell_idx = np.empty(len(self.pages), int)
        cell_idx[self.slot] = np.arange(len(self.slot))
        return np.array([self.field("lat")[cell_idx], self.field("lng")[cell_idx]])

    @cached_property
    def places(self) -> np.ndarray:
        """The x, y and z of every page on the unit sphere, with NaN for missing coordinates."""
        lat, lng = angles = np.radians(self.degrees, dtype=float)
        angles[~np.isfinite(angles)] = np.nan
        return np.array(
            [np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)]
        )


class Tile:
    """Stores `own` pages as sparse rows, and `others` as a sorted posting list of columns per user.

    Accepts either the two sides or a table with one row per user and `own` and `others` cell lists.
    """

    def __init__(self, sides: tuple[Side, Side] | pa.Table):
        if isinstance(sides, pa.Table):
            sides = Side.of_lists(sides["own"]), Side.of_lists(sides["others"])
        self.own, self.others = own, others = sides
        num_users = max(side.user.max(initial=0) for side in sides) + 1
        self.width = len(others.pages)

        row_order = np.argsort(own.slot)
        self.user = own.user[row_order]
        self.weight = own.field("weight")[row_order]
        self.row_start, self.row_size = _group_extents(own.slot, len(own.pages))

        max_weight = np.zeros(num_users)
        unit = others.field("unit")
        np.maximum.at(max_weight, self.user, self.weight)
        ceiling = np.maximum(unit, SCORE_EPSILON / max_weight[others.user])
        order = np.lexsort((others.slot, -ceiling, others.user))
        self.column = others.slot[order]
        self.unit = unit[order]
        self.ceiling = ceiling[order]
        self.next_ceiling = _next_lower(others.user[order], self.ceiling)
        self.list_start, self.list_size = _group_extents(others.user, num_users)

        keys = others.user[order] * self.width + self.column
        self._by_key = np.argsort(keys)
        self._keys = keys[self._by_key]

    def probe(self) -> "Probe":
        """Return a probe that scans the full posting lists for all rows."""
        return Probe(self, np.arange(len(self.own.pages)), self.list_size[self.user])

    def promising(self, cutoff: np.ndarray | float) -> Iterator["Probe"]:
        """Batch the rows that could reach `cutoff` into probes that scan only the short lists."""
        size = self.list_size[self.user]
        first = self.ceiling.take(self.list_start, mode="clip")
        max_score = np.add.reduceat(
            self.weight * first[self.user] * (size > 0), self.row_start
        )
        rows = np.flatnonzero(
            to_fixed_point(max_score * SAFETY_FACTOR) >= to_fixed_point(cutoff)
        )
        depths = np.where(size <= SHORT_LIST_LENGTH, size, 0)
        splits = (
            np.flatnonzero(np.diff(np.cumsum(self.row_size[rows]) // CELLS_PER_PROBE))
            + 1
        )
        return (Probe(self, batch, depths) for batch in np.split(rows, splits))

    def find(self, user: np.ndarray, column: np.ndarray) -> np.ndarray:
        """Return the index of each (user, column) entry, or -1 if it is absent."""
        keys = user * self.width + column
        idx = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[idx] == keys, self._by_key[idx], -1)


class Probe:
    """A depth-limited posting list scan for each cell of `rows`. `row` values index into `rows`."""

    def __init__(self, tile: Tile, rows: np.ndarray, depths: np.ndarray):
        self.tile = tile
        self.rows = rows
        self._depths = depths
        self._row, self._cell = _expand_ranges(
            tile.row_start[rows], tile.row_size[rows]
        )
        self._user, self._weight = tile.user[self._cell], tile.weight[self._cell]
        self._start, self._depth = tile.list_start[self._user], depths[self._cell]
        # Track the cells whose lists are not fully read, their rows, and the first unread entries.
        self._open = np.flatnonzero(self._depth < tile.list_size[self._user])
        self._open_row = self._row[self._open]
        self._open_at = (self._start + self._depth)[self._open]
        self.terms = np.bincount(self._row, self._depth, len(rows))
        self.open_lists = np.bincount(self._open_row, minlength=len(rows))

    def only(self, rows: np.ndarray) -> "Probe":
        return Probe(self.tile, rows, self._depths)

    def deeper(self, growth: int) -> "Probe":
        """Return a deeper probe, extending each list in proportion to its next term's bound."""
        term_bound = self._weight[self._open] * self.tile.ceiling[self._open_at]
        share = term_bound / np.bincount(self._open_row, term_bound)[self._open_row]
        extra = np.ceil(
            share * (INITIAL_TERMS + growth * self.terms[self._open_row])
        ).astype(int)
        depths = self._depths.copy()
        size = self.tile.list_size[self._user[self._open]]
        depths[self._cell[self._open]] = np.minimum(
            self._depth[self._open] + extra, size
        )
        return Probe(self.tile, self.rows, depths)

    def batches(self) -> Iterator["Probe"]:
        """Split the rows into probes with a bounded number of terms."""
        splits = np.flatnonzero(np.diff(np.cumsum(self.terms) // TERMS_PER_BATCH)) + 1
        return map(self.only, np.split(self.rows, splits))

    def read(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (row, column, partial score), sorted by row and column, excluding self-pairs."""
        tile, (cell, entry_idx) = self.tile, _expand_ranges(self._start, self._depth)
        pairs, pair = np.unique(
            self._row[cell] << 32 | tile.column[entry_idx], return_inverse=True
        )
        partial_scores = np.bincount(pair, self._weight[cell] * tile.unit[entry_idx])
        row, column = pairs >> 32, pairs & 0xFFFFFFFF
        is_other_page = tile.own.pages[self.rows][row] != tile.others.pages[column]
        return row[is_other_page], column[is_other_page], partial_scores[is_other_page]

    def unread(self, row: np.ndarray, column: np.ndarray) -> np.ndarray:
        """Sum the unread terms of each given pair. The pairs must be sorted by row."""
        start, size = _group_extents(row, len(self.rows))
        cell, pair = _expand_ranges(start[self._open_row], size[self._open_row])
        idx = self.tile.find(self._user[self._open][cell], column[pair])
        terms = (
            self._weight[self._open][cell]
            * self.tile.unit[idx]
            * (idx >= self._open_at[cell])
        )
        return np.bincount(pair, terms, len(row))

    def unread_at_most(self, before: np.ndarray) -> np.ndarray:
        """Return a per-row upper bound on the unread score of any column less than `before`."""
        tile = self.tile
        row = self._open_row
        idx = self._open_at
        # Ties are sorted by column, so an unread entry in an earlier column has a lower ceiling.
        bound = np.where(
            tile.column[idx] < before[row], tile.ceiling[idx], tile.next_ceiling[idx]
        )
        return (
            np.bincount(row, self._weight[self._open] * bound, len(self.rows))
            * SAFETY_FACTOR
        )


def search(
    tile: Tile, criteria: SearchCriteria, pair_filter: PairPredicate | None = None
) -> Iterator[dict]:
    """Yield batches of matching (page, neighbor, score), plus `rank` if a limit is set."""
    for probe in tile.promising(criteria.bars[0] if criteria.bars else criteria.floor):
        yield from _search_pending_rows(probe.deeper(growth=0), criteria, pair_filter)


def _search_pending_rows(
    pending: Probe, criteria: SearchCriteria, pair_filter: PairPredicate | None
) -> Iterator[dict]:
    tile = pending.tile
    while len(pending.rows):
        unresolved_rows = []
        for probe in pending.batches():
            row, column, score, resolved = _evaluate_probe(probe, criteria, pair_filter)
            unresolved_rows.append(probe.rows[~resolved])
            page = tile.own.pages[probe.rows[row]]
            neighbor = tile.others.pages[column]
            result, mask = {
                "page": page,
                "neighbor": neighbor,
                "score": score,
            }, score >= criteria.floor
            if criteria.limit:
                result["rank"] = _rank_within_rows(row, score)
                mask = result["rank"] <= criteria.limit
            yield {name: values[mask] for name, values in result.items()}
        pending = pending.only(np.concatenate(unresolved_rows)).deeper(GROWTH_FACTOR)


def _evaluate_probe(
    probe: Probe, criteria: SearchCriteria, pair_filter: PairPredicate | None
) -> tuple[np.ndarray, ...]:
    """Return fully scored candidates for rows needing no deeper scan, and a mask of those rows."""
    row, column, score = probe.read()
    if pair_filter:
        mask = pair_filter(probe.rows[row], column)
        row = row[mask]
        column = column[mask]
        score = score[mask]

    # A candidate must outrank the last entry of the top-k list given by the partial scores.
    end_column = np.full(len(probe.rows), probe.tile.width)
    cutoff = np.full(len(probe.rows), to_fixed_point(criteria.floor))
    cutoff_column = end_column.copy()
    if criteria.bars:
        min_score, neighbor = (values[probe.rows] for values in criteria.bars)
        # The neighbor may belong to another strand, in which case it falls between two columns.
        cutoff_column = probe.tile.others.pages.searchsorted(neighbor, "right") - 0.5
        cutoff = to_fixed_point(min_score)
    if criteria.limit:
        is_kth = _rank_within_rows(row, score) == criteria.limit
        is_kth &= _meets_threshold(score, column, cutoff[row], cutoff_column[row])
        cutoff[row[is_kth]], cutoff_column[row[is_kth]] = (
            to_fixed_point(score[is_kth]),
            column[is_kth],
        )

    unread_bound = probe.unread_at_most(end_column)
    tie_bound = probe.unread_at_most(cutoff_column)
    unseen_may_win_tie = (tie_bound > 0) & (to_fixed_point(tie_bound) >= cutoff)
    unseen_may_qualify = (
        (unread_bound > 0) & (to_fixed_point(unread_bound) > cutoff)
    ) | unseen_may_win_tie
    is_candidate = _meets_threshold(
        score + unread_bound[row], column, cutoff[row], cutoff_column[row]
    )
    # With far more candidates than the limit, scanning deeper is cheaper than per-pair lookups.
    excess = np.bincount(row[is_candidate], minlength=len(cutoff)) - (
        criteria.limit or 0
    )
    resolved = ~unseen_may_qualify & (
        excess * probe.open_lists <= 2 * GROWTH_FACTOR * probe.terms
    )

    mask = is_candidate & resolved[row]
    row, column = row[mask], column[mask]
    score = score[mask] + probe.unread(row, column)
    mask = _meets_threshold(score, column, cutoff[row], cutoff_column[row])
    return row[mask], column[mask], score[mask], resolved


def _meets_threshold(
    score: np.ndarray, column: np.ndarray, cutoff: np.ndarray, cutoff_column: np.ndarray
):
    return np.where(
        column <= cutoff_column,
        to_fixed_point(score) >= cutoff,
        to_fixed_point(score) > cutoff,
    )


def to_fixed_point(score: np.ndarray | float) -> np.ndarray:
    return np.rint(score * 10.0**SCORE_DECIMALS)


def _rank_within_rows(row: np.ndarray, score: np.ndarray) -> np.ndarray:
    """Return stable 1-based ranks per row by descending rounded score. `row` must be sorted."""
    int_scores, (start, _) = to_fixed_point(score).astype(int), _group_extents(row, 0)
    span = int(int_scores.max(initial=0)) + 1
    # One composite key sorts five times faster than two keys, but must fit in an int64.
    keys = (
        [row * span - int_scores] if len(start) * span < 2**63 else [-int_scores, row]
    )
    rank = np.empty(len(row), np.int32)
    rank[np.lexsort(keys)] = np.arange(1, len(row) + 1) - start[row]
    return rank


def _group_extents(group: np.ndarray, num_groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and size of each group in sorted order."""
    size = np.bincount(group, minlength=num_groups)
    return np.cumsum(size) - size, size


def _expand_ranges(
    start: np.ndarray, size: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (range ID, index) for every index in the given ranges."""
    range_id = np.repeat(np.arange(len(size)), size)
    return (
        range_id,
        np.arange(len(range_id)) + (start - np.cumsum(size) + size)[range_id],
    )


def _next_lower(group: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Return the next smaller value in the group, or 0. Values must descend in sorted groups."""
    starts = np.flatnonzero(
        (np.diff(group, prepend=-1) != 0) | (np.diff(value, prepend=0) != 0)
    )
    next_values = np.append(value[starts[1:]] * (np.diff(group[starts]) == 0), 0)
    return np.repeat(next_values, np.diff(starts, append=len(value)))
