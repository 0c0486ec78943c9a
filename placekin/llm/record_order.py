"""Rank records whose sort key depends on the kind of record they are compared with.

Each record has a `kind` field. A view maps one or two kinds to their sort key fields, which are
used to compare across the two kinds and within the first. Each pair of kinds belongs to one view.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from placekin.llm.arrays import sizes_to_offsets, change_mask

View = dict[int, list[str]]


def rank_records(records: np.ndarray, views: Sequence[View]) -> np.ndarray:
    """Count the records smaller than each record by sorting per view and summing the counts."""
    ranks = np.zeros(len(records), np.int64)
    kind_indices, groups = _group_by_kind(records, views)
    for view in views:
        indices = np.concatenate([kind_indices[kind] for kind in view])
        prefix_size = len(kind_indices[next(iter(view))])
        view_ranks, prefix_ranks = _count_smaller_rows(
            _iter_key_columns(groups, view), len(indices), prefix_size
        )
        ranks[indices] += np.concatenate(
            [view_ranks[:prefix_size], prefix_ranks[prefix_size:]]
        )
    return ranks


def count_splitters_below(
    records: np.ndarray, posts: np.ndarray, views: Sequence[View]
) -> np.ndarray:
    """Count the splitters (`posts`) smaller than each record. Assumes few splitters."""
    counts = np.zeros(len(records), np.int64)
    (kind_indices, groups), (_, splitter_groups) = _group_by_kind(
        records, views
    ), _group_by_kind(posts, views)
    for view in views:
        first = next(iter(view))
        for kind, fields in view.items():
            splitter_keys = list(
                _iter_key_columns(
                    splitter_groups, view if kind == first else {first: view[first]}
                )
            )
            if len(splitter_keys[0]):
                counts[kind_indices[kind]] += _search_splitters(
                    groups[kind], fields, splitter_keys
                )
    return counts


def _group_by_kind(records: np.ndarray, views: Sequence[View]) -> tuple[list, list]:
    kind_indices = [
        np.flatnonzero(records["kind"] == kind) for kind in range(len(views))
    ]
    return kind_indices, (
        [records.take(indices) for indices in kind_indices]
        if len(views) > 1
        else [records]
    )


def _iter_key_columns(groups: Sequence[np.ndarray], view: View) -> Iterator[np.ndarray]:
    for names in zip(*view.values()):
        yield np.concatenate([groups[kind][name] for kind, name in zip(view, names)])


def _search_splitters(
    records: np.ndarray, fields: list[str], posts: list[np.ndarray]
) -> np.ndarray:
    """Binary search the splitters on a 64-bit key prefix, comparing full keys only on ties."""
    num_splitters = len(posts[0])

    def prepend_splitters(rows: np.ndarray) -> Iterator[np.ndarray]:
        return (
            np.concatenate([splitter_key, rows[name]])
            for splitter_key, name in zip(posts, fields)
        )

    prefixes = next(_pack_sort_keys(prepend_splitters(records)))
    splitter_prefixes = np.sort(prefixes[:num_splitters])
    counts = splitter_prefixes.searchsorted(prefixes[num_splitters:])
    tied = np.flatnonzero(
        splitter_prefixes.take(counts, mode="clip") == prefixes[num_splitters:]
    )
    counts[tied] = _count_smaller_rows(
        prepend_splitters(records.take(tied)), num_splitters + len(tied), num_splitters
    )[1][num_splitters:]
    return counts


def _pack_sort_keys(columns: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Bit-pack integer columns into fewer 64-bit keys, preserving sort order."""
    packed, used_bits = None, 0
    for column in columns:
        values = (column - column.min()).astype(np.uint64, copy=False)
        bits = int(values.max()).bit_length()
        if packed is not None and used_bits + bits <= 64:
            packed = packed << bits | values
            used_bits = used_bits + bits
            continue
        if packed is not None:
            yield packed
        packed, used_bits = values, bits
    yield packed


def _count_smaller_rows(
    columns: Iterable[np.ndarray], num_rows: int, prefix_size: int
) -> np.ndarray:
    """For each row, count the smaller rows overall and among the first `prefix_size` rows."""
    counts = np.zeros((2, num_rows), np.int64)
    if not num_rows:
        return counts
    packed_keys = _pack_sort_keys(columns)
    key = next(packed_keys)
    order = np.argsort(key)
    changed = change_mask(key[order])
    for key in packed_keys:
        # Re-sort only the runs that tie on all previous keys but differ on this one.
        values, run_ids = key[order], np.cumsum(changed)
        needs_sort = np.zeros(num_rows + 1, bool)
        needs_sort[run_ids[change_mask(values) & ~changed]] = True
        unsorted = np.flatnonzero(needs_sort[run_ids])
        by_key = unsorted[np.argsort(values[unsorted])]
        by_run = by_key[
            np.sort(run_ids[by_key] << 32 | np.arange(len(by_key))) & 0xFFFFFFFF
        ]
        order[unsorted], values[unsorted] = order[by_run], values[by_run]
        changed |= change_mask(values)
    run_starts = np.maximum.accumulate(np.arange(num_rows) * changed)
    counts[0, order] = run_starts
    counts[1, order] = sizes_to_offsets(order < prefix_size)[run_starts]
    return counts
