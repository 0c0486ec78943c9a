"""Suffix sorting by the difference cover {1, 2} modulo 3 (Kärkkäinen and Sanders, ICALP 2003).

1. Sort the triples at sampled positions (those not divisible by 3) and assign lexicographic names.
2. The names form a string two thirds as long. Rank its suffixes recursively.
3. Merge the remaining suffixes with the sampled ones. Any two suffixes both reach sampled positions
   at a common offset of at most two, so they can be compared using a few symbols and one rank.
4. Suffixes that share a prefix are then adjacent.

Only prefixes of a given length (the depth) are compared. The depth shrinks to a third at each
level, which ends the recursion early, and suffixes shorter than the depth are never sorted. Strings
are stored in blocks of bounded size. Every sort is a distributed sample sort: Spark shuffles the
records into range partitions, then shuffles the ranks back to their blocks.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekin.llm.arrays import sizes_to_offsets, change_mask, merge_spans
from placekin.llm.parcels import (
    PAYLOAD_SCHEMA,
    compress,
    deserialize_records,
    decompress,
    concat_records,
    serialize_records,
)
from placekin.llm.record_order import View, count_splitters_below, rank_records
from placekin.llm.scratch import ScratchSpace
from placekin.llm.shipping import broadcast_with_code
from placekin.llm.texts import Texts

# Minimum depth at which a prefix contains a full sampled triple regardless of its start position.
MIN_MERGE_DEPTH = 5
SAMPLES_PER_RANGE = 32
# The low bits of a lexicographic name hold its rank within a range partition.
RANK_BITS = 23

LEX_NAME_DTYPE = np.dtype(np.uint64)
NAMED_POSITION_DTYPE = np.dtype([("place", np.uint32), ("name", LEX_NAME_DTYPE)])


@dataclass(frozen=True)
class PartitionSizing:
    """Bytes per block and records per range partition, which bound per-task memory.

    `max_ranges` caps the sample collected to choose range boundaries; past it, ranges get larger.
    """

    block_bytes: int = 1 << 20
    range_records: int = 400_000
    max_ranges: int = 1 << 17


def find_repeated_spans(
    scratch: ScratchSpace,
    strings: DataFrame,
    depth: int,
    sizing: PartitionSizing = PartitionSizing(),
) -> DataFrame:
    """Return the duplicate byte spans (doc_id, start, end) in strings (doc_id, start, data).

    A byte is a duplicate if it lies in `depth` consecutive bytes that also occur in a string with a
    lower `doc_id`. `depth` must be at least `MIN_MERGE_DEPTH`.
    """
    blocks = _Blocks(scratch, strings, sizing)
    top_level = _Level(depth)
    _rank_sampled_suffixes(blocks, top_level)
    schema = "doc_id bigint, start bigint, end bigint"
    return blocks.sort(
        _SuffixOrder(top_level),
        _compare_adjacent,
        partial(_extract_spans, depth=depth),
        schema,
    )


def _rank_sampled_suffixes(blocks: "_Blocks", level: "_Level") -> None:
    """Rank a level's sampled suffixes (the next level's suffixes) and store the ranks per block."""
    reduced = level.reduced()
    # At the top level, a packed byte triple already serves as its lexicographic name.
    if level.parent:
        blocks.store_names(_TupleOrder(level, 3, sampled=True), reduced.symbols_column)
    if reduced.depth < MIN_MERGE_DEPTH:
        order = _TupleOrder(reduced, reduced.depth, sampled=False)
    else:
        _rank_sampled_suffixes(blocks, reduced)
        order = _SuffixOrder(reduced)
    drop_columns = (reduced.symbols_column, reduced.reduced().ranks_column)
    blocks.store_names(order, reduced.ranks_column, drop_columns)


@dataclass(frozen=True)
class _Level:
    """A recursion level, defining a block's string and the prefix length to compare."""

    depth: int
    parent: "_Level | None" = None

    def reduced(self) -> "_Level":
        return _Level((self.depth - 2) // 3, self)

    @property
    def symbols_column(self) -> str:
        return f"symbols_{self.depth}"

    @property
    def ranks_column(self) -> str:
        return f"ranks_{self.depth}"

    @property
    def symbol_type(self) -> type:
        return (
            np.uint8
            if not self.parent
            else np.uint64 if self.parent.parent else np.uint32
        )

    def room(self, block: pa.Table) -> np.ndarray:
        """Return the number of symbols from each position to the end of its string."""
        if self.parent:
            return _take_sampled_positions(self.parent.room(block)) // 3
        sizes = _column_to_numpy(block, "sizes")
        ends = np.cumsum(sizes, dtype=np.int32)
        return np.repeat(ends, sizes) - np.arange(ends[-1], dtype=np.int32)

    def symbols(self, block: pa.Table) -> np.ndarray:
        if not self.parent:
            return np.frombuffer(block["data"][0].as_py(), np.uint8)
        if self.parent.parent:
            return decompress(block[self.symbols_column][0].as_py(), LEX_NAME_DTYPE)
        data = np.pad(self.parent.symbols(block), (0, 2)).astype(np.uint32)
        return _take_sampled_positions(data[:-2] << 16 | data[1:-1] << 8 | data[2:])


@dataclass(frozen=True)
class _TupleOrder:
    """Sort order for tuples of `width` symbols, at all of a level's positions or sampled ones."""

    level: _Level
    width: int
    sampled: bool
    ties = ("block", "place")

    @property
    def views(self) -> list[View]:
        return [{0: [f"symbol{offset}" for offset in range(self.width)]}]

    @property
    def dtype(self) -> np.dtype:
        return _record_dtype(self.level, range(self.width), [])

    def records(self, block: pa.Table, share: float = 1.0) -> np.ndarray:
        suffix_lengths = self.level.room(block)
        positions = (
            _take_sampled_positions(np.arange(len(suffix_lengths)))
            if self.sampled
            else np.arange(len(suffix_lengths))
        )
        indices, records = _new_records(
            block, suffix_lengths[positions] >= self.width, share, self.dtype
        )
        symbols = self.level.symbols(block)
        positions = positions[indices]
        for offset in range(self.width):
            records[f"symbol{offset}"] = symbols[offset:][positions]
        return records


@dataclass(frozen=True)
class _SuffixOrder:
    """Sort order for a level's suffixes, where `kind` is the start position modulo 3.

    Two kinds are compared by the symbols before their first common sampled position, then by the
    rank at that position, then by the remaining symbols up to the depth not covered by that rank.
    """

    level: _Level

    @property
    def ties(self) -> tuple[str, ...]:
        return ("block", "place") if self.level.parent else ("owner",)

    @property
    def tail(self) -> range:
        return range(3 * self.level.reduced().depth, self.level.depth)

    @property
    def views(self) -> list[View]:
        def get_sort_fields(kind: int, shift: int) -> list[str]:
            head = [f"symbol{offset}" for offset in range(shift)]
            tail = [f"symbol{offset}" for offset in self.tail[shift:]]
            return [*head, f"rank{(kind + shift) % 3}", *tail]

        shifts = {(0, 1): 1, (1, 2): 0, (2, 0): 2}
        return [
            {kind: get_sort_fields(kind, shift) for kind in kinds}
            for kinds, shift in shifts.items()
        ]

    @property
    def dtype(self) -> np.dtype:
        owner_field = [] if self.level.parent else [("owner", np.int64)]
        extra_fields = [
            ("rank1", LEX_NAME_DTYPE),
            ("rank2", LEX_NAME_DTYPE),
            *owner_field,
        ]
        return _record_dtype(self.level, (0, 1, *self.tail), extra_fields)

    def records(self, block: pa.Table, share: float = 1.0) -> np.ndarray:
        suffix_lengths = self.level.room(block)
        positions, records = _new_records(
            block, suffix_lengths >= self.level.depth, share, self.dtype
        )
        records["kind"], symbols = positions % 3, self.level.symbols(block)
        for offset in (0, 1, *self.tail):
            records[f"symbol{offset}"] = symbols[offset:][positions]
        # The next level stores all positions of kind 1, followed by those of kind 2.
        ranks = decompress(
            block[self.level.reduced().ranks_column][0].as_py(), LEX_NAME_DTYPE
        )
        records["rank1"] = ranks[(positions + 1) // 3]
        records["rank2"] = ranks[(len(suffix_lengths) + 1) // 3 + positions // 3]
        if not self.level.parent:
            records["owner"] = np.repeat(
                _column_to_numpy(block, "owners"), _column_to_numpy(block, "sizes")
            )[positions]
        return records


Order = _TupleOrder | _SuffixOrder
# Records to shuffle from a range partition back to their blocks, and their lexicographic names.
NamedRecords = tuple[np.ndarray, np.ndarray]


class _Blocks:
    """The block table, rewritten after each sort."""

    def __init__(
        self, scratch: ScratchSpace, strings: DataFrame, sizing: PartitionSizing
    ):
        self._scratch, self._sizing = scratch, sizing
        self._size = strings.selectExpr("sum(length(data))").first()[0] or 0
        num_blocks = self._size // sizing.block_bytes + 1
        array_fields = (
            "owners array<bigint>, starts array<array<bigint>>, sizes array<bigint>"
        )
        self._table = scratch.table(
            strings.selectExpr(
                "*", f"pmod(xxhash64(doc_id, data), {num_blocks}) as block"
            )
            .groupBy("block")
            .applyInArrow(_build_block, f"block bigint, {array_fields}, data binary")
        )

    def store_names(
        self, order: Order, column: str, drop_columns: tuple[str, ...] = ()
    ) -> None:
        """Add a column of lexicographic names: integers that preserve the records' sort order."""
        pruned_df = self._table.drop(*drop_columns)
        store_fn = partial(_store_names, kept=pruned_df.columns, column=column)
        schema = pruned_df.withColumn(column, F.lit(b"")).schema.toNullable()
        self._table = self.sort(order, _name_by_rank, store_fn, schema)

    def sort(
        self, order: Order, range_fn: Callable, block_fn: Callable, schema
    ) -> DataFrame:
        """Apply `range_fn` per range, then replace each block using `block_fn` on its results."""
        sizing = self._sizing
        fraction = SAMPLES_PER_RANGE / max(
            sizing.range_records, self._size / sizing.max_ranges
        )
        sample = self._table.mapInArrow(
            partial(_sample_records, order=order, share=fraction), PAYLOAD_SCHEMA
        )
        splitters = _Posts.of(sample.toArrow(), order)
        splitters_bc = broadcast_with_code(self._scratch.spark, splitters)
        ranges = self._table.mapInArrow(
            partial(_range_partition, posts=splitters_bc), PAYLOAD_SCHEMA
        ).groupBy("address")
        # Materialize the results to free the disk used by the much larger upstream shuffle.
        range_results = self._scratch.table(
            ranges.applyInArrow(
                lambda rows: _route_names_to_blocks(rows, range_fn, splitters_bc.value),
                PAYLOAD_SCHEMA,
            )
        )
        block_results = self._scratch.table(
            self._table.groupBy("block")
            .cogroup(range_results.groupBy("address"))
            .applyInArrow(lambda block, rows: block_fn(block, rows), schema)
        )
        self._scratch.release(self._table, range_results)
        return block_results


@dataclass(frozen=True)
class _Posts:
    """Sorted splitters (range upper bounds), each ranked by how many splitters have a smaller key.

    Ties are broken by record origin, so a hot key is spread across several ranges.
    """

    order: Order
    records: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, sample: pa.Table, order: Order) -> "_Posts":
        records = deserialize_records(sample, order.dtype)
        sort_indices = np.argsort(rank_records(records, _views_with_tiebreakers(order)))
        records = records.take(sort_indices[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE])
        return cls(order, records, rank_records(records, order.views))


def _take_sampled_positions(values: np.ndarray) -> np.ndarray:
    return np.concatenate([values[1::3], values[2::3]])


def _column_to_numpy(block: pa.Table, column: str) -> np.ndarray:
    return block[column][0].values.to_numpy()


def _views_with_tiebreakers(order: Order) -> list[View]:
    return [
        {kind: [*fields, *order.ties] for kind, fields in view.items()}
        for view in order.views
    ]


def _record_dtype(level: _Level, offsets, extra_fields: list) -> np.dtype:
    symbol_fields = [(f"symbol{offset}", level.symbol_type) for offset in offsets]
    origin_fields = [("block", np.uint32), ("place", np.uint32), ("kind", np.uint8)]
    return np.dtype([*extra_fields, *symbol_fields, *origin_fields])


def _new_records(
    block: pa.Table, wanted: np.ndarray, share: float, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `wanted` positions, or a deterministic sample of them, with blank records."""
    block_id = block["block"][0].as_py()
    positions = np.flatnonzero(wanted)
    if share < 1:
        positions = positions[
            np.random.default_rng(block_id).random(len(positions)) < share
        ]
    records = np.zeros(len(positions), dtype)
    records["block"], records["place"] = block_id, positions
    return positions, records


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    return (
        pa.table(batch.slice(row, 1))
        for batch in batches
        for row in range(batch.num_rows)
    )


def _build_block(strings: pa.Table) -> pa.Table:
    """Build a block, deduplicating strings that repeat within a document, as in periodic text."""
    grouped = strings.group_by(["doc_id", "data"], use_threads=False)
    distinct = grouped.aggregate([("start", "list")]).sort_by("doc_id")
    doc_ids, data, starts = (
        distinct[x].combine_chunks() for x in ("doc_id", "data", "start_list")
    )
    texts = Texts.of(data)
    arrays = {"owners": doc_ids, "starts": starts, "sizes": texts.sizes}
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(x)], x) for name, x in arrays.items()
    }
    return pa.table(
        {"block": strings["block"][:1], **list_columns, "data": [texts.data]}
    )


def _sample_records(
    batches: Iterator[pa.RecordBatch], order: Order, share: float
) -> Iterator:
    for block in _iter_blocks(batches):
        records = order.records(block, share)
        yield serialize_records(records["block"], records)


def _range_partition(batches: Iterator[pa.RecordBatch], posts: Broadcast) -> Iterator:
    order = posts.value.order
    for block in _iter_blocks(batches):
        records = order.records(block)
        yield serialize_records(
            count_splitters_below(
                records, posts.value.records, _views_with_tiebreakers(order)
            ),
            records,
        )


def _route_names_to_blocks(
    rows: pa.Table, range_fn: Callable[..., NamedRecords], posts: _Posts
) -> pa.Table:
    records, names = range_fn(
        rows["address"][0].as_py(), deserialize_records(rows, posts.order.dtype), posts
    )
    named_positions = np.empty(len(records), NAMED_POSITION_DTYPE)
    named_positions["place"], named_positions["name"] = records["place"], names
    return pa.table(serialize_records(records["block"], named_positions))


def _name_by_rank(number: int, records: np.ndarray, posts: _Posts) -> NamedRecords:
    """Assign lexicographic names without needing record counts from other ranges.

    The high bits hold twice the range number and the low bits hold the local rank. A splitter's key
    may span several ranges, so its high bits hold an odd number between theirs.
    """
    bounds = slice(max(number - 1, 0), number + 1)
    ranks = rank_records(
        concat_records([records, posts.records[bounds]], records.dtype),
        posts.order.views,
    )
    ranks, boundary_ranks = np.split(ranks, [len(records)])
    if len(records) >> RANK_BITS:
        raise OverflowError(
            f"a range of {len(records)} records is too large; raise max_ranges"
        )
    names = (2 * number << RANK_BITS) + ranks
    for local_rank, splitter_rank in zip(boundary_ranks, posts.ranks[bounds]):
        names[ranks == local_rank] = (2 * splitter_rank + 1) << RANK_BITS
    return records, names


def _store_names(
    block: pa.Table, rows: pa.Table, kept: list[str], column: str
) -> pa.Table:
    named_positions = deserialize_records(rows, NAMED_POSITION_DTYPE)
    names = np.zeros(int(named_positions["place"].max(initial=0)) + 1, LEX_NAME_DTYPE)
    names[named_positions["place"]] = named_positions["name"]
    return block.select(kept).append_column(column, [[compress(names)]])


def _compare_adjacent(number: int, records: np.ndarray, posts: _Posts) -> NamedRecords:
    """Return the suffixes in a range whose prefix also occurs in a document with a lower ID.

    Runs of equal prefixes are split across ranges only between documents. The preceding splitter
    therefore has a lower document ID than its matches here and represents all earlier ranges.
    """
    suffixes = concat_records([records, posts.records[:number][-1:]], records.dtype)
    prefix_ranks = rank_records(suffixes, posts.order.views)
    suffix_array = np.argsort(prefix_ranks)
    is_run_start = change_mask(prefix_ranks[suffix_array])
    doc_ids = suffixes["owner"][suffix_array]
    min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_run_start))[
        np.cumsum(is_run_start) - 1
    ]
    repeated = np.sort(suffix_array[doc_ids > min_doc_ids])
    return records.take(repeated), np.zeros(len(repeated), LEX_NAME_DTYPE)


def _extract_spans(block: pa.Table, rows: pa.Table, depth: int) -> pa.Table:
    positions = np.sort(
        deserialize_records(rows, NAMED_POSITION_DTYPE)["place"]
    ).astype(np.int64)
    bounds = sizes_to_offsets(_column_to_numpy(block, "sizes"))
    string_indices = bounds.searchsorted(positions, "right") - 1
    positions -= bounds[string_indices]
    string_indices, starts, ends = merge_spans(
        string_indices, positions, positions + depth
    )
    string_starts = block["starts"][0].values.take(string_indices)
    span_indices = string_starts.value_parent_indices().to_numpy()
    offsets = string_starts.flatten().to_numpy()
    doc_ids = _column_to_numpy(block, "owners")[string_indices[span_indices]]
    return pa.table(
        {
            "doc_id": doc_ids,
            "start": starts[span_indices] + offsets,
            "end": ends[span_indices] + offsets,
        }
    )
