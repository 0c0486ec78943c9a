"""Pre-filter a corpus to passages that may occur in another document, with no false negatives.

Identical byte windows have the same minimizer (the minimum hash of their k-grams), so a window
whose minimizer occurs in no other document cannot be shared. Adjacent windows usually have the same
minimizer, so there are far fewer minimizers to shuffle than positions. Shorter k-grams reduce the
shuffle volume, while longer ones reduce false positives.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from placekin.llm.arrays import (
    GOLDEN_GAMMA,
    change_mask,
    split_by_size,
    mix64,
    concat_ranges,
    sliding_minimum,
)
from placekin.llm.parcels import (
    PAYLOAD_SCHEMA,
    deserialize_records,
    concat_records,
    serialize_records,
)
from placekin.llm.texts import Texts, sliding_uint64, iter_text_batches

# A run is `count` windows from `start` with the same minimizer; `shared` flags known shared runs.
RUN_DTYPE = np.dtype(
    [
        ("minimizer", np.uint64),
        ("doc_id", np.int64),
        ("start", np.uint32),
        ("count", np.uint32),
        ("shared", bool),
    ]
)

# Approximate number of runs per shuffle batch and per bucket. One task processes each bucket.
BUCKET_RUNS = 1 << 20
# Split passages before a minimizer divisible by RUNS_PER_PASSAGE, and cap their window count.
RUNS_PER_PASSAGE = 16
WINDOWS_PER_PASSAGE = 4096
# Windows hashed at a time, regardless of text length, so that the hashes fit in the CPU cache.
WINDOWS_PER_SLICE = 1 << 14


def shared_passages(segments: DataFrame, window: int, gram: int) -> DataFrame:
    """Return (doc_id, passages), with (start, size) spans covering all windows documents share.

    `segments` (doc_id, start, data) holds the document ranges to scan. Passage boundaries are
    content-defined, so copies of a long segment split into identical passages. Consecutive
    passages overlap by `window - 1` bytes.
    """
    total_bytes = segments.selectExpr("sum(length(data))").first()[0] or 0
    bucket_bytes = BUCKET_RUNS * (window - gram + 2) // 2
    buckets = total_bytes // bucket_bytes + 1
    partition_fn = partial(
        _partition_runs, window=window, gram=gram, buckets=buckets, limit=bucket_bytes
    )
    by_minimizer = segments.mapInArrow(partition_fn, PAYLOAD_SCHEMA).groupBy("address")
    shared_runs = by_minimizer.applyInArrow(
        lambda rows: _route_shared_runs(rows, buckets), PAYLOAD_SCHEMA
    )
    return shared_runs.groupBy("address").applyInArrow(
        lambda rows: _build_passages(rows, window),
        "doc_id bigint, passages array<struct<start bigint, size bigint>>",
    )


def minimizer_changes(
    data: bytes, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window positions where the minimizer changes, and the minimizer at each."""
    words = sliding_uint64(data)
    positions = [np.zeros(0, np.int64)]
    minimizers = [np.zeros(0, np.uint64)]
    for start in range(0, len(data) - window + 1, WINDOWS_PER_SLICE):
        lanes = words[start : start + WINDOWS_PER_SLICE + window - 1] << 8 * max(
            8 - gram, 0
        )
        count = len(lanes) - gram + 1
        hashes = lanes[max(gram - 8, 0) :][:count] * GOLDEN_GAMMA
        for offset in range(0, gram - 8, 8):
            hashes += lanes[offset : offset + count]
            hashes *= GOLDEN_GAMMA
        min_hashes = sliding_minimum(hashes, window - gram + 1)
        changed = np.flatnonzero(change_mask(min_hashes))
        positions.append(start + changed)
        minimizers.append(min_hashes[changed])
    positions = np.concatenate(positions)
    minimizers = np.concatenate(minimizers)
    changed = change_mask(minimizers)
    return positions[changed], mix64(minimizers[changed])


def _build_runs(
    segments: pa.RecordBatch, texts: Texts, window: int, gram: int
) -> np.ndarray:
    positions, minimizers = minimizer_changes(texts.data, window, gram)
    # Runs also end at each text's last full window. Windows crossing a text boundary are dropped.
    limits = np.maximum(texts.bounds[1:] - window + 1, texts.bounds[:-1])
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[positions], is_boundary[texts.bounds], is_boundary[limits] = (
        True,
        True,
        True,
    )
    run_bounds = np.flatnonzero(is_boundary)
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(run_bounds.searchsorted(texts.bounds))
    )
    valid = np.flatnonzero(run_bounds[:-1] < limits[text_indices])
    starts = run_bounds[valid]
    text_indices = text_indices[valid]
    runs = np.zeros(len(valid), RUN_DTYPE)
    runs["minimizer"] = minimizers[positions.searchsorted(starts, "right") - 1]
    runs["doc_id"] = segments["doc_id"].to_numpy()[text_indices]
    offsets = segments["start"].to_numpy() - texts.bounds[:-1]
    runs["start"], runs["count"] = (
        starts + offsets[text_indices],
        run_bounds[valid + 1] - starts,
    )
    return runs


def _mark_shared(runs: np.ndarray) -> np.ndarray:
    """Flag runs whose minimizer occurs in multiple documents; return one run index per minimizer.

    An already flagged run also represents other documents, whose runs may not be in this array.
    """
    minimizers, doc_ids = (
        np.ascontiguousarray(runs[name]) for name in ("minimizer", "doc_id")
    )
    order = np.argsort(minimizers)
    is_group_start = change_mask(minimizers[order])
    doc_ids = doc_ids[order]
    group_starts = np.flatnonzero(is_group_start)
    is_shared_group = np.zeros(len(group_starts) + 1, bool)
    group_ids = np.cumsum(is_group_start)
    is_shared_group[group_ids[change_mask(doc_ids) & ~is_group_start]] = True
    shared = runs["shared"].copy()
    is_shared_group[group_ids[shared[order]]] = True
    shared[order] = is_shared_group[group_ids]
    runs["shared"] = shared
    return order[group_starts]


def _hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hashes >> 32) * buckets >> 32


def _document_bucket(runs: np.ndarray, buckets: int) -> np.ndarray:
    return _hash_to_bucket(mix64(runs["doc_id"].astype(np.uint64)), buckets)


def _partition_runs(
    batches: Iterator[pa.RecordBatch], window: int, gram: int, buckets: int, limit: int
) -> Iterator[pa.RecordBatch]:
    """Partition runs by minimizer, sending only one representative per known shared minimizer.

    The rest are partitioned by document to avoid skew from passages that occur in most documents.
    """
    for batch in batches:
        for row_slice in split_by_size(
            pc.binary_length(batch["data"]).to_numpy(), limit
        ):
            segments = batch[row_slice]
            text_batches = iter_text_batches(segments["data"])
            runs = concat_records(
                (
                    _build_runs(segments[rows], texts, window, gram)
                    for rows, texts in text_batches
                ),
                RUN_DTYPE,
            )
            representatives = _mark_shared(runs)
            route_by_doc = runs["shared"].copy()
            route_by_doc[representatives] = False
            minimizer_buckets = _hash_to_bucket(runs["minimizer"], buckets)
            yield serialize_records(
                np.where(
                    route_by_doc, _document_bucket(runs, buckets), minimizer_buckets
                ),
                runs,
            )


def _route_shared_runs(rows: pa.Table, buckets: int) -> pa.Table:
    runs = deserialize_records(rows, RUN_DTYPE)
    _mark_shared(runs)
    runs = runs.take(np.flatnonzero(runs["shared"]))
    runs["minimizer"] %= RUNS_PER_PASSAGE
    return pa.table(serialize_records(_document_bucket(runs, buckets), runs))


def _build_passages(rows: pa.Table, window: int) -> pa.Table:
    runs = deserialize_records(rows, RUN_DTYPE)
    runs = runs.take(np.lexsort((runs["start"], runs["doc_id"])))
    runs = runs.take(
        np.flatnonzero(change_mask(runs["doc_id"], runs["start"], runs["count"]))
    )
    starts = runs["start"].astype(np.int64)
    counts = runs["count"].astype(np.int64)
    is_boundary = change_mask(runs["doc_id"]) | (runs["minimizer"] == 0)
    is_boundary[1:] |= starts[1:] != (starts + counts)[:-1]
    first_runs = np.flatnonzero(is_boundary)
    counts = np.add.reduceat(counts, first_runs)
    num_chunks = -(-counts // WINDOWS_PER_PASSAGE)
    offsets = WINDOWS_PER_PASSAGE * concat_ranges(np.zeros_like(num_chunks), num_chunks)
    first_runs = np.repeat(first_runs, num_chunks)
    counts = np.repeat(counts, num_chunks)
    sizes = np.minimum(counts - offsets, WINDOWS_PER_PASSAGE) + window - 1
    passages = pa.StructArray.from_arrays(
        [starts[first_runs] + offsets, sizes], ["start", "size"]
    )
    doc_ids = runs["doc_id"][first_runs]
    bounds = np.flatnonzero(change_mask(doc_ids))
    passages_by_doc = pa.ListArray.from_arrays(
        np.append(bounds, len(doc_ids)), passages
    )
    return pa.table({"doc_id": doc_ids[bounds], "passages": passages_by_doc})
