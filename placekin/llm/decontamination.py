"""Detect benchmark contamination in training documents using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003) selects the k-gram with the minimum hash in
each window of words. Identical windows select the same k-gram, so joining document and benchmark
fingerprints finds every shared window. Each seed includes its context and is extended word by word:
hashes only generate candidates, which are verified against the actual words.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekin.llm.arrays import (
    change_mask,
    concat_ranges,
    record_batch,
    sliding_minimum,
)
from placekin.llm.scratch import ScratchSpace
from placekin.llm.texts import Words, ngram_hashes, iter_keyed_text_batches
from placekin.operators.joins import broadcast_if_small, lookup_join
from placekin.operators.staging import repartition_for_parsing

SEED_SCHEMA = (
    "seed struct<span int, fingerprint bigint, position bigint, "
    "before array<binary>, gram array<binary>, after array<binary>>"
)

# Documents are prefiltered with a Bloom filter of benchmark fingerprints. These set its size in
# 64-bit words and the shifts that extract bit indices from a fingerprint. A more saturated filter
# only sends more rows to the join.
BLOOM_WORDS = 1 << 20
BLOOM_SHIFTS = (20, 26, 32)

LOW_32_MASK = np.uint64(0xFFFFFFFF)


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Find the words in each document (doc_id, text) that match a benchmark item (item_id, text).

    A word matches if it lies in `window` consecutive words that also appear in an item; shorter
    items must match in full. Words are runs of letters, digits and non-ASCII characters, with A-Z
    lowercased. Each output row has `doc_id`, `n_words`, `n_hit`, `spans` (zero-based, end-exclusive
    ranges of matched words), the sorted `item_ids`, and `contaminated`, which is true when there is
    a match and matches cover at least `min_percent` percent of the document's words.

    Null texts have no words. Duplicate documents yield duplicate results, and a document with a
    null `doc_id` never matches. Rows sharing an `item_id` form one item; an item with a null ID can
    match but is not listed.
    """
    scratch = ScratchSpace(documents.sparkSession)
    item_type, doc_type = (
        df.schema[key].dataType.simpleString()
        for df, key in ((benchmark, "item_id"), (documents, "doc_id"))
    )
    item_seeds = scratch.table(
        benchmark.select("item_id", "text")
        .mapInArrow(
            partial(_item_seeds, window=window), f"item_id {item_type}, {SEED_SCHEMA}"
        )
        .selectExpr("item_id", "seed.* except (position)")
        .distinct()
    )
    spans = [span for (span,) in item_seeds.select("span").distinct().collect()]
    bloom_filter = scratch.spark.sparkContext.broadcast(_build_bloom_filter(item_seeds))
    scanned = scratch.table(
        repartition_for_parsing(documents.select("doc_id", "text")).mapInArrow(
            partial(_document_seeds, spans=spans, screen=bloom_filter),
            f"doc_id {doc_type}, n_words bigint, {SEED_SCHEMA}",
        )
    )
    matches = _find_matched_words(
        scanned.filter("seed is not null").select("doc_id", "seed.*"), item_seeds
    )
    starts_sql = (
        "filter(words, (word, at) -> get(words, at - 1) is distinct from word - 1)"
    )
    ends_sql = (
        "filter(words, (word, at) -> get(words, at + 1) is distinct from word + 1)"
    )
    return scratch.result(
        scanned.filter("n_words is not null")
        .join(matches, "doc_id", "left")
        .withColumn("words", F.expr("coalesce(words, array())"))
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(words)) as n_hit",
            f"zip_with({starts_sql}, {ends_sql}, (a, b) -> struct(a as start, b + 1 as end)) as spans",
            "coalesce(item_ids, array()) as item_ids",
            f"size(words) > 0 and 100L * size(words) >= {min_percent} * n_words as contaminated",
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop documents that `find_contamination` flags as contaminated, preserving all columns."""
    report = find_contamination(documents, benchmark, window, min_percent)
    flagged_ids = report.filter("contaminated").select("doc_id")
    return documents.join(
        broadcast_if_small(flagged_ids, flagged_ids.count()), "doc_id", "left_anti"
    )


def winnow(
    words: Words, hashes: np.ndarray, window_size: int, word_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of each window's minimum-hash k-gram (leftmost on ties).

    Only the first `word_counts` words of each text are considered.
    """
    gram_size = _gram_size(window_size)
    gram_hashes = ngram_hashes(hashes, gram_size)
    indexed_hashes = (gram_hashes & ~LOW_32_MASK) | np.arange(
        len(gram_hashes), dtype=np.uint64
    )
    window_starts = concat_ranges(
        words.bounds[:-1], np.maximum(word_counts - window_size + 1, 0)
    )
    positions = (
        sliding_minimum(indexed_hashes, window_size - gram_size + 1)[window_starts]
        & LOW_32_MASK
    ).view(np.int64)
    positions = positions[change_mask(positions)]
    return positions, gram_hashes[positions].view(np.int64)


def _gram_size(window_size: int) -> int:
    return window_size // 2 + 1


def _item_seeds(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for item_ids, texts in iter_keyed_text_batches(batches):
        words = texts.words()
        hashes = words.hashes()
        window_sizes = np.minimum(words.counts, window)
        for window_size in set(window_sizes.tolist()) - {0}:
            positions, fingerprints = winnow(
                words, hashes, window_size, words.counts * (window_sizes == window_size)
            )
            text_indices, seeds = _build_seeds(
                words, window_size, positions, fingerprints
            )
            yield record_batch(item_id=item_ids.take(text_indices), seed=seeds)


def _document_seeds(
    batches: Iterator[pa.RecordBatch], spans: list[int], screen: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield one word-count row per document and one row per seed that passes the Bloom filter."""
    for doc_ids, texts in iter_keyed_text_batches(batches):
        words = texts.words()
        hashes = words.hashes()
        empty = np.zeros(0, np.int64)
        null_seeds = pa.nulls(len(texts), _build_seeds(words, 1, empty, empty)[1].type)
        yield record_batch(doc_id=doc_ids, n_words=words.counts, seed=null_seeds)
        for window_size in spans:
            positions, fingerprints = winnow(words, hashes, window_size, words.counts)
            bloom_words = screen.value[fingerprints & (BLOOM_WORDS - 1)]
            bits = [
                bloom_words >> (fingerprints >> shift & 63) & 1
                for shift in BLOOM_SHIFTS
            ]
            hits = np.flatnonzero(np.logical_and.reduce(bits))
            if len(hits):
                text_indices, seeds = _build_seeds(
                    words, window_size, positions[hits], fingerprints[hits]
                )
                null_counts = pa.nulls(len(seeds), pa.int64())
                yield record_batch(
                    doc_id=doc_ids.take(text_indices), n_words=null_counts, seed=seeds
                )


def _build_seeds(
    words: Words, window_size: int, positions: np.ndarray, fingerprints: np.ndarray
) -> tuple[np.ndarray, pa.StructArray]:
    """Return each k-gram's text index and seed, with context for every window containing it."""
    text_indices = np.searchsorted(words.bounds, positions, "right") - 1
    text_starts = words.bounds[text_indices]
    text_ends = words.bounds[text_indices + 1]
    gram_ends = positions + _gram_size(window_size)
    seeds = record_batch(
        span=np.full(len(positions), window_size, np.int32),
        fingerprint=fingerprints,
        position=positions - text_starts,
        before=words.lists(np.maximum(gram_ends - window_size, text_starts), positions),
        gram=words.lists(positions, gram_ends),
        after=words.lists(gram_ends, np.minimum(positions + window_size, text_ends)),
    )
    return text_indices, seeds.to_struct_array()


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    bits_sql = " | ".join(
        f"shiftleft(1L, int((fingerprint >> {shift}) & 63))" for shift in BLOOM_SHIFTS
    )
    grouped = item_seeds.groupBy(F.expr(f"fingerprint & {BLOOM_WORDS - 1} as word"))
    nonzero_words = grouped.agg(F.expr(f"bit_or({bits_sql}) as bits")).toArrow()
    bloom_filter = np.zeros(BLOOM_WORDS, np.int64)
    bloom_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom_filter


def _find_matched_words(doc_seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Return (doc_id, words, item_ids) for seeds that extend to match a full window of an item."""
    item_seeds = item_seeds.withColumnsRenamed(
        {"before": "item_before", "after": "item_after"}
    )
    left_length_sql = _common_prefix_length_sql(
        "reverse(before)", "reverse(item_before)"
    )
    right_length_sql = _common_prefix_length_sql("after", "item_after")
    return (
        lookup_join(doc_seeds, item_seeds, ["fingerprint", "span", "gram"])
        .withColumn("start", F.expr(f"position - {left_length_sql}"))
        .withColumn("stop", F.expr(f"position + size(gram) + {right_length_sql}"))
        .filter("stop - start >= span")
        .groupBy("doc_id")
        .agg(
            F.expr("collect_set(sequence(start, stop - 1)) as words"),
            F.expr("sort_array(collect_set(item_id)) as item_ids"),
        )
        .withColumn("words", F.expr("sort_array(array_distinct(flatten(words)))"))
    )


def _common_prefix_length_sql(left: str, right: str) -> str:
    """Return a SQL expression for the length of the common prefix of two arrays."""
    equal_sql = f"zip_with({left}, {right}, (a, b) -> coalesce(a = b, false))"
    return f"(array_position(array_append({equal_sql}, false), false) - 1)"
