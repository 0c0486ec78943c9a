"""Deduplicate long substrings across documents by suffix sorting, keeping the earliest copy.

Sorting has by far the highest cost per byte, so its input is reduced to candidate passages
(`shared_passages`), and byte-identical passages are deduplicated first. The latter also prevents
a text with a million copies from being sorted a million times.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekin.llm.arrays import merge_spans, record_batch
from placekin.llm.difference_cover import (
    MIN_MERGE_DEPTH,
    PartitionSizing,
    find_repeated_spans,
)
from placekin.llm.scratch import ScratchSpace
from placekin.llm.shared_passages import shared_passages
from placekin.operators.joins import lookup_join
from placekin.operators.staging import repartition_for_parsing

REMOVED_SCHEMA = "doc_id bigint, removed array<struct<start bigint, end bigint>>"

# K-gram size as a fraction of the window: a cheap pre-filter pass, then a more selective one.
GRAM_FRACTIONS = (0.56, 0.84)


def drop_repeated_substrings(
    documents: DataFrame,
    min_bytes: int = 50,
    sizing: PartitionSizing = PartitionSizing(),
) -> DataFrame:
    """Return (doc_id, n_bytes, removed, kept) for each input row (doc_id, text).

    A byte of the UTF-8 text is removed if it lies in a `min_bytes` window that also occurs in a
    document with a lower id. `removed` lists the maximal removed spans. `kept` is the remainder,
    stored as binary because a span may end mid-character. Repeats within a document are retained.

    Null text is treated as empty. Duplicate rows count as one document and each gets its result.
    Rows with a null `doc_id` are not compared, and other columns are ignored.
    """
    if min_bytes < MIN_MERGE_DEPTH:
        raise ValueError(f"min_bytes must be at least {MIN_MERGE_DEPTH}")
    scratch = ScratchSpace(documents.sparkSession)
    texts = documents.selectExpr(
        "bigint(doc_id) as doc_id", "binary(coalesce(text, '')) as text"
    )
    segments = (
        repartition_for_parsing(texts)
        .filter("doc_id is not null")
        .selectExpr("doc_id", "0L start", "text data")
    )
    span_dfs, candidate_dfs = [], []
    for fraction in GRAM_FRACTIONS:
        candidate_dfs.append(
            _sift(scratch, texts, segments, min_bytes, round(fraction * min_bytes))
        )
        duplicates = (
            candidate_dfs[-1].filter("data is null").select("doc_id", "start", "end")
        )
        span_dfs.append(scratch.table(duplicates))
        segments = candidate_dfs[-1].filter("data is not null").drop("end")
    scratch.release(*candidate_dfs[:-1])
    span_dfs.append(find_repeated_spans(scratch, segments, min_bytes, sizing))
    removed = scratch.result(
        reduce(DataFrame.union, span_dfs)
        .groupBy("doc_id")
        .agg(F.expr("collect_list(struct(start, end)) as removed"))
        .mapInArrow(_merge, REMOVED_SCHEMA)
    )
    # Spark concatenates string bytes unchanged, even if they contain partial UTF-8 characters.
    kept_segments_sql = _bind_text_sql(
        "zip_with(array_prepend(removed.end, 0L), array_append(removed.start, n_bytes), "
        "(start, stop) -> string(substring(whole, start + 1, stop - start)))"
    )
    return (
        texts.join(removed.hint("shuffle_hash"), "doc_id", "left")
        .withColumn("n_bytes", F.expr("bigint(length(text))"))
        .withColumn("removed", F.expr("coalesce(removed, array())"))
        .selectExpr(
            "doc_id",
            "n_bytes",
            "removed",
            f"binary(array_join({kept_segments_sql}, '')) as kept",
        )
    )


def _sift(
    scratch: ScratchSpace, texts: DataFrame, segments: DataFrame, window: int, gram: int
) -> DataFrame:
    """Return (doc_id, start, end, data) for the passages in `segments` that may be shared.

    `data` is null if a document with a lower id has an identical passage, matched by 128-bit hash.
    """
    spans = scratch.table(shared_passages(segments, window, gram))
    passage_sql = (
        "struct(it.start as start, substring(whole, it.start + 1, it.size) as data)"
    )
    extract_sql = _bind_text_sql(f"transform(passages, it -> {passage_sql})")
    passages = scratch.table(
        texts.join(spans.hint("shuffle_hash"), "doc_id")
        .selectExpr("doc_id", f"inline({extract_sql})")
        .selectExpr("*", "xxhash64(0, data) as high", "xxhash64(1, data) as low")
    )
    first_doc_ids = passages.groupBy("high", "low").agg(
        F.expr("min(doc_id) as first_id")
    )
    candidates = scratch.table(
        lookup_join(passages, first_doc_ids, ["high", "low"]).selectExpr(
            "doc_id",
            "start",
            "start + length(data) as end",
            "if(doc_id = first_id, data, null) as data",
        )
    )
    scratch.release(spans, passages)
    return candidates


def _bind_text_sql(expression: str) -> str:
    """Bind `text` to `whole` in SQL. A lambda referencing the column would copy it on each call."""
    return f"transform(array(text), whole -> {expression})[0]"


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        span_lists, rows = batch["removed"], np.arange(batch.num_rows + 1)
        endpoints = (field.to_numpy() for field in span_lists.flatten().flatten())
        row_indices, starts, ends = merge_spans(
            np.repeat(rows[:-1], span_lists.value_lengths()), *endpoints
        )
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        removed = pa.ListArray.from_arrays(row_indices.searchsorted(rows), spans)
        yield record_batch(doc_id=batch["doc_id"], removed=removed)
