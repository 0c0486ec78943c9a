import random
from hashlib import sha256

import numpy as np
import pytest

from placekin.llm.difference_cover import PartitionSizing
from placekin.llm.jobs import repeated_substrings
from placekin.llm.record_order import count_splitters_below, rank_records
from placekin.llm.shared_passages import (
    WINDOWS_PER_SLICE,
    minimizer_changes,
    shared_passages,
)
from placekin.llm.substring_dedup import drop_repeated_substrings
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_dataframe, prose, read_rows


def brute_force(rows, size):
    """Yield (doc_id, n_bytes, spans, kept) after removing windows that occur in a lower doc_id."""
    rows, min_doc_ids = [(doc_id, (text or "").encode()) for doc_id, text in rows], {}
    for doc_id, data in sorted(
        (row for row in rows if row[0] is not None), reverse=True
    ):
        min_doc_ids.update(
            (data[i : i + size], doc_id) for i in range(len(data) - size + 1)
        )
    for doc_id, data in rows:
        drop_mask = np.zeros(len(data), bool)
        for i in range(len(data) - size + 1 if doc_id is not None else 0):
            if min_doc_ids[data[i : i + size]] < doc_id:
                drop_mask[i : i + size] = True
        spans = np.flatnonzero(np.diff(drop_mask, prepend=False, append=False)).reshape(
            -1, 2
        )
        yield doc_id, len(data), spans.tolist(), np.frombuffer(data, np.uint8)[
            ~drop_mask
        ].tobytes()


def make_overlapping_documents(size: int) -> list[tuple]:
    """Build documents sharing ~`size` bytes at varied offsets, plus edge cases and duplicates."""
    rng = random.Random(size)
    source = prose(1, 150, "ab")
    slices = [(rng.randrange(600), size + rng.randint(-2, 2)) for _ in range(150)]
    texts = [
        f"{i}{'x' * (i % 9)}{source[a : a + n]}é{i}" for i, (a, n) in enumerate(slices)
    ]
    hot_key_texts = [f"{prose(i, 2)} {prose(0, 15)} {i}" for i in range(300)]
    long_texts = [
        prose(2, 3000),
        prose(2, 3000)[777:],
        "ab" * 9000,
        "ba" * 9001,
        prose(3, 20) * 2,
    ]
    rows = list(
        enumerate([*texts, *hot_key_texts, *long_texts, *EDGE_CASE_TEXTS * 2], -40)
    )
    return [*rows, rows[3], rows[200], (None, source), (2**62, source)]


@pytest.mark.parametrize("size", [7, 50, 130])
def test_matches_brute_force_across_blocks_and_range_partitions(spark, size):
    rows = make_overlapping_documents(size)
    sizing = PartitionSizing(block_bytes=9000, range_records=4000)
    results = drop_repeated_substrings(
        make_dataframe(spark, rows), size, sizing
    ).collect()
    actual = [
        (a, b, [list(span) for span in spans], bytes(kept))
        for a, b, spans, kept in results
    ]
    assert_same_rows(actual, brute_force(rows, size))


def test_frequent_window_spanning_multiple_range_partitions(spark):
    rows = [(i, f"{i * 7919 % 1000}{'-' * 60}{i}") for i in range(400)]
    results = drop_repeated_substrings(
        make_dataframe(spark, rows), 20, PartitionSizing(8000, 900)
    ).collect()
    expected = {doc_id: kept for doc_id, _, _, kept in brute_force(rows, 20)}
    assert {row.doc_id: bytes(row.kept) for row in results} == expected


def test_document_passages_split_across_batches(spark, settings, monkeypatch):
    monkeypatch.setattr("placekin.llm.shared_passages.BUCKET_RUNS", 64)
    # Synthetic pairs: a passage occurs once in the lower doc_id and three times in the higher.
    rows = []
    for i in range(60):
        passage = prose(i, 20)[:50]
        fillers = [prose(100 + 6 * i + j, 15) for j in range(6)]
        rows += [
            (2 * i + 1, passage.join(fillers[:4])),
            (2 * i, passage.join(fillers[4:])),
        ]
    # A single partition keeps each pair's passages together, so a batch boundary falls among them.
    with settings({"spark.sql.shuffle.partitions": "1"}):
        results = drop_repeated_substrings(make_dataframe(spark, rows), 50).collect()
    expected = {doc_id: kept for doc_id, _, _, kept in brute_force(rows, 50)}
    assert {row.doc_id: bytes(row.kept) for row in results} == expected


def test_shuffle_count_is_independent_of_bucket_count(spark, monkeypatch):
    rows = [(i, 0, f"{prose(i, 60)} {prose(i % 7, 20)}".encode()) for i in range(60)]
    parts_df = spark.createDataFrame(rows, "doc_id bigint, start bigint, data binary")
    single_bucket_df = shared_passages(parts_df, 50, 42)
    # One bucket per five bytes gives about 6,000 buckets.
    monkeypatch.setattr("placekin.llm.shared_passages.BUCKET_RUNS", 1)
    multi_bucket_df = shared_passages(parts_df, 50, 42)
    plans = [
        df._jdf.queryExecution().executedPlan().toString()
        for df in (single_bucket_df, multi_bucket_df)
    ]
    assert [plan.count("Exchange") for plan in plans] == [2, 2]
    assert_same_rows(multi_bucket_df.collect(), single_bucket_df.collect())


def test_removed_span_can_split_multibyte_characters(spark):
    # The characters before the x's share their last UTF-8 byte; those after share their first.
    rows = [(1, f"\u00e9{'x' * 5}\u00e8"), (2, f"a\u0129{'x' * 5}\u00eaz")]
    actual = (
        drop_repeated_substrings(make_dataframe(spark, rows), 7)
        .filter("doc_id = 2")
        .first()
    )
    assert (actual.removed, bytes(actual.kept)) == ([(2, 9)], b"a\xc4\xaaz")


@pytest.mark.parametrize("window, gram", [(7, 4), (50, 28), (50, 42)])
def test_minimizer_depends_only_on_its_window(window, gram):
    data = bytes(random.Random(0).choices(b"ab ", k=WINDOWS_PER_SLICE + 200))
    offsets, minimizers = minimizer_changes(data, window, gram)
    assert (minimizers[1:] != minimizers[:-1]).all()
    for start in range(WINDOWS_PER_SLICE - 100, len(data) - window + 1):
        window_minimizers = minimizer_changes(
            data[start : start + window], window, gram
        )[1]
        assert window_minimizers.tolist() == [
            minimizers[offsets.searchsorted(start, "right") - 1]
        ]


def test_merging_by_views_matches_suffix_order():
    text = "".join(random.Random(0).choices("ab", k=400)).encode()
    count = len(text) - 8
    ngrams = sorted({text[i : i + 6] for i in range(len(text))})
    rank = [ngrams.index(text[i : i + 6]) for i in range(len(text))]
    fields = ["kind", "s0", "s1", "s6", "s7", "r0", "r1", "r2"]
    rows = [
        (p % 3, *text[p : p + 2], *text[p + 6 : p + 8], *rank[p : p + 3])
        for p in range(count)
    ]
    records = np.array(rows, [(name, np.uint64) for name in fields])
    for name in fields[1:]:
        records[name] <<= 40
    sort_keys = [["r0", "s6", "s7"], ["s0", "r1", "s7"], ["s0", "s1", "r2"]]
    views = [
        dict.fromkeys(kinds, sort_keys[i])
        for i, kinds in enumerate([(1, 2), (0, 1), (2, 0)])
    ]
    prefixes = [text[p : p + 8] for p in range(count)]
    counts = {
        1: rank_records(records, views),
        7: count_splitters_below(records, records[::7], views),
    }
    for step, actual in counts.items():
        assert actual.tolist() == [
            sum(x < prefix for x in prefixes[::step]) for prefix in prefixes
        ]


def test_job_matches_brute_force(spark, sample_corpus):
    rows = [
        (row["doc_id"], row["text"]) for row in read_rows(sample_corpus, "documents")
    ]
    expected = [
        (doc_id, n_bytes, n_bytes - len(kept), len(spans), sha256(kept).hexdigest())
        for doc_id, n_bytes, spans, kept in brute_force(rows, 50)
    ]
    assert_same_rows(repeated_substrings(spark, sample_corpus).collect(), expected)
