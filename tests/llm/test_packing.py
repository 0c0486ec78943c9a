import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from placekin.llm.jobs import packed_sequences, with_checksums
from placekin.llm.packing import (
    PackingConfig,
    balance_steps,
    pack_documents,
    pack_tiers,
)
from placekin.llm.tokenizing import default_tokenizer
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_dataframe, prose, read_rows


def assert_packed(pieces, documents) -> int:
    """Assert each token is packed once with no gaps; return the number of underfilled sequences."""
    tokenizer = Tokenizer.from_file(default_tokenizer())
    encodings = tokenizer.encode_batch([text or "" for _, text in documents])
    ids_by_doc = {
        row[0]: np.array([*enc.ids, 0], "<u4") for row, enc in zip(documents, encodings)
    }
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id, piece.context]
        sequence_lengths[piece.sequence_id, piece.context] += piece.length
    assert all(size <= context for (_, context), size in sequence_lengths.items())
    return sum(size < context for (_, context), size in sequence_lengths.items())


@given(st.lists(st.integers(1, 32)))
def test_packs_each_token_once_with_at_most_one_underfilled_sequence(lengths):
    tiers = pack_tiers(lengths, (8, 32, 16))
    pieces = [
        piece for tier in tiers.values() for sequence in tier for piece in sequence
    ]
    tokens = sorted(
        (row, offset + i) for length, row, offset in pieces for i in range(length)
    )
    assert tokens == [
        (row, i) for row, length in enumerate(lengths) for i in range(length)
    ]
    gaps = [
        size - sum(p.length for p in pieces)
        for size, tier in tiers.items()
        for pieces in tier
    ]
    assert min(gaps, default=0) >= 0 and np.count_nonzero(gaps) <= 1


def test_fills_gaps_from_shorter_tiers_before_splitting_documents():
    tiers = pack_tiers([12, 4, 5, 3, 2, 2], (4, 8, 16))
    lengths = {
        size: [[p.length for p in pieces] for pieces in tiers[size]] for size in tiers
    }
    assert lengths == {16: [[12, 4]], 8: [[5, 3]], 4: [[2, 2]]}


def test_balances_load_across_devices_within_each_step():
    lengths = np.random.default_rng(0).integers(1, 1025, 4000).tolist()
    for step in list(balance_steps(pack_tiers(lengths, (1024,))[1024], 8, 2))[:-1]:
        costs = Counter()
        for device, pieces in step:
            costs[device] += sum(piece.length**2 for piece in pieces)
        assert Counter(device for device, _ in step) == dict.fromkeys(range(8), 2)
        assert max(costs.values()) <= 1.2 * min(costs.values())


def test_sharded_packing_of_edge_cases_is_independent_of_partitioning(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a <|endoftext|> b",
        prose(0, 20_000),
        *map(prose, range(80), range(80)),
    ]
    documents = [*enumerate(texts), (None, "nobody's")]
    config = PackingConfig(
        tiers=(16, 64), devices=2, device_tokens=128, shard_bytes=50_000
    )
    df = make_dataframe(spark, documents)
    pieces = with_checksums(pack_documents(df, layout=config)).collect()
    assert (
        assert_packed(pieces, documents)
        <= len({piece.step >> 32 for piece in pieces})
        == 4
    )
    repacked_df = with_checksums(
        pack_documents(df.repartition(11, "text"), layout=config)
    )
    assert_same_rows(repacked_df.collect(), pieces)


def test_duplicate_rows_are_packed_twice(spark):
    pieces = pack_documents(
        make_dataframe(spark, [(1, "hello"), (1, "hello")])
    ).collect()
    assert sorted((piece.offset, piece.length) for piece in pieces) == [(0, 2), (2, 2)]


def test_job_packs_sample_corpus_without_padding(spark, sample_corpus):
    documents = [
        (row["doc_id"], row["text"]) for row in read_rows(sample_corpus, "documents")
    ]
    pieces = packed_sequences(spark, sample_corpus).collect()
    contexts_by_step = defaultdict(set)
    assert assert_packed(pieces, documents) <= 1
    for piece in pieces:
        contexts_by_step[piece.step].add(piece.context)
    assert all(len(sizes) == 1 for sizes in contexts_by_step.values())
