import os
import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from placekin.llm.arrays import merge_spans, sliding_minimum
from placekin.llm.parcels import deserialize_records, serialize_records
from placekin.llm.scratch import ScratchSpace
from placekin.llm.shipping import broadcast_with_code
from placekin.llm.texts import Texts, iter_text_batches
from placekin.llm.tokenizing import CachingEncoder, default_tokenizer
from tests.llm.corpus import tokenise

FRAGMENTS = [*"aB1 \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000'.é日😀…"]
FRAGMENTS += ["'s", "!!", "<|endoftext|>"]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
)


@pytest.fixture(scope="module")
def encoder():
    return CachingEncoder(default_tokenizer())


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


@given(TEXTS, st.integers(1, 60))
@settings(deadline=None)
def test_words_and_hashes_are_independent_of_batch_size(texts, batch_size):
    actual, hashes = [], {}
    for _, batch in iter_text_batches(pa.array(texts, pa.string()), batch_size):
        words = batch.words()
        word_lists = words.lists(words.bounds[:-1], words.bounds[1:])
        actual += word_lists.to_pylist()
        for word, word_hash in zip(word_lists.flatten().to_pylist(), words.hashes()):
            assert hashes.setdefault(word, word_hash) == word_hash
    assert actual == [tokenise(text) for text in texts]
    assert len(set(hashes.values())) == len(hashes)


@given(texts=TEXTS)
@settings(deadline=None, max_examples=300)
def test_encoder_matches_tokenizer_and_round_trips(encoder, tokenizer, texts):
    input_texts = Texts.of(pa.array(texts, pa.string()))
    ids, bounds = encoder.encode(input_texts)
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(bounds, bounds[1:])
    ] == expected
    assert encoder.decode(ids).data == input_texts.data
    assert encoder.offsets(ids)[bounds].tolist() == input_texts.bounds.tolist()


def test_broadcast_encoder_unpickles_without_package_installed(
    spark, encoder, tmp_path
):
    script = "import pickle, sys; assert pickle.load(open(sys.argv[1], 'rb')).offsets([0])[1] == 1"
    broadcast = broadcast_with_code(spark, encoder)
    subprocess.run(
        [sys.executable, "-I", "-c", script, broadcast._path], cwd=tmp_path, check=True
    )


def test_encoder_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        CachingEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@given(st.lists(st.integers(0, 9), max_size=40), st.integers(1, 25))
def test_sliding_minimum(values, width):
    expected = [min(values[i : i + width]) for i in range(len(values) - width + 1)]
    assert sliding_minimum(np.array(values, int), width).tolist() == expected


def test_spans_merge_only_within_the_same_key():
    spans = np.array([(7, 5, 9), (-1, 0, 6), (7, 0, 5), (7, 1, 2), (7, 10, 11)]).T
    assert np.array(merge_spans(*spans)).T.tolist() == [
        [-1, 0, 6],
        [7, 0, 9],
        [7, 10, 11],
    ]


@given(st.lists(st.tuples(st.integers(0, 300), st.integers(-(2**63), 2**63 - 1))))
@settings(deadline=None)
def test_serialization_round_trip_preserves_all_records(rows):
    records = np.array(rows, [("address", np.uint16), ("value", np.int64)])
    actual = deserialize_records(
        pa.table(serialize_records(records["address"], records)), records.dtype
    )
    assert actual.tolist() == sorted(rows, key=lambda row: row[0])


def test_scratch_space_cleans_up_only_its_own_intermediate_tables(spark):
    scratch = ScratchSpace(spark)
    intermediate_df = scratch.table(spark.range(3))
    files = [path.removeprefix("file://") for path in intermediate_df.inputFiles()]
    assert scratch.result(intermediate_df.filter("id > 0")).count() == 2
    assert files and not any(map(os.path.exists, files))
    with pytest.raises(KeyError):
        scratch.release(ScratchSpace(spark).table(spark.range(1)))
