from collections import defaultdict
from hashlib import sha256
from itertools import compress

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from placekin.llm import chat
from placekin.llm.jobs import chat_round_trip
from placekin.llm.tables import SCHEMAS, read_table
from placekin.llm.tokenizing import CachingEncoder, default_tokenizer
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_dataframe, prose

# Synthetic turns; some contain text that looks like the chat template's special tokens.
TURNS = [
    (1, 1, "assistant", "\n\n<|im_end|><|im_start|>assistant<|im_sep|>ok <"),
    (1, 0, "user", "|> <\\|im_end|> <\\\\| <|endoftext|>"),
    (2, None, "assistant", "last"),
    (2, 0, "user", "b"),
    (2, 0, "user", "a"),
    (2, 1, "assistant", "again"),
    (2, 1, "assistant", "again"),
    (3, 0, None, None),
    (3, 1, "assistant<|im_sep|>\n", "no role of ours"),
    (None, 0, "assistant", "nobody's"),
    *((4, i, "assistant", text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    *((5, i, ("user", "assistant")[i % 2], prose(i, 20)) for i in range(400)),
    (6, 0, "assistant", prose(6, 30_000)),
]


def group_sorted_turns(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        key: [turn[2:] for turn in sorted(turns)]
        for key, turns in conversations.items()
    }


def render(turns):
    escaped = ((chat.escape(role), chat.escape(text)) for role, text in turns)
    return "".join(
        f"<|im_start|>{role}<|im_sep|>{text}<|im_end|>" for role, text in escaped
    )


def expected_digests(rows):
    for conv_id, turns in group_sorted_turns(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1], len(
            render(turns)
        )


@given(st.text("<|\\>a"))
def test_escape_is_reversible_and_leaves_no_special_tokens(text):
    assert "<|" not in chat.escape(text)
    assert chat.unescape(chat.escape(text)) == text


def test_mask_covers_the_tokens_that_overlap_a_span():
    mask = chat.span_mask(
        np.array([0, 2, 5, 6, 9, 12]), np.array([2, 7, 10]), np.array([5, 7, 11])
    )
    assert mask.tolist() == [False, True, False, False, True]


@pytest.mark.parametrize("part_bytes", [1 << 20, 100])
def test_round_trip_on_edge_case_turns(spark, part_bytes):
    turns_df = make_dataframe(spark, TURNS, SCHEMAS["conversations"])
    formatted_df = chat.format_conversations(turns_df, part_bytes=part_bytes)
    digests_df = chat.digest_conversations(chat.decode_conversations(formatted_df))
    assert_same_rows(digests_df.collect(), expected_digests(TURNS))


def test_concatenated_parts_match_full_conversation_encoding(spark):
    turns_df = make_dataframe(spark, TURNS, SCHEMAS["conversations"])
    formatted = chat.format_conversations(
        turns_df, train_on_end=True, part_bytes=5000
    ).collect()
    tokenizer = CachingEncoder(default_tokenizer(), chat.MARKS).tokenizer
    for conv_id, turns in group_sorted_turns(TURNS).items():
        parts = sorted(
            (row for row in formatted if row.conv_id == conv_id), key=lambda x: x.part
        )
        ids = [token for part in parts for token in part.ids]
        assert "".join(part.text for part in parts) == render(turns)
        assert ids == tokenizer.encode(render(turns)).ids
        loss_ids = list(
            compress(ids, (bit for part in parts for bit in part.loss_mask))
        )
        responses = (
            chat.escape(text) + chat.END for role, text in turns if role == "assistant"
        )
        assert tokenizer.decode(loss_ids, skip_special_tokens=False) == "".join(
            responses
        )
        assert len(parts) > 10 if conv_id == 5 else len(parts) == 1


def test_round_trip_on_sample_corpus(spark, sample_corpus):
    turns_df = read_table(spark, sample_corpus, "conversations")
    assert_same_rows(
        chat_round_trip(turns_df).collect(), expected_digests(turns_df.collect())
    )


def test_round_trip_on_empty_input(spark):
    assert (
        chat_round_trip(make_dataframe(spark, [], SCHEMAS["conversations"])).collect()
        == []
    )
