"""Format conversations for fine-tuning, with a loss mask over the assistant's messages.

Each turn is rendered as `<|im_start|>role<|im_sep|>text<|im_end|>`. Each marker is a single control
token, so no token crosses a message boundary. A conversation is rendered in full and encoded once;
the mask is computed by intersecting message spans with token spans.
"""

import hashlib
import re
from collections.abc import Collection, Iterable, Iterator
from functools import partial
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekin.llm.arrays import (
    sizes_to_offsets,
    change_mask,
    split_by_size,
    concat_ranges,
    record_batch,
)
from placekin.llm.shipping import broadcast_with_code
from placekin.llm.texts import Texts
from placekin.llm.tokenizing import (
    ENCODE_BATCH_BYTES,
    CachingEncoder,
    default_tokenizer,
)
from placekin.operators.staging import stage_table

START, SEPARATOR, END = MARKS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
CONTROL_TOKEN_BYTES = len("".join(MARKS))

FORMATTED_SCHEMA = (
    "part bigint, whole boolean, text string, ids array<int>, loss_mask array<boolean>"
)
COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
DIGEST_SCHEMA = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)


def escape(text: str) -> str:
    """Escape control sequences: "<|" becomes "<\\|", and "<\\|" gains another backslash."""
    return re.sub(r"<(?=\\*\|)", r"<\\", text)


def unescape(text: str) -> str:
    """Reverse `escape`."""
    return re.sub(r"<\\(?=\\*\|)", "<", text)


def format_conversations(
    turns: DataFrame,
    tokenizer: str | None = None,
    trained_roles: Collection[str] = ("assistant",),
    train_on_end: bool = False,
    part_bytes: int = 1 << 20,
) -> DataFrame:
    """Encode turns (conv_id, turn, role, text) as (conv_id, part, whole, text, ids, loss_mask).

    The mask covers messages from `trained_roles` and, with `train_on_end`, their end tokens. Each
    conversation yields one row with `whole` set to true, unless it exceeds `part_bytes`. In that
    case it is split at turn boundaries and distributed across tasks; concatenating its rows in
    `part` order reproduces the unsplit result.

    Turns are sorted by `turn` (nulls last), then role and text; duplicates are kept. A null role or
    text is treated as empty, rows with a null `conv_id` form one conversation, and other columns
    are ignored.
    """
    turns_df = turns.selectExpr(
        "conv_id", "turn", "coalesce(role, '') as role", "coalesce(text, '') as text"
    )
    size_sql = (
        f"sum(octet_length(role) + bigint(octet_length(text)) + {CONTROL_TOKEN_BYTES})"
    )
    oversized_df = stage_table(
        turns_df.groupBy(F.expr("conv_id as large_id"))
        .agg(
            F.expr(f"ceil({size_sql} / {part_bytes}) as sections"),
            F.expr("double(min(turn)) as low"),
            F.expr("double(max(turn)) as high"),
        )
        .filter("sections > 1")
    )
    section_sql = (
        "coalesce(width_bucket(turn, low, high, sections), sections + 1, 0) as section"
    )
    encode = partial(
        _format_batches,
        encoder=_broadcast_encoder(turns, tokenizer),
        trained_roles=trained_roles,
        train_on_end=train_on_end,
        part_bytes=part_bytes,
    )
    return (
        turns_df.join(oversized_df, F.expr("conv_id <=> large_id"), "left")
        .selectExpr(
            "conv_id", section_sql, "sections is null as whole", "turn", "role", "text"
        )
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", "section", F.asc_nulls_last("turn"), "role", "text"
        )
        .mapInArrow(encode, f"{_key(turns)}, {FORMATTED_SCHEMA}")
    )


def decode_conversations(
    formatted: DataFrame, tokenizer: str | None = None
) -> DataFrame:
    """Decode (conv_id, part, whole, turns, trained, formatted_chars) from token IDs and masks only.

    `turns` holds (role, text) structs, and `trained` holds the text of each span in the loss mask.
    """
    decoded_schema = (
        "turns array<struct<role string, text string>>, trained array<string>"
    )
    return formatted.select("conv_id", "part", "whole", "ids", "loss_mask").mapInArrow(
        partial(_read, encoder=_broadcast_encoder(formatted, tokenizer)),
        f"{_key(formatted)}, part bigint, whole boolean, {decoded_schema}, formatted_chars bigint",
    )


def digest_conversations(parts: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums to audit a dataset against its source.

    Takes the output of `decode_conversations`. `turns_sha256` hashes each turn's role and text,
    each followed by a line feed. `loss_sha256` and `loss_chars` cover all text in the loss mask.
    Text is shuffled only for multi-part conversations, which are hashed incrementally.
    """
    turns_sql = r"transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))"
    return (
        parts.withColumn("n_turns", F.expr("bigint(size(turns))"))
        .withColumn("turns", F.expr(f"array_join({turns_sql}, '')"))
        .withColumn("loss", F.expr("array_join(trained, '')"))
        .withColumn("loss_chars", F.expr("bigint(length(loss))"))
        .selectExpr(
            "conv_id",
            "part",
            "whole",
            *COUNT_COLUMNS,
            *(
                f"if(whole, sha2({name}, 256), {name}) as {name}"
                for name in ("turns", "loss")
            ),
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(_digest_batches, f"{_key(parts)}, {DIGEST_SCHEMA}")
    )


def span_mask(offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Flag tokens that overlap any span; token i covers bytes `[offsets[i], offsets[i + 1])`."""
    token_starts = np.searchsorted(offsets[1:], starts, "right")
    token_ends = np.searchsorted(offsets[:-1], ends, "left")
    mask = np.zeros(len(offsets) - 1, bool)
    mask[concat_ranges(token_starts, (token_ends - token_starts) * (ends > starts))] = (
        True
    )
    return mask


def _key(df: DataFrame) -> str:
    return f"conv_id {df.schema['conv_id'].dataType.simpleString()}"


def _broadcast_encoder(df: DataFrame, tokenizer: str | None) -> Broadcast:
    return broadcast_with_code(
        df.sparkSession, CachingEncoder(tokenizer or default_tokenizer(), MARKS)
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts; `conv_id` stays an Arrow scalar to preserve its type when null."""
    for batch in batches:
        for conv_id, row in zip(batch["conv_id"], batch.to_pylist()):
            yield row | {"conv_id": conv_id}


def _batch_parts(
    rows: Iterable[dict], part_bytes: int
) -> Iterator[list[tuple[int, list[dict]]]]:
    """Yield batches of (part ID, turns), splitting sections that exceed the size limit."""
    batch, batch_size = [], 0
    for (_, section), turns in groupby(rows, itemgetter("conv_id", "section")):
        part_id, part_size = section << 32, 0
        for turn in turns:
            turn_size = len(turn["role"]) + len(turn["text"]) + CONTROL_TOKEN_BYTES
            if not part_size or part_size + turn_size > part_bytes:
                if batch_size >= ENCODE_BATCH_BYTES:
                    yield batch
                    batch, batch_size = [], 0
                batch.append((part_id, []))
                part_id, part_size = part_id + 1, 0
            batch[-1][1].append(turn)
            part_size = part_size + turn_size
            batch_size = batch_size + turn_size
    if batch:
        yield batch


def _format_batches(
    batches: Iterator[pa.RecordBatch],
    encoder: Broadcast,
    trained_roles: Collection[str],
    train_on_end: bool,
    part_bytes: int,
) -> Iterator[pa.RecordBatch]:
    for part_batch in _batch_parts(_iter_rows(batches), part_bytes):
        part_ids, parts = zip(*part_batch)
        turns = [turn for part in parts for turn in part]
        fields = [
            field.encode()
            for turn in turns
            for field in (
                START + escape(turn["role"]) + SEPARATOR,
                escape(turn["text"]),
                END,
            )
        ]
        field_offsets = sizes_to_offsets(list(map(len, fields)))
        rendered = Texts(
            b"".join(fields), field_offsets[3 * sizes_to_offsets(list(map(len, parts)))]
        )
        ids, row_offsets = encoder.value.encode(rendered)
        trained_indices = (
            3 * np.flatnonzero([turn["role"] in trained_roles for turn in turns]) + 1
        )
        spans = (
            field_offsets[trained_indices],
            field_offsets[trained_indices + 1 + train_on_end],
        )
        mask = span_mask(encoder.value.offsets(ids), *spans)
        yield record_batch(
            conv_id=pa.array([part[0]["conv_id"] for part in parts]),
            part=pa.array(part_ids, pa.int64()),
            whole=[part[0]["whole"] for part in parts],
            text=pa.array([rendered[i] for i in range(len(parts))], pa.string()),
            ids=pa.ListArray.from_arrays(row_offsets, ids.view(np.int32)),
            loss_mask=pa.ListArray.from_arrays(row_offsets, mask),
        )


def _read(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast
) -> Iterator[pa.RecordBatch]:
    control_ids = [encoder.value.tokenizer.token_to_id(token) for token in MARKS]
    for input_batch in batches:
        sizes = input_batch["ids"].value_lengths().to_numpy()
        for row_slice in split_by_size(sizes, ENCODE_BATCH_BYTES // 4):
            batch, row_offsets = input_batch[row_slice], sizes_to_offsets(
                sizes[row_slice]
            )
            ids = batch["ids"].flatten().to_numpy()
            mask = batch["loss_mask"].flatten().to_numpy(zero_copy_only=False)
            tokens = encoder.value.decode(ids)
            starts, separators, ends = (
                np.flatnonzero(ids == token_id) for token_id in control_ids
            )
            turns = record_batch(
                role=_decode_spans(tokens, starts + 1, separators),
                text=_decode_spans(tokens, separators + 1, ends),
            ).to_struct_array()
            # Every row's mask starts false, so changes after the first form (start, end) pairs.
            transitions = np.flatnonzero(change_mask(np.append(mask, False)))[1:]
            byte_offsets = tokens.bounds[row_offsets].tolist()
            yield record_batch(
                **{name: batch[name] for name in ("conv_id", "part", "whole")},
                turns=pa.ListArray.from_arrays(starts.searchsorted(row_offsets), turns),
                trained=pa.ListArray.from_arrays(
                    transitions[::2].searchsorted(row_offsets),
                    _decode_spans(tokens, transitions[::2], transitions[1::2]),
                ),
                formatted_chars=[
                    len(tokens.data[a:b].decode()) for a, b in pairwise(byte_offsets)
                ],
            )


def _decode_spans(tokens: Texts, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    spans = zip(tokens.bounds[starts].tolist(), tokens.bounds[ends].tolist())
    return pa.array(
        [unescape(tokens.data[a:b].decode()) for a, b in spans], pa.string()
    )


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversations = groupby(_iter_rows(batches), itemgetter("conv_id"))
    digests = (
        {"conv_id": conv_id, **_digest_parts(parts)} for conv_id, parts in conversations
    )
    for rows in batched(digests, 4096):
        yield pa.RecordBatch.from_pylist(rows)


def _digest_parts(parts: Iterable[dict]) -> dict:
    totals = {"n_turns": 0, "turns_sha256": "", "loss_chars": 0, "loss_sha256": ""}
    hashers = {name: hashlib.sha256() for name in ("turns", "loss")}
    for part in parts:
        totals |= {name: totals.get(name, 0) + part[name] for name in COUNT_COLUMNS}
        for name, hasher in hashers.items():
            hasher.update(part[name].encode())
            totals[f"{name}_sha256"] = (
                part[name] if part["whole"] else hasher.hexdigest()
            )
    return totals
