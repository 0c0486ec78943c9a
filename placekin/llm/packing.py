"""Pack documents into training sequences with multiple context sizes (tiers).

Documents are tokenized, split into pieces no longer than the largest context, and shuffled into
shards of bounded size. Within a shard, each piece belongs to the smallest tier it fits in. Tiers
are packed from largest to smallest, filling leftover space with pieces from smaller tiers. The
sequences are then grouped into training steps that balance the load across devices.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekin.llm.arrays import concat_ranges, record_batch
from placekin.llm.shipping import broadcast_with_code
from placekin.llm.texts import Texts, iter_keyed_text_batches
from placekin.llm.tokenizing import (
    ENCODE_BATCH_BYTES,
    TOKEN_DTYPE,
    CachingEncoder,
    default_tokenizer,
)
from placekin.operators.staging import repartition_for_parsing
from placekin.session import task_count

PIECE_SCHEMA = "start bigint, doc_tokens bigint, ids binary"
PLACEMENT_COLUMNS = ("length", "sequence_id", "offset", "context", "step", "device")

# Per-document overhead added to the text size when sizing shards.
ROW_BYTES = 64


@dataclass(frozen=True)
class PackingConfig:
    """Context sizes, devices per step, tokens per device and target text bytes per shard."""

    tiers: tuple[int, ...] = (256, 512, 1024)
    devices: int = 8
    device_tokens: int = 2048
    shard_bytes: int = 8 << 20

    def __post_init__(self):
        if min(*self.tiers, self.devices) < 1 or self.device_tokens < max(self.tiers):
            raise ValueError(
                "tiers and devices must be positive, and a device must hold each tier"
            )


class Piece(NamedTuple):
    """A span of `length` tokens from shard row `row`, starting at token offset `skip`."""

    length: int
    row: int
    skip: int


def pack_documents(
    documents: DataFrame,
    tokenizer: str | None = None,
    end_id: int = 0,
    layout: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and pack every token into exactly one sequence.

    Returns one row per piece: `doc_id`, `start` (token offset in the document), `doc_tokens`, `ids`
    (little-endian 32-bit integers), `length`, `sequence_id`, `offset` in that sequence, and the
    sequence's `context` size, `step` and `device`. At most one sequence per shard is not full. The
    result is independent of input partitioning; ties in length are broken by `doc_id`.

    A null text is treated as empty and yields only `end_id`. Duplicate rows and rows with a null id
    are packed as usual, and other columns are ignored. `tokenizer` is a byte-level BPE file path.
    """
    texts = documents.select("doc_id", "text")
    id_field = f"doc_id {texts.schema['doc_id'].dataType.simpleString()}"
    total_bytes = (
        texts.selectExpr(
            f"sum(coalesce(octet_length(text), 0L) + {ROW_BYTES})"
        ).first()[0]
        or 0
    )
    num_shards = total_bytes // layout.shard_bytes + 1
    encoder = broadcast_with_code(
        texts.sparkSession, CachingEncoder(tokenizer or default_tokenizer())
    )
    tokenize_fn = partial(
        _tokenize_and_split, encoder=encoder, end_id=end_id, longest=max(layout.tiers)
    )
    return (
        repartition_for_parsing(texts)
        .mapInArrow(tokenize_fn, f"{id_field}, {PIECE_SCHEMA}")
        # Hash each piece separately so that very long documents are distributed across shards.
        .withColumn(
            "shard", F.expr(f"int(pmod(xxhash64(doc_id, start, ids), {num_shards}))")
        )
        .repartitionById(min(num_shards, 4 * task_count(texts.sparkSession)), "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _pack_shard(shard, layout),
            f"{id_field}, {PIECE_SCHEMA}, {', '.join(f'{name} bigint' for name in PLACEMENT_COLUMNS)}",
        )
    )


def pack_tiers(
    lengths: list[int], tiers: tuple[int, ...]
) -> dict[int, list[list[Piece]]]:
    """Pack rows into sequences, keyed by tier. Row lengths must not exceed the largest tier."""
    pool = sorted(Piece(length, row, 0) for row, length in enumerate(lengths))
    context_sizes = sorted(set(tiers), reverse=True)
    sequences = {context_size: [] for context_size in context_sizes}
    for context_size, next_size in zip(context_sizes, [*context_sizes[1:], 0]):
        while pool and pool[-1].length > next_size:
            sequences[context_size].append(_fill_gap(pool, context_size))
    return sequences


def balance_steps(
    sequences: list[list[Piece]], num_devices: int, sequences_per_device: int
) -> Iterator[list[tuple[int, list[Piece]]]]:
    """Yield training steps as lists of (device, sequence) pairs.

    Sequences are sorted by attention cost and assigned in serpentine order to balance the load.
    """
    by_cost = sorted(
        sequences, key=lambda pieces: -sum(piece.length**2 for piece in pieces)
    )
    device_order = [*range(num_devices), *reversed(range(num_devices))]
    for step in batched(by_cost, num_devices * sequences_per_device):
        yield [
            (device_order[i % len(device_order)], pieces)
            for i, pieces in enumerate(step)
        ]


def _fill_gap(pool: list[Piece], capacity: int) -> list[Piece]:
    """Fill `capacity` by popping the longest pieces that fit; split the shortest if none fits."""
    pieces = []
    while capacity and pool:
        piece = pool.pop(max(bisect_left(pool, (capacity + 1,)) - 1, 0))
        if piece.length > capacity:
            insort(
                pool, Piece(piece.length - capacity, piece.row, piece.skip + capacity)
            )
            piece = piece._replace(length=capacity)
        pieces.append(piece)
        capacity -= piece.length
    return pieces


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast, end_id: int, longest: int
) -> Iterator[pa.RecordBatch]:
    for doc_ids, texts in iter_keyed_text_batches(batches, ENCODE_BATCH_BYTES):
        token_ids, offsets = encoder.value.encode(texts)
        token_ids = np.insert(token_ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        doc_lengths = np.diff(offsets)
        piece_counts = -(-doc_lengths // longest)
        doc_indices = np.repeat(np.arange(len(texts)), piece_counts)
        starts = longest * concat_ranges(np.zeros_like(piece_counts), piece_counts)
        byte_offsets = TOKEN_DTYPE.itemsize * np.append(
            offsets[doc_indices] + starts, len(token_ids)
        )
        yield record_batch(
            doc_id=doc_ids.take(doc_indices),
            start=starts,
            doc_tokens=doc_lengths[doc_indices],
            ids=Texts(token_ids.tobytes(), byte_offsets).column().cast(pa.binary()),
        )


def _pack_shard(shard: pa.Table, layout: PackingConfig) -> pa.Table:
    shard = shard.sort_by([(name, "ascending") for name in ("doc_id", "start", "ids")])
    token_bytes = shard["ids"].to_pylist()
    sequences = pack_tiers(
        [len(row) // TOKEN_DTYPE.itemsize for row in token_bytes], layout.tiers
    )
    sequence_id = step_id = shard["shard"][0].as_py() << 32
    placements, piece_bytes = [], []
    for context_size, tier_sequences in sequences.items():
        for step in balance_steps(
            tier_sequences, layout.devices, layout.device_tokens // context_size
        ):
            for device, pieces in step:
                offset = 0
                for length, row, skip in pieces:
                    placement = (
                        length,
                        sequence_id,
                        offset,
                        context_size,
                        step_id,
                        device,
                    )
                    placements.append((row, skip, *placement))
                    piece_bytes.append(
                        token_bytes[row][TOKEN_DTYPE.itemsize * skip :][
                            : TOKEN_DTYPE.itemsize * length
                        ]
                    )
                    offset += length
                sequence_id += 1
            step_id += 1
    rows, skips, *placement_arrays = np.array(placements, np.int64).T
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(rows),
            "start": shard["start"].to_numpy()[rows] + skips,
            "doc_tokens": shard["doc_tokens"].take(rows),
            "ids": pa.array(piece_bytes, pa.binary()),
            **dict(zip(PLACEMENT_COLUMNS, placement_arrays)),
        }
    )
