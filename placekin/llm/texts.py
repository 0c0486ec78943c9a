"""Vectorized word splitting and hashing for batches of texts stored in one UTF-8 buffer."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from placekin.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    split_by_size,
    mix64,
    concat_ranges,
)

# Process texts in batches of this size so that temporary arrays fit in the CPU cache.
BATCH_BYTES = 1 << 18

# Translation tables: A-Z to a-z, and 1 for word bytes (digits, letters and all non-ASCII bytes).
LOWER_CASE = bytes(range(256)).lower()
WORD_BYTES = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


@dataclass(frozen=True)
class Texts:
    """A batch of texts, where text i is `data[bounds[i]:bounds[i + 1]]`. Nulls become empty."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build a batch from an Arrow string or binary column."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> bytes:
        return self.data[self.bounds[index] : self.bounds[index + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def column(self) -> pa.LargeBinaryArray:
        """Return the texts as a zero-copy Arrow column."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def translated(self, table: bytes) -> np.ndarray:
        """Map each byte through a 256-entry translation table."""
        return np.frombuffer(self.data.translate(table), np.uint8)

    def words(self, word_bytes: bytes = WORD_BYTES) -> "Words":
        """Split each text into maximal runs of word bytes, lowercasing ASCII letters."""
        is_word_byte = self.translated(word_bytes).view(bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        bounds = np.searchsorted(starts, self.bounds)
        return Words(self.data.translate(LOWER_CASE), starts, ends, bounds)


@dataclass(frozen=True)
class Words:
    """Word j is `data[starts[j]:ends[j]]`; text i has the words `bounds[i]` to `bounds[i + 1]`."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word by summing the hashes of all its 8-byte lanes."""
        lane_counts = (self.ends - self.starts + 7) >> 3
        lane_indices = concat_ranges(np.zeros_like(lane_counts), lane_counts)
        offsets = np.repeat(self.starts, lane_counts) + 8 * lane_indices
        excess_bits = 8 * np.maximum(offsets + 8 - np.repeat(self.ends, lane_counts), 0)
        values = sliding_uint64(self.data)[offsets] << excess_bits.view(np.uint64)
        return np.add.reduceat(
            mix64(values + GOLDEN_GAMMA * lane_indices.view(np.uint64)),
            sizes_to_offsets(lane_counts)[:-1],
        )

    def lists(self, start_indices: np.ndarray, end_indices: np.ndarray) -> pa.ListArray:
        """Return the words in each [start, end) index range as a list of byte strings."""
        indices = concat_ranges(start_indices, end_indices - start_indices)
        spans = zip(self.starts[indices].tolist(), self.ends[indices].tolist())
        words = pa.array([self.data[start:end] for start, end in spans], pa.binary())
        return pa.ListArray.from_arrays(
            sizes_to_offsets(end_indices - start_indices), words
        )


def iter_text_batches(
    column: pa.Array, limit: int = BATCH_BYTES
) -> Iterator[tuple[slice, Texts]]:
    """Yield (row slice, texts) in size-bounded batches, without splitting any text."""
    for rows in split_by_size(pc.binary_length(column).fill_null(0).to_numpy(), limit):
        yield rows, Texts.of(column[rows])


def iter_keyed_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = BATCH_BYTES
) -> Iterator[tuple[pa.Array, Texts]]:
    """Yield size-bounded (keys, texts) batches from record batches with columns (key, text)."""
    for batch in batches:
        keys, column = batch.columns
        for rows, texts in iter_text_batches(column, limit):
            yield keys[rows], texts


def sliding_uint64(data: bytes) -> np.ndarray:
    """Read the eight bytes at each offset as a little-endian uint64, zero-padding past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(7), strides=(1,))


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Combine each window of `size` consecutive hashes into one n-gram hash."""
    count = max(len(hashes) - size + 1, 0)
    ngrams = np.full(count, size, np.uint64)
    for offset in range(size):
        ngrams *= GOLDEN_GAMMA
        ngrams += hashes[offset : offset + count]
    return mix64(ngrams)
