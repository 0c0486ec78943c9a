"""Document-level text quality features for any language with whitespace-delimited words."""

from string import ascii_lowercase, ascii_uppercase, digits, whitespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from placekin.llm.arrays import change_mask, concat_ranges
from placekin.llm.texts import Texts, Words, ngram_hashes, iter_text_batches

# Character classes, determined by the first byte. Non-ASCII characters count as lowercase letters.
BYTE_CLASSES = {
    "lower_case": ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    "upper_case": ascii_uppercase.encode(),
    "digit": digits.encode(),
    "space": whitespace.encode(),
    "pause": b".,;:",
    "outcry": b"!?",
    "quote": b"\"'()-",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
}
OTHER = len(BYTE_CLASSES)
CONTINUATION = len(BYTE_CLASSES) + 1
BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(BYTE_CLASSES.values())
            if byte in members
        ),
        OTHER if byte < 0x80 else CONTINUATION,
    )
    for byte in range(256)
)
NOT_SPACE = bytes(byte not in BYTE_CLASSES["space"] for byte in range(256))
NOT_LINE_END = bytes(byte not in b"\r\n" for byte in range(256))

FEATURE_NAMES = (
    *(f"{class_name}_share" for class_name in BYTE_CLASSES),
    "words",
    "chars_per_word",
    "short_word_share",
    "stutter_share",
    "top_word_share",
    "repeated_word_share",
    "repeated_trigram_share",
    "words_per_line",
    "finished_line_share",
    "repeated_line_share",
)


def text_statistics(text: Column | str) -> Column:
    """Return a struct with one double per `FEATURE_NAMES` entry, all 0 for null or empty text."""

    @F.arrow_udf(f"struct<{', '.join(f'{name} double' for name in FEATURE_NAMES)}>")
    def statistics(column: pa.Array) -> pa.Array:
        features = np.zeros((len(FEATURE_NAMES), len(column)))
        for rows, texts in iter_text_batches(column):
            features[:, rows] = measure(texts)
        return pa.StructArray.from_arrays(list(features), FEATURE_NAMES)

    return statistics(text)


def measure(texts: Texts) -> np.ndarray:
    """Compute a feature matrix with one row per `FEATURE_NAMES` entry and one column per text."""
    bin_indices = np.repeat(np.arange(len(texts)) * (CONTINUATION + 1), texts.sizes)
    bin_indices += texts.translated(BYTE_TO_CLASS)
    class_counts = (
        np.bincount(bin_indices, minlength=len(texts) * (CONTINUATION + 1))
        .reshape(len(texts), -1)
        .T
    )
    char_counts = texts.sizes - class_counts[CONTINUATION]

    words = texts.words(NOT_SPACE)
    lines = texts.words(NOT_LINE_END)
    hashes = words.hashes()
    repeated_word_counts, top_word_counts = _count_repeated_ngrams(words, hashes, 1)
    last_bytes = np.frombuffer(texts.data, np.uint8)[lines.ends - 1]
    ratios = [
        *((count, char_counts) for count in class_counts[:OTHER]),
        (words.counts, 1),
        (char_counts, words.counts),
        (_count_per_text(words, words.ends - words.starts <= 3), words.counts),
        (
            _count_per_text(words, ~change_mask(hashes, _text_indices(words.counts))),
            words.counts,
        ),
        (top_word_counts, words.counts),
        (repeated_word_counts, words.counts),
        (_count_repeated_ngrams(words, hashes, 3)[0], words.counts),
        (words.counts, lines.counts),
        (_count_per_text(lines, np.isin(last_bytes, list(b'.!?"'))), lines.counts),
        (_count_repeated_ngrams(lines, lines.hashes(), 1)[0], lines.counts),
    ]
    return np.array(
        [numerator / np.maximum(denominator, 1) for numerator, denominator in ratios]
    )


def _text_indices(counts: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(counts), dtype=np.uint64), counts)


def _count_per_text(words: Words, mask: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), words.bounds))


def _count_repeated_ngrams(
    words: Words, hashes: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of duplicate n-grams and the count of its most frequent n-gram."""
    counts = np.maximum(words.counts - size + 1, 0)
    ngrams = ngram_hashes(hashes, size)[concat_ranges(words.bounds[:-1], counts)]
    keys = np.sort(_text_indices(counts) << 40 | ngrams >> 24)
    group_starts = np.flatnonzero(change_mask(keys))
    text_indices = (keys[group_starts] >> 40).view(np.int64)
    max_counts = np.zeros(len(counts), np.int64)
    np.maximum.at(max_counts, text_indices, np.diff(group_starts, append=len(keys)))
    return counts - np.bincount(text_indices, minlength=len(counts)), max_counts
