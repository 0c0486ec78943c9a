"""Convert texts to sets of shingles (word n-grams)."""

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa

from placekin.llm.arrays import change_mask
from placekin.llm.texts import ngram_hashes, iter_text_batches


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's `size`-word shingles.

    Sets are never empty: a shorter text is one shingle, and a text with no words is hashed whole.
    """
    for _, texts in iter_text_batches(column):
        words = texts.words()
        hashes = words.hashes()
        ngrams = ngram_hashes(hashes, size)
        for row, (start, count) in enumerate(
            zip(words.bounds.tolist(), words.counts.tolist())
        ):
            if count >= size:
                shingles = np.sort(ngrams[start : start + count - size + 1])
                yield shingles[change_mask(shingles)]
            elif count:
                yield ngram_hashes(hashes[start : start + count], count)
            else:
                yield np.frombuffer(
                    blake2b(texts[row], digest_size=8).digest(), np.uint64
                )
