"""Encode text in bulk with a byte-level BPE tokenizer from the `tokenizers` library."""

import json
import os
from functools import cached_property
from itertools import batched, chain, islice
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from placekin.llm.arrays import sizes_to_offsets
from placekin.llm.texts import Texts

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_DTYPE = np.dtype("<u4")

# Bytes encoded per batch, and the cache limits: number of chunks and maximum bytes per chunk.
ENCODE_BATCH_BYTES = 2 << 20
CACHED_CHUNKS, CACHED_CHUNK_BYTES = 330_000, 40
CHUNKS_PER_CALL = 2048

# The second-to-last byte of every non-ASCII whitespace character is one of these.
UNICODE_SPACE_BYTES = bytes(
    {chr(code).encode()[-2] for code in range(0x80, 0x3001) if chr(code).isspace()}
)
NOT_UNICODE_SPACE = bytes(byte not in UNICODE_SPACE_BYTES for byte in range(256))
ALPHANUMERIC = bytes(bytes([byte]).isalnum() for byte in range(256))


def default_tokenizer() -> str:
    """Return the path of the default tokenizer file under TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class CachingEncoder:
    """Produces the same ids as the wrapped tokenizer, but calls it only for uncached chunks.

    A byte-level pre-tokenizer never merges a visible character with following whitespace, or a word
    with punctuation. Splitting at those boundaries yields few distinct chunks across a corpus.
    Broadcast the encoder so that tasks need no file and each Python worker keeps its cache.
    """

    def __init__(self, path: str, special_tokens: tuple[str, ...] = ()):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.add_special_tokens(list(special_tokens))
        if not _is_plain_byte_level(json.loads(self.tokenizer.to_str())):
            raise ValueError(
                f"{path} is not a byte-level tokenizer that leaves texts as they are"
            )
        added_chars = "".join(
            map(str, self.tokenizer.get_added_tokens_decoder().values())
        )
        self._punctuation = bytes(
            chr(byte) in set(punctuation) - set(added_chars) for byte in range(256)
        )
        self._cache: dict[str, bytes] = {}

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        chunk_bounds = _chunk_bounds(texts, self._punctuation)
        chunks = (
            Texts(texts.data, chunk_bounds)
            .column()
            .view(pa.large_string())
            .dictionary_encode()
        )
        encoded = Texts.of(self._look_up(chunks.dictionary).take(chunks.indices))
        bounds = (
            encoded.bounds[np.searchsorted(chunk_bounds, texts.bounds)]
            // TOKEN_DTYPE.itemsize
        )
        return np.frombuffer(encoded.data, TOKEN_DTYPE), bounds

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """Return each token's starting byte offset in the source text, plus the final end offset."""
        return sizes_to_offsets(self._token_sizes[ids])

    def decode(self, ids: np.ndarray) -> Texts:
        """Decode token ids to their concatenated bytes."""
        return Texts.of(self._token_bytes.take(ids))

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        if len(self._cache) > CACHED_CHUNKS:
            # Evict the newest entries, since frequent chunks tend to be cached early.
            self._cache = dict(islice(self._cache.items(), CACHED_CHUNKS * 3 // 4))
        keys = chunks.to_numpy(zero_copy_only=False)
        cached = pa.array(list(map(self._cache.get, keys.tolist())), pa.large_binary())
        is_miss = cached.is_null().to_numpy(zero_copy_only=False)
        misses = keys[is_miss]
        sizes = pc.binary_length(chunks).to_numpy()[is_miss]
        encoded = self._tokenize(misses.tolist(), sizes)
        is_cacheable = sizes <= CACHED_CHUNK_BYTES
        self._cache.update(
            zip(
                misses[is_cacheable],
                encoded.to_numpy(zero_copy_only=False)[is_cacheable],
            )
        )
        return pc.replace_with_mask(cached, is_miss, encoded)

    def _tokenize(self, chunks: list[str], sizes: np.ndarray) -> pa.Array:
        encode = self.tokenizer.encode_batch_fast
        id_batches = (
            encode([list(batch)], is_pretokenized=True, add_special_tokens=False)[0].ids
            for batch in batched(chunks, CHUNKS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(id_batches), TOKEN_DTYPE)
        bounds = np.searchsorted(self.offsets(ids), sizes_to_offsets(sizes))
        return Texts(ids.tobytes(), TOKEN_DTYPE.itemsize * bounds).column()

    @cached_property
    def _token_bytes(self) -> pa.Array:
        # The vocabulary stores visible bytes as is and remaps the rest starting at U+0100.
        remapped_bytes = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        byte_decoder = {256 + i: byte for i, byte in enumerate(remapped_bytes)}
        added_tokens = self.tokenizer.get_added_tokens_decoder()
        vocabulary = self.tokenizer.get_vocab()
        token_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, token_id in vocabulary.items():
            token_bytes[token_id] = (
                token.encode()
                if token_id in added_tokens
                else token.translate(byte_decoder).encode("latin1")
            )
        return pa.array(token_bytes, pa.large_binary())

    @cached_property
    def _token_sizes(self) -> np.ndarray:
        return pc.binary_length(self._token_bytes).to_numpy()


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
    )


def _chunk_bounds(texts: Texts, punctuation_bytes: bytes) -> np.ndarray:
    """Return chunk offsets: the text boundaries plus split points that no token can span."""
    data = np.frombuffer(texts.data, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_visible = (data[1:-1] > 32) & (
        (data[1:-1] < 128) | texts.translated(NOT_UNICODE_SPACE)[:-2]
    )
    is_boundary[2:-1] = ((data[2:] == 32) | (data[2:] == 10)) & is_visible
    is_boundary[1:-1] |= (
        texts.translated(ALPHANUMERIC)[:-1] & texts.translated(punctuation_bytes)[1:]
    ) > 0
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)
