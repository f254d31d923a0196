"""Encode text as token IDs inside Spark tasks using the ``tokenizers`` library."""

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lawloom.llm.arrays import iter_chunks, hash_spans

ID_TYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 600_000
_CHUNK_BYTES = 2 << 20
_WORDS_PER_CALL = 256


class _WordTokenCache:
    """A bounded cache of token IDs per word, without eviction. Its arrays use a third of the memory of a dict."""

    def __init__(self) -> None:
        self._words = pa.array([""])
        self._ids = pa.array([b""])
        self._hashes = _hash_words(self._words)
        self._places = np.zeros(1, np.int32)

    def look_up(self, words: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return each word's token IDs and a cache-miss mask. The IDs returned for misses are arbitrary."""
        indices = self._places.take(
            np.searchsorted(self._hashes, _hash_words(words)), mode="clip"
        )
        return self._ids.take(indices), pc.not_equal(self._words.take(indices), words)

    def add(self, words: pa.Array, token_ids: pa.Array) -> None:
        if len(self._words) < MAX_CACHED_WORDS:
            hashes = _hash_words(words)
            sort_order = np.argsort(hashes)
            insert_positions = np.searchsorted(self._hashes, hashes[sort_order])
            self._hashes = np.insert(self._hashes, insert_positions, hashes[sort_order])
            self._places = np.insert(
                self._places, insert_positions, sort_order + len(self._words)
            )
            self._words, self._ids = pa.concat_arrays(
                [self._words, words]
            ), pa.concat_arrays([self._ids, token_ids])


def _hash_words(words: pa.Array) -> np.ndarray:
    buffer = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")[
        0
    ].as_buffer()
    offsets = np.cumsum(np.append(1, pc.binary_length(words)))
    return hash_spans(
        np.frombuffer(b" " + buffer.to_pybytes(), np.uint8), offsets[:-1], offsets[1:]
    )


class Encoder:
    """Encode each text as little-endian uint32 token IDs, without adding special tokens.

    If the tokenizer uses an end-of-word suffix and drops whitespace, a word's token IDs do not depend on context.
    In that case each distinct word is encoded once and cached, which is several times faster.
    """

    def __init__(self, definition: str) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        drops_whitespace = not self._tokenizer.encode(
            " \t\n\v\f\r", add_special_tokens=False
        ).ids
        self._by_word = drops_whitespace and bool(
            getattr(self._tokenizer.model, "end_of_word_suffix", None)
        )
        self._remembered = _WordTokenCache()

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        if self._by_word:
            for chunk in iter_chunks(texts, _CHUNK_BYTES):
                yield from self._word_by_word(chunk)
        else:
            for chunk in iter_chunks(texts):
                for encoding in self._tokenizer.encode_batch_fast(
                    chunk.to_pylist(), add_special_tokens=False
                ):
                    yield np.array(encoding.ids, ID_TYPE).tobytes()

    def _word_by_word(self, texts: pa.Array) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(texts)
        dict_encoded = word_lists.values.dictionary_encode()
        token_ids, is_cache_miss = self._remembered.look_up(dict_encoded.dictionary)
        new_words = dict_encoded.dictionary.filter(is_cache_miss)
        new_token_ids = pa.array(self._encode_words(new_words.to_pylist()), pa.binary())
        self._remembered.add(new_words, new_token_ids)

        token_ids = pc.replace_with_mask(token_ids, is_cache_miss, new_token_ids)
        word_token_ids = pa.ListArray.from_arrays(
            word_lists.offsets, token_ids.take(dict_encoded.indices)
        )
        return pc.binary_join(word_token_ids, b"").to_pylist()

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Encode each batch of words as one string, then split the token IDs at word boundaries using token offsets."""
        for batch in batched(words, _WORDS_PER_CALL):
            encoding = self._tokenizer.encode(" ".join(batch), add_special_tokens=False)
            token_ids = np.array(encoding.ids, ID_TYPE).tobytes()
            word_starts = np.cumsum([0, *(len(word) + 1 for word in batch)])
            byte_offsets = (
                np.searchsorted([start for start, _ in encoding.offsets], word_starts)
                * ID_TYPE.itemsize
            )
            yield from (
                token_ids[start:end] for start, end in pairwise(byte_offsets.tolist())
            )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for a tokenizer's JSON definition, cached per worker and reused across tasks."""
    return Encoder(definition)
