"""Cache token ids so each distinct word is tokenized once.

A tokenizer that pre-splits text into words assigns a word the same ids regardless of context, and
words repeat about ten times within a task's partition. Token ids are packed into binary
values as little-endian unsigned 32-bit integers.
"""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from remitlake.llm.batches import to_list_array, lengths_to_offsets, pack, unpack_column
from remitlake.llm.words import hash_spans

TOKEN_ID_DTYPE = np.dtype("<u4")

_MOST_BYTES = 24 * 1024**2
_SLOTS = 1 << 22

# A word boundary occurs where a byte's `_WORD_END_FLAGS` and the next byte's `_WORD_START_FLAGS` share a bit.
_BEFORE_SPACE, _BEFORE_STOP = 1, 2
_PUNCTUATION = b'.,!?;:")*#$%&'
_WORD_END_FLAGS = bytes(
    _BEFORE_SPACE * (0x21 <= byte <= 0x7E) | _BEFORE_STOP * bytes([byte]).isalpha()
    for byte in range(256)
)
_WORD_START_FLAGS = bytes(
    _BEFORE_SPACE * (byte in b" \n") | _BEFORE_STOP * (byte in _PUNCTUATION)
    for byte in range(256)
)


def read_tokenizer(path: str) -> str:
    """Read a tokenizer file as a JSON string. Relative paths are resolved against TOKENIZER_DIR."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")


def id_type(packed: bool) -> str:
    """Return the SQL type of a token id column."""
    return "binary" if packed else "array<long>"


def id_column(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    """Build a column of type `id_type(packed)` from flat token ids and row offsets."""
    return (
        pack(ids.astype(TOKEN_ID_DTYPE, copy=False), offsets)
        if packed
        else to_list_array(ids.astype(np.int64), offsets)
    )


def flat_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an `id_column` into ids and offsets. Null rows are empty, null ids are skipped, and ids must fit in uint32."""
    if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
        return unpack_column(column, TOKEN_ID_DTYPE)
    ids = column.flatten()
    offsets = lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy())
    if ids.null_count:
        ids, offsets = (
            ids.drop_null(),
            lengths_to_offsets(ids.is_valid().to_numpy(zero_copy_only=False))[offsets],
        )
    return ids.cast(pa.uint32()).to_numpy(), offsets


def find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes to split before: whitespace after a word, and punctuation after a letter."""
    content = data.tobytes()
    end_flags = np.frombuffer(content.translate(_WORD_END_FLAGS), np.uint8).copy()
    # Two-byte characters at or above U+00C0 are never whitespace.
    end_flags[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        end_flags[:-1]
        & np.frombuffer(content.translate(_WORD_START_FLAGS), np.uint8)[1:]
    )
    return is_boundary


def is_one_word(text: str) -> bool:
    """Return whether `WordCache` leaves the text (e.g. a special token) unsplit in any context."""
    return (
        text == text.strip()
        and not find_word_boundaries(np.frombuffer(text.encode(), np.uint8)).any()
    )


class WordCache:
    """Cache of words and their packed token ids, stored in flat arrays that use a fifth of a dict's memory.

    Each word hashes to a slot that points to the last entry inserted there. When the cache is
    full, the newer half is evicted, since common words tend to appear early.
    """

    def __init__(self, encode_word: Callable[[str], bytes]) -> None:
        self._encode_word = encode_word
        self._words = self._ids = pa.array([b""])
        self._slots = np.zeros(_SLOTS, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids of all texts and each text's offset. Null texts are treated as empty."""
        while self._words.nbytes + self._ids.nbytes > _MOST_BYTES:
            new_size = len(self._words) // 2
            self._words, self._ids = self._words[:new_size], self._ids[:new_size]
            self._slots[self._slots >= new_size] = 0

        data, text_offsets = unpack_column(texts, np.uint8)
        is_boundary = find_word_boundaries(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pack(data, word_offsets).dictionary_encode()
        cache_indices = self._enter(words.dictionary)
        ids, id_offsets = unpack_column(
            self._ids.take(cache_indices).take(words.indices), TOKEN_ID_DTYPE
        )
        return ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]

    def _enter(self, distinct_words: pa.Array) -> np.ndarray:
        """Encode and insert any uncached words, then return each word's cache index."""
        data, offsets = unpack_column(distinct_words, np.uint8)
        slots = (
            hash_spans(data.tobytes(), offsets[:-1], np.diff(offsets)) % _SLOTS
        ).astype(np.intp)
        cache_indices = self._slots[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._words.take(cache_indices), distinct_words)
        )
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = distinct_words.take(misses)
        new_ids = pa.array(
            map(
                self._encode_word,
                new_words.cast(pa.string()).to_numpy(zero_copy_only=False),
            ),
            pa.binary(),
        )
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, new_ids])
        self._slots[slots[misses]] = cache_indices[misses]
        return cache_indices
