"""Split a batch of texts into words and hash them without allocating a Python object per word."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from remitlake.llm.batches import unpack_column

_SPACE = 0x20
_LONG_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    return bytes(_SPACE if byte in separators else byte for byte in range(256)).lower()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_spans(content: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span of `content`."""
    uint64_view = np.ndarray(len(content) + 1, "<u8", content + bytes(8), strides=(1,))
    hashes = lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for offset in range(0, min(lengths.max(initial=0), _LONG_WORD_BYTES), 8):
        active = np.flatnonzero(lengths > offset) if offset else slice(None)
        chunk = (
            uint64_view[starts[active] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[active] - offset, 8)]
        )
        hashes[active] = mix64(hashes[active] ^ chunk)
    for span in np.flatnonzero(lengths > _LONG_WORD_BYTES):
        hashes[span] = xxhash.xxh3_64_intdigest(
            content[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


@dataclass(frozen=True)
class Words:
    """Words in a batch of texts, stored as spans of `content`. Text i covers words `offsets[i]` to `offsets[i + 1]`."""

    content: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> Self:
        """Split texts into words using a table from `build_translation_table`. Null texts produce no words."""
        data, text_offsets = unpack_column(
            pc.binary_join_element_wise("", texts.cast(pa.string()), " "), np.uint8
        )
        content = data.tobytes().translate(translation_table) + b" "
        is_word_byte = np.frombuffer(content, np.uint8) != _SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = boundaries[::2].copy()
        return cls(
            content,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, text_offsets),
        )

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `prefix_bytes` bytes if given."""
        lengths = (
            self.lengths
            if prefix_bytes is None
            else np.minimum(self.lengths, prefix_bytes)
        )
        return hash_spans(self.content, self.starts, lengths)
