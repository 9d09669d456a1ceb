"""Vectorised Simple-8b word-aligned encoding (Anh and Moffat, 2010) for token ids.

The top four bits of each 64-bit word are a selector that determines how the other 60 are split into slots.
A slot stores id + 1. Zero is an escape marker: the id is read from a separate escape array, so a rare large
id does not widen neighbouring slots. Words never span two blocks of `BLOCK_SIZE` ids, and each block's word
and escape offsets are recorded, so any range of blocks can be decoded independently.
"""

from typing import NamedTuple

import numpy as np

from remitlake.llm.batches import lengths_to_offsets

BLOCK_SIZE = 1024

# Slots per word and bits per slot, indexed by selector. Zero-width slots encode a run of ones.
_SLOTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
_SLOT_BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
_ESCAPE_BITS = 32


class EncodedIds(NamedTuple):
    """Simple-8b encoded ids. The per-block offset arrays end with the total word and escape counts."""

    words: np.ndarray
    escapes: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray

    def blocks(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in the block range [`start`, `stop`)."""
        words = self.words[self.word_offsets[start] : self.word_offsets[stop]]
        return decode(
            words, self.escapes[self.escape_offsets[start] : self.escape_offsets[stop]]
        )


def encode(ids: np.ndarray) -> EncodedIds:
    """Encode unsigned 32-bit ids, greedily packing as many as fit into each word."""
    escape_indices = np.flatnonzero(ids >= _choose_escape_threshold(ids))
    slots = ids + np.uint32(1)
    slots[escape_indices] = 0

    selectors = _densest_selectors(slots)
    word_starts = _find_word_starts(selectors)
    selectors = selectors[word_starts]
    words = selectors.astype(np.uint64) << 60
    for word_indices, num_slots, bits in _group_by_selector(selectors):
        group_starts = word_starts[word_indices]
        group_words = words[word_indices]
        for slot in range(num_slots):
            group_words |= slots[slot:][group_starts].astype(np.uint64) << slot * bits
        words[word_indices] = group_words

    block_offsets = np.append(np.arange(0, len(ids), BLOCK_SIZE), len(ids))
    return EncodedIds(
        words,
        ids[escape_indices],
        np.searchsorted(word_starts, block_offsets),
        np.searchsorted(escape_indices, block_offsets),
    )


def decode(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """Decode ids from the words and escapes of complete blocks."""
    selectors = (words >> 60).astype(np.uint8)
    word_starts = lengths_to_offsets(_SLOTS[selectors])
    slots = np.ones(word_starts[-1], np.uint32)
    for word_indices, num_slots, bits in _group_by_selector(selectors):
        group_starts = word_starts[word_indices]
        group_words = words[word_indices]
        for slot in range(num_slots):
            slots[slot:][group_starts] = (
                (group_words >> slot * bits) & (1 << bits) - 1
            ).astype(np.uint32)
    ids = slots - np.uint32(1)
    ids[np.flatnonzero(slots == 0)] = escapes
    return ids


def _group_by_selector(selectors: np.ndarray) -> list[tuple[np.ndarray, int, int]]:
    """Return (word indices, slot count, bit width) for each selector in use, skipping zero-width selectors."""
    used_selectors = np.flatnonzero(
        np.bincount(selectors, minlength=len(_SLOT_BITS)) * _SLOT_BITS
    )
    return [
        (np.flatnonzero(selectors == int(s)), int(_SLOTS[s]), int(_SLOT_BITS[s]))
        for s in used_selectors
    ]


def _choose_escape_threshold(ids: np.ndarray) -> int:
    """Return the smallest id to escape, based on the slot width that would minimise size if every word used it."""
    costs = {
        2**bits
        - 1: 64 / num_slots * len(ids)
        + _ESCAPE_BITS * np.count_nonzero(ids >= 2**bits - 1)
        for num_slots, bits in zip(_SLOTS.tolist(), _SLOT_BITS.tolist())
        if 8 <= bits <= 30
    }
    return min(costs, key=costs.get)


def _densest_selectors(slots: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most slots from each position without crossing a block boundary."""
    remaining_in_block = np.resize(
        np.arange(BLOCK_SIZE, 0, -1, dtype=np.int16), len(slots)
    )
    selectors = np.full(len(slots), len(_SLOTS) - 1, np.uint8)
    # If a selector fits, so does every selector with fewer slots, so it is enough to count the ones that fit.
    for num_slots, bits in zip(_SLOTS[-2::-1].tolist(), _SLOT_BITS[-2::-1].tolist()):
        fits = slots < 2**bits if bits else slots == 1
        window_size = 1
        while window_size < num_slots:
            step = min(window_size, num_slots - window_size)
            fits = fits[:-step] & fits[step:]
            window_size = window_size + step
        fits &= remaining_in_block[: len(fits)] >= num_slots
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors


def _find_word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the start position of each word, advancing all blocks by one word per iteration."""
    # A block is finished once its cursor reaches the start of the next block.
    is_start = np.zeros(len(selectors) + 1, bool)
    is_start[-1] = True
    cursors = np.arange(0, len(selectors), BLOCK_SIZE)
    while len(cursors):
        is_start[cursors] = True
        cursors = cursors + _SLOTS[selectors[cursors]]
        cursors = cursors[~is_start[cursors]]
    return np.flatnonzero(is_start[:-1])
