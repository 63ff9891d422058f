"""Directly addressable codes (DACs), based on Brisaboa, Ladra and Navarro (2013).

Each integer is split into bit chunks, least significant first. Level 0 stores the first chunk of
every integer, level 1 the second chunk of those that need one, and so on. A continuation bitmap
flags the integers with more chunks, and the rank of a set bit is that integer's index in the next
level. A rank directory makes this a lookup, allowing random access without decoding other values.

Chunks and bitmaps are stored as little-endian 64-bit words, packed from the least significant bit.
No chunk crosses a word boundary.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from creditmart.llm.batches import lengths_to_offsets

_WORDS_PER_RANK = 8
_BITS_PER_FLAG = 1 + 32 / (64 * _WORDS_PER_RANK)


@dataclass(frozen=True)
class Level:
    """One chunk per integer that reaches this level. The last level has no continuation bitmap."""

    width: int
    chunks: bytes
    goes_on: bytes = b""
    ranks: bytes = b""  # 32-bit counts of the set bits before each 512-bit block


def encode(values: np.ndarray) -> list[Level]:
    """Encode unsigned 32-bit integers using the level widths that minimise storage."""
    *widths, last_width = _best_widths(values)
    levels = []
    for width in widths:
        high_bits = values >> width
        bitmap = _pad_to_rows(
            np.packbits(high_bits > 0, bitorder="little"), 8 * _WORDS_PER_RANK
        )
        ranks = lengths_to_offsets(np.bitwise_count(bitmap).sum(axis=1))[:-1].astype(
            "<u4"
        )
        chunks = _pack(values & (2**width - 1), width)
        levels.append(Level(width, chunks, bitmap.tobytes(), ranks.tobytes()))
        values = high_bits[np.flatnonzero(high_bits)]
    return [*levels, Level(last_width, _pack(values, last_width))]


def decode(levels: Sequence[Level], count: int) -> np.ndarray:
    """Decode all ``count`` integers."""
    level, *next_levels = levels
    chunks = np.frombuffer(level.chunks, "<u8")[:, None] >> _shifts(level.width)
    values = chunks.astype("<u4").ravel()[:count] & (2**level.width - 1)
    if next_levels:
        flags = np.unpackbits(np.frombuffer(level.goes_on, np.uint8), bitorder="little")
        continued = np.flatnonzero(flags.view(bool))
        values[continued] |= decode(next_levels, len(continued)) << level.width
    return values


def access(levels: Sequence[Level], positions: np.ndarray) -> np.ndarray:
    """Decode the integers at ``positions``, each in constant time per level."""
    level, *next_levels = levels
    word_idx, slot = np.divmod(positions, 64 // level.width)
    chunks = np.frombuffer(level.chunks, "<u8")[word_idx] >> _shifts(level.width)[slot]
    values = chunks.astype("<u4") & (2**level.width - 1)
    if next_levels:
        flags = np.frombuffer(level.goes_on, np.uint8)[positions >> 3] >> (
            positions & 7
        )
        continued = np.flatnonzero(flags & 1)
        values[continued] |= (
            access(next_levels, _rank(level, positions[continued])) << level.width
        )
    return values


def _rank(level: Level, positions: np.ndarray) -> np.ndarray:
    """Count the set bits before each position, from one directory entry and at most eight words."""
    block_idx, bit_offset = np.divmod(positions, 64 * _WORDS_PER_RANK)
    words = np.frombuffer(level.goes_on, "<u8").reshape(-1, _WORDS_PER_RANK)[block_idx]
    bits_before = np.clip(bit_offset[:, None] - 64 * np.arange(_WORDS_PER_RANK), 0, 64)
    masks = np.array([2**bits - 1 for bits in range(65)], np.uint64)[bits_before]
    rank_in_block = np.bitwise_count(words & masks).sum(axis=1, dtype=np.int64)
    return np.frombuffer(level.ranks, "<u4")[block_idx] + rank_in_block


def _best_widths(values: np.ndarray) -> tuple[int, ...]:
    """Find the most compact chunk widths by dynamic programming from the highest bit down."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best = {max_bits: (0.0, ())}
    for offset in reversed(range(max_bits)):
        n_values = np.count_nonzero(values >= 2**offset) if offset else len(values)
        candidates = []
        for width in range(1, max_bits - offset + 1):
            suffix_bits, suffix_widths = best[offset + width]
            bits_per_value = 64 / (64 // width) + _BITS_PER_FLAG * bool(suffix_widths)
            candidates.append(
                (n_values * bits_per_value + suffix_bits, (width, *suffix_widths))
            )
        best[offset] = min(candidates)
    return best[0][1]


def _shifts(width: int) -> np.ndarray:
    return np.arange(64 // width, dtype=np.uint64) * width


def _pad_to_rows(values: np.ndarray, row_size: int) -> np.ndarray:
    return np.pad(values, (0, -len(values) % row_size)).reshape(-1, row_size)


def _pack(chunks: np.ndarray, width: int) -> bytes:
    return (
        (_pad_to_rows(chunks, 64 // width) @ (1 << _shifts(width)))
        .astype("<u8")
        .tobytes()
    )
