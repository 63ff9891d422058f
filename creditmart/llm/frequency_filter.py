"""A log-frequency Bloom filter, based on Talbot and Osborne (ACL 2007).

Each count is quantised to a level equal to its bit length. The key is inserted once for every level
up to that one, and a lookup probes successive levels until one misses. Levels are never
underestimated, and each extra level of overestimation is about 200 times less likely than the last.
"""

from collections.abc import Iterator

import numpy as np

from creditmart.llm.batches import GOLDEN_RATIO, mix64

_BITS_PER_INSERTION = 12
# An insertion sets four bits in each of two words, so a probe needs only two memory reads.
_WORDS, _BITS_PER_WORD = 2, 4
_MAX_LEVEL = 63


def quantise(counts: np.ndarray) -> np.ndarray:
    """Map counts to levels: 0 -> 0, 1 -> 1, 2..3 -> 2, 4..7 -> 3, and so on."""
    return np.frexp(counts)[1]


def typical_counts(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range."""
    lower_bounds = 2.0 ** np.arange(_MAX_LEVEL)
    return np.append(0, (3 * lower_bounds - 1) / 2)[levels]


def build_filter(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Build a filter from the counts of distinct unsigned 32-bit keys, sized to fit them."""
    levels = quantise(counts)
    words = np.zeros(int(levels.sum()) * _BITS_PER_INSERTION // 64 + 8, "<u8")
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        for word_indices, masks in _probe_masks(keys, level, len(words)):
            np.bitwise_or.at(words, word_indices, masks)
    return words.tobytes()


def probe_levels(bits: bytes, keys: np.ndarray) -> np.ndarray:
    """Look up the level of each key. Level 0 guarantees that the key was never inserted."""
    words = np.frombuffer(bits, "<u8")
    levels = np.zeros(len(keys), np.uint8)
    active_indices = np.arange(len(keys))
    for level in range(1, _MAX_LEVEL + 1):
        present = np.ones(len(active_indices), bool)
        for word_indices, masks in _probe_masks(
            keys[active_indices], level, len(words)
        ):
            present &= words[word_indices] & masks == masks
        active_indices = active_indices[present]
        if not len(active_indices):
            break
        levels[active_indices] = level
    return levels


def _probe_masks(
    keys: np.ndarray, level: int, n_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    hashes = mix64(keys.astype(np.uint64) | level << 32)
    for _ in range(_WORDS):
        masks = np.zeros(len(keys), np.uint64)
        for i in range(_BITS_PER_WORD):
            masks |= 1 << (hashes >> 6 * i & 63)
        yield ((hashes >> 32) * n_words >> 32).view(np.int64), masks
        hashes = (hashes ^ hashes >> 32) * GOLDEN_RATIO
