"""Character-level features for language identification: Unicode scripts and character n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from creditmart.llm.batches import window_hashes

# The main Unicode blocks of each script. Letters outside these ranges share one fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x323AF)],
}
N_SCRIPTS = len(SCRIPT_RANGES) + 1

NGRAM_WIDTHS = (1, 2, 3, 4)
NGRAM_BUCKETS = 2**18

_SPACE = ord(" ")


@dataclass(frozen=True)
class Spelling:
    """Words as lowercase letter code points, with a space before and after each word."""

    points: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> "Spelling":
        """Convert UTF-8 words to code points, dropping non-letters. Words must not contain spaces."""
        line = b" ".join([b"", *words.to_numpy(zero_copy_only=False), b""])
        code_points = np.frombuffer(
            line.decode(errors="replace").lower().encode("utf-32-le"), "<u4"
        )
        return cls(
            code_points[
                (code_points == _SPACE) | np.strings.isalpha(code_points.view("<U1"))
            ]
        )

    def letter_counts(self) -> np.ndarray:
        """Count the letters in each word."""
        return np.diff(np.flatnonzero(self.points == _SPACE)) - 1

    def scripts(self) -> np.ndarray:
        """Return the script index of each word's first letter."""
        first_letters = self.points[np.flatnonzero(self.points[:-1] == _SPACE) + 1]
        scripts = np.full(len(first_letters), N_SCRIPTS - 1)
        for script_index, blocks in enumerate(SCRIPT_RANGES.values()):
            for low, high in blocks:
                scripts[(low <= first_letters) & (first_letters <= high)] = script_index
        return scripts

    def grams(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and hash bucket of each character n-gram, including boundaries."""
        is_space = self.points == _SPACE
        buckets = window_hashes(self.points, width) % NGRAM_BUCKETS
        n_windows = len(buckets)
        has_letter, crosses_boundary = np.zeros((2, n_windows), bool)
        for offset in range(width):
            has_letter |= ~is_space[offset : offset + n_windows]
            if 0 < offset < width - 1:
                crosses_boundary |= is_space[offset : offset + n_windows]
        valid_starts = np.flatnonzero(has_letter & ~crosses_boundary)
        return np.cumsum(is_space)[valid_starts] - 1, buckets[valid_starts].astype(
            np.intp
        )
