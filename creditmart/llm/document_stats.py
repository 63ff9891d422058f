"""Language-agnostic document statistics for text quality filtering."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from creditmart.llm.batches import (
    Words,
    segment_ids,
    run_starts,
    segment_sums,
    window_hashes,
)

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "non_ascii": bytes(range(0x80, 0x100)),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "full_stops": b".",
    "commas": b",",
    "exclamations": b"!?",
    "symbols": b"#$%&*+<=>@[\\]^_`{|}~",
}
_REPEATED_NGRAM_WIDTHS = {
    "repeated_words": 1,
    "repeated_pairs": 2,
    "repeated_five_grams": 5,
}
_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 20

STATISTICS = (
    "log_words",
    "byte_entropy",
    *_BYTE_CLASSES,
    "mean_word_bytes",
    "short_words",
    "long_words",
    "top_word",
    *_REPEATED_NGRAM_WIDTHS,
    "words_per_line",
    "repeated_lines",
)


def document_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text, mostly ratios. An empty text yields all zeros."""
    texts = texts.fill_null("")
    words = Words.split(texts)
    columns = _byte_stats(words) | _word_stats(words) | _line_stats(texts, words.counts)
    return np.column_stack([columns[name] for name in STATISTICS]).astype(np.float32)


def _byte_stats(words: Words) -> dict[str, np.ndarray]:
    byte_ranges = pairwise(words.byte_bounds.tolist())
    counts = np.array(
        [np.bincount(words.data[a:b], minlength=256) for a, b in byte_ranges]
    )
    freqs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    by_class = {
        name: freqs[:, list(chars)].sum(axis=1) for name, chars in _BYTE_CLASSES.items()
    }
    return by_class | {
        "byte_entropy": -(freqs * np.log2(freqs + (counts == 0))).sum(axis=1)
    }


def _word_stats(words: Words) -> dict[str, np.ndarray]:
    n_texts = len(words.counts)
    hashes = words.hashes()
    text_ids = segment_ids(words.counts)
    lengths = pc.binary_length(words.vocabulary).to_numpy()[words.codes]
    totals = {
        "mean_word_bytes": segment_sums(lengths, words.bounds),
        "short_words": segment_sums(lengths <= _SHORT_WORD_BYTES, words.bounds),
        "long_words": segment_sums(lengths >= _LONG_WORD_BYTES, words.bounds),
        "top_word": np.zeros(n_texts, np.int64),
    }
    for name, width in _REPEATED_NGRAM_WIDTHS.items():
        ngrams = window_hashes(hashes, width)
        start_ids = text_ids[: len(ngrams)]
        end_ids = text_ids[width - 1 :]
        ngram_text_ids, repeats = _repeats(
            start_ids[start_ids == end_ids], ngrams[start_ids == end_ids]
        )
        totals[name] = np.bincount(ngram_text_ids, repeats, n_texts)
        if width == 1:
            np.maximum.at(totals["top_word"], ngram_text_ids, repeats + 1)
    ratios = {
        name: total / np.maximum(words.counts, 1) for name, total in totals.items()
    }
    return ratios | {"log_words": np.log1p(words.counts)}


def _line_stats(texts: pa.Array, word_counts: np.ndarray) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    non_empty = pc.binary_length(lines).to_numpy() > 0
    text_ids = pc.list_parent_indices(lines_by_text).to_numpy()[non_empty]
    codes = lines.dictionary_encode().indices.to_numpy()[non_empty]
    n_lines = np.maximum(np.bincount(text_ids, minlength=len(texts)), 1)
    n_repeated = np.bincount(*_repeats(text_ids, codes), len(texts))
    return {
        "words_per_line": word_counts / n_lines,
        "repeated_lines": n_repeated / n_lines,
    }


def _repeats(text_ids: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the text id and repeat count (occurrences - 1) of each distinct (text, value) pair."""
    keys = np.sort((text_ids << 32) | values.astype(np.uint32))
    starts = run_starts(keys)
    return keys[starts] >> 32, np.diff(starts, append=len(keys)) - 1
