"""Batch tokenization using a Hugging Face ``tokenizers`` JSON definition."""

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from creditmart.llm.batches import (
    Words,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)

# Limits for the per-worker word cache. There is no eviction, since frequent words appear early.
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 64
_PIECES_PER_BATCH = 256


class Encoder:
    """A tokenizer wrapper that encodes without special tokens, padding or truncation."""

    def __init__(self, definition: str) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._known: dict[bytes, bytes] = {}

    def whole_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        return _concat_token_ids(
            self._encode(texts.cast(pa.large_binary()).to_pylist())
        )

    def word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize texts by encoding each distinct word once.

        Equivalent to ``whole_texts`` if the tokenizer splits on whitespace and discards it.
        """
        words = Words.split(texts)
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        encoded = list(map(self._known.get, vocabulary))
        misses = [i for i, ids in enumerate(encoded) if ids is None]
        for i, word, ids in zip(
            misses, vocabulary[misses], self._encode(vocabulary[misses])
        ):
            encoded[i] = ids
            if (
                len(self._known) < _MAX_CACHED_WORDS
                and len(word) <= _MAX_CACHED_WORD_BYTES
            ):
                self._known[word] = ids
        ids, lengths = _concat_token_ids(encoded)
        starts = lengths_to_offsets(lengths)[words.codes]
        lengths = lengths[words.codes]
        return ids[concat_ranges(starts, lengths)], segment_sums(lengths, words.bounds)

    def _encode(self, inputs: list[bytes]) -> list[bytes]:
        encoded = []
        for start in range(0, len(inputs), _PIECES_PER_BATCH):
            texts = [
                raw.decode(errors="replace")
                for raw in inputs[start:][:_PIECES_PER_BATCH]
            ]
            for result in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            ):
                encoded.append(np.array(result.ids, np.uint32).tobytes())
        return encoded


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return this worker's cached encoder, so its word cache is reused across tasks."""
    return Encoder(definition)


def _concat_token_ids(encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
    return np.frombuffer(b"".join(encoded), np.uint32), lengths
