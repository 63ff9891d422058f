"""Array helpers for the work that tasks do on Arrow batches of texts."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Batches = Iterable[pa.RecordBatch]

# Working arrays take some twenty times the bytes of the texts that they describe. The larger size
# pays where most of the work is done once per distinct word.
CHUNK_BYTES, SMALL_CHUNK_BYTES = 4 * 2**20, 2**20

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def chunks(batches: Batches, size: int = CHUNK_BYTES, column: str = "text") -> Batches:
    """Cut batches into runs of whole rows that hold about ``size`` bytes of text."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for _, rows in iter_runs(np.cumsum(lengths, dtype=np.int64) // size):
            yield batch[rows]
    # Workers outlive their tasks, and Arrow's allocator would keep what the chunks took.
    pa.default_memory_pool().release_unused()


def record_batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """Build a batch from equally long columns. Those of the schema that are left out are null."""
    rows = len(next(iter(columns.values())))
    filled = {
        field.name: columns.get(field.name, pa.nulls(rows, field.type))
        for field in schema
    }
    return pa.RecordBatch.from_pydict(filled, schema)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Give where each piece starts when pieces are laid end to end, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Give the number of its piece to each element of pieces laid end to end."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Lay the integer ranges with these starts and lengths end to end."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Add up each of the pieces that ``bounds`` cuts the values into; an empty one gives 0."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype)
    filled = np.diff(bounds) > 0
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=dtype)
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """Give the first position of each run of equal values."""
    opens = np.ones(len(values), bool)
    opens[1:] = values[1:] != values[:-1]
    return np.flatnonzero(opens)


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Give the value and the extent of each run of equal integers."""
    for start, stop in pairwise([*run_starts(values).tolist(), len(values)]):
        yield int(values[start]), slice(start, stop)


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Give the distinct keys in order with their total counts. Sorted stretches are just merged."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = run_starts(keys)
    return keys[starts], np.add.reduceat(counts[order], starts, dtype=np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit integers evenly, one to one, by the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every run of ``width`` neighbouring unsigned 64-bit values."""
    count = max(len(hashes) - width + 1, 0)
    combined = np.full(count, width, np.uint64)
    for offset in range(width):
        combined *= GOLDEN_RATIO
        combined += hashes[offset : offset + count]
    return mix64(combined)


@dataclass(frozen=True)
class Words:
    """The words of several texts, laid end to end and coded by their distinct spellings."""

    data: np.ndarray  # the UTF-8 bytes of all texts
    byte_bounds: np.ndarray  # where each text starts in ``data``
    starts: np.ndarray  # where each word starts in ``data``
    bounds: np.ndarray  # where each text starts among the words
    codes: np.ndarray  # each word's place in ``vocabulary``
    vocabulary: pa.LargeBinaryArray

    @classmethod
    def split(cls, texts: pa.Array, lower: bool = False) -> "Words":
        """Split texts at ASCII white space, with A to Z in lower case if asked. Null is empty."""
        texts = (
            (pc.ascii_lower(texts) if lower else texts)
            .cast(pa.large_binary())
            .fill_null(b"")
        )
        _, offsets, content = texts.buffers()
        edges = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        data = np.frombuffer(content or b"", np.uint8)[edges[0] : edges[-1]]
        edges = edges - edges[0]

        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        opens = in_word.copy()
        opens[1:] &= ~in_word[:-1]
        first_bytes = edges[edges < len(data)]
        opens[first_bytes] = in_word[first_bytes]
        starts = np.flatnonzero(opens)

        spelled = data[in_word]
        cuts = np.append(np.flatnonzero(opens[in_word]), len(spelled))
        buffers = [None, pa.py_buffer(cuts), pa.py_buffer(spelled)]
        coded = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        bounds = np.searchsorted(starts, edges)
        return cls(
            data, edges, starts, bounds, coded.indices.to_numpy(), coded.dictionary
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Give each word a 64-bit hash that is the same in every task."""
        spellings = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, spellings), np.uint64)[
            self.codes
        ]
