"""NumPy kernels for :mod:`creditmart.operators.moments`, run on one partition's Arrow batches.

Moments are stored as a matrix whose columns are the row count, then each feature's count, sum and
sum of squared deviations (M2). A packed row serializes these doubles as bytes. The moments of a
single source row are packed as just its values, with -0.0 as the null sentinel, so the packed row
is no wider than the source row.
"""

import json
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

Batches = Iterable[pa.RecordBatch]


def _fields(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return views of the count, sum and M2 columns."""
    return moments[:, 1::3], moments[:, 2::3], moments[:, 3::3]


def _packed_cell_mask(
    is_single_row: np.ndarray, is_full: np.ndarray, width: int
) -> np.ndarray:
    return is_full[:, None] | (is_single_row[:, None] & (np.arange(width) % 3 == 2))


def _pack(keys: pa.RecordBatch, moments: np.ndarray) -> pa.RecordBatch:
    n, total, _ = _fields(moments)
    total[:] = np.where(n > 0, total + 0.0, -0.0)
    is_single_row = moments[:, 0] == 1
    mask = _packed_cell_mask(is_single_row, ~is_single_row, moments.shape[1])
    offsets = np.append(0, 8 * mask.sum(axis=1).cumsum())
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(moments[mask])]
    packed = pa.Array.from_buffers(pa.large_binary(), len(keys), buffers)
    return keys.append_column("packed", packed.cast(pa.binary()))


def _unpack(packed: pa.Array, n_features: int) -> np.ndarray:
    """Deserialize moments written by :func:`_pack`. A null value represents zero rows."""
    packed = packed.cast(pa.large_binary())
    _, offset_buffer, data = packed.buffers()
    offsets = (
        np.frombuffer(offset_buffer, np.int64, len(packed) + 1, 8 * packed.offset) // 8
    )
    moments = np.zeros((len(packed), 1 + 3 * n_features))
    sizes = np.diff(offsets)
    is_single_row = (sizes == n_features) & np.asarray(packed.is_valid())
    mask = _packed_cell_mask(is_single_row, sizes > n_features, moments.shape[1])
    moments[mask] = np.frombuffer(data or b"", np.float64, offsets[-1])[offsets[0] :]
    n, total, _ = _fields(moments)
    moments[:, 0] += is_single_row
    n += is_single_row[:, None] & ~((total == 0) & np.signbit(total))
    return moments


def _unpack_by_name(batch: pa.RecordBatch, features: Sequence[str]) -> np.ndarray:
    """Unpack the moments of ``features``, matching by name.

    Rows with a different feature set or order list their layout in the ``features`` column.
    """
    if batch["features"].null_count == len(batch):
        return _unpack(batch["packed"], len(features))
    moments = np.zeros((len(batch), 1 + 3 * len(features)))
    layouts = batch["features"].fill_null(json.dumps(features)).dictionary_encode()
    for code, names in enumerate(map(json.loads, layouts.dictionary.to_pylist())):
        indices = np.flatnonzero(np.asarray(layouts.indices) == code)
        unpacked = _unpack(batch["packed"].take(indices), len(names))
        moments[indices, 0] = unpacked[:, 0]
        for name in set(names) & set(features):
            for target, source in zip(_fields(moments), _fields(unpacked)):
                target[indices, features.index(name)] = source[:, names.index(name)]
    return moments


def _to_columnar_batch(
    keys: pa.RecordBatch, moments: np.ndarray, schema: pa.Schema
) -> pa.RecordBatch:
    types = schema.types[keys.num_columns :]
    columns = [
        values.astype(dtype.to_pandas_dtype())
        for values, dtype in zip(moments.T, types)
    ]
    return pa.record_batch([*keys.columns, *columns], names=schema.names)


def _dictionary_encode_keys(keys: Iterable[pa.Array]) -> np.ndarray:
    """Encode each key column as integer codes, treating null as a regular value."""
    return np.array(
        [key.dictionary_encode(null_encoding="encode").indices for key in keys]
    )


def _find_key_runs(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    starts = np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0))
    return starts, np.diff(starts, append=codes.shape[1])


def _merge_runs(
    keys: pa.RecordBatch, moments: np.ndarray
) -> tuple[pa.RecordBatch, np.ndarray]:
    starts, lengths = _find_key_runs(_dictionary_encode_keys(keys.columns))
    merged, needs_merge = moments[starts], lengths > 1
    partials = moments[needs_merge.repeat(lengths)]
    lengths = lengths[needs_merge]
    offsets = lengths.cumsum() - lengths
    sums = np.add.reduceat(partials, offsets)
    (n, total, _), (run_n, run_total, run_m2) = _fields(partials), _fields(sums)
    with np.errstate(invalid="ignore", over="ignore"):
        delta = total / n.clip(1) - (run_total / run_n.clip(1)).repeat(lengths, axis=0)
        # Re-centre to correct the rounding error accumulated over a long sum.
        delta -= (np.add.reduceat(n * delta, offsets) / run_n.clip(1)).repeat(
            lengths, axis=0
        )
        run_m2 += np.add.reduceat(n * delta * delta, offsets)
    merged[needs_merge] = sums
    return keys.take(starts), merged


def _merge_sorted(
    batches: Batches, features: Sequence[str], together: int | None = None
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Merge sorted partial aggregates by key.

    Rows that share the first ``together`` key columns are never split across output batches.
    """
    pending = None
    for batch in filter(len, batches):
        keys = batch.drop_columns(["features", "packed"])
        moments = _unpack_by_name(batch, features)
        if pending:
            keys = pa.concat_batches([pending[0], keys])
            moments = np.vstack([pending[1], moments])
        keys, moments = _merge_runs(keys, moments)
        last_run_start = _find_key_runs(
            _dictionary_encode_keys(keys.columns[:together])
        )[0][-1]
        pending = keys[last_run_start:], moments[last_run_start:]
        if last_run_start:
            yield keys[:last_run_start], moments[:last_run_start]
    if pending:
        yield pending


def pack_values(batches: Batches, n_keys: int) -> Batches:
    """Pre-aggregate each batch to one packed row per key, so hot keys shuffle few rows."""
    for batch in filter(len, batches):
        batch = batch.take(np.lexsort(_dictionary_encode_keys(batch.columns[:n_keys])))
        values = batch.columns[n_keys:]
        moments = np.zeros((len(batch), 1 + 3 * len(values)))
        moments[:, 0] = 1
        n, total, _ = _fields(moments)
        n[:] = np.transpose([np.asarray(column.is_valid()) for column in values])
        total[:] = np.transpose([column.fill_null(0).to_numpy() for column in values])
        yield _pack(*_merge_runs(batch.select(range(n_keys)), moments))


def pack_columns(batches: Batches, n_keys: int) -> Batches:
    """Pack individual moment columns into a single binary column."""
    for batch in filter(len, batches):
        columns = [column.fill_null(0).to_numpy() for column in batch.columns[n_keys:]]
        yield _pack(batch.select(range(n_keys)), np.array(columns, dtype=np.float64).T)


def merge_packed(batches: Batches, features: Sequence[str]) -> Batches:
    """Merge partial aggregates sorted by key into one packed row per key."""
    for keys, moments in _merge_sorted(batches, features):
        yield _pack(keys, moments)


def merge_to_columns(
    batches: Batches, features: Sequence[str], schema: pa.Schema
) -> Batches:
    """Merge partial aggregates sorted by key into one unpacked row per key."""
    for keys, moments in _merge_sorted(batches, features):
        yield _to_columnar_batch(keys, moments, schema)


def running(batches: Batches, features: Sequence[str], schema: pa.Schema) -> Batches:
    """Compute each key's cumulative moments from partial aggregates sorted by key and date."""
    for keys, moments in _merge_sorted(batches, features, together=1):
        starts, lengths = _find_key_runs(_dictionary_encode_keys(keys.columns[:1]))
        for step in range(1, lengths.max()):
            indices = starts[lengths > step] + step
            moments[indices] = _merge_pairs(moments[indices - 1], moments[indices])
        yield _to_columnar_batch(keys, moments, schema)


def _merge_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    (left_n, left_total, _), (right_n, right_total, _) = _fields(left), _fields(right)
    with np.errstate(invalid="ignore", over="ignore"):
        merged = left + right
        n, _, m2 = _fields(merged)
        delta = left_total / left_n.clip(1) - right_total / right_n.clip(1)
        m2 += left_n * right_n / n.clip(1) * delta * delta
    return merged
