"""Counting quotient filter, based on Pandey, Bender, Johnson and Patro (SIGMOD 2017).

A fingerprint's high bits (the quotient) select its home slot; only the remainder is stored.
Remainders with the same quotient form a sorted run that starts at the home slot or the next free
slot. Counts above one are encoded as digits in the slots that follow the remainder.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from creditmart.llm.batches import (
    sum_by_key,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
)

_MAX_LOAD_FACTOR = 0.95


@dataclass(frozen=True)
class QuotientFilter:
    """A lossless multiset of fingerprints that can be read back in sorted order."""

    fingerprint_bits: int
    remainder_bits: int
    occupied: bytes  # one bit per quotient, set if it has a run
    run_ends: bytes  # one bit per slot, set if it ends a run
    is_digit: bytes  # one bit per slot, set if it holds a counter digit
    slots: bytes

    @classmethod
    def of(cls, fingerprints: np.ndarray, bits: int) -> "QuotientFilter":
        """Build a filter by counting fingerprints that are ``bits`` bits wide (2 to 62)."""
        return cls.from_counts(*np.unique(fingerprints, return_counts=True), bits)

    @classmethod
    def merge(cls, filters: Sequence["QuotientFilter"]) -> "QuotientFilter":
        """Merge filters of any size into one sized for all their entries, summing the counts."""
        fingerprints, counts = map(
            np.concatenate, zip(*[qf.entries() for qf in filters])
        )
        return cls.from_counts(
            *sum_by_key(fingerprints, counts), filters[0].fingerprint_bits
        )

    @classmethod
    def from_counts(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> "QuotientFilter":
        """Build a filter from distinct fingerprints in ascending order and their counts."""
        width = max(bits - int(len(fingerprints) / _MAX_LOAD_FACTOR).bit_length(), 1)
        quotients = fingerprints >> width
        remainder_mask = (1 << width) - 1
        n_digits = -(-np.frexp(counts - 1)[1] // width)
        packed_offsets = lengths_to_offsets(1 + n_digits)[:-1]
        starts = packed_offsets + np.maximum.accumulate(quotients - packed_offsets)
        ends = starts + n_digits

        slots = np.zeros(ends.max(initial=-1) + 1, "<i8")
        slots[starts] = fingerprints & remainder_mask
        digit_positions = concat_ranges(starts + 1, n_digits)
        entry_indices = segment_ids(n_digits)
        shifts = width * (digit_positions - starts[entry_indices] - 1)
        slots[digit_positions] = (
            (counts[entry_indices] - 1) >> shifts
        ) & remainder_mask
        return cls(
            fingerprint_bits=bits,
            remainder_bits=width,
            occupied=_bitmap(quotients, len(slots)),
            run_ends=_bitmap(ends[np.diff(quotients, append=-1) != 0], len(slots)),
            is_digit=_bitmap(digit_positions, len(slots)),
            slots=slots.view(np.uint8)
            .reshape(-1, 8)[:, : _bytes_for_bits(width)]
            .tobytes(),
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order and their counts."""
        width = self.remainder_bits
        slot_bytes = np.frombuffer(self.slots, np.uint8).reshape(
            -1, _bytes_for_bits(width)
        )
        slots = (
            np.pad(slot_bytes, [(0, 0), (0, 8 - slot_bytes.shape[1])])
            .ravel()
            .view("<i8")
        )

        # The n-th occupied quotient corresponds to the n-th run end.
        quotients = np.flatnonzero(_bits(self.occupied))
        ends = np.flatnonzero(_bits(self.run_ends))
        starts = np.maximum(quotients, np.append(0, ends + 1)[:-1])
        used_slots = concat_ranges(starts, ends - starts + 1)
        values = slots[used_slots]
        is_digit = _bits(self.is_digit)[used_slots]

        bounds = np.append(np.flatnonzero(~is_digit), len(used_slots))
        n_digits = np.diff(bounds) - 1
        digits = values[is_digit] << (
            width * concat_ranges(np.zeros_like(n_digits), n_digits)
        )
        fingerprints = (np.repeat(quotients, ends - starts + 1) << width) | values
        return fingerprints[~is_digit], 1 + segment_sums(
            digits, lengths_to_offsets(n_digits)
        )


def _bytes_for_bits(bits: int) -> int:
    return -(-bits // 8)


def _bitmap(positions: np.ndarray, size: int) -> bytes:
    bits = np.zeros(size, bool)
    bits[positions] = True
    return np.packbits(bits).tobytes()


def _bits(bitmap: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool)
