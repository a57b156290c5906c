"""A counting quotient filter (Pandey et al., 2017) with vectorized bulk construction and decoding."""

from __future__ import annotations

import struct
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from hostpulse.llm.arrays import ranges, runs

MAX_FINGERPRINT_BITS = 56

# Header layout: quotient bits, remainder bits, number of slots.
_HEADER = "<BBQ"
_MAX_LOAD = 0.95


def _slot_bytes(remainder_bits: int) -> int:
    return max(-(-remainder_bits // 8), 1)


@dataclass(frozen=True, eq=False)
class CountingQuotientFilter:
    """An exact multiset of fingerprints that stores only their low bits, the *remainders*.

    The high bits, the *quotient*, index a fingerprint's home slot. Remainders with the same quotient form a sorted run
    that starts at the home slot, or immediately after the previous run. ``occupied`` flags quotients that have a run
    and ``run_ends`` flags the last slot of each run, so the n-th set bit of each refers to the same run. A remainder
    that occurs more than once is followed by the digits of ``count - 1``, in slots flagged by ``counters``.
    """

    quotient_bits: int
    remainder_bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    counters: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> CountingQuotientFilter:
        """Build the smallest filter for sorted, distinct ``bits``-bit ``fingerprints`` with positive ``counts``."""
        quotient_bits = min(
            int((len(counts) + np.count_nonzero(counts > 1)) / _MAX_LOAD).bit_length(),
            bits,
        )
        remainder_bits = bits - quotient_bits
        digit_bits = 8 * _slot_bytes(remainder_bits)
        slots_per_entry = 1 + sum(
            (counts - 1) >> shift > 0 for shift in range(0, 63, digit_bits)
        )
        entry_idx = np.repeat(np.arange(len(counts)), slots_per_entry)
        digit_idx = ranges(-1, slots_per_entry)
        quotients, remainders = np.divmod(fingerprints[entry_idx], 1 << remainder_bits)
        digits = (counts[entry_idx] - 1) >> (np.maximum(digit_idx, 0) * digit_bits) & (
            (1 << digit_bits) - 1
        )
        offsets = np.arange(len(entry_idx))
        slot_idx = np.maximum.accumulate(quotients - offsets) + offsets

        num_slots = max(1 << quotient_bits, slot_idx.max(initial=0) + 1)
        (occupied, run_ends, counters), slots = np.zeros(
            (3, num_slots), bool
        ), np.zeros(num_slots, "<i8")
        run_starts, run_sizes = runs(quotients)
        occupied[quotients] = True
        run_ends[slot_idx[run_starts + run_sizes - 1]] = True
        counters[slot_idx] = digit_idx >= 0
        slots[slot_idx] = np.where(digit_idx >= 0, digits, remainders)
        return cls(quotient_bits, remainder_bits, occupied, run_ends, counters, slots)

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all fingerprints in ascending order, and their counts."""
        quotients = np.flatnonzero(self.occupied)
        ends = np.flatnonzero(self.run_ends) + 1
        starts = np.maximum(quotients, np.concatenate([[0], ends])[:-1])
        slot_idx = ranges(starts, ends - starts)
        values = self.slots[slot_idx]
        entry_starts = np.flatnonzero(~self.counters[slot_idx])
        fingerprints = (
            np.repeat(quotients, ends - starts)[entry_starts] << self.remainder_bits
            | values[entry_starts]
        )
        digit_idx = ranges(-1, np.diff(entry_starts, append=len(slot_idx)))
        terms = np.where(
            digit_idx < 0,
            1,
            values << (np.maximum(digit_idx, 0) * 8 * _slot_bytes(self.remainder_bits)),
        )
        return fingerprints, np.add.reduceat(terms, entry_starts)

    @classmethod
    def merge(cls, filters: Sequence[CountingQuotientFilter]) -> CountingQuotientFilter:
        """Merge filters losslessly, summing counts without rehashing. Sizes may differ; fingerprint widths may not."""
        fingerprints, counts = map(
            np.concatenate, zip(*(cqf.items() for cqf in filters), strict=True)
        )
        # A stable sort takes advantage of the presorted runs in its input by merging them.
        order = np.argsort(fingerprints, kind="stable")
        run_starts, _ = runs(fingerprints[order])
        bits = filters[0].quotient_bits + filters[0].remainder_bits
        return cls.of(
            fingerprints[order[run_starts]],
            np.add.reduceat(counts[order], run_starts),
            bits,
        )

    def to_bytes(self) -> bytes:
        """Serialize the filter. Each slot takes three metadata bits plus a remainder padded to whole bytes."""
        metadata = np.packbits([self.occupied, self.run_ends, self.counters])
        slots = self.slots.view(np.uint8).reshape(-1, 8)[
            :, : _slot_bytes(self.remainder_bits)
        ]
        header = struct.pack(
            _HEADER, self.quotient_bits, self.remainder_bits, len(slots)
        )
        return header + metadata.tobytes() + slots.tobytes()

    @classmethod
    def from_bytes(cls, encoded: bytes) -> CountingQuotientFilter:
        """Deserialize a filter written by :meth:`to_bytes`."""
        quotient_bits, remainder_bits, num_slots = struct.unpack_from(_HEADER, encoded)
        body = np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER))
        width = _slot_bytes(remainder_bits)
        metadata = (
            np.unpackbits(body[: -num_slots * width], count=3 * num_slots)
            .view(bool)
            .reshape(3, num_slots)
        )
        slots = np.zeros((num_slots, 8), np.uint8)
        slots[:, :width] = body[-num_slots * width :].reshape(num_slots, width)
        return cls(quotient_bits, remainder_bits, *metadata, slots.view("<i8").ravel())
