"""A counting quotient filter with bulk build, read and merge operations.

The layout follows Pandey et al., "A General-Purpose Counting Filter" (SIGMOD 2017). The high bits
of a fingerprint (the quotient) select its home slot, and only the low bits (the remainder) are stored.
Remainders with the same quotient form a sorted run, which is shifted right if it collides with earlier
runs. A count above one is stored in the slot after its remainder, flagged here in a separate bitmap.
"""

import math
from collections.abc import Iterable
from typing import NamedTuple, Self

import numpy as np

from formulary.llm.arrays import concat_ranges, run_offsets

MAX_LOAD = 0.9


class CountingQuotientFilter(NamedTuple):
    """A multiset of unsigned 64-bit fingerprints. Fingerprints are stored losslessly, so counts are exact."""

    quotient_bits: int
    occupied: bytes
    run_ends: bytes
    counters: bytes
    slots: bytes

    @classmethod
    def of(cls, fingerprints: np.ndarray, counts: np.ndarray) -> Self:
        """Build a filter from distinct fingerprints in ascending order and their counts."""
        slots_per_entry = 1 + (counts > 1)
        quotient_bits = math.ceil(math.log2(slots_per_entry.sum() / MAX_LOAD + 2))
        remainder_bits = 64 - quotient_bits
        quotients = np.repeat(fingerprints >> remainder_bits, slots_per_entry).astype(
            np.int64
        )
        indices = np.arange(len(quotients))
        positions = np.maximum.accumulate(quotients - indices) + indices
        n_slots = max(1 << quotient_bits, positions.max(initial=0) + 1)
        counter_positions = positions[np.cumsum(slots_per_entry)[counts > 1] - 1]

        slots = np.zeros(n_slots, ">u8")
        slots[positions] = np.repeat(fingerprints, slots_per_entry)
        slots[counter_positions] = counts[counts > 1]
        remainders = np.unpackbits(slots.view(np.uint8)).reshape(n_slots, 64)[
            :, quotient_bits:
        ]
        bitmaps = (
            _pack_bitmap(set_bits, n_slots)
            for set_bits in (
                quotients,
                positions[run_offsets(quotients)[1:] - 1],
                counter_positions,
            )
        )
        return cls(quotient_bits, *bitmaps, np.packbits(remainders).tobytes())

    @classmethod
    def merged(cls, filters: Iterable[Self]) -> Self:
        """Merge filters by summing their counts. The filters may differ in size."""
        fingerprints, counts = map(
            np.concatenate, zip(*(cqf.entries() for cqf in filters))
        )
        # Each filter's entries are already sorted, and a stable sort merges sorted runs without re-sorting them.
        order = np.argsort(fingerprints, kind="stable")
        starts = run_offsets(fingerprints[order])[:-1]
        return cls.of(
            fingerprints[order[starts]], np.add.reduceat(counts[order], starts)
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order and their counts."""
        remainder_bits = 64 - self.quotient_bits
        quotients = np.flatnonzero(_unpack_bitmap(self.occupied))
        run_stops = np.flatnonzero(_unpack_bitmap(self.run_ends)) + 1
        run_starts = np.maximum(quotients, np.concatenate([[0], run_stops])[:-1])
        positions = concat_ranges(run_starts, run_stops - run_starts)

        slot_bits = _unpack_bitmap(self.slots)
        slot_bits = slot_bits[
            : len(slot_bits) - len(slot_bits) % remainder_bits
        ].reshape(-1, remainder_bits)
        values = np.packbits(
            np.pad(slot_bits[positions], ((0, 0), (self.quotient_bits, 0)))
        ).view(">u8")
        fingerprints = (
            np.repeat(
                quotients.astype(np.uint64) << remainder_bits, run_stops - run_starts
            )
            | values
        )
        is_counter = _unpack_bitmap(self.counters)[positions].astype(bool)
        counts = np.ones(len(positions), np.int64)
        counts[np.flatnonzero(is_counter) - 1] = values[is_counter]
        return fingerprints[~is_counter], counts[~is_counter]


def _pack_bitmap(positions: np.ndarray, size: int) -> bytes:
    bits = np.zeros(size, bool)
    bits[positions] = True
    return np.packbits(bits).tobytes()


def _unpack_bitmap(bitmap: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bitmap, np.uint8))
