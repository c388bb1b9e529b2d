"""NumPy utilities for ragged arrays, stored as flat values plus offsets."""

import numpy as np

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the total length."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of the integer values for each key."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = run_offsets(keys)[:-1]
    return keys[starts], np.add.reduceat(values[order], starts, dtype=np.int64)


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unsigned 64-bit hashes in ascending order, along with their original indices."""
    # Sorting with the indices packed into the low bits is twice as fast as argsort and almost always matches it.
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    hashes = hashes[order]
    if (hashes[1:] < hashes[:-1]).any():
        exact_order = np.argsort(hashes, kind="stable")
        return hashes[exact_order], order[exact_order]
    return hashes, order


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes, the index of one occurrence of each, and the inverse indices."""
    hashes, order = sort_hashes(hashes)
    offsets = run_offsets(hashes)
    inverse = np.empty_like(order)
    inverse[order] = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return hashes[offsets[:-1]], order[offsets[:-1]], inverse


def hash_range_index(hashes: np.ndarray, n_ranges: int) -> np.ndarray:
    """Map each unsigned 64-bit hash to one of ``n_ranges`` equal-width buckets."""
    return ((hashes >> 32) * n_ranges >> 32).view(np.int64)


class HashSums:
    """Lookup table of integer sums keyed by unsigned 64-bit hash. Missing hashes return 0."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray):
        hashes, order = sort_hashes(hashes)
        run_starts = run_offsets(hashes)[:-1]
        hashes = hashes[run_starts]
        sums = np.add.reduceat(values[order], run_starts, dtype=np.int64)
        n_ranges = 2 * len(hashes) + 1
        self._starts = lengths_to_offsets(
            np.bincount(hash_range_index(hashes, n_ranges), minlength=n_ranges)
        )[:-1].astype(np.int32)
        # Append the maximum uint64 as a sentinel so that linear probing always terminates.
        self._hashes = np.append(hashes, ~np.uint64(0))
        self._sums = np.append(sums, 0)

    def __getitem__(self, hashes: np.ndarray) -> np.ndarray:
        slots = self._starts.take(hash_range_index(hashes, len(self._starts))).astype(
            np.int64
        )
        slot_hashes = self._hashes.take(slots)
        pending = np.flatnonzero(slot_hashes < hashes)
        while len(pending):
            slots[pending] = next_slots = slots.take(pending) + 1
            slot_hashes[pending] = next_hashes = self._hashes.take(next_slots)
            pending = pending.compress(next_hashes < hashes.take(pending))
        return self._sums.take(slots) * (slot_hashes == hashes)
