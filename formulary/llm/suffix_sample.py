"""Minimizer-based suffix sampling, sufficient to find every duplicate window of a given length.

A window's anchor is its minimizer: the position among its leading positions whose 8-byte gram has the
smallest hash. This depends only on the window's content, so equal windows have the same relative anchor,
and adjacent windows usually share an anchor. A sampled suffix starts at an anchor and includes the
bytes on both sides that its windows cover. Two windows are then equal if and only if their suffixes
match for enough bytes forwards and backwards.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from formulary.llm.arrays import ODD_MULTIPLIER, concat_ranges, run_offsets
from formulary.llm.blocks import eight_grams
from formulary.llm.suffix_runs import common_prefix_lengths

SUFFIXES_PER_BATCH = 1 << 16
_POSITION_BITS = 24


@dataclass(frozen=True)
class SuffixSampler:
    """Samples suffixes for sliding windows of ``window`` bytes.

    A batch is an array with one ``(start, anchor, end)`` row per suffix. The suffix extends from
    ``anchor`` to ``end``, and its windows together cover ``start`` to ``end``.
    """

    window: int

    def __post_init__(self) -> None:
        if not 16 <= self.window <= 4096:
            raise ValueError("the window must hold 16 to 4096 bytes")

    @property
    def reach(self) -> int:
        """The number of candidate anchor positions at the start of a window. Always a power of two."""
        return 1 << (2 * self.window // 3).bit_length() - 1

    @property
    def stem(self) -> int:
        """The minimum common prefix length, in bytes, of two suffixes that have an equal window."""
        return self.window - self.reach + 1

    def batches(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the sampled suffixes in batches of bounded size. Windows never cross text boundaries."""
        grams = eight_grams(data)
        n_windows = len(data) - self.window + 1
        buffer, n_buffered = [], 0
        for batch_start in range(0, n_windows, SUFFIXES_PER_BATCH):
            batch_end = min(batch_start + SUFFIXES_PER_BATCH, n_windows)
            starts, anchors, ends = (
                self._anchored(grams[batch_start : batch_end + self.reach - 1])
                + batch_start
            )
            text_indices = np.searchsorted(offsets, anchors, side="right") - 1
            starts = np.maximum(starts, offsets[text_indices])
            ends = np.minimum(ends, offsets[text_indices + 1])
            buffer.append(
                np.column_stack([starts, anchors, ends])[ends - starts >= self.window]
            )
            n_buffered += len(buffer[-1])
            if n_buffered and (
                n_buffered >= SUFFIXES_PER_BATCH or batch_end == n_windows
            ):
                yield np.concatenate(buffer)
                buffer, n_buffered = [], 0

    def _anchored(self, grams: np.ndarray) -> np.ndarray:
        # Store the position in the low bits so that hash ties resolve to the leftmost position.
        keys = (grams * ODD_MULTIPLIER >> _POSITION_BITS << _POSITION_BITS) | np.arange(
            len(grams), dtype=np.uint64
        )
        for level in range(self.reach.bit_length() - 1):
            keys = np.minimum(keys[: -(1 << level)], keys[1 << level :])
        run_bounds = run_offsets(keys)
        anchors = (keys[run_bounds[:-1]] % (1 << _POSITION_BITS)).astype(np.int64)
        return np.stack([run_bounds[:-1], anchors, run_bounds[1:] - 1 + self.window])

    def every_window(self, suffixes: np.ndarray) -> Iterator[np.ndarray]:
        """Expand the given suffixes into one suffix per window and yield them in batches."""
        batch_size = max(SUFFIXES_PER_BATCH // self.reach, 1)
        for batch_start in range(0, len(suffixes), batch_size):
            starts, _, ends = suffixes[batch_start : batch_start + batch_size].T
            window_starts = concat_ranges(starts, ends - starts - self.window + 1)
            yield np.column_stack(
                [window_starts, window_starts, window_starts + self.window]
            )

    def repeated(
        self,
        lcp: np.ndarray,
        lengths: np.ndarray,
        before: np.ndarray,
        n_before: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find duplicate windows among sorted suffixes.

        ``lcp`` and ``lengths`` hold the suffixes' longest common prefix lengths and total lengths. Each row of
        ``before`` holds the ``n_before`` bytes preceding a suffix, reversed and zero-padded. Returns the
        indices of suffixes with a duplicate window, and the start and end offsets of the bytes those windows
        cover, relative to the anchor.
        """
        backward_order = np.lexsort([n_before, as_strings(before)])
        backward_lcp = common_prefix_lengths(
            before[backward_order], n_before[backward_order]
        )
        backward_rank = np.argsort(backward_order)
        starts = np.zeros(len(lcp), np.int64)
        ends = np.zeros(len(lcp), np.int64)
        for offset in range(self.reach):
            # Windows starting ``offset`` bytes before their anchors are equal if they match on both sides of the anchor.
            candidates = np.flatnonzero(
                (n_before >= offset) & (lengths >= self.window - offset)
            )
            forward_group_ids = np.cumsum(lcp < self.window - offset)[candidates]
            group_ids = (
                forward_group_ids << 32
                | np.cumsum(backward_lcp < offset)[backward_rank[candidates]]
            )
            order = np.argsort(group_ids)
            adjacent_matches = np.flatnonzero(np.diff(group_ids[order]) == 0)
            duplicates = candidates[
                order[np.concatenate([adjacent_matches, adjacent_matches + 1])]
            ]
            starts[duplicates], ends[duplicates] = -offset, np.maximum(
                ends[duplicates], self.window - offset
            )
        duplicates = np.flatnonzero(ends)
        return duplicates, starts[duplicates], ends[duplicates]


class ByteRowSlicer:
    """Slices strings of up to ``width`` bytes from a buffer into the rows of a zero-padded matrix."""

    def __init__(self, data: np.ndarray, width: int) -> None:
        self._windows = sliding_window_view(
            np.concatenate([data, np.zeros(width, np.uint8)]), width
        )
        self._masks = np.tri(width + 1, width, -1, np.uint8) * np.uint8(0xFF)

    def cut(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return one zero-padded row for each start offset and length."""
        rows = self._windows[starts]
        rows &= self._masks[lengths]
        return rows


def as_strings(rows: np.ndarray) -> np.ndarray:
    """View the rows of a byte matrix as fixed-width strings, which NumPy sorts and searches bytewise."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()
