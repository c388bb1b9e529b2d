"""Front coding and LCP-aware loser tree merging for sorted runs of suffixes.

Follows Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (IPDPS 2020).
For each string, a run stores only the length of its longest common prefix (LCP) with the previous
string, and the remaining bytes.
"""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np

# A string's offset-value code relative to a smaller string is ``lcp * _BASE + rank of its next byte``, where
# lower bytes rank higher and end-of-string ranks highest. Given two codes relative to the same string, the
# larger code belongs to the smaller string, so most comparisons do not need to read any bytes.
_BASE = 257
_AT_END = 256
_EXHAUSTED = _AT_END - _BASE
_VACANT = _AT_END + (_BASE << 32)


def common_prefix_lengths(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each string's LCP length with the previous string, given one string per row of a byte matrix."""
    is_mismatch = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=is_mismatch[1:, :-1])
    return np.minimum(
        is_mismatch.argmax(axis=1), np.minimum(lengths, np.roll(lengths, 1))
    )


def front_encode(rows: np.ndarray, lengths: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Strip each string's common prefix with the previous string and concatenate the remaining bytes."""
    columns = np.arange(rows.shape[1], dtype=np.uint16)
    return rows[
        (columns >= lcp.astype(np.uint16)[:, None])
        & (columns < lengths.astype(np.uint16)[:, None])
    ]


def front_decode(
    tails: bytes, lengths: Sequence[int], lcp: Sequence[int]
) -> list[bytes]:
    """Reconstruct the strings encoded by `front_encode`."""
    strings, string, start = [], b"", 0
    for length, prefix_length in zip(lengths, lcp):
        end = start + length - prefix_length
        string = string[:prefix_length] + tails[start:end]
        start = end
        strings.append(string)
    return strings


def merge_runs(
    strings: Sequence[bytes], lcp: Sequence[int], run_sizes: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the non-empty sorted runs concatenated in ``strings``.

    ``lcp`` holds each string's LCP length with the previous string in its run, or 0 at the start of a run.
    Returns the string indices in sorted order and the corresponding LCP array. Bytes in a known common
    prefix are never compared again.
    """
    n_runs = len(run_sizes)
    *heads, _ = bounds = [0, *accumulate(run_sizes)]
    losers = [0] * n_runs
    loser_codes = [_VACANT] * n_runs

    def replay_to_root(run: int) -> tuple[int, int]:
        """Replay the tournament from a run's head to the root, and return the winning run and its offset-value code."""
        head = heads[run]
        code = (
            _offset_value_code(strings[head], lcp[head])
            if head < bounds[run + 1]
            else _EXHAUSTED
        )
        node = run + n_runs
        while node := node >> 1:
            stored_code = loser_codes[node]
            if stored_code > code:
                run, losers[node], code, loser_codes[node] = (
                    losers[node],
                    run,
                    stored_code,
                    code,
                )
            elif stored_code == code and code % _BASE != _AT_END:
                candidate = strings[heads[run]]
                stored = strings[heads[losers[node]]]
                prefix_length = _common_prefix(candidate, stored, code // _BASE + 1)
                candidate_code, loser_codes[node] = _offset_value_code(
                    candidate, prefix_length
                ), _offset_value_code(stored, prefix_length)
                if candidate_code < loser_codes[node]:
                    run, losers[node], loser_codes[node] = (
                        losers[node],
                        run,
                        candidate_code,
                    )
        return run, code

    winner, winner_code = 0, _EXHAUSTED
    for run_index in range(n_runs):
        winner, winner_code = replay_to_root(run_index)
    order, merged_codes = [], []
    while winner_code != _EXHAUSTED:
        order.append(heads[winner])
        merged_codes.append(winner_code)
        heads[winner] += 1
        winner, winner_code = replay_to_root(winner)
    return np.array(order, np.int64), np.array(merged_codes, np.int64) // _BASE


def _offset_value_code(string: bytes, lcp: int) -> int:
    return lcp * _BASE + (255 - string[lcp] if lcp < len(string) else _AT_END)


def _common_prefix(first: bytes, second: bytes, known: int) -> int:
    end = min(len(first), len(second))
    if known == end or first[known] != second[known]:
        return known
    difference = int.from_bytes(first[known:end]) ^ int.from_bytes(second[known:end])
    return end - (difference.bit_length() + 7) // 8
