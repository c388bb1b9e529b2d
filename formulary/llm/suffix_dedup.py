"""Exact substring deduplication using a distributed merge sort of suffixes.

Each task sorts the suffixes of a block of text, range-partitions them by sampled splitters, and
shuffles them as front-coded runs. Each partition's runs are merged with a loser tree, producing
that partition's slice of the suffix array and longest common prefix (LCP) array, which are used to
find duplicates. Only the suffixes sampled by `formulary.llm.suffix_sample` are sorted (about one in
64 for 200-byte windows), and the result is the same as sorting all of them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, desc, struct

from formulary.llm.arrays import mix64, lengths_to_offsets, run_offsets
from formulary.llm.blocks import (
    SHUFFLE_SCALE,
    binary_slices,
    flatten_texts,
    flat_map_blocks,
)
from formulary.llm.rows import select_keyed_texts
from formulary.llm.shards import unpack
from formulary.llm.suffix_runs import (
    front_encode,
    front_decode,
    merge_runs,
    common_prefix_lengths,
)
from formulary.llm.suffix_sample import ByteRowSlicer, SuffixSampler, as_strings
from formulary.scaling.staging import stage_with_count, staged_result

SUFFIXES_PER_PART = 100_000
SAMPLE_ONE_IN = 256
SAMPLES_PER_RANGE = 64
MAX_RANGES = 1024
MAX_HOT_STEMS = 100_000

_RUNS_SCHEMA = "part long, entries binary, coded binary, n_coded long, repeats binary"
_ROW_KEY_FIELDS = [("high", "i8"), ("low", "i4")]
_ENTRY_DTYPE = np.dtype(
    [
        *_ROW_KEY_FIELDS,
        ("anchor", "u4"),
        ("length", "u2"),
        ("shared", "u2"),
        ("n_before", "u2"),
    ]
)
# A text span is packed as ``start << 32 | end``.
_REPEAT_DTYPE = np.dtype([*_ROW_KEY_FIELDS, ("span", "i8")])


def remove_duplicate_substrings(
    documents: DataFrame, min_bytes: int = 200
) -> DataFrame:
    """Remove every duplicated substring of ``min_bytes`` UTF-8 bytes from the documents ``(doc_id, text)``.

    All occurrences are removed, within and across documents, including overlapping ones. A substring
    never spans two documents. Returns one row per input row: ``doc_id``, ``n_bytes``, ``spans`` (the
    maximal removed ranges, as ``start`` and ``end`` byte offsets) and ``kept`` (the remaining bytes).
    ``kept`` is binary because a span boundary can fall inside a multi-byte character.

    Null text is treated as empty. IDs are only passed through, so they may be null or duplicated; a
    duplicate row counts as another occurrence of its text. Empty input produces empty output.
    """
    texts = select_keyed_texts(documents)
    # The spans grow with the corpus, so use a sort-merge join rather than a broadcast.
    spans = _find_duplicate_spans(texts.drop("doc_id"), SuffixSampler(min_bytes)).hint(
        "merge"
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return flat_map_blocks(
        texts.join(spans, "row_key", "left").drop("row_key"), _remove_spans, schema
    )


@dataclass(frozen=True)
class _SuffixPartitioner:
    """Assigns each suffix to a merge partition.

    Suffixes with the same stem (fixed-length prefix) must be colocated, so they are range-partitioned by
    stem, then hashed into buckets (lanes) if the ranges are too large for one task. A stem that is too
    frequent for one task is a hot key. To avoid skew, each of its windows is sorted as a separate suffix,
    and these can be distributed across all partitions.
    """

    splitters: np.ndarray
    n_lanes: int
    hot_stems: np.ndarray

    @property
    def n_parts(self) -> int:
        return (len(self.splitters) + 1) * self.n_lanes

    def is_hot(self, stems: np.ndarray) -> np.ndarray:
        stems = as_strings(stems)
        return np.searchsorted(self.hot_stems, stems, side="right") > np.searchsorted(
            self.hot_stems, stems
        )

    def by_stem(self, stems: np.ndarray) -> np.ndarray:
        return np.searchsorted(
            self.splitters, as_strings(stems)
        ) * self.n_lanes + _hash_to_buckets(stems, self.n_lanes)


def _hash_to_buckets(rows: np.ndarray, n: int) -> np.ndarray:
    """Hash each row of a byte matrix to a bucket in ``[0, n)``. Equal rows get the same bucket."""
    words = np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8))).view(np.uint64)
    return (mix64(words @ (mix64(np.arange(words.shape[1])) | 1)) % n).astype(np.int64)


@staged_result
def _find_duplicate_spans(texts: DataFrame, sampler: SuffixSampler) -> DataFrame:
    """Return the ``spans`` to remove for each ``row_key`` with duplicate substrings. Spans may overlap."""
    partitioner_broadcast = texts.sparkSession.sparkContext.broadcast(
        vars(_partitioning(texts, sampler))
    )

    def sort_block(block: pa.RecordBatch) -> Iterator[list]:
        return _BlockSorter(
            block, sampler, _SuffixPartitioner(**partitioner_broadcast.value)
        ).runs()

    def merge_partition(runs: pa.Table) -> pa.Table:
        duplicates = np.concatenate(
            [
                unpack(runs["repeats"], _REPEAT_DTYPE),
                _find_duplicates_in_runs(runs, sampler),
            ]
        )
        return pa.table(
            {
                name: np.ascontiguousarray(duplicates[name])
                for name in _REPEAT_DTYPE.names
            }
        )

    # Sort so that a retried task forms the same blocks regardless of input row order.
    runs = flat_map_blocks(
        texts.sortWithinPartitions("row_key.high"),
        sort_block,
        _RUNS_SCHEMA,
        scale=SHUFFLE_SCALE,
    )
    duplicates = runs.groupBy("part").applyInArrow(
        merge_partition, "high long, low int, span long"
    )
    return duplicates.groupBy(struct("high", "low").alias("row_key")).agg(
        collect_set("span").alias("spans")
    )


def _partitioning(texts: DataFrame, sampler: SuffixSampler) -> _SuffixPartitioner:
    """Size the partitions and detect hot stems from a sample. This affects load balancing, not the result."""

    def sample_stems(block: pa.RecordBatch) -> Iterator[list]:
        data, offsets = flatten_texts(block["text"])
        slicer = ByteRowSlicer(data, sampler.stem)
        rng = np.random.default_rng(len(data))
        for suffixes in sampler.batches(data, offsets):
            anchors = suffixes[rng.integers(SAMPLE_ONE_IN, size=len(suffixes)) == 0, 1]
            yield [
                binary_slices(
                    slicer.cut(anchors, sampler.stem).ravel(),
                    np.arange(len(anchors) + 1) * sampler.stem,
                )
            ]

    def collect_sorted(stems: DataFrame) -> np.ndarray:
        return np.sort(
            np.array([bytes(row.stem) for row in stems.collect()], f"S{sampler.stem}")
        )

    sampled, n_sampled = stage_with_count(
        flat_map_blocks(texts.select("text"), sample_stems, "stem binary")
    )
    samples_per_partition = SUFFIXES_PER_PART / SAMPLE_ONE_IN
    n_partitions = max(
        math.ceil(n_sampled / samples_per_partition),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    n_ranges = min(n_partitions, MAX_RANGES)
    subsample_size = n_ranges * SAMPLES_PER_RANGE
    subsample = collect_sorted(
        sampled.sample(subsample_size / max(n_sampled, subsample_size), seed=0).limit(
            2 * subsample_size
        )
    )
    splitters = (
        np.unique(subsample[np.arange(1, n_ranges) * len(subsample) // n_ranges])
        if len(subsample)
        else subsample
    )
    hot_stems = (
        sampled.groupBy("stem")
        .count()
        .filter(col("count") > samples_per_partition / 2)
        .orderBy(desc("count"), "stem")
    )
    return _SuffixPartitioner(
        splitters,
        math.ceil(n_partitions / n_ranges),
        collect_sorted(hot_stems.limit(MAX_HOT_STEMS)),
    )


class _BlockSorter:
    """Converts a block of texts into sorted suffix runs, as `_RUNS_SCHEMA` rows."""

    def __init__(
        self,
        block: pa.RecordBatch,
        sampler: SuffixSampler,
        partitioner: _SuffixPartitioner,
    ) -> None:
        self._sampler = sampler
        self._partitioning = partitioner
        self._data, self._offsets = flatten_texts(block["text"])
        self._row_keys = [field.to_numpy() for field in block["row_key"].flatten()]
        self._after, self._before = ByteRowSlicer(
            self._data, sampler.window
        ), ByteRowSlicer(self._data, sampler.reach)

    def runs(self) -> Iterator[list]:
        for batch in self._sampler.batches(self._data, self._offsets):
            suffixes, rows, duplicates = self._sorted(batch)
            stems = rows[:, : self._sampler.stem]
            is_hot = self._partitioning.is_hot(stems)
            yield from self._known_repeats(duplicates)
            yield from self._coded(
                suffixes, rows, np.where(is_hot, -1, self._partitioning.by_stem(stems))
            )
            for hot_batch in self._sampler.every_window(suffixes[is_hot]):
                windows, rows, duplicates = self._sorted(hot_batch)
                yield from self._known_repeats(duplicates)
                yield from self._coded(
                    windows, rows, _hash_to_buckets(rows, self._partitioning.n_parts)
                )

    def _sorted(
        self, suffixes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted distinct suffixes, their bytes, and all duplicates (equal on both sides of the anchor)."""
        starts, anchors, ends = suffixes.T
        key_columns = []
        for slicer, positions, lengths in (self._after, anchors, ends - anchors), (
            self._before,
            starts,
            anchors - starts,
        ):
            key_columns += [
                slicer.cut(positions, lengths),
                lengths.astype(">u2")[:, None].view(np.uint8),
            ]
        sort_keys = as_strings(np.hstack(key_columns))
        order = np.argsort(sort_keys, kind="stable")
        group_bounds = run_offsets(sort_keys[order])
        first_indices = order[group_bounds[:-1]]
        counts = np.diff(group_bounds)
        return (
            suffixes[first_indices],
            key_columns[0][first_indices],
            suffixes[order[np.repeat(counts > 1, counts)]],
        )

    def _placed(
        self, anchors: np.ndarray, dtype: np.dtype
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return records initialized with the row key of each anchor's text, and the start offsets of those texts."""
        text_indices = np.searchsorted(self._offsets, anchors, side="right") - 1
        records = np.zeros(len(anchors), dtype)
        records["high"], records["low"] = (
            field[text_indices] for field in self._row_keys
        )
        return records, self._offsets[text_indices]

    def _known_repeats(self, duplicates: np.ndarray) -> Iterator[list]:
        """Emit the spans of duplicates found within the block.

        These need no merge, so a heavily duplicated text is shuffled only once per block.
        """
        if len(duplicates):
            starts, anchors, ends = duplicates.T
            records, text_offsets = self._placed(anchors, _REPEAT_DTYPE)
            records["span"] = (starts - text_offsets) << 32 | (ends - text_offsets)
            yield [
                [records["high"][0] % self._partitioning.n_parts],
                [b""],
                [b""],
                [0],
                [records.tobytes()],
            ]

    def _coded(
        self, suffixes: np.ndarray, rows: np.ndarray, partition_ids: np.ndarray
    ) -> Iterator[list]:
        """Emit one front-coded run per partition, skipping suffixes with a negative partition ID."""
        order = np.argsort(partition_ids, kind="stable")[
            np.count_nonzero(partition_ids < 0) :
        ]
        (starts, anchors, ends), rows, partition_ids = (
            suffixes[order].T,
            rows[order],
            partition_ids[order],
        )
        run_bounds = run_offsets(partition_ids)
        lengths = ends - anchors
        n_before = anchors - starts
        lcp = common_prefix_lengths(rows, lengths)
        lcp[run_bounds[:-1]] = 0
        entries, text_offsets = self._placed(anchors, _ENTRY_DTYPE)
        entries["anchor"], entries["length"] = anchors - text_offsets, lengths
        entries["shared"], entries["n_before"] = lcp, n_before

        tails = front_encode(rows, lengths, lcp)
        left_context = front_encode(
            self._before.cut(starts, n_before), n_before, np.zeros_like(lcp)
        )
        byte_ranges = zip(
            pairwise(lengths_to_offsets(lengths - lcp)[run_bounds]),
            pairwise(lengths_to_offsets(n_before)[run_bounds]),
        )
        encoded = [
            np.concatenate(
                [tails[slice(*tail_range)], left_context[slice(*context_range)]]
            )
            for tail_range, context_range in byte_ranges
        ]
        compressed = [pa.compress(run, "zstd", asbytes=True) for run in encoded]
        yield [
            partition_ids[run_bounds[:-1]],
            binary_slices(entries, run_bounds),
            compressed,
            list(map(len, encoded)),
            [b""] * len(encoded),
        ]


def _find_duplicates_in_runs(runs: pa.Table, sampler: SuffixSampler) -> np.ndarray:
    """Merge one partition's runs and return the spans covered by duplicate windows."""
    runs = runs.filter(pc.field("n_coded") > 0)
    entries = unpack(runs["entries"], _ENTRY_DTYPE)
    lengths, lcp, n_before = (
        entries[name].astype(np.int64) for name in ("length", "shared", "n_before")
    )
    run_sizes = pc.binary_length(runs["entries"]).to_numpy() // _ENTRY_DTYPE.itemsize
    tail_sizes = np.diff(
        lengths_to_offsets(lengths - lcp)[lengths_to_offsets(run_sizes)]
    )
    tails, left_context = bytearray(), bytearray()
    for compressed, size, tail_size in zip(
        runs["coded"], runs["n_coded"].to_pylist(), tail_sizes
    ):
        run = pa.decompress(compressed.as_buffer(), size, "zstd", asbytes=True)
        tails += run[:tail_size]
        left_context += run[tail_size:]

    suffixes = front_decode(tails, lengths.tolist(), lcp.tolist())
    order, lcp = merge_runs(suffixes, lcp.tolist(), run_sizes.tolist())
    is_candidate = np.maximum(lcp, np.roll(lcp, -1)) >= sampler.stem
    order = order[is_candidate]
    lcp = lcp[is_candidate]

    reverse_slicer = ByteRowSlicer(
        np.frombuffer(left_context, np.uint8)[::-1], sampler.reach
    )
    reversed_context = reverse_slicer.cut(
        len(left_context) - np.cumsum(n_before)[order], n_before[order]
    )
    duplicate_indices, starts, ends = sampler.repeated(
        lcp, lengths[order], reversed_context, n_before[order]
    )
    entries = entries[order[duplicate_indices]]
    spans = (entries["anchor"] + starts) << 32 | (entries["anchor"] + ends)
    return np.rec.fromarrays(
        [entries["high"], entries["low"], spans], dtype=_REPEAT_DTYPE
    )


def _remove_spans(block: pa.RecordBatch) -> Iterator[list]:
    data, offsets = flatten_texts(block["text"])
    removed_spans, deduped_texts = [], []
    for (text_start, text_end), spans in zip(
        pairwise(offsets.tolist()), block["spans"].to_numpy(zero_copy_only=False)
    ):
        removed_spans.append([] if spans is None else _merge_spans(spans))
        text, bounds = data[text_start:text_end], [
            0,
            *(bound for span in removed_spans[-1] for bound in span),
            text_end - text_start,
        ]
        deduped_texts.append(
            b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        )
    yield [block["doc_id"], np.diff(offsets), removed_spans, deduped_texts]


def _merge_spans(spans: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans."""
    starts, ends = np.divmod(np.sort(spans), 1 << 32)
    ends = np.maximum.accumulate(ends)
    is_new_span = np.concatenate([[True], starts[1:] > ends[:-1]])
    return list(
        zip(starts[is_new_span].tolist(), ends[np.roll(is_new_span, -1)].tolist())
    )
