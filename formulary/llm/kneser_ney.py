"""An n-gram language model with interpolated modified Kneser-Ney smoothing, stored as a table.

Estimation follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling" (1998). Weights are stored so that scoring is a simple sum: an n-gram's weight is its
log-probability gain over backing off, plus the log of its own backoff factor as a context. The
log probability of a text is then the sum of the weights of its known n-grams of all orders, plus a
per-word constant, so each shard of the table can compute its partial sum independently.

The table is larger than the training text, so it is estimated in slices (hash ranges of the vocabulary).
A word's probability depends only on n-grams with the same preceding word, the unigram counts and the
discounts. Once the last two are known, each slice can be computed, used and discarded independently.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    least,
    lit,
    octet_length,
    shiftrightunsigned,
    when,
    xxhash64,
)

from formulary.llm import shards
from formulary.llm.arrays import (
    HashSums,
    distinct,
    mix64,
    lengths_to_offsets,
    hash_range_index,
    concat_ranges,
    run_offsets,
)
from formulary.llm.blocks import (
    SHUFFLE_SCALE,
    binary_slices,
    flatten_texts,
    flat_map_blocks,
    hash_words,
)
from formulary.scaling.staging import stage, staged_result

TEXT_BYTES_PER_SLICE = 16 << 20
# Each slice requires a scan of the texts, so cap the slice count and let the slices grow instead.
MAX_SLICES = 6
TRUSTED_BYTES_PER_SHARD = 1 << 20
# Weights are quantized to integer multiples of this many nats, so sums are independent of summation order.
WEIGHT_UNIT = 2.0**-20
EMPTY_KEY = 0
_PACKED_WEIGHTS_SCHEMA = (
    "keys binary, weights binary, n_seen binary, n_ngrams long, all_seen long"
)
_NGRAMS_PER_ROW = 1 << 12
# Hash texts in chunks so that temporary arrays are small enough for the allocator to reuse.
_PIECE_BYTES = 1 << 19
# The counting pass needs only a third of the space that estimation does.
_SLICES_PER_COUNT = 3
_SHARDS_PER_WORD_TASK = 256
_AMOUNTS = ("totals", "freed", "n_seen")
_BEGIN, _END = mix64(np.array([1, 2]))
_ROTATION = 21


@dataclass(frozen=True)
class NgramModel:
    """An n-gram language model of the given order.

    ``weights`` has one row ``(key, weight, n_seen)`` per n-gram, and key 0 holds the per-word
    constant. It is a regular DataFrame, so write it to save the model.

    A model of a large corpus is not materialized. Its ``slices``, which sum by key to ``weights``, are
    recomputed from the training text on every read. To score with such a model repeatedly, write
    ``weights`` and build a model from the saved table.
    """

    order: int
    weights: DataFrame
    slices: Sequence[DataFrame] = ()

    def word_constant(self) -> int:
        """Return the log probability of an unknown word in an unknown context, in units of `WEIGHT_UNIT`."""
        weights = _merge_slice_weights(self.slices[0]) if self.slices else self.weights
        return (
            weights.filter(col("key") == EMPTY_KEY).agg(F.sum("weight")).first()[0] or 0
        )

    def packed_slices(self) -> Sequence[DataFrame]:
        """Return the slices in the format read by `unpack_weights`. A materialized model is a single slice.

        Each row packs ``n_ngrams`` n-grams with a total occurrence count of ``all_seen``.
        """

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                _pack_weights(*(column.to_numpy() for column in batch.columns))
                for batch in batches
            )

        return self.slices or [
            self.weights.select("key", "weight", "n_seen").mapInArrow(
                pack, _PACKED_WEIGHTS_SCHEMA
            )
        ]


def fit_ngram_model(
    trusted: DataFrame, order: int = 3, max_documents: int | None = None
) -> NgramModel:
    """Fit an n-gram model on trusted documents ``(doc_id, text)``.

    Trains on the full text of every document, or of a hash-based sample of ``max_documents`` ids if
    set. Text is split on ASCII whitespace, with A-Z lowercased. Texts without words are ignored,
    duplicate rows are counted each time, and a model trained on no text gives every word probability 1.
    ``trusted`` is scanned multiple times and must return the same rows for as long as the model is used.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    if max_documents is not None:
        id_hash = xxhash64("doc_id")
        sampled_hashes = (
            trusted.select(id_hash.alias("draw")).orderBy("draw").limit(max_documents)
        )
        # Unlike a join on the sampled ids, a threshold filter is pushed down through any upstream joins.
        trusted = trusted.filter(
            id_hash <= lit(sampled_hashes.agg(F.max("draw")).first()[0])
        )
    texts = trusted.select("text")
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_slices = min(math.ceil(n_bytes / TEXT_BYTES_PER_SLICE), MAX_SLICES)
    n_shards = max(
        math.ceil(n_bytes / TRUSTED_BYTES_PER_SHARD),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    counts = _compute_global_counts(
        texts, order, math.ceil(n_slices / _SLICES_PER_COUNT), n_shards
    )
    smoothing = _estimate_smoothing(counts, order)
    vocabulary = counts.filter("n = 1").drop("n")
    slices = []
    for slice_index in range(n_slices):
        words = vocabulary.filter(_hash_range_column("key", n_slices) == slice_index)
        weights = _unigram_weights(
            words.coalesce(math.ceil(n_shards / _SHARDS_PER_WORD_TASK)), smoothing
        )
        if slice_index == 0 and smoothing.total:
            weights = weights.union(
                _unigram_context_weight(texts.sparkSession, smoothing)
            )
        if order > 1:
            ngrams = _shard_ngrams(texts, order, slice_index, n_slices, n_shards)
            weights = weights.union(
                _higher_order_weights(
                    ngrams, vocabulary, smoothing, math.ceil(n_shards / n_slices)
                )
            )
        slices.append(weights)
    if n_slices == 1:
        return NgramModel(order, staged_result(_merge_slice_weights)(*slices))
    return NgramModel(order, _merge_slice_weights(*slices), tuple(slices))


def ngram_keys(
    texts: pa.Array, order: int, slice_index: int, n_slices: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the keys and text indices of the n-grams that may have a weight in the given slice.

    Each text is tokenized as a begin marker, its words and an end marker. Unigram and context weights are
    stored in the slice of their last token, and higher-order gains in the slice of the second-to-last token.
    """
    tokens, offsets = _padded_word_hashes(texts, order)
    text_indices = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    in_slice = hash_range_index(tokens, n_slices) == slice_index
    prev_in_slice = np.roll(in_slice, 1)
    padding = concat_ranges(offsets[:-1], np.full(len(texts), order - 1))
    in_slice[padding] = prev_in_slice[padding] = False
    for n in range(1, order + 1):
        ends = np.flatnonzero(
            in_slice
            if n == 1
            else prev_in_slice if n == order else in_slice | prev_in_slice
        )
        yield _hash_ngrams([tokens[ends - lag] for lag in range(n)]), text_indices[ends]


def unpack_weights(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack keys, weights and ``n_seen`` from a batch of slice rows. Duplicate keys have the same ``n_seen``."""
    keys, weights, n_seen = (
        flatten_texts(rows[name])[0] for name in ("keys", "weights", "n_seen")
    )
    return keys.view(np.int64), weights.view(np.int32), n_seen.view(np.int64)


def _pack_weights(
    keys: np.ndarray, weights: np.ndarray, n_seen: np.ndarray
) -> pa.RecordBatch:
    offsets = np.append(np.arange(0, len(keys), _NGRAMS_PER_ROW), len(keys))
    columns = {
        "keys": keys,
        "weights": weights.astype(np.int32),
        "n_seen": n_seen.astype(np.int64),
    }
    packed = {
        name: binary_slices(column, offsets).cast(pa.binary())
        for name, column in columns.items()
    }
    total_seen = np.add.reduceat(columns["n_seen"], offsets[:-1])
    return pa.record_batch(
        packed | {"n_ngrams": np.diff(offsets), "all_seen": total_seen}
    )


def _hash_ngrams(words: Sequence[np.ndarray]) -> np.ndarray:
    """Combine word hashes, ordered from last word to first, into n-gram keys."""
    return reduce(
        lambda context, word: word ^ (context << _ROTATION | context >> 64 - _ROTATION),
        reversed(words),
    )


def _hash_range_column(key_col: str, n_ranges: int) -> Column:
    """Return the Spark column equivalent of `hash_range_index`."""
    return shiftrightunsigned(shiftrightunsigned(key_col, 32) * n_ranges, 32)


def _padded_word_hashes(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word hashes, padded with ``order`` begin markers and one end marker, and the text offsets."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    chunks, lengths = [], []
    for start, stop in pairwise(run_offsets(byte_offsets // _PIECE_BYTES)):
        words, word_offsets = hash_words(texts[start:stop])
        n_words = np.diff(word_offsets)
        offsets = lengths_to_offsets(n_words + order + 1)
        tokens = np.full(offsets[-1], _BEGIN)
        tokens[concat_ranges(offsets[:-1] + order, n_words)] = words
        tokens[offsets[1:] - 1] = _END
        chunks.append(tokens)
        lengths.append(np.diff(offsets))
    return np.concatenate(chunks), lengths_to_offsets(np.concatenate(lengths))


class _NgramLevel(NamedTuple):
    """A shard's n-grams of one order, sorted by ascending key.

    Below the highest order, ``counts`` holds continuation counts (the number of distinct preceding words),
    and ``suffixes`` maps each n-gram of the next order to the index of its suffix in this level.
    """

    keys: np.ndarray
    words: list[np.ndarray]
    counts: np.ndarray
    n_seen: np.ndarray
    suffixes: np.ndarray


@dataclass(frozen=True)
class _SmoothingParams:
    """Parameters shared by all slices: per-order discounts, the unigram ``total`` and backoff factor (``share``).

    Unigrams back off to ``even``, the uniform probability over the vocabulary plus one unknown word.
    """

    discounts: Sequence[np.ndarray]
    total: int
    share: float
    even: float

    def discount(self, n: int, counts: np.ndarray) -> np.ndarray:
        return self.discounts[n - 1][np.minimum(counts, 3)]

    def usual_back_off(self, n: int) -> np.ndarray:
        """Return the default backoff weight, that of a context whose n-grams all have a count of 1."""
        return _quantize_log_weights(self.discounts[n - 1][1])

    def word_probabilities(self, counts: np.ndarray) -> np.ndarray:
        return (counts - self.discount(1, counts)) / self.total + self.share * self.even


def _shard_ngrams(
    texts: DataFrame, order: int, slice_index: int, n_slices: int, n_shards: int
) -> GroupedData:
    """Count one slice's highest-order n-grams and pack them into the slice's share of ``n_shards``.

    Sharding on the last two words colocates an n-gram with all n-grams ending in it and avoids skew from common words.
    """
    shards_per_slice = math.ceil(n_shards / n_slices)

    def emit_ngram_counts(block: pa.RecordBatch) -> Iterator[list]:
        tokens, offsets = _padded_word_hashes(block["text"], order)
        n_words = np.diff(offsets) - order - 1
        ends = concat_ranges(offsets[:-1] + order, n_words + (n_words > 0))
        ends = ends[hash_range_index(tokens[ends - 1], n_slices) == slice_index]
        words = [tokens[ends - lag] for lag in range(order)]
        _, unique_indices, inverse = distinct(_hash_ngrams(words))
        words = [word[unique_indices] for word in words]
        yield shards.pack_by_shard(
            hash_range_index(_hash_ngrams(words[:2]), shards_per_slice),
            np.bincount(inverse).astype(np.int32),
            *words,
        )

    schema = _packed_schema(
        ["shard"], "n_seen", *(f"word_{lag}" for lag in range(order))
    )
    return flat_map_blocks(
        texts, emit_ngram_counts, schema, scale=SHUFFLE_SCALE
    ).groupBy("shard")


def _packed_schema(long_cols: Sequence[str], *binary_cols: str) -> str:
    return ", ".join(
        [
            *(f"{name} long" for name in long_cols),
            *(f"{name} binary" for name in binary_cols),
        ]
    )


def _count_ngram_levels(shard: pa.Table, order: int) -> list[_NgramLevel]:
    """Count each order in a shard from `_shard_ngrams`, unigrams first. Only unigram counts span multiple shards."""
    words = [shards.unpack(shard[f"word_{lag}"], np.uint64) for lag in range(order)]
    n_seen = shards.unpack(shard["n_seen"], np.int32)
    levels = []
    for n in range(order, 0, -1):
        keys, unique_indices, inverse = distinct(_hash_ngrams(words[:n]))
        words, n_seen = [word[unique_indices] for word in words[:n]], np.bincount(
            inverse, n_seen
        ).astype(np.int64)
        levels.append(
            _NgramLevel(
                keys,
                words,
                n_seen if n == order else np.bincount(inverse),
                n_seen,
                inverse,
            )
        )
    return levels[::-1]


@staged_result
def _compute_global_counts(
    texts: DataFrame, order: int, n_slices: int, n_shards: int
) -> DataFrame:
    """Compute the corpus-wide counts ``(n, key, count, n_seen)`` needed before any slice can be estimated.

    Order ``n`` = 1 has one row per word. Higher orders hold counts of counts: how many n-grams have count ``key`` (1-4).
    """

    def count_shard(shard: pa.Table) -> pa.Table:
        unigrams, *higher_levels = _count_ngram_levels(shard, order)
        rows = [
            (
                np.full(len(unigrams.keys), 1),
                unigrams.keys.view(np.int64),
                unigrams.counts,
                unigrams.n_seen,
            )
        ]
        for n, level in enumerate(higher_levels, 2):
            counts_of_counts = np.bincount(np.minimum(level.counts, 5), minlength=5)[
                1:5
            ]
            rows.append(
                (np.full(4, n), np.arange(1, 5), counts_of_counts, np.full(4, 0))
            )
        return pa.table(
            [np.concatenate(column) for column in zip(*rows)],
            names=["n", "key", "count", "n_seen"],
        )

    def sum_counts(partial_counts: DataFrame) -> DataFrame:
        return partial_counts.groupBy("n", "key").agg(
            F.sum("count").alias("count"), F.sum("n_seen").alias("n_seen")
        )

    counts = []
    for slice_index in range(n_slices):
        ngrams = _shard_ngrams(texts, order, slice_index, n_slices, n_shards)
        counts.append(
            sum_counts(
                ngrams.applyInArrow(
                    count_shard, "n long, key long, count long, n_seen long"
                )
            )
        )
    return (
        counts[0]
        if n_slices == 1
        else sum_counts(reduce(DataFrame.union, map(stage, counts)))
    )


def _estimate_smoothing(counts: DataFrame, order: int) -> _SmoothingParams:
    is_unigram = col("n") == 1
    histogram = counts.groupBy(
        "n", when(is_unigram, least("count", lit(5))).otherwise(col("key"))
    )
    histogram = histogram.agg(
        F.sum(when(is_unigram, 1).otherwise(col("count"))), F.sum("count")
    ).collect()
    counts_of_counts = [[0] * 6 for _ in range(order)]
    for n, count, n_ngrams, _ in histogram:
        counts_of_counts[n - 1][count] = n_ngrams
    discounts = [
        np.array([0, *_estimate_discounts(level_counts[1:5])])
        for level_counts in counts_of_counts
    ]
    total = sum(count_sum for n, *_, count_sum in histogram if n == 1)
    discount_mass = sum(
        n_words * discounts[0][min(count, 3)]
        for count, n_words in enumerate(counts_of_counts[0])
    )
    return _SmoothingParams(
        discounts,
        total,
        discount_mass / total if total else 1.0,
        1 / (sum(counts_of_counts[0]) + 1),
    )


def _estimate_discounts(n: Sequence[int]) -> list[float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1 to 4.

    Falls back to half the count if any input is zero or any estimate is not positive.
    """
    if all(n):
        scale = n[0] / (n[0] + 2 * n[1])
        estimates = [
            count - (count + 1) * scale * n[count] / n[count - 1] for count in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return estimates
    return [0.5, 1.0, 1.5]


def _unigram_weights(vocabulary: DataFrame, smoothing: _SmoothingParams) -> DataFrame:
    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gains = smoothing.word_probabilities(batch["count"].to_numpy()) / (
                smoothing.share * smoothing.even
            )
            yield _pack_weights(
                batch["key"].to_numpy(),
                _quantize_log_weights(gains),
                batch["n_seen"].to_numpy(),
            )

    return vocabulary.mapInArrow(compute_weights, _PACKED_WEIGHTS_SCHEMA)


def _unigram_context_weight(
    spark: SparkSession, smoothing: _SmoothingParams
) -> DataFrame:
    """Return the weight of the empty context, which all unigrams share."""
    weight = _quantize_log_weights(np.array([smoothing.share * smoothing.even]))
    return spark.createDataFrame(
        pa.table(_pack_weights(np.array([EMPTY_KEY]), weight, np.zeros(1)))
    )


def _higher_order_weights(
    ngrams: GroupedData,
    vocabulary: DataFrame,
    smoothing: _SmoothingParams,
    n_ranges: int,
) -> DataFrame:
    """Compute the weights of a slice's n-grams of order 2 and above, and of their contexts.

    A shard lacks the global unigram counts and has only partial sums for each context. It therefore sends its words
    and partial sums as requests partitioned by key range. Each response has the global counts and sums in the same order.

    Most multi-word contexts are never followed by the same word twice, so they share a default backoff weight. That
    default is added to the n-gram with the same words, and a context gets a row only to store its delta from the default.
    """
    order = len(smoothing.discounts)

    def get_distinct_contexts(
        levels: Sequence[_NgramLevel],
    ) -> tuple[np.ndarray, np.ndarray]:
        contexts, _, inverse = distinct(
            np.concatenate([_hash_ngrams(level.words[1:]) for level in levels])
        )
        return contexts, inverse

    def pack_by_range(keys: np.ndarray, *columns: np.ndarray) -> list[pa.Array]:
        offsets = np.searchsorted(
            hash_range_index(keys, n_ranges), np.arange(n_ranges + 1)
        )
        return [
            binary_slices(column, offsets).cast(pa.binary())
            for column in (keys, *columns)
        ]

    def pack_like(keys: pa.ChunkedArray, *columns: np.ndarray) -> list[pa.Array]:
        offsets = lengths_to_offsets(pc.binary_length(keys).to_numpy() // 8)
        return [binary_slices(column, offsets).cast(pa.binary()) for column in columns]

    def build_requests(shard: pa.Table) -> pa.Table:
        unigrams, *higher_levels = _count_ngram_levels(shard, order)
        contexts, inverse = get_distinct_contexts(higher_levels)
        level_stats = [
            (level.counts, smoothing.discount(n, level.counts), level.n_seen)
            for n, level in enumerate(higher_levels, 2)
        ]
        partial_sums = [
            np.bincount(inverse, np.concatenate(stat)) for stat in zip(*level_stats)
        ]
        routing_keys = np.arange(n_ranges), np.full(n_ranges, shard["shard"][0].as_py())
        columns = [
            *routing_keys,
            *pack_by_range(unigrams.keys),
            *pack_by_range(contexts, *partial_sums),
        ]
        return pa.table(
            columns, names=["range", "shard", "words", "contexts", *_AMOUNTS]
        )

    def build_responses(requests: pa.Table, unigram_counts: pa.Table) -> pa.Table:
        # Sort so that a retried task picks the same shards regardless of input row order.
        requests = requests.sort_by("shard")
        counts = HashSums(
            unigram_counts["key"].to_numpy().view(np.uint64),
            unigram_counts["count"].to_numpy(),
        )
        counts = counts[shards.unpack(requests["words"], np.uint64)]
        _, unique_indices, inverse = distinct(
            shards.unpack(requests["contexts"], np.uint64)
        )
        totals, discount_mass, n_seen = (
            np.bincount(inverse, shards.unpack(requests[name], np.float64))
            for name in _AMOUNTS
        )
        # Only one shard receives a context's occurrence count, and that shard emits the context's row.
        owner_n_seen = np.zeros(len(inverse))
        owner_n_seen[unique_indices] = n_seen
        columns = pack_like(requests["words"], counts) + pack_like(
            requests["contexts"], totals[inverse], discount_mass[inverse], owner_n_seen
        )
        return pa.table(
            [requests["range"], requests["shard"], *columns],
            names=["range", "shard", "counts", *_AMOUNTS],
        )

    def compute_weights(shard: pa.Table, responses: pa.Table) -> pa.Table:
        levels, responses = _count_ngram_levels(shard, order), responses.sort_by(
            "range"
        )
        contexts, inverse = get_distinct_contexts(levels[1:])
        totals, discount_mass, n_seen = (
            shards.unpack(responses[name], np.float64) for name in _AMOUNTS
        )
        backoff_factors = discount_mass / totals
        default_weights = np.zeros(len(contexts), np.int32)
        rows = []
        probabilities = smoothing.word_probabilities(
            shards.unpack(responses["counts"], np.int64)
        )
        for n, (lower_level, level) in enumerate(pairwise(levels), 2):
            context_indices, inverse = np.split(inverse, [len(level.keys)])
            backoff_probs = (
                backoff_factors[context_indices] * probabilities[lower_level.suffixes]
            )
            probabilities = (
                level.counts - smoothing.discount(n, level.counts)
            ) / totals[context_indices] + backoff_probs
            weights = _quantize_log_weights(probabilities / backoff_probs)
            if n < order:
                weights += smoothing.usual_back_off(n + 1) * (level.words[0] != _END)
            if n > 2:
                default_weights[context_indices] = smoothing.usual_back_off(n) * (
                    level.words[1] != _BEGIN
                )
            rows.append((level.keys, weights, level.n_seen))
        weights = _quantize_log_weights(backoff_factors) - default_weights
        needs_row = (n_seen > 0) & (weights != 0)
        rows.append((contexts[needs_row], weights[needs_row], n_seen[needs_row]))
        return pa.table(_pack_weights(*map(np.concatenate, zip(*rows))))

    requests = ngrams.applyInArrow(
        build_requests,
        _packed_schema(["range", "shard"], "words", "contexts", *_AMOUNTS),
    )
    unigram_counts = vocabulary.select(
        _hash_range_column("key", n_ranges).alias("range"), "key", "count"
    )
    cogrouped = requests.groupBy("range").cogroup(unigram_counts.groupBy("range"))
    responses = cogrouped.applyInArrow(
        build_responses, _packed_schema(["range", "shard"], "counts", *_AMOUNTS)
    )
    return ngrams.cogroup(responses.groupBy("shard")).applyInArrow(
        compute_weights, _PACKED_WEIGHTS_SCHEMA
    )


def _quantize_log_weights(factors: np.ndarray | float) -> np.ndarray:
    return np.rint(np.log(factors) / WEIGHT_UNIT).astype(np.int32)


def _merge_slice_weights(*slices: DataFrame) -> DataFrame:
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch([*unpack_weights(batch)], names=["key", "weight", "n_seen"])
            for batch in batches
        )

    weights = reduce(DataFrame.union, slices).mapInArrow(
        unpack, "key long, weight int, n_seen long"
    )
    return weights.groupBy("key").agg(
        F.sum("weight").cast("int").alias("weight"), F.max("n_seen").alias("n_seen")
    )
