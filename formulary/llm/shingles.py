"""Word shingling, with pruning of documents that have too many unique shingles to be near duplicates."""

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from formulary.llm import shards
from formulary.llm.arrays import (
    ODD_MULTIPLIER,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from formulary.llm.blocks import (
    SHUFFLE_SCALE,
    flat_map_blocks,
    hash_words,
    release_memory,
)
from formulary.llm.rows import select_keyed_texts
from formulary.scaling.staging import stage_lookup, staged_result

_MULTIPLE_OWNERS = 0
_SETS_SCHEMA = "doc_id long, row_key struct<high: long, low: int>, size long, digest binary, shingles array<long>"


@staged_result
def shingle_sets(
    documents: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``row_key``, a unique ``serial`` and its shingle set ``size``.

    A set can only reach the similarity threshold if at least ``min_percent`` of its shingles also occur
    in other documents. Only these candidate sets include ``shingles`` (64-bit hashes) and a ``digest``
    that is equal for equal sets; both columns are null otherwise.
    """

    def build_sets(block: pa.RecordBatch) -> Iterator[list]:
        shingles, counts = _hash_shingles(block["text"], shingle_words)
        sizes, digests, candidate_sets = [], [], []
        for (start, end), n_unique in zip(
            pairwise(lengths_to_offsets(counts).tolist()), block["n_unique"].to_pylist()
        ):
            doc_shingles = np.sort(shingles[start:end])
            doc_shingles = doc_shingles[run_offsets(doc_shingles)[:-1]]
            is_candidate = (
                100 * (len(doc_shingles) - n_unique)
                >= min_percent * len(doc_shingles)
                > 0
            )
            sizes.append(len(doc_shingles))
            digests.append(
                hashlib.blake2b(doc_shingles, digest_size=16).digest()
                if is_candidate
                else None
            )
            candidate_sets.append(doc_shingles if is_candidate else None)
        yield [block["doc_id"], block["row_key"], sizes, digests, candidate_sets]

    texts = select_keyed_texts(documents).withColumn("owner", col("row_key.high"))
    unique_counts = stage_lookup(
        _count_unique_shingles(texts.select("owner", "text"), shingle_words)
    )
    with_counts = texts.join(unique_counts, "owner", "left").fillna(0, ["n_unique"])
    return flat_map_blocks(with_counts, build_sets, _SETS_SCHEMA).withColumn(
        "serial", monotonically_increasing_id()
    )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes, including duplicates, and the shingle count for each text.

    A text with at least one word but fewer than ``shingle_words`` produces a single shingle.
    """
    word_hashes, word_offsets = hash_words(texts)
    n_words = np.diff(word_offsets)
    offsets = lengths_to_offsets(np.maximum(n_words, shingle_words))
    padded = np.zeros(offsets[-1] + shingle_words, np.uint64)
    padded[concat_ranges(offsets[:-1], n_words)] = word_hashes
    hashes = np.zeros(offsets[-1], np.uint64)
    for shift in range(shingle_words):
        hashes *= ODD_MULTIPLIER
        hashes += padded[shift : shift + offsets[-1]]
    counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
    return mix64(hashes[concat_ranges(offsets[:-1], counts)]).view(np.int64), counts


@staged_result
def _count_unique_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """For each ``owner``, count the shingles that occur in no other row.

    Shingles are deduplicated per block before the shuffle, so very common shingles do not become hot keys.
    """
    n_shards = shards.estimate_shard_count(texts)

    def emit_postings(block: pa.RecordBatch) -> Iterator[list]:
        shingles, counts = _hash_shingles(block["text"], shingle_words)
        text_indices = np.repeat(np.arange(len(block)), counts)
        order = np.argsort(shingles)
        run_bounds = run_offsets(shingles[order])
        run_heads = order[run_bounds[:-1]]
        head_per_shingle = np.repeat(run_heads, np.diff(run_bounds))
        owners = block["owner"].to_numpy()[text_indices]
        owners[
            head_per_shingle[text_indices[head_per_shingle] != text_indices[order]]
        ] = _MULTIPLE_OWNERS
        # Restore text order so that equal owners are adjacent and compress well in the shuffle.
        run_heads.sort()
        yield shards.pack_by_shard(
            shingles[run_heads] % n_shards, shingles[run_heads], owners[run_heads]
        )

    def count_unique(postings: pa.Table) -> pa.Table:
        release_memory()
        is_unique = _occurs_once(shards.unpack_chunks(postings["keys"], np.int64))
        owners = shards.unpack(postings["owners"], np.int64)
        starts = run_offsets(owners)[:-1]
        return shards.partial_sums(
            owners[starts], np.add.reduceat(is_unique, starts, dtype=np.int32), n_shards
        )

    postings = flat_map_blocks(
        texts, emit_postings, shards.POSTINGS_SCHEMA, scale=SHUFFLE_SCALE
    )
    totals = shards.total_by_owner(
        postings.groupBy("shard").applyInArrow(count_unique, shards.PARTIAL_SUMS_SCHEMA)
    )
    return totals.filter(col("owner") != _MULTIPLE_OWNERS).withColumnRenamed(
        "total", "n_unique"
    )


def _occurs_once(chunks: list[np.ndarray]) -> np.ndarray:
    sorted_values = np.concatenate(chunks)
    sorted_values.sort()
    duplicates = pa.array(sorted_values[1:][sorted_values[1:] == sorted_values[:-1]])
    return ~pc.is_in(pa.chunked_array(chunks), duplicates).to_numpy()
