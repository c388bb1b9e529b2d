"""Exact deduplication that compares full texts only for candidate duplicates.

Each partition counts its text fingerprints in quotient filters, one per fingerprint shard.
The filters are merged by shard, and texts whose fingerprint occurs more than once are grouped
by their bytes. Even a text with millions of duplicates takes only two slots in a partition's filter.
"""

import hashlib
import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    lit,
    sha2,
    shiftleft,
    struct,
    xxhash64,
)

from formulary.llm.arrays import mix64, run_offsets
from formulary.llm.blocks import flatten_texts, map_texts
from formulary.llm.columns import ascii_lower
from formulary.llm.quotient_filter import CountingQuotientFilter
from formulary.llm.rows import select_keyed_texts, replicate_rows
from formulary.scaling.skew import lookup_join
from formulary.scaling.staging import stage_with_count, stage_lookup, staged_result

FINGERPRINTS_PER_FILTER = 500_000
_FILTERS_SCHEMA = "shard long, quotient_bits long, occupied binary, run_ends binary, counters binary, slots binary"


@staged_result
def exact_copies(documents: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Group ``(doc_id, text)`` documents whose texts are identical after ASCII lowercasing.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's largest id), ``group_size``,
    ``kept``, ``text_sha256`` (of the lowercased text) and ``row_key``. Reducing ``fingerprint_bits``
    produces more candidates to compare but never changes the result.

    Null texts are treated as empty, and null ids sort first. Repeated rows all count
    towards ``group_size`` and get the same result. Empty input returns no rows.
    """
    texts = select_keyed_texts(documents)
    fingerprint = shiftleft(xxhash64("text_sha256"), 64 - fingerprint_bits)
    digests = map_texts(texts, _sha256_digests, "text_sha256 string").withColumn(
        "fingerprint", fingerprint
    )
    digests, n_documents = stage_with_count(digests)

    duplicate_counts = _find_duplicate_fingerprints(
        digests.select("fingerprint"), n_documents
    )
    candidates = lookup_join(
        digests, duplicate_counts, "fingerprint", "count", spread_by="row_key"
    ).select("row_key")
    groups = _group_identical_texts(
        texts.join(stage_lookup(candidates), "row_key", "left_semi")
    )

    current_row = struct("doc_id", "row_key")
    canonical_row = coalesce("keeper", current_row)
    return lookup_join(
        digests, groups, "text_sha256", "group_size", spread_by="row_key", how="left"
    ).select(
        "doc_id",
        canonical_row["doc_id"].alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (canonical_row == current_row).alias("kept"),
        "text_sha256",
        "row_key",
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Deduplicate documents, keeping exactly one full row with the largest ``doc_id`` per `exact_copies` group."""
    return replicate_rows(documents, exact_copies(documents), F.max("kept"))


def _sha256_digests(texts: pa.Array) -> list[list[str]]:
    data, offsets = flatten_texts(pc.ascii_lower(texts))
    return [
        [
            hashlib.sha256(data[start:end]).hexdigest()
            for start, end in pairwise(offsets.tolist())
        ]
    ]


def _find_duplicate_fingerprints(
    fingerprints: DataFrame, n_documents: int
) -> DataFrame:
    """Return the fingerprints that occur more than once, with their counts."""
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    n_shards = max(math.ceil(n_documents / FINGERPRINTS_PER_FILTER), parallelism)

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            buffer.append(batch["fingerprint"].to_numpy().view(np.uint64))
            n_buffered += len(batch)
            if n_buffered >= FINGERPRINTS_PER_FILTER:
                yield _build_shard_filters(np.concatenate(buffer), n_shards)
                buffer, n_buffered = [], 0
        if n_buffered:
            yield _build_shard_filters(np.concatenate(buffer), n_shards)

    def merge_filters(table: pa.Table) -> pa.Table:
        filters = (
            CountingQuotientFilter(**row)
            for row in table.drop_columns("shard").to_pylist()
        )
        shard_fingerprints, counts = CountingQuotientFilter.merged(filters).entries()
        return pa.table(
            {
                "fingerprint": shard_fingerprints[counts > 1].view(np.int64),
                "count": counts[counts > 1],
            }
        )

    filters = fingerprints.mapInArrow(build_filters, _FILTERS_SCHEMA)
    return filters.groupBy("shard").applyInArrow(
        merge_filters, "fingerprint long, count long"
    )


def _build_shard_filters(fingerprints: np.ndarray, n_shards: int) -> pa.RecordBatch:
    """Build one counting quotient filter per non-empty shard."""
    distinct, counts = np.unique(fingerprints, return_counts=True)
    shards = mix64(distinct) % n_shards
    order = np.argsort(shards, kind="stable")
    return pa.RecordBatch.from_pylist(
        [
            {
                "shard": int(shards[indices[0]]),
                **CountingQuotientFilter.of(
                    distinct[indices], counts[indices]
                )._asdict(),
            }
            for indices in np.split(order, run_offsets(shards[order])[1:-1])
        ]
    )


def _group_identical_texts(candidates: DataFrame) -> DataFrame:
    """Group ASCII-lowercased texts by exact match. Duplicates are combined map-side before the shuffle."""
    groups = candidates.groupBy(
        ascii_lower(coalesce("text", lit(""))).alias("lowered")
    ).agg(
        F.max(struct("doc_id", "row_key")).alias("keeper"),
        count("*").alias("group_size"),
    )
    return groups.select(
        sha2("lowered", 256).alias("text_sha256"), "keeper", "group_size"
    )
