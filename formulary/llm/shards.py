"""Helpers for shuffling per-word values, packed thousands to a row.

With one row per n-gram, Spark's per-row overhead would exceed the cost of the computation. Instead, a task
sends each shard a single row containing its raw array buffers, which the shard reads back into NumPy.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from formulary.llm.arrays import run_offsets, sum_by_key
from formulary.llm.blocks import binary_slices, flatten_texts

TEXT_BYTES_PER_SHARD = 16 << 20
POSTINGS_SCHEMA = "shard long, keys binary, owners binary"
PARTIAL_SUMS_SCHEMA = "shard long, owners binary, amounts binary"


def estimate_shard_count(documents: DataFrame) -> int:
    """Estimate the number of shards needed for each shard's words from ``text`` to fit in memory."""
    n_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
    return max(
        math.ceil(n_bytes / TEXT_BYTES_PER_SHARD),
        documents.sparkSession.sparkContext.defaultParallelism,
    )


def pack_by_shard(shard_ids: np.ndarray, *columns: np.ndarray) -> list[pa.Array]:
    """Pack the columns into one row per distinct shard: the shard ID and one binary value per column."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    shard_ids = shard_ids[order]
    offsets = run_offsets(shard_ids)
    packed = (
        binary_slices(column[order], offsets).cast(pa.binary()) for column in columns
    )
    return [pa.array(shard_ids[offsets[:-1]], pa.int64()), *packed]


def unpack_chunks(column: pa.ChunkedArray, dtype: np.dtype | type) -> list[np.ndarray]:
    """Unpack a packed binary column into one zero-copy NumPy view per chunk."""
    return [flatten_texts(chunk)[0].view(dtype) for chunk in column.chunks]


def unpack(column: pa.ChunkedArray, dtype: np.dtype | type) -> np.ndarray:
    """Unpack a packed binary column into a single NumPy array."""
    return np.concatenate([np.zeros(0, dtype), *unpack_chunks(column, dtype)])


def partial_sums(owners: np.ndarray, amounts: np.ndarray, n_shards: int) -> pa.Table:
    """Sum a shard's amounts by owner and pack them as `PARTIAL_SUMS_SCHEMA` rows for `total_by_owner`."""
    owners, amounts = sum_by_key(owners, amounts)
    return pa.table(
        pack_by_shard(owners % n_shards, owners, amounts),
        names=["shard", "owners", "amounts"],
    )


def total_by_owner(partials: DataFrame) -> DataFrame:
    """Aggregate the `partial_sums` from all shards into ``(owner, total)`` rows."""

    def sum_partials(rows: pa.Table) -> pa.Table:
        totals = sum_by_key(
            unpack(rows["owners"], np.int64), unpack(rows["amounts"], np.int64)
        )
        return pa.table(list(totals), names=["owner", "total"])

    return partials.groupBy("shard").applyInArrow(
        sum_partials, "owner long, total long"
    )
