"""Materialize intermediate results as Parquet tables on shared storage.

A staged table survives executor loss, truncates lineage in iterative jobs, allows column pruning
in later steps, and has a measured size for deciding whether to broadcast it.
"""

import functools
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    bit_get,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    floor,
    lit,
    log2,
    octet_length,
    pmod,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from formulary.session import overridden
from formulary.sources.folders import new_scratch_folder, scratch_scope

MAX_BROADCAST_BYTES = 32 << 20
# A Parquet split of this size holds up to about a million silver rows.
SHORT_SPLIT_BYTES = 4 << 20
FILES_PER_SPLIT = 32
# Size of one 64-bit Bloom filter word as a broadcast row.
_BLOOM_WORD_BYTES = 24
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_broadcast_limit: ContextVar[int] = ContextVar("broadcast_limit")


def stage(frame: DataFrame, *partition_by: str) -> DataFrame:
    """Write a DataFrame to scratch storage, partitioned by ``partition_by``, and read it back."""
    return _stage_at(frame, new_scratch_folder(frame.sparkSession), *partition_by)


def _stage_at(frame: DataFrame, path: str, *partition_by: str) -> DataFrame:
    frame.write.parquet(path, "append", partition_by or None)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def staged_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-step operator to run eagerly and leave only its result on disk.

    Shuffle files are deleted as soon as the step that reads them finishes, and intermediate staged
    tables are deleted once the result is written. The operator's first argument must be a DataFrame.
    """

    @functools.wraps(operator)
    def wrapper(frame: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        path = new_scratch_folder(frame.sparkSession)
        with scratch_scope(), overridden(frame.sparkSession, _SHUFFLE_CLEANUP_CONF):
            return _stage_at(operator(frame, *args, **kwargs), path)

    return wrapper


def stage_with_metrics(
    frame: DataFrame, **metric_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage a DataFrame and compute the given aggregate metrics in the same pass."""
    observation = Observation()
    staged = stage(
        frame.observe(
            observation, *(value.alias(name) for name, value in metric_exprs.items())
        )
    )
    return staged, observation.get


def stage_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Stage a DataFrame and count its rows in the same pass."""
    staged, metrics = stage_with_metrics(frame, n_rows=count("*"))
    return staged, metrics["n_rows"]


@contextmanager
def broadcast_limit(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Temporarily force shuffle joins for lookups over ``n_bytes``. Broadcasts accumulate across streaming batches."""
    token = _broadcast_limit.set(min(n_bytes, MAX_BROADCAST_BYTES))
    try:
        with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            yield
    finally:
        _broadcast_limit.reset(token)


def stage_with_size_check(
    frame: DataFrame, **metric_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run `stage_with_metrics` with an extra ``is_small`` metric: whether the DataFrame fits the broadcast limit."""
    return stage_with_metrics(
        frame,
        is_small=_total_bytes(frame) <= _broadcast_limit.get(MAX_BROADCAST_BYTES),
        **metric_exprs,
    )


def stage_lookup(frame: DataFrame) -> DataFrame:
    """Stage the lookup side of a many-to-one join and choose the join strategy from its measured size.

    Staging also matters when the lookup is large: adaptive query execution cannot split the hot key
    of a join that reads directly from an aggregation or a window.
    """
    return stage_lookup_with_metrics(frame)[0]


def stage_lookup_with_metrics(
    frame: DataFrame, **metric_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage like `stage_lookup` and compute metrics in the same pass; ``is_small`` indicates a broadcast."""
    staged, metrics = stage_with_size_check(frame, **metric_exprs)
    # Spark's size estimate does not grow across an explode, so without a hint it may broadcast the other side.
    return broadcast(staged) if metrics["is_small"] else staged.hint("merge"), metrics


def fits_broadcast(frame: DataFrame, count_col: str) -> Column:
    """Build a filter for the highest positive ``count_col`` rows, in as many whole log2 buckets as can be broadcast."""
    log2_bucket = coalesce(floor(log2(count_col)), lit(-1))
    remaining_bytes = _broadcast_limit.get(MAX_BROADCAST_BYTES)
    for bucket, n_bytes in sorted(
        frame.groupBy(log2_bucket).agg(_total_bytes(frame)).collect(), reverse=True
    ):
        remaining_bytes -= n_bytes
        if remaining_bytes < 0:
            return log2_bucket > bucket
    return lit(True)


def apply_bloom_filter(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` is in the staged ``lookup``, plus some false positives, without shuffling ``rows``.

    Each lookup key sets one bit of a fixed-size Bloom filter, so it can be broadcast for any number of keys.
    Apply this before an exact join that would otherwise copy many rows only to drop them.
    """
    n_words = max(_broadcast_limit.get(MAX_BROADCAST_BYTES) // _BLOOM_WORD_BYTES, 1)
    # Cast first, because equal numbers of different types have different hashes.
    key_hash = xxhash64(col(key).try_cast(rows.schema[key].dataType))
    word_index = pmod(key_hash, lit(n_words))
    bit_index = shiftrightunsigned(key_hash, 58).cast("int")
    bitmask = bit_or(call_function("shiftleft", lit(1).cast("long"), bit_index)).alias(
        "_bits"
    )
    bloom_filter = broadcast(lookup.groupBy(word_index.alias("_word")).agg(bitmask))
    return (
        rows.withColumn("_word", word_index)
        .join(bloom_filter, "_word")
        .filter(bit_get("_bits", bit_index) == 1)
        .select(rows.columns)
    )


def _total_bytes(frame: DataFrame) -> Column:
    """Return an aggregate expression that estimates the uncompressed size of a DataFrame."""
    row_bytes = sum(
        (_estimate_bytes(col(field.name), field.dataType) for field in frame.schema),
        lit(8),
    )
    return coalesce(F.sum(row_bytes), lit(0))


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StringType | BinaryType):
        payload_bytes = octet_length(value)
    elif isinstance(kind, StructType):
        payload_bytes = sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind),
            lit(8),
        )
    elif isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        payload_bytes = array_size(value) * 8
    elif isinstance(kind, ArrayType):
        payload_bytes = aggregate(
            value,
            lit(0),
            lambda total, item: total + _estimate_bytes(item, kind.elementType),
        )
    else:
        return lit(8)
    return coalesce(payload_bytes, lit(0)) + 16


def spread(scan: DataFrame, *keys: str) -> DataFrame:
    """Repartition a file scan across all cores if it has too few splits; otherwise return it unchanged.

    Compressed text is small relative to the cost of parsing it, so a single split of a few megabytes
    can keep one core busy while the others are idle.
    """
    n_cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(n_cores, *keys)
        if 2 * scan.rdd.getNumPartitions() < n_cores
        else scan
    )


def small_file_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file scan splits to a few megabytes per task.

    To collect rows into lists, a task sorts its entire input. Highly repetitive rows take about fifty
    times more space in memory than on disk, so a default-sized split would spill.
    """
    sizes = {
        "maxPartitionBytes": SHORT_SPLIT_BYTES,
        "openCostInBytes": SHORT_SPLIT_BYTES // FILES_PER_SPLIT,
    }
    return overridden(
        spark, {f"spark.sql.files.{name}": str(size) for name, size in sizes.items()}
    )
