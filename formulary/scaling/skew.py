"""Salting and repartitioning for skewed joins and operations that multiply rows.

Adaptive query execution splits partitions by input size. It cannot detect that a few thousand rows
on each side of one key produce millions of output rows, so these helpers count rows per key.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from formulary.scaling.staging import (
    fits_broadcast,
    apply_bloom_filter,
    stage,
    stage_with_metrics,
    stage_lookup_with_metrics,
)

ROWS_PER_LANE = 1000
MAX_SALT_BUCKETS = 4096
MAX_HOT_KEYS = 1 << 18
ROWS_PER_TASK = 400_000


@dataclass(frozen=True)
class CountedLookup:
    """A staged lookup table for a many-to-one join, with each key's probe-side row count in column ``n_uses``.

    A small lookup is broadcast. For a large one, only the hashes of the hot keys are broadcast, at
    most `MAX_HOT_KEYS` of them. Rows with a hot key are salted, and the matching lookup row is
    replicated to every salt bucket.
    """

    table: DataFrame
    key: Sequence[str]
    n_uses: str
    measured: dict[str, Any]

    @classmethod
    def staged(
        cls,
        table: DataFrame,
        key: Sequence[str],
        count_col: str,
        **metric_exprs: Column,
    ) -> Self:
        """Stage a lookup table and compute the given metrics in the same pass."""
        table, metrics = stage_lookup_with_metrics(
            table, all_uses=F.sum(count_col), **metric_exprs
        )
        return cls(table, key, count_col, metrics)

    def join(
        self, rows: DataFrame, spread_by: Column | str, how: str = "inner"
    ) -> DataFrame:
        """Inner- or left-join ``rows`` with the lookup. ``spread_by`` sets the salt and must vary within a hot key."""
        if self.measured["is_small"]:
            return rows.join(broadcast(self.table), [*self.key], how)
        return _salted_lookup_join(
            rows,
            self.table,
            self.key,
            self.n_uses,
            self.measured["all_uses"],
            spread_by,
            how,
        )

    def join_long_tailed(self, rows: DataFrame, spread_by: Column | str) -> DataFrame:
        """Run an inner `join` with a lookup that consists mostly of low-frequency keys.

        The most frequent keys are broadcast even if the lookup is large. ``rows`` is then read twice, but
        only rows with the remaining keys are shuffled.
        """
        if self.measured["is_small"]:
            return self.join(rows, spread_by)
        head = broadcast(self.table.filter(self._is_common))
        tail = replace(self, table=self.table.filter(~self._is_common))
        return rows.join(head, [*self.key]).unionByName(
            tail.join(rows.join(head, [*self.key], "left_anti"), spread_by)
        )

    @cached_property
    def _is_common(self) -> Column:
        return fits_broadcast(self.table, self.n_uses)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    count_col: str,
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Stage a `CountedLookup` and join it once."""
    return CountedLookup.staged(lookup, [key], count_col).join(rows, spread_by, how)


def shuffled_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    count_col: str,
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join like `lookup_join`, but never broadcast the lookup. Use when it is about as large as ``rows``."""
    lookup, metrics = stage_with_metrics(lookup, all_uses=F.sum(count_col))
    return _salted_lookup_join(
        rows, lookup, [key], count_col, metrics["all_uses"] or 0, spread_by, how
    )


def _salted_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    count_col: str,
    n_rows: int,
    spread_by: Column | str,
    how: str,
) -> DataFrame:
    bucket_size = max(ROWS_PER_LANE, n_rows / MAX_HOT_KEYS)
    n_buckets = greatest(ceil(col(count_col) / bucket_size), lit(1))
    key_hash = xxhash64(*key)
    hot_keys = (
        lookup.filter(n_buckets > 1)
        .groupBy(key_hash.alias("_hash"))
        .agg(F.min(n_buckets).alias("_n_lanes"))
    )
    salted = (
        rows.withColumn("_hash", key_hash)
        .join(broadcast(hot_keys), "_hash", "left")
        .withColumn("_lane", pmod(xxhash64(spread_by), coalesce("_n_lanes", lit(1))))
    )
    replicated = lookup.withColumn("_lane", explode(sequence(lit(0), n_buckets - 1)))
    return salted.join(replicated.hint("merge"), [*key, "_lane"], how).drop(
        "_hash", "_n_lanes", "_lane"
    )


def salted_join(
    left: DataFrame, right: DataFrame, key: str, keep_unmatched: bool = False
) -> DataFrame:
    """Run a many-to-many join on a non-null key, salting hot keys on both sides.

    Rows with a hot key are split into salt buckets, and each left bucket is joined with each right
    bucket exactly once. With ``keep_unmatched``, this is a left outer join.
    """
    how = "left" if keep_unmatched else "inner"
    tagged_keys = left.select(key, lit(True).alias("_is_left")).union(
        right.select(key, lit(False))
    )
    bucket_counts = tagged_keys.groupBy(key).agg(
        _salt_bucket_count(count_if("_is_left")).alias("_left_lanes"),
        _salt_bucket_count(count_if(~col("_is_left"))).alias("_right_lanes"),
    )
    is_hot = col("_left_lanes") * col("_right_lanes") > 1
    hot_keys, metrics = stage_lookup_with_metrics(
        bucket_counts.filter(is_hot), n_keys=count("*")
    )
    if not metrics["n_keys"]:
        return left.join(right, key, how)

    left_salted = _salt_and_replicate(left, hot_keys, key, "_left", "_right")
    right_salted = _salt_and_replicate(right, hot_keys, key, "_right", "_left").drop(
        "_left_lanes", "_right_lanes"
    )
    joined = left_salted.join(
        right_salted.withColumn("_matched", lit(True)),
        [key, "_left_lane", "_right_lane"],
        how,
    )
    # A key with several right buckets always has matches, so drop unmatched rows caused by an empty bucket.
    joined = joined.filter(col("_matched") | (col("_right_lanes") == 1))
    return joined.select(
        key, *(name for name in left.columns + right.columns if name != key)
    )


def size_aware_join(
    rows: DataFrame, lookup: DataFrame, key: str, keep_unmatched: bool = False
) -> DataFrame:
    """Join ``rows`` with a lookup table that has no precomputed key frequencies.

    A small lookup is broadcast. For a large one, ``rows`` is staged and counted by key, and its hot
    keys are salted by `salted_join`, whether or not the lookup contains them. Unless
    ``keep_unmatched`` is set, `apply_bloom_filter` first removes most unmatched rows.
    """
    lookup, metrics = stage_lookup_with_metrics(lookup)
    if metrics["is_small"]:
        return rows.join(lookup, key, "left" if keep_unmatched else "inner")
    return salted_join(
        stage(rows if keep_unmatched else apply_bloom_filter(rows, lookup, key)),
        lookup,
        key,
        keep_unmatched,
    )


def _salt_bucket_count(n_rows: Column) -> Column:
    return least(greatest(ceil(n_rows / ROWS_PER_LANE), lit(1)), lit(MAX_SALT_BUCKETS))


def _salt_and_replicate(
    side: DataFrame, hot_keys: DataFrame, key: str, prefix: str, other_prefix: str
) -> DataFrame:
    """Assign each row a salt bucket on its own side and replicate it to every bucket of the other side."""
    # Salting by row ID distributes even identical rows. Sorting first keeps the salts stable across task retries.
    with_row_ids = side.sortWithinPartitions(xxhash64(*side.columns)).withColumn(
        "_turn", monotonically_increasing_id()
    )
    salted = (
        with_row_ids.join(hot_keys, key, "left")
        .fillna(1, ["_left_lanes", "_right_lanes"])
        .withColumn(f"{prefix}_lane", pmod(xxhash64("_turn"), col(f"{prefix}_lanes")))
        .withColumn(
            f"{other_prefix}_lane",
            explode(sequence(lit(0), col(f"{other_prefix}_lanes") - 1)),
        )
    )
    return repartition_fixed(salted, key, "_left_lane", "_right_lane").hint("merge")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_fixed(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition small but compute-heavy data, fixing the partition count so Spark does not coalesce it."""
    return df.repartition(get_shuffle_partitions(df), *keys)


def repartition_by_row_count(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Hash-partition a DataFrame representing ``n_rows`` rows, so each task gets at most about `ROWS_PER_TASK`.

    Spark sizes tasks by compressed bytes, which underestimates the work for highly repetitive rows.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(n_cores, n_rows // ROWS_PER_TASK + 1), *keys)


def number_duplicates(df: DataFrame, number: str) -> DataFrame:
    """Number duplicate rows from 1 by counting them, then exploding each count in fixed-size buckets."""
    counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    bucket_starts = sequence(lit(1), col("_copies"), lit(ROWS_PER_LANE))
    buckets = repartition_fixed(
        counts.withColumn("_start", explode(bucket_starts)), *df.columns, "_start"
    )
    row_numbers = sequence(
        col("_start"), least(col("_start") + ROWS_PER_LANE - 1, col("_copies"))
    )
    return buckets.select(*df.columns, explode(row_numbers).alias(number))
