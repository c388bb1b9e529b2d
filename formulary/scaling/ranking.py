"""Top-N rows, row numbers and running totals for groups of any size.

A window function processes a whole group in one task. These helpers either reduce each group before
the shuffle, or range-partition it and combine only one summary row per group and partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from formulary.scaling.staging import stage

Order = Sequence[Column | str]
_SLICE_KEY = ["_group", "_slice"]


def first_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    fields: Sequence[str],
    *aggregates: Column
) -> DataFrame:
    """Return ``fields`` from each group's first row by ``order_by``, plus any additional aggregates."""
    first_row = min_by(struct(*fields), struct(*order_by)).alias("_row")
    return _unpack_row_struct(df.groupBy(*group_by).agg(first_row, *aggregates))


def last_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    fields: Sequence[str],
    *aggregates: Column
) -> DataFrame:
    """Return ``fields`` from each group's last row by ``order_by``, plus any additional aggregates."""
    last_row = max_by(struct(*fields), struct(*order_by)).alias("_row")
    return _unpack_row_struct(df.groupBy(*group_by).agg(last_row, *aggregates))


def _unpack_row_struct(df: DataFrame) -> DataFrame:
    return df.select(*("_row.*" if name == "_row" else name for name in df.columns))


def top_per_group(
    df: DataFrame, group_by: Order, order_by: Order, n: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Spark applies the limit on both sides of the shuffle, so each input partition shuffles at most
    ``n`` rows per group.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= n)


def number_rows(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    number_col: str,
    size_col: str,
    first_value_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group, and the group's row count.

    ``order_by`` must be unique within a group. An empty ``group_by`` numbers the whole table. Columns
    in ``first_value_cols`` are overwritten with the values from the group's first row.
    """
    ordered = _range_partition(df, group_by, order_by).sortWithinPartitions(
        *group_by, *order_by
    )
    partitioned = stage(ordered.withColumn("_serial", monotonically_increasing_id()))
    partition_stats = partitioned.groupBy(*_SLICE_KEY).agg(
        count("*").alias("_amount"),
        F.min(struct("_serial", *first_value_cols)).alias("_start"),
    )
    offsets = _with_offsets(partition_stats).withColumn(
        "_first", first("_start").over(_slice_window())
    )
    joined = partitioned.join(offsets, _SLICE_KEY, "left").withColumns(
        {name: col("_first")[name] for name in first_value_cols}
    )
    row_number = col("_offset") + col("_serial") - col("_start._serial") + 1
    return joined.select(
        *df.columns, row_number.alias(number_col), col("_total").alias(size_col)
    )


def with_sort_key(df: DataFrame, order_by: Order, key_col: str) -> DataFrame:
    """Stage the rows with a ``bigint`` sort key for ``order_by``. Unlike a row number, it has gaps and needs no join."""
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return stage(ordered.withColumn(key_col, monotonically_increasing_id()))


def running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    value_col: str,
    running_col: str,
    total_col: str,
) -> DataFrame:
    """Add the running total of ``value_col`` within each group, including the current row, and the group total."""
    partitioned = stage(_range_partition(df, group_by, order_by))
    partition_totals = partitioned.groupBy(*_SLICE_KEY).agg(
        F.sum(value_col).alias("_amount")
    )
    running_window = (
        Window.partitionBy(*_SLICE_KEY)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(_with_offsets(partition_totals), _SLICE_KEY, "left").select(
        *df.columns,
        (col("_offset") + F.sum(value_col).over(running_window)).alias(running_col),
        col("_total").alias(total_col),
    )


def _range_partition(
    df: DataFrame, group_by: Sequence[str], order_by: Order
) -> DataFrame:
    """Range-partition the rows. Partition boundaries are sampled, so stage the result before using it."""
    # A struct makes the join key null-safe, and the constant field keeps it valid when group_by is empty.
    group_key = struct(lit(0).alias("_all"), *group_by)
    return df.repartitionByRange(*group_by, *order_by).withColumns(
        {"_group": group_key, "_slice": spark_partition_id()}
    )


def _slice_window() -> WindowSpec:
    return Window.partitionBy("_group").orderBy("_slice")


def _with_offsets(partition_totals: DataFrame) -> DataFrame:
    """Add the sum of ``_amount`` over the group's preceding partitions, and over the whole group."""
    offset = F.sum("_amount").over(
        _slice_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    total = F.sum("_amount").over(Window.partitionBy("_group"))
    return partition_totals.withColumns(
        {"_offset": coalesce(offset, lit(0)), "_total": total}
    )
