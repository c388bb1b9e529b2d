"""Assign at most one featured alternative per premium product, using each budget product at most once."""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from formulary.scaling.skew import lookup_join
from formulary.scaling.staging import stage, stage_with_count, staged_result

ID_COLUMNS = ("left_id", "right_id")


@staged_result
def exclusive_match_assignment(gold: DataFrame) -> DataFrame:
    """Return a greedy one-to-one matching: accept matches best first if both products are unassigned.

    Each iteration range-partitions the remaining candidates in that order and processes the partitions
    in parallel, deferring matches that depend on an earlier partition. Candidates that conflict with an
    accepted match are then dropped. An iteration resolves at least every mutual best match, which is
    usually most of them (Blelloch, Fineman and Shun, SPAA 2012), and at least one whole partition of a
    long dependency chain.
    """
    candidates = gold.filter(col("cosine_similarity") > 0).select(
        *ID_COLUMNS, "rank", "cosine_similarity"
    )
    accepted_dfs = []
    while True:
        partitioned = (
            _with_best_match_flags(candidates)
            .repartitionByRange(*_best_match_order())
            .sortWithinPartitions(*_best_match_order())
        )
        accepted_dfs.append(
            stage(
                partitioned.mapInArrow(
                    _select_conflict_free_matches, partitioned.schema
                ).select(*candidates.columns)
            )
        )
        remaining = candidates.join(accepted_dfs[-1], "left_id", "left_anti").join(
            accepted_dfs[-1], "right_id", "left_anti"
        )
        candidates, n_remaining = stage_with_count(
            remaining.select(*candidates.columns)
        )
        if not n_remaining:
            return reduce(DataFrame.union, accepted_dfs)


def _best_match_order() -> list[Column]:
    return [
        (-col("cosine_similarity")).alias("falling"),
        col("left_id"),
        col("right_id"),
        col("rank"),
    ]


def _with_best_match_flags(candidates: DataFrame) -> DataFrame:
    """Add a flag per side marking whether the match is that product's best remaining candidate."""
    flagged = candidates
    sort_key = struct(*_best_match_order())
    for id_column in ID_COLUMNS:
        best_matches = candidates.groupBy(id_column).agg(
            F.min(sort_key).alias("first"), count("*").alias("n_matches")
        )
        joined = lookup_join(
            flagged, best_matches, id_column, "n_matches", spread_by=sort_key
        )
        flagged = joined.select(
            *flagged.columns, (sort_key == col("first")).alias(f"first_of_{id_column}")
        )
    return stage(flagged)


def _select_conflict_free_matches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Per product: True if unassigned, False if assigned, None if that depends on another partition.
    left_available, right_available = {}, {}
    for batch in batches:
        accepted_indices = []
        columns = (
            batch[name].to_pylist()
            for name in (*ID_COLUMNS, "first_of_left_id", "first_of_right_id")
        )
        for row_index, (
            left_id,
            right_id,
            is_best_for_left,
            is_best_for_right,
        ) in enumerate(zip(*columns)):
            if is_best_for_left:
                left_available.setdefault(left_id, True)
            if is_best_for_right:
                right_available.setdefault(right_id, True)
            states = left_available.get(left_id), right_available.get(right_id)
            if all(states):
                accepted_indices.append(row_index)
                left_available[left_id] = right_available[right_id] = False
            elif False not in states:
                left_available[left_id] = right_available[right_id] = None
        yield batch.take(pa.array(accepted_indices, pa.int64()))
