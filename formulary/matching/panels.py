"""Find each query's top candidates using a grid of a few large *panels*.

Both sides are hash-partitioned by id. A panel pairs one query partition with one candidate partition
and runs as a single task. Only a panel's top pairs are materialized as rows.

In a small grid, each vector is shuffled once per partition of the other side. That replication would grow
with the product of the two sides, so a large grid stages every partition once and each panel reads its two.
Staged candidates are streamed unsorted, so a panel never spills and its memory use is independent of the
candidate count. They use only a few partitions, since each one produces a set of top pairs for every query.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import product, starmap
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, pmod, sequence, xxhash64
from pyspark.sql.types import BooleanType

from formulary.matching.panel_kernel import best_both_ways, best_of_panel
from formulary.scaling.staging import stage
from formulary.schemas import DOUBLE, make_schema

# Per-task limits, in weights, for in-memory queries (about 70 MB) and for streamed candidates.
HELD_LOAD = 4_500_000
STREAMED_LOAD = 18_000_000
# Size of a vector's other fields, measured in weights.
FIELD_LOAD = 4
# A vector in a staged partition is shuffled once and written once.
STORED_COPIES = 2
# Each staged panel adds a branch to the query plan, so a job is limited to this many per core.
PANELS_PER_CORE = 8
# Maximum number of staged candidate partitions, unless that would leave cores idle.
MAX_STREAMED_PARTS = 4
_FIELDS = ("id", "brand", "price", "floor", "terms", "weights")


def total_load(n_weights: Column) -> Column:
    """Return an aggregate for the total size, in weights, of vectors with the given lengths."""
    return coalesce(F.sum(n_weights + FIELD_LOAD), lit(0))


@dataclass(frozen=True)
class PartitionGrid:
    """The number of query and candidate partitions, and whether they are staged."""

    n_left: int
    n_right: int
    is_stored: bool = False

    @classmethod
    def fitting(cls, spark: SparkSession, left_load: int, right_load: int) -> Self:
        """Choose the grid with the smallest shuffle among those whose panels fit in a task and keep all cores busy."""
        n_cores = spark.sparkContext.defaultParallelism
        min_left = left_load // HELD_LOAD + 1
        min_right = right_load // STREAMED_LOAD + 1
        left_counts = range(min_left, min_left + n_cores)
        grids = (
            cls(n_left, max(min_right, math.ceil(n_cores / n_left)))
            for n_left in left_counts
        )
        best = min(grids, key=lambda grid: grid.shuffled(left_load, right_load))
        savings = best.shuffled(left_load, right_load) - STORED_COPIES * (
            left_load + right_load
        )
        # Staging needs extra jobs, so it only pays off if it saves more than one task's load.
        return replace(best, is_stored=savings > STREAMED_LOAD)

    def shuffled(self, left_size: int, right_size: int) -> int:
        """Return the total volume sent to the panels for inputs of the given sizes."""
        return left_size * self.n_right + right_size * self.n_left

    def moved(self, left_size: int, right_size: int) -> int:
        """Return the volume shuffled or written for inputs of the given sizes, excluding reads of staged partitions."""
        return (
            STORED_COPIES * (left_size + right_size)
            if self.is_stored
            else self.shuffled(left_size, right_size)
        )

    def stored_candidates(self, right: DataFrame) -> list[DataFrame]:
        """Stage the candidates with `stage_partitions`, capping the partition count regardless of input size."""
        n_parts_for_cores = math.ceil(
            right.sparkSession.sparkContext.defaultParallelism / self.n_left
        )
        n_parts = min(self.n_right, max(MAX_STREAMED_PARTS, n_parts_for_cores))
        return stage_partitions(right, True, n_parts, math.ceil(self.n_right / n_parts))

    def best_pairs(
        self, left: DataFrame, right: DataFrame, n: int, max_score: float, leeway: float
    ) -> DataFrame:
        """Return each query's top ``n`` eligible pairs per panel as ``(left_id, right_id, score)``.

        Both sides are unit vectors with ``id``, ``brand``, ``price``, ``terms`` and ``weights``. Queries also
        have a ``floor``, the threshold that scores must exceed. Terms that together contribute less than
        ``leeway`` times the threshold are looked up only for promising pairs. Any ``leeway`` in [0, 1) gives
        the same result.
        """
        if self.is_stored:
            partitions = stage_partitions(
                left, False, self.n_left
            ), self.stored_candidates(right)
            return best_pairs_from_partitions(*partitions, n, max_score, leeway)
        return _best_pairs_per_partition(
            self._panels(left, right), n, max_score, leeway
        )

    def best_pairs_both_ways(
        self, left: DataFrame, right: DataFrame, n: int, max_score: float, leeway: float
    ) -> tuple[DataFrame, DataFrame]:
        """Compute `best_pairs` for the left and for the right vectors with a single shuffle of a small grid.

        No ``floor`` column is required, and any finite ``price`` is eligible.
        """
        id_type = left.schema["id"].dataType
        schema = make_schema(
            left_id=id_type, right_id=id_type, score=DOUBLE, is_reversed=BooleanType()
        )
        kernel = partial(best_both_ways, n=n, max_score=max_score, leeway=leeway)
        pairs = stage(
            self._panels(left.withColumn("floor", lit(0.0)), right).mapInArrow(
                kernel, schema
            )
        )
        return pairs.filter("NOT is_reversed").drop("is_reversed"), pairs.filter(
            "is_reversed"
        ).drop("is_reversed")

    def _panels(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Shuffle both sides into one partition per panel, with queries sorted first."""

        def replicate_to_panels(
            side: DataFrame, is_right: bool, n_parts: int, n_other_parts: int
        ) -> DataFrame:
            part = _hash_partition_id(n_parts)
            other_part = col("other")
            panel = (
                other_part * n_parts + part
                if is_right
                else part * n_other_parts + other_part
            )
            replicated = _tag_side(side, is_right).withColumn(
                "other", explode(sequence(lit(0), lit(n_other_parts - 1)))
            )
            return replicated.withColumn("panel", panel).drop("other")

        combined = replicate_to_panels(left, False, self.n_left, self.n_right).union(
            replicate_to_panels(right, True, self.n_right, self.n_left)
        )
        return combined.repartitionById(
            self.n_left * self.n_right, "panel"
        ).sortWithinPartitions("is_right")


def stage_partitions(
    side: DataFrame, is_right: bool, n_parts: int, tasks_per_part: int = 1
) -> list[DataFrame]:
    """Stage the queries or the candidates as independently readable partitions."""
    n_tasks = n_parts * tasks_per_part
    partitioned = _tag_side(side, is_right).repartitionById(
        n_tasks, _hash_partition_id(n_tasks)
    )
    staged = stage(partitioned.withColumn("part", _hash_partition_id(n_parts)), "part")
    return [staged.filter(col("part") == part).drop("part") for part in range(n_parts)]


def best_pairs_from_partitions(
    left_parts: Sequence[DataFrame],
    right_parts: Sequence[DataFrame],
    n: int,
    max_score: float,
    leeway: float,
) -> DataFrame:
    """Compute `PartitionGrid.best_pairs` from both sides' `stage_partitions` output, without a shuffle or sort."""

    def score_panel(left: DataFrame, right: DataFrame) -> DataFrame:
        # Coalesce each side first; otherwise file locality could interleave queries and candidates.
        return _best_pairs_per_partition(
            left.coalesce(1).union(right.coalesce(1)).coalesce(1), n, max_score, leeway
        )

    panels = [*product(left_parts, right_parts)]
    # A union of only single-partition inputs would run as one task, so start each union with an empty scan.
    empty_pairs = stage(score_panel(*panels[0]).limit(0))
    panels_per_job = (
        PANELS_PER_CORE * empty_pairs.sparkSession.sparkContext.defaultParallelism
    )
    jobs = (
        starmap(score_panel, panels[start : start + panels_per_job])
        for start in range(0, len(panels), panels_per_job)
    )
    return reduce(
        DataFrame.union,
        (stage(reduce(DataFrame.union, job, empty_pairs)) for job in jobs),
    )


def _hash_partition_id(n_parts: int) -> Column:
    return pmod(xxhash64("id"), lit(n_parts)).cast("int")


def _tag_side(side: DataFrame, is_right: bool) -> DataFrame:
    with_threshold = side.withColumn("floor", lit(0.0)) if is_right else side
    return with_threshold.select(lit(is_right).alias("is_right"), *_FIELDS)


def _best_pairs_per_partition(
    panels: DataFrame, n: int, max_score: float, leeway: float
) -> DataFrame:
    id_type = panels.schema["id"].dataType
    kernel = partial(best_of_panel, n=n, max_score=max_score, leeway=leeway)
    return panels.mapInArrow(
        kernel, make_schema(left_id=id_type, right_id=id_type, score=DOUBLE)
    )
