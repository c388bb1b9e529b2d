"""Exact similarity scores for vectors that are too long to be copied into each of their postings.

A brand-level vector has one term per ingredient the brand uses, and overlaps with nearly every other
brand. Joining these vectors on term would materialize all their pairs as rows, so they are ranked in
`formulary.matching.panels`. Only the few oversized vectors are joined as ``(id, term, weight)`` rows.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    inline,
    lit,
    sort_array,
    sqrt,
    struct,
    when,
)

from formulary.functions.vectors import quantize_score
from formulary.matching.cells import SCORE_TOLERANCE, is_long_vector
from formulary.matching.panels import PartitionGrid, total_load
from formulary.scaling.ranking import top_per_group
from formulary.scaling.skew import salted_join, lookup_join
from formulary.scaling.staging import stage, stage_lookup, stage_with_metrics

# Vectors with more terms than this (8 MB) are never collected into a single row.
MAX_PANEL_TERMS = 500_000


def stage_unit_vectors(rows: DataFrame, *vector_key: str) -> DataFrame:
    """L2-normalize vectors stored as rows of ``term`` and positive ``weight``, and stage the result."""
    keyed = stage(rows).withColumn("_vector", struct(*vector_key))
    norm = sqrt(F.sum(col("weight") * col("weight"))).alias("_norm")
    norms = keyed.groupBy("_vector").agg(norm, count("*").alias("_length"))
    with_norms = lookup_join(keyed, norms, "_vector", "_length", spread_by="term")
    return stage(
        with_norms.withColumn("weight", col("weight") / col("_norm")).select(
            *rows.columns
        )
    )


def find_long_vector_candidates(left: DataFrame, right: DataFrame, n: int) -> DataFrame:
    """Return scored pairs containing the top ``n`` right ids for each left id, excluding self-matches.

    Both inputs must come from `stage_unit_vectors`. The match ranked ``n + 1`` is also included.
    """
    (left_vectors, left_load, oversized_left), (
        right_vectors,
        right_load,
        oversized_right,
    ) = (
        [_assemble_panel_vectors(left)] * 2
        if left is right
        else map(_assemble_panel_vectors, (left, right))
    )
    grid = PartitionGrid.fitting(left.sparkSession, left_load, right_load)
    # Use no leeway: completing a partial score for two long vectors costs more than skipping any term saves.
    pairs = grid.best_pairs(
        left_vectors.withColumn("price", lit(math.inf)),
        right_vectors,
        n + 1,
        math.inf,
        leeway=0,
    )

    def join_and_score(left_rows: DataFrame, right_rows: DataFrame) -> DataFrame:
        shared_terms = salted_join(
            _alias_for_side(left_rows, "left"),
            _alias_for_side(right_rows, "right"),
            "term",
        )
        return _summed(shared_terms.filter(col("left_id") != col("right_id"))).select(
            *pairs.columns
        )

    oversized_left_pairs = join_and_score(
        left.join(oversized_left, "id", "left_semi"), right
    )
    oversized_right_pairs = join_and_score(
        left.join(oversized_left, "id", "left_anti"),
        right.join(oversized_right, "id", "left_semi"),
    )
    sort_order = [quantize_score(col("score")).desc(), "right_id"]
    return top_per_group(
        pairs.union(oversized_left_pairs).union(oversized_right_pairs),
        ["left_id"],
        sort_order,
        n + 1,
    ).drop("rank")


def _assemble_panel_vectors(rows: DataFrame) -> tuple[DataFrame, int, DataFrame]:
    """Return the vectors that fit in a panel (each as its own brand), their total load, and the oversized ids."""
    fits_in_panel = col("count") <= MAX_PANEL_TERMS
    lengths, metrics = stage_with_metrics(
        rows.groupBy("id").count(), load=total_load(when(fits_in_panel, col("count")))
    )
    oversized_ids = stage_lookup(lengths.filter(~fits_in_panel).select("id"))
    entries = sort_array(collect_list(struct("term", "weight"))).alias("entries")
    vectors = rows.join(oversized_ids, "id", "left_anti").groupBy("id").agg(entries)
    projection = (
        "id",
        "id AS brand",
        "0D AS price",
        "0D AS floor",
        "entries.term AS terms",
        "entries.weight AS weights",
    )
    return vectors.selectExpr(*projection), metrics["load"], oversized_ids


def has_long_vectors(left: DataFrame, right: DataFrame) -> bool:
    """Return whether any product vector in either DataFrame satisfies `is_long_vector`."""
    return (
        left.select("terms")
        .union(right.select("terms"))
        .filter(is_long_vector())
        .count()
        > 0
    )


def score_long_vector_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Score product pairs that include a long vector and may meet the left vector's score threshold (``floor``)."""
    entries = inline(arrays_zip("terms", "weights", "reaches")).alias(
        "term", "weight", "reach"
    )
    long_left, short_left = (
        _alias_for_side(left.filter(condition).select("id", "floor", entries), "left")
        for condition in (is_long_vector(), ~is_long_vector())
    )
    long_right, all_right = (
        _alias_for_side(df.select("id", entries), "right")
        for df in (right.filter(is_long_vector()), right)
    )

    def find_candidates(left_rows: DataFrame, right_rows: DataFrame) -> DataFrame:
        joined = salted_join(
            left_rows.filter(col("left_reach") >= col("floor")), right_rows, "term"
        )
        return joined.filter(col("left_reach") * col("right_reach") >= col("floor"))

    long_left_pairs = _compute_full_scores(
        find_candidates(long_left, all_right), all_right, long_left
    )
    return long_left_pairs.union(
        _compute_full_scores(
            find_candidates(short_left, long_right), short_left, long_right
        )
    )


def _alias_for_side(rows: DataFrame, side: str) -> DataFrame:
    aliased = (
        col(name).alias(f"{side}_{name}")
        for name in ("id", "weight", "reach")
        if name in rows.columns
    )
    return rows.select(
        *aliased, "term", *(["floor"] if "floor" in rows.columns else [])
    )


def _compute_full_scores(
    pairs: DataFrame, probe_rows: DataFrame, lookup_rows: DataFrame
) -> DataFrame:
    """Compute exact scores by expanding each pair to the probe side's terms and joining them to the lookup side."""
    pairs = stage(pairs.select("left_id", "right_id").distinct())
    pair_terms = salted_join(pairs, probe_rows, probe_rows.columns[0])
    return _summed(
        pair_terms.join(lookup_rows.hint("merge"), [lookup_rows.columns[0], "term"])
    )


def _summed(shared_terms: DataFrame, *kept: str) -> DataFrame:
    score = F.sum(col("left_weight") * col("right_weight")).alias("score")
    return shared_terms.groupBy("left_id", "right_id", *kept).agg(
        score, count("*").cast("int").alias("n_shared")
    )
