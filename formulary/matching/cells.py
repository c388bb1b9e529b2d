"""Candidate generation: group vectors into cells keyed by their first shared terms.

Terms are numbered from the rarest to the most common. A vector's *suffix norm* (``reach``) at a term is
the norm of its weights from that term on. Two vectors whose first shared term is ``t`` score at most the
product of their suffix norms at ``t`` (Anastasiu and Karypis, "L2AP", ICDE 2014). A vector therefore gets
a *posting* only for terms where its suffix norm meets the score threshold (``floor``). This prunes common
terms: nearly every product contains water, but very few are indexed under it.

The postings of one term form a *cell*, whose pair count grows quadratically with the catalog. Oversized
cells (``is_crowded``) are therefore split recursively on the next term that two vectors share. Skipped
terms no longer count towards the suffix norm, so most pairs never appear together in any subcell.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    array_size,
    arrays_zip,
    bit_get,
    coalesce,
    col,
    count,
    element_at,
    explode,
    expr,
    inline,
    lit,
    shiftrightunsigned,
    sort_array,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
)

from formulary.scaling.skew import CountedLookup
from formulary.scaling.staging import stage, stage_with_size_check

Step = Callable[[DataFrame], DataFrame]

CELL_KEY = ("branch", "cell")
# Each posting holds a copy of its vector, so the cost of indexing a vector is quadratic in its length.
# Longer vectors, which no real label produces, are indexed as one row per weight by `formulary.matching.long_vectors`.
MAX_CARRIED_TERMS = 2048
# Bounds are relaxed by this much to allow for both rounding error and ties at nine decimal places.
SCORE_TOLERANCE = 2e-9
# Measured costs of shuffling a posting, setting up a tile, and attempting to split a posting, in units of scored pairs.
POSTING_COST = 120
TILE_COST = 7000
SPLIT_COST = 1000
# Run another round of splitting only if oversized cells hold more than this fraction of all pairs.
MIN_CROWDED_SHARE = 0.3
# Join sides. Left vectors are compared with right vectors; in a self-join, vectors are on both sides.
LEFT, BOTH, RIGHT = -1, 0, 1
# Terms on a cell's split path are renumbered downwards from this value, so that they sort after all other terms.
_END = 2**63 - 1


def is_long_vector() -> Column:
    """Return whether a vector has too many terms to be copied into each of its postings."""
    return array_size("terms") > MAX_CARRIED_TERMS


def posting_cost(n_postings: float) -> float:
    """Estimate the cost of shuffling ``n_postings`` postings, in units of scored pairs."""
    return POSTING_COST * n_postings


def post_to_terms(vectors: DataFrame) -> DataFrame:
    """Return one row per vector and ``cell`` where ``reach`` is positive and meets ``floor``, skipping long vectors."""
    postings = vectors.filter(~is_long_vector()).select(
        "*", inline(arrays_zip("terms", "reaches")).alias("cell", "reach")
    )
    return postings.filter("reach >= floor AND reach > 0")


def top_weighted_terms(n_terms: int) -> Column:
    """Return a vector's top ``n_terms`` terms by positive weight, as an array of ``(weights, terms)``."""
    by_weight = sort_array(arrays_zip("weights", "terms"), asc=False)
    return F.filter(F.slice(by_weight, 1, n_terms), lambda entry: entry["weights"] > 0)


def build_top_term_postings(vectors: DataFrame, n_terms: int) -> DataFrame:
    """Return one row per vector and non-empty subset of its top terms, with ``mass``, ``norm`` and ``is_deepest``."""
    bitmasks = explode(expr("sequence(0, shiftleft(1, array_size(heavy)) - 1)"))
    exploded = (
        vectors.withColumn("heavy", top_weighted_terms(n_terms))
        .withColumn("subset", bitmasks)
        .filter("subset > 0")
    )
    subsets = exploded.withColumn(
        "chosen", F.filter("heavy", lambda _, index: bit_get("subset", index) == 1)
    )
    return subsets.select(
        *vectors.columns,
        # These cell ids are negative, so each cell emits all its pairs, which are deduplicated downstream.
        (-1 - shiftrightunsigned(xxhash64(sort_array("chosen.terms")), 1)).alias(
            "cell"
        ),
        lit(1.0).alias("reach"),
        aggregate("chosen.weights", lit(0.0), lambda acc, weight: acc + weight).alias(
            "mass"
        ),
        sqrt(
            aggregate(
                "chosen.weights", lit(0.0), lambda acc, weight: acc + weight * weight
            )
        ).alias("norm"),
        (array_size("chosen") == array_size("heavy")).alias("is_deepest"),
    )


def posting_norm_bound() -> Column:
    """Return a right posting's suffix norm or, for other postings, the minimum suffix norm a match must have."""
    return when(col("side") == RIGHT, col("reach")).otherwise(
        try_divide("floor", "reach")
    )


def find_candidate_cells(postings: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Return the cells in which a pair may meet its score threshold, with aggregates over their postings."""
    cells = postings.groupBy(*CELL_KEY).agg(
        count("*").alias("n_uses"),
        F.min(when(col("side") != RIGHT, posting_norm_bound())).alias("needed"),
        F.max(when(col("side") != LEFT, col("reach"))).alias("offered"),
        *agg_exprs,
    )
    return cells.filter("n_uses > 1 AND offered >= needed")


def build_balanced_postings(
    vectors: DataFrame, build_postings: Step, estimate_costs: Step
) -> tuple[DataFrame, float]:
    """Build postings and split oversized cells while that lowers the cost. Top-term cells are never split.

    Returns the pruned postings, each with its vector and its cell's statistics, and the total load of all cells.
    ``estimate_costs`` must return the result of `find_candidate_cells` with ``n_pairs``, ``n_postings`` and
    ``load`` for each cell. A cell's ``path`` lists the terms of its ancestors, and ``branch`` is a hash of them.
    """
    root_columns = {
        "branch": lit(0).cast("long"),
        "path": array().cast("array<long>"),
        "held": lit(0.0),
    }
    roots = build_postings(vectors).withColumns(root_columns)
    levels = []
    cells = _stage_cells(estimate_costs(roots).withColumn("is_crowded", _is_crowded(0)))
    while cells.measured["crowded_pairs"] > MIN_CROWDED_SHARE * cells.measured["pairs"]:
        parents = (
            _with_vectors(_prune_postings(levels[-1], cells), vectors)
            if levels
            else _prune_postings(roots, cells)
        )
        children = _split(parents.filter("is_crowded"), len(levels))
        candidate_cells = CountedLookup.staged(
            find_candidate_cells(children), CELL_KEY, "n_uses"
        )
        levels.append(
            stage(_prune_postings(children, candidate_cells).select(*children.columns))
        )
        cells = _stage_cells(
            _split_cells_if_cheaper(
                cells.table, estimate_costs(levels[-1]), len(levels) - 1
            )
        )

    postings = _prune_postings(roots, cells)
    if levels:
        subcell_postings = _with_vectors(
            _prune_postings(reduce(DataFrame.union, levels), cells), vectors
        )
        postings = postings.unionByName(subcell_postings)
    return postings, cells.measured["load"]


def _prune_postings(postings: DataFrame, cells: CountedLookup) -> DataFrame:
    can_match = when(
        col("side") == RIGHT, posting_norm_bound() >= col("needed")
    ).otherwise(posting_norm_bound() <= col("offered"))
    return cells.join(postings, spread_by="id").filter(can_match)


def _split(postings: DataFrame, depth: int) -> DataFrame:
    """Split each cell into subcells by re-indexing its vectors on their subsequent terms.

    Most of the new postings have no candidate match, so vectors are omitted to reduce shuffle size.
    ``held`` is the sum of squared weights of the path terms, which every pair in the subcell shares. The
    cell's own term represents the last subcell, which covers pairs that share no other term.
    """
    last_cell = _END - depth - 1
    is_cell_term = col("term") == col("cell")
    cell_term_weight = element_at(
        "weights", array_position("terms", col("cell")).cast("int")
    )
    parents = postings.select(
        *("id", "side", "own_load", "cell", "terms", "reaches"),
        when(col("side") == RIGHT, col("needed") - SCORE_TOLERANCE)
        .otherwise(col("floor"))
        .alias("floor"),
        xxhash64(*CELL_KEY).alias("branch"),
        array_append("path", col("cell")).alias("path"),
        (col("held") + cell_term_weight**2).alias("held"),
    )
    exploded = parents.select(
        "*", inline(arrays_zip("terms", "reaches")).alias("term", "rest")
    )
    children = exploded.filter(col("term").between(col("cell"), last_cell)).withColumns(
        {
            "cell": when(is_cell_term, last_cell).otherwise(col("term")),
            "reach": sqrt(
                col("held")
                + when(is_cell_term, 0.0).otherwise(col("rest") * col("rest"))
            ),
        }
    )
    return children.filter("reach >= floor AND reach > 0").drop(
        "terms", "reaches", "term", "rest"
    )


def _with_vectors(postings: DataFrame, vectors: DataFrame) -> DataFrame:
    """Join postings to their vectors, numbering path terms last so that the first shared term still owns a pair."""

    def renumber_term(term: Column) -> Column:
        position = array_position("path", term)
        return when(position > 0, _END - position).otherwise(term)

    joined = postings.join(
        vectors.drop("floor", "own_load").hint("merge"), ["id", "side"]
    )
    return joined.withColumn("terms", transform("terms", renumber_term))


def _split_cells_if_cheaper(
    cells: DataFrame, subcells: DataFrame, depth: int
) -> DataFrame:
    """Replace each oversized cell with its subcells if their total cost is lower.

    Splitting can cost more, because variants of the same formula are paired in every subcell.
    """
    cost = col("n_pairs") + POSTING_COST * col("n_postings") + TILE_COST
    cells = cells.withColumn("whole", xxhash64(*CELL_KEY))
    subcells = subcells.withColumn("whole", col("branch"))
    savings = (
        cells.filter("is_crowded")
        .select("whole", cost.alias("saved"))
        .union(subcells.select("whole", -cost))
    )
    cells_to_split = (
        savings.groupBy("whole").agg(F.sum("saved").alias("saved")).filter("saved > 0")
    )
    unsplit_cells = cells.join(cells_to_split, "whole", "left_anti").withColumn(
        "is_crowded", lit(False)
    )
    new_cells = subcells.join(cells_to_split, "whole", "left_semi").withColumn(
        "is_crowded", _is_crowded(depth + 1)
    )
    return unsplit_cells.unionByName(new_cells).drop("whole")


def _is_crowded(depth: int) -> Column:
    is_splittable = col("cell").between(0, _END - depth - 1)
    return is_splittable & (col("n_pairs") > SPLIT_COST * col("n_postings"))


def _stage_cells(cells: DataFrame) -> CountedLookup:
    metric_columns = {
        "pairs": "n_pairs",
        "crowded_pairs": when(col("is_crowded"), col("n_pairs")),
        "load": "load",
    }
    totals = {
        name: coalesce(F.sum(column), lit(0.0))
        for name, column in metric_columns.items()
    }
    cells, metrics = stage_with_size_check(cells, all_uses=F.sum("n_uses"), **totals)
    return CountedLookup(cells, CELL_KEY, "n_uses", metrics)
