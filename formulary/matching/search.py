"""Exact top-n similarity search for each query vector among candidates of other brands.

1. Duplicate vectors are pruned to the few that can appear in a ranking.
2. Queries and candidates are scored in `formulary.matching.panels`, unless an inverted index of cells
   would move less data, as it does when vectors are very short and few pairs share a term. In that case:
   a. Each term's *champion list*, its highest-weighted candidates, gives every query a threshold
      (``floor``): a score that enough eligible candidates are guaranteed to reach.
   b. If those thresholds leave too many candidates, a few that share the query's top terms are scored
      in full, and the threshold is raised to the n-th best of their scores.
   c. A query is posted only to the terms where it can still reach its threshold, and scored there.
3. Optionally, queries with too few matches are padded with zero-score candidates.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    get,
    greatest,
    inline,
    lit,
    log2,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from formulary.functions.vectors import (
    dot_product,
    explode_weights,
    approx_term_frequency,
    quantize_score,
    vector_fingerprint,
    with_suffix_norms,
)
from formulary.matching.cells import (
    SCORE_TOLERANCE,
    Step,
    is_long_vector,
    build_top_term_postings,
    post_to_terms,
    posting_cost,
)
from formulary.matching.kernel import best_eligible
from formulary.matching.long_vectors import score_long_vector_pairs
from formulary.matching.panels import (
    PartitionGrid,
    best_pairs_from_partitions,
    stage_partitions,
    total_load,
)
from formulary.matching.tiles import estimate_tiled_postings, score_cross_pairs
from formulary.scaling.ranking import Order, top_per_group
from formulary.scaling.skew import CountedLookup
from formulary.scaling.staging import (
    apply_bloom_filter,
    stage,
    stage_lookup,
    stage_with_metrics,
    stage_lookup_with_metrics,
)
from formulary.schemas import DOUBLE

TILE_COLUMNS = ("id", "brand", "price", "floor", "terms", "weights")
# Champions kept beyond the number of matches, in case some are identical to the query.
EXTRA_CHAMPIONS = 1
POOL_GROWTH = 8
# Duplicate groups smaller than this are cheaper to score than to prune, unless the vector is long.
DUPLICATE_GROUP_SIZE = 16
# Refining thresholds costs an extra tile pass, which pays off above this many candidates per query on average.
MAX_MET_UNTRIED = 100_000
# Refinement probes candidates that share any of this many highest-weighted terms with the query.
N_PROBE_TERMS = 3
# Sending a vector to a panel takes as long as scoring this many pairs in a tile.
COPY_COST = 120
# Assumed champion list threshold, used to estimate the cells' pair count without building them.
TYPICAL_SCORE_FLOOR = 0.5
# Fraction of a query's threshold that may come from terms whose posting lists a panel skips.
LEEWAY = 0.65


def as_queries(vectors: DataFrame, **columns: Column) -> DataFrame:
    """Project vectors to the query schema. ``id`` and ``brand`` are required.

    A match must cost less than ``price``. Matches added as padding must also have the same ``scope``.
    """
    return _select_search_columns(vectors, {"price": lit(math.inf), **columns})


def as_candidates(vectors: DataFrame, **columns: Column) -> DataFrame:
    """Project vectors to the candidate schema, like `as_queries`. Ties go to the smaller ``id``."""
    return _select_search_columns(vectors, {"price": lit(0.0), **columns})


def _select_search_columns(vectors: DataFrame, columns: dict[str, Column]) -> DataFrame:
    columns = {"scope": lit(0), **columns}
    aliased = (columns[name].alias(name) for name in ("id", "brand", "price", "scope"))
    return vectors.select(*aliased, "terms", "weights", "reaches")


def top_n_with_brand_fallback(
    df: DataFrame, group: Sequence[str], order: Order, n: int
) -> DataFrame:
    """Keep at most ``2n`` rows per group, so that the top ``n`` remain available after excluding any one brand."""
    per_brand = top_per_group(df, [*group, "brand"], order, n, "_place")
    return top_per_group(per_brand, group, order, 2 * n, "_place").drop("_place")


def _find_duplicate_groups(candidates: DataFrame) -> DataFrame:
    """Return the fingerprint (``_vector``) and ``_is_long`` flag of each duplicate group worth pruning."""
    group_counts = candidates.groupBy(
        vector_fingerprint().alias("_vector"), is_long_vector().alias("_is_long")
    ).count()
    return group_counts.filter(
        (col("count") >= DUPLICATE_GROUP_SIZE) | col("_is_long")
    ).drop("count")


def _prune_duplicate_candidates(
    candidates: DataFrame, duplicate_groups: DataFrame, n: int, is_broadcast: bool
) -> DataFrame:
    """Prune each group of identical vectors to those that can appear in any query's top ``n``."""
    keyed = candidates.drop("reaches").withColumn("_vector", vector_fingerprint())
    retained = top_n_with_brand_fallback(
        keyed.join(duplicate_groups, "_vector", "left_semi"),
        ["_vector", "price"],
        ["id"],
        n,
    )
    ungrouped = keyed.join(duplicate_groups, "_vector", "left_anti").drop("_vector")
    # A small set of duplicate groups is broadcast, so the remaining candidates need no staging.
    return with_suffix_norms(
        (ungrouped if is_broadcast else stage(ungrouped)).unionByName(
            stage(retained.drop("_vector"))
        )
    )


def _filter_by_ids(vectors: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep the vectors whose id is in ``ids``, using null-safe equality."""
    return vectors.join(ids.toDF("_id"), col("id").eqNullSafe(col("_id")), "left_semi")


def _estimate_candidate_count(floor: Column | float) -> Column:
    """Estimate how many vectors contain a term where the query's suffix norm is at least ``floor``."""

    def count_for_term(term: Column, suffix_norm: Column) -> Column:
        return when(suffix_norm >= floor, approx_term_frequency(term)).otherwise(0.0)

    return aggregate(
        zip_with("terms", "reaches", count_for_term), lit(0.0), lambda acc, x: acc + x
    )


def _extent(vectors: DataFrame, *extra_aggs: Column) -> Row:
    """Collect the vector count ``n``, total ``n_weights``, panel ``load`` and any extra aggregates."""
    length = array_size("terms")
    totals = (
        count("*").alias("n"),
        F.sum(length).alias("n_weights"),
        total_load(length).alias("load"),
    )
    return vectors.agg(*totals, *extra_aggs).fillna(0).first()


def rank_matches(pairs: DataFrame, n: int) -> DataFrame:
    """Rank the top ``n`` pairs per ``left_id`` by score rounded to nine decimal places, then by ``right_id``."""
    return top_per_group(
        pairs, ["left_id"], [quantize_score(col("score")).desc(), "right_id"], n
    )


class CandidateIndex:
    """An index of candidates that is built once and can be searched repeatedly.

    A candidate is eligible for a query if its brand differs (two nulls are equal), its price is
    lower and their score is below ``max_score``. Both sides are read several times, so stage them.
    """

    def __init__(self, candidates: DataFrame, n: int, max_score: float):
        self.n = n
        self.max_score = max_score
        duplicate_groups, metrics = stage_lookup_with_metrics(
            _find_duplicate_groups(candidates),
            n_all=count("*"),
            n_long=count_if("_is_long"),
        )
        self._given = candidates
        self.candidates = (
            _prune_duplicate_candidates(
                candidates, duplicate_groups, n, metrics["is_small"]
            )
            if metrics["n_all"]
            else candidates
        )
        self._has_long_vectors = metrics["n_long"] > 0
        self._extent = _extent(self.candidates)

    def search(self, queries: DataFrame, fill: bool = False) -> DataFrame:
        """Return each query's top eligible candidates as ``(left_id, right_id, score, rank)``.

        Zero-score candidates are ranked only if ``fill`` is set. Queries may include a ``floor`` column,
        a threshold that their lowest-ranked match is known to exceed.
        """
        if "floor" not in queries.columns:
            queries = queries.withColumn("floor", lit(0.0))
        pairs = self._contenders(queries)
        if not fill:
            return rank_matches(pairs, self.n)
        is_zero = quantize_score(col("score")) == 0
        ranked = stage(rank_matches(pairs.filter(~is_zero), self.n))
        complete_ids = ranked.filter(col("rank") == self.n).select(
            col("left_id").alias("id")
        )
        incomplete_ids, metrics = stage_lookup_with_metrics(
            queries.select("id").join(complete_ids, "id", "left_anti"), n_all=count("*")
        )
        if not metrics["n_all"]:
            return ranked
        incomplete_queries = stage(
            _filter_by_ids(queries.drop("reaches"), incomplete_ids)
        )
        first_by_id = self._first_eligible(incomplete_queries, 4 * self.n)
        return rank_matches(
            ranked.drop("rank").unionByName(first_by_id.filter(is_zero)), self.n
        )

    def search_both_ways(self, other: "CandidateIndex") -> tuple[DataFrame, DataFrame]:
        """Run `search` on the other index with all vectors of this one, and vice versa, ignoring prices.

        Both indexes must have the same settings. The two searches share their panels, unless the grid is
        so large that partitions are staged rather than replicated to each panel.
        """
        grid = PartitionGrid.fitting(
            self.candidates.sparkSession, self._extent.load, other._extent.load
        )
        if grid.is_stored:
            queries, other_queries = (
                index._given.withColumn("price", lit(math.inf))
                for index in (self, other)
            )
            return other.search(queries), self.search(other_queries)
        forward, reverse = grid.best_pairs_both_ways(
            self._priced(), other._priced(), self.n, self.max_score, LEEWAY
        )
        return rank_matches(forward, self.n), rank_matches(reverse, self.n)

    def _priced(self) -> DataFrame:
        """Return all input vectors, with the price of pruned duplicates set to infinity."""
        if self.candidates is self._given:
            return self._given
        pruned_ids = self._given.select("id").join(
            self.candidates.select("id").hint("merge"), "id", "left_anti"
        )
        marked = self._given.join(
            stage_lookup(pruned_ids.withColumn("_price", lit(math.inf))), "id", "left"
        )
        return marked.withColumn("price", coalesce("_price", "price")).drop("_price")

    def _contenders(self, queries: DataFrame) -> DataFrame:
        """Return distinct scored pairs that include every query's top positive-score matches."""
        left_stats = _extent(
            queries,
            F.sum(_estimate_candidate_count(TYPICAL_SCORE_FLOOR)).alias("n_pairs"),
        )
        right_stats = self._extent
        grid = PartitionGrid.fitting(
            queries.sparkSession, left_stats.load, right_stats.load
        )
        n_postings = estimate_tiled_postings(
            left_stats.n_weights + right_stats.n_weights, left_stats.n_pairs
        )
        if COPY_COST * grid.moved(left_stats.n, right_stats.n) <= posting_cost(
            n_postings
        ):
            return self._contenders_in_panels(queries, grid)
        return self._contenders_in_cells(queries)

    def _contenders_in_panels(
        self, queries: DataFrame, grid: PartitionGrid
    ) -> DataFrame:
        return grid.best_pairs(queries, self.candidates, self.n, self.max_score, LEEWAY)

    def _contenders_in_cells(self, queries: DataFrame) -> DataFrame:
        with_thresholds, metrics = stage_with_metrics(
            self._with_floors(queries).withColumn(
                "n_met", _estimate_candidate_count(col("floor"))
            ),
            n_long=count_if(is_long_vector()),
            meets_many=avg("n_met") > MAX_MET_UNTRIED,
        )
        if metrics["meets_many"]:
            with_thresholds = self._with_true_floors(with_thresholds)
        pairs = self._best_per_tile(
            with_thresholds, self.candidates, post_to_terms, "reaches"
        )
        return (
            self._with_long_pairs(pairs, with_thresholds)
            if self._has_long_vectors or metrics["n_long"]
            else pairs
        )

    def _champions(self) -> CountedLookup:
        """Build champion lists: the top candidates per term and price bracket, by descending weight."""
        term_weights = self.candidates.select(
            # A hash collision can only hide a champion, which lowers a threshold but never drops a match.
            xxhash64("brand").alias("brand"),
            "price",
            F.floor(log2(col("price") + 1)).alias("bracket"),
            explode_weights(),
        )
        top_weights = top_n_with_brand_fallback(
            term_weights,
            ["term", "bracket"],
            [desc("weight")],
            self.n + EXTRA_CHAMPIONS,
        )
        champion_list = sort_array(
            collect_list(struct("weight", "brand", "price")), asc=False
        )
        champions = (
            top_weights.groupBy("term", "bracket")
            .agg(champion_list.alias("champions"))
            .drop("bracket")
        )
        return CountedLookup.staged(
            champions.withColumn("uses", approx_term_frequency("term")),
            ["term"],
            "uses",
        )

    def _by_heavy_terms(
        self, queries: DataFrame, held: DataFrame, n_terms: int
    ) -> DataFrame:
        """Return each query's distinct top pairs among the ``held`` postings ``(id, cell)`` for its top terms."""
        query_postings = build_top_term_postings(queries, n_terms)
        candidate_postings = (
            apply_bloom_filter(self.candidates.drop("reaches"), held, "id")
            .join(held, "id")
            .withColumn("reach", lit(1.0))
        )
        pairs = self._best_per_tile(
            query_postings,
            candidate_postings,
            lambda postings: postings,
            "cell",
            "reach",
        ).repartition("left_id")
        return pairs.groupBy("left_id", "right_id").agg(F.max("score").alias("score"))

    def _with_long_pairs(self, pairs: DataFrame, queries: DataFrame) -> DataFrame:
        """Add the eligible pairs in which a vector is too long for the inverted index."""
        scored = (
            score_long_vector_pairs(queries, self.candidates)
            .join(
                queries.selectExpr(
                    "id AS left_id", "brand AS left_brand", "price AS left_price"
                ),
                "left_id",
            )
            .join(
                self.candidates.selectExpr("id AS right_id", "brand", "price"),
                "right_id",
            )
        )
        eligible = scored.filter(
            "NOT brand <=> left_brand AND price < left_price AND score > 0"
        )
        return pairs.union(
            eligible.filter(col("score") < self.max_score).select(*pairs.columns)
        )

    def _best_per_tile(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        build_postings: Step,
        *routing_columns: str,
    ) -> DataFrame:
        selector = partial(best_eligible, n=self.n, max_score=self.max_score)
        sides = (
            side.select(*TILE_COLUMNS, *routing_columns)
            for side in (queries, candidates.withColumn("floor", lit(0.0)))
        )
        return score_cross_pairs(*sides, selector, build_postings, score=DOUBLE)

    def _with_floors(self, queries: DataFrame) -> DataFrame:
        term_weights = queries.select(
            "id", xxhash64("brand").alias("brand"), "price", explode_weights()
        )
        # Unit vectors that differ this much in one weight cannot reach max_score.
        margin = math.sqrt(2 * max(1 + SCORE_TOLERANCE - self.max_score, 0))

        def is_guaranteed_eligible(champion: Column) -> Column:
            return (
                (champion["brand"] != col("brand"))
                & (champion["price"] < col("price"))
                & (F.abs(champion["weight"] - col("weight")) >= margin)
            )

        nth_weight = get(F.filter("champions", is_guaranteed_eligible), self.n - 1)[
            "weight"
        ]
        thresholds = (
            self._champions()
            .join(term_weights, spread_by="id")
            .groupBy("id")
            .agg(F.max(col("weight") * nth_weight).alias("certain"))
        )
        with_thresholds = queries.join(thresholds.hint("merge"), "id", "left")
        return with_thresholds.withColumn(
            "floor", greatest(col("certain") - SCORE_TOLERANCE, "floor")
        )

    def _with_true_floors(self, queries: DataFrame) -> DataFrame:
        postings = build_top_term_postings(
            self.candidates.filter(~is_long_vector()), N_PROBE_TERMS
        ).select("id", "cell", "mass")
        probe_postings = top_per_group(
            postings, ["cell"], [desc("mass"), "id"], self.n + EXTRA_CHAMPIONS
        ).select("id", "cell")
        probe_pairs = self._by_heavy_terms(
            queries, stage(probe_postings), N_PROBE_TERMS
        )
        nth_score = get(sort_array(collect_list("score"), asc=False), self.n - 1)
        thresholds = (
            probe_pairs.groupBy("left_id")
            .agg(nth_score - SCORE_TOLERANCE)
            .toDF("id", "true_floor")
        )
        with_thresholds = queries.join(thresholds.hint("merge"), "id", "left")
        return stage(
            with_thresholds.withColumn("floor", greatest("floor", "true_floor")).drop(
                "true_floor"
            )
        )

    def _first_eligible(self, queries: DataFrame, depth: int) -> DataFrame:
        """Return each query's first ``n`` eligible candidates, ordered by id rather than score.

        Scans the first ``depth`` candidates of other brands, and retries with a larger depth for the
        rare query where most of those are ineligible.
        """
        candidate_struct = struct("id", "brand", "price", "terms", "weights")
        # Each task shuffles its first rows per brand, which may be all of its rows, so omit the vector columns.
        pool_keys = top_n_with_brand_fallback(
            self.candidates.select("id", "brand", "scope"), ["scope"], ["id"], depth
        )
        pool_candidates = _filter_by_ids(
            self.candidates, stage_lookup(pool_keys.select("id"))
        )
        pools = stage_lookup(
            pool_candidates.groupBy("scope").agg(
                sort_array(collect_list(candidate_struct)).alias("pool")
            )
        )

        def score_candidate(candidate: Column) -> Column:
            score = dot_product(
                col("terms"), col("weights"), candidate["terms"], candidate["weights"]
            )
            return struct(
                candidate["id"].alias("right_id"),
                score.alias("score"),
                candidate["price"].alias("price"),
            )

        def is_eligible(pair: Column) -> Column:
            return (pair["score"] < self.max_score) & (pair["price"] < col("price"))

        scanned = F.slice(
            F.filter(
                "pool", lambda candidate: ~candidate["brand"].eqNullSafe(col("brand"))
            ),
            1,
            depth,
        )
        results = queries.join(pools, "scope").select(
            *queries.columns,
            (array_size(scanned) == depth).alias("has_more"),
            F.slice(
                F.filter(transform(scanned, score_candidate), is_eligible), 1, self.n
            ).alias("found"),
        )
        needs_retry = col("has_more") & (array_size("found") < self.n)
        results, metrics = stage_with_metrics(results, n_open=count_if(needs_retry))
        pairs = (
            results.filter(~needs_retry)
            .select(col("id").alias("left_id"), inline("found"))
            .drop("price")
        )
        if not metrics["n_open"]:
            return pairs
        retry_queries = results.filter(needs_retry).select(*queries.columns)
        return pairs.unionByName(
            self._first_eligible(retry_queries, depth * POOL_GROWTH)
        )


class StoredIndex(CandidateIndex):
    """A `CandidateIndex` for repeated searches. Partitions are staged once, so no grid reshuffles the candidates."""

    def __init__(self, candidates: DataFrame, n: int, max_score: float):
        super().__init__(candidates, n, max_score)
        self._parts = PartitionGrid.fitting(
            candidates.sparkSession, 0, self._extent.load
        ).stored_candidates(self.candidates)

    def _contenders_in_panels(
        self, queries: DataFrame, grid: PartitionGrid
    ) -> DataFrame:
        return best_pairs_from_partitions(
            stage_partitions(queries, False, grid.n_left),
            self._parts,
            self.n,
            self.max_score,
            LEEWAY,
        )
