"""Match premium and budget products by the cosine similarity of their ingredient vectors.

``vectors`` is always the result of `formulary.operators.weights.formula_vectors`.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, inline, lit, struct

from formulary.functions.prices import price_difference
from formulary.functions.text import brand_key
from formulary.functions.vectors import with_suffix_norms
from formulary.matching.approximate import ApproximateIndex, Approximation
from formulary.matching.search import CandidateIndex, as_candidates, as_queries
from formulary.matching.threshold import lowest_score_rounding_to, similar_pairs
from formulary.operators.weights import (
    PRODUCT_FIELDS,
    formula_vectors,
    collect_ingredient_positions,
    aggregate_per_product,
)
from formulary.scaling.ranking import first_per_group, with_sort_key
from formulary.scaling.skew import size_aware_join
from formulary.scaling.staging import (
    small_file_splits,
    apply_bloom_filter,
    stage,
    stage_lookup,
)
from formulary.schemas import BUDGET, GOLD, PREMIUM

DISPLAY_FIELDS = ("product_name", "brand", "price_eur", "url")
# Tie-break order for equal scores when product ids are arbitrary.
OFFER_FIRST_FIELDS = ("url", "product_name", "brand", "price_eur")


@dataclass(frozen=True)
class MatchRules:
    """Settings for selecting and ranking matches.

    Attributes:
        n: number of matches per product.
        max_score: pairs at or above this score are excluded as the same formula sold in both shops.
        fill: whether to fill the remaining ranks with candidates that share no terms with the query.
        tie_order: fields used to break score ties, nulls last, before falling back to the product id.
        approximation: enables approximate search, which may miss pairs that share none of their top-weighted terms.
    """

    n: int = 3
    max_score: float = 0.9999
    fill: bool = True
    tie_order: tuple[str, ...] = ()
    approximation: Approximation | None = None


DEFAULT_MATCH_RULES = MatchRules()


def filter_by_source(vectors: DataFrame, source: str) -> DataFrame:
    """Return the products from the given source."""
    return vectors.filter(col("source") == source)


def rank_candidates(
    queries: DataFrame, candidates: DataFrame, rules: MatchRules, **columns: Column
) -> DataFrame:
    """Rank candidates from other brands for each query, returning ``(left_id, right_id, score, rank)``."""
    id_col = col("product_id")
    if rules.tie_order:
        # Every posting includes its id, so sort once and encode the tie-break fields as a single numeric key.
        order = [*map(asc_nulls_last, rules.tie_order), "product_id"]
        candidates = with_suffix_norms(
            with_sort_key(candidates.drop("reaches"), order, "tie_key")
        )
        queries = queries.withColumn("tie_key", lit(0).cast("bigint"))
        id_col = struct("tie_key", "product_id")
    columns = {"id": id_col, "brand": brand_key("brand"), **columns}
    index_args = as_candidates(candidates, **columns), rules.n, rules.max_score
    index = (
        ApproximateIndex(*index_args, rules.approximation)
        if rules.approximation
        else CandidateIndex(*index_args)
    )
    ranked = index.search(as_queries(queries, **columns), rules.fill)
    if rules.tie_order:
        ranked = ranked.withColumns(
            {side: col(side)["product_id"] for side in ("left_id", "right_id")}
        )
    return ranked


def top_matches(
    vectors: DataFrame, rules: MatchRules = DEFAULT_MATCH_RULES, **columns: Column
) -> DataFrame:
    """Return the most similar budget products from other brands for each premium product."""
    return rank_candidates(
        filter_by_source(vectors, PREMIUM),
        filter_by_source(vectors, BUDGET),
        rules,
        **columns,
    )


def attach_product_details(
    pairs: DataFrame, products: DataFrame, fields: Sequence[str] = DISPLAY_FIELDS
) -> DataFrame:
    """Join both products' fields as ``left_*`` and ``right_*``. Pairs may be heavily skewed to one budget product."""

    def select_details(side: str, source: str) -> DataFrame:
        prefixed_cols = (col(name).alias(f"{side}_{name}") for name in fields)
        return filter_by_source(products, source).select(
            col("product_id").alias(f"{side}_id"), *prefixed_cols
        )

    pairs = size_aware_join(
        pairs, select_details("right", BUDGET), "right_id", keep_unmatched=True
    )
    return pairs.join(select_details("left", PREMIUM), "left_id", "left")


def attach_match_details(
    ranked: DataFrame, products: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Join product fields to a ranking. Most budget products are unmatched, so a Bloom filter prunes them first."""
    ranked = stage(ranked)
    matched = apply_bloom_filter(
        filter_by_source(products, BUDGET),
        ranked.select(col("right_id").alias("product_id")),
        "product_id",
    )
    return attach_product_details(
        ranked, filter_by_source(products, PREMIUM).unionByName(matched), fields
    )


def with_similarity(pairs: DataFrame) -> DataFrame:
    """Add ``cosine_similarity``, the score rounded to four decimal places for publication."""
    return pairs.withColumn("cosine_similarity", F.round("score", 4))


def build_gold(
    silver: DataFrame,
    rules: MatchRules = DEFAULT_MATCH_RULES,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Build the gold table: one row per premium product and rank, with both products' fields.

    If ``scope`` columns are given, each group is matched as a separate catalog and the output includes them.
    """
    vectors = formula_vectors(silver, scope=scope)
    ranked = top_matches(vectors, rules, scope=struct(*scope) if scope else lit(0))
    gold = with_similarity(
        attach_match_details(ranked, vectors, [*DISPLAY_FIELDS, *scope])
    )
    return gold.select(
        *GOLD.names, *(col(f"left_{name}").alias(name) for name in scope)
    )


def drop_relisted_products(silver: DataFrame) -> DataFrame:
    """Deduplicate products by source and URL, keeping the smallest id. Products without a URL are all kept."""
    with small_file_splits(silver.sparkSession):
        products = stage(
            aggregate_per_product(
                silver, PRODUCT_FIELDS, collect_ingredient_positions()
            )
        )
    offers = products.dropna(subset="url").select("source", "url", "product_id")
    first_offers = first_per_group(
        offers, ["source", "url"], ["product_id"], ["product_id"]
    )
    duplicate_ids = stage_lookup(
        offers.select("product_id").subtract(
            first_offers.select("product_id").hint("merge")
        )
    )
    deduplicated = products.join(duplicate_ids, "product_id", "left_anti")
    return deduplicated.select("product_id", *PRODUCT_FIELDS, inline("cells"))


def cosine_similarity_join(vectors: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return all premium-budget pairs whose score, rounded to nine decimal places, meets the threshold."""
    return _cross_shop_pairs(vectors, lowest_score_rounding_to(threshold))


def identical_products(
    vectors: DataFrame, min_score: float = DEFAULT_MATCH_RULES.max_score
) -> DataFrame:
    """Return the pairs excluded from ranking as identical formulas, with ``same_brand`` and ``price_gap``."""
    pairs = attach_product_details(
        _cross_shop_pairs(vectors, min_score), vectors, ["brand", "price_eur"]
    )
    return pairs.select(
        "left_id",
        "right_id",
        "score",
        brand_key("left_brand")
        .eqNullSafe(brand_key("right_brand"))
        .alias("same_brand"),
        price_difference(col("left_price_eur"), col("right_price_eur")).alias(
            "price_gap"
        ),
    )


def _cross_shop_pairs(vectors: DataFrame, min_score: float) -> DataFrame:
    keyed = vectors.withColumnRenamed("product_id", "id")
    return similar_pairs(
        filter_by_source(keyed, PREMIUM), filter_by_source(keyed, BUDGET), min_score
    )


def cheaper_alternatives(
    vectors: DataFrame, n: int = DEFAULT_MATCH_RULES.n
) -> DataFrame:
    """Return up to ``n`` of the most similar lower-priced budget products for each premium product."""
    priced = vectors.filter(col("price_eur") > 0)
    ranked = top_matches(priced, MatchRules(n=n, fill=False), price=col("price_eur"))
    savings = col("left_price_eur") - col("right_price_eur")
    enriched = attach_match_details(ranked, priced, ["price_eur"])
    return enriched.select(
        "left_id", "rank", "right_id", "score", savings.alias("savings")
    )


def premium_lookalikes(vectors: DataFrame) -> DataFrame:
    """Return the most similar premium product for each budget product, flagging ``mutual`` best matches."""
    budget = filter_by_source(vectors, BUDGET)
    columns = {"id": col("product_id"), "brand": brand_key("brand")}
    premium_index, budget_index = (
        CandidateIndex(as_candidates(side, **columns), 1, DEFAULT_MATCH_RULES.max_score)
        for side in (filter_by_source(vectors, PREMIUM), budget)
    )
    premium_matches, budget_matches = premium_index.search_both_ways(budget_index)
    backward = budget_matches.select(
        col("left_id").alias("right_id"), col("right_id").alias("left_id"), "score"
    )
    forward = premium_matches.select("left_id", "right_id", "rank")
    return (
        budget.select(col("product_id").alias("right_id"))
        .join(backward, "right_id", "left")
        .join(forward, ["right_id", "left_id"], "left")
        .select("right_id", "left_id", "score", col("rank").isNotNull().alias("mutual"))
    )
