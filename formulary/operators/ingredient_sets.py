"""Ingredient co-occurrence and frequent itemset mining.

Itemsets are counted level by level, and only frequent ones are extended (Apriori; Agrawal and Srikant,
VLDB 1994). FP-growth is unsuitable because it has no limit on itemset size: one popular formula of
thirty ingredients has a billion frequent subsets.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from formulary.operators.weights import build_term_lookup, aggregate_per_product
from formulary.scaling.skew import repartition_fixed
from formulary.scaling.staging import stage, stage_with_count, stage_lookup

STARTS_PER_BASKET = 64


def ingredient_cooccurrence(silver: DataFrame, min_products: int = 5) -> DataFrame:
    """Return the ingredient pairs found in at least ``min_products`` products, with their ``lift``."""
    product_ingredients, n_products = stage_with_count(
        aggregate_per_product(silver, [], collect_set("ingredient").alias("names"))
    )
    ingredient_rows = product_ingredients.select(
        "product_id", explode("names").alias("ingredient")
    )
    doc_freqs = ingredient_rows.groupBy("ingredient").agg(
        count("*").alias("doc_freq"), lit(min_products).alias("needed")
    )
    term_lookup = build_term_lookup(
        doc_freqs.filter(col("doc_freq") >= col("needed")), "ingredient"
    )
    baskets = _build_baskets(term_lookup.join(ingredient_rows, spread_by="product_id"))
    pairs = _filter_by_min_support(
        _extend_itemsets(_seed_itemsets(baskets, "a"), "b"), ["a", "b"]
    )

    for item_column in ("a", "b"):
        item_details = term_lookup.table.select(
            "term", struct("ingredient", "doc_freq")
        ).toDF(item_column, f"item_{item_column}")
        pairs = pairs.join(item_details, item_column)
    first = least("item_a", "item_b")
    second = greatest("item_a", "item_b")
    return pairs.select(
        first["ingredient"].alias("ingredient_a"),
        second["ingredient"].alias("ingredient_b"),
        col("n_products").alias("n_both"),
        first["doc_freq"].alias("n_a"),
        second["doc_freq"].alias("n_b"),
    ).withColumn(
        "lift",
        col("n_both") * float(n_products) / (col("n_a").cast("double") * col("n_b")),
    )


def frequent_ingredient_sets(
    silver: DataFrame, min_percent: int = 1, min_products: int = 5, max_size: int = 4
) -> DataFrame:
    """Return each shop's itemsets of two to ``max_size`` ingredients that meet the minimum support."""
    product_ingredients = stage(
        aggregate_per_product(
            silver, ["source"], collect_set("ingredient").alias("names")
        )
    )
    # One row per shop, so it is safe to broadcast.
    shop_thresholds = product_ingredients.groupBy("source").agg(
        count("*").alias("shop_size"),
        greatest(ceil(count("*") * min_percent / 100), lit(min_products)).alias(
            "needed"
        ),
    )
    ingredient_rows = product_ingredients.select(
        "product_id", "source", explode("names").alias("ingredient")
    )
    doc_freqs = ingredient_rows.groupBy("source", "ingredient").agg(
        count("*").alias("doc_freq")
    )
    frequent_items = doc_freqs.join(broadcast(shop_thresholds), "source").filter(
        col("doc_freq") >= col("needed")
    )
    term_lookup = build_term_lookup(frequent_items, "source", "ingredient")

    item_columns, levels = ["item_1"], []
    occurrences = _seed_itemsets(
        stage(
            _build_baskets(term_lookup.join(ingredient_rows, spread_by="product_id"))
        ),
        item_columns[0],
    )
    for size in range(2, max_size + 1):
        item_columns = [*item_columns, f"item_{size}"]
        occurrences = _extend_itemsets(occurrences, item_columns[-1])
        frequent_itemsets = stage_lookup(
            _filter_by_min_support(occurrences, item_columns)
        )
        occurrences = occurrences.join(frequent_itemsets, item_columns, "left_semi")
        levels.append(
            frequent_itemsets.select(array(*item_columns).alias("terms"), "n_products")
        )

    members = (
        reduce(DataFrame.union, levels)
        .withColumn("term", explode("terms"))
        .join(term_lookup.table, "term")
    )
    by_itemset = members.groupBy("source", "shop_size", "terms", "n_products")
    return by_itemset.agg(collect_list("ingredient").alias("names")).select(
        "source",
        array_join(sort_array("names"), "|").alias("ingredient_set"),
        array_size("names").alias("set_size"),
        "n_products",
        (col("n_products") / col("shop_size")).alias("support"),
    )


def _build_baskets(product_terms: DataFrame) -> DataFrame:
    """Return the distinct lists of frequent terms, sorted rarest first, each with its product count.

    Itemsets are seeded only from a basket's first ``STARTS_PER_BASKET`` terms. A long list is therefore
    expanded into several suffix baskets at increasing offsets, which tasks can process in parallel.
    """
    term_lists = product_terms.groupBy("product_id", "needed").agg(
        sort_array(collect_list("term")).alias("terms")
    )
    distinct_lists = term_lists.groupBy("terms", "needed").agg(
        count("*").alias("n_copies")
    )
    start_positions = sequence(lit(1), array_size("terms"), lit(STARTS_PER_BASKET))
    baskets = distinct_lists.withColumn("start", explode(start_positions)).select(
        F.slice("terms", col("start"), array_size("terms")).alias("terms"),
        "needed",
        "n_copies",
    )
    return repartition_fixed(baskets, "terms")


def _seed_itemsets(baskets: DataFrame, place: str) -> DataFrame:
    """Emit a 1-itemset occurrence for each of a basket's first ``STARTS_PER_BASKET`` terms."""
    seeds = baskets.select(
        "*", posexplode(F.slice("terms", 1, STARTS_PER_BASKET)).alias("n_passed", place)
    )
    return seeds.withColumn("n_passed", col("n_passed") + 1)


def _extend_itemsets(occurrences: DataFrame, place: str) -> DataFrame:
    """Extend each itemset occurrence by one item, emitting a row for every later term in its basket."""
    remaining_terms = F.slice("terms", col("n_passed") + 1, array_size("terms"))
    extended = occurrences.select(
        "*", posexplode(remaining_terms).alias("n_skipped", place)
    )
    return extended.withColumn("n_passed", col("n_passed") + col("n_skipped") + 1).drop(
        "n_skipped"
    )


def _filter_by_min_support(
    occurrences: DataFrame, item_columns: list[str]
) -> DataFrame:
    support_counts = occurrences.groupBy(*item_columns).agg(
        F.sum("n_copies").alias("n_products"), F.max("needed").alias("needed")
    )
    return support_counts.filter(col("n_products") >= col("needed")).drop("needed")
