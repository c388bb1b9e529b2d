"""Build TF-IDF ingredient vectors from silver rows.

Ingredients are listed in descending order of concentration, so each is weighted by ``idf / position``,
which favors rare ingredients listed early. With a ``scope`` column, such as a snapshot date, each of
its values is treated as a separate catalog.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    inline,
    lit,
    log,
    posexplode,
    sort_array,
    sqrt,
    struct,
    zip_with,
)

from formulary.functions.vectors import (
    NORM_GUARD,
    squared_norm,
    generate_term_id,
    with_suffix_norms,
)
from formulary.scaling.ranking import first_per_group
from formulary.scaling.skew import CountedLookup
from formulary.scaling.staging import small_file_splits, stage

PRODUCT_FIELDS = ("source", "brand", "product_name", "price_eur", "url")
# Default for ingredients whose position is missing or unparseable.
UNKNOWN_POSITION = 999


def effective_position() -> Column:
    """Return the ``position`` column with nulls replaced by `UNKNOWN_POSITION`."""
    return coalesce(col("position"), lit(UNKNOWN_POSITION))


def aggregate_per_product(
    df: DataFrame, fields: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per ``product_id``, with ``fields`` from its first ingredient row and any aggregates."""
    if not fields:
        return df.groupBy("product_id").agg(*aggregates)
    position_order = [col("position").isNull(), "position", "ingredient"]
    return first_per_group(df, ["product_id"], position_order, fields, *aggregates)


def collect_ingredient_positions() -> Column:
    """Collect distinct ``(ingredient, position)`` pairs as ``cells``, for use with `aggregate_per_product`."""
    return collect_set(struct("ingredient", "position")).alias("cells")


def product_dimension(silver: DataFrame) -> DataFrame:
    """Return one row per product with its descriptive fields and distinct ingredient count."""
    return aggregate_per_product(
        silver,
        PRODUCT_FIELDS,
        array_size(collect_set("ingredient")).alias("n_ingredients"),
    )


def count_document_frequencies(
    occurrences: DataFrame, scope: Sequence[str], is_first: Column
) -> DataFrame:
    """Count the lists that contain each ingredient (``doc_freq``) and those that start with it (``n_first``).

    Every list has exactly one first element, so summing ``n_first`` gives the product count without a
    second pass over the rows.
    """
    counts = count("*").alias("doc_freq"), count_if(is_first).alias("n_first")
    return occurrences.groupBy(*scope, "ingredient").agg(*counts)


def ingredient_frequencies(silver: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Apply `count_document_frequencies` to silver rows, counting duplicates once. Shuffles one row per product."""
    products = silver.groupBy("product_id", *scope).agg(
        sort_array(collect_set("ingredient")).alias("names")
    )
    occurrences = products.select(
        *scope, posexplode("names").alias("place", "ingredient")
    )
    return count_document_frequencies(occurrences, scope, col("place") == 0)


def with_idf(frequencies: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Add ``n_products`` and unsmoothed ``idf`` to the result of `count_document_frequencies`, which is read twice."""
    totals = frequencies.groupBy(*scope).agg(F.sum("n_first").alias("n_products"))
    with_totals = (
        frequencies.join(totals, [*scope])
        if scope
        else frequencies.withColumn("n_products", totals.scalar())
    )
    return with_totals.drop("n_first").withColumn("idf", _idf(col("n_products")))


def _idf(n_products: Column) -> Column:
    return log(n_products / col("doc_freq"))


def ingredient_idf(silver: DataFrame) -> DataFrame:
    """Compute ``doc_freq`` and ``idf`` for each ingredient across both sources."""
    return with_idf(stage(ingredient_frequencies(silver))).drop("n_products")


def build_term_lookup(frequencies: DataFrame, *key_cols: str) -> CountedLookup:
    """Build a staged lookup that assigns each key a ``term`` id, ascending from rare to common."""
    return CountedLookup.staged(
        _with_term_numbers(frequencies, key_cols), key_cols, "doc_freq"
    )


def _with_term_numbers(frequencies: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Add ``term`` ids without a global sort: search is exact for any term order and fast for an approximate one."""
    return frequencies.sortWithinPartitions(*key_cols).withColumn(
        "term", generate_term_id("doc_freq")
    )


def build_vocabulary(silver: DataFrame, scope: Sequence[str] = ()) -> CountedLookup:
    """Build a staged lookup with the ``doc_freq``, ``idf`` and ``term`` id of every ingredient."""
    key_cols = [*scope, "ingredient"]
    terms = _with_term_numbers(ingredient_frequencies(silver, scope), key_cols)
    with small_file_splits(silver.sparkSession):
        if scope:
            return CountedLookup.staged(
                with_idf(stage(terms), scope), key_cols, "doc_freq"
            )
        lookup = CountedLookup.staged(
            terms, key_cols, "doc_freq", n_products=F.sum("n_first")
        )
    idf = _idf(lit(lookup.measured["n_products"]))
    return replace(lookup, table=lookup.table.drop("n_first").withColumn("idf", idf))


def attach_idf(df: DataFrame, vocabulary: CountedLookup) -> DataFrame:
    """Join each row to its ingredient's IDF. Out-of-vocabulary ingredients have no weight and are dropped."""
    return vocabulary.join_long_tailed(df, spread_by="product_id")


def tfidf_weights(df: DataFrame) -> DataFrame:
    """Add ``tf``, the reciprocal of the position, and ``tfidf``."""
    return df.withColumn("tf", 1 / effective_position()).withColumn(
        "tfidf", col("tf") * col("idf")
    )


def l2_normalize(df: DataFrame) -> DataFrame:
    """Add ``weight``, the ``tfidf`` scaled so that each product vector has unit L2 norm."""
    norm = sqrt(
        F.sum(col("tfidf") * col("tfidf")).over(Window.partitionBy("product_id"))
    )
    return df.withColumn("weight", col("tfidf") / (norm + NORM_GUARD))


def distinct_ingredient_positions(silver: DataFrame) -> DataFrame:
    """Return distinct ``(product_id, ingredient, position)`` rows, partitioned by product for downstream steps."""
    return aggregate_per_product(silver, [], collect_ingredient_positions()).select(
        "product_id", inline("cells")
    )


def weighted_rows(silver: DataFrame, vocabulary: CountedLookup) -> DataFrame:
    """Return one row per product and ingredient, with ``position``, ``weight`` and the intermediate TF-IDF columns."""
    return l2_normalize(
        tfidf_weights(attach_idf(distinct_ingredient_positions(silver), vocabulary))
    )


def product_vectors(silver: DataFrame) -> DataFrame:
    """Return the sparse weight matrix, with one row per product and ingredient."""
    weighted = weighted_rows(silver, build_vocabulary(silver))
    return weighted.select("product_id", "ingredient", "tf", "idf", "tfidf", "weight")


def pack_vectors(df: DataFrame) -> DataFrame:
    """Convert each ``entries`` array of ``(term, value)`` to a unit vector for search, and stage the result."""
    other_cols = [name for name in df.columns if name != "entries"]
    ordered = df.withColumn("entries", sort_array("entries"))
    with_norm = ordered.withColumn(
        "_norm", sqrt(squared_norm("entries.value")) + NORM_GUARD
    )
    # array_repeat stops the optimizer from inlining the norm and recomputing it for every element.
    norms = array_repeat("_norm", array_size("entries"))
    weights = zip_with("entries.value", norms, lambda value, norm: value / norm)
    normalized = with_norm.select(
        *other_cols, col("entries.term").alias("terms"), weights.alias("weights")
    )
    return with_suffix_norms(stage(normalized))


def formula_vectors(
    silver: DataFrame,
    fields: Sequence[str] = PRODUCT_FIELDS,
    scope: Sequence[str] = (),
    vocabulary: CountedLookup | None = None,
) -> DataFrame:
    """Build a staged table with one row per product: its fields, ``terms``, ``weights`` and ``reaches``.

    Pass another catalog's ``vocabulary`` to weight these products by that catalog's IDF values.
    """
    if vocabulary is None:
        vocabulary = build_vocabulary(silver, scope)
    weighted = tfidf_weights(attach_idf(silver, vocabulary))
    entries = collect_set(struct("term", col("tfidf").alias("value"))).alias("entries")
    with small_file_splits(silver.sparkSession):
        return pack_vectors(aggregate_per_product(weighted, [*scope, *fields], entries))
