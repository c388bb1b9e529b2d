"""Data quality checks and reports on data dropped during cleaning."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    array_size,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    greatest,
    inline,
    length,
    lit,
    max_by,
    replace,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from formulary.errors import EmptyTableError
from formulary.functions.ingredients import (
    DEFAULT_TOKEN_RULES,
    TokenRules,
    clean_tokens,
    dropped_tokens,
    ingredient_names,
    list_pieces,
)
from formulary.functions.prices import price_parse_status
from formulary.operators.catalog import Bronze, conform_catalog, union_sources
from formulary.operators.weights import PRODUCT_FIELDS, ingredient_frequencies
from formulary.schemas import BUDGET, PREMIUM

# An input with fewer rows probably comes from an incomplete crawl.
MIN_EXPECTED_ROWS = 100
PRODUCT_CHECKS = ("bad_positions", "conflicting_fields", "broken_ingredient")


def check_inputs(
    tables: Mapping[str, DataFrame], min_rows: int = MIN_EXPECTED_ROWS
) -> DataFrame:
    """Return ``n_rows`` for each input, with a ``few_rows`` flag for counts below ``min_rows``."""
    counts = {name: df.agg(count("*").alias("n_rows")) for name, df in tables.items()}
    return union_sources(counts, "input").withColumn(
        "few_rows", col("n_rows") < min_rows
    )


def check_not_empty(df: DataFrame, description: str) -> None:
    """Raise `EmptyTableError` if the DataFrame is empty."""
    if df.isEmpty():
        raise EmptyTableError(f"{description} is empty")


def check_products(silver: DataFrame) -> DataFrame:
    """Return each product's distinct ``rows``, its `PRODUCT_CHECKS` flags, and ``quarantined`` if any check fails.

    A valid product has each position from 1 to its ingredient count exactly once, consistent fields across
    its rows, and no ingredient name shorter than three characters or with unbalanced parentheses.
    """
    rows = collect_set(struct(*PRODUCT_FIELDS, "ingredient", "position")).alias("rows")
    products = silver.groupBy("product_id").agg(rows, count("*").alias("n_rows"))

    def is_malformed(name: Column) -> Column:
        len_without_open, len_without_close = (
            length(replace(name, lit(paren))) for paren in "()"
        )
        return (length(name) < 3) | (len_without_open != len_without_close)

    n_ingredients = array_size(array_distinct("rows.ingredient"))
    fields = transform("rows", lambda row: row.dropFields("ingredient", "position"))
    checks = (
        sort_array("rows.position") != sequence(lit(1), n_ingredients),
        array_min(fields) != array_max(fields),
        exists("rows.ingredient", is_malformed),
    )
    checked = products.withColumns(
        {"n_ingredients": n_ingredients, **dict(zip(PRODUCT_CHECKS, checks))}
    )
    return checked.withColumn("quarantined", greatest(*PRODUCT_CHECKS))


def missing_ingredient_report(
    bronze: Bronze, rules: TokenRules = DEFAULT_TOKEN_RULES
) -> DataFrame:
    """Count the products dropped at each step between bronze and silver, per source."""
    has_names = array_size(ingredient_names("ingredients_raw", rules)) > 0
    status = (
        when(col("ingredients_raw").isNull(), "missing")
        .when(has_names, "product")
        .otherwise("no_tokens")
    )
    sources = bronze.premium_listings.sparkSession.range(1).select(
        explode(lit([PREMIUM, BUDGET]))
    )
    labeled = (
        conform_catalog(bronze)
        .select("source", status.alias("kind"))
        .union(bronze.listings().select("source", lit("listing")))
        .union(bronze.details().select("source", lit("detail")))
        .union(sources.withColumn("kind", lit("shop")))
    )
    kinds_by_metric = {
        "n_listing_rows": ["listing"],
        "n_detail_rows": ["detail"],
        "n_entries": ["missing", "no_tokens", "product"],
        "n_missing": ["missing"],
        "n_no_tokens": ["no_tokens"],
        "n_products": ["product"],
    }
    counts = (
        count_if(col("kind").isin(kinds)).alias(name)
        for name, kinds in kinds_by_metric.items()
    )
    return labeled.groupBy("source").agg(*counts)


def price_parse_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count ``price`` values by table and parse outcome, with examples, to surface lost or misparsed prices."""
    prices = union_sources(
        {name: df.select("price") for name, df in tables.items()}, "table_name"
    )
    # Prices have low cardinality, so aggregating first leaves few strings to classify.
    counts = (
        prices.groupBy("table_name", "price")
        .count()
        .withColumn("outcome", price_parse_status(col("price")))
    )
    return counts.groupBy("table_name", "outcome").agg(
        F.sum("count").alias("n_rows"),
        F.min(when(col("outcome") != "missing", col("price"))).alias("example"),
    )


def dropped_token_report(
    details: DataFrame, rules: TokenRules = DEFAULT_TOKEN_RULES
) -> DataFrame:
    """Count occurrences and distinct URLs per dropped token and reason, to help tune the token rules."""
    tokens = details.select(
        "url", clean_tokens(list_pieces("ingredients")).alias("tokens")
    )
    dropped = tokens.select("url", inline(dropped_tokens(col("tokens"), rules)))
    return dropped.groupBy("reason", "token").agg(
        count("*").alias("n_dropped"), count_distinct("url").alias("n_urls")
    )


def layer_profile(silver: DataFrame) -> DataFrame:
    """Return exact row, product and ingredient counts per source, plus an ``all`` total."""

    def count_by_value(column: str) -> DataFrame:
        per_source = silver.groupBy("source", column).count()
        with_rollup = per_source.withColumn(
            "source", explode(array("source", lit("all")))
        )
        return (
            with_rollup.groupBy("source", column)
            .agg(F.sum("count").alias("n_rows"))
            .drop(column)
        )

    # Separate aggregations reduce the data before the shuffle; one with two distinct counts would not.
    counts = union_sources(
        {name: count_by_value(name) for name in ("product_id", "ingredient")}, "kind"
    )
    total_placeholder = silver.sparkSession.range(1).select(
        lit("total"), lit("all"), lit(0)
    )
    return (
        counts.union(total_placeholder)
        .groupBy("source")
        .agg(
            F.sum(when(col("kind") == "product_id", col("n_rows")).otherwise(0)).alias(
                "n_rows"
            ),
            count_if(col("kind") == "product_id").alias("n_products"),
            count_if(col("kind") == "ingredient").alias("n_ingredients"),
        )
    )


def matrix_sparsity(silver: DataFrame) -> DataFrame:
    """Return the weight matrix's shape and percentage of zeros. An ingredient in every product has zero weight."""
    by_doc_freq = ingredient_frequencies(silver).groupBy("doc_freq")
    histogram = by_doc_freq.agg(
        count("*").alias("n"), F.sum("n_first").alias("n_first")
    )
    n_products = F.sum("n_first")
    n_zero_idf = when(
        F.max("doc_freq") == n_products, max_by("n", "doc_freq")
    ).otherwise(0)
    shape = histogram.agg(
        n_products.alias("n_products"),
        F.sum("n").alias("n_ingredients"),
        (F.sum(col("doc_freq") * col("n")) - n_zero_idf * n_products).alias(
            "n_nonzero"
        ),
    ).fillna(0)
    n_cells = col("n_products").cast("double") * col("n_ingredients")
    return shape.withColumn(
        "pct_zero", 100 * (1 - try_divide(col("n_nonzero"), n_cells))
    )
