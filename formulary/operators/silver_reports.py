"""Per-source reports on a silver table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    try_divide,
    when,
    xxhash64,
)

from formulary.functions.text import brand_key
from formulary.operators.weights import (
    collect_ingredient_positions,
    aggregate_per_product,
)
from formulary.scaling.staging import stage_with_metrics
from formulary.schemas import BUDGET, PREMIUM

# A HyperLogLog sketch with 2^13 registers has a standard error of about 1.1 percent.
SKETCH_LG_CONFIG_K = 13


def ingredient_shop_contrast(silver: DataFrame) -> DataFrame:
    """Compare each ingredient's frequency and average position between premium and budget products."""
    filters = {source: col("source") == source for source in (PREMIUM, BUDGET)}
    counts = {source: count_if(condition) for source, condition in filters.items()}
    products, totals = stage_with_metrics(
        aggregate_per_product(silver, ["source"], collect_ingredient_positions()),
        **counts,
    )
    return (
        products.select("source", inline("cells"))
        .groupBy("ingredient")
        .agg(
            *(counts[source].alias(f"n_{source}") for source in filters),
            *(
                try_divide(counts[source], lit(totals[source])).alias(f"{source}_share")
                for source in filters
            ),
            *(
                avg(when(filters[source], col("position"))).alias(f"{source}_position")
                for source in filters
            ),
        )
    )


def approx_brand_profile(silver: DataFrame) -> DataFrame:
    """Count rows per source and brand, and estimate distinct products and ingredients with mergeable HLL sketches."""

    def estimate_distinct(column: str) -> Column:
        # Hash first so that empty strings, which the sketch would ignore, are counted.
        return hll_sketch_estimate(hll_sketch_agg(xxhash64(column), SKETCH_LG_CONFIG_K))

    return (
        silver.dropna(subset="brand")
        .groupBy("source", brand_key("brand").alias("brand"))
        .agg(
            count("*").alias("n_rows"),
            estimate_distinct("product_id").alias("n_products"),
            estimate_distinct("ingredient").alias("n_ingredients"),
        )
    )
