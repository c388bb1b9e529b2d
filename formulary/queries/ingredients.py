"""Queries on the products, ingredients and weights of the silver table."""

from pyspark.sql import DataFrame, SparkSession

from formulary.operators import (
    ingredient_sets,
    quality,
    silver_reports,
    spellings,
    weights,
)
from formulary.plans import quarantine
from formulary.queries.inputs import silver_rows
from formulary.sources.folders import unique_scratch_path
from formulary.sources.tables import read_table, table_path


def layer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, products and ingredients per shop and overall."""
    return quality.layer_profile(read_table(spark, data_dir, "ingredient_rows"))


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension, with one row of descriptive attributes per product."""
    return weights.product_dimension(silver_rows(spark, data_dir))


def ingredient_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inverse document frequency (IDF) of each ingredient."""
    return weights.ingredient_idf(read_table(spark, data_dir, "ingredient_rows"))


def product_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's position-weighted unit vector, as one row per ingredient."""
    return weights.product_vectors(silver_rows(spark, data_dir))


def matrix_sparsity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape and sparsity of the weight matrix."""
    return quality.matrix_sparsity(read_table(spark, data_dir, "ingredient_rows"))


def ingredient_shop_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ingredient's frequency and list position between the two shops."""
    return silver_reports.ingredient_shop_contrast(silver_rows(spark, data_dir))


def approx_brand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate product and ingredient counts per brand."""
    return silver_reports.approx_brand_profile(
        read_table(spark, data_dir, "ingredient_rows")
    )


def ingredient_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring ingredients and their lift."""
    return ingredient_sets.ingredient_cooccurrence(silver_rows(spark, data_dir))


def frequent_ingredient_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent ingredient itemsets in each shop's formulas."""
    return ingredient_sets.frequent_ingredient_sets(silver_rows(spark, data_dir))


def ingredient_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest synonym entries for rare names that are one edit away from a common name."""
    return spellings.ingredient_spelling_variants(
        read_table(spark, data_dir, "ingredient_rows")
    )


def apply_synonym_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the ingredient lists with the user's synonym dictionary."""
    synonyms = read_table(spark, data_dir, "ingredient_synonyms")
    return spellings.apply_synonym_dictionary(silver_rows(spark, data_dir), synonyms)


def quarantine_silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the silver table into valid and quarantined products, and return each product's check results."""
    output_paths = unique_scratch_path(spark, "clean"), unique_scratch_path(
        spark, "quarantine"
    )
    return quarantine.quarantine_silver_products(
        spark, table_path(data_dir, "ingredient_rows"), *output_paths
    )
