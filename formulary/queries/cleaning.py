"""Queries on the bronze tables and the bronze-to-silver transformation."""

from pyspark.sql import DataFrame, SparkSession

from formulary.operators import catalog, listings, quality
from formulary.plans import layers
from formulary.plans.crawl import write_merged_budget
from formulary.plans.refresh import Warehouse
from formulary.queries.inputs import bronze_tables, raw_ingredient_lists
from formulary.schemas import SILVER
from formulary.sources.folders import unique_scratch_path
from formulary.sources.layers import read_layer
from formulary.sources.tables import read_table


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bronze tables as CSV, run the silver job on those files, and return the silver table."""
    warehouse = Warehouse(unique_scratch_path(spark, "warehouse"))
    warehouse.bronze.write(bronze_tables(spark, data_dir))
    layers.bronze_to_silver(spark, warehouse.bronze, warehouse.silver)
    return read_layer(spark, warehouse.silver, SILVER)


def check_bronze_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each bronze table and flag low counts that may indicate an incomplete crawl."""
    return quality.check_inputs(vars(bronze_tables(spark, data_dir)))


def merge_listing_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the budget shop's listings and details as one merged file, and return it."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("budget_listings", "budget_details")
    )
    return write_merged_budget(*tables, unique_scratch_path(spark, "bronze"))


def conform_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform both shops' products to a common schema with numeric prices."""
    return catalog.conform_catalog(bronze_tables(spark, data_dir))


def split_ingredient_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw ingredient list into numbered tokens, before cleaning."""
    return catalog.explode_pieces(raw_ingredient_lists(spark, data_dir), "ingredients")


def tokenize_ingredient_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each raw ingredient list into cleaned ingredient names and their positions."""
    tokens = catalog.explode_ingredients(
        raw_ingredient_lists(spark, data_dir), "ingredients"
    )
    return tokens.select("source", "url", "ingredient", "position")


def missing_ingredient_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per shop, the products dropped because they have no usable ingredient list."""
    return quality.missing_ingredient_report(bronze_tables(spark, data_dir))


def dropped_token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the tokens dropped during tokenization, with the reasons."""
    return quality.dropped_token_report(raw_ingredient_lists(spark, data_dir))


def price_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report price strings that fail to parse or may be parsed incorrectly."""
    table_names = ("premium_listings", "budget_listings", "budget_details")
    return quality.price_parse_audit(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def unit_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the shops' prices per litre or kilogram, by category."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("premium_listings", "budget_listings")
    )
    return listings.unit_price_comparison(*tables)


def premium_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and size of discounts off the recommended price for each premium brand."""
    return listings.premium_discounts(read_table(spark, data_dir, "premium_listings"))


def best_rated_per_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-rated budget products per subcategory, among those with enough reviews."""
    return listings.best_rated_per_subcategory(
        read_table(spark, data_dir, "budget_listings")
    )


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group identifiers that refer to the same budget product across subcategories and relaunches."""
    return listings.product_identity_groups(
        read_table(spark, data_dir, "budget_listings")
    )
