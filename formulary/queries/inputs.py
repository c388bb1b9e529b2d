"""Input readers shared by several queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from formulary.operators.catalog import Bronze
from formulary.operators.weights import formula_vectors
from formulary.scaling.staging import spread
from formulary.sources.landing import split_by_arrival
from formulary.sources.tables import read_table

N_BATCHES = 2


def bronze_tables(spark: SparkSession, data_dir: str) -> Bronze:
    """Read the listing and detail tables of both shops."""
    table_names = (
        "premium_listings",
        "premium_details",
        "budget_listings",
        "budget_details",
    )
    return Bronze(*(read_table(spark, data_dir, name) for name in table_names))


def raw_ingredient_lists(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Return ``source``, ``url``, ``ingredients`` and any ``extra_cols`` for every detail record."""
    return spread(bronze_tables(spark, data_dir).details("ingredients", *extra_cols))


def silver_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver table for per-product processing, repartitioning by product if it has too few splits."""
    return spread(read_table(spark, data_dir, "ingredient_rows"), "product_id")


def silver_vectors(
    spark: SparkSession, data_dir: str, fields: Sequence[str]
) -> DataFrame:
    """Return each product's ingredient vector along with the given ``fields``."""
    return formula_vectors(silver_rows(spark, data_dir), fields)


def catalog_drop_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Split the catalog drops into batches ordered by arrival time."""
    return [
        *map(
            spread,
            split_by_arrival(
                read_table(spark, data_dir, "catalog_drops"), "arrived_at", N_BATCHES
            ),
        )
    ]


def page_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Split the stored pages into batches ordered by fetch time."""
    return [
        *map(
            spread,
            split_by_arrival(
                read_table(spark, data_dir, "shop_pages"), "fetched_at", N_BATCHES
            ),
        )
    ]


def upload_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Split the uploaded files into batches ordered by upload time."""
    return split_by_arrival(
        read_table(spark, data_dir, "upload_files"), "uploaded_at", N_BATCHES
    )
