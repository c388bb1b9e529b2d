"""Readers for the Parquet tables in a data directory, stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from formulary import schemas
from formulary.sources.folders import largest_file_bytes

ROW_GROUP_BYTES = 128 << 20
TABLE_SCHEMAS = {
    "shop_pages": schemas.SHOP_PAGES,
    "upload_files": schemas.UPLOAD_FILES,
    "premium_listings": schemas.PREMIUM_LISTING,
    "premium_details": schemas.PREMIUM_DETAIL,
    "budget_listings": schemas.BUDGET_LISTING,
    "budget_details": schemas.BUDGET_DETAIL,
    "catalog_drops": schemas.CATALOG_DROPS,
    "ingredient_rows": schemas.SILVER,
    "match_rows": schemas.GOLD,
    "ingredient_synonyms": schemas.INGREDIENT_SYNONYMS,
    "saved_searches": schemas.SAVED_SEARCHES,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_repartitioned(
    spark: SparkSession, data_dir: str, name: str, partition_key: str
) -> DataFrame:
    """Read any table in the data directory with enough parallelism for expensive per-row processing.

    A Parquet file with a single row group is read by one task, so a table with only a few such files
    is repartitioned across all cores by ``partition_key``. Larger tables are returned unchanged.
    """
    path = table_path(data_dir, name)
    n_cores = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    if (
        2 * len(df.inputFiles()) <= n_cores
        and largest_file_bytes(spark, path) <= ROW_GROUP_BYTES
    ):
        return df.repartition(n_cores, partition_key)
    return df
