"""Job that quarantines invalid products before scoring."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, inline

from formulary import schemas
from formulary.operators.quality import PRODUCT_CHECKS, check_products
from formulary.scaling.skew import repartition_by_row_count
from formulary.scaling.staging import stage_with_metrics
from formulary.sources import layers
from formulary.sources.folders import overwrite_writer

log = logging.getLogger(__name__)


def quarantine_silver_products(
    spark: SparkSession,
    silver_path: str,
    clean_path: str,
    quarantine_path: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Split a silver table into valid and quarantined products, and return each product's check results.

    The distinct rows of valid products overwrite the clean table, which keeps the silver schema.
    Those of invalid products overwrite the quarantine table, as Parquet with the check columns added.
    """
    silver = layers.read_layer(spark, silver_path, schemas.SILVER, file_format)
    n_rows = silver.count()
    checked = check_products(repartition_by_row_count(silver, n_rows, "product_id"))
    products, metrics = stage_with_metrics(checked, n_broken=count_if("quarantined"))
    # Size partitions by row count, because each task sorts all its rows by source before writing.
    valid = repartition_by_row_count(
        products.filter("NOT quarantined"), n_rows, "product_id"
    )
    layers.write_silver(
        valid.select("product_id", inline("rows")), clean_path, file_format
    )
    invalid = products.filter("quarantined").select(
        "product_id", inline("rows"), *PRODUCT_CHECKS
    )
    overwrite_writer(invalid, quarantine_path).parquet(quarantine_path)
    log.info(
        "set %d products of %s aside in %s",
        metrics["n_broken"],
        silver_path,
        quarantine_path,
    )
    return products.drop("rows")
