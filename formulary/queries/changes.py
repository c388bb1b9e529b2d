"""Queries on week-over-week catalog changes."""

from pyspark.sql import DataFrame, SparkSession

from formulary.operators import history
from formulary.plans.current_catalog import upsert_offers, read_current_catalog
from formulary.queries.inputs import catalog_drop_batches
from formulary.sources.folders import unique_scratch_path
from formulary.sources.tables import read_table


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the snapshots into a catalog table one batch at a time, and return the result."""
    path = unique_scratch_path(spark, "catalog")
    for batch in catalog_drop_batches(spark, data_dir):
        upsert_offers(batch, path)
    return read_current_catalog(spark, path)


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offers added, removed or changed between consecutive snapshots."""
    return history.snapshot_changes(read_table(spark, data_dir, "catalog_drops"))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each offer's price history as intervals of constant price."""
    return history.price_history(read_table(spark, data_dir, "catalog_drops"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate price quantiles per source and week."""
    return history.price_quantiles(read_table(spark, data_dir, "catalog_drops"))


def reformulation_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weeks in which an ingredient list changed substantively."""
    return history.reformulation_events(read_table(spark, data_dir, "catalog_drops"))


def match_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each premium offer's best match per week and when that match changed."""
    return history.match_churn(read_table(spark, data_dir, "catalog_drops"))
