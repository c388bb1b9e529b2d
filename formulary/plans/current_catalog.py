"""Maintain a catalog table with one row per offer ever seen by upserting incoming batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    lit,
    sort_array,
    trim,
)
from pyspark.sql.types import ArrayType

from formulary.operators.history import OFFER_KEY, OFFER_FIELDS
from formulary.scaling.ranking import last_per_group
from formulary.schemas import DATE, LONG, TEXT, make_schema
from formulary.sources.partitioned import DEFAULT_BUCKETS, KeyedTable

STORED_OFFER = make_schema(
    **dict.fromkeys([*OFFER_KEY, *OFFER_FIELDS], TEXT),
    drop_date=DATE,
    record_id=LONG,
    drop_dates=ArrayType(DATE),
)
_RECENCY_ORDER = ("drop_date", "record_id")


def upsert_offers(
    batch: DataFrame, path: str, n_buckets: int = DEFAULT_BUCKETS
) -> None:
    """Upsert a batch of offers, rewriting only the affected buckets.

    Each offer keeps its latest record and the set of its snapshot dates. The merge is idempotent and
    independent of batch order, so an interrupted run can safely be retried.
    """
    # Records without a URL are not offers, but their dates are still needed, so they share one row per source.
    keyed = batch.withColumn("url", coalesce(trim("product_url"), lit("")))
    value_cols = [*OFFER_FIELDS, *_RECENCY_ORDER]
    updates = last_per_group(
        keyed,
        OFFER_KEY,
        _RECENCY_ORDER,
        value_cols,
        collect_set("drop_date").alias("drop_dates"),
    )
    all_dates = sort_array(array_distinct(flatten(collect_list("drop_dates")))).alias(
        "drop_dates"
    )
    KeyedTable(batch.sparkSession, path, STORED_OFFER, OFFER_KEY, n_buckets).merge(
        updates,
        lambda stored, new: last_per_group(
            stored.unionByName(new), OFFER_KEY, _RECENCY_ORDER, value_cols, all_dates
        ),
    )


def read_current_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Return the latest values for every offer, marked ``active`` if it is in its source's latest snapshot."""
    stored = KeyedTable(spark, path, STORED_OFFER, OFFER_KEY).read()
    # One row per source, so it is small enough to broadcast.
    latest_per_source = stored.groupBy("source").agg(
        F.max("drop_date").alias("newest_drop")
    )
    offers = stored.filter(col("url") != "").join(
        broadcast(latest_per_source), "source"
    )
    return offers.select(
        *OFFER_KEY,
        *OFFER_FIELDS,
        array_min("drop_dates").alias("first_drop"),
        col("drop_date").alias("last_drop"),
        array_size("drop_dates").alias("n_drops"),
        (col("drop_date") == col("newest_drop")).alias("active"),
    )
