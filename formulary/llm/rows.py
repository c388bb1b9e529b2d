"""Helpers for computing per-row decisions on compact keys and joining them back to the full rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    struct,
    xxhash64,
)

from formulary.scaling.staging import stage_lookup_with_metrics


def row_key(*columns: Column | str) -> Column:
    """Return a non-null 96-bit hash that identifies a row by content, so IDs may be null or duplicated."""
    return struct(xxhash64(*columns).alias("high"), F.hash(*columns).alias("low"))


def select_keyed_texts(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_columns``, plus a `row_key` computed over all of them."""
    columns = ["doc_id", "text", *extra_columns]
    return documents.select(*columns, row_key(*columns).alias("row_key"))


def replicate_rows(
    documents: DataFrame, decisions: DataFrame, n_copies: Column, *extra_columns: str
) -> DataFrame:
    """Return ``n_copies`` copies of each document, preserving all columns.

    ``decisions`` has one row per document, with the ``row_key`` computed by `select_keyed_texts` for the
    same ``extra_columns``. ``n_copies`` is an aggregate expression over each key's decisions. Rows that
    share a key are deduplicated before replication.
    """
    copy_counts = decisions.groupBy("row_key").agg(
        n_copies.cast("int").alias("n_copies"), count("*").alias("n_rows")
    )
    copy_counts, metrics = stage_lookup_with_metrics(
        copy_counts.filter("n_copies > 0"), n_shared=count_if(col("n_rows") > 1)
    )
    join_key = row_key("doc_id", "text", *extra_columns).alias("row_key")
    selected = documents.select(join_key, struct("*").alias("row")).join(
        copy_counts, "row_key"
    )
    if metrics["n_shared"]:
        selected = selected.filter("n_rows = 1").union(
            selected.filter("n_rows > 1").dropDuplicates(["row_key"])
        )
    return selected.select("row", explode(sequence(lit(1), "n_copies"))).select("row.*")
