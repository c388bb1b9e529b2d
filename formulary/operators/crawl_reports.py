"""Reports on crawl progress, pending URLs and the reconciliation of listings with details."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    date_from_unix_date,
    floor,
    inline,
    lit,
    struct,
    trim,
    unix_seconds,
    when,
    window,
)

from formulary.functions.text import brand_key, has_text, null_if_empty, strip
from formulary.operators.catalog import Bronze, union_sources
from formulary.operators.extraction import DETAIL_FIELDS

SECONDS_PER_DAY = 86_400


def is_successful_detail() -> Column:
    """Return whether a detail record has a brand, product name or ingredient text."""
    return has_text("brand") | has_text("product_name") | has_text("ingredients")


def url_worklist(bronze: Bronze) -> DataFrame:
    """Return the ``source`` and stripped ``url`` of every listing row with a URL, including duplicates."""
    return bronze.listings().withColumn("url", strip("url")).filter(col("url") != "")


def extraction_outcomes(details: DataFrame) -> DataFrame:
    """Return a single row with the total, successful and failed detail record counts."""
    return details.agg(
        count("*").alias("n_total"),
        count_if(is_successful_detail()).alias("n_ok"),
        count_if(~is_successful_detail()).alias("n_failed"),
    )


def subcategory_counts(budget_listings: DataFrame) -> DataFrame:
    """Count the listing rows in each subcategory."""
    return budget_listings.groupBy("subcategory").agg(count("*").alias("n_products"))


def _aggregate_by_url(
    listings: DataFrame, details: DataFrame, *aggregates: Column
) -> DataFrame:
    """Count listing and detail rows per source and non-empty URL. A union needs one shuffle and no join."""
    combined = union_sources({"listing": listings, "detail": details}, "side").filter(
        col("url") != ""
    )
    return combined.groupBy("source", "url").agg(
        count_if(col("side") == "listing").alias("n_listing"),
        count_if(col("side") == "detail").alias("n_detail"),
        *aggregates,
    )


def pending_detail_urls(bronze: Bronze) -> DataFrame:
    """Return the listed URLs without a successful detail record, for a restarted crawl to fetch."""
    listing_urls = url_worklist(bronze).withColumn("is_done", lit(False))
    attempts = bronze.details(*DETAIL_FIELDS).select(
        "source", strip("url").alias("url"), is_successful_detail().alias("is_done")
    )
    url_stats = _aggregate_by_url(
        listing_urls, attempts, bool_or("is_done").alias("is_done")
    )
    return url_stats.filter((col("n_listing") > 0) & ~col("is_done")).select(
        "source",
        "url",
        when(col("n_detail") == 0, "never_fetched").otherwise("failed").alias("reason"),
        col("n_listing").alias("n_listed"),
        col("n_detail").alias("n_attempts"),
    )


def listing_detail_reconciliation(bronze: Bronze) -> DataFrame:
    """Report the listing-to-detail join cardinality and any brand conflict for each URL."""
    normalized_columns = {
        "url": trim("url"),
        "brand": null_if_empty(brand_key(strip("brand"))),
    }
    url_stats = _aggregate_by_url(
        bronze.listings("brand").withColumns(normalized_columns),
        bronze.details("brand").withColumns(normalized_columns),
        (~F.min("brand").eqNullSafe(F.max("brand"))).alias("brand_conflict"),
    )
    n_joined = col("n_listing") * col("n_detail")
    status = (
        when(col("n_detail") == 0, "no_detail")
        .when(col("n_listing") == 0, "no_listing")
        .when(n_joined == 1, "one_to_one")
        .otherwise("multiplied")
    )
    return url_stats.select(
        "source",
        "url",
        "n_listing",
        "n_detail",
        n_joined.alias("n_joined"),
        status.alias("status"),
        "brand_conflict",
    )


def field_coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the non-null rate of each string field, per table of extracted records and UTC day.

    A day-over-day decrease indicates a page layout that the field's selectors do not match.
    """
    day = date_from_unix_date(
        floor(unix_seconds("fetched_at") / SECONDS_PER_DAY).cast("int")
    )

    def count_non_nulls(table: DataFrame) -> DataFrame:
        fields = [name for name, dtype in table.dtypes if dtype == "string"]
        counts = array(
            *(
                struct(lit(name).alias("field"), count(name).alias("n_filled"))
                for name in fields
            )
        )
        daily_counts = table.groupBy(day.alias("day")).agg(
            count("*").alias("n_records"), counts.alias("counts")
        )
        return daily_counts.select("day", inline("counts"), "n_records")

    coverage = union_sources(
        {name: count_non_nulls(table) for name, table in tables.items()}, "table_name"
    )
    return coverage.withColumn("share", col("n_filled") / col("n_records"))


def crawl_health(details: DataFrame) -> DataFrame:
    """Count product pages by outcome, per source and hour. ``details`` needs an ``is_error`` column."""
    is_error = col("is_error")
    has_ingredients = col("ingredients").isNotNull()
    hourly_counts = details.groupBy("source", window("fetched_at", "1 hour")).agg(
        count("*").alias("n_pages"),
        count_if(is_error).alias("n_errors"),
        count_if(~is_error & ~is_successful_detail()).alias("n_no_data"),
        count_if(is_successful_detail() & ~has_ingredients).alias("n_no_ingredients"),
        count_if(has_ingredients).alias("n_complete"),
    )
    return hourly_counts.withColumn("window", col("window.start")).withColumnRenamed(
        "window", "hour_start"
    )
