"""Jobs that extract bronze files from a stored crawl."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, struct

from formulary import schemas
from formulary.operators import extraction
from formulary.operators.catalog import merge_listing_detail
from formulary.operators.crawl_reports import (
    extraction_outcomes,
    subcategory_counts,
    is_successful_detail,
)
from formulary.scaling.staging import spread, stage, stage_with_count
from formulary.sources import bronze
from formulary.sources.versions import VersionedTable

log = logging.getLogger(__name__)

# An interrupted run has to reprocess at most this many page files.
PAGE_FILES_PER_BATCH = 10_000
LOGGED_SUBCATEGORIES = 50


@dataclass(frozen=True)
class ListingReport:
    """Listing extraction result: the written records, with source page and position, and their counts."""

    records: DataFrame
    n_records: int
    by_subcategory: DataFrame | None = None


@dataclass(frozen=True)
class DetailReport:
    """Detail extraction result: the written records, with source page, and the path of the URLs to retry."""

    records: DataFrame
    n_ok: int
    n_failed: int
    failed_urls_path: str


def _read_pages(spark: SparkSession, path: str) -> DataFrame:
    return spread(spark.read.schema(schemas.SHOP_PAGES).parquet(path))


def extract_premium_listings(
    spark: SparkSession, pages_path: str, output_path: str
) -> ListingReport:
    """Overwrite the premium listing file with one record per product card."""
    cards = extraction.extract_listing_cards(_read_pages(spark, pages_path))
    records, n_records = stage_with_count(extraction.deduplicate_page_records(cards))
    bronze.write_bronze_csv(records, output_path, bronze.PREMIUM_LISTING)
    log.info("wrote %d premium listing records to %s", n_records, output_path)
    return ListingReport(records, n_records)


def extract_budget_listings(
    spark: SparkSession, pages_path: str, output_path: str
) -> ListingReport:
    """Overwrite the budget listing file with one record per product tile."""
    tiles = extraction.extract_listing_tiles(_read_pages(spark, pages_path))
    records, n_records = stage_with_count(extraction.deduplicate_page_records(tiles))
    bronze.write_bronze_csv(records, output_path, bronze.BUDGET_LISTING)
    counts = subcategory_counts(records)
    top_subcategories = dict(
        counts.orderBy(desc("n_products")).take(LOGGED_SUBCATEGORIES)
    )
    log.info(
        "wrote %d budget listing records to %s, most of them in %s",
        n_records,
        output_path,
        top_subcategories,
    )
    return ListingReport(records, n_records, counts)


def extract_premium_details(
    spark: SparkSession, pages_path: str, output_path: str, state_path: str
) -> DetailReport:
    """Write the premium detail file, checkpointing to ``state_path`` so a restart skips unchanged files."""
    extract = extraction.extract_ingredient_pages
    return _extract_details(
        spark, pages_path, output_path, state_path, extract, bronze.PREMIUM_DETAIL
    )


def extract_budget_details(
    spark: SparkSession, pages_path: str, output_path: str, state_path: str
) -> DetailReport:
    """Write the budget detail file, checkpointing to ``state_path`` so a restart skips unchanged files."""
    extract = extraction.extract_product_pages
    return _extract_details(
        spark, pages_path, output_path, state_path, extract, bronze.BUDGET_DETAIL
    )


def _extract_details(
    spark: SparkSession,
    pages_path: str,
    output_path: str,
    state_path: str,
    extract: Callable[[DataFrame], DataFrame],
    bronze_format: bronze.BronzeFormat,
) -> DetailReport:
    records = stage(
        extraction.deduplicate_page_records(
            _extract_incrementally(spark, pages_path, state_path, extract)
        )
    )
    bronze.write_bronze_csv(records, output_path, bronze_format)
    failed_urls_path = f"{state_path}/failed_urls"
    bronze.write_csv(
        records.filter(~is_successful_detail()).select("url"), failed_urls_path
    )
    _, n_ok, n_failed = extraction_outcomes(records).first()
    log.info(
        "%s pages: %d read, %d failed and listed in %s",
        bronze_format.source,
        n_ok,
        n_failed,
        failed_urls_path,
    )
    return DetailReport(records, n_ok, n_failed, failed_urls_path)


def _file_identity() -> Column:
    return struct(
        *(f"_metadata.file_{name}" for name in ("path", "size", "modification_time"))
    ).alias("file")


def _extract_incrementally(
    spark: SparkSession,
    pages_path: str,
    state_path: str,
    extract: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Extract records from new or modified files. Stale records from modified or deleted files are excluded."""
    pages = (
        spark.read.schema(schemas.SHOP_PAGES)
        .parquet(pages_path)
        .select("*", _file_identity())
    )
    current_files = stage(
        spark.read.format("binaryFile").load(pages_path).select(_file_identity())
    )

    def extract_batch(files: DataFrame, batch_pages: DataFrame) -> DataFrame:
        # The left join keeps one row for a file with no records, which marks it as processed.
        records = extract(spread(batch_pages)).join(
            batch_pages.select("page_id", "file").distinct(), "page_id"
        )
        return files.join(records, "file", "left")

    processed = VersionedTable(
        spark,
        f"{state_path}/finished_files",
        extract_batch(current_files, pages).schema,
    )
    while True:
        pending_files = current_files.join(
            processed.read_all(), "file", "left_anti"
        ).take(PAGE_FILES_PER_BATCH)
        if pending_files:
            in_batch = col("file.file_path").isin(
                [row.file.file_path for row in pending_files]
            )
            processed.write(
                extract_batch(current_files.filter(in_batch), pages.filter(in_batch))
            )
        if len(pending_files) < PAGE_FILES_PER_BATCH:
            return (
                processed.read_all()
                .join(current_files, "file", "left_semi")
                .drop("file")
                .dropna(subset="page_id")
            )


def write_merged_budget(
    listings: DataFrame, details: DataFrame, output_path: str
) -> DataFrame:
    """Overwrite the merged budget file used for upload, then read it back and return it."""
    merged = merge_listing_detail(listings, details)
    bronze.write_csv(merged, output_path, bronze.BUDGET_MERGED.separator)
    return bronze.read_csv(
        listings.sparkSession, output_path, bronze.BUDGET_MERGED.separator
    )
