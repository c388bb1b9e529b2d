"""Queries on stored pages, uploads and crawl progress."""

from pyspark.sql import DataFrame, SparkSession

from formulary.operators import crawl_reports, extraction
from formulary.operators.catalog import union_sources
from formulary.operators.uploads import read_uploads
from formulary.plans import crawl, uploads
from formulary.queries.inputs import bronze_tables
from formulary.scaling.staging import spread
from formulary.schemas import BUDGET, PREMIUM
from formulary.sources.folders import unique_scratch_path
from formulary.sources.tables import read_table, table_path


def extract_premium_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the premium listing file from stored pages: one record per product card."""
    report = crawl.extract_premium_listings(
        spark, table_path(data_dir, "shop_pages"), unique_scratch_path(spark, "bronze")
    )
    return report.records.drop("fetched_at")


def extract_premium_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the premium ingredient file from stored pages, retaining the URLs of failed pages."""
    pages_path = table_path(data_dir, "shop_pages")
    output_dir = unique_scratch_path(spark, "extraction")
    report = crawl.extract_premium_details(
        spark, pages_path, f"{output_dir}/bronze", f"{output_dir}/state"
    )
    return report.records.drop("fetched_at")


def extract_budget_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the budget listing file from stored pages: one record per product tile."""
    report = crawl.extract_budget_listings(
        spark, table_path(data_dir, "shop_pages"), unique_scratch_path(spark, "bronze")
    )
    return report.records.drop("fetched_at")


def extract_budget_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the budget detail file from stored pages, retaining the URLs of failed pages."""
    pages_path = table_path(data_dir, "shop_pages")
    output_dir = unique_scratch_path(spark, "extraction")
    report = crawl.extract_budget_details(
        spark, pages_path, f"{output_dir}/bronze", f"{output_dir}/state"
    )
    return report.records.drop("fetched_at")


def tile_links_and_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the link, image, rating and review count from every tile, including ads."""
    tiles = extraction.extract_all_tiles(
        spread(read_table(spark, data_dir, "shop_pages"))
    )
    tile_fields = tiles.select(
        "page_id", "tile_no", "product_url", "image_url", "rating", "review_count"
    )
    return extraction.deduplicate_page_records(tile_fields)


def selector_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and when each selector marker appears in the stored pages."""
    return extraction.selector_census(read_table(spark, data_dir, "shop_pages"))


def extraction_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily extraction coverage per field, to detect layout changes that break a selector."""
    pages = spread(read_table(spark, data_dir, "shop_pages"))
    return crawl_reports.field_coverage(extraction.extract_bronze_tables(pages))


def validate_and_land_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every upload, copy the valid ones to a raw folder, and return the validation results."""
    files = spread(read_table(spark, data_dir, "upload_files"))
    return uploads.validate_and_land_uploads(files, unique_scratch_path(spark, "raw"))


def read_bronze_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of all uploaded CSV files into one DataFrame."""
    return read_uploads(spread(read_table(spark, data_dir, "upload_files")))


def url_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail URLs to fetch, taken from both shops' listings."""
    return crawl_reports.url_worklist(bronze_tables(spark, data_dir))


def pending_detail_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed URLs that have not yet been fetched successfully."""
    return crawl_reports.pending_detail_urls(bronze_tables(spark, data_dir))


def extraction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report successful and failed detail extractions per shop."""
    details = {
        source: read_table(spark, data_dir, f"{source}_details")
        for source in (PREMIUM, BUDGET)
    }
    return union_sources(
        {
            source: crawl_reports.extraction_outcomes(table)
            for source, table in details.items()
        }
    )


def subcategory_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the budget shop's listed products per subcategory."""
    return crawl_reports.subcategory_counts(
        read_table(spark, data_dir, "budget_listings")
    )


def listing_detail_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile listing records with detail records by URL."""
    return crawl_reports.listing_detail_reconciliation(bronze_tables(spark, data_dir))
