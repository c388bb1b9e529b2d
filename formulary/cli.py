"""The command line: one subcommand per job, for a scheduler or a terminal."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from formulary import queries, schemas
from formulary.errors import FormularyError
from formulary.functions.ingredients import TokenRules
from formulary.operators import serving
from formulary.operators.quality import check_not_empty
from formulary.plans import crawl, layers, refresh, uploads
from formulary.session import build_session
from formulary.sources.layers import read_serving
from formulary.streaming.drops import RefreshOnArrival
from formulary.streaming.job import StreamJob
from formulary.streaming.uploads import RefreshOnUpload

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], None]


def extract(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn a table of stored pages into the warehouse's four bronze files."""
    pages = options.pages
    files = refresh.Warehouse(options.warehouse).bronze
    state = f"{options.warehouse}/state"
    crawl.extract_premium_listings(spark, pages, files.premium_listings)
    crawl.extract_premium_details(
        spark, pages, files.premium_details, f"{state}/premium_details"
    )
    crawl.extract_budget_listings(spark, pages, files.budget_listings)
    crawl.extract_budget_details(
        spark, pages, files.budget_details, f"{state}/budget_details"
    )


def land(spark: SparkSession, options: argparse.Namespace) -> None:
    """Check a table of uploaded files and copy the uploads that pass into the raw folder."""
    uploads.validate_and_land_uploads(
        spark.read.schema(schemas.UPLOAD_FILES).parquet(options.uploads), options.raw
    )


def rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace the warehouse's silver, gold and serving tables from bronze files."""
    warehouse = refresh.Warehouse(options.warehouse, options.format)
    rules = options.rules
    files = (
        uploads.landed_paths(*options.upload) if options.upload else warehouse.bronze
    )
    jobs = {
        None: lambda: refresh.weekly_refresh(spark, files, warehouse, rules),
        "silver": lambda: layers.bronze_to_silver(
            spark, files, warehouse.silver, rules.tokens, options.format
        ),
        "gold": lambda: layers.silver_to_gold(
            spark, warehouse.silver, warehouse.gold, rules.matches, options.format
        ),
        "serving": lambda: layers.load_serving_table(
            spark, warehouse.gold, warehouse.serving, options.format
        ),
    }
    print(jobs[options.only]())


def follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the warehouse from the catalog drops that have landed since the last run."""
    _run_stream(
        RefreshOnArrival(spark, options.landing, options.warehouse), options.every
    )


def watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Refresh the warehouse for every CSV upload that has landed in the raw folder since the last run."""
    warehouse = refresh.Warehouse(options.warehouse, options.format)
    _run_stream(
        RefreshOnUpload(spark, options.raw, warehouse, options.rules), options.every
    )


def _run_stream(job: StreamJob, interval: str | None) -> None:
    if interval:
        job.start(interval).awaitTermination()
    else:
        job.catch_up()


def _rules_from_file(path: str) -> refresh.RefreshRules:
    return refresh.RefreshRules(
        tokens=TokenRules(**json.loads(Path(path).read_text(encoding="utf-8")))
    )


def browse(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the headline figures and the served products that fit a search, best match first."""
    published = read_serving(spark, refresh.Warehouse(options.warehouse).serving)
    check_not_empty(published, "the serving table")
    items = serving.items_of_serving(published)
    search = spark.createDataFrame(
        [(1, options.text, options.brand, options.min_similarity)],
        schemas.SAVED_SEARCHES,
    )
    serving.catalog_kpis(items).show()
    found = serving.browse_products(items, search).drop("search_id")
    found.orderBy("list_position").show(options.rows, truncate=False)


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query on a data folder, and print or store its result."""
    result = queries.by_name()[options.name](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands."""
    parser = argparse.ArgumentParser(
        prog="formulary",
        description="Match products across shops by their ingredients.",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *paths: str) -> argparse.ArgumentParser:
        summary = inspect.getdoc(command)
        arguments = commands.add_parser(
            command.__name__, help=summary, description=summary
        )
        arguments.set_defaults(command=command)
        for path in paths:
            arguments.add_argument(path)
        return arguments

    add(extract, "pages", "warehouse")
    add(land, "uploads", "raw")
    batch = add(rebuild, "warehouse")
    on_upload = add(watch, "raw", "warehouse")
    for stream in add(follow, "landing", "warehouse"), on_upload:
        stream.add_argument(
            "--every", help="keep running, at an interval like '5 minutes'"
        )
    for refreshing in batch, on_upload:
        refreshing.add_argument(
            "--format",
            choices=["parquet", "csv"],
            default="parquet",
            help="of silver and gold",
        )
        refreshing.add_argument(
            "--rules",
            type=_rules_from_file,
            default=refresh.DEFAULT_REFRESH_RULES,
            help="token rules, as a JSON file",
        )

    batch.add_argument(
        "--upload",
        nargs=2,
        metavar=("RAW", "ID"),
        help="read a landed upload as the bronze files",
    )
    batch.add_argument(
        "--only",
        choices=["silver", "gold", "serving"],
        help="replace one layer, from the one before",
    )

    search = add(browse, "warehouse")
    search.add_argument("--text", help="part of a product's name or brand")
    search.add_argument("--brand", help="an exact brand")
    search.add_argument(
        "--min-similarity", type=float, help="the least score of the best match"
    )
    search.add_argument("--rows", type=int, default=20, help="how many rows to print")

    named = add(query)
    named.add_argument(
        "name",
        choices=sorted(queries.by_name()),
        metavar="name",
        help="one of: %(choices)s",
    )
    named.add_argument("data_dir")
    named.add_argument("--output", help="a new folder for the result, as Parquet")
    named.add_argument("--rows", type=int, default=20, help="how many rows to print")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one subcommand and return its exit status."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("formulary").setLevel(logging.INFO)
    try:
        options.command(build_session(), options)
    except FormularyError as error:
        log.error("%s", error)
        return 1
    return 0
