"""Conform the bronze records of both shops into one catalog and build the silver table from it."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    md5,
    posexplode,
    struct,
    to_json,
    trim,
)

from formulary.errors import MissingInputError
from formulary.functions.ingredients import (
    DEFAULT_TOKEN_RULES,
    TokenRules,
    ingredient_names,
    list_pieces,
)
from formulary.functions.prices import parse_price
from formulary.functions.text import has_text, null_if_empty
from formulary.scaling.skew import salted_join, number_duplicates
from formulary.schemas import BUDGET, PREMIUM, SILVER


@dataclass(frozen=True)
class Bronze:
    """The bronze tables of both shops.

    If ``budget_details`` is None, ``budget_listings`` holds listings already merged with their details.
    """

    premium_listings: DataFrame
    premium_details: DataFrame
    budget_listings: DataFrame
    budget_details: DataFrame | None = None

    def listings(self, *columns: str) -> DataFrame:
        """Union the listings of both shops, selecting ``source``, ``url`` and the given shared columns."""
        require_column(self.premium_listings, "url", "the premium listing")
        require_column(self.budget_listings, "product_url", "the budget listing")
        budget = self.budget_listings.select(col("product_url").alias("url"), *columns)
        return union_sources(
            {PREMIUM: self.premium_listings.select("url", *columns), BUDGET: budget}
        )

    def details(self, *columns: str) -> DataFrame:
        """Union the details of both shops, selecting ``source``, ``url`` and the given shared columns."""
        if self.budget_details is None:
            raise MissingInputError(
                "the budget details are merged into the listing and cannot be told apart"
            )
        tables = {PREMIUM: self.premium_details, BUDGET: self.budget_details}
        return union_sources(
            {source: table.select("url", *columns) for source, table in tables.items()}
        )


def require_column(table: DataFrame, column: str, description: str) -> None:
    """Raise `MissingInputError` unless the table has the column."""
    if column not in table.columns:
        raise MissingInputError(
            f"{description} has no column '{column}', only {table.columns}"
        )


def union_sources(
    tables: dict[str, DataFrame], label_column: str = "source"
) -> DataFrame:
    """Union the tables by name, prepending a column that identifies each row's source table."""
    labelled = (
        table.select(lit(name).alias(label_column), "*")
        for name, table in tables.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def _join_on_url(
    listings: DataFrame,
    listing_url_column: str,
    details: DataFrame,
    scope: Sequence[str],
    keep_unmatched: bool,
) -> DataFrame:
    """Join on the scope columns and the trimmed, non-empty URL. Duplicate keys on either side fan out."""

    def build_join_key(url: str) -> Column:
        return concat_ws(" ", *scope, trim(url))

    keyed_details = (
        details.filter(trim("url") != "")
        .withColumn("_url", build_join_key("url"))
        .drop("url", *scope)
    )
    return salted_join(
        listings.withColumn("_url", build_join_key(listing_url_column)),
        keyed_details,
        "_url",
        keep_unmatched,
    ).drop("_url")


def join_listing_ingredients(
    listings: DataFrame, details: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Inner join premium listings to their details on URL, adding ``ingredients``."""
    return _join_on_url(
        listings,
        "url",
        details.select(*scope, "url", "ingredients"),
        scope,
        keep_unmatched=False,
    )


def merge_listing_detail(
    listings: DataFrame, details: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Left join budget listings to their details, suffixing conflicting listing columns with ``_search``."""
    renamed = listings.withColumnsRenamed(
        {name: f"{name}_search" for name in details.columns if name not in scope}
    )
    merged = _join_on_url(renamed, "product_url", details, scope, keep_unmatched=True)
    return merged.select("product_url", *merged.drop("product_url").columns)


def drop_null_urls(records: DataFrame, url: str) -> DataFrame:
    """Drop the records whose URL is null or empty. Whitespace-only URLs are kept."""
    return records.filter(col(url) != "")


def conform_records(
    records: DataFrame,
    *passthrough_columns: str,
    url: str = "product_url",
    product_name: str = "product_name",
) -> DataFrame:
    """Map merged records to the catalog schema, trimming text fields and parsing the price."""
    return drop_null_urls(records, url).select(
        *passthrough_columns,
        trim(url).alias("url"),
        trim_to_null("brand").alias("brand"),
        trim_to_null(product_name).alias("product_name"),
        parse_price("price").alias("price_eur"),
        trim_to_null("ingredients").alias("ingredients_raw"),
    )


def trim_to_null(text_column: str) -> Column:
    """Trim a text column, returning null if the result is empty."""
    return null_if_empty(trim(text_column))


def conform_catalog(bronze: Bronze, scope: Sequence[str] = ()) -> DataFrame:
    """Combine the products of both shops under a common schema, without deduplicating.

    Any ``scope`` columns are retained, and each combination of their values forms a separate catalog.
    """
    premium_listings = bronze.premium_listings.select(
        *scope, "url", "brand", "series", "price"
    )
    premium = join_listing_ingredients(premium_listings, bronze.premium_details, scope)
    budget = bronze.budget_listings
    if bronze.budget_details is not None:
        budget = merge_listing_detail(
            budget.select(*scope, "product_url"), bronze.budget_details, scope
        )
    premium = conform_records(premium, *scope, url="url", product_name="series")
    return union_sources({PREMIUM: premium, BUDGET: conform_records(budget, *scope)})


def drop_missing_ingredients(catalog: DataFrame) -> DataFrame:
    """Drop the products that have no ingredient text."""
    return catalog.filter(has_text("ingredients_raw"))


def assign_product_id(catalog: DataFrame) -> DataFrame:
    """Add a deterministic ``product_id`` of the form ``<source>_<row hash>_<duplicate number>``."""
    row_hash = md5(to_json(struct(*catalog.columns)))
    numbered = number_duplicates(catalog, "_copy")
    return numbered.select(
        concat_ws("_", "source", row_hash, "_copy").alias("product_id"),
        *catalog.columns,
    )


def explode_ingredients(
    products: DataFrame,
    text_column: str = "ingredients_raw",
    rules: TokenRules = DEFAULT_TOKEN_RULES,
) -> DataFrame:
    """Explode the ingredient text into one row per ``ingredient``, with a 1-based ``position``."""
    return _explode_with_position(
        products,
        text_column,
        ingredient_names(text_column, rules),
        ["position", "ingredient"],
    )


def explode_pieces(
    products: DataFrame, text_column: str = "ingredients_raw"
) -> DataFrame:
    """Explode the ingredient text into one row per raw token (``piece``), with a 1-based ``piece_no``."""
    return _explode_with_position(
        products, text_column, list_pieces(text_column), ["piece_no", "piece"]
    )


def _explode_with_position(
    df: DataFrame, replaced_column: str, items: Column, names: Sequence[str]
) -> DataFrame:
    exploded = df.select(
        *df.drop(replaced_column).columns, posexplode(items).alias(*names)
    )
    return exploded.withColumn(names[0], col(names[0]) + 1)


def build_silver(
    catalog: DataFrame,
    rules: TokenRules = DEFAULT_TOKEN_RULES,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Build the silver table: one row per product and ingredient. Products without ingredients are dropped."""
    products = assign_product_id(drop_missing_ingredients(catalog))
    return explode_ingredients(products, rules=rules).select(*SILVER.names, *scope)
