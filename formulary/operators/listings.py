"""Price statistics, rating rankings and product identity resolution based on the shops' listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    lit,
    trim,
    try_divide,
    when,
)

from formulary.functions.prices import (
    parse_price,
    parse_double,
    parse_unit_price,
    parse_long,
)
from formulary.functions.text import brand_key, null_if_empty, strip
from formulary.operators.catalog import union_sources
from formulary.scaling.components import connected_components
from formulary.scaling.ranking import last_per_group, running_total, top_per_group
from formulary.scaling.skew import lookup_join
from formulary.scaling.staging import stage
from formulary.schemas import BUDGET, PREMIUM

IDENTIFIER_COLUMNS = {"gtin": "gtin", "dan": "dan", "url": "product_url"}


def unit_price_comparison(
    premium_listings: DataFrame, budget_listings: DataFrame
) -> DataFrame:
    """Compute the minimum, exact median and maximum price per litre or kilogram, by shop and category.

    The median is derived from a running count over the distinct prices, because the built-in median
    holds all of a group's values in one task.
    """
    listings = union_sources(
        {
            PREMIUM: premium_listings.select(
                col("product_type").alias("category"), "base_price"
            ),
            BUDGET: budget_listings.select(
                col("subcategory").alias("category"), "base_price"
            ),
        }
    )
    price, unit = parse_unit_price("base_price")
    category = coalesce(null_if_empty(strip("category")), lit("unknown"))
    group_columns = ["source", "category", "unit"]
    prices = listings.withColumns(
        {"category": category, "unit": unit, "price": price}
    ).filter(col("price") > 0)
    price_counts = running_total(
        prices.groupBy(*group_columns, "price").count(),
        group_columns,
        ["price"],
        "count",
        "up_to",
        "n_rows",
    )
    running_count = col("up_to")
    n_rows = col("n_rows")
    is_median_row = (2 * running_count >= n_rows) & (
        2 * (running_count - col("count")) <= n_rows
    )
    return price_counts.groupBy(*group_columns, "n_rows").agg(
        F.min("price").alias("min_price"),
        avg(when(is_median_row, col("price"))).alias("median_price"),
        F.max("price").alias("max_price"),
    )


def premium_discounts(premium_listings: DataFrame) -> DataFrame:
    """Compute discount counts and percentages per brand, relative to the recommended retail price."""
    prices = premium_listings.select(
        brand_key(strip("brand")).alias("brand"),
        parse_price("price").alias("price"),
        parse_price("uvp_price").alias("recommended"),
    ).filter(col("brand") != "")
    price = col("price")
    recommended_price = col("recommended")
    is_comparable = (price > 0) & (recommended_price > 0)
    discount = when(
        is_comparable & (price < recommended_price),
        100 * (1 - try_divide(price, recommended_price)),
    )
    return prices.groupBy("brand").agg(
        count("*").alias("n_rows"),
        count_if(is_comparable).alias("n_compared"),
        count(discount).alias("n_discounted"),
        avg(discount).alias("avg_discount"),
        F.max(discount).alias("max_discount"),
    )


def best_rated_per_subcategory(
    budget_listings: DataFrame, n: int = 10, min_reviews: int = 20
) -> DataFrame:
    """Return the ``n`` best-rated products per subcategory among those with at least ``min_reviews`` reviews."""
    rated = budget_listings.select(
        "subcategory",
        trim("product_url").alias("url"),
        parse_double("rating").alias("rating"),
        parse_long("review_count").alias("review_count"),
    ).filter(
        (col("url") != "") & (col("rating") <= 5) & (col("review_count") >= min_reviews)
    )
    ranking_columns = ["rating", "review_count"]
    products = last_per_group(
        rated, ["subcategory", "url"], ranking_columns, ranking_columns
    )
    top_rated = top_per_group(
        products, ["subcategory"], [*map(desc, ranking_columns), "url"], n
    )
    return top_rated.select("subcategory", "rank", "url", *ranking_columns)


def product_identity_groups(budget_listings: DataFrame) -> DataFrame:
    """Group the GTINs, article numbers and URLs that listing rows link transitively to one product."""
    prefixed_ids = (
        concat(lit(f"{prefix}:"), null_if_empty(strip(name)))
        for prefix, name in IDENTIFIER_COLUMNS.items()
    )
    id_set_counts = budget_listings.groupBy(
        array_compact(array(*prefixed_ids)).alias("identifiers")
    ).count()
    edges = stage(
        id_set_counts.select(
            array_min("identifiers").alias("first"),
            "count",
            explode("identifiers").alias("node"),
        )
    )
    is_min_id = col("node") == col("first")
    # Count each listing row only once, under its smallest identifier.
    nodes = edges.groupBy("node").agg(
        F.sum(when(is_min_id, col("count")).otherwise(0)).alias("count")
    )
    components = connected_components(edges.filter(~is_min_id).select("node", "first"))
    members = nodes.join(components, "node", "left").select(
        col("node").alias("identifier"),
        coalesce("component", "node").alias("group_id"),
        "count",
    )
    group_sizes = members.groupBy("group_id").agg(
        count("*").alias("n_identifiers"), F.sum("count").alias("n_rows")
    )
    with_group_sizes = lookup_join(
        members, group_sizes, "group_id", "n_identifiers", spread_by="identifier"
    )
    return with_group_sizes.select("identifier", "group_id", "n_identifiers", "n_rows")
