"""Extract bronze records from the stored pages of both shops.

Every extractor takes rows of `formulary.schemas.SHOP_PAGES`, as a batch or streaming DataFrame, and
returns ``page_id``, ``fetched_at`` and the bronze columns. A page stored twice yields duplicate records.
`deduplicate_page_records` removes them after extraction to avoid shuffling the HTML.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    lit,
    regexp_extract_all,
    struct,
)

from formulary import schemas
from formulary.functions.listings import (
    clean_product_name,
    parse_rating,
    pick_image_url,
    pick_product_url,
)
from formulary.functions.markup import Element
from formulary.functions.prices import find_euro_price
from formulary.functions.text import has_text, null_if_empty, normalize_whitespace
from formulary.operators.page_records import (
    Attribute,
    AttributeList,
    Layout,
    Text,
    extract_records,
)
from formulary.schemas import BUDGET, PREMIUM

PAGE_KEY = ("page_id", "fetched_at")
DETAIL_FIELDS = ("brand", "product_name", "ingredients")

# Each shop's base URL, and the HTML attribute it uses to identify page elements.
PREMIUM_ROOT = "https://premium.example"
BUDGET_ROOT = "https://budget.example"
PREMIUM_MARKER = "data-qa-block"
BUDGET_MARKER = "data-dmid"


def _premium_element(marker: str, tag: str | None = None) -> Element:
    return Element(tag, PREMIUM_MARKER, marker)


def _budget_element(
    marker: str, tag: str | None = None, otherwise: Element | None = None
) -> Element:
    return Element(tag, BUDGET_MARKER, marker, otherwise=otherwise)


# Field selectors for the four page types.
CARD_LAYOUT = Layout(
    section=_premium_element("product-section", "div"),
    holder=Element("a", "data-nc", "card"),
    fields={
        "brand": Text(_premium_element("product_brand")),
        "series": Text(_premium_element("product_series")),
        "product_type": Text(_premium_element("product_type")),
        "price": Text(_premium_element("product_price")),
        "uvp_price": Text(_premium_element("product_rrpprice")),
        "base_price": Text(_premium_element("product_baseprice")),
        "link": Attribute("href"),
    },
)
_HEADING = Element("h1", "data-nc", "typography-next", otherwise=Element("h1"))
PREMIUM_PAGE_LAYOUT = Layout(
    fields={
        "brand": Text(_HEADING, _premium_element("product_brand_name", "a")),
        "product_name": Text(_HEADING, _premium_element("product_name", "span")),
        "ingredients": Text(
            Element("div", "id", "764163da-b008-4e51-ae78-632f8fd81dbf"),
            Element("span", "class", "pdp-product-info-details", match="word"),
            separator=", ",
        ),
    }
)
_IMAGE = Element(
    "img", inside=_budget_element("product-image-container"), otherwise=Element("img")
)
TILE_LAYOUT = Layout(
    holder=_budget_element("product-tile"),
    fields={
        "gtin": Attribute("data-gtin"),
        "dan": Attribute("data-dan"),
        "brand": Text(_budget_element("product-brand"), separator="\n"),
        "description": Text(_budget_element("product-description"), separator="\n"),
        "price": Text(_budget_element("price-localized"), separator="\n"),
        "base_price": Text(_budget_element("price-infos"), separator="\n"),
        "availability": Text(
            _budget_element("overview-availability-container"), separator="\n"
        ),
        "rating_label": Attribute("aria-label", _budget_element("product-tile-rating")),
        "rating_text": Text(_budget_element("product-tile-rating"), separator=None),
        "links": AttributeList("href", Element("a")),
        "image": Attribute("src", _IMAGE),
        "lazy_image": Attribute("data-src", _IMAGE),
    },
)
_TITLE = _budget_element("detail-page-headline-product-title", "h1")
_RATING = _budget_element(
    "product-tile-rating", otherwise=_budget_element("product-rating")
)
_INGREDIENTS = _budget_element("Inhaltsstoffe-content")
BUDGET_PAGE_LAYOUT = Layout(
    fields={
        "brand": Text(_budget_element("product-brand")),
        "title_name": Text(_TITLE, Element("span")),
        "title": Text(_TITLE),
        "price": Text(_budget_element("price-localized")),
        "buy_box": Text(_budget_element("buybox"), separator=None),
        "base_price": Text(_budget_element("price-infos")),
        "ingredient_list": Text(
            _INGREDIENTS,
            Element("div", "class", "whitespace-pre-line", match="contains"),
        ),
        "ingredient_block": Text(_INGREDIENTS, separator=" "),
        "rating_label": Attribute("aria-label", _RATING),
        "rating_text": Text(_RATING, separator=None),
    }
)


def _filter_pages(pages: DataFrame, source: str, kind: str, *kept: str) -> DataFrame:
    return pages.filter((col("source") == source) & (col("kind") == kind)).select(
        *PAGE_KEY, *kept, "html"
    )


def _rating_columns() -> dict[str, Column]:
    return dict(
        zip(
            ("rating", "review_count"),
            parse_rating(col("rating_label"), col("rating_text")),
        )
    )


def deduplicate_page_records(records: DataFrame) -> DataFrame:
    """Drop the exact duplicate records produced by pages stored more than once."""
    return records.distinct()


def extract_listing_cards(pages: DataFrame, site_root: str = PREMIUM_ROOT) -> DataFrame:
    """Extract one premium listing record per card in a page's product section, numbered by ``card_no``."""
    cards = extract_records(_filter_pages(pages, PREMIUM, "listing"), CARD_LAYOUT)
    return cards.withColumn("url", concat(lit(site_root), "link")).select(
        *PAGE_KEY,
        col("record_no").alias("card_no"),
        *(null_if_empty(name).alias(name) for name in schemas.PREMIUM_LISTING.names),
    )


def extract_ingredient_pages(pages: DataFrame, *kept: str) -> DataFrame:
    """Extract one premium detail record per product page; a failed page has a URL but null detail fields."""
    details = extract_records(
        _filter_pages(pages, PREMIUM, "detail", *kept, "url"), PREMIUM_PAGE_LAYOUT
    )
    return details.select(
        *PAGE_KEY,
        *kept,
        "url",
        *(null_if_empty(name).alias(name) for name in DETAIL_FIELDS),
    )


def extract_all_tiles(pages: DataFrame, site_root: str = BUDGET_ROOT) -> DataFrame:
    """Extract every tile from the budget listing pages, including ads, numbered by ``tile_no``."""
    tiles = extract_records(
        _filter_pages(pages, BUDGET, "listing", "subcategory"), TILE_LAYOUT
    )
    parsed = tiles.withColumns(
        {
            "name": clean_product_name(col("description"), col("brand")),
            "product_url": pick_product_url(col("links"), site_root),
            "image_url": pick_image_url(col("image"), col("lazy_image")),
            **_rating_columns(),
        }
    )
    return parsed.select(
        *PAGE_KEY, col("record_no").alias("tile_no"), *schemas.BUDGET_LISTING.names
    )


def extract_listing_tiles(pages: DataFrame, site_root: str = BUDGET_ROOT) -> DataFrame:
    """Extract one budget listing record per tile with a GTIN or product URL; other tiles are ads."""
    tiles = extract_all_tiles(pages, site_root)
    return flatten_newlines(
        tiles.filter(has_text("gtin") | col("product_url").isNotNull())
    )


def extract_product_pages(pages: DataFrame) -> DataFrame:
    """Extract one budget detail record per product page, using fallback selectors for layout variants."""
    return flatten_newlines(_extract_budget_details(pages))


def _extract_budget_details(pages: DataFrame, *kept: str) -> DataFrame:
    details = extract_records(
        _filter_pages(pages, BUDGET, "detail", *kept, "url"), BUDGET_PAGE_LAYOUT
    )
    parsed = details.withColumns(
        {
            "product_name": coalesce("title_name", "title"),
            "price": coalesce("price", find_euro_price("buy_box")),
            "ingredients": coalesce("ingredient_list", "ingredient_block"),
            **_rating_columns(),
        }
    )
    return parsed.select(*PAGE_KEY, *kept, *schemas.BUDGET_DETAIL.names)


def extract_bronze_tables(pages: DataFrame) -> dict[str, DataFrame]:
    """Return all four bronze tables, deduplicated and keyed by name."""
    return {
        "premium_listings": deduplicate_page_records(extract_listing_cards(pages)),
        "premium_details": deduplicate_page_records(extract_ingredient_pages(pages)),
        "budget_listings": deduplicate_page_records(extract_listing_tiles(pages)),
        "budget_details": deduplicate_page_records(extract_product_pages(pages)),
    }


def extract_combined_details(pages: DataFrame) -> DataFrame:
    """Extract ``source``, the requested URL, ``is_error`` and the common fields from every product page."""
    passthrough_columns = ("source", "is_error")
    pages = pages.withColumn("is_error", col("html").isNull())
    premium = extract_ingredient_pages(pages, *passthrough_columns)
    budget = _extract_budget_details(pages, *passthrough_columns).withColumns(
        {name: normalize_whitespace(name) for name in DETAIL_FIELDS}
    )
    return premium.unionByName(budget.select(*premium.columns))


def flatten_newlines(records: DataFrame) -> DataFrame:
    """Normalize whitespace in every string column so that each record fits on one CSV line."""
    return records.withColumns(
        {
            name: normalize_whitespace(name)
            for name, dtype in records.dtypes
            if dtype == "string"
        }
    )


def selector_census(
    pages: DataFrame, attributes: tuple[str, ...] = (BUDGET_MARKER, PREMIUM_MARKER)
) -> DataFrame:
    """Report each marker's page count and first and last seen times, to detect layout changes."""

    def extract_markers(attribute: str) -> Column:
        matches = regexp_extract_all(
            "html", lit(f"""\\Q{attribute}\\E=["']([^"']+)["']""")
        )
        return struct(
            lit(attribute).alias("attribute"), array_distinct(matches).alias("markers")
        )

    by_attribute = pages.select(
        *PAGE_KEY, "source", "kind", inline(array(*map(extract_markers, attributes)))
    )
    occurrences = deduplicate_page_records(by_attribute).withColumn(
        "marker", explode("markers")
    )
    return occurrences.groupBy("source", "kind", "attribute", "marker").agg(
        count("*").alias("n_pages"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
