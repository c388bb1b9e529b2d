"""Parsers for listing tile fields that need more than plain text extraction."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    length,
    lit,
    regexp_replace,
    substr,
    when,
)

from formulary.functions.prices import normalize_decimal_separator
from formulary.functions.text import (
    first_capture,
    null_if_empty,
    strip,
    with_unicode_spaces,
)

# Patterns for rating text, e.g. "4,6 von 5 Sternen bei 480 Bewertungen".
RATING = r"(\d[.,]\d)\s*von\s*5"
REVIEW_COUNT = r"bei\s*(\d+)\s*Bewertung"
# A review count on its own line below the product name, e.g. "(480)".
TRAILING_REVIEW_COUNT = r"\s*\n\s*\(\d+[^)]*\)\s*$"
# URL keywords that identify a tile's button links.
BUTTON_LINK_KEYWORDS = ("cart", "wishlist", "shoppinglist")


def clean_product_name(description: Column, brand: Column) -> Column:
    """Remove the leading brand and trailing review count from a tile's description."""
    without_brand = when(
        description.startswith(brand), substr(description, length(brand) + 1)
    )
    name = strip(coalesce(without_brand, description))
    return null_if_empty(
        regexp_replace(name, with_unicode_spaces(TRAILING_REVIEW_COUNT), "")
    )


def parse_rating(label: Column, text: Column) -> tuple[Column, Column]:
    """Parse the rating and review count from an element's accessibility label, falling back to its text."""
    rating_text = coalesce(null_if_empty(label), text)
    return normalize_decimal_separator(
        first_capture(rating_text, RATING)
    ), first_capture(rating_text, REVIEW_COUNT)


def pick_product_url(links: Column, base_url: str) -> Column:
    """Return the first non-empty, non-button link as an absolute URL."""
    link = get(
        F.filter(
            links,
            lambda href: (href != "") & ~href.rlike("|".join(BUTTON_LINK_KEYWORDS)),
        ),
        0,
    )
    return when(link.startswith("http"), link).otherwise(concat(lit(base_url), link))


def pick_image_url(src: Column, lazy_src: Column) -> Column:
    """Return the image URL, falling back to the lazy-load source for images not yet scrolled into view."""
    return coalesce(null_if_empty(src), null_if_empty(lazy_src))
