"""Parse prices and other numbers from scraped shop text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    isnan,
    lit,
    regexp_count,
    replace,
    trim,
    try_divide,
    when,
)

from formulary.functions.text import first_capture, has_text, strip
from formulary.schemas import DECIMAL4

# Price formats used by the shops: "4,45", "4,45 €" and the base price "97,90 € / 100 ml".
AMOUNT = r"\d+[.,]\d+"
EURO_AMOUNT = r"\d+[.,]\d+\s*€"
THOUSANDS_AMOUNT = r"\d\.\d{3},\d"
BASE_PRICE = r"(\d[\d.]*,\d+)\s*€\s*(?:/|je)\s*(\d+)\s*(ml|l|g|kg)"
PLAIN_NUMBER = r"\A(\d+)(?:\.\d+)?\z"


def normalize_decimal_separator(number: Column) -> Column:
    """Replace a decimal comma with a decimal point."""
    return replace(number, lit(","), lit("."))


def extract_price_text(text: Column | str, pattern: str = AMOUNT) -> Column:
    """Extract the first amount as a string, normalized to use a decimal point."""
    return normalize_decimal_separator(first_capture(text, pattern, 0))


def parse_price(text: Column | str, pattern: str = AMOUNT) -> Column:
    """Parse the first amount with decimals as a double, or return null if there is none.

    The default pattern parses "22 €" as null and "1.299,00 €" as 1.299. Use `price_parse_status`
    to measure how often that happens in a feed.
    """
    return extract_price_text(text, pattern).try_cast("double")


def price_parse_status(text: Column) -> Column:
    """Classify a price string by how `parse_price` handles it."""
    n_amounts = regexp_count(text, lit(AMOUNT))
    return (
        when(~has_text(strip(text)), "missing")
        .when(~text.rlike(r"\d"), "no_number")
        .when(n_amounts == 0, "whole_euros")
        .when(text.rlike(THOUSANDS_AMOUNT), "thousands")
        .when(n_amounts > 1, "several")
        .when(parse_price(text) == 0, "zero")
        .otherwise("ok")
    )


def find_euro_price(text: Column | str) -> Column:
    """Extract the first amount followed by a euro sign from free text, including the sign."""
    return first_capture(text, EURO_AMOUNT, 0)


def parse_unit_price(base_price: Column | str) -> tuple[Column, Column]:
    """Parse a base price into euros per litre or kilogram and the corresponding unit (``l`` or ``kg``)."""
    amount_text = replace(first_capture(base_price, BASE_PRICE, 1), lit("."))
    amount = normalize_decimal_separator(amount_text).try_cast("double")
    quantity = first_capture(base_price, BASE_PRICE, 2).try_cast("double")
    unit = first_capture(base_price, BASE_PRICE, 3)
    price = try_divide(amount * when(unit.isin("ml", "g"), 1000).otherwise(1), quantity)
    return price, when(unit.isin("ml", "l"), "l").when(unit.isin("g", "kg"), "kg")


def parse_double(text: Column | str) -> Column:
    """Parse digits with an optional fractional part as a double; "4,6", "nan" and "(12)" return null."""
    return first_capture(trim(text), PLAIN_NUMBER, 0).try_cast("double")


def parse_long(text: Column | str) -> Column:
    """Parse like `parse_double`, but drop the fractional part and return a 64-bit integer."""
    return first_capture(trim(text), PLAIN_NUMBER, 1).try_cast("bigint")


def to_decimal4(number: Column) -> Column:
    """Cast to a decimal with scale 4; NaN and overflowing values become null."""
    return number.try_cast(DECIMAL4)


def valid_price_or_null(price: Column) -> Column:
    """Replace NaN and zero prices with null, since shops list unavailable products at 0,00."""
    return when(~isnan(price) & (price != 0), price)


def price_difference(left: Column, right: Column) -> Column:
    """Return the left price minus the right, or null if either is unknown."""
    return valid_price_or_null(left) - valid_price_or_null(right)


def saving(left: Column, right: Column) -> Column:
    """Return the price difference if the right product is strictly cheaper, otherwise null."""
    difference = price_difference(left, right)
    return when(difference > 0, difference)
