"""Whitespace and null handling for scraped text.

*Trim* removes leading and trailing ASCII spaces; *strip* removes leading and trailing Unicode whitespace.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    get,
    lit,
    nullif,
    octet_length,
    regexp_extract_all,
    replace,
    upper,
)

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def with_unicode_spaces(pattern: str) -> str:
    r"""Make ``\s`` match Unicode whitespace. The ``(?U)`` flag would also affect ``\d``."""
    return pattern.replace(r"\s", r"\p{IsWhite_Space}")


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null, the only missing-value representation used in the tables."""
    return nullif(text, lit(""))


def has_text(text: Column | str) -> Column:
    """Return whether the text is non-null and non-empty. The result is never null."""
    return coalesce(octet_length(text) > 0, lit(False))


def first_capture(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first regex match, or return null if there is no match."""
    return get(regexp_extract_all(text, lit(with_unicode_spaces(pattern)), group), 0)


def normalize_whitespace(text: Column | str) -> Column:
    """Replace newlines with spaces and strip the text; return null if the result is empty."""
    return null_if_empty(strip(replace(text, lit("\n"), lit(" "))))


def brand_key(brand: Column | str) -> Column:
    """Return a case-insensitive comparison key, since shops capitalize the same brand differently."""
    return upper(brand)
