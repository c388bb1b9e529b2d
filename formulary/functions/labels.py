"""Number formatting for the dashboard."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, concat, floor, lit, when

from formulary.functions.prices import valid_price_or_null


def format_euros(amount: Column) -> Column:
    """Format a decimal amount in euros, e.g. ``€4.45``."""
    return concat(lit("€"), F.round(amount, 2).cast("string"))


def format_price(price: Column, fallback: str) -> Column:
    """Format a price like ``€4.45``, or return ``fallback`` if the price is unknown."""
    return coalesce(format_euros(valid_price_or_null(price)), lit(fallback))


def format_savings(savings: Column) -> Column:
    """Format savings like ``Save €77.00`` for a cheaper match, or ``+€15.00`` otherwise."""
    return concat(
        when(savings > 0, "Save ").otherwise("+"), format_euros(F.abs(savings))
    )


def format_integer(number: Column) -> Column:
    """Format a number as an integer string, using half-even rounding."""
    return bround(number).cast("bigint").cast("string")


def match_percent(score: Column) -> Column:
    """Convert a score to an integer percentage. Truncation is done in floating point, so 0.29 becomes 28."""
    return floor(score.cast("double") * 100).cast("int")
