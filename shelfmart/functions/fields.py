"""Parsers for the raw text fields of a product page."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmart.schemas import UNKNOWN_CATEGORY

# Formats used on shop pages for amounts, stock counts, review counts and ratings from 0 to 5.
AMOUNT_PATTERN = r"[0-9]+\.?[0-9]*"
STOCK_PATTERN = r"(?U)\(([0-9]+)\s+available\)"
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
RATING_WORDS = ("Zero", "One", "Two", "Three", "Four", "Five")
RATING_CLASS = "star-rating"


def parse_price(text: Column) -> Column:
    """Parse the first unsigned number, or return null. Parsing stops at a thousands separator."""
    return F.regexp_substr(text, F.lit(AMOUNT_PATTERN)).try_cast("double")


def parse_stock(text: Column) -> Column:
    """Extract N from ``(N available)``. Return null, not 0, if the page shows no count."""
    return F.regexp_extract(text, STOCK_PATTERN, 1).try_cast("int")


def parse_rating(css_classes: Column) -> Column:
    """Parse the rating from the first CSS class other than ``star-rating``; 0 if unrecognised."""
    rating_word = F.get(F.array_remove(css_classes, RATING_CLASS), 0)
    position = F.array_position(F.lit(list(RATING_WORDS)), rating_word)
    return F.greatest(position - 1, F.lit(0)).cast("int")


def leaf_category(breadcrumb: Column) -> Column:
    """Return the last link text of a breadcrumb, or ``Unknown`` if it has no links."""
    return F.coalesce(F.try_element_at(breadcrumb, F.lit(-1)), F.lit(UNKNOWN_CATEGORY))
