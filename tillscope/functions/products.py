"""Product classification and display labels derived from stock codes and descriptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Case-insensitive stock code prefixes for postage, fees, vouchers and manual adjustments.
CHARGE_PREFIXES = ("AMAZON", "POST", "DOT", "GIFT", "M", "DCGS")

# Keywords by category. The first category with a keyword in the description takes precedence.
CATEGORY_KEYWORDS = {
    "Home": ("cup", "cake", "bowl", "heart", "frame", "ceramic", "glass", "star"),
    "Kitchen": ("mug", "lunch bag", "tea set", "colander", "jam"),
    "Toys": ("toy", "teddy", "puzzle", "doll", "spaceboy", "jumbo bag"),
    "Stationery": ("pencil", "wrap", "card", "craft", "sticker", "notebook"),
    "Bags": ("bag", "bunting", "hottie", "tote"),
    "Food": ("chocolate", "biscuit", "popcorn", "tea", "coffee", "sugar", "milk"),
}
DEFAULT_CATEGORY = "Misc"

LABEL_LENGTH = 36


def is_charge(stock_code: Column) -> Column:
    """Check whether a stock code represents a non-product charge."""
    return stock_code.rlike(f"(?i)^(?:{'|'.join(CHARGE_PREFIXES)})")


def keyword_category(lowercase_column: str) -> Column:
    """Derive a category from a lowercase text column by substring matching against ``CATEGORY_KEYWORDS``."""
    branches = []
    for category, keywords in CATEGORY_KEYWORDS.items():
        match_sql = " OR ".join(
            f"contains(`{lowercase_column}`, '{keyword}')" for keyword in keywords
        )
        branches.append(F.when(F.expr(match_sql), category))
    return F.coalesce(*branches, F.lit(DEFAULT_CATEGORY))


def truncate_label(text: Column) -> Column:
    """Truncate ``text`` to the maximum chart label length."""
    return F.substring(text, 1, LABEL_LENGTH)


def product_label(product_id: Column, description: Column) -> Column:
    """Format a display label as ``id · description``, or just the ID if the description is null."""
    return F.concat_ws(" · ", product_id, truncate_label(description))
