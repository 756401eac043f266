"""Itemset and rule expressions. Itemsets are stored as JSON, processed as arrays and shown as comma-separated text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A rule must meet both thresholds to be worth reporting and acting on.
STRONG_LIFT = 1.5
STRONG_CONFIDENCE = 0.25


def parse_ids(ids_json: Column | str) -> Column:
    """Parse a JSON-encoded itemset into an array of product IDs."""
    return F.from_json(ids_json, "array<string>")


def serialize_ids(ids: Column | str) -> Column:
    """Serialize IDs as ``["a", "b"]``. Itemsets are matched across runs on this string, so spacing is significant."""
    quoted = F.transform(
        ids, lambda product_id: F.btrim(F.to_json(F.array(product_id)), F.lit("[]"))
    )
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


def format_ids(ids: Column | str) -> Column:
    """Format IDs as ``a, b``."""
    return F.array_join(ids, ", ")


def rule_product_ids() -> Column:
    """Return the sorted union of a stored rule's antecedent and consequent product IDs."""
    return F.sort_array(F.array_union(parse_ids("antecedent"), parse_ids("consequent")))


def rule_label() -> Column:
    """Format a stored rule as ``a, b → c``."""
    return F.concat_ws(
        " → ", format_ids(parse_ids("antecedent")), format_ids(parse_ids("consequent"))
    )


def display_order() -> list[Column]:
    """Return the sort keys for stored rules: lift descending, with antecedent and consequent as tiebreakers."""
    return [F.desc("lift"), F.col("antecedent"), F.col("consequent")]


def is_strong(
    min_lift: float = STRONG_LIFT, min_confidence: float = STRONG_CONFIDENCE
) -> Column:
    return (F.col("lift") >= min_lift) & (F.col("confidence") >= min_confidence)


def contains_all(basket: Column, ids: Column) -> Column:
    """Check whether the ``basket`` array contains every element of ``ids``."""
    return F.forall(ids, lambda product_id: F.array_contains(basket, product_id))
