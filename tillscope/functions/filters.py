"""Optional filter predicates. Arguments set to None are ignored."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def equal_to(**column_values: object) -> Column:
    """Build a predicate matching rows whose columns equal the given values."""
    condition = F.lit(True)
    for name, value in column_values.items():
        if value is not None:
            condition &= F.col(name) == value
    return condition


def within_days(start_date: str | None, end_date: str | None) -> Column:
    """Match rows invoiced in an inclusive date range. The column is compared directly to allow predicate pushdown."""
    invoice_date = F.col("invoice_date")
    condition = F.lit(True)
    if start_date:
        condition &= invoice_date >= F.lit(date.fromisoformat(start_date)).cast(
            "timestamp_ntz"
        )
    if end_date:
        condition &= invoice_date < F.lit(
            date.fromisoformat(end_date) + timedelta(days=1)
        ).cast("timestamp_ntz")
    return condition
