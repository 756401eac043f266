"""Clean raw export rows into one line per invoice and product.

Strings are normalised, rows are deduplicated, rows that fail validation are dropped, and the rest are merged per
invoice and product. Every step works within an invoice, so one shuffle serves them all and leaves each basket's lines
co-located for downstream steps. Hot (skewed) invoices take a separate path that uses map-side partial aggregation, so
even a row duplicated a billion times never has all its copies sent to one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.dates import fixed_format_date
from tillscope.functions.products import is_charge
from tillscope.functions.text import clean_text
from tillscope.operators.joins import lookup, split_hot_keys
from tillscope.operators.layout import evaluate_once, repartition_if_small
from tillscope.sources.schemas import EXPORT_FIELDS
from tillscope.sources.scratch import materialize

FIELDS = tuple(EXPORT_FIELDS)
LINE_KEY = ("invoice_no", "stock_code")
STRING_FIELDS = tuple(
    name for name, dtype in EXPORT_FIELDS.items() if dtype == "string"
)
DUPLICATE = "duplicate"
# Maximum number of 64-bit words in the Bloom filter of ``split_unique_key_rows``, which bounds its broadcast size.
FILTER_WORDS = 1 << 20

DateParser = Callable[[Column], Column]
Step = Callable[[DataFrame], DataFrame]


def is_cancelled() -> Column:
    return F.col("invoice_no").startswith("C")


def rules() -> dict[str, Column]:
    """Return the rejection rules for normalised rows, in evaluation order. A null condition does not reject a row."""
    return {
        "cancelled": is_cancelled(),
        "no_customer": F.col("customer_id").isNull(),
        "non_product": is_charge(F.col("stock_code")),
        "bad_qty_price": (F.col("quantity") <= 0) | (F.col("unit_price") <= 0),
        "bad_date": F.col("parsed_date").isNull(),
        "no_key": F.col("invoice_no").isNull() | F.col("stock_code").isNull(),
    }


def tidied(raw: DataFrame, columns: Iterable[str] = STRING_FIELDS) -> DataFrame:
    """Normalise string ``columns`` by trimming them and replacing missing-value placeholders with null."""
    return raw.withColumns({name: clean_text(name) for name in columns})


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate normalised rows, keeping the lowest ``line_no`` and counting occurrences in ``copies``."""
    return rows.groupBy(*FIELDS).agg(
        F.min("line_no").alias("line_no"), F.count("*").alias("copies")
    )


def with_rejection_reason(
    rows: DataFrame, parse_date: DateParser = fixed_format_date
) -> DataFrame:
    """Add ``parsed_date`` and ``reason`` (the first failed rule, or null for a valid row) to normalised rows."""
    parsed = evaluate_once(rows, parsed_date=parse_date(F.col("invoice_date")))
    return parsed.withColumn(
        "reason",
        F.coalesce(
            *(F.when(condition, reason) for reason, condition in rules().items())
        ),
    )


def first_non_null(name: str, order_by: Column | str) -> Column:
    """Aggregate a column to its first non-null value by ``order_by``, regardless of input row order."""
    order_col = F.col(order_by) if isinstance(order_by, str) else order_by
    return F.min_by(name, F.when(F.col(name).isNotNull(), order_col)).alias(name)


def clean_lines(
    raw: DataFrame, parse_date: DateParser = fixed_format_date
) -> DataFrame:
    """Return one merged line per invoice and product, with the eight export fields and ``invoice_date`` parsed."""

    def merge_lines(rows: DataFrame) -> DataFrame:
        valid_rows = with_rejection_reason(distinct_rows(rows), parse_date).filter(
            F.col("reason").isNull()
        )
        return valid_rows.groupBy(*LINE_KEY).agg(*_merge_aggregates())

    return _apply_per_invoice(raw, merge_lines, merge_lines)


def build_cleaning_result(
    raw: DataFrame, parse_date: DateParser = fixed_format_date
) -> DataFrame:
    """Return the clean lines (``reason`` is null) and the rejected rows, aggregated per line and reason.

    Each row has the number of raw rows (``copies``) and distinct rows (``n_rows``) it represents. The result is the
    input to ``extract_clean_lines`` and ``summarise_cleaning``.
    """

    def merge_lines(rows: DataFrame) -> DataFrame:
        validated = with_rejection_reason(distinct_rows(rows), parse_date)
        counts = (F.count("*").alias("n_rows"), F.sum("copies").alias("copies"))
        return validated.groupBy(*LINE_KEY, "reason").agg(*_merge_aggregates(), *counts)

    return _apply_per_invoice(raw, merge_lines, merge_lines)


def outcome_of(audited: DataFrame) -> DataFrame:
    """Aggregate the output of ``audit_raw_rows`` into the format of ``build_cleaning_result``."""
    counts = (
        F.count_if(~F.col("reason").eqNullSafe(DUPLICATE)).alias("n_rows"),
        F.count("*").alias("copies"),
    )
    return audited.groupBy(*LINE_KEY, "reason").agg(*_merge_aggregates(), *counts)


def cleaning_result_by_invoice(audited: DataFrame) -> DataFrame:
    """Compute ``outcome_of``, keeping the lines of each non-hot invoice co-located for downstream steps."""
    regular, hot = split_hot_keys(audited, ["invoice_no"])
    return (
        outcome_of(regular)
        if hot is None
        else outcome_of(regular).union(outcome_of(hot))
    )


def split_unique_key_rows(
    raw: DataFrame, parse_date: DateParser = fixed_format_date
) -> tuple[DataFrame, DataFrame]:
    """Split normalised rows into those with a provably unique line key, with their rejection reason, and the rest.

    A row with a unique key needs no deduplication or merging, and so no shuffle. Only hashes are shuffled here, to
    build a Bloom filter of the duplicate keys. A false positive puts a unique row with the rest, which is harmless.
    """

    def with_key_hash(rows: DataFrame) -> DataFrame:
        return tidied(rows.select("line_no", *FIELDS), LINE_KEY).withColumn(
            "hash", F.xxhash64(*LINE_KEY)
        )

    word_index = F.pmod("hash", F.lit(FILTER_WORDS))
    bit_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in (40, 48, 56)
        )
    )
    duplicate_hashes = with_key_hash(raw).groupBy("hash").count().filter("count > 1")
    bloom_filter = materialize(
        duplicate_hashes.groupBy(word_index.alias("word")).agg(
            F.bit_or(bit_mask).alias("bits")
        )
    )
    probed = with_key_hash(repartition_if_small(raw, "line_no")).join(
        F.broadcast(bloom_filter), word_index == F.col("word"), "left"
    )
    is_unique = F.coalesce("bits", F.lit(0)).bitwiseAND(bit_mask) != bit_mask
    flagged = tidied(
        probed.select("line_no", *FIELDS, is_unique.alias("lone")),
        STRING_FIELDS[len(LINE_KEY) :],
    )
    rows = materialize(with_rejection_reason(flagged, parse_date), compact=True)
    return rows.filter("lone").drop("lone"), rows.filter("NOT lone").select(
        "line_no", *FIELDS
    )


def unique_key_cleaning_result(unique_rows: DataFrame) -> DataFrame:
    """Convert the unique-key rows from ``split_unique_key_rows`` to the format of ``build_cleaning_result``."""
    quantity = F.coalesce(F.col("quantity").cast("long"), F.lit(0))
    one = F.lit(1).cast("long")
    lines = unique_rows.withColumns(
        {"quantity": quantity, "invoice_date": F.col("parsed_date")}
    )
    return lines.select(*FIELDS, "reason", one.alias("n_rows"), one.alias("copies"))


def extract_clean_lines(cleaning_result: DataFrame) -> DataFrame:
    """Extract from a cleaning result the same rows that ``clean_lines`` returns."""
    return cleaning_result.filter(F.col("reason").isNull()).select(*FIELDS)


def summarise_cleaning(cleaning_result: DataFrame) -> DataFrame:
    """Return one row with the number of rows each step removed and statistics on the clean data.

    The removed counts and ``clean_rows`` add up to ``raw_rows``.
    """
    is_clean = F.col("reason").isNull()

    def sum_or_zero(count: Column) -> Column:
        return F.coalesce(F.sum(count), F.lit(0))

    def count_rejected(reason: str) -> Column:
        return sum_or_zero(F.when(F.col("reason") == reason, F.col("n_rows")))

    def value_if_clean(name: str) -> Column:
        return F.when(is_clean, F.col(name))

    return cleaning_result.agg(
        sum_or_zero(F.col("copies")).alias("raw_rows"),
        sum_or_zero(F.col("copies") - F.col("n_rows")).alias("dupes_removed"),
        count_rejected("cancelled").alias("cancelled_removed"),
        count_rejected("no_customer").alias("null_customer_removed"),
        count_rejected("non_product").alias("junk_stockcode_removed"),
        count_rejected("bad_qty_price").alias("bad_qty_price_removed"),
        count_rejected("bad_date").alias("bad_dates_removed"),
        (count_rejected("no_key") + sum_or_zero(value_if_clean("n_rows") - 1)).alias(
            "deduped_pairs"
        ),
        F.count_if(is_clean).alias("clean_rows"),
        F.count_distinct(value_if_clean("customer_id")).alias("n_customers"),
        F.count_distinct(value_if_clean("stock_code")).alias("n_products"),
        F.count_distinct(value_if_clean("invoice_no")).alias("n_transactions"),
        F.min(value_if_clean("invoice_date")).alias("date_min"),
        F.max(value_if_clean("invoice_date")).alias("date_max"),
    )


def audit_raw_rows(
    raw: DataFrame, parse_date: DateParser = fixed_format_date
) -> DataFrame:
    """Return every raw row with its normalised and ``original`` fields, plus ``reason`` and ``duplicate_of`` if any."""

    def add_first_by_window(rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "first", F.min("line_no").over(Window.partitionBy(*FIELDS))
        )

    def add_first_by_lookup(rows: DataFrame) -> DataFrame:
        # Wrap the fields in a struct to make the join null-safe.
        join_key = F.struct(*FIELDS).alias("content")
        duplicates = (
            distinct_rows(rows)
            .filter(F.col("copies") > 1)
            .select(join_key, F.col("line_no").alias("first"))
        )
        return lookup(
            rows.select("*", join_key),
            materialize(duplicates),
            "content",
            "left",
            spread_by="line_no",
        )

    validated = with_rejection_reason(
        _apply_per_invoice(raw, add_first_by_window, add_first_by_lookup), parse_date
    )
    is_duplicate = F.col("line_no") != F.col("first")
    reason = F.when(is_duplicate, DUPLICATE).otherwise(F.col("reason"))
    return validated.withColumns(
        {"reason": reason, "duplicate_of": F.when(is_duplicate, F.col("first"))}
    ).drop("first")


def _apply_per_invoice(raw: DataFrame, regular_step: Step, hot_step: Step) -> DataFrame:
    """Normalise rows, keeping their ``original`` fields, and apply the regular or hot step to each whole invoice."""
    keyed = tidied(
        raw.select("line_no", *FIELDS, F.col("invoice_no").alias("untidy_no")),
        ["invoice_no"],
    )
    original = F.struct(F.col("untidy_no").alias("invoice_no"), *FIELDS[1:])
    regular, hot = split_hot_keys(keyed, ["invoice_no"])
    result = regular_step(
        tidied(regular.withColumn("original", original), STRING_FIELDS[1:])
    )
    if hot is None:
        return result
    return result.union(
        hot_step(
            tidied(hot.withColumn("original", original), STRING_FIELDS[1:])
        ).select(*result.columns)
    )


def _merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge the valid rows of one invoice and product."""
    return [
        first_non_null("description", "line_no"),
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity"),
        F.min_by("parsed_date", "line_no").alias("invoice_date"),
        *(
            first_non_null(name, "line_no")
            for name in ("unit_price", "customer_id", "country")
        ),
    ]
