"""Incrementally maintain the clean and quarantine tables from late, duplicated and out-of-order export rows.

The streaming state stores two values per distinct row digest: the occurrence count and the XOR of the line numbers.
Everything derived from it is a minimum or a sum, so neither table depends on how the rows are batched or on
the order of the batches.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillscope.functions.dates import any_format_date, fixed_format_date
from tillscope.operators.cleaning import (
    DUPLICATE,
    FIELDS,
    LINE_KEY,
    DateParser,
    tidied,
    with_rejection_reason,
)
from tillscope.operators.joins import lookup, with_group_totals
from tillscope.sources.scratch import materialize
from tillscope.sources.store import Source, Store, open_store, open_output_store
from tillscope.streaming.replay import replay_table
from tillscope.streaming.upserts import LiveTable, start_upsert_query, split_by_hash

# These take the first non-null value by line number. That number is stored too, as a later batch may have a lower one.
FIRST_NON_NULL_COLUMNS = (
    "description",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)


def _merge_line_column(column: str) -> Column:
    if column in FIRST_NON_NULL_COLUMNS:
        return F.min_by(column, f"{column}_line")
    return F.sum(column) if column == "quantity" else F.min(column)


CLEAN_LINES = LiveTable("clean_lines", LINE_KEY, _merge_line_column)
# Holds every invalid row with its rejection reason, and every occurrence of a duplicated row. Any batch can change
# which occurrence is the original, so ``read_quarantined_lines`` resolves that at read time.
QUARANTINE_CANDIDATES = LiveTable("quarantined_lines", ("line_no",))
_IS_QUARANTINE_CANDIDATE = "reason IS NOT NULL OR copies > 1"


def maintain_clean_lines(
    raw: DataFrame,
    store: Store,
    every: str | None = None,
    free_form_dates: bool = False,
) -> StreamingQuery:
    """Start a query that upserts clean lines and quarantines rejected rows for each micro-batch of export rows."""
    rows = tidied(raw.select("line_no", *FIELDS)).withColumn(
        "digest", F.unhex(F.md5(F.to_json(F.struct(*FIELDS))))
    )
    state = rows.groupBy("digest").agg(
        F.count("*").alias("copies"), F.bit_xor("line_no").alias("line_no")
    )
    prepare = partial(
        _classify_batch, any_format_date if free_form_dates else fixed_format_date
    )
    targets = {
        CLEAN_LINES: _compute_line_updates,
        QUARANTINE_CANDIDATES: _get_quarantine_candidates,
    }
    return start_upsert_query(
        rows.unionByName(state, allowMissingColumns=True),
        store,
        targets,
        every,
        prepare,
    )


def read_clean_lines(store: Store) -> DataFrame:
    return CLEAN_LINES.read(store).select(*FIELDS)


def read_quarantined_lines(store: Store) -> DataFrame:
    """Return one row per rejected ``line_no``, with its normalized fields, ``reason`` and ``duplicate_of`` line."""
    candidates = with_group_totals(
        QUARANTINE_CANDIDATES.read(store),
        ["digest"],
        {"first": F.min("line_no")},
        spread_by="line_no",
    )
    is_duplicate = F.col("line_no") > F.col("first")
    reason = F.when(is_duplicate, DUPLICATE).otherwise(F.col("reason")).alias("reason")
    classified = candidates.select(
        "line_no",
        *FIELDS,
        reason,
        F.when(is_duplicate, F.col("first")).alias("duplicate_of"),
    )
    return classified.filter("reason IS NOT NULL")


def stream_clean_invoice_lines(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    free_form_dates: bool = False,
) -> DataFrame:
    """Replay the export as a stream and return the resulting clean lines."""
    store = open_output_store(spark, output)
    raw = replay_table(open_store(spark, source), "invoice_lines", store)
    maintain_clean_lines(raw, store, free_form_dates=free_form_dates).awaitTermination()
    return read_clean_lines(store)


def _classify_batch(read_date: DateParser, batch: DataFrame) -> DataFrame:
    """Add each row's rejection reason and prior state, derived by subtracting this batch from the updated state.

    Unique rows have no prior state, so only duplicate candidates are aggregated and joined with their state.
    """
    is_data_row = F.isnull("copies")
    digest_hash = F.xxhash64("digest")
    updated_state = batch.filter("copies > 1").select("digest", "line_no", "copies")
    candidates, unique_rows = split_by_hash(
        batch.filter(is_data_row).drop("copies"),
        digest_hash,
        updated_state.select(digest_hash),
    )
    prior_state = (
        updated_state.unionByName(candidates, allowMissingColumns=True)
        .groupBy("digest")
        .agg(
            F.sum(F.coalesce("copies", F.lit(-1))).alias("earlier_copies"),
            F.bit_xor("line_no").alias("earlier_line"),
            F.min(F.when(is_data_row, F.col("line_no"))).alias("lowest_line"),
            F.max("copies").alias("copies"),
        )
    )
    duplicate_state = materialize(prior_state.filter("copies > 1"))
    rows = lookup(
        candidates, duplicate_state, "digest", "left", spread_by="line_no"
    ).unionByName(unique_rows, allowMissingColumns=True)
    is_lowest = F.isnull("copies") | (F.col("line_no") == F.col("lowest_line"))
    classified = with_rejection_reason(
        rows.fillna(0, "earlier_copies").withColumn("is_lowest", is_lowest), read_date
    )
    # Digests do not compress, so keep them only for the rows written to the quarantine table.
    return materialize(
        classified.withColumn(
            "digest", F.when(F.expr(_IS_QUARANTINE_CANDIDATE), F.col("digest"))
        ),
        compact=True,
    )


def _compute_line_updates(rows: DataFrame) -> DataFrame:
    """Compute a batch's clean line updates. A previously seen row may lower the line number but adds no quantity."""
    valid_rows = rows.filter("is_lowest AND reason IS NULL").withColumn(
        "invoice_date", F.col("parsed_date")
    )
    quantity = F.expr("if(earlier_copies = 0, nvl(quantity, 0), 0) AS quantity")
    line_no_columns = (
        F.when(F.col(name).isNotNull(), F.col("line_no")).alias(f"{name}_line")
        for name in FIRST_NON_NULL_COLUMNS
    )
    return CLEAN_LINES.combined_batch(
        valid_rows.select(
            *LINE_KEY, quantity, *FIRST_NON_NULL_COLUMNS, *line_no_columns
        )
    )


def _get_quarantine_candidates(rows: DataFrame) -> DataFrame:
    """Return invalid and duplicated rows, including a previously unique row when its first duplicate arrives."""
    line_numbers = F.expr(
        "explode(if(is_lowest AND earlier_copies = 1, array(line_no, earlier_line), array(line_no)))"
    )
    return rows.filter(_IS_QUARANTINE_CANDIDATE).select(
        line_numbers.alias("line_no"), "digest", *FIELDS, "reason"
    )
