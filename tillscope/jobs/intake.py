"""Ingest CSV files by header name and compute control totals for reconciliation with each sender."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.operators.normalising import line_total
from tillscope.sources import csv_export
from tillscope.sources.scratch import stage_scope
from tillscope.sources.store import Source, Store, open_store, open_output_store

CONTROL_TOTALS_TABLE = "intake_totals"


@stage_scope()
def intake_folder(folder: str, store: Store) -> DataFrame:
    """Stage the files in ``folder`` as the store's ``invoice_lines`` and return one row of control totals per file.

    Column order may vary by file, and extra columns are allowed. A file with a missing column is rejected entirely
    without affecting the others. Rejected lines go to ``unreadable_lines`` with their file, line number and reason.
    """
    return _ingest_lines(
        csv_export.read_lines(store.spark, folder, require_header=True), store
    )


@stage_scope()
def intake_csv_files(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Restore the archived ``csv_lines`` as files, ingest them into ``output``, and return per-file control totals."""
    lines = csv_export.restore_and_read(
        open_store(spark, source).table("csv_lines"), require_header=True
    )
    return _ingest_lines(lines, open_output_store(spark, output))


def _ingest_lines(lines: DataFrame, store: Store) -> DataFrame:
    is_accepted = F.col("status") == csv_export.READABLE
    is_blank = F.col("status") == csv_export.BLANK
    totals = lines.groupBy("file_name", "missing_columns").agg(
        F.count_if(is_accepted).alias("n_accepted"),
        # Subtract one so the header line is not counted as rejected.
        F.greatest(F.count_if(~is_accepted & ~is_blank) - 1, F.lit(0)).alias(
            "n_rejected"
        ),
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("total_quantity"),
        F.coalesce(F.sum(line_total()), F.lit(0.0)).alias("total_value"),
        F.count_distinct(F.nullif("customer_id", F.lit(""))).alias("n_customers"),
    )
    parsed_rows, unreadable = csv_export.split_readable_lines(lines)
    store.publish(
        {
            "invoice_lines": parsed_rows,
            "unreadable_lines": unreadable,
            CONTROL_TOTALS_TABLE: totals,
        }
    )
    return store.table(CONTROL_TOTALS_TABLE)
