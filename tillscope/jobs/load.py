"""Full refresh of the sales tables from a raw export."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.concurrency import run_concurrently
from tillscope.functions.dates import any_format_date, fixed_format_date
from tillscope.jobs.cleaning import REPORT_FILE, build_report_document
from tillscope.operators import cleaning, normalising
from tillscope.operators.constraints import (
    SALES_FOREIGN_KEYS,
    SALES_KEYS,
    check_sales_constraints,
)
from tillscope.operators.joins import lookup
from tillscope.sources import csv_export
from tillscope.sources.scratch import materialize, stage_scope
from tillscope.sources.store import Source, Store, open_store, open_output_store

# Rows rejected by cleaning, and the accepted rows of invoices that may gain rows in a later quarantine release.
QUARANTINE = "quarantined_rows"
RELEASE_CONTEXT = "rows_beside_quarantined"
# Maps each table to its row count field in the cleaning report.
TABLE_SIZES = {
    "customers": "n_customers",
    "products": "n_products",
    "transaction_headers": "n_transactions",
}


class InvalidLoad(ValueError):
    """The loaded tables violate an integrity constraint and were not published."""


@stage_scope()
def load_csv_folder(
    folder: str, store: Store, free_form_dates: bool = False, quarantine: bool = False
) -> None:
    """Overwrite the sales tables with the CSV exports in ``folder``, storing unparseable lines separately."""
    raw, unreadable = csv_export.read_export(store.spark, folder)
    load_rows(raw, store, free_form_dates, unreadable, quarantine)


@stage_scope()
def load_rows(
    raw: DataFrame,
    store: Store,
    free_form_dates: bool = False,
    unreadable: DataFrame | None = None,
    quarantine: bool = False,
) -> None:
    """Clean ``raw`` and atomically overwrite the four sales tables, the cleaning report and the side outputs.

    Nothing is published unless the written tables pass ``validate_sales``. Recorded runs are preserved. With
    ``free_form_dates``, free-form dates are parsed instead of dropped. With ``quarantine``, rejected rows are stored.
    """
    cleaning_result, side_outputs = clean_export(
        raw, free_form_dates, unreadable, export_no=0 if quarantine else None
    )
    lines = cleaning.extract_clean_lines(cleaning_result)
    # Truncate the previous quarantine so its rows cannot be released into the newly loaded tables.
    truncated_tables = {
        name: store.table(name).limit(0)
        for name in (QUARANTINE, RELEASE_CONTEXT)
        if name in store
    }
    tables = {
        "customers": normalising.customers_of(lines),
        "products": lambda: normalising.catalogue_of(lines),
        "transaction_headers": sort_for_write(
            "transaction_headers", normalising.headers_of(lines)
        ),
        "transaction_items": sort_for_write(
            "transaction_items", normalising.items_of(lines)
        ),
    }

    def validate_and_report(staged: Store) -> dict[str, dict]:
        return {
            REPORT_FILE: validated_report(
                {name: staged.table(name) for name in SALES_KEYS}, cleaning_result
            )
        }

    store.publish(
        {**tables, **truncated_tables, **side_outputs}, check=validate_and_report
    )


def clean_export(
    raw: DataFrame,
    free_form_dates: bool,
    unreadable: DataFrame | None,
    export_no: int | None,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return the cleaning result and side output tables. Rejected rows are quarantined if ``export_no`` is given."""
    parse_date = any_format_date if free_form_dates else fixed_format_date
    side_outputs = {} if unreadable is None else {"unreadable_lines": unreadable}
    unique_rows, other_rows = cleaning.split_unique_key_rows(raw, parse_date)
    if export_no is None:
        merged = cleaning.build_cleaning_result(other_rows, parse_date)
    else:
        audited = materialize(
            cleaning.audit_raw_rows(other_rows, parse_date).select(
                *unique_rows.columns, "duplicate_of"
            )
        )
        merged = cleaning.outcome_of(audited)
        all_rows = audited.unionByName(unique_rows, allowMissingColumns=True)
        columns = (F.lit(export_no).alias("export_no"), "line_no", *cleaning.FIELDS)
        bad_date_keys = materialize(
            all_rows.filter("reason = 'bad_date'").select("invoice_no").distinct()
        )
        context = lookup(
            all_rows.filter("reason IS NULL"),
            bad_date_keys,
            "invoice_no",
            "left_semi",
            spread_by="line_no",
        )
        side_outputs[QUARANTINE] = all_rows.filter("reason IS NOT NULL").select(
            *columns, "reason", "duplicate_of"
        )
        side_outputs[RELEASE_CONTEXT] = context.select(*columns)
    result = materialize(merged).unionByName(
        cleaning.unique_key_cleaning_result(unique_rows)
    )
    return result, {
        **side_outputs,
        "unpriced_lines": normalising.unpriced_lines(
            cleaning.extract_clean_lines(result)
        ),
    }


def sort_for_write(table: str, df: DataFrame) -> DataFrame:
    """Sort within partitions so filters can skip row groups: headers by date, other tables by key."""
    return df.sortWithinPartitions(
        "invoice_date" if table == "transaction_headers" else SALES_KEYS[table][0]
    )


def validate_sales(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Validate the sales tables and return their row counts.

    Raises ``InvalidLoad`` on duplicate keys, nulls in required columns or orphaned foreign keys.
    """
    foreign_keys = {fk.target: f"{fk.table}.{fk.column}" for fk in SALES_FOREIGN_KEYS}
    row_counts, violations = dict.fromkeys(tables, 0), {}
    for table, n_keys, n_duplicates, n_incomplete, n_orphaned in sorted(
        check_sales_constraints(tables).collect()
    ):
        row_counts[table] = n_keys
        violations[f"dangling {foreign_keys.get(table)}"] = n_orphaned
        violations |= {
            f"repeated keys in {table}": n_duplicates,
            f"incomplete rows in {table}": n_incomplete,
        }
    if any(violations.values()):
        raise InvalidLoad(
            "; ".join(
                f"{check}: {count}" for check, count in violations.items() if count
            )
        )
    return row_counts


def validated_report(
    tables: Mapping[str, DataFrame], cleaning_result: DataFrame
) -> dict:
    """Validate an export's four tables and build its report, reusing the row counts to avoid three distinct counts."""
    summary = cleaning.summarise_cleaning(cleaning_result).drop(*TABLE_SIZES.values())
    row_counts, stats = run_concurrently(
        cleaning_result.sparkSession, [lambda: validate_sales(tables), summary.first]
    )
    return build_report_document(
        stats.asDict()
        | {name: row_counts[table] for table, name in TABLE_SIZES.items()}
    )


@stage_scope()
def load_csv_export(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Restore the archived ``csv_lines`` as files, load them into ``output``, and return the stored items."""
    raw, unreadable = csv_export.split_readable_lines(
        csv_export.restore_and_read(open_store(spark, source).table("csv_lines"))
    )
    store = open_output_store(spark, output)
    load_rows(raw, store, unreadable=unreadable)
    return store.table("transaction_items")
