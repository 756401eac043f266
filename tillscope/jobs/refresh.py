"""Incrementally refresh a populated store from a new export in a single restartable job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.jobs.association import run_association
from tillscope.jobs.bootstrap import N_SEGMENTS
from tillscope.jobs.evaluation import run_evaluation
from tillscope.jobs.exports import export_dashboard_data
from tillscope.jobs.merge import export_label, merge_rows
from tillscope.jobs.outliers import run_outlier_detection
from tillscope.jobs.segmentation import run_segmentation
from tillscope.operators.constraints import RESULT_KEYS, SALES_KEYS
from tillscope.operators.normalising import line_total
from tillscope.plans.outliers import is_flagged
from tillscope.plans.register import store_status
from tillscope.sources.runs import ASSOCIATION, find_run_by_request, read_run_results
from tillscope.sources.scratch import create_local_dataframe, stage_scope
from tillscope.sources.store import Source, Store, open_store, open_output_store

# One row per export whose refresh has completed.
REFRESHED_EXPORTS_TABLE = "refreshed_exports"


@stage_scope()
def refresh(
    raw: DataFrame,
    store: Store,
    dashboard: str | None = None,
    free_form_dates: bool = False,
    unreadable: DataFrame | None = None,
) -> bool:
    """Merge ``raw``, run and evaluate the three mining jobs, and publish the dashboard. Return False if already done.

    The merge and the runs are recorded under the export's fingerprint and skipped on retry. The other steps
    overwrite their output, so a restart completes the refresh without creating duplicates.
    """
    label = export_label(raw, free_form_dates)
    if label in store.labels(REFRESHED_EXPORTS_TABLE) and label in store.labels(
        "transaction_items"
    ):
        return False
    merge_rows(raw, store, free_form_dates, unreadable)
    run_association(store, request=label)
    run_segmentation(store, N_SEGMENTS, request=label)
    run_outlier_detection(store, request=label)
    run_evaluation(store)
    export_dashboard_data(
        store.spark, store, dashboard or str(store.location / "dashboard")
    )
    store.publish(
        append={
            REFRESHED_EXPORTS_TABLE: create_local_dataframe(
                store.spark, [[label]], "export string"
            )
        },
        label=label,
    )
    return True


def refresh_store(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Refresh ``output``, initially a copy of ``source``, with the export in ``source`` and return a one-row summary.

    The refresh then runs a second time, as it would under a scheduler, to verify that a rerun is a no-op.
    """
    source_store = open_store(spark, source)
    store = open_output_store(spark, output)
    store.copy_missing(source_store, (*SALES_KEYS, *RESULT_KEYS))
    raw = source_store.table("invoice_lines")
    refresh(raw, store)
    if refresh(raw, store):
        raise RuntimeError(
            f"the export at {source_store.location} changed while it was merged"
        )

    # No association run is recorded without frequent itemsets, so the latest run may belong to another export.
    run_id = find_run_by_request(store, ASSOCIATION, export_label(raw))
    metrics = {
        "revenue": store.table("transaction_items").agg(
            F.coalesce(F.sum(line_total()), F.lit(0.0))
        ),
        "n_rules": store.table("past_rules", run_id).agg(
            F.count_if(F.col("run_id") == F.lit(run_id))
        ),
        "n_flagged": read_run_results(store, "past_outliers").agg(
            F.count_if(is_flagged())
        ),
    }
    metric_cols = (df.scalar().alias(name) for name, df in metrics.items())
    count_cols = ("n_transactions", "n_items", "n_customers", "n_products")
    return store_status(spark, store).select(*count_cols, *metric_cols, "n_runs")
