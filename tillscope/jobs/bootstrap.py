"""Restartable job that populates an empty store with everything the dashboard needs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial
from itertools import compress

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.concurrency import run_concurrently
from tillscope.jobs.association import run_association
from tillscope.jobs.cleaning import REPORT_FILE
from tillscope.jobs.evaluation import SUMMARY_FILE, run_evaluation
from tillscope.jobs.load import load_rows
from tillscope.jobs.outliers import run_outlier_detection
from tillscope.jobs.segmentation import run_segmentation
from tillscope.operators.constraints import RESULT_KEYS, SALES_KEYS
from tillscope.plans.outliers import is_flagged
from tillscope.plans.register import store_status
from tillscope.sources.runs import OUTLIER, find_run_by_request, read_run_results
from tillscope.sources.schemas import TABLE_SCHEMAS
from tillscope.sources.store import Source, Store, new_output_path, open_store

logger = logging.getLogger(__name__)

N_SEGMENTS = 4
REQUEST = "bootstrap"
# Spark error classes for missing or unreadable files.
READ_ERROR_CLASSES = ("PATH_NOT_FOUND", "FAILED_READ_FILE")


def bootstrap(
    spark: SparkSession, location: str, load: Callable[[Store], None]
) -> bool:
    """Populate the store with ``load``, then run and evaluate the three mining jobs. Return False if already ready.

    Each step commits independently and is skipped once committed, so a restart resumes where the job stopped.
    A store with an unreadable table is not ready. Unreadable sales data is reloaded, and nothing changes unless
    that load passes validation. Existing runs are preserved, except for their unreadable files.
    """
    store = Store(spark, location, skip_damaged=True)
    unreadable = _find_unreadable_tables(
        store,
        _find_unreadable_tables(
            store, [name for name in (*SALES_KEYS, *RESULT_KEYS) if name in store]
        ),
    )
    is_ready = (
        not unreadable
        and "transaction_headers" in store
        and store_status(spark, store).first().ready
    )
    # The store reports ready after the third run, but the job may have stopped before writing the summary.
    if is_ready and (
        SUMMARY_FILE in store or not find_run_by_request(store, OUTLIER, REQUEST)
    ):
        return False
    if unreadable:
        logger.warning(
            "these tables at %s were unreadable twice, and are rebuilt: %s",
            location,
            ", ".join(unreadable),
        )
    if not all(
        name in store and name not in unreadable for name in (*SALES_KEYS, REPORT_FILE)
    ):
        load(store)
    if unreadable_results := [name for name in unreadable if name in RESULT_KEYS]:
        store.publish(
            {name: _read_available_rows(store, name) for name in unreadable_results}
        )
    run_association(store, request=REQUEST)
    run_segmentation(store, N_SEGMENTS, request=REQUEST)
    run_outlier_detection(store, request=REQUEST)
    run_evaluation(store)
    return True


def bootstrap_store(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Bootstrap ``output`` from the export in ``source`` and return a single-row summary.

    The job runs a second time, simulating a scheduler retry, to confirm that the rerun is a no-op.
    """
    load = partial(load_rows, open_store(spark, source).table("invoice_lines"))
    location = output or str(new_output_path(spark))
    bootstrap(spark, location, load)
    if bootstrap(spark, location, load):
        logger.warning(
            "the export is too small to make the store at %s ready", location
        )

    store = Store(spark, location)
    n_segments = (
        read_run_results(store, "past_centroids")
        .agg(F.count("*").cast("int"))
        .scalar()
        .alias("n_segments")
    )
    n_flagged = (
        read_run_results(store, "past_outliers")
        .agg(F.count_if(is_flagged()))
        .scalar()
        .alias("n_flagged")
    )
    return store_status(spark, store).select(
        "n_transactions",
        "n_customers",
        "n_products",
        "n_items",
        "n_rules",
        n_segments,
        n_flagged,
        "n_runs",
        "ready",
    )


def _find_unreadable_tables(store: Store, tables: Sequence[str]) -> list[str]:
    """Return the ``tables`` that are currently unreadable. Spark raises the same errors for transient failures."""

    def is_unreadable(name: str) -> bool:
        try:
            store.table(name).count()
        except (PySparkException, Py4JJavaError) as error:
            if not any(error_class in str(error) for error_class in READ_ERROR_CLASSES):
                raise
            return True
        return False

    return list(
        compress(
            tables,
            run_concurrently(
                store.spark, [partial(is_unreadable, name) for name in tables]
            ),
        )
    )


def _read_available_rows(store: Store, table: str) -> DataFrame:
    reader = store.spark.read.schema(TABLE_SCHEMAS[table]).options(
        ignoreCorruptFiles=True, ignoreMissingFiles=True
    )
    return reader.parquet(*(str(path) for path in store.paths(table) if path.exists()))
