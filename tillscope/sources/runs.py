"""Append-only registry of mining runs, with helpers for reading their results."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.sources.schemas import TABLE_SCHEMAS
from tillscope.sources.scratch import create_local_dataframe
from tillscope.sources.store import Store

ASSOCIATION, CLUSTERING, OUTLIER = RUN_TYPES = ("association", "clustering", "outlier")

RUN_TYPE_OF_TABLE = {
    "past_itemsets": ASSOCIATION,
    "past_rules": ASSOCIATION,
    "past_centroids": CLUSTERING,
    "past_assignments": CLUSTERING,
    "past_outliers": OUTLIER,
}


def newest_first() -> list[Column]:
    """Return sort keys that order runs newest first. Timestamps have second precision, so ``run_id`` breaks ties."""
    return [F.desc("created_at"), F.desc("run_id")]


def get_run_parameter(name: str, data_type: str = "string") -> Column:
    """Extract a parameter from a run's ``params_json``, or null if it is missing."""
    return F.get_json_object("params_json", f"$.{name}").try_cast(data_type)


def get_runs_by_type(store: Store, run_type: str) -> DataFrame:
    return store.table("mining_runs").filter(F.col("run_type") == run_type)


def get_latest_run_ids(store: Store, run_type: str, limit: int) -> list[str]:
    run_ids_df = (
        get_runs_by_type(store, run_type).orderBy(*newest_first()).select("run_id")
    )
    return [row.run_id for row in run_ids_df.take(limit)]


def latest_run_id(store: Store, run_type: str) -> str | None:
    return next(iter(get_latest_run_ids(store, run_type, 1)), None)


def read_run_results(store: Store, table: str, run_id: str | None = None) -> DataFrame:
    """Read one run's rows from a result table, defaulting to the latest run. The result is empty if there is no run.

    The id is resolved first and used as a literal, which prunes the other runs' directories and row groups.
    """
    if run_id is None:
        run_id = latest_run_id(store, RUN_TYPE_OF_TABLE[table])
    return store.table(table, label=run_id).filter(F.col("run_id") == F.lit(run_id))


def find_run_by_request(store: Store, run_type: str, request: str | None) -> str | None:
    """Return the id of the run with this type and idempotency key ``request``, if any, so that retries are safe."""
    if request is None:
        return None
    runs = (
        get_runs_by_type(store, run_type)
        .filter(get_run_parameter("request") == request)
        .select("run_id")
        .collect()
    )
    return runs[0].run_id if runs else None


def record_run(
    store: Store,
    run_type: str,
    params: dict,
    notes: str,
    results: Mapping[str, DataFrame],
    replace: Mapping[str, DataFrame | dict] | None = None,
    request: str | None = None,
) -> str:
    """Atomically append a run and its results and replace the datasets in ``replace``; return the new run id."""
    run_id = uuid.uuid4().hex[:12]
    if request is not None:
        params = {**params, "request": request}
    run_row = (
        run_id,
        run_type,
        _next_run_timestamp(store),
        json.dumps(params, default=str),
        notes,
    )
    tables = {
        name: df.withColumn("run_id", F.lit(run_id)) for name, df in results.items()
    }
    tables["mining_runs"] = create_local_dataframe(
        store.spark, [run_row], TABLE_SCHEMAS["mining_runs"]
    )
    store.publish(replace=replace, append=tables, label=run_id)
    return run_id


def _next_run_timestamp(store: Store) -> datetime:
    """Return the current UTC time, advanced past every recorded run so that the new run always sorts as the latest."""
    now = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    latest_run = (
        store.table("mining_runs")
        .select("created_at")
        .orderBy(F.desc("created_at"))
        .first()
    )
    return max(now, latest_run.created_at + timedelta(seconds=1)) if latest_run else now
