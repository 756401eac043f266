"""Detect outlier transactions with an isolation forest and record the run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.operators.features import TRANSACTION_FEATURES, with_deviations
from tillscope.operators.isolation_forest import N_TREES, fit_forest, with_raw_score
from tillscope.operators.layout import repartition_if_small
from tillscope.operators.quantiles import exact_quantile
from tillscope.plans.transactions import transaction_features
from tillscope.sources import runs
from tillscope.sources.scratch import materialize, stage_scope
from tillscope.sources.store import Source, Store, open_store, open_output_store

CONTAMINATION = 0.05


def validate_contamination(contamination: float) -> None:
    if not 0 < contamination <= 0.5:
        raise ValueError(
            f"contamination must be above 0 and at most 0.5, not {contamination}"
        )


def with_outlier_flag(scored: DataFrame, threshold: float) -> DataFrame:
    """Add ``anomaly_score`` as ``raw_score`` minus ``threshold``, and flag negative scores as outliers."""
    score = F.col("raw_score") - threshold
    return scored.withColumns(
        {"anomaly_score": score, "is_outlier": (score < 0).cast("int")}
    )


@stage_scope()
def run_outlier_detection(
    store: Store,
    contamination: float = CONTAMINATION,
    seed: int = 42,
    request: str | None = None,
) -> str:
    """Score all transactions, flag the most anomalous ``contamination`` fraction, and return the recorded run ID.

    ``request`` is an idempotency key: if a run already exists for it, that run's ID is returned.
    """
    if existing_run_id := runs.find_run_by_request(store, runs.OUTLIER, request):
        return existing_run_id
    return _record_run(
        store,
        _score_and_flag_transactions(store, contamination, seed),
        contamination,
        seed,
        request,
    )


def detect_outlier_transactions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    contamination: float = CONTAMINATION,
    seed: int = 42,
) -> DataFrame:
    """Score the transactions in ``source``, record the run in ``output``, and return the scores and outlier flags."""
    scored = _score_and_flag_transactions(
        open_store(spark, source), contamination, seed
    )
    _record_run(
        open_output_store(spark, output), scored, contamination, seed, request=None
    )
    return scored.select(
        "transaction_id",
        "n_items",
        "total_quantity",
        "total_value",
        "anomaly_score",
        "is_outlier",
    )


def _score_and_flag_transactions(
    store: Store, contamination: float, seed: int
) -> DataFrame:
    validate_contamination(contamination)
    transactions = transaction_features(store.spark, store).select(
        "transaction_id", *TRANSACTION_FEATURES
    )
    trees = fit_forest(transactions, "transaction_id", TRANSACTION_FEATURES, seed)
    repartitioned = repartition_if_small(transactions, "transaction_id")
    scored = materialize(
        with_raw_score(repartitioned, TRANSACTION_FEATURES, trees), compact=True
    )
    return with_outlier_flag(scored, exact_quantile(scored, "raw_score", contamination))


def _record_run(
    store: Store,
    scored: DataFrame,
    contamination: float,
    seed: int,
    request: str | None,
) -> str:
    reasons = F.to_json(F.map_from_arrays("deviations.feature", "deviations.z_score"))
    results = {
        "past_outliers": with_deviations(scored).withColumn("reason_json", reasons)
    }
    params = {
        "contamination": contamination,
        "feature_cols": TRANSACTION_FEATURES,
        "random_state": seed,
    }
    notes = f"Isolation forest of {N_TREES} trees"
    return runs.record_run(store, runs.OUTLIER, params, notes, results, request=request)
