"""Build an evaluation summary with metrics for the latest run of each mining job."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.concurrency import run_concurrently
from tillscope.jobs.segmentation import SCAN_FILE
from tillscope.plans.outliers import is_flagged
from tillscope.sources import runs
from tillscope.sources.scratch import create_local_dataframe
from tillscope.sources.store import Source, Store, open_store, open_output_store

SUMMARY_FILE = "evaluation_summary.json"


def run_evaluation(store: Store, output: Store | None = None) -> dict:
    """Overwrite the evaluation summary in ``output`` (default: ``store``) and return it.

    The summary has a section for each mining job with a recorded run, plus the segment-count scan if available.
    """
    section_specs = {
        "association": ("past_rules", _rule_metrics),
        "clustering": ("past_assignments", _segment_metrics),
        "outliers": ("past_outliers", _outlier_metrics),
    }
    sections = run_concurrently(
        store.spark,
        [partial(_build_section, store, *spec) for spec in section_specs.values()],
    )
    summary = store.document(SCAN_FILE) or {}
    summary.update(
        {
            name: section
            for name, section in zip(section_specs, sections, strict=True)
            if section
        }
    )
    (output or store).publish({SUMMARY_FILE: summary})
    return summary


def evaluation_summary(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the summary to ``output`` and return it as a single row, with nulls for mining jobs that have no run."""
    summary = run_evaluation(
        open_store(spark, source), open_output_store(spark, output)
    )
    rules, segments, outliers = (
        summary.get(name, {}) for name in ("association", "clustering", "outliers")
    )
    row = (
        *map(rules.get, ("run_id", "n_rules", "avg_lift", "avg_conf")),
        *map(segments.get, ("run_id", "k")),
        ",".join(map(str, segments["sizes"])) if segments else None,
        *map(outliers.get, ("run_id", "flagged", "total")),
    )
    schema = (
        "association_run string, n_rules long, avg_lift double, avg_conf double, "
        "clustering_run string, k int, sizes string, outlier_run string, flagged long, total long"
    )
    return create_local_dataframe(spark, [row], schema)


def _build_section(
    store: Store, table: str, figures: Callable[[DataFrame], dict]
) -> dict | None:
    run_id = runs.latest_run_id(store, runs.RUN_TYPE_OF_TABLE[table])
    return (
        None
        if run_id is None
        else {"run_id": run_id, **figures(runs.read_run_results(store, table, run_id))}
    )


def _rule_metrics(rules: DataFrame) -> dict:
    n_rules, avg_lift, avg_confidence = rules.agg(
        F.count("*"), F.avg("lift"), F.avg("confidence")
    ).first()
    return {
        "n_rules": n_rules,
        "avg_lift": avg_lift or 0.0,
        "avg_conf": avg_confidence or 0.0,
    }


def _segment_metrics(assignments: DataFrame) -> dict:
    sizes = [
        size
        for _, size in sorted(assignments.groupBy("cluster_label").count().collect())
    ]
    return {"k": len(sizes), "sizes": sizes}


def _outlier_metrics(scores: DataFrame) -> dict:
    return (
        scores.agg(
            F.count_if(is_flagged()).alias("flagged"), F.count("*").alias("total")
        )
        .first()
        .asDict()
    )
