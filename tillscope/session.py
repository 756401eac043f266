"""Spark session configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle for the next stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A single job overflows the default codegen cache of 100 classes, so repeated steps would be recompiled.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def session_builder(name: str = "tillscope") -> SparkSession.Builder:
    """Return a session builder with ``SETTINGS``; master and resources are left to the caller or spark-submit."""
    return SparkSession.builder.appName(name).config(map=SETTINGS)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting. If contexts overlap, only the one that changed it restores it."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value != value:
            spark.conf.set(name, previous_value)
