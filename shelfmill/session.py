"""A Spark session with the settings that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark averages block sizes, which would hide skewed partitions.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Audit counts arrive as listener events, so jobs with many tasks must not overflow the queue.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    # The JVM does not JIT-compile larger methods, so skip whole-stage codegen above this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A run compiles several hundred classes, and the default of 100 would evict them before reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Jobs run unattended, so disable the Spark UI unless their settings enable it.
    "spark.ui.enabled": "false",
}


def start_session(
    app_name: str = "shelfmill", settings: Mapping[str, Any] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and executor sizes are left to ``spark-submit``."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )
