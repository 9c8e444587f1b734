"""SparkSession setup with the recommended configuration for the jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from touchline.settings import Settings

# Session config key for the JSON-serialized ``Settings`` used by queries over a data directory.
SETTINGS_CONFIG_KEY = "spark.touchline.settings"

RECOMMENDED_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parsing text costs far more per byte than opening a file, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": str(1 << 20),
    # The daily build runs the same few hundred stages for every delivery, so cache their compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("touchline").config(
        map={**RECOMMENDED_CONFIG, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_session_settings(spark: SparkSession) -> Settings:
    return Settings.from_json(spark.conf.get(SETTINGS_CONFIG_KEY, "{}"))


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
