"""SparkSession factory with defaults tuned for this library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Narrow tables compress well, so even a file of a few megabytes benefits from several tasks.
    "spark.sql.files.openCostInBytes": str(512 * 1024),
    # The JVM does not JIT-compile larger methods, so skip whole-stage codegen for very wide tables.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A training job generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when ``spark-submit`` provides it."""
    builder = SparkSession.builder.appName("foldwise").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
