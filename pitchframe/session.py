"""SparkSession setup with defaults tuned for this library. Any other session also works."""

import os
from pathlib import Path

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON compresses about 10x in a shuffle, so even a small partition is expensive to parse.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A load generates more classes than the default codegen cache holds, and every micro-batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With per-session class loaders, each streaming query's cloned session would recompile all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Tables have one directory per season. Listing a few hundred on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName("pitchframe").config(
        map=_SETTINGS | (settings or {})
    )
    return configure_session(
        (builder.master(master) if master else builder).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the minimum session configuration that the library requires. Called by every data source.

    Duplicate JSON keys must be allowed (the last value is used), or parsing fails. In local mode, the package is added
    to PYTHONPATH so that Python workers can import it from any working directory. On a cluster, use `--py-files`.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sc = spark.sparkContext
    import_root = str(Path(__file__).resolve().parent.parent)
    python_paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
    if sc.master.startswith("local") and import_root not in python_paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join(
            filter(None, [*python_paths, import_root])
        )
    return spark
