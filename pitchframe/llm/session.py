"""Spark session configuration for jobs that pass full documents to Python workers."""

from pyspark.sql import SparkSession

from pitchframe import session

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the standard session configuration and cap the Arrow batch size unless it is already set.

    Each task has several batches in flight in off-heap memory, and the operators process much smaller chunks anyway.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, "4m")
    return session.configure_session(spark)
