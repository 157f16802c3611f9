"""Exactly-once streaming sink that commits each micro-batch as one version of a set of published tables.

No job sets a watermark, because corrections must be applied no matter how late they arrive.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitchframe.sources.published import Changes, PublishedTables
from pitchframe.workspace import checkpoint, temporary_stages

# State is never evicted, so store it off-heap in RocksDB and use changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` not already set on the session. A query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def publish_stream(
    stream: DataFrame,
    root: str,
    build_changes: Callable[[DataFrame, PublishedTables], Changes],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that commits `build_changes(batch, tables)` for each micro-batch to the tables under `root`.

    The query processes the available input and stops, unless `every` sets a trigger interval such as '1 minute'.
    Restarting on the same root resumes from the checkpoint. Each version records its batch id, so a batch that Spark
    replays after a failure is not applied twice.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        tables = PublishedTables(batch.sparkSession, root)
        if batch_id > tables.note.get("batch_id", -1):
            with temporary_stages(batch.sparkSession):
                tables.commit(build_changes(batch, tables), note={"batch_id": batch_id})
        else:
            # Stateful operators save their state only if the batch is computed.
            batch.write.format("noop").mode("append").save()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _temporary_conf_defaults(stream.sparkSession, _STATE_SETTINGS):
        return writer.option("checkpointLocation", f"{root}/checkpoint").start()


def merge_into(
    tables: PublishedTables,
    name: str,
    key: tuple[str, ...],
    delta: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return `delta` merged with the matching published rows using `combine`. `delta` must have one row per key."""
    if name not in tables:
        return delta
    delta = checkpoint(delta)
    published = tables.read(name).join(delta, list(key), "left_semi")
    return combine(published.select(*delta.columns).union(delta))


def add_to_totals(
    tables: PublishedTables, name: str, key: tuple[str, ...], delta: DataFrame
) -> DataFrame:
    """Return the updated running totals for the keys in `delta`. All non-key columns must be additive."""
    sums = [
        F.sum(column).cast(sql_type).alias(column)
        for column, sql_type in delta.dtypes
        if column not in key
    ]
    return merge_into(tables, name, key, delta, lambda df: df.groupBy(*key).agg(*sums))
