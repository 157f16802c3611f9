"""Scratch space in the cluster's shared checkpoint directory, where intermediate results survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from pitchframe import filesystem

_STAGE_PREFIX = ContextVar("stage_prefix", default="")


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or _create_local_temp_dir())
    return sc.getCheckpointDir()


def _create_local_temp_dir() -> str:
    """Create a temporary directory that is removed when the process exits."""
    temp_dir = tempfile.mkdtemp(prefix="pitchframe-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{label}-{uuid.uuid4().hex}"


def write_new_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet to `path`, which must not exist, and return a DataFrame that reads it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as a scratch table, enabling column pruning and accurate join size estimates downstream."""
    return write_new_table(
        df, new_scratch_path(df.sparkSession, _STAGE_PREFIX.get() + label)
    )


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Write tables staged within this context to a temporary directory that is deleted on exit."""
    dir_name = f"temporary-{uuid.uuid4().hex}"
    hadoop_fs, temp_dir = filesystem.resolve_hadoop_path(
        spark, f"{get_scratch_dir(spark)}/{dir_name}"
    )
    hadoop_fs.mkdirs(temp_dir)
    token = _STAGE_PREFIX.set(f"{dir_name}/")
    try:
        yield
    finally:
        _STAGE_PREFIX.reset(token)
        hadoop_fs.delete(temp_dir, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` with a checkpoint. Cheaper than `stage` for narrow DataFrames that are later read in full."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently in the caller's job group and return their results in order."""
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
