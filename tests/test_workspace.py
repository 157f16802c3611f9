"""Test that staging uses the shared scratch directory and that each context cleans up only its own tables."""

import os
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from pitchframe import queries
from pitchframe.workspace import (
    run_concurrently,
    get_scratch_dir,
    stage,
    temporary_stages,
)


def get_input_paths(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_temporary_stages_cleans_up_only_its_own_tables_on_error(spark):
    outer_df = stage(spark.range(3), "kept")
    with pytest.raises(ZeroDivisionError), temporary_stages(spark):
        (inner_df,) = run_concurrently(spark, lambda: stage(spark.range(3), "inner"))
        inner_files = get_input_paths(inner_df)
        assert inner_files and all(path.exists() for path in inner_files)
        raise ZeroDivisionError
    assert not any(path.exists() for path in inner_files)
    assert outer_df.count() == 3
    assert all(
        path.is_relative_to(urlparse(get_scratch_dir(spark)).path)
        for path in get_input_paths(outer_df)
    )


@pytest.mark.parametrize(
    "name",
    ["key_violations", "load_verdicts", "reload_event_diff", "related_event_groups"],
)
def test_query_cleans_up_staged_tables(spark, hostile, name):
    def list_success_markers() -> set[Path]:
        return set(Path(urlparse(get_scratch_dir(spark)).path).glob("*/_SUCCESS"))

    markers_before = list_success_markers()
    assert queries.get_query_registry()[name](spark, hostile.path).count()
    assert list_success_markers() == markers_before


def test_get_scratch_dir_raises_on_cluster_without_checkpoint_dir():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(mock_spark)


def test_concurrent_actions_inherit_the_callers_job_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "test")
    assert run_concurrently(spark, lambda: sc.getLocalProperty("owner"), lambda: 2) == [
        "test",
        2,
    ]


def test_workers_can_import_package_with_externally_created_session(sample, tmp_path):
    script = f"""
import sys
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
sys.path.insert(0, {str(Path(__file__).parent.parent)!r})
from pitchframe import DataFolder

def needs_the_package(batches):
    assert DataFolder
    return batches

assert DataFolder(spark, {sample.path!r}).matches.select("match_id").mapInArrow(needs_the_package, "id long").count()
"""
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, env=env, check=True, timeout=300
    )
