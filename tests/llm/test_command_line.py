"""Test that the CLI writes complete reports, reuses the token cache across runs and never overwrites output."""

import pytest

from pitchframe.llm import queries
from pitchframe.llm.__main__ import main
from tests.llm.corpora import collect_by_id, sample_dir


def test_writes_full_report_and_refuses_to_overwrite(spark, tmp_path):
    args = ["license_report", sample_dir(), f"{tmp_path}/out"]
    main(args)
    with pytest.raises(SystemExit):
        main(args)
    assert collect_by_id(spark.read.parquet(f"{tmp_path}/out")) == collect_by_id(
        queries.license_report(spark, sample_dir())
    )


def test_token_report_rerun_leaves_cache_unchanged(spark, tmp_path):
    def run_token_report(output_name: str) -> tuple[dict, set]:
        main(
            [
                "token_report",
                sample_dir(),
                f"{tmp_path}/{output_name}",
                "--cache-dir",
                f"{tmp_path}/cache",
            ]
        )
        return collect_by_id(spark.read.parquet(f"{tmp_path}/{output_name}")), set(
            tmp_path.glob("cache/*.parquet")
        )

    counts, cache_files = run_token_report("first")
    assert counts and cache_files
    assert run_token_report("second") == (counts, cache_files)
