"""Test that skew-handling operators match the unsplit result, regardless of how a hot key is partitioned."""

import json
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql.functions import collect_list, count_distinct, expr, spark_partition_id

from pitchframe import DataFolder
from pitchframe.functions.frames import create_small_dataframe
from pitchframe.operators import documents
from pitchframe.operators.bootstrap import goals_above_xg_interval
from pitchframe.operators.graph import (
    BLOCK_SIZE,
    connected_components,
    contract_to_stars,
    split_edges,
    trace_origins,
)
from pitchframe.operators.links import related_event_groups, shot_buildup_chains
from pitchframe.operators.records import event_records
from pitchframe.operators.scorecards import qa_summary
from pitchframe.operators.skew import salted_join, with_bounded_window_columns
from pitchframe.operators.tallies import count_check_failures
from pitchframe.schema import EVENTS, LINEUPS, MATCHES, Tables
from tests.support.dataset import assert_rows_equal, collect_as_dicts


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    rows=st.sets(st.tuples(st.integers(0, 1), st.integers(-30, 30)), min_size=15),
    block_size=st.integers(1, 25),
    before=st.integers(0, 4),
    after=st.integers(0, 2),
)
def test_blockwise_window_matches_standard_window(
    spark, rows, block_size, before, after
):
    def build_columns(window):
        return {"seen": collect_list("place").over(window.rowsBetween(-before, after))}

    df = create_small_dataframe(spark, rows, "key int, place int")
    result_df = with_bounded_window_columns(
        df,
        ["key"],
        ["place"],
        expr(f"place DIV {block_size}"),
        build_columns,
        before,
        after,
    )
    assert_rows_equal(
        result_df,
        collect_as_dicts(
            df.withColumns(build_columns(Window.partitionBy("key").orderBy("place")))
        ),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_standard_join(spark, how):
    skewed_df = spark.range(300).selectExpr(
        "id", "IF(id % 3 = 0, 0, nullif(id % 20, 1)) AS key"
    )
    lookup_df = spark.range(10).selectExpr("id AS key", "id * 2 AS value")
    assert_rows_equal(
        salted_join(skewed_df, lookup_df, ["key"], ["id"], how),
        collect_as_dicts(skewed_df.join(lookup_df, "key", how)),
    )


@pytest.mark.parametrize("operator", [related_event_groups, shot_buildup_chains])
def test_links_are_traversed_across_blocks(spark, hostile, operator):
    assert_rows_equal(
        operator(DataFolder(spark, hostile.path).events, block_size=16),
        hostile.sql(operator.__name__),
    )


def test_long_randomly_ordered_path_is_one_component(spark):
    nodes = random.Random(0).sample(range(-50, 250), 300)
    edges = [(1, min(pair), max(pair)) for pair in zip(nodes, nodes[1:])]
    components_df = connected_components(
        create_small_dataframe(spark, edges, "match_id bigint, earlier int, later int"),
        32,
    )
    assert_rows_equal(
        components_df, [dict(match_id=1, idx=node, root=-50) for node in nodes]
    )


def test_star_contraction_converges_on_long_path(spark):
    stars_df = contract_to_stars(
        spark.range(20_000).selectExpr("id AS earlier", "id + 1 AS later")
    )
    assert stars_df.groupBy("earlier").count().collect() == [(0, 20_000)]


def test_edges_of_high_degree_node_are_split_across_tasks(spark):
    edges_df = spark.range(200_000).selectExpr(
        "1L AS match_id", "int(id % 100000) AS earlier", "100000 AS later"
    )
    intra_block_df, _ = split_edges(edges_df)
    assert (
        max(
            row["count"]
            for row in intra_block_df.groupBy("match_id", "block").count().collect()
        )
        < BLOCK_SIZE
    )
    assert connected_components(edges_df).groupBy("root").count().collect() == [
        (0, 100_001)
    ]


@pytest.mark.parametrize("block_size", [1, 7])
def test_blockwise_failure_counts_match_failing_rows(spark, hostile, block_size):
    counts_df = count_check_failures(DataFolder(spark, hostile.path).tables, block_size)
    totals = counts_df.groupBy("check_name", "match_id").sum("failures").collect()
    actual = {(name, match_id): count for name, match_id, count in totals if count}
    assert actual == Counter(
        tuple(row.values()) for row in hostile.sql("shared/failures")
    )


def test_counts_billions_of_failing_pairs_without_materializing_them(spark):
    red_cards_df = spark.range(200_000).selectExpr(
        "1L AS match_id",
        "7L AS player_id",
        "int(id) AS idx",
        "'Foul Committed' AS event_type",
        "'Red Card' AS card",
    )
    events_df = red_cards_df.unionByName(EVENTS.empty(spark), allowMissingColumns=True)
    summary_df = qa_summary(
        count_check_failures(
            Tables(MATCHES.empty(spark), LINEUPS.empty(spark), events_df)
        )
    )
    assert dict(summary_df.where("failures > 0").collect()) == {
        "2 events_after_red_card": 200_000 * 199_999 // 2
    }


def test_trace_origins_has_no_depth_limit(spark):
    edges_df = spark.range(1, 100_001).selectExpr(
        "1L AS match_id", "int(id) AS idx", "idx - 1 AS parent", "2 AS weight"
    )
    paths_df = trace_origins(edges_df)
    assert (
        paths_df.where("origin = 0 AND hops = idx AND weight = 2 * idx").count()
        == paths_df.count()
        == 100_000
    )


def test_sharded_bootstrap_resamples_whole_competition_deterministically(spark):
    shots_df = spark.range(60).selectExpr(
        "id AS match_id", "id < 15 AS goal", "CAST(0.1 AS DECIMAL(6,5)) AS provider_xg"
    )
    matches_df = spark.range(60).selectExpr(
        "id AS match_id", "1L AS competition_id", "1L AS season_id"
    )
    interval, repartitioned_interval = (
        goals_above_xg_interval(df, matches_df, shard_size=2).first()
        for df in (shots_df, shots_df.repartition(5))
    )
    assert interval == repartitioned_interval
    # The goal count of each replicate follows Binomial(n=60, p=0.25).
    assert (interval.matches, interval.difference) == (60, 9)
    assert interval.std_error == pytest.approx((60 * 0.25 * 0.75) ** 0.5, rel=0.07)
    assert (interval.lower_bound, interval.upper_bound) == pytest.approx(
        (9 - 6, 22 - 6), abs=1
    )


def test_large_event_file_is_parsed_by_multiple_tasks(spark, monkeypatch):
    monkeypatch.setattr(documents, "LARGE_FILE_BYTES", 1000)
    rng = random.Random(0)
    large_json = json.dumps(
        [{"id": f"{rng.getrandbits(128):032x}", "index": idx} for idx in range(40_000)]
    )
    text_by_path = {
        "events/1.json": large_json,
        "events/2.json": large_json[:-1],
        "events/3.json": '[{"index": 0}]',
    }
    records_df = event_records(
        create_small_dataframe(
            spark, text_by_path.items(), "file_path string, file_text string"
        )
    )
    grouped_by_file = records_df.withColumn("task", spark_partition_id()).groupBy(
        "match_id", "readable"
    )
    actual = sorted(
        grouped_by_file.agg(
            expr("count_if(idx = pos)"), count_distinct("task") > 1
        ).collect()
    )
    assert actual == [
        (1, True, 40_000, True),
        (2, False, 0, False),
        (3, True, 1, False),
    ]
