"""Combine failing rows from data quality checks and aggregate failure counts by check, match and season."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from pitchframe.functions.frames import union_all, pad_missing_labels
from pitchframe.functions.numbers import total
from pitchframe.operators.checks import CHECKS, Check
from pitchframe.operators.tallies import count_check_failures
from pitchframe.schema import SEASON, Tables


def label_failures(results: dict[Check, DataFrame]) -> DataFrame:
    """Union check results into check_name, match_id and `failing_row`, which holds the other columns as JSON."""
    failing_row_expr = "to_json(struct(* EXCEPT (match_id))) AS failing_row"
    return union_all(
        df.selectExpr(f"'{check.label}' AS check_name", "match_id", failing_row_expr)
        for check, df in results.items()
    )


def find_failing_rows(tables: Tables) -> DataFrame:
    """Run all checks and label their failures."""
    return label_failures({check: check.run(tables) for check in CHECKS})


def failure_count_aggregates(checks: Sequence[Check] = CHECKS) -> list[Column]:
    """Return one aggregate expression per check that sums its failures, aliased to the check name."""
    return [
        total(expr(f"IF(check_name = '{check.label}', failures, 0)")).alias(check.name)
        for check in checks
    ]


def _unpivot_check_counts(counts: DataFrame, *id_cols: str) -> DataFrame:
    stack_args = ", ".join(f"'{check.label}', {check.name}" for check in CHECKS)
    return counts.selectExpr(
        *id_cols, f"stack({len(CHECKS)}, {stack_args}) AS (check_name, failures)"
    )


def qa_summary(failure_counts: DataFrame) -> DataFrame:
    """Return the number of failing rows per check, including zero counts, ordered by check_name."""
    return _unpivot_check_counts(
        failure_counts.agg(*failure_count_aggregates())
    ).orderBy("check_name")


def match_scorecard(matches: DataFrame, failure_counts: DataFrame) -> DataFrame:
    """Return each match with its failure count per check and whether it `passed` all checks."""
    check_cols = [check.name for check in CHECKS]
    per_match = failure_counts.groupBy("match_id").agg(*failure_count_aggregates())
    scorecard = (
        matches.select("match_id", *SEASON)
        .join(per_match, "match_id", "left")
        .fillna(0, check_cols)
    )
    return scorecard.withColumn("passed", expr(f"{' + '.join(check_cols)} = 0"))


def compute_season_failure_rates(tables: Tables) -> DataFrame:
    """Compute failures, failing matches and failures per 1,000 events for each season and check."""
    event_counts = tables.events.groupBy("match_id").agg(count("*").alias("n_events"))
    scorecard = match_scorecard(tables.matches, count_check_failures(tables)).join(
        event_counts, "match_id", "left"
    )
    totals = (
        _unpivot_check_counts(scorecard, *SEASON, "n_events")
        .groupBy(*SEASON, "check_name")
        .agg(
            expr("count(*) AS matches"),
            total("n_events").alias("n_events"),
            expr("sum(failures) AS failures"),
            expr("count_if(failures > 0) AS failing_matches"),
        )
    )
    return totals.withColumn(
        "per_1000_events", expr("try_divide(1000 * failures, n_events)")
    )


def compare_failure_counts(
    stored_counts: DataFrame, incoming_counts: DataFrame, loaded_ids: DataFrame
) -> DataFrame:
    """Return failures per match and check `before` and `after` a load. Matches not loaded reuse their stored counts."""
    counts_by_source = {"before": stored_counts, "incoming": incoming_counts}
    combined = union_all(
        df.withColumnRenamed("failures", name) for name, df in counts_by_source.items()
    )
    counts = combined.groupBy("match_id", "check_name").agg(
        *(total(name).alias(name) for name in counts_by_source)
    )
    return counts.join(
        loaded_ids.selectExpr("match_id", "true AS loads"), "match_id", "left"
    ).selectExpr(
        "match_id", "check_name", "before", "IF(loads, incoming, before) AS after"
    )


def regression_summary(changes: DataFrame) -> DataFrame:
    """Summarise each check's failures before and after a load, and count the matches that regress or improve."""
    all_checks = pad_missing_labels(
        changes, "check_name", (check.label for check in CHECKS)
    )
    return all_checks.groupBy("check_name").agg(
        total("before").alias("failures_before"),
        total("after").alias("failures_after"),
        expr("count_if(after > before) AS matches_worse"),
        expr("count_if(after < before) AS matches_better"),
    )


def decide_releases(changes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compare stored and landed failures per candidate match, marking it `released` if no check regresses."""
    all_matches = union_all([changes, candidates.select("match_id")])
    return all_matches.groupBy("match_id").agg(
        total("before").alias("failures_stored"),
        total("after").alias("failures_landed"),
        expr("count_if(after > before) AS worse_checks"),
        expr("count_if(after > before) = 0 AS released"),
    )
