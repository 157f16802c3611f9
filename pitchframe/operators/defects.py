"""Classify check failures as load errors, systematic provider defects or random noise.

Random errors also recur in a large dataset, so recurrence alone does not indicate a defect. They are distributed in
proportion to event frequency, whereas a systematic defect concentrates on one event type, player or season.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    expr,
    greatest,
    lit,
    when,
)

from pitchframe.functions.frames import union_all
from pitchframe.functions.numbers import total
from pitchframe.operators import checks
from pitchframe.operators.audit import reparse_events
from pitchframe.operators.merge import keep_matches
from pitchframe.operators.timeline import find_backward_jumps
from pitchframe.operators.timing import IS_RESET
from pitchframe.schema import SEASON, Tables
from pitchframe.vocabulary import PITCH_LENGTH, PITCH_WIDTH
from pitchframe.workspace import checkpoint, stage, temporary_stages

# Predicates selecting the events at risk of each kind of failure.
_POPULATIONS = {
    "anything": "true",
    "by_players": "player_id IS NOT NULL",
    "passes": "event_type = 'Pass'",
    "shots": "event_type = 'Shot'",
    "with_start": "coalesce(x, y) IS NOT NULL",
    "with_end": "coalesce(end_x, end_y) IS NOT NULL",
    "with_links": "size(related_events) > 0",
}

# Dimensions on which failures may be concentrated.
_TRAITS = (
    "'event type ' || event_type",
    "'player ' || player_id",
    "'season ' || competition_id || '/' || season_id",
)

_PATTERN_KEY_COLUMNS = ("check_name", "pattern")


class _FailurePattern(NamedTuple):
    """A failure mode of a check: a predicate on the failing row and the population of events at risk."""

    name: str
    condition: str
    population: str


_EXTRA_GOALS = "home_from_events + away_from_events - home_score - away_score"
_STARTS_OFF_PITCH = (
    f"x NOT BETWEEN 0 AND {PITCH_LENGTH} OR y NOT BETWEEN 0 AND {PITCH_WIDTH}"
)

# Failure patterns per check. The first matching pattern applies.
_FAILURE_PATTERNS = {
    "goal_mismatch": (
        _FailurePattern(
            "goals missing from the events", f"{_EXTRA_GOALS} < 0", "anything"
        ),
        _FailurePattern(
            "more goals than the official score", f"{_EXTRA_GOALS} > 0", "anything"
        ),
        _FailurePattern("goal credited to the wrong side", "true", "anything"),
    ),
    "events_after_red_card": (
        _FailurePattern("acts after a dismissal", "true", "by_players"),
    ),
    "events_outside_sub_window": (
        _FailurePattern("acts before coming on", "comes_on", "by_players"),
        _FailurePattern("acts after going off", "true", "by_players"),
    ),
    "bad_pass_recipient": (
        _FailurePattern("passer has no team", "team_id IS NULL", "passes"),
        _FailurePattern(
            "recipient in no lineup", "recipient_team_id IS NULL", "passes"
        ),
        _FailurePattern("recipient is an opponent", "true", "passes"),
    ),
    "location_out_of_bounds": (
        _FailurePattern("starts off the pitch", _STARTS_OFF_PITCH, "with_start"),
        _FailurePattern("ends off the pitch", "true", "with_end"),
    ),
    "broken_related_events": (
        _FailurePattern("empty link", "related_id IS NULL", "with_links"),
        _FailurePattern("link to no event of the match", "true", "with_links"),
    ),
    "time_goes_backwards": (
        _FailurePattern(
            "reset at the whistle", f"{IS_RESET} AND next_type = 'Half End'", "anything"
        ),
        _FailurePattern("reset during play", IS_RESET, "anything"),
        _FailurePattern("jump back", "true", "anything"),
    ),
    "incomplete_shots": (
        _FailurePattern("no xG", "shot_xg IS NULL", "shots"),
        _FailurePattern("no location", "x IS NULL", "shots"),
        _FailurePattern("no outcome", "true", "shots"),
    ),
}


def _count_failures_by_pattern(tables: Tables) -> DataFrame:
    """Count failing rows per pattern and event. The score check is match-level, so its idx is null."""
    matches, _, events = tables
    detailed_results = {
        "goal_mismatch": checks.goal_mismatch(matches, events).selectExpr(
            "*", "int(NULL) AS idx"
        ),
        "events_outside_sub_window": checks.find_events_outside_sub_window(events),
        "time_goes_backwards": find_backward_jumps(
            events, following={"next_type": "event_type"}
        ),
    }

    def classify(check: checks.Check) -> DataFrame:
        when_clauses = " ".join(
            f"WHEN {condition} THEN struct('{name}' AS pattern, '{population}' AS population)"
            for name, condition, population in _FAILURE_PATTERNS[check.name]
        )
        failing_rows = (
            detailed_results[check.name]
            if check.name in detailed_results
            else check.run(tables)
        )
        return failing_rows.selectExpr(
            f"'{check.label}' AS check_name",
            f"CASE {when_clauses} END AS kind",
            "match_id",
            "idx",
        )

    failures = union_all(
        classify(check) for check in checks.CHECKS if check.name in _FAILURE_PATTERNS
    )
    failures = failures.select("check_name", "kind.*", "match_id", "idx")
    return failures.groupBy(*failures.columns).agg(count("*").alias("failures"))


def classify_failures(tables: Tables) -> DataFrame:
    """Count `failures` per pattern and event, with `n_altered` counting those absent from the provider's source data.

    Failing matches are reparsed from their payloads and checked again. This also detects failures caused by an
    altered value in another event, such as the previous event, a card, a link target or a goal.
    """
    stored_failures = checkpoint(_count_failures_by_pattern(tables))
    failing_tables = keep_matches(
        tables, stage(stored_failures.select("match_id").distinct(), "failing-matches")
    )
    source_failures = _count_failures_by_pattern(
        failing_tables._replace(
            events=stage(reparse_events(failing_tables.events), "events-as-sent")
        )
    )
    combined = union_all(
        [stored_failures, source_failures.withColumnRenamed("failures", "sent")]
    )
    counts = combined.groupBy(
        *_PATTERN_KEY_COLUMNS, "population", "match_id", "idx"
    ).agg(
        F.sum("failures").alias("failures"),
        greatest(total("failures") - total("sent"), lit(0)).alias("n_altered"),
    )
    return counts.where("failures > 0")


def _aggregate_incidents(tables: Tables) -> DataFrame:
    """Aggregate failures per pattern and known match, with the event of the first provider-caused failure."""
    per_match = (
        classify_failures(tables)
        .groupBy(*_PATTERN_KEY_COLUMNS, "population", "match_id")
        .agg(
            expr("sum(failures) AS failures"),
            expr("sum(n_altered) AS n_altered"),
            expr("min(idx) FILTER (WHERE n_altered < failures) AS idx"),
        )
    )
    incidents = per_match.join(
        tables.matches.select("match_id", *SEASON, "match_date"), "match_id"
    )
    incidents = stage(
        incidents.withColumn("altered", expr("n_altered = failures")), "incidents"
    )
    first_failures = tables.events.select(
        "match_id", "idx", "event_type", "player_id"
    ).join(incidents, ["match_id", "idx"])
    grouped = union_all([incidents, first_failures]).groupBy(*incidents.columns)
    return checkpoint(
        grouped.agg(*(F.min(name).alias(name) for name in ("event_type", "player_id")))
    )


def _compute_trait_shares(tables: Tables) -> DataFrame:
    """Compute the `expected_share` of each trait among the events of each population."""
    count_exprs = (
        expr(f"count_if({condition}) AS {name}")
        for name, condition in _POPULATIONS.items()
    )
    per_match = tables.events.groupBy("match_id", "event_type", "player_id").agg(
        *count_exprs
    )
    trait_counts = checkpoint(
        per_match.join(tables.matches, "match_id")
        .selectExpr(
            f"explode(array({', '.join(_TRAITS)}, 'any')) AS trait", *_POPULATIONS
        )
        .groupBy("trait")
        .agg(*(F.sum(name).alias(name) for name in _POPULATIONS))
    )
    totals = trait_counts.where("trait = 'any'").first() or dict.fromkeys(
        _POPULATIONS, 0
    )
    shares = trait_counts.selectExpr(
        "trait",
        *(f"{name} / {max(totals[name], 1)} AS {name}" for name in _POPULATIONS),
    )
    return shares.unpivot("trait", list(_POPULATIONS), "population", "expected_share")


def _find_most_significant_trait(
    incidents: DataFrame, expected_shares: DataFrame
) -> DataFrame:
    """Return the most significantly overrepresented trait in each pattern's incidents, with its `p_value`.

    The p-value is the Chernoff bound on the binomial tail, multiplied by 3 / expected_share to correct for multiple
    comparisons across event types, players and seasons.
    """
    pattern_counts = incidents.groupBy(*_PATTERN_KEY_COLUMNS).agg(count("*").alias("n"))
    traits = incidents.withColumn(
        "trait", expr(f"explode(array({', '.join(_TRAITS)}))")
    )
    trait_counts = traits.groupBy(*_PATTERN_KEY_COLUMNS, "population", "trait").agg(
        count("*").alias("hits")
    )
    # Safe to broadcast: there is one row per pattern, and the list of patterns is fixed.
    joined = trait_counts.join(expected_shares, ["population", "trait"]).join(
        broadcast(pattern_counts), list(_PATTERN_KEY_COLUMNS)
    )
    overrepresented = joined.selectExpr("*", "hits / n AS share").where(
        "share > expected_share AND expected_share > 0"
    )
    complement_term = (
        "IF(hits = n, 0, (n - hits) * ln((1 - share) / (1 - expected_share)))"
    )
    p_value = f"least(1D, exp(-hits * ln(share / expected_share) - {complement_term}) * {len(_TRAITS)} / expected_share)"
    top_trait_expr = f"min(struct({p_value} AS p_value, trait AS focus, share AS focus_share, expected_share))"
    return (
        overrepresented.groupBy(*_PATTERN_KEY_COLUMNS)
        .agg(expr(top_trait_expr).alias("strongest"))
        .select(*_PATTERN_KEY_COLUMNS, "strongest.*")
    )


def provider_defect_report(
    tables: Tables, min_matches: int = 3, significance: float = 0.01
) -> DataFrame:
    """Return summary statistics and a verdict per check and failure pattern, ordered by ascending p-value.

    'load_error': none of the failures reproduce from the source payloads, so the provider did not cause them.
    'systematic': the source data fails in at least `min_matches` matches, significantly concentrated on one `focus`.
    'noise': the source data fails in fewer matches, or the distribution is consistent with random errors.

    One error can affect many events, so each match is counted once, using its first failure. The columns after
    `altered` cover only provider-caused failures, and the example is the most recent one.
    """
    provider_filter = "FILTER (WHERE NOT altered)"
    with temporary_stages(tables.events.sparkSession):
        incidents = _aggregate_incidents(tables)
    summary = incidents.groupBy(*_PATTERN_KEY_COLUMNS).agg(
        expr("sum(failures) AS failures"),
        expr("sum(n_altered) AS altered"),
        expr(f"count(*) {provider_filter} AS matches"),
        expr(f"count(DISTINCT competition_id) {provider_filter} AS competitions"),
        expr(f"min(match_date) {provider_filter} AS first_seen"),
        expr(f"max(match_date) {provider_filter} AS last_seen"),
        expr(
            f"max_by(match_id, struct(match_date, match_id)) {provider_filter} AS example_match_id"
        ),
        expr(
            f"max_by(idx, struct(match_date, match_id)) {provider_filter} AS example_idx"
        ),
    )
    top_traits = _find_most_significant_trait(
        incidents.where("NOT altered"), _compute_trait_shares(tables)
    )
    is_defect = (col("matches") >= min_matches) & (col("p_value") <= significance)
    verdict = (
        when(col("matches") == 0, "load_error")
        .when(is_defect, "systematic")
        .otherwise("noise")
    )
    report = summary.join(top_traits, list(_PATTERN_KEY_COLUMNS), "left").withColumn(
        "verdict", verdict
    )
    return report.orderBy(asc_nulls_last("p_value"), *_PATTERN_KEY_COLUMNS)
