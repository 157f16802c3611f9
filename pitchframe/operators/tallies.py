"""Count failures per check and match without materialising the failing rows.

Results have match_id, check_name and an additive `failures` count. A match may have zero or more rows per check.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from pitchframe.functions.frames import union_all
from pitchframe.operators import checks
from pitchframe.operators.checks import CHECKS
from pitchframe.schema import Tables
from pitchframe.vocabulary import (
    ALLOWED_AFTER_DISMISSAL,
    ALLOWED_FROM_BENCH,
    DISMISSAL_CARDS,
)

# Number of consecutive idx values per window partition of a player's events. A typical match fits in one block.
BLOCK_SIZE = 8192

# For each check, the (earlier, later) marker pairs that count as a failure for the same player and match.
_FAILING_PAIRS = {
    "events_after_red_card": [("dismissals", "barred_after_dismissal")],
    "events_outside_sub_window": [
        ("exits", "barred_from_bench"),
        ("barred_from_bench", "entries"),
    ],
}
_MARKER_COLUMNS = sorted(
    {marker for pairs in _FAILING_PAIRS.values() for pair in pairs for marker in pair}
)


def count_check_failures(tables: Tables, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Count failures for all checks, sharing scans and shuffles where possible and counting failing rows otherwise."""
    events = tables.events
    shared_counts = [
        _count_single_event_failures(tables.matches, events),
        _count_inactive_player_events(events, block_size),
        _count_broken_links(events),
    ]
    covered_cols = {name for counts in shared_counts for name in counts.columns}
    remaining_checks = (check for check in CHECKS if check.name not in covered_cols)
    remaining_counts = [
        check.run(tables).selectExpr("match_id", f"1L AS {check.name}")
        for check in remaining_checks
    ]

    def unpivot_counts(counts: DataFrame) -> DataFrame:
        pairs = [
            f"'{check.label}', {check.name}"
            for check in CHECKS
            if check.name in counts.columns
        ]
        return counts.selectExpr(
            "match_id",
            f"stack({len(pairs)}, {', '.join(pairs)}) AS (check_name, failures)",
        )

    return union_all(map(unpivot_counts, shared_counts + remaining_counts))


def count_failing_rows(failing_rows: DataFrame) -> DataFrame:
    """Convert existing labelled failing rows to failure counts by setting `failures` to 1."""
    return failing_rows.withColumn("failures", lit(1))


def _count_single_event_failures(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Count goals, out-of-bounds locations and incomplete shots in one scan; check goals against the official score."""
    flags = {
        "goals": F.expr(checks.IS_GOAL),
        "location_out_of_bounds": checks.is_off_pitch(),
        "incomplete_shots": F.expr(checks.IS_INCOMPLETE_SHOT),
    }
    flagged = events.where(
        flags["goals"] | flags["location_out_of_bounds"] | flags["incomplete_shots"]
    )
    count_exprs = (count_if(flag).alias(name) for name, flag in flags.items())
    per_team = flagged.groupBy("match_id", "team_id").agg(*count_exprs)
    official_scores = matches.select(
        "match_id", "home_team_id", "away_team_id", "home_score", "away_score"
    )
    mismatch_conditions = (
        f"{side}_score <> sum(IF(team_id = {side}_team_id, goals, 0))"
        for side in ("home", "away")
    )
    return (
        per_team.join(official_scores, "match_id", "full")
        .groupBy(*official_scores.columns)
        .agg(
            F.expr(f"IF({' OR '.join(mismatch_conditions)}, 1L, 0L) AS goal_mismatch"),
            *(F.sum(name).alias(name) for name in flags if name != "goals"),
        )
    )


def _count_inactive_player_events(events: DataFrame, block_size: int) -> DataFrame:
    """Count disallowed events by sent-off or benched players, using running totals within, then across, idx blocks."""
    event_type = col("event_type")
    marker_exprs = {
        "dismissals": col("card").isin(*DISMISSAL_CARDS),
        "barred_after_dismissal": ~event_type.isin(*ALLOWED_AFTER_DISMISSAL),
        "barred_from_bench": ~event_type.isin(*ALLOWED_FROM_BENCH),
    }
    player_events = events.select(
        "match_id",
        "player_id",
        "idx",
        *(expr.alias(name) for name, expr in marker_exprs.items()),
    )
    substitutions = checks.explode_substitutions(events).selectExpr(
        "match_id",
        "player_id",
        "sub_idx AS idx",
        "comes_on AS entries",
        "NOT comes_on AS exits",
    )
    markers = union_all([player_events, substitutions]).dropna(
        subset=["match_id", "player_id", "idx"]
    )
    markers = markers.selectExpr(
        "match_id",
        "player_id",
        f"idx DIV {block_size:d} AS block",
        "bigint(idx) AS idx",
        *(f"IF({name}, 1, 0) AS {name}" for name in _MARKER_COLUMNS),
    )
    block_counts = _count_ordered_pairs(
        markers, ["match_id", "player_id", "block"], "idx"
    )
    return _count_ordered_pairs(block_counts, ["match_id", "player_id"], "block")


def _count_ordered_pairs(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Sum the markers and count failing pairs across rows for each key, adding any failure counts already in `df`."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    failure_exprs = {}
    for name, pairs in _FAILING_PAIRS.items():
        pair_count = sum(
            coalesce(F.sum(first).over(preceding_window), lit(0)) * col(second)
            for first, second in pairs
        )
        failure_exprs[name] = (
            pair_count + col(name) if name in df.columns else pair_count
        )
    return (
        df.withColumns(failure_exprs)
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in (*_MARKER_COLUMNS, *failure_exprs)))
    )


def _count_broken_links(events: DataFrame) -> DataFrame:
    """Count the related_events references to each event ID that does not exist in the same match."""
    explode_expr = "posexplode(concat(array(event_id), coalesce(related_events, array()))) AS (place, id)"
    grouped_ids = events.selectExpr("match_id", explode_expr).groupBy("match_id", "id")
    counts = grouped_ids.agg(
        F.expr(
            "IF(id IS NOT NULL AND min(place) = 0, 0, count_if(place > 0)) AS broken_related_events"
        )
    )
    return counts.where("broken_related_events > 0")
