"""Entity profiling: name/id conflicts and approximate distinct counts of players and possessions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, hll_sketch_agg, hll_union_agg

from pitchframe.functions.numbers import total
from pitchframe.operators.constraints import find_duplicate_keys
from pitchframe.operators.sides import team_matches
from pitchframe.operators.skew import salted_join
from pitchframe.workspace import checkpoint

# HyperLogLog sketches with 2^14 registers have a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14


def name_conflicts(matches: DataFrame, lineups: DataFrame) -> DataFrame:
    """Find team and player ids with multiple names and names with multiple ids. Both distort reports keyed by name."""
    teams = team_matches(matches).selectExpr(
        "'team' AS entity", "team_id AS entity_id", "team AS entity_name"
    )
    players = lineups.selectExpr(
        "'player' AS entity", "player_id AS entity_id", "player_name AS entity_name"
    )
    id_name_pairs = checkpoint(
        teams.union(players)
        .groupBy(*teams.columns)
        .agg(count("*").alias("appearances"))
    )

    with_counts = id_name_pairs
    for key, count_column in (
        ("entity_id", "names_of_id"),
        ("entity_name", "ids_of_name"),
    ):
        duplicates = find_duplicate_keys(
            id_name_pairs, "entity", key
        ).withColumnRenamed("n", count_column)
        with_counts = salted_join(
            with_counts,
            duplicates,
            ["entity", key],
            ["entity_id", "entity_name"],
            "left",
        )
    conflicts = with_counts.dropna(how="all", subset=["names_of_id", "ids_of_name"])
    return conflicts.select(
        *id_name_pairs.columns, "names_of_id", "ids_of_name"
    ).fillna(1, ["names_of_id", "ids_of_name"])


def event_coverage(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Count events and estimate distinct players and possessions, per competition and across all stored matches.

    Events are pre-aggregated into two HyperLogLog sketches per match before any shuffle or join.
    """
    possession_key = "IF(possession IS NULL, NULL, xxhash64(match_id, possession))"
    per_match = events.groupBy("match_id").agg(
        count("*").alias("n_events"),
        hll_sketch_agg("player_id", _HLL_LG_CONFIG_K).alias("players"),
        hll_sketch_agg(expr(possession_key), _HLL_LG_CONFIG_K).alias("possessions"),
    )
    aggregates = [
        total("n_events").alias("n_events"),
        *(hll_union_agg(c).alias(c) for c in ("players", "possessions")),
    ]
    per_competition = (
        per_match.join(matches, "match_id").groupBy("competition_id").agg(*aggregates)
    )
    return per_competition.unionByName(
        per_competition.agg(*aggregates), allowMissingColumns=True
    ).selectExpr(
        "IF(competition_id IS NULL, 'all', 'competition') AS scope",
        "competition_id",
        "n_events",
        "hll_sketch_estimate(players) AS players",
        "hll_sketch_estimate(possessions) AS possessions",
    )
