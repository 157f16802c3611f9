"""Merge logic for the three tables: matches are upserted; lineups and events are replaced or deleted per match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    count,
    expr,
    max_by,
    min_by,
    struct,
)

from pitchframe.schema import MATCHES, Tables

# The only columns that a later listing may update. All others keep their values from the initial insert.
UPDATABLE_COLUMNS = ("home_score", "away_score", "stage")
INSERT_ONLY_COLUMNS = tuple(
    name for name in MATCHES.columns if name not in ("match_id", *UPDATABLE_COLUMNS)
)


def build_match_updates(existing: DataFrame, listings: DataFrame) -> DataFrame:
    """Build the row to upsert for each listed match.

    Scores and stage come from its last listing in file and array order, even if the stage is null. The other columns
    come from its existing row or, for a new match, from its first listing.
    """
    sort_key = struct("file_path", "pos")
    incoming = listings.groupBy("match_id").agg(
        min_by(struct(*INSERT_ONLY_COLUMNS), sort_key).alias("earliest"),
        max_by(struct(*UPDATABLE_COLUMNS), sort_key).alias("latest"),
    )
    stored = existing.select("match_id", struct(*INSERT_ONLY_COLUMNS).alias("stored"))
    merged = incoming.join(stored, "match_id", "left").withColumn(
        "settled", coalesce("stored", "earliest")
    )
    return merged.select("match_id", "settled.*", "latest.*").select(*MATCHES.columns)


def upsert_matches(existing: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the matches table with new matches inserted and the scores and stage of existing ones updated."""
    unchanged = existing.join(
        listings.select("match_id").distinct(), "match_id", "left_anti"
    )
    return unchanged.unionByName(build_match_updates(existing, listings))


def replace_match_rows(
    existing: DataFrame, incoming: DataFrame, match_ids: DataFrame
) -> DataFrame:
    """Replace all event or lineup rows of the given matches with their incoming rows, which may be empty.

    Adds an `origin` column that marks each row as 'stored' or 'landed'.
    """
    unchanged = existing.join(match_ids, "match_id", "left_anti").selectExpr(
        *existing.columns, "'stored' AS origin"
    )
    landed = incoming.join(match_ids, "match_id", "left_semi").selectExpr(
        *existing.columns, "'landed' AS origin"
    )
    return unchanged.union(landed)


def _filter_by_match_ids(
    tables: Tables, match_ids: DataFrame, join_type: str
) -> Tables:
    ids = match_ids.select("match_id")
    return Tables(
        *(df.join(ids, "match_id", join_type).select(*df.columns) for df in tables)
    )


def delete_matches(tables: Tables, match_ids: DataFrame) -> Tables:
    """Return the tables without the given matches and their lineups and events. Unknown ids are ignored."""
    return _filter_by_match_ids(tables, match_ids, "left_anti")


def keep_matches(tables: Tables, match_ids: DataFrame) -> Tables:
    """Filter the tables to the given matches and their lineups and events."""
    return _filter_by_match_ids(tables, match_ids, "left_semi")


def build_load_report(tables: Tables) -> DataFrame:
    """Return each match with its loaded n_events, n_players, n_links and total_xg, defaulting to 0."""
    event_stats = tables.events.groupBy("match_id").agg(
        count("*").alias("n_events"),
        F.sum(array_size("related_events")).alias("n_links"),
        F.sum("shot_xg").cast("double").alias("total_xg"),
    )
    player_counts = tables.lineups.groupBy("match_id").agg(
        count("*").alias("n_players")
    )
    report = tables.matches.join(event_stats, "match_id", "left").join(
        player_counts, "match_id", "left"
    )
    return report.fillna(0, ["n_events", "n_players", "n_links", "total_xg"])


def xg_coverage(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Return each match's shot count, null xG count and total xG. Helps detect loads that used the wrong xG key."""
    shot_stats = (
        events.where("event_type = 'Shot'")
        .groupBy("match_id")
        .agg(
            expr("count(*) AS shots"),
            expr("count_if(shot_xg IS NULL) AS shots_without_xg"),
            expr("double(sum(shot_xg)) AS total_xg"),
        )
    )
    return (
        matches.select("match_id")
        .join(shot_stats, "match_id", "left")
        .fillna(0, shot_stats.columns[1:])
    )
